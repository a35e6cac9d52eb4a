"""Helpers for running NumPy and Arrow code on size-bounded batches in Spark tasks."""

import io
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextvars import Context
from pathlib import Path
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from wardstar.folders import Folder
from wardstar.scratch import materialize, scratch_folder

Batches = Iterable[pa.RecordBatch]
Columns = Mapping[str, pa.Array | np.ndarray | Sequence]

# Process text in slices of about this size, since intermediate arrays are many times larger.
SLICE_BYTES = 2**20

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PACKAGE = Path(__file__).parents[1]
_shipped_applications: set[str] = set()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, whether or not it is installed there."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_applications or not _PACKAGE.is_dir():
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w") as archive:
            for source in _PACKAGE.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(_PACKAGE.parent)), source.read_bytes()
                )
        # Executors added later also need the archive, so write it outside any scratch scope.
        folder = Folder(spark, Context().run(scratch_folder, spark))
        folder.write_file("wardstar-tasks.zip", buffer.getvalue())
        sc.addPyFile(f"{folder.uri}/wardstar-tasks.zip")
        _shipped_applications.add(sc.applicationId)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields mappings of column name to array-like."""
    ship_package(df.sparkSession)
    arrow_type = to_arrow_type(DataType.fromDDL(schema))

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if len(batch)):
            if len(result := _as_arrow(columns, arrow_type)):
                yield pa.RecordBatch.from_struct_array(result)

    return df.mapInArrow(process_partition, schema)


def map_texts(
    text: Column,
    func: Callable,
    return_type: str,
    *extra_cols: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to ``text`` and ``extra_cols``, passing null text as empty."""
    ship_package(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = (
            _as_arrow(func(*(values[row_slice] for values in columns)), arrow_type)
            for row_slice in text_slices(columns[0], slice_bytes)
        )
        return pa.concat_arrays([pa.array([], arrow_type), *results])

    return F.arrow_udf(process_batch, spark_type)(
        F.coalesce(text.cast("string"), F.lit("")), *extra_cols
    )


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and have Spark delete its shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive row slices, each exceeding ``slice_bytes`` by less than one text."""
    slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // slice_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def rebatch_by_group(
    batches: Batches, keys: Sequence[str], batch_bytes: int = 2**22
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``keys`` so that no group spans multiple batches."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        if buffered_bytes >= batch_bytes:
            key_matches = [
                batch[key].to_numpy() == buffered[-1][key][-1].as_py() for key in keys
            ]
            group_end = int(np.logical_and.reduce(key_matches).sum())
            if group_end < len(batch):
                yield pa.concat_batches([*buffered, batch[:group_end]])
                buffered, buffered_bytes, batch = [], 0, batch[group_end:]
        buffered.append(batch)
        buffered_bytes += batch.nbytes
    if buffered:
        yield pa.concat_batches(buffered)


def split_batches_by_key(
    batches: Batches, key: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split each batch, which must be sorted by ``key``, into one slice per key value."""
    for batch in batches:
        values, starts = np.unique(batch[key].to_numpy(), return_index=True)
        for value, start, end in zip(
            values.tolist(), starts, [*starts[1:], len(batch)]
        ):
            yield value, batch[start:end]


def _as_arrow(values, arrow_type: pa.DataType) -> pa.Array:
    if isinstance(values, Mapping):
        children = [_as_arrow(values[field.name], field.type) for field in arrow_type]
        return pa.StructArray.from_arrays(children, fields=list(arrow_type))
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )
