"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

The only folders ever removed are the uniquely named ones that ``scratch_folder`` itself has made.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from wardstar.folders import Folder

# Duplicate rows compress so well that a normal-sized file could hold billions of them, all
# read by a single task. The writer rolls over to a new file at this limit.
ROWS_PER_FILE = 5_000_000


class _ScratchFolder(Folder):
    """A new, uniquely named subdirectory, deleted on application exit if not discarded earlier."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, f"{get_checkpoint_dir(spark)}/wardstar-{uuid4().hex}")
        self.make()
        self._files.deleteOnExit(self._path)

    def discard(self) -> None:
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)


_scoped_folders: ContextVar[list[_ScratchFolder]] = ContextVar("made_in_scope")
_materialized: WeakSet[DataFrame] = WeakSet()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temporary one."""
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if configured_dir:
        return configured_dir
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardstar-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory accessible to all executors and return its path."""
    folder = _ScratchFolder(spark)
    _scoped_folders.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created in a block or decorated function when it exits.

    Use this for jobs that write their output elsewhere, so that a long-lived session doesn't
    accumulate intermediate results.
    """
    created_folders: list[_ScratchFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.discard()


def write_parquet(rows: DataFrame, path: str, *folders_by: str) -> None:
    """Write rows as Parquet, partitioned by the ``folders_by`` columns if given.

    The path must not exist yet, and must not be read until this returns.
    """
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    writer = rows.write.options(maxRecordsPerFile=ROWS_PER_FILE, **no_success_marker)
    (writer.partitionBy(*folders_by) if folders_by else writer).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once, write it to shared storage and read it back.

    This truncates the lineage and survives executor loss. Unlike ``checkpoint()``, Parquet also
    gives the planner the result's actual size and allows column pruning for each consumer.
    """
    if rows in _materialized:
        return rows
    return _write_and_read_back(scratch_folder(rows.sparkSession), rows)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch data."""
    scratch_dir = scratch_folder(spark)
    with scratch_scope():
        return _write_and_read_back(scratch_dir, compute())


def _write_and_read_back(scratch_dir: str, rows: DataFrame) -> DataFrame:
    write_parquet(rows, f"{scratch_dir}/rows")
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(
        f"{scratch_dir}/rows"
    )
    _materialized.add(materialized_df)
    return materialized_df
