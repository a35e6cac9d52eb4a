"""Helpers for reading file streams and starting jobs with exactly-once processing."""

import json
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wardstar.folders import Folder
from wardstar.scratch import scratch_scope
from wardstar.sources.warehouse import Warehouse

# Keyword arguments for ``DataStreamWriter.trigger``, such as ``{"processingTime": "5 minutes"}``.
Trigger = Mapping[str, str | bool]
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

# Without watermarks, state grows with the number of keys and would outgrow the heap. RocksDB keeps
# it on disk, and changelog checkpointing uploads only each batch's changes.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_arrivals(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 10_000
) -> DataFrame:
    """Read the Parquet data at ``path``, a directory or a single file, as a stream."""
    # The file source rejects a single file path, but accepts a glob that matches only that file.
    parent, _, name = str(path).rstrip("/").rpartition("/")
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark ignores files modified more than a week before the latest file.
    return reader.option("maxFileAge", "36500d").parquet(f"{parent or '.'}/{{{name}}}")


def start_job(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
    trigger: Trigger,
) -> StreamingQuery:
    """Start or resume a query that passes each micro-batch of ``stream_df`` to ``process_batch``.

    ``process_batch`` receives the new or updated rows and a batch name that is stable across
    replays. The name includes the checkpoint ID, so batches from a new checkpoint are never
    mistaken for replays of old ones.
    """
    checkpoint = Folder(warehouse.spark, f"{warehouse.root}/checkpoints/{name}")

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        checkpoint_id = json.loads(checkpoint.read_file("metadata"))["id"]
        with scratch_scope():
            process_batch(batch_df, f"{name}-{checkpoint_id}#{batch_id}")

    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint.path)
        .foreachBatch(handle_batch)
        .trigger(**trigger)
    )
    with _apply_state_store_defaults(stream_df.sparkSession):
        return writer.start()


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs; a query copies them at startup."""
    unset_keys = [
        key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
