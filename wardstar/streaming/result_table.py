"""A keyed upsert sink for streaming aggregations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from wardstar.schemas import LONG
from wardstar.sources.warehouse import Warehouse

_VERSION_COLUMN = "table_version"


class ResultTable:
    """A merge-on-read table that exposes the latest row a job has emitted for each key.

    Rewriting a large result for each micro-batch would cost more than the batch itself. Instead,
    each batch appends only its updated rows, and superseded rows are removed by compaction every
    ``compact_after`` batches.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        compact_after: int = 50,
    ):
        self.table = warehouse.analytics(
            name, StructType([*schema, StructField(_VERSION_COLUMN, LONG)])
        )
        self.columns = schema.names
        self.keys = keys
        self.compact_after = compact_after

    def upsert(self, updates_df: DataFrame, batch: str) -> DataFrame:
        """Idempotently upsert a micro-batch's updated rows and return them as stored."""
        if self.table.has_batch(batch):
            # Spark commits an aggregation's state only when its output has been consumed.
            updates_df.write.format("noop").mode("append").save()
        else:
            self.table.create()
            if len(self.table.contents().paths) >= self.compact_after:
                self.table.replace(self._latest())
            version = F.lit(self.table.contents().number)
            self.table.append(updates_df.withColumn(_VERSION_COLUMN, version), batch)
        return self.table.read_batch(batch).select(*self.columns)

    def read(self) -> DataFrame:
        """Return the latest row per key, or an empty DataFrame before the first batch."""
        self.table.create()
        return self._latest().select(*self.columns)

    def _latest(self) -> DataFrame:
        df = self.table.read()
        if len(self.table.contents().paths) <= 1:
            return df
        latest_values = F.max_by(
            F.struct(*(c for c in df.columns if c not in self.keys)), _VERSION_COLUMN
        )
        return (
            df.groupBy(*self.keys)
            .agg(latest_values.alias("newest"))
            .select(*self.keys, "newest.*")
        )
