"""Read input tables from a data directory, where each is stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from wardstar.schemas import STAR_TABLES


def input_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table.

    Fact and dimension tables use their declared schemas. Source tables infer theirs from the
    files, so a job can distinguish a missing column from an empty one.
    """
    reader = spark.read.schema(STAR_TABLES[name]) if name in STAR_TABLES else spark.read
    return reader.parquet(input_path(data_dir, name))
