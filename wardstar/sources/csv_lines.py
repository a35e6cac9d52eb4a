"""Read and parse landed CSV extracts. A record never spans lines, and line 1 is the header."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstar.functions.parsing import whole_number
from wardstar.operators.cleaning import (
    coerce_dates,
    coerce_numbers,
    nullify_missing_markers,
)
from wardstar.operators.columns import with_pushdown_barrier
from wardstar.operators.joins import lookup_join
from wardstar.schemas import HOSPITAL_QUALITY
from wardstar.scratch import materialize

FIELDS = [name for name in HOSPITAL_QUALITY.names if name != "loaded_at"]

# A field is either quoted, with inner quotes doubled, or ends at the next comma. The possessive
# quantifiers prevent backtracking, so matching takes linear time on lines of any length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_RECORD_PATTERN = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(FIELDS) - 1}}}\z"
_ANY_FIELDS_PATTERN = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def read_csv_files(spark: SparkSession, location: str) -> DataFrame:
    """Read a directory of CSV files as numbered lines, so rejects can be traced to their source.

    Large files are read in splits. A line's number is its position in its split plus the line
    count of the file's earlier splits, so no file has to be processed by a single task.
    ``line_id`` is a struct that orders lines by file name and line number.
    """
    lines = materialize(
        spark.read.text(location, recursiveFileLookup=True).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line_text"),
        )
    )
    split_stats = lines.groupBy("file_name", "split").agg(
        F.count("*").alias("size"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("size").over(Window.partitionBy("file_name").orderBy("split"))
    split_offsets = split_stats.withColumn("shift", last_line_no - F.col("last_serial"))
    numbered_df = lookup_join(
        lines, materialize(split_offsets), ["file_name", "split"]
    ).withColumn("line_no", (F.col("serial") + F.col("shift")).cast("int"))
    line_id = F.struct("file_name", "line_no").alias("line_id")
    return numbered_df.select(line_id, "file_name", "line_no", "line_text")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-header line into typed fields, or keep its text with a rejection ``reason``.

    Each line is validated and split once. Invalid values in a well-formed line become null.
    """
    line_text = F.col("line_text")
    reason = (
        F.when(line_text.rlike(_RECORD_PATTERN), None)
        .when(line_text == "", "empty_line")
        .when(line_text.rlike(_ANY_FIELDS_PATTERN), "wrong_field_count")
        .otherwise("broken_quoting")
    )
    data_lines = lines.where(F.col("line_no") != 1)
    validated_df = with_pushdown_barrier(
        data_lines.withColumn("reason", reason), "reason"
    )
    csv_schema = ", ".join(f"`{name}` string" for name in FIELDS)
    fields = F.from_csv(
        F.when(F.isnull("reason"), line_text), csv_schema, {"escape": '"'}
    )
    rejected_text = F.when(F.isnotnull("reason"), line_text).alias("line_text")
    # Use a generator expression so each line is split once, regardless of downstream filters.
    records = validated_df.select(
        "line_id",
        "file_name",
        "line_no",
        rejected_text,
        "reason",
        F.inline(F.array(fields)),
    )
    records = coerce_numbers(
        nullify_missing_markers(records, FIELDS), ["score", "sample"]
    )
    records = coerce_dates(records, ["start_date", "end_date"])
    return records.withColumn("sample", whole_number(F.col("sample")))


def get_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the well-formed records from ``parse_lines``, with their ``line_id``."""
    return parsed_df.where(F.isnull("reason")).select("line_id", *FIELDS)


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed lines from ``parse_lines``, with their rejection reason."""
    return parsed_df.where(F.isnotnull("reason")).select(
        "file_name", "line_no", "line_text", "reason"
    )
