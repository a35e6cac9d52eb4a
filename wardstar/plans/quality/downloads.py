"""Schema drift and download completeness audits for landed source pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.functions.parsing import normalize_name, all_not_null
from wardstar.schemas import DATASETS, expected_fields
from wardstar.sources.pages import parse_pages, record_count, source_field_names


def schema_drift(pages: DataFrame) -> DataFrame:
    """Report each raw field name in valid pages: counts, first/last seen and whether it's expected.

    Each page's distinct field names are prepended to its records' field names. Counting that prefix
    gives exact page counts without a distinct count, so only one row per field and task is shuffled.
    """
    names_df = parse_pages(pages).select(
        "dataset", "fetched_at", source_field_names().alias("names")
    )
    entries_df = names_df.withColumn(
        "distinct_names", F.array_distinct("names")
    ).select(
        "dataset",
        "fetched_at",
        F.size("distinct_names").alias("page_entries"),
        F.concat("distinct_names", "names").alias("entries"),
    )
    is_page_entry = F.col("position") < F.col("page_entries")
    field_stats = (
        entries_df.select(
            "*", F.posexplode_outer("entries").alias("position", "field_name")
        )
        .where(all_not_null("field_name"))
        .groupBy("dataset", "field_name")
        .agg(
            F.count_if(~is_page_entry).alias("record_count"),
            F.count_if(is_page_entry).alias("page_count"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    normalized_name = normalize_name(F.col("field_name"))
    is_expected_exprs = [
        F.when(
            F.col("dataset") == dataset, normalized_name.isin(expected_fields(dataset))
        )
        for dataset in DATASETS
    ]
    return field_stats.select(
        "dataset",
        "field_name",
        normalized_name.alias("normalized_name"),
        F.coalesce(*is_expected_exprs, F.lit(False)).alias("is_expected"),
        "record_count",
        "page_count",
        "first_seen",
        "last_seen",
    )


def download_completeness(pages: DataFrame) -> DataFrame:
    """Compare each download's landed record count with the total reported by the source.

    Records from a duplicated page are counted once, using the copy with the most records.
    """
    offset_stats = (
        parse_pages(pages)
        .groupBy("download_id", "dataset", "page_offset")
        .agg(
            F.count("*").alias("page_count"),
            F.count("problem").alias("bad_pages"),
            F.max("announced_records").alias("announced_records"),
            F.max(record_count()).alias("landed_records"),
        )
    )
    download_stats = offset_stats.groupBy("download_id", "dataset").agg(
        F.sum("page_count").alias("page_count"),
        F.sum("bad_pages").alias("bad_pages"),
        F.max("announced_records").alias("announced_records"),
        F.sum("landed_records").alias("landed_records"),
    )
    expected_count = F.col("announced_records")
    actual_count = F.col("landed_records")
    status = (
        F.when(expected_count.isNull(), "unknown")
        .when(actual_count < expected_count, "short")
        .when(actual_count > expected_count, "over")
        .otherwise("complete")
    )
    return download_stats.withColumn("status", status)
