"""Pre-load audits of the raw tables, showing what a load will truncate, nullify or overwrite."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions.parsing import is_missing_marker, parse_date, parse_number
from wardstar.operators.columns import create_literal_df, union_all
from wardstar.plans.loading import dimensions
from wardstar.plans.loading.repairs import find_repairable_ids
from wardstar.plans.star import Star
from wardstar.schemas import (
    DATASETS,
    LONG,
    MAX_LENGTHS,
    STRING,
    make_schema,
    string_columns,
)

# Parsers that the fact load applies to numeric and date columns.
_PARSERS = {
    "score": parse_number,
    "sample": parse_number,
    "start_date": parse_date,
    "end_date": parse_date,
}
_CELL_COLUMNS = ["table_name", "column_name", "raw_value"]


def _unpivot_columns(
    table_name: str, df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    tagged_df = df.withColumn("table_name", F.lit(table_name))
    return tagged_df.unpivot("table_name", list(columns), "column_name", "raw_value")


def find_length_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each distinct raw value that exceeds its column's maximum length, untruncated."""
    cells = union_all(
        _unpivot_columns(
            table, df, [name for name in DATASETS[table].names if name in MAX_LENGTHS]
        )
        for table, df in tables.items()
    )
    limits = F.map_from_arrays(
        F.lit(list(MAX_LENGTHS)), F.lit(list(MAX_LENGTHS.values()))
    )
    lengths = {
        "max_length": limits[F.col("column_name")],
        "actual_length": F.length("raw_value"),
    }
    return (
        cells.withColumns(lengths)
        .where(F.col("actual_length") > F.col("max_length"))
        .where(~is_missing_marker(F.col("raw_value")))
        .groupBy(*_CELL_COLUMNS, *lengths)
        .agg(F.count("*").alias("row_count"))
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count null, missing-marker, distinct, padded and unparseable values per raw string column.

    Cells are pre-aggregated by value. That single shuffle gives every column's exact distinct
    count, and each distinct value only has to be parsed once.
    """
    columns = {table: string_columns(DATASETS[table]) for table in tables}
    cells = union_all(
        _unpivot_columns(table, df, columns[table]) for table, df in tables.items()
    )
    # Add a zero-count row per column so that empty tables still appear in the profile.
    placeholder_df = create_literal_df(
        cells.sparkSession,
        [(table, name, None, 0) for table in tables for name in columns[table]],
        make_schema(**dict.fromkeys(_CELL_COLUMNS, STRING), count=LONG),
    )
    value_counts = cells.groupBy(*_CELL_COLUMNS).count().unionByName(placeholder_df)

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    value = F.col("raw_value")
    name = F.col("column_name")
    is_present = ~is_missing_marker(value)
    is_unparseable = F.coalesce(
        *(
            F.when(name == column, parser(value).isNull())
            for column, parser in _PARSERS.items()
        )
    )
    return value_counts.groupBy("table_name", "column_name").agg(
        F.sum("count").alias("row_count"),
        count_where(value.isNull()).alias("null_count"),
        count_where(~is_present).alias("marker_count"),
        F.count_if(is_present).alias("distinct_count"),
        count_where(is_present & (value.startswith(" ") | value.endswith(" "))).alias(
            "padded_count"
        ),
        F.when(name.isin(*_PARSERS), count_where(is_present & is_unparseable)).alias(
            "unreadable_count"
        ),
    )


def detect_hospital_changes(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return each attribute that differs between a stored hospital and its latest incoming record.

    The dimension keeps no history, so this is the only audit trail of the changes that the merge
    applies (``is_applied``) and those that it ignores.
    """
    attributes = dimensions.HOSPITAL_ATTRIBUTES
    latest_df = dimensions.get_latest_hospital_records(
        dimensions.clean_hospital_records(incoming_df)
    )
    joined_df = stored_df.select(
        "provider_id", F.struct(*attributes).alias("stored")
    ).join(
        latest_df.select("provider_id", F.struct(*attributes).alias("delivered")),
        "provider_id",
    )
    comparisons = [
        F.struct(
            F.lit(name).alias("attribute"),
            F.col("stored")[name].alias("stored_value"),
            F.col("delivered")[name].alias("delivered_value"),
            F.lit(name in dimensions.TRACKED_ATTRIBUTES).alias("is_applied"),
        )
        for name in attributes
    ]
    comparison_df = joined_df.select("provider_id", F.inline(F.array(*comparisons)))
    return comparison_df.where(~F.equal_null("stored_value", "delivered_value"))


def build_hospital_history(incoming_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each provider, with a validity range for each version.

    Only the latest record per day is kept, as in a daily load, so a provider's window has at most
    one row per day. ``valid_until`` is the next version's start date, or null for the current one.
    """
    attributes = dimensions.HOSPITAL_ATTRIBUTES
    cleaned_df = dimensions.clean_hospital_records(incoming_df)
    daily_df = dimensions.get_latest_hospital_records(
        cleaned_df.withColumn("valid_from", F.col("fetched_at").cast("date")),
        per=["provider_id", "valid_from"],
    )
    window = Window.partitionBy("provider_id").orderBy("valid_from")
    attribute_struct = F.struct(*attributes)
    is_unchanged = attribute_struct.eqNullSafe(F.lag(attribute_struct).over(window))
    versions = daily_df.withColumn("is_repeat", is_unchanged).where(~F.col("is_repeat"))
    return versions.select(
        "provider_id",
        F.row_number().over(window).alias("version_no"),
        "valid_from",
        F.lead("valid_from").over(window).alias("valid_until"),
        *attributes,
    )


def find_id_repairs(results: DataFrame, star: Star) -> DataFrame:
    """Find unmatched IDs that differ from exactly one stored ID only in padding, case or zeros.

    Loads join on exact IDs, so these results are dropped or create a duplicate measure. Ambiguous
    IDs that match multiple stored IDs get no suggestion.
    """

    def suggest_repairs(id_col: str, dimension_df: DataFrame) -> DataFrame:
        return find_repairable_ids(results, dimension_df, id_col).select(
            F.lit(id_col).alias("column_name"),
            F.col(id_col).alias("delivered_id"),
            "stored_id",
            F.col("count").alias("row_count"),
        )

    return suggest_repairs("provider_id", star.hospitals).unionByName(
        suggest_repairs("measure_id", star.measures)
    )
