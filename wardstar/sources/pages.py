"""Read landed responses from the source's paginated JSON API and extract their records.

A body looks like ``{"results": [record, ...], "count": n}``. Field names vary from page to page,
so each record is parsed as a string map and its fields are looked up by normalized name.
"""

import json
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StructType

from wardstar.functions.parsing import normalize_name, null_if_missing, all_not_null
from wardstar.operators.cleaning import coerce_numbers
from wardstar.operators.columns import with_pushdown_barrier
from wardstar.operators.sizing import repartition_for_parsing
from wardstar.schemas import (
    DOUBLE,
    INT,
    LONG,
    SOURCE_PAGES,
    STRING,
    TIMESTAMP,
    make_schema,
)

# Lineage columns for each raw row. A normalized field name never contains a hyphen, so no source
# field can collide with these columns.
PAGE_ID = "page-id"
RECORD_NO = "record-no"
FETCHED_AT = "fetched-at"
# Request this pseudo-field to get a map of all unrequested fields, exactly as received.
OTHER_FIELDS = "other-fields"

NUMERIC_FIELDS = ("SCORE", "SAMPLE")

REJECTED_PAGES = make_schema(
    **{field.name: field.dataType for field in SOURCE_PAGES if field.name != "body"},
    reason=STRING,
)

_FIRST_ERROR_STATUS = 400
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Randomly generated so that it can't collide with page content.
_SENTINEL = f"m{uuid4().hex[:12]}_"
_WRAPPED_BODY_SCHEMA = f"""
    bodies array<struct<results: array<map<string, string>>, count: string>>,
    {_SENTINEL} boolean,
    corrupt string
"""

# Spark would read 1.50 as a double and write it back as 1.5, so every numeric value is converted
# to a sentinel-prefixed string before parsing. Each match starts where the previous one ended and
# skips string literals and invalid numbers, so neither changes and malformed pages stay malformed.
_JSON_NUMBER_PATTERN = (
    r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+(?=\s*+[,}\]])"
)
_SKIPPED_TOKEN_PATTERN = (
    rf'[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+"|(?!{_JSON_NUMBER_PATTERN})[0-9.eE+-]++'
)
_NEXT_NUMBER_PATTERN = rf"\G((?:{_SKIPPED_TOKEN_PATTERN})*+)({_JSON_NUMBER_PATTERN})"
_SENTINEL_NUMBER_PATTERN = rf'"?{_SENTINEL}([^"]++)"?'


def read_pages(spark: SparkSession, location: str, dataset: str) -> DataFrame:
    """Read one dataset's pages from a Parquet table of landed pages."""
    return (
        spark.read.schema(SOURCE_PAGES)
        .parquet(location)
        .where(F.col("dataset") == dataset)
    )


def read_page_files(spark: SparkSession, location: str, dataset: str) -> DataFrame:
    """Read a directory of JSON files, one response per file, as the pages of a single download.

    The page ID is a hash of the file path, and the fetch time is the file's modification time.
    """
    files = spark.read.text(location, wholetext=True, recursiveFileLookup=True)
    modified_at = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    return files.select(
        F.xxhash64("_metadata.file_path").alias("page_id"),
        F.xxhash64(F.lit(location)).alias("download_id"),
        F.lit(dataset).alias("dataset"),
        F.get_json_object("value", "$.query.offset")
        .try_cast("long")
        .alias("page_offset"),
        F.lit(200).alias("http_status"),
        F.convert_timezone(None, F.lit("UTC"), modified_at).alias("fetched_at"),
        F.col("value").alias("body"),
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Replace each page's ``body`` with ``problem``, ``records`` and ``announced_records``.

    A page is valid (``problem`` is null) if it has no error status and its body is a JSON object
    whose ``results`` is absent, null or an array of objects. Invalid pages have no records.
    Read the values with ``explode_page_records``, which restores numbers to their original text.
    """
    # Spark stops reading at the end of the first JSON value. Wrap the body to detect trailing
    # text, which keeps the parser from reaching the wrapper's last field.
    tagged_body = F.regexp_replace("body", _NEXT_NUMBER_PATTERN, f'$1"{_SENTINEL}$2"')
    wrapped_body = F.concat(
        F.lit('{"bodies":['), tagged_body, F.lit(f'],"{_SENTINEL}":true}}')
    )
    document = F.from_json(wrapped_body, _WRAPPED_BODY_SCHEMA, _STRICT_JSON_OPTIONS)
    parsed_df = repartition_for_parsing(pages, "page_id").withColumn("parsed", document)

    body = F.get("parsed.bodies", 0)
    is_well_formed = (
        F.col("parsed.corrupt").isNull()
        & F.col("parsed")[_SENTINEL]
        & (F.size("parsed.bodies") == 1)
        & body.isNotNull()
        & (body["results"].isNull() | F.forall(body["results"], F.isnotnull))
    )
    rejection_reason = (
        F.when(F.col("http_status") >= _FIRST_ERROR_STATUS, "error_status")
        .when(F.col("body").isNull(), "no_body")
        .when(is_well_formed, None)
        .otherwise("malformed_body")
    )
    is_valid = F.col("problem").isNull()
    source_count = F.regexp_extract(
        body["count"], rf"^{_SENTINEL}(-?[0-9]+)$", 1
    ).try_cast("long")
    return (
        parsed_df.withColumn("problem", rejection_reason)
        .withColumn("records", F.when(is_valid, body["results"]))
        .withColumn("announced_records", F.when(is_valid, source_count))
        .drop("body", "parsed")
    )


def record_count() -> Column:
    """Return the number of records in a parsed page."""
    return F.coalesce(F.array_size("records"), F.lit(0))


def source_field_names() -> Column:
    """Return a parsed page's original field names, once for each record that has them."""
    return F.flatten(
        F.transform("records", lambda record: F.array_distinct(F.map_keys(record)))
    )


def explode_page_records(
    parsed_df: DataFrame,
    fields: Sequence[str],
    clean: Callable[[Column], Column] = lambda x: x,
) -> DataFrame:
    """Return one row per record, with lineage columns and a string column per normalized field."""
    requested = F.from_json(F.lit(json.dumps(list(fields))), "array<string>")

    def find_indices(names: Column) -> Column:
        return F.transform(
            requested, lambda name: (F.array_position(names, name) - 1).cast("int")
        )

    def get_field_indices(record: Column) -> Column:
        # Wrap the names in a single-element array so they are normalized once, not once per field.
        names = F.transform(F.map_keys(record), normalize_name)
        return F.transform(F.array(names), find_indices)[0]

    def get_value(index: Column) -> Column:
        return F.get(F.map_values("record"), index)

    def is_extra_field(name: Column, _: Column) -> Column:
        return ~F.array_contains(requested, normalize_name(name))

    # Records with the same keys as the first record in their page reuse its field indices.
    first_record = F.get("records", 0)
    indexed_df = parsed_df.withColumns(
        {"names": F.map_keys(first_record), "places": get_field_indices(first_record)}
    )
    has_same_keys = F.map_keys("record") == F.col("names")
    indices = F.when(has_same_keys, F.col("places")).otherwise(
        get_field_indices(F.col("record"))
    )
    # A plain explode would make Spark add an "is not empty" filter that parses every body again.
    explode_expr = F.posexplode_outer("records").alias("position", "record")
    records = indexed_df.select(
        "page_id", "fetched_at", "names", "places", explode_expr
    )

    # One expression looks up all fields, so the plan stays small even for thousands of them.
    raw_values = F.transform(F.transform(indices, get_value), _strip_sentinel)
    extra_fields = F.transform_values(
        F.map_filter("record", is_extra_field), lambda _, text: _strip_sentinel(text)
    )
    cleaned_df = records.where(all_not_null("position")).withColumn(
        "cells", F.transform(raw_values, clean)
    )
    cleaned_df = with_pushdown_barrier(cleaned_df, "cells").withColumn(
        "others", extra_fields
    )
    columns = (
        "others" if name == OTHER_FIELDS else f"cells[{i}]"
        for i, name in enumerate(fields)
    )
    result_df = cleaned_df.selectExpr("page_id", "position + 1", "fetched_at", *columns)
    return result_df.toDF(PAGE_ID, RECORD_NO, FETCHED_AT, *fields)


def _strip_sentinel(value: Column) -> Column:
    stripped = F.regexp_replace(value, _SENTINEL_NUMBER_PATTERN, "$1")
    return F.when(value.contains(_SENTINEL), stripped).otherwise(value)


def raw_type(field: str) -> DataType:
    """Return a field's data type in a raw table."""
    if field == OTHER_FIELDS:
        return MapType(STRING, STRING)
    return DOUBLE if field in NUMERIC_FIELDS else STRING


def raw_schema(fields: Sequence[str]) -> StructType:
    """Return the output schema of ``build_raw_rows``."""
    lineage_cols = {PAGE_ID: LONG, RECORD_NO: INT, FETCHED_AT: TIMESTAMP}
    return make_schema(**lineage_cols, **{field: raw_type(field) for field in fields})


def build_raw_rows(parsed_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Build raw table rows, with missing-value markers as null and score and sample as numbers."""
    return coerce_numbers(
        explode_page_records(parsed_df, fields, null_if_missing), NUMERIC_FIELDS
    )


def with_lowercase_names(records: DataFrame) -> DataFrame:
    """Lowercase column names and replace hyphens with underscores (``page-id`` to ``page_id``)."""
    return records.toDF(*(name.lower().replace("-", "_") for name in records.columns))


def rejected_pages(parsed_df: DataFrame) -> DataFrame:
    """Return invalid pages with their rejection reason and the metadata needed to refetch them."""
    rejected_df = with_pushdown_barrier(parsed_df, "problem").where(
        all_not_null("problem")
    )
    return rejected_df.withColumnRenamed("problem", "reason").select(
        *REJECTED_PAGES.names
    )
