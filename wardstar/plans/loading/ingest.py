"""Ingest landed JSON pages into raw tables, inferring the columns from the records."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardstar.functions.parsing import normalize_name
from wardstar.operators.columns import union_all
from wardstar.schemas import expected_fields
from wardstar.scratch import materialize, scratch_scope
from wardstar.session import run_concurrently
from wardstar.sources import pages
from wardstar.sources.table import Table
from wardstar.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PageReader = Callable[[SparkSession, str, str], DataFrame]


class IngestError(ValueError):
    """Raised when a dataset is rejected. Its raw table is left unchanged."""


@dataclass(frozen=True)
class IngestResult:
    """Summary of one dataset's load. ``fields`` are the normalized names found in its records."""

    dataset: str
    page_count: int
    rejected_pages: int
    row_count: int
    fields: Sequence[str]


def raw_table(warehouse: Warehouse, dataset: str) -> Table:
    """Return the table of cleaned records from a dataset's latest load, with source page ids."""
    return warehouse.raw(dataset.upper())


def rejects_table(warehouse: Warehouse, dataset: str) -> Table:
    """Return the table of pages rejected by the latest load, with ``page_id`` and ``reason``."""
    return warehouse.raw(f"{dataset.upper()}_REJECTS")


def ingest_datasets(
    warehouse: Warehouse,
    locations: Mapping[str, str],
    fail_on_bad_page: bool = False,
    reader: PageReader = pages.read_pages,
) -> list[IngestResult]:
    """Overwrite the raw table of each dataset in ``locations`` from its landed pages."""
    spark = warehouse.spark
    tasks = [
        partial(
            ingest_pages,
            warehouse,
            dataset,
            reader(spark, path, dataset),
            fail_on_bad_page,
        )
        for dataset, path in locations.items()
    ]
    return run_concurrently(spark, tasks)


@scratch_scope()
def ingest_pages(
    warehouse: Warehouse,
    dataset: str,
    landed: DataFrame,
    fail_on_bad_page: bool = False,
    fields: Sequence[str] | None = None,
) -> IngestResult:
    """Overwrite a raw table with the records from valid pages, and quarantine invalid pages.

    The table gets a column for each of ``fields``, defaulting to all fields found in any record.
    Each page body is parsed once, and the rejects, schema and rows are derived from that result.
    """
    observation = Observation()
    parsed_pages = materialize(
        pages.parse_pages(landed).observe(observation, F.count("*").alias("pages"))
    )

    rejects = rejects_table(warehouse, dataset)
    rejected_count = rejects.replace(pages.rejected_pages(parsed_pages))
    if rejected_count:
        message = f"{dataset}: {rejected_count} bad page(s), listed in {rejects.contents().paths[0]}"
        if fail_on_bad_page:
            raise IngestError(message)
        log.warning(message)

    fields = _collect_field_names(parsed_pages) if fields is None else fields
    row_count = raw_table(warehouse, dataset).replace(
        pages.build_raw_rows(parsed_pages, fields)
    )
    log.info("%s: loaded %d rows with %d columns", dataset, row_count, len(fields))
    return IngestResult(
        dataset, observation.get["pages"], rejected_count, row_count, fields
    )


def _collect_field_names(parsed_pages: DataFrame) -> list[str]:
    source_names = parsed_pages.select(
        F.explode(F.array_distinct(pages.source_field_names())).alias("name")
    )
    normalized_names = source_names.select(normalize_name(F.col("name"))).distinct()
    return sorted(name for (name,) in normalized_names.collect())


def build_ingest_report(
    warehouse: Warehouse, results: Sequence[IngestResult]
) -> DataFrame:
    """Return one row per load with its page counts and its table's size and non-null cell count."""

    def summarize_load(result: IngestResult) -> DataFrame:
        df = raw_table(warehouse, result.dataset).read()
        df = df.drop(pages.PAGE_ID, pages.RECORD_NO, pages.FETCHED_AT)
        aliases = [f"cell_{index}" for index in range(len(result.fields))]
        null_flags = F.expr(
            f"array(true{''.join(f', {alias} IS NULL' for alias in aliases)})"
        )
        df = df.toDF(*aliases).select(
            F.array_size(F.array_remove(null_flags, True)).alias("filled")
        )
        return df.select(
            F.lit(result.dataset.upper()).alias("table_name"),
            F.lit(result.page_count).cast("long").alias("page_count"),
            F.lit(result.rejected_pages).cast("long").alias("rejected_pages"),
            F.count("*").alias("row_count"),
            F.lit(len(result.fields)).alias("column_count"),
            F.zeroifnull(F.sum("filled")).alias("filled_cells"),
        )

    return union_all(map(summarize_load, results))


def read_ingested_rows(warehouse: Warehouse, dataset: str) -> DataFrame:
    """Read a raw table's expected fields and ``fetched_at``, with lowercase column names.

    A field missing from every record is omitted, so a load that requires it fails instead of
    overwriting existing values with nulls. It is added as a null column only if the table is empty.
    """
    df = raw_table(warehouse, dataset).read()
    add_missing_columns = (
        not set(expected_fields(dataset)) <= set(df.columns) and df.isEmpty()
    )
    columns = []
    for name in expected_fields(dataset):
        if name in df.columns:
            columns.append(F.col(name))
        elif add_missing_columns:
            columns.append(F.lit(None).cast(pages.raw_type(name)).alias(name))
    return pages.with_lowercase_names(df.select(*columns, pages.FETCHED_AT))
