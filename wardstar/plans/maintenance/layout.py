"""Optimize the fact table's file layout for loads and reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.sources.warehouse import Warehouse


def compact_facts(warehouse: Warehouse) -> DataFrame:
    """Compact the fact table, sorted by period, and return each year's fact count and date range.

    Every load writes its own files, and late-arriving results make each file span many months.
    Sorting enables file skipping for loads and reports that only read a few months. The unique
    key is part of the sort order so that a skewed date can be split across many files.
    """
    warehouse.facts.compact()
    facts = warehouse.facts.read()
    return facts.groupBy(F.year("period_start").alias("year")).agg(
        F.count("*").alias("fact_count"),
        F.min("period_start").alias("first_start"),
        F.max("period_start").alias("last_start"),
    )
