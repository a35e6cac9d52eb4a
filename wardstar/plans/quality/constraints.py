"""Validate the star schema's key, not-null and length constraints, which Parquet doesn't enforce."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.operators.columns import union_all
from wardstar.operators.joins import anti_join_aggregate
from wardstar.plans.star import Star
from wardstar.schemas import MAX_LENGTHS, string_columns

PRIMARY_KEYS = {
    "dim_hospital": "hospital_key",
    "dim_diagnosis": "diagnosis_key",
    "fact_encounters": "encounter_key",
}
NATURAL_KEYS = {"dim_hospital": "provider_id", "dim_diagnosis": "measure_id"}


def constraint_violations(star: Star) -> DataFrame:
    """Count the rows that violate each constraint. A row may violate more than one.

    Row-level checks share one scan per table. Key checks pre-aggregate row counts per value, so
    a skewed key, even one shared by a third of the rows, costs no more than any other.
    """
    checks = [
        _check_uniqueness(star, table, key, "primary_key")
        for table, key in PRIMARY_KEYS.items()
    ]
    for table, key in NATURAL_KEYS.items():
        length_rules = {
            (name, "max_length"): F.length(name) > MAX_LENGTHS[name]
            for name in string_columns(star.tables[table].schema)
        }
        checks += [
            _check_uniqueness(star, table, key, "unique"),
            _check_row_rules(
                star, table, {(key, "not_null"): F.isnull(key), **length_rules}
            ),
            _check_foreign_key(star, table),
        ]
    date_key = F.col("date_key")
    is_orphan_date = date_key.isNotNull() & ~star.calendar.holds(date_key)
    checks.append(
        _check_row_rules(
            star, "fact_encounters", {("date_key", "foreign_key"): is_orphan_date}
        )
    )
    return union_all(checks)


def _violation_columns(
    table: str, column: str, rule: str, violations: Column
) -> list[Column]:
    return [
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit(rule).alias("rule"),
        F.coalesce(violations, F.lit(0)).alias("violations"),
    ]


def _check_row_rules(
    star: Star, table: str, rules: Mapping[tuple[str, str], Column]
) -> DataFrame:
    results = [
        F.struct(*_violation_columns(table, column, rule, F.count_if(is_violation)))
        for (column, rule), is_violation in rules.items()
    ]
    return (
        star.tables[table]
        .select(F.array(*results).alias("all"))
        .select(F.inline("all"))
    )


def _check_uniqueness(star: Star, table: str, key: str, rule: str) -> DataFrame:
    """Count rows with a duplicate key. Nulls violate a primary key but not a unique constraint."""
    is_violation = F.when(F.isnull(key), rule == "primary_key").otherwise(
        F.col("count") > 1
    )
    counts = star.tables[table].groupBy(key).count()
    return counts.where(is_violation).select(
        *_violation_columns(table, key, rule, F.sum("count"))
    )


def _check_foreign_key(star: Star, dimension: str) -> DataFrame:
    key = PRIMARY_KEYS[dimension]
    fact_counts = star.having(key).facts.groupBy(key).count()
    orphans = anti_join_aggregate(fact_counts, star.tables[dimension], [key])
    return orphans.select(
        *_violation_columns("fact_encounters", key, "foreign_key", F.sum("count"))
    )
