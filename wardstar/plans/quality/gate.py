"""Data quality gate: row count checks that run in order and stop at the first failure."""

import logging
import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.plans.star import Star

log = logging.getLogger(__name__)

# Minimum plausible row counts for the star schema tables.
MIN_HOSPITALS = 100
MIN_MEASURES = 10
MIN_FACTS = 500

_COMPARISONS = {">=": operator.ge, "==": operator.eq}


@dataclass(frozen=True)
class Check:
    """A threshold check on the number of rows in a table that match the SQL predicate ``where``."""

    label: str
    table: str
    threshold: int
    comparison: str = ">="
    where: str = "true"

    def observe(self, star: Star) -> Column:
        """Return the count as a scalar subquery. Spark merges a table's subqueries into one scan."""
        return star.tables[self.table].select(F.count_if(F.expr(self.where))).scalar()

    def is_met_by(self, observed: Column) -> Column:
        return _COMPARISONS[self.comparison](observed, self.threshold)


SIZE_CHECKS = (
    Check("dim_hospital row count", "dim_hospital", MIN_HOSPITALS),
    Check("dim_diagnosis row count", "dim_diagnosis", MIN_MEASURES),
    Check("fact_encounters row count", "fact_encounters", MIN_FACTS),
)
KEY_CHECKS = (
    Check(
        "Null hospital_key check", "fact_encounters", 0, "==", "hospital_key IS NULL"
    ),
)
DAILY_CHECKS = SIZE_CHECKS + KEY_CHECKS


class QualityGateError(RuntimeError):
    """Raised when a data quality check fails."""


@dataclass(frozen=True)
class GateResult:
    """The number of checks that passed before the first failure, and its message, if any."""

    passed_count: int
    failure: str | None

    def raise_if_failed(self) -> None:
        if self.failure:
            raise QualityGateError(self.failure)


def build_gate_report(
    star: Star, checks: Sequence[Check] = DAILY_CHECKS, stop_at_failure: bool = True
) -> DataFrame:
    """Return one row per check with a status of ``passed``, ``failed`` or ``skipped``.

    Checks after the first failure are skipped if ``stop_at_failure`` is set.
    """
    counts = star.spark.range(1, numPartitions=1).select(
        F.array(*(check.observe(star) for check in checks)).alias("counts")
    )
    result_structs = []
    should_run = F.lit(True)
    for index, check in enumerate(checks):
        observed = F.col("counts")[index]
        passed = check.is_met_by(observed)
        result_structs.append(
            F.struct(
                F.lit(index + 1).alias("check_no"),
                F.lit(check.label).alias("label"),
                F.lit(check.comparison).alias("comparison"),
                F.lit(check.threshold).cast("long").alias("threshold"),
                F.when(should_run, observed).alias("observed"),
                F.when(~should_run, "skipped")
                .when(passed, "passed")
                .otherwise("failed")
                .alias("status"),
            )
        )
        if stop_at_failure:
            should_run &= passed
    return counts.select(F.inline(F.array(*result_structs)))


def run_gate(star: Star, checks: Sequence[Check] = DAILY_CHECKS) -> GateResult:
    """Run the checks and log each with its observed and expected value."""
    passed_count, failure = 0, None
    for row in build_gate_report(star, checks).collect():
        message = f"{row.label}: counted {row.observed}, needs {row.comparison} {row.threshold}"
        log.info("%s (%s)", message, row.status)
        passed_count += row.status == "passed"
        if row.status == "failed":
            failure = message
    return GateResult(passed_count, failure)


def enforce_gate(star: Star, checks: Sequence[Check] = DAILY_CHECKS) -> None:
    """Raise ``QualityGateError`` with the label and count of the first failed check, if any."""
    run_gate(star, checks).raise_if_failed()


def gate_by_state(star: Star) -> DataFrame:
    """Apply the minimum row counts per state to find low coverage masked by national totals."""
    measures = star.measures.select("diagnosis_key", "measure_id")
    fact_counts = (
        star.totals(["state", "diagnosis_key"])
        .join(measures, "diagnosis_key", "left")
        .select("state", "measure_id", "fact_count")
    )
    state_counts = (
        star.hospitals.select("state", "hospital_key")
        .unionByName(fact_counts, allowMissingColumns=True)
        .groupBy("state")
        .agg(
            F.count("hospital_key").alias("hospital_count"),
            F.count("measure_id").alias("measure_count"),
            F.coalesce(F.sum("fact_count"), F.lit(0)).alias("fact_count"),
        )
    )
    first_failure = (
        F.when(F.col("hospital_count") < MIN_HOSPITALS, "hospitals")
        .when(F.col("measure_count") < MIN_MEASURES, "measures")
        .when(F.col("fact_count") < MIN_FACTS, "facts")
    )
    return state_counts.withColumns(
        {"first_failure": first_failure, "passed": first_failure.isNull()}
    )
