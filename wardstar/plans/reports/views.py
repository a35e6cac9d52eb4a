"""The four KPI views used by SQL clients and the dashboard import.

They are written in SQL because the catalog stores views as text. They group by hospital name, so
hospitals with the same name share rows. A view has nearly as many rows as the fact table, so
map-side aggregation would fill a task's memory for little benefit. The facts are therefore shuffled
once, without string columns, and aggregated in the partitions used for the hospital join. Only the
totals of same-name hospitals are shuffled again, to join to their shared name in the same way.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.functions.clinical import INFECTION, READMISSION
from wardstar.operators.columns import union_all
from wardstar.operators.sizing import grouping_tasks
from wardstar.plans.star import Star
from wardstar.sources.warehouse import Warehouse

# The output column that holds the ``split_by`` value in a split view.
SPLIT_COLUMN = "split_value"

# Skewed hospital keys (``busy``) are salted, with one bucket (``piece``) per roughly 10,000 facts.
# The salt is derived from the quarter, so no view row spans two buckets. The sample that detects
# skew affects only partitioning. It selects facts by a hash of their key, so both sides of a join
# and every retried task agree on the buckets. The sort-merge join keeps each hospital's rows
# together, which keeps exported files small.
#
# Same-name hospitals (``namesakes``) are identified by their smallest key and pool their buckets.
# Bucket numbers start from a hash of the name, which keeps two names separate even if a faulty
# dimension lists that key under both. Duplicate names are found with an aggregation and a hash
# join, since a window would hold an entire hospital chain in one task's memory.
_VIEW_SQL_TEMPLATE = """
WITH busy AS (
    SELECT hospital_key, least(count(*) DIV 100, 64) AS pieces
    FROM {{facts}}
    WHERE pmod(xxhash64(encounter_key), 100) = 0 AND hospital_key IS NOT NULL
    GROUP BY hospital_key
    HAVING pieces > 1
),
periods AS (
    SELECT date_key, year * 10000 + ({first_month}) * 100 + 1 AS first_day,
           year * 4 + quarter AS quarter_number
    FROM {{dates}}
),
dealt_facts AS (
    SELECT /*+ BROADCAST(periods, busy), REPARTITION({tasks} hospital_key, piece) */
           hospital_key, coalesce(quarter_number % pieces, 0) AS piece,
           first_day AS date_key, diagnosis_key,
           score, sample_size, readmission_rate, avg_los_days, cauti_index, encounter_volume
    FROM {{facts}}
    {of_category}
    JOIN periods USING (date_key)
    LEFT JOIN busy USING (hospital_key)
),
named AS (
    SELECT {deal_names} hospital_key, struct({hospital_columns}) AS full_hospital_name
    FROM (SELECT {split} * FROM {{hospitals}})
    WHERE hospital_key IS NOT NULL
),
sized AS (
    SELECT /*+ BROADCAST(busy) */ hospital_key, full_hospital_name, coalesce(pieces, 1) AS pieces
    FROM named
    LEFT JOIN busy USING (hospital_key)
),
shared_names AS (
    SELECT full_hospital_name, min(hospital_key) AS name_key,
           hash(to_json(full_hospital_name)) * 64L AS first_piece,
           least(sum(pieces), 64) AS pooled_pieces
    FROM sized
    GROUP BY full_hospital_name
    HAVING count(*) > 1
),
hospital_pieces AS (
    SELECT /*+ SHUFFLE_HASH(shared_names) */
           *, name_key IS NOT NULL AS has_namesake, explode(sequence(0, pieces - 1)) AS piece
    FROM sized
    LEFT JOIN shared_names USING (full_hospital_name)
),
name_pieces AS (
    SELECT *, explode(sequence(first_piece, first_piece + pooled_pieces - 1)) AS name_piece
    FROM shared_names
),
namesake_totals AS (
    SELECT /*+ BROADCAST(periods), SHUFFLE_HASH(hospital_pieces) {deal_namesakes} */
           name_key, first_piece + quarter_number % pooled_pieces AS name_piece,
           hospital_key, piece, date_key, {measure_key} {totals}
    FROM dealt_facts
    JOIN periods USING (date_key)
    JOIN hospital_pieces USING (hospital_key, piece)
    WHERE has_namesake
    GROUP BY ALL
),
name_periods AS (
    SELECT name_key, name_piece, date_key, {measure_column} {pooled_figures}
    FROM namesake_totals {with_measure}
    GROUP BY ALL
),
hospital_periods AS (
    SELECT hospital_key, piece, date_key, {measure_column} {figures}
    FROM dealt_facts {with_measure}
    GROUP BY ALL
)
SELECT /*+ BROADCAST(calendar), MERGE(hospital_pieces) */
       full_hospital_name.*, {measure_column} {period_columns}, {figure_names}
FROM hospital_periods
JOIN {{dates}} AS calendar USING (date_key)
JOIN hospital_pieces USING (hospital_key, piece)
WHERE NOT has_namesake
UNION ALL
SELECT /*+ BROADCAST(calendar), MERGE(name_pieces) */
       full_hospital_name.*, {measure_column} {period_columns}, {figure_names}
FROM name_periods
JOIN {{dates}} AS calendar USING (date_key)
JOIN name_pieces USING (name_key, name_piece)
"""


@dataclass(frozen=True)
class Metric:
    """A SQL aggregate over facts, and its equivalent over per-hospital partial ``totals``."""

    of_facts: str
    of_totals: str
    totals: Sequence[str] = ()


def _sum(column: str) -> Metric:
    return Metric(
        f"sum({column})", f"sum({column}_sum)", [f"sum({column}) AS {column}_sum"]
    )


def _mean_metric(column: str) -> Metric:
    totals = [f"sum({column}) AS {column}_sum", f"count({column}) AS {column}_count"]
    return Metric(
        f"avg({column})", f"try_divide(sum({column}_sum), sum({column}_count))", totals
    )


_HOSPITAL_COUNT = Metric("count(DISTINCT hospital_key)", "count(DISTINCT hospital_key)")


@dataclass(frozen=True)
class KpiView:
    """The grouping columns and metrics that define a KPI view.

    Attributes:
        figures: The metrics to compute, keyed by output column name.
        category: The measure category to filter on, if any.
        by_measure: Whether to also group by measure name.
    """

    hospital_columns: Sequence[str]
    period_columns: Sequence[str]
    figures: Mapping[str, Metric]
    kpi_column: str
    cases_column: str = "total_cases"
    category: str | None = None
    by_measure: bool = False

    @property
    def is_monthly(self) -> bool:
        return "month_name" in self.period_columns

    def sql(
        self,
        tasks: int | None = None,
        split_by: str | None = None,
        name_tasks: int | None = None,
    ) -> str:
        """Build the view's query, with placeholders for its table names.

        ``tasks`` is the partition count for aggregating facts, and ``name_tasks`` is the partition
        count for finding duplicate hospital names.
        """
        subquery = f"(SELECT diagnosis_key FROM {{measures}} WHERE category = '{self.category}')"
        split_cols = [SPLIT_COLUMN] if split_by else []
        hint_args = (
            f"{name_tasks}, full_hospital_name" if name_tasks else "full_hospital_name"
        )
        metrics = self.figures.items()
        return _VIEW_SQL_TEMPLATE.format(
            tasks=f"{tasks}," if tasks else "",
            deal_names=(
                f"/*+ REPARTITION({hint_args}) */" if tasks or name_tasks else ""
            ),
            deal_namesakes=(
                f", REPARTITION({tasks}, name_key, name_piece)" if tasks else ""
            ),
            split=f"`{split_by}` AS {SPLIT_COLUMN}," if split_by else "",
            hospital_columns=", ".join([*split_cols, *self.hospital_columns]),
            period_columns=", ".join(self.period_columns),
            first_month="month" if self.is_monthly else "quarter * 3 - 2",
            of_category=(
                f"JOIN {subquery} USING (diagnosis_key)" if self.category else ""
            ),
            with_measure=(
                "JOIN {measures} USING (diagnosis_key)" if self.by_measure else ""
            ),
            measure_column="measure_name," if self.by_measure else "",
            measure_key="diagnosis_key," if self.by_measure else "",
            figures=", ".join(
                f"{metric.of_facts} AS {name}" for name, metric in metrics
            ),
            totals=", ".join(total for _, metric in metrics for total in metric.totals),
            pooled_figures=", ".join(
                f"{metric.of_totals} AS {name}" for name, metric in metrics
            ),
            figure_names=", ".join(self.figures),
        )


KPI_VIEWS = {
    "vw_readmission_rate": KpiView(
        ("hospital_name", "state", "region"),
        ("year", "month_name", "quarter"),
        {
            "avg_readmission_rate": _mean_metric("readmission_rate"),
            "total_cases": _sum("sample_size"),
            "hospital_count": _HOSPITAL_COUNT,
        },
        kpi_column="avg_readmission_rate",
        category=READMISSION,
    ),
    "vw_avg_los": KpiView(
        ("hospital_name", "state", "hospital_type"),
        ("year", "quarter"),
        {
            "avg_length_of_stay": _mean_metric("avg_los_days"),
            "total_cases": _sum("sample_size"),
        },
        kpi_column="avg_length_of_stay",
        by_measure=True,
    ),
    # Patient days cover every infection measure, while the index covers only catheter infections.
    "vw_cauti_index": KpiView(
        ("hospital_name", "state", "region"),
        ("year", "month_name"),
        {
            "avg_cauti_index": _mean_metric("cauti_index"),
            "total_patient_days": _sum("sample_size"),
        },
        kpi_column="avg_cauti_index",
        cases_column="total_patient_days",
        category=INFECTION,
    ),
    "vw_encounter_volume": KpiView(
        ("hospital_name", "state", "region", "hospital_type"),
        ("year", "month", "month_name", "quarter"),
        {
            "total_encounters": _sum("encounter_volume"),
            "total_cases": _sum("sample_size"),
            "avg_quality_score": _mean_metric("score"),
        },
        kpi_column="avg_quality_score",
    ),
}


def kpi_view(star: Star, name: str, split_by: str | None = None) -> DataFrame:
    """Compute one KPI view over the given star schema.

    If ``split_by`` names a hospital column, the view is computed separately for each of its
    values, and that value is returned in the first column, ``SPLIT_COLUMN``.
    """
    tasks = grouping_tasks(star.facts, star.hospitals)
    return star.spark.sql(
        KPI_VIEWS[name].sql(tasks, split_by, name_tasks=grouping_tasks(star.hospitals)),
        facts=star.facts,
        hospitals=star.hospitals,
        measures=star.measures,
        dates=star.calendar.dimension(star.spark),
    )


def all_kpi_views(star: Star, split_by: str | None = None) -> dict[str, DataFrame]:
    """Compute all four KPI views. Each reads only the fact columns it needs."""
    return {name: kpi_view(star, name, split_by) for name in KPI_VIEWS}


def refresh_kpi_views(warehouse: Warehouse) -> dict[str, str]:
    """Create or replace the views in the catalog and return their qualified names.

    The views aren't materialized, so they reflect later loads. No file is written or changed.
    Their partition counts are based on the current table sizes.
    """
    warehouse.create_namespaces()
    tables = {
        "facts": warehouse.facts,
        "hospitals": warehouse.hospitals,
        "measures": warehouse.measures,
        "dates": warehouse.dates,
    }
    for table in tables.values():
        table.register()
    table_names = {
        placeholder: table.catalog_name for placeholder, table in tables.items()
    }
    view_names = {name: warehouse.analytics(name).catalog_name for name in KPI_VIEWS}
    tasks = grouping_tasks(*map(warehouse.spark.table, table_names.values()))
    name_tasks = grouping_tasks(warehouse.spark.table(table_names["hospitals"]))
    for name, view in KPI_VIEWS.items():
        query = view.sql(tasks, name_tasks=name_tasks).format(**table_names)
        warehouse.spark.sql(f"CREATE OR REPLACE VIEW {view_names[name]} AS {query}")
    return view_names


def summarize_views(warehouse: Warehouse) -> DataFrame:
    """Return each view's row count, case total and mean KPI, queried through the catalog."""
    return union_all(
        warehouse.spark.table(warehouse.analytics(name).catalog_name).select(
            F.lit(name).alias("view_name"),
            F.count("*").alias("row_count"),
            F.sum(view.cases_column).alias("case_total"),
            F.avg(view.kpi_column).alias("kpi_mean"),
        )
        for name, view in KPI_VIEWS.items()
    )
