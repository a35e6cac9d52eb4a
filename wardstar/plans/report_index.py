"""Registry of the reports, audits and models that only require a ``Star``, keyed by name."""

from collections.abc import Callable
from functools import partial
from inspect import signature

from pyspark.sql import DataFrame

from wardstar.plans.models.adjusted_scores import adjusted_scores
from wardstar.plans.models.length_of_stay import predict_length_of_stay
from wardstar.plans.models.peer_groups import peer_groups
from wardstar.plans.models.readmission_risk import predict_readmission_risk
from wardstar.plans.models.volume_forecast import forecast_volume
from wardstar.plans.quality import constraints, coverage, gate
from wardstar.plans.reports import (
    approximate,
    dashboard,
    measures,
    monitoring,
    rollups,
    scorecards,
    trends,
)
from wardstar.plans.reports.views import KPI_VIEWS, kpi_view

_FUNCTIONS = (
    trends.readmission_yoy_by_state,
    trends.los_top_measures,
    trends.cauti_rolling_avg,
    trends.volume_mom_growth,
    trends.kpi_restatement_by_load,
    measures.headline_kpis,
    measures.avg_readmission,
    measures.yearly_measures,
    measures.readmission_by_year,
    measures.readmission_year_to_date,
    measures.rolling_cauti,
    scorecards.hospital_scorecard,
    scorecards.scorecard_percentile_tails,
    scorecards.scorecard_top_bottom,
    scorecards.los_vs_readmission,
    scorecards.standardized_scorecard,
    scorecards.excess_readmissions,
    dashboard.readmission_matrix,
    dashboard.cauti_top_bottom,
    dashboard.volume_decomposition,
    dashboard.hospital_detail,
    dashboard.busiest_hospital_detail,
    monitoring.cauti_drift_alerts,
    monitoring.peak_bed_demand,
    rollups.category_kpis,
    rollups.fiscal_quarter_kpis,
    rollups.kpi_cube,
    rollups.prorated_monthly_volume,
    approximate.score_quantiles,
    approximate.scorecard_tails,
    gate.gate_by_state,
    constraints.constraint_violations,
    coverage.namesake_hospitals,
    coverage.reporting_gaps,
    coverage.reporting_delays,
    adjusted_scores,
    peer_groups,
    predict_length_of_stay,
    predict_readmission_risk,
    forecast_volume,
)

REPORTS: dict[str, Callable[..., DataFrame]] = {
    **{name: partial(kpi_view, name=name) for name in KPI_VIEWS},
    **{function.__name__: function for function in _FUNCTIONS},
}

# Reports that also accept a ``by`` parameter for grouping by hospital columns.
GROUPED_REPORTS = [
    name for name, report in REPORTS.items() if "by" in signature(report).parameters
]
