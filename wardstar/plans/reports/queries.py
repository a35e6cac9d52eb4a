"""Report entry points. Each runs against the star schema stored in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from wardstar.functions.clinical import READMISSION
from wardstar.plans.loading.star_schema import fill_calendar
from wardstar.plans.reports import (
    approximate,
    dashboard,
    exports,
    measures,
    monitoring,
    rollups,
    scorecards,
    trends,
    views,
)
from wardstar.plans.star import Star
from wardstar.scratch import scratch_folder
from wardstar.sources.inputs import read_input
from wardstar.sources.warehouse import Warehouse


def _new_export_path(spark: SparkSession) -> str:
    return f"{scratch_folder(spark)}/export"


def wide_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all facts joined to the hospital, measure and date dimensions."""
    return exports.denormalize_facts(Star.read(spark, data_dir))


def readmission_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts for readmission measures."""
    star = Star.read(spark, data_dir)
    return star.in_category(READMISSION).facts.select(*star.facts.columns)


def vw_readmission_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly readmission rate and case count per hospital name."""
    return views.kpi_view(Star.read(spark, data_dir), "vw_readmission_rate")


def vw_avg_los(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarterly mean length of stay per hospital name and measure."""
    return views.kpi_view(Star.read(spark, data_dir), "vw_avg_los")


def vw_cauti_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly CAUTI index and patient days per hospital name."""
    return views.kpi_view(Star.read(spark, data_dir), "vw_cauti_index")


def vw_encounter_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly encounters, cases and mean score per hospital name and type."""
    return views.kpi_view(Star.read(spark, data_dir), "vw_encounter_volume")


def refresh_kpi_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the four KPI views twice, then query each by name and summarize it."""
    warehouse = Warehouse.sandbox(spark, data_dir)
    fill_calendar(warehouse)
    views.refresh_kpi_views(warehouse)
    views.refresh_kpi_views(warehouse)
    return views.summarize_views(warehouse)


def readmission_yoy_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's yearly readmission rate with the previous reported year."""
    return trends.readmission_yoy_by_state(Star.read(spark, data_dir))


def los_top_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten measures by mean length of stay for each hospital type."""
    return trends.los_top_measures(Star.read(spark, data_dir))


def cauti_rolling_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's monthly CAUTI index and rolling average over three reported months."""
    return trends.cauti_rolling_avg(Star.read(spark, data_dir))


def volume_mom_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly encounters per region, with growth over the previous reported month."""
    return trends.volume_mom_growth(Star.read(spark, data_dir))


def kpi_restatement_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's KPIs as of each load month."""
    return trends.kpi_restatement_by_load(Star.read(spark, data_dir))


def measure_avg_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readmission measure by region and year, weighting hospital names equally."""
    return measures.avg_readmission(Star.read(spark, data_dir), ["region", "year"])


def measure_readmission_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's year-to-date readmission rate with the same month a year earlier."""
    return measures.readmission_year_to_date(Star.read(spark, data_dir), ["region"])


def measure_cauti_rolling_3m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's mean CAUTI index over facts in a rolling three-calendar-month window."""
    return measures.rolling_cauti(Star.read(spark, data_dir), ["state"]).drop(
        "monthly_index"
    )


def executive_kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four headline KPIs for the executive summary."""
    return measures.headline_kpis(Star.read(spark, data_dir))


def kpis_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four headline KPIs per state."""
    return measures.headline_kpis(Star.read(spark, data_dir), ["state"])


def readmission_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the national yearly readmission rate with the previous calendar year."""
    return measures.readmission_by_year(Star.read(spark, data_dir))


def cauti_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national monthly CAUTI index and its three-month rolling average."""
    return measures.rolling_cauti(Star.read(spark, data_dir)).drop("fact_count")


def hospital_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per hospital with its composite score, volume and three clinical KPIs."""
    return scorecards.hospital_scorecard(Star.read(spark, data_dir))


def scorecard_percentile_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hospitals in the top and bottom deciles by composite score."""
    return scorecards.scorecard_percentile_tails(Star.read(spark, data_dir))


def scorecard_top_bottom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten hospitals by composite score."""
    return scorecards.scorecard_top_bottom(Star.read(spark, data_dir))


def los_vs_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hospital's mean length of stay and mean readmission rate for a scatter plot."""
    return scorecards.los_vs_readmission(Star.read(spark, data_dir))


def standardized_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scores per hospital and category, with measures standardized to a common scale."""
    return scorecards.standardized_scorecard(Star.read(spark, data_dir))


def excess_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hospitals whose readmissions differ significantly from national rates."""
    return scorecards.excess_readmissions(Star.read(spark, data_dir))


def readmission_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean readmission rates to one row per hospital and one column per year."""
    return dashboard.readmission_matrix(Star.read(spark, data_dir))


def cauti_top_bottom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten hospitals by CAUTI index."""
    return dashboard.cauti_top_bottom(Star.read(spark, data_dir))


def volume_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up encounters by region, state and hospital, including the grand total."""
    return dashboard.volume_decomposition(Star.read(spark, data_dir))


def hospital_drill_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly volume by measure for each region's busiest hospital."""
    return dashboard.busiest_hospital_detail(Star.read(spark, data_dir))


def row_level_security(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline KPIs for each report user, restricted to their granted regions."""
    grants = read_input(spark, data_dir, "user_regions")
    return dashboard.kpis_by_user(Star.read(spark, data_dir), grants)


def fiscal_quarter_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regional KPIs by fiscal quarter."""
    return rollups.fiscal_quarter_kpis(Star.read(spark, data_dir))


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline KPIs for every combination of region, hospital type and year."""
    return rollups.kpi_cube(Star.read(spark, data_dir))


def prorated_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly encounters per region, prorating each fact over its reporting period."""
    return rollups.prorated_monthly_volume(Star.read(spark, data_dir))


def approx_hospital_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sketches of the reporting hospitals and use them to estimate distinct counts."""
    sketches = Warehouse.sandbox(spark).analytics("hospital_sketches")
    sketches.replace(approximate.build_hospital_sketches(Star.read(spark, data_dir)))
    return approximate.estimate_hospital_counts(sketches.read())


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate 10th, 50th and 90th percentile scores per measure and year."""
    return approximate.score_quantiles(Star.read(spark, data_dir))


def approx_scorecard_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hospitals in the approximate top and bottom deciles by composite score."""
    return approximate.scorecard_tails(Star.read(spark, data_dir))


def ordered_scorecard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full hospital ranking to a scratch directory and read it back."""
    return exports.export_league_table(
        Star.read(spark, data_dir), _new_export_path(spark)
    )


def export_wide_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export denormalized facts to a scratch directory, partitioned by year, and read them back."""
    return exports.export_wide_facts(
        Star.read(spark, data_dir), _new_export_path(spark)
    )


def export_dashboard_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dashboard dataset by region to a scratch directory and count the rows written."""
    return exports.export_dashboard_dataset(
        Star.read(spark, data_dir), _new_export_path(spark)
    )


def measures_on_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three yearly dashboard measures by region, by state and by hospital."""
    group_columns = ["region", "state", "provider_id"]
    return measures.yearly_measures_by_attributes(
        Star.read(spark, data_dir), group_columns
    )


def cauti_drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a CUSUM control chart per hospital that flags a persistently high CAUTI index."""
    return monitoring.cauti_drift_alerts(Star.read(spark, data_dir))


def peak_bed_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hospital's yearly bed days and its mean and peak daily bed demand."""
    return monitoring.peak_bed_demand(Star.read(spark, data_dir))
