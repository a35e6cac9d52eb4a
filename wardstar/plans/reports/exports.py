"""File exports for tools outside the warehouse.

Each export replaces the previous one only once it is complete, so consumers read the same path
every day and never see partial output. A failed export leaves the previous one unchanged.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.folders import Folder, publication
from wardstar.functions.dates import day_attributes, fiscal_period, date_from_key
from wardstar.functions.parsing import all_not_null
from wardstar.operators.columns import union_all
from wardstar.plans.reports.scorecards import rank_hospitals
from wardstar.plans.reports.views import KPI_VIEWS, SPLIT_COLUMN, all_kpi_views
from wardstar.plans.star import Star
from wardstar.scratch import scratch_scope, write_parquet
from wardstar.session import run_concurrently

_REGION_PARTITION_COLUMN = "for_region"


def denormalize_facts(star: Star) -> DataFrame:
    """Flatten the star schema into one row per fact that matches all three dimensions."""
    hospital_cols = ["provider_id", "hospital_name", "state", "region", "hospital_type"]
    measure_cols = ["measure_id", "category"]
    full_date = date_from_key(F.col("date_key"))
    fiscal_year, _ = fiscal_period(full_date)
    facts = (
        star.dated().with_measures(*measure_cols).with_hospitals(*hospital_cols).facts
    )
    return facts.select(
        "encounter_key",
        *hospital_cols,
        *measure_cols,
        full_date.alias("full_date"),
        "year",
        fiscal_year,
        "score",
        "sample_size",
        "readmission_rate",
        "avg_los_days",
        "cauti_index",
        "encounter_volume",
    )


@scratch_scope()
def export_wide_facts(star: Star, destination: str) -> DataFrame:
    """Publish the output of ``denormalize_facts`` partitioned by year, and read it back."""
    df = denormalize_facts(star)
    with publication(star.spark, destination) as staging_dir:
        df.write.partitionBy("year").parquet(staging_dir.path)
    return star.spark.read.schema(df.schema).parquet(destination).select(*df.columns)


@scratch_scope()
def export_league_table(star: Star, destination: str) -> DataFrame:
    """Publish the hospital rankings, sorted by ``report_position`` across files in name order."""
    df = rank_hospitals(star)
    with publication(star.spark, destination) as staging_dir:
        df.orderBy("report_position").write.parquet(staging_dir.path)
    return star.spark.read.schema(df.schema).parquet(destination)


@scratch_scope()
def export_dashboard_import(star: Star, destination: str) -> None:
    """Publish the four views and two dimensions together, each at ``<destination>/<name>``."""
    dimensions = {
        "dim_hospital": star.hospitals,
        "dim_date": star.calendar.dimension(star.spark),
    }
    datasets = dimensions | all_kpi_views(star)
    with publication(star.spark, destination) as staging_dir:
        write_tasks = [
            partial(write_parquet, df, f"{staging_dir.path}/{name}")
            for name, df in datasets.items()
        ]
        run_concurrently(star.spark, write_tasks)


@scratch_scope()
def export_dashboard_dataset(star: Star, destination: str) -> DataFrame:
    """Publish the four views and two dimensions, and return counts per region and dataset.

    The layout is ``for_region=<region>/dataset=<name>/``. Each region's partition contains only its
    own hospitals' data, so access can be granted per directory. Hospitals with a null region are
    excluded. Region names are URL-encoded, since they come from the data.
    """
    regional_star = replace(
        star, hospitals=star.hospitals.where(all_not_null("region"))
    )
    regions = regional_star.hospitals.select("region").distinct()
    datasets = {
        name: df.withColumns(
            {
                _REGION_PARTITION_COLUMN: F.url_encode(SPLIT_COLUMN),
                "dataset": F.lit(name),
            }
        ).drop(SPLIT_COLUMN)
        for name, df in _build_regional_datasets(regional_star, regions).items()
    }
    with publication(star.spark, destination) as staging_dir:
        write_tasks = [
            partial(_write_by_region, staging_dir, *item) for item in datasets.items()
        ]
        run_concurrently(star.spark, write_tasks)

    counts = _count_exported(datasets, destination)
    expected_partitions = regions.withColumn(
        "dataset", F.explode(F.lit(list(datasets)))
    )
    return expected_partitions.join(counts, ["region", "dataset"], "left").fillna(
        {"row_count": 0}
    )


def _write_by_region(export: Folder, name: str, rows: DataFrame) -> None:
    """Write a dataset to a temporary directory, then move its region partitions into ``export``.

    This is needed because concurrent Spark writers can't share an output directory.
    """
    temp_dir = export.new_child(f"_{name}")
    rows.drop("dataset").write.partitionBy(_REGION_PARTITION_COLUMN).parquet(
        temp_dir.path
    )
    for partition_dir in temp_dir.data_entries():
        region_dir = export / partition_dir.path.rpartition("/")[2]
        region_dir.make()
        partition_dir.move_to(region_dir / f"dataset={name}")
    temp_dir.retire()


def _build_regional_datasets(star: Star, regions: DataFrame) -> dict[str, DataFrame]:
    region = F.col("region").alias(SPLIT_COLUMN)
    days = regions.select(region, star.calendar.each_day().alias("day"))
    return {
        "dim_hospital": star.hospitals.select(region, "*"),
        "dim_date": days.select(SPLIT_COLUMN, *day_attributes(F.col("day"))),
        **all_kpi_views(star, split_by="region"),
    }


def _count_exported(datasets: dict[str, DataFrame], path: str) -> DataFrame:
    dfs = []
    for name, df in datasets.items():
        exported_df = df.sparkSession.read.schema(df.schema).parquet(path)
        cases = (
            F.col(KPI_VIEWS[name].cases_column) if name in KPI_VIEWS else F.lit(None)
        )
        # Spark reads an empty-string partition value back as null.
        region = F.coalesce(F.url_decode(_REGION_PARTITION_COLUMN), F.lit(""))
        dataset_df = exported_df.where(F.col("dataset") == name)
        dfs.append(
            dataset_df.select(region.alias("region"), "dataset", cases.alias("cases"))
        )
    return (
        union_all(dfs)
        .groupBy("region", "dataset")
        .agg(F.count("*").alias("row_count"), F.sum("cases").alias("case_total"))
    )
