"""Test helpers for building small inputs, discovering queries and comparing results."""

import inspect
import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema

from wardstar import Star, schemas
from wardstar.definitions import sql_definition
from wardstar.plans.loading import previews
from wardstar.plans.loading import queries as loading
from wardstar.plans.maintenance import queries as maintenance
from wardstar.plans.models import queries as models
from wardstar.plans.quality import queries as quality
from wardstar.plans.reports import queries as reports
from wardstar.streaming import queries as streaming

EARLIER = datetime(2025, 12, 1, 6)
NOW = datetime(2025, 12, 31, 6)

QUERIES = {
    name: function
    for module in (loading, previews, reports, quality, maintenance, models, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Approximate and ML queries, checked against error bounds in test_approximate and test_models.
APPROXIMATE_QUERIES = {
    "approx_hospital_counts",
    "approx_score_quantiles",
    "approx_scorecard_tails",
    "forecast_encounter_volume",
    "hospital_peer_groups",
    "predict_length_of_stay",
    "predict_readmission_risk",
}

# Nondeterministic output columns per job, which its SQL definition therefore omits.
NONDETERMINISTIC_COLUMNS = {
    "keys_for_new_providers": ["hospital_key"],
    "load_fact_encounters": ["encounter_key"],
    "load_repaired_results": ["encounter_key"],
    "merge_dim_diagnosis": ["diagnosis_key"],
    "merge_dim_hospital": ["hospital_key"],
    "stream_fact_load": ["encounter_key", "score", "sample_size", "period_end"],
    "stream_hospital_upsert": ["hospital_key"],
}

# Simulate large tables by disabling automatic broadcast joins and AQE partition coalescing.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_arrow_table(schema, rows, **defaults) -> pa.Table:
    """Build an Arrow table from dicts, filling missing columns with their default or null."""
    return pa.Table.from_pylist(
        [{**defaults, **row} for row in rows], to_arrow_schema(schema)
    )


def create_df(spark, schema, rows, **defaults) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows, **defaults), schema)


def create_star(spark, facts, hospitals=({},), measures=({},)) -> Star:
    """Build a star schema with keys from 1. Facts default to the first hospital and measure."""
    hospitals = [
        {"hospital_key": key, "provider_id": f"P{key:02d}", **row}
        for key, row in enumerate(hospitals, start=1)
    ]
    measures = [
        {"diagnosis_key": key, "measure_id": f"M{key:02d}", **row}
        for key, row in enumerate(measures, start=1)
    ]
    facts = [{"encounter_key": key, **row} for key, row in enumerate(facts, start=1)]
    fact_defaults = {
        "hospital_key": 1,
        "diagnosis_key": 1,
        "date_key": 20200101,
        "loaded_at": EARLIER,
    }
    audit_fields = {"is_active": True, "created_at": EARLIER, "updated_at": EARLIER}
    return Star(
        create_df(spark, schemas.FACT_ENCOUNTERS, facts, **fact_defaults),
        create_df(spark, schemas.DIM_HOSPITAL, hospitals, **audit_fields),
        create_df(spark, schemas.DIM_DIAGNOSIS, measures, created_at=EARLIER),
    )


def _sort_key(row):
    """Sort by non-float values first so that floating-point error can't change the order."""
    exact_values = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return exact_values, [
        float(f"{value:.8g}") for value in row if isinstance(value, float)
    ]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def values(rows: DataFrame, *columns: str) -> list:
    """Collect rows in order as tuples, or as scalars if exactly one column is specified."""
    collected_rows = _to_tuples((rows.select(*columns) if columns else rows).toArrow())
    return [row[0] for row in collected_rows] if len(columns) == 1 else collected_rows


def assert_same_rows(actual, expected) -> None:
    """Compare DataFrames or lists of tuples as multisets, matching doubles to 9 digits."""
    actual, expected = (
        sorted(values(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        column_matches = (
            (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert all(column_matches), f"{actual_row} is not {expected_row}"


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in schemas.INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_writes():
    """Yield a list that captures every DataFrame written as Parquet within the block."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def recording_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", recording_write):
        yield written_dfs


def files_read(written_dfs: list[DataFrame], table) -> set[str]:
    """Return the files of ``table`` that are inputs to any of the written DataFrames."""
    return {
        file
        for df in written_dfs
        for file in df.inputFiles()
        if f"/{table.name}/" in file
    }


def assert_matches_definition(result: pa.Table, name: str, data_dir: str) -> None:
    """Assert that a result matches the named SQL definition in column names, types and rows."""
    actual = result.drop_columns(NONDETERMINISTIC_COLUMNS.get(name, []))
    expected = query_duckdb(data_dir, sql_definition(name))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))
