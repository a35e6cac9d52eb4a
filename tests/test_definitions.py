"""Compare exact queries with their SQL definitions in DuckDB, and check all physical plans."""

import re
import threading
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    LARGE_DATA_CONF,
    APPROXIMATE_QUERIES,
    QUERIES,
    assert_matches_definition,
    physical_plan,
    settings,
)

EXACT_QUERIES = sorted(set(QUERIES) - APPROXIMATE_QUERIES)

# Reports that return a fixed number of rows even on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "build_dim_date": 3287,
    "create_star_schema": 5,
    "daily_refresh": 10,
    "dq_constraints": 24,
    "dq_gate": 4,
    "dq_min_row_counts": 3,
    "dq_null_keys": 1,
    "executive_kpi_cards": 1,
    "ingest_datasets": 2,
    "raw_column_profile": 18,
    "refresh_dashboard_import": 6,
    "refresh_kpi_views": 4,
    "transform_star_schema": 3,
}

FORBIDDEN_OPERATORS = {
    "a Python function": r"EvalPython|InPandas|InArrow|ExistingRDD",
    "a join without keys": r"CartesianProduct|BroadcastNestedLoopJoin",
    "a window over one partition": r"Window .*\n.*Sort .*\n.*Exchange SinglePartition",
}


def run_selected(request, run_query):
    """Run the class's selected queries concurrently to save time and return futures by name."""
    items = [item for item in request.session.items if item.cls is request.cls]
    query_names = sorted({item.callspec.params["name"] for item in items})
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


class TestUsualTables:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, medium_data):
        return run_selected(
            request, lambda name: QUERIES[name](spark, medium_data).toArrow()
        )

    @pytest.mark.parametrize("name", EXACT_QUERIES)
    def test_matches_definition(self, results, medium_data, name):
        assert_matches_definition(results[name].result(), name, medium_data)


class TestOddTables:
    """Run queries on edge-case data, using large-table code paths and a non-UTC time zone."""

    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, odd_data):
        thread_state = threading.local()
        original_write = DataFrameWriter.parquet

        def recording_write(writer, *args, **kwargs):
            getattr(thread_state, "plans", []).append(physical_plan(writer._df))
            original_write(writer, *args, **kwargs)

        def run_query(name):
            thread_state.plans = []
            result_df = QUERIES[name](spark, odd_data)
            return result_df.toArrow(), [*thread_state.plans, physical_plan(result_df)]

        conf_overrides = {
            **LARGE_DATA_CONF,
            "spark.sql.session.timeZone": "America/New_York",
        }
        with settings(spark, conf_overrides), pytest.MonkeyPatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", recording_write)
            return run_selected(request, run_query)

    @pytest.mark.parametrize("name", EXACT_QUERIES)
    def test_matches_definition(self, results, odd_data, name):
        result_table, _ = results[name].result()
        assert result_table.num_rows > 0
        assert_matches_definition(result_table, name, odd_data)

    @pytest.mark.parametrize("name", sorted(QUERIES))
    def test_plans_stay_distributed(self, results, name):
        _, plans = results[name].result()
        for description, pattern in FORBIDDEN_OPERATORS.items():
            assert not any(re.search(pattern, plan) for plan in plans), description


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, empty_data):
        return run_selected(
            request, lambda name: QUERIES[name](spark, empty_data).toArrow()
        )

    @pytest.mark.parametrize("name", sorted(QUERIES))
    def test_runs(self, results, name):
        assert results[name].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
