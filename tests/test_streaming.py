"""Test streaming jobs across multiple micro-batches and simulated crashes."""

import shutil
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    LARGE_DATA_CONF,
    NOW,
    QUERIES,
    query_duckdb,
    assert_matches_definition,
    assert_same_rows,
    files_read,
    create_df,
    recorded_writes,
    settings,
    create_star,
    values,
)
from wardstar import Warehouse, schemas
from wardstar.definitions import sql_definition
from wardstar.plans.loading import dimensions
from wardstar.plans.loading.star_schema import import_star
from wardstar.sources.inputs import input_path
from wardstar.sources.pages import OTHER_FIELDS
from wardstar.streaming import (
    feed_quality,
    indicators,
    loads,
    queries,
    runner,
    stay_matching,
)
from wardstar.streaming.result_table import ResultTable

STREAMS = sorted(name for name in QUERIES if name.startswith("stream_"))


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.mark.parametrize("name", STREAMS)
def test_batching_and_crashes_do_not_change_result(spark, odd_data, monkeypatch, name):
    """Process one file per batch, crashing after batch 1's writes and before batch 2's writes."""
    pending_crashes = [(1, "after"), (2, "before")]

    def crash_if_scheduled(batch_name: str, phase: str) -> None:
        if pending_crashes and pending_crashes[0] == (
            int(batch_name.rpartition("#")[2]),
            phase,
        ):
            raise OSError(f"crash {pending_crashes.pop(0)}")

    def start_job_with_crashes(warehouse, job, stream_df, handler, trigger):
        def process_batch_with_crashes(batch_df, batch_name):
            crash_if_scheduled(batch_name, "before")
            handler(batch_df, batch_name)
            crash_if_scheduled(batch_name, "after")

        return runner.start_job(
            warehouse, job, stream_df, process_batch_with_crashes, trigger
        )

    shared_warehouse = Warehouse.sandbox(spark, odd_data)
    monkeypatch.setattr(Warehouse, "sandbox", lambda *args: shared_warehouse)
    monkeypatch.setattr(
        queries, "read_arrivals", partial(runner.read_arrivals, files_per_batch=1)
    )
    for module in (feed_quality, indicators, loads, stay_matching):
        monkeypatch.setattr(module, "start_job", start_job_with_crashes)

    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="crash"):
            QUERIES[name](spark, odd_data)
    assert_matches_definition(QUERIES[name](spark, odd_data).toArrow(), name, odd_data)


def read_one_file_per_trigger(spark, data_dir, dataset):
    return runner.read_arrivals(
        spark, input_path(data_dir, dataset), schemas.DATASETS[dataset], 1
    )


def test_hospital_surrogate_keys_are_stable_across_batches(
    spark, odd_data, monkeypatch
):
    warehouse = Warehouse.sandbox(spark, odd_data)
    assigned_keys = dict(
        values(warehouse.hospitals.read(), "provider_id", "hospital_key")
    )
    snapshots = []
    original_upsert = dimensions.upsert_hospitals

    def upsert_and_snapshot(*args):
        original_upsert(*args)
        snapshots.append(
            values(warehouse.hospitals.read(), "provider_id", "hospital_key")
        )

    monkeypatch.setattr(dimensions, "upsert_hospitals", upsert_and_snapshot)
    stream_df = read_one_file_per_trigger(spark, odd_data, "hospital_general")
    loads.start_hospital_upsert(warehouse, stream_df).awaitTermination()
    assert len(snapshots) >= 3
    for snapshot in snapshots:
        keys = dict(snapshot)
        assert assigned_keys.items() <= keys.items()
        assert all(
            key > max(assigned_keys.values())
            for provider, key in keys.items()
            if provider not in assigned_keys
        )
        assert len(set(keys.values())) == len(snapshot)
        assigned_keys = keys


def test_each_streamed_fact_matches_a_single_source_record(spark, odd_data):
    warehouse = Warehouse.sandbox(spark, odd_data)
    existing_df = warehouse.facts.read()
    stream_df = read_one_file_per_trigger(spark, odd_data, "complications_deaths")
    loads.start_fact_load(warehouse, stream_df, NOW).awaitTermination()
    appended_df = warehouse.facts.read().exceptAll(existing_df)

    keys = values(appended_df, "encounter_key")
    assert len(set(keys)) == len(keys) and min(keys) > max(
        values(existing_df, "encounter_key")
    )
    results = query_duckdb(odd_data, sql_definition("loadable_results"))
    common_columns = [
        name for name in appended_df.columns if name in results.schema.names
    ]
    source_rows = {
        tuple(row.values()) for row in results.select(common_columns).to_pylist()
    }
    assert set(values(appended_df, *common_columns)) <= source_rows


def test_result_table_compaction_removes_superseded_rows(spark, warehouse):
    schema = schemas.make_schema(id=schemas.LONG, value=schemas.LONG)
    result = ResultTable(warehouse, "latest", schema, ["id"], compact_after=2)
    for batch_id in range(5):
        updates_df = spark.range(batch_id, batch_id + 2).selectExpr(
            "id", f"{batch_id} AS value"
        )
        result.upsert(updates_df, f"job-{batch_id}")
    assert_same_rows(result.read(), [(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (5, 4)])
    assert result.table.read().count() == 7


def append_stream_file(spark, folder, schema, rows, **defaults):
    """Append one Parquet file to ``folder`` and return a streaming DataFrame over that directory."""
    create_df(spark, schema, rows, **defaults).coalesce(1).write.mode("append").parquet(
        str(folder)
    )
    return runner.read_arrivals(spark, str(folder), schema)


def test_new_checkpoint_loads_new_data_and_preserves_unexpected_fields(spark, tmp_path):
    original_warehouse, copied_warehouse = (
        Warehouse(spark, str(tmp_path / name)) for name in ("first", "second")
    )
    page = {"page_id": 1, "dataset": "hospital_general", "http_status": 200}

    def ingest(warehouse, folder, record):
        page_rows = [page | {"body": f'{{"results": [{record}]}}'}]
        stream_df = append_stream_file(
            spark, tmp_path / folder, schemas.SOURCE_PAGES, page_rows
        )
        loads.start_page_ingest(warehouse, stream_df).awaitTermination()

    ingest(original_warehouse, "monday", '{"Provider ID": "A"}')
    shutil.copytree(
        original_warehouse.root,
        copied_warehouse.root,
        ignore=shutil.ignore_patterns("checkpoints"),
    )
    ingest(
        copied_warehouse,
        "tuesday",
        '{"provider_id": "B", "City/Town": "Elm", "beds": 1.50}',
    )
    raw_df = loads.stream_raw_table(copied_warehouse, "hospital_general").read()
    assert dict(raw_df.select("PROVIDER_ID", OTHER_FIELDS).collect()) == {
        "A": {},
        "B": {"City/Town": "Elm", "beds": "1.50"},
    }


def test_files_read_per_batch_do_not_grow_with_unrelated_history(
    spark, warehouse, tmp_path
):
    import_star(warehouse, create_star(spark, [], [{}] * 40))
    file_counts = []
    for year in range(2018, 2023):
        results = [{"provider_id": f"P{number:02d}"} for number in range(1, 41)]
        date_fields = {
            "start_date": f"1/1/{year}",
            "fetched_at": NOW.replace(year=year),
        }
        stream_df = append_stream_file(
            spark,
            tmp_path,
            schemas.COMPLICATIONS_DEATHS,
            results,
            measure_id="M01",
            score="1",
            **date_fields,
        )
        with settings(spark, LARGE_DATA_CONF), recorded_writes() as writes:
            loads.start_fact_load(warehouse, stream_df, NOW).awaitTermination()
            indicators.start_monthly_kpis(warehouse, stream_df).awaitTermination()
        history_tables = (warehouse.facts, indicators.seen_results_table(warehouse))
        file_counts.append([len(files_read(writes, table)) for table in history_tables])
    assert file_counts == [[0, file_counts[0][1]]] * 5
    assert warehouse.facts.read().count() == 200
    assert values(indicators.monthly_kpis(warehouse), "result_count") == [40] * 5


def test_small_hospital_upsert_rewrites_one_data_directory(spark, warehouse, tmp_path):
    import_star(warehouse, create_star(spark, [], [{}] * 400))
    for name in ("A", "B", "C", "D"):
        previous_paths = set(warehouse.hospitals.contents().paths)
        record = {
            "provider_id": f"P{ord(name)}",
            "hospital_name": name,
            "fetched_at": NOW,
        }
        stream_df = append_stream_file(
            spark, tmp_path, schemas.HOSPITAL_GENERAL, [record]
        )
        loads.start_hospital_upsert(warehouse, stream_df, NOW).awaitTermination()
        (new_path,) = set(warehouse.hospitals.contents().paths) - previous_paths
        assert warehouse.hospitals.read_files([new_path]).count() < 50
    assert warehouse.hospitals.read().count() == 400
    assert not warehouse.hospitals.unused_paths()
