"""Test atomic table writes and catalog registration."""

import os
import shutil
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import assert_same_rows, values
from wardstar import Star, Warehouse, folders
from wardstar.operators.columns import MissingColumnsError
from wardstar.plans.loading import star_schema
from wardstar.schemas import LONG, make_schema
from wardstar.scratch import scratch_folder, scratch_scope, get_checkpoint_dir
from wardstar.sources.table import Table

ID_SCHEMA = make_schema(id=LONG)


def ids(df) -> list[int]:
    return sorted(values(df, "id"))


def test_table_can_be_replaced_by_rows_derived_from_it(spark, warehouse):
    table = warehouse.raw("numbers")
    assert table.replace(spark.range(3)) == 3
    original_df = table.read()
    assert table.replace(original_df.where("id > 0")) == 2
    assert (ids(original_df), ids(table.read())) == ([0, 1, 2], [1, 2])


@pytest.mark.parametrize("write", ["replace", "append"])
def test_failed_write_leaves_table_unchanged(spark, warehouse, write):
    table = warehouse.raw("numbers", ID_SCHEMA)
    table.replace(spark.range(3))
    failing_df = spark.range(100, numPartitions=4).where(
        F.assert_true(F.col("id") < 99).isNull()
    )
    with pytest.raises(PySparkException):
        getattr(table, write)(failing_df, "doomed")
    assert ids(table.read()) == [0, 1, 2]
    assert not table.has_batch("doomed")


def test_named_batch_is_idempotent_even_after_compaction(spark, warehouse):
    table = warehouse.raw("numbers", ID_SCHEMA)
    assert [table.append(spark.range(2), name) for name in ("a", "b", "a")] == [2, 2, 0]
    assert table.compact() == 4
    assert table.append(spark.range(2), "b") == table.replace(spark.range(9), "b") == 0
    assert (ids(table.read()), len(table.contents().paths)) == ([0, 0, 1, 1], 1)


def test_recreating_table_clears_batch_history(spark, warehouse):
    table = warehouse.raw("numbers", ID_SCHEMA)
    table.append(spark.range(2), "monday")
    table.create(replace=True)
    assert table.append(spark.range(5, 6), "monday") == 1
    assert ids(table.read()) == [5]


def test_batch_sequence_is_tracked_by_high_water_mark(spark, warehouse):
    table = warehouse.raw("numbers", ID_SCHEMA)
    batch_names = ["feed#0", "feed#9", "feed#10", "feed#9", "other#0"]
    assert [table.append(spark.range(1), name) for name in batch_names] == [
        1,
        1,
        1,
        0,
        1,
    ]
    assert sorted(table.contents().batches) == ["feed", "other"]


def test_run_retains_only_one_superseded_version(spark, warehouse):
    table = warehouse.raw("numbers", ID_SCHEMA)
    for batch_id in range(5):
        previous_df = table.read() if batch_id else None
        table.replace(spark.range(batch_id, batch_id + 1), f"batch{batch_id}")
        table.append(spark.range(9, 10))
    assert (ids(previous_df), ids(table.read())) == ([3, 9], [4, 9])
    assert (
        len(table.data.data_entries()),
        len(table.versions.root.data_entries()),
    ) == (4, 2)
    assert table.has_batch("batch0") and not table.unused_paths()


def test_unused_data_from_previous_runs_is_listed_but_not_deleted(
    spark, warehouse, monkeypatch
):
    table = warehouse.raw("numbers", ID_SCHEMA)
    table.replace(spark.range(1))
    original_paths = table.contents().paths
    monkeypatch.setattr(folders, "_made_in_this_run", set())
    for _ in range(3):
        table.replace(spark.range(2))
    assert warehouse.unused_paths() == original_paths
    assert ids(table.read_files(original_paths)) == [0]


def test_copied_warehouse_reads_its_own_files(spark, tmp_path):
    Warehouse(spark, str(tmp_path / "here")).raw("numbers", ID_SCHEMA).append(
        spark.range(2)
    )
    shutil.copytree(tmp_path / "here", tmp_path / "there")
    copied_df = (
        Warehouse(spark, str(tmp_path / "there")).raw("numbers", ID_SCHEMA).read()
    )
    assert ids(copied_df) == [0, 1] and all(
        "/there/" in file for file in copied_df.inputFiles()
    )


def test_batch_name_with_path_traversal_is_rejected(spark, warehouse):
    with pytest.raises(ValueError, match="batch name"):
        warehouse.raw("numbers").append(spark.range(1), "../elsewhere")


def test_appends_match_columns_by_name(spark, warehouse):
    table = warehouse.raw("pairs", make_schema(a=LONG, b=LONG))
    table.append(spark.sql("SELECT 2 AS b, 1 AS a, 'ignored' AS c"))
    assert values(table.read()) == [(1, 2)]
    with pytest.raises(MissingColumnsError, match="lack b"):
        table.append(spark.sql("SELECT 1 AS a"))


def test_conflicting_concurrent_write_is_rejected(spark, warehouse, monkeypatch):
    table = warehouse.raw("numbers", ID_SCHEMA)
    original_write = Table._write

    def write_after_concurrent_commits(*args):
        monkeypatch.undo()
        for _ in range(3):
            table.replace(spark.range(1))
        return original_write(*args)

    monkeypatch.setattr(Table, "_write", write_after_concurrent_commits)
    with pytest.raises(OSError, match="could not publish"):
        table.replace(spark.range(5))
    assert ids(table.read()) == [0]


def test_seed_is_read_in_place_and_never_modified(spark, tmp_path):
    seed_path = str(tmp_path / "seed")
    spark.range(2).write.parquet(seed_path)
    table = Warehouse(spark, str(tmp_path / "store"), seeds={"numbers": seed_path}).raw(
        "numbers", ID_SCHEMA
    )
    table.append(spark.range(2, 3))
    assert ids(table.read()) == [0, 1, 2]
    table.replace(spark.range(7, 8))
    assert (ids(table.read()), ids(spark.read.parquet(seed_path))) == ([7], [0, 1])


@pytest.mark.parametrize("schema", [ID_SCHEMA, None])
def test_catalog_table_includes_seed_and_appends_without_rewrite(
    spark, warehouse, tmp_path, schema
):
    seed_path = str(tmp_path / "100% seed, as it came")
    spark.range(4, numPartitions=2).write.parquet(seed_path)
    table = replace(warehouse, seeds={"numbers": seed_path}).raw("numbers", schema)
    table.append(spark.range(4, 5))
    original_contents = table.contents()
    warehouse.create_namespaces()
    table.register()
    assert (ids(spark.table(table.catalog_name)), table.contents()) == (
        [0, 1, 2, 3, 4],
        original_contents,
    )
    table.delete(F.col("id") == 0)
    assert ids(spark.table(table.catalog_name)) == [1, 2, 3, 4]
    assert sum("seed" in file for file in table.read().inputFiles()) == 1
    assert ids(spark.read.parquet(seed_path)) == [0, 1, 2, 3]


def test_reading_missing_table_raises_error_with_table_name(warehouse):
    with pytest.raises(FileNotFoundError, match="fact_encounters"):
        warehouse.facts.read()


@pytest.mark.parametrize("schema", [ID_SCHEMA, None])
def test_catalog_table_reflects_every_write(spark, warehouse, tmp_path, schema):
    warehouse = replace(warehouse, root=os.path.relpath(tmp_path / "St. Ann's store"))
    warehouse.create_namespaces()
    table = warehouse.raw("numbers", schema)
    table.replace(spark.range(1))
    assert ids(spark.table(table.catalog_name)) == [0]
    table.append(spark.range(1, 2))
    assert ids(spark.table(table.catalog_name)) == [0, 1]
    table.replace(spark.range(5, 6))
    assert ids(spark.table(table.catalog_name)) == [5]


def test_namespaces_of_another_warehouse_are_not_modified(spark, warehouse, tmp_path):
    warehouse.create_namespaces()
    warehouse.raw("numbers", ID_SCHEMA).replace(spark.range(1))
    other_warehouse = replace(warehouse, root=str(tmp_path))
    other_warehouse.raw("numbers", ID_SCHEMA).replace(spark.range(5))
    assert ids(spark.table(warehouse.raw("numbers").catalog_name)) == [0]
    with pytest.raises(ValueError, match="isn't kept in"):
        other_warehouse.create_namespaces()


def test_create_star_schema_truncates_tables_only_with_replace(
    spark, warehouse, small_data
):
    star = Star.read(spark, small_data)
    star_schema.create_star_schema(warehouse)
    assert (
        star_schema.import_star(warehouse, star)["fact_encounters"]
        == star.facts.count()
    )
    star_schema.create_star_schema(warehouse)
    assert_same_rows(warehouse.facts.read(), star.facts)
    star_schema.create_star_schema(warehouse, replace=True)
    assert sorted(
        values(star_schema.build_table_inventory(warehouse), "row_count")
    ) == [0, 0, 0, 0, 3287]


def test_extending_calendar_inserts_only_new_dates(warehouse):
    extended_warehouse = replace(
        warehouse, calendar=replace(warehouse.calendar, last_year=2027)
    )
    insert_counts = [
        star_schema.fill_calendar(wh)
        for wh in (warehouse, warehouse, extended_warehouse)
    ]
    assert insert_counts == [3287, 0, 365]


def test_scratch_scope_deletes_only_its_own_directories(spark):
    outer_dir = scratch_folder(spark)
    with scratch_scope():
        scoped_dir = scratch_folder(spark)
    assert [Path(urlparse(path).path).exists() for path in (outer_dir, scoped_dir)] == [
        True,
        False,
    ]


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "/shared"}, sparkContext=context
    )
    assert get_checkpoint_dir(configured_session) == "/shared"
