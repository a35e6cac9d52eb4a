"""Test overwriting an export at the same path, as external readers see it. Failures are simulated."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import create_star, values
from wardstar import folders
from wardstar.plans.reports import exports


@pytest.fixture
def star(spark):
    return create_star(
        spark,
        [{"date_key": 20200101, "score": 1.0}, {"date_key": 20210101, "score": 2.0}],
    )


def copies(tmp_path) -> int:
    """Count the published exports in the destination and its sibling directories."""
    return len(list(tmp_path.rglob("_PUBLICATION")))


def test_smaller_export_overwrites_previous_export(spark, star, tmp_path):
    destination = str(tmp_path / "wide")
    exports.export_wide_facts(star, destination)
    exports.export_wide_facts(star.where(F.col("score") > 1), destination)
    assert values(spark.read.parquet(destination), "year") == [2021]
    assert pq.read_table(destination)["score"].to_pylist() == [2.0]
    assert copies(tmp_path) == 1


def test_hospital_region_change_removes_stale_partition(spark, tmp_path):
    for region in ("South", "West"):
        updated_star = create_star(spark, [{}], [{"region": region}])
        exports.export_dashboard_dataset(updated_star, str(tmp_path / "regions"))
    assert [partition_dir.name for partition_dir in tmp_path.rglob("for_region=*")] == [
        "for_region=West"
    ]


def test_failed_export_preserves_previous_export(star, tmp_path, monkeypatch):
    destination = str(tmp_path / "wide")
    exports.export_wide_facts(star, destination)
    original_files = set(tmp_path.rglob("*.parquet"))
    with pytest.raises(PySparkException):
        exports.export_wide_facts(
            star.where(F.assert_true(F.col("score") < 2).isNull()), destination
        )
    original_move = folders.Folder.move_to

    def failing_move(folder, target):
        if "staging" in folder.path:
            raise OSError("storage is away")
        original_move(folder, target)

    monkeypatch.setattr(folders.Folder, "move_to", failing_move)
    with pytest.raises(OSError, match="storage is away"):
        exports.export_wide_facts(star, destination)
    assert set((tmp_path / "wide").rglob("*.parquet")) == original_files


def test_export_deletes_only_files_created_by_current_run(star, tmp_path, monkeypatch):
    destination = tmp_path / "wide"
    exports.export_wide_facts(star, str(destination))
    (destination / "notes.txt").write_text("kept by an analyst")
    exports.export_wide_facts(star, str(destination))
    monkeypatch.setattr(folders, "_published_in_this_run", {})
    exports.export_wide_facts(star, str(destination))
    assert (copies(tmp_path), len(list(tmp_path.rglob("notes.txt")))) == (3, 1)
    assert pq.read_table(destination).num_rows == 2
    with pytest.raises(FileExistsError):
        exports.export_wide_facts(star, str(tmp_path))
