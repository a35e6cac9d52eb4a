"""End-to-end CLI tests, from landed files to reports, using synthetic hospitals and results."""

import inspect
import json
from uuid import uuid4

import pytest
from pyspark.errors import ParseException

from tests.support import assert_same_rows, create_df, values
from wardstar import Star, Warehouse, cli, schemas
from wardstar.plans.loading.daily import run_log
from wardstar.plans.report_index import REPORTS
from wardstar.sources.csv_lines import FIELDS


@pytest.fixture
def store(spark, tmp_path) -> Warehouse:
    return Warehouse(
        spark, str(tmp_path / "store"), catalog_prefix=f"cli_{uuid4().hex}_"
    )


@pytest.fixture
def run(store):
    def run_cli(*args) -> int:
        warehouse_args = [
            "--warehouse",
            store.root,
            "--catalog-prefix",
            store.catalog_prefix,
        ]
        return cli.main([*warehouse_args, *map(str, args)])

    return run_cli


def write_source_pages(landing_dir, score: str) -> None:
    hospital = dict.fromkeys(schemas.string_columns(schemas.HOSPITAL_GENERAL), "N/A")
    result = dict.fromkeys(
        schemas.string_columns(schemas.COMPLICATIONS_DEATHS), "1/1/2020"
    )
    result |= {"measure_name": "Readmission", "score": score, "sample": "2"}
    records = {
        "hospital_general": [
            hospital | {"provider_id": i, "state": "TX" if i < 30 else "NY"}
            for i in range(100)
        ],
        "complications_deaths": [
            result | {"provider_id": i // 10, "measure_id": i % 10} for i in range(1000)
        ],
    }
    for dataset, rows in records.items():
        (landing_dir / dataset).mkdir(parents=True)
        (landing_dir / dataset / "page.json").write_text(json.dumps({"results": rows}))


def test_end_to_end_from_setup_to_user_report(spark, store, run, tmp_path):
    assert run("setup") == 0
    assert run("check") == 1
    write_source_pages(tmp_path / "monday", score="10")
    assert (
        run(
            "daily",
            tmp_path / "monday",
            "--json-files",
            "--publish",
            tmp_path / "import",
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "import" / "dim_hospital")).count() == 100
    assert values(run_log(store).read(), "status") == ["succeeded"]

    write_source_pages(tmp_path / "tuesday", score="20")
    audit_path = tmp_path / "fields"
    assert (
        run(
            "audit",
            tmp_path / "tuesday",
            "fields",
            "--json-files",
            "--output",
            audit_path,
        )
        == 0
    )
    assert values(spark.read.parquet(str(audit_path)), "is_expected") == [True] * 18
    assert run("ingest", tmp_path / "tuesday", "--json-files", "--strict") == 0
    assert run("transform", "--screen") == 0
    assert run("revise", "--scores", "--deduplicate") == 0
    view_df = spark.table(store.analytics("vw_readmission_rate").catalog_name)
    assert_same_rows(
        view_df.select("state", "avg_readmission_rate"), [("NY", 0.2), ("TX", 0.2)]
    )

    grants_df = create_df(
        spark, schemas.USER_REGIONS, [{"user_login": "ana", "region": "South"}]
    )
    grants_df.write.parquet(str(tmp_path / "grants"))
    user_args = ["--as-user", "ana", tmp_path / "grants"]
    assert (
        run("report", "headline_kpis", *user_args, "--output", tmp_path / "cards") == 0
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "cards")), [(20.0, None, None, 600)]
    )

    def run_and_collect(*args) -> list:
        output_path = tmp_path / uuid4().hex
        assert run(*args, "--output", output_path) == 0
        return sorted(values(spark.read.parquet(str(output_path))))

    assert_same_rows(
        run_and_collect("report", "avg_readmission", "--by", "region", "state"),
        [("Northeast", "NY", 0.2, 1), ("South", "TX", 0.2, 1)],
    )
    assert_same_rows(
        run_and_collect(
            "report", "yearly_measures", "--provider", "7", "--by", "hospital_name"
        ),
        [(None, 2020, 0.2, None, None, 20)],
    )
    assert [
        row[1]
        for row in run_and_collect("report", "hospital_detail", "--provider", "7")
    ] == ["7"] * 10
    assert {"fact_encounters", "vw_avg_los"} < {
        name for _, name, _ in run_and_collect("sql")
    }
    assert run_and_collect(
        "sql", "SELECT sum(total_cases) AS cases FROM vw_encounter_volume;"
    ) == [(2000,)]
    assert run_and_collect("repair", "--quarantine-first") == []
    with pytest.raises(ParseException):
        run("sql", "INSERT INTO dim_date SELECT * FROM dim_date")
    with pytest.raises(SystemExit):
        run("report", "kpi_cube", "--by", "state")


def test_end_to_end_from_csv_load_to_export(spark, store, run, tmp_path):
    (tmp_path / "in").mkdir()
    for name, state in (("a", "NY"), ("b", "TX")):
        row = {"provider_id": "007", "state": state, "measure_id": name, "score": "4"}
        line = ",".join(row.get(field, "") for field in FIELDS)
        (tmp_path / "in" / f"{name}.csv").write_text(f"{','.join(FIELDS)}\n{line}\n")
    assert run("load-csv", tmp_path / "in") == 0
    assert Star.of(store).facts.count() == 2
    assert run("export", "league-table", tmp_path / "out") == 0
    exported_df = spark.read.parquet(str(tmp_path / "out"))
    assert values(exported_df) == [(1, 1, "007", None, "TX", 4.0)]


@pytest.mark.parametrize("name", REPORTS)
def test_registered_report_requires_only_star_argument(name):
    assert list(inspect.signature(REPORTS[name]).bind(None).arguments) == ["star"]
