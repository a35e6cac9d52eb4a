"""Run warehouse jobs from a shell or a scheduler. A failed run exits with status 1."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from wardstar.functions.dates import DEFAULT_CALENDAR, Calendar, utc_now
from wardstar.operators.columns import union_all
from wardstar.plans.loading import (
    csv_route,
    daily,
    dashboard_refresh,
    facts,
    ingest,
    repairs,
    rollback,
    star_schema,
    transform,
)
from wardstar.plans.maintenance import layout, revisions
from wardstar.plans.quality import downloads, gate, scores
from wardstar.plans.report_index import GROUPED_REPORTS, REPORTS
from wardstar.plans.reports import exports, sql_access, views
from wardstar.plans.star import Star
from wardstar.schemas import DATASETS, DIM_HOSPITAL, string_columns
from wardstar.session import build_session
from wardstar.sources import csv_lines, pages
from wardstar.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PAGE_AUDITS = {
    "fields": downloads.schema_drift,
    "completeness": downloads.download_completeness,
}

EXPORTS = {
    "dashboard": exports.export_dashboard_dataset,
    "dashboard-import": exports.export_dashboard_import,
    "wide-facts": exports.export_wide_facts,
    "league-table": exports.export_league_table,
}


def _resolve_page_source(
    args: argparse.Namespace,
) -> tuple[dict[str, str], ingest.PageReader]:
    if args.json_files:
        return {
            name: f"{args.pages}/{name}" for name in DATASETS
        }, pages.read_page_files
    return dict.fromkeys(DATASETS, args.pages), pages.read_pages


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _setup(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """create the namespaces, tables, date dimension and views if they do not exist"""
    star_schema.create_star_schema(warehouse, args.replace)
    if args.take_in:
        star_schema.import_star(warehouse, Star.read(warehouse.spark, args.take_in))
    views.refresh_kpi_views(warehouse)


def _ingest(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """overwrite the raw tables from landed pages"""
    locations, reader = _resolve_page_source(args)
    ingest.ingest_datasets(warehouse, locations, args.strict, reader)


def _transform(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """load the raw tables into the star schema"""
    hospitals_df, results_df = (
        ingest.read_ingested_rows(warehouse, name) for name in DATASETS
    )
    if args.screen:
        results_df = scores.screen_scores(warehouse, results_df)
    transform.transform_star(
        warehouse, hospitals_df, results_df, args.run_time, match_undated=True
    )


def _repair(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """load quarantined results whose IDs only have whitespace, case or zero-padding errors"""
    if args.quarantine_first:
        facts.quarantine_rejects(
            warehouse, ingest.read_ingested_rows(warehouse, "complications_deaths")
        )
    _write_or_show(repairs.load_repaired_results(warehouse, args.run_time), args.output)


def _roll_back(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """roll back a day's loads; the daily job must have run with --undoable"""
    outcomes_df = rollback.roll_back_load(warehouse, args.day)
    _write_or_show(
        outcomes_df.where("outcome <> 'untouched' OR facts_removed > 0"), args.output
    )


def _daily(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """ingest, transform, refresh the views and run the quality gate"""
    locations, reader = _resolve_page_source(args)
    retry_policy = daily.RetryPolicy(delay_seconds=args.retry_delay)
    options = {"retry": retry_policy, "reader": reader, "undoable": args.undoable}
    if args.publish:
        run, changes_df = dashboard_refresh.refresh_dashboard_import(
            warehouse, locations, args.run_time, args.publish, **options
        )
        changes_df.show()
    else:
        run = daily.run_daily_refresh(warehouse, locations, args.run_time, **options)
    run.gate.raise_if_failed()


def _load_csv(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """ingest a folder of CSV extracts and load it into the star schema"""
    lines_df = csv_lines.read_csv_files(warehouse.spark, args.files)
    csv_route.load_star_from_csv(warehouse, lines_df, args.run_time)


def _revise(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """deduplicate, correct, enrich or compact the fact table"""
    if args.deduplicate:
        revisions.deduplicate_facts(warehouse)
    if args.scores:
        raw_results_df = ingest.read_ingested_rows(warehouse, "complications_deaths")
        revisions.apply_score_corrections(warehouse, raw_results_df)
    if args.stays:
        revisions.enrich_length_of_stay(
            warehouse, warehouse.spark.read.parquet(args.stays)
        )
    if args.compact:
        layout.compact_facts(warehouse)


def _check(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """run the quality gate"""
    gate.enforce_gate(Star.of(warehouse))


def _report(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """show the first rows of a report, or write the full report"""
    star = Star.of(warehouse)
    if args.as_user:
        login, grants_path = args.as_user
        star = star.visible_to(warehouse.spark.read.parquet(grants_path), login)
    if args.provider:
        star = star.of_providers(*args.provider)
    grouping_kwargs = {"by": args.by} if args.by else {}
    _write_or_show(REPORTS[args.name](star, **grouping_kwargs), args.output)


def _sql(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """run a SQL query on the star schema's tables and views, or list them if no query is given"""
    _write_or_show(sql_access.run_sql(warehouse, args.statement), args.output)


def _list_unused(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """list orphaned data paths, which are safe to delete while no job is running"""
    for path in warehouse.unused_paths():
        print(path)


def _audit(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """audit landed pages before they are loaded"""
    locations, reader = _resolve_page_source(args)
    pages_df = union_all(
        reader(warehouse.spark, path, name) for name, path in locations.items()
    )
    _write_or_show(PAGE_AUDITS[args.name](pages_df), args.output)


def _export(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """publish an export, replacing the previous one"""
    EXPORTS[args.name](Star.of(warehouse), args.destination)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardstar", description=__doc__)
    parser.add_argument("--warehouse", required=True, help="the warehouse's folder")
    parser.add_argument(
        "--catalog-prefix", default="", help="put before the namespaces' names"
    )
    parser.add_argument("--first-year", type=int, default=DEFAULT_CALENDAR.first_year)
    parser.add_argument(
        "--last-year", type=int, help="default: 2026, or the run's year if later"
    )
    parser.add_argument(
        "--run-time", type=datetime.fromisoformat, default=utc_now(), help="in UTC"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, reads_pages: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        if reads_pages:
            subparser.add_argument("pages", help="the Parquet table of landed pages")
            subparser.add_argument(
                "--json-files",
                action="store_true",
                help="read <pages>/<dataset>/*.json instead",
            )
        return subparser

    setup_cmd = add_command("setup", _setup)
    setup_cmd.add_argument(
        "--replace", action="store_true", help="start over with empty tables"
    )
    setup_cmd.add_argument(
        "--take-in", metavar="DATA_DIR", help="append the star kept in this folder"
    )
    ingest_cmd = add_command("ingest", _ingest, reads_pages=True)
    ingest_cmd.add_argument(
        "--strict", action="store_true", help="fail on any bad page"
    )
    add_command("transform", _transform).add_argument(
        "--screen", action="store_true", help="hold back impossible and outlying scores"
    )
    daily_cmd = add_command("daily", _daily, reads_pages=True)
    daily_cmd.add_argument(
        "--retry-delay",
        type=float,
        default=daily.RetryPolicy.delay_seconds,
        help="in seconds",
    )
    daily_cmd.add_argument(
        "--undoable", action="store_true", help="keep a journal for roll-back"
    )
    daily_cmd.add_argument(
        "--publish", metavar="FOLDER", help="replace the dashboard's import"
    )
    repair_cmd = add_command("repair", _repair)
    repair_cmd.add_argument(
        "--quarantine-first",
        action="store_true",
        help="fill the quarantine from the raw table",
    )
    rollback_cmd = add_command("roll-back", _roll_back)
    rollback_cmd.add_argument("day", type=date.fromisoformat)
    add_command("load-csv", _load_csv).add_argument(
        "files", help="the folder of CSV files"
    )
    revise_cmd = add_command("revise", _revise)
    revise_cmd.add_argument("--deduplicate", action="store_true", help="remove copies")
    revise_cmd.add_argument(
        "--scores", action="store_true", help="apply the raw table's corrections"
    )
    revise_cmd.add_argument(
        "--stays", metavar="REPORTS", help="merge these length-of-stay reports"
    )
    revise_cmd.add_argument(
        "--compact", action="store_true", help="sort the files by period"
    )
    add_command("check", _check)
    report_cmd = add_command("report", _report)
    report_cmd.add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    report_cmd.add_argument(
        "--as-user", nargs=2, metavar=("LOGIN", "GRANTS"), help="filter by region"
    )
    report_cmd.add_argument(
        "--provider", nargs="+", metavar="ID", help="only these hospitals"
    )
    report_cmd.add_argument(
        "--by",
        nargs="+",
        choices=string_columns(DIM_HOSPITAL),
        metavar="COLUMN",
        help=f"hospital columns to group by, for {', '.join(GROUPED_REPORTS)}",
    )
    sql_cmd = add_command("sql", _sql)
    sql_cmd.add_argument("statement", nargs="?", default="SHOW TABLES")
    add_command("unused", _list_unused)
    audit_cmd = add_command("audit", _audit, reads_pages=True)
    audit_cmd.add_argument("name", choices=PAGE_AUDITS)
    for cmd in (report_cmd, sql_cmd, audit_cmd, repair_cmd, rollback_cmd):
        cmd.add_argument("--output", help="a new folder for the rows, as Parquet")
    export_cmd = add_command("export", _export)
    export_cmd.add_argument("name", choices=EXPORTS)
    export_cmd.add_argument("destination")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.job is _report and args.by and args.name not in GROUPED_REPORTS:
        parser.error(f"{args.name} has a fixed grouping")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardstar").setLevel(logging.INFO)
    last_year = args.last_year or max(DEFAULT_CALENDAR.last_year, args.run_time.year)
    calendar = Calendar(args.first_year, last_year)
    try:
        args.job(
            Warehouse(build_session(), args.warehouse, calendar, args.catalog_prefix),
            args,
        )
    except (gate.QualityGateError, ingest.IngestError) as error:
        log.error("%s", error)
        return 1
    return 0
