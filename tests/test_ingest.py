"""Tests for ingesting API pages and CSV lines into raw tables. Malformed inputs are synthetic."""

import csv
import io
import json
from datetime import date

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from tests.odd_tables import BAD_BODIES, MINIMAL_BODIES, write_tables
from tests.support import NOW, assert_same_rows, create_df, settings, values
from wardstar.plans.loading import csv_route, ingest, queries
from wardstar.schemas import CSV_LINES, DATASETS, SOURCE_PAGES, expected_fields
from wardstar.sources import csv_lines, pages

RESULTS_DATASET = "complications_deaths"


def create_pages_df(spark, *bodies, **overrides):
    rows = [
        {"page_id": page_id, "body": body}
        for page_id, body in enumerate(bodies, start=1)
    ]
    defaults = {"dataset": RESULTS_DATASET, "http_status": 200, "fetched_at": NOW}
    return create_df(spark, SOURCE_PAGES, rows, **{**defaults, **overrides})


def make_page_body(*records) -> str:
    return json.dumps({"results": records})


def csv_line(cells) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(cells)
    return buffer.getvalue()


def create_csv_lines_df(spark, *lines):
    rows = [
        {"line_id": n, "line_no": n, "line_text": line}
        for n, line in enumerate(lines, start=1)
    ]
    return create_df(spark, CSV_LINES, rows, file_name="extract.csv")


def test_parse_pages_validates_body_and_http_status(spark):
    malformed_bodies = [
        '{"results": []}{"results": []}',
        '{"results": []}}',
        "{}, {}",
        '{"a": NaN}',
    ]
    assert None not in values(
        pages.parse_pages(create_pages_df(spark, *BAD_BODIES, *malformed_bodies)),
        "problem",
    )
    assert set(
        values(
            pages.parse_pages(create_pages_df(spark, *MINIMAL_BODIES, " {}\n")),
            "problem",
        )
    ) == {None}
    rate_limited_df = pages.parse_pages(
        create_pages_df(spark, make_page_body({"score": "1"}), http_status=429)
    )
    assert values(rate_limited_df, "problem", "records") == [("error_status", None)]


def test_columns_are_inferred_from_records(spark, warehouse):
    first = {
        "Provider ID": "007",
        "score": 1.5,
        "a.b`c": {"x": [1]},
        "fetched-at": True,
    }
    second = {
        "provider-id": "N/A",
        "PROVIDER_ID": "N/A",
        "Score": "1d",
        "unused": None,
        "": "é",
    }
    result = ingest.ingest_pages(
        warehouse,
        RESULTS_DATASET,
        create_pages_df(spark, make_page_body(first, second, {})),
    )
    assert result.fields == [
        "",
        "A.B`C",
        "FETCHED_AT",
        "PROVIDER_ID",
        "SCORE",
        "UNUSED",
    ]
    assert_same_rows(
        ingest.raw_table(warehouse, RESULTS_DATASET).read(),
        [
            (1, 1, NOW, None, '{"x":[1]}', "true", "007", 1.5, None),
            (1, 2, NOW, "é", None, None, None, None, None),
            (1, 3, NOW, None, None, None, None, None, None),
        ],
    )


def test_field_order_and_names_can_vary_within_page(spark):
    records = [
        {"a": "1", "b": "2"},
        {"b": "3", "a": "4"},
        {"a": "5", "b": "6"},
        {"B": "7"},
    ]
    records_df = pages.explode_page_records(
        pages.parse_pages(create_pages_df(spark, make_page_body(*records))), ["A", "B"]
    )
    assert values(records_df, "A", "B") == [
        ("1", "2"),
        ("4", "3"),
        ("5", "6"),
        (None, "7"),
    ]


def test_unquoted_values_preserve_original_text(spark):
    unquoted = [
        "1.50",
        "1e3",
        "12345678.90",
        "1e999",
        "-0",
        "9" * 2000,
        '{"x":[1.50,"2.50"]}',
        "true",
    ]
    quoted = ['1.50, "a": 1.50}', "\\", '\\", 1.50]', "x" * 100_000 + '\\"' * 50_000]
    records = ",".join(
        f'{{"a":\n{value} }}' for value in [*unquoted, *map(json.dumps, quoted)]
    )
    parsed_df = pages.parse_pages(create_pages_df(spark, f'{{"results": [{records}]}}'))
    assert values(pages.explode_page_records(parsed_df, ["A"]), "A") == [
        *unquoted,
        *quoted,
    ]


def test_invalid_numbers_and_wrapper_injection_are_flagged_malformed(spark):
    invalid_numbers = [
        "01.5",
        "1.",
        ".5",
        "+1",
        "1.5.5",
        "1e",
        "- 1",
        "1 2",
        "{1.5: 2}",
        "{1.5}",
    ]
    injection_body = '{"results":[{"a":"1"}]}],"complete":true}'
    bodies = [
        injection_body,
        *(f'{{"results": [{{"a": {number}}}]}}' for number in invalid_numbers),
    ]
    assert set(
        values(pages.parse_pages(create_pages_df(spark, *bodies)), "problem")
    ) == {"malformed_body"}


def test_record_count_is_parsed_only_from_integer_tokens(spark):
    counts = [
        "27",
        "-3",
        "27.0",
        "1e3",
        '"27"',
        "9" * 20,
        '{"a": 1, "a": 2}',
        "[27]",
        "null",
    ]
    parsed_df = pages.parse_pages(
        create_pages_df(spark, *(f'{{"count": {count}}}' for count in counts))
    )
    assert values(parsed_df.orderBy("page_id"), "problem", "announced_records") == [
        (None, 27),
        (None, -3),
        *[(None, None)] * 7,
    ]


def test_ingests_page_with_thousands_of_fields(spark, tmp_path):
    base_record = dict.fromkeys(
        [name for dataset in DATASETS for name in expected_fields(dataset)], "1"
    )
    wide_record = base_record | {f"field {i}": "x" for i in range(2001)}
    page_metadata = {
        "download_id": 1,
        "page_offset": 0,
        "http_status": 200,
        "fetched_at": NOW,
    }
    rows = [
        page_metadata
        | {
            "page_id": 1,
            "dataset": "hospital_general",
            "body": make_page_body(base_record, wide_record),
        },
        page_metadata
        | {
            "page_id": 2,
            "dataset": RESULTS_DATASET,
            "body": make_page_body(wide_record),
        },
    ]
    data_dir = write_tables(tmp_path, {"source_pages": rows}, files=1)
    assert values(queries.ingest_hospital_general(spark, data_dir), "city") == [
        "1",
        "1",
    ]
    assert values(queries.ingest_complications_deaths(spark, data_dir), "score") == [
        1.0
    ]
    assert values(
        queries.ingest_datasets(spark, data_dir), "column_count", "filled_cells"
    ) == [
        (len(wide_record), len(base_record) + len(wide_record)),
        (len(wide_record), len(wide_record)),
    ]
    rows_affected = dict(
        values(queries.daily_refresh(spark, data_dir), "object_name", "rows_affected")
    )
    assert (rows_affected["hospital_general"], rows_affected["fact_encounters"]) == (
        2,
        1,
    )


def test_invalid_pages_are_quarantined_with_reason(spark, warehouse):
    result = ingest.ingest_pages(
        warehouse,
        RESULTS_DATASET,
        create_pages_df(spark, make_page_body({"a": "1"}), "{", None),
    )
    assert (result.page_count, result.rejected_pages, result.row_count) == (3, 2, 1)
    rejects_df = (
        ingest.rejects_table(warehouse, RESULTS_DATASET)
        .read()
        .select("page_id", "reason")
    )
    assert_same_rows(rejects_df, [(2, "malformed_body"), (3, "no_body")])


def test_failed_ingest_preserves_existing_table(spark, warehouse):
    ingest.ingest_pages(
        warehouse,
        RESULTS_DATASET,
        create_pages_df(spark, make_page_body({"score": "1"})),
    )
    with pytest.raises(ingest.IngestError, match="1 bad page"):
        ingest.ingest_pages(
            warehouse,
            RESULTS_DATASET,
            create_pages_df(spark, make_page_body(), "{"),
            fail_on_bad_page=True,
        )
    assert values(ingest.raw_table(warehouse, RESULTS_DATASET).read(), "SCORE") == [1.0]


def test_ingests_pages_from_files(warehouse, tmp_path):
    (tmp_path / "1.json").write_text(
        json.dumps({"results": [{"Score": "2"}]}, indent=2)
    )
    (tmp_path / "2.json").write_text("<html>Busy</html>")
    locations = {RESULTS_DATASET: str(tmp_path)}
    (result,) = ingest.ingest_datasets(
        warehouse, locations, reader=pages.read_page_files
    )
    assert (result.page_count, result.rejected_pages) == (2, 1)
    assert values(ingest.read_ingested_rows(warehouse, RESULTS_DATASET), "score") == [
        2.0
    ]


@hypothesis_settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('",\\ #aé', max_size=5), min_size=12, max_size=12), min_size=8
    )
)
def test_csv_round_trip_preserves_text(spark, records):
    lines_df = create_csv_lines_df(
        spark, "header", *(csv_line([*cells, *[""] * 5]) for cells in records)
    )
    parsed_df = csv_lines.get_valid_records(csv_lines.parse_lines(lines_df)).select(
        *csv_lines.FIELDS[:12]
    )
    assert_same_rows(
        parsed_df, [tuple(cell or None for cell in cells) for cells in records]
    )


def test_csv_lines_are_cast_to_schema_or_quarantined(spark, warehouse):
    valid_line = csv_line(
        ["007", *["N/A"] * 11, " 1e1 ", "12.5", 'a "' * 9000, "7/1/2020", "soon"]
    )
    lines_df = create_csv_lines_df(
        spark,
        "header",
        valid_line,
        "",
        " ",
        valid_line + ",",
        '"open' + "," * 16,
        "," * 30_000,
    )
    assert csv_route.land_csv(warehouse, lines_df, NOW) == 1
    columns = [
        "provider_id",
        "city",
        "score",
        "sample",
        "footnote",
        "start_date",
        "end_date",
    ]
    assert values(warehouse.landing.read(), *columns) == [
        ("007", None, 10.0, 13, 'a "' * 9000, date(2020, 7, 1), None)
    ]
    reasons = dict(
        values(csv_route.rejected_lines_table(warehouse).read(), "line_no", "reason")
    )
    assert reasons == dict.fromkeys([4, 5, 7], "wrong_field_count") | {
        3: "empty_line",
        6: "broken_quoting",
    }


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    for name in ("a", "b"):
        (tmp_path / f"{name}.csv").write_text(
            "".join(f"{n}\r\n" for n in range(1, 3001))
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        lines_df = csv_lines.read_csv_files(spark, str(tmp_path))
    expected_per_file = [(n, str(n)) for n in range(1, 3001)]
    assert_same_rows(lines_df.select("line_no", "line_text"), expected_per_file * 2)
