import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    prose,
    collect_row_counts,
)
from tests.support import physical_plan, recorded_writes
from wardstar.llm.line_dedup import drop_repeated_lines, compute_keep_bitmaps

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def brute_force(rows, min_length=40, min_documents=5):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    keep_id_by_line = {
        line: max(ids - {None}, default=None)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= min_length and len(ids) >= min_documents
    }
    expected = Counter()
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if keep_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        expected[
            doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)
        ] += 1
    return expected


def test_bitmaps_encode_runs_of_kept_lines(spark):
    rows = [
        (1, "a\nb\nFOOTER\nc\n footer\r"),
        (2, "footer"),
        (3, "footer\nfooter"),
        (4, "d"),
    ]
    bitmaps = compute_keep_bitmaps(
        create_documents_df(spark, rows), min_length=6, min_documents=3
    ).collect()
    assert {row.doc_id: list(map(tuple, row.keep_runs)) for row in bitmaps} == {
        1: [(0, 1), (3, 3)],
        2: [],
    }


def test_line_keys_use_code_point_length_and_ascii_case_folding(spark):
    variants = [
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "\u00a0" + "a" * 40,
        "\t" + "A" * 39 + "é\x0c",
        "a" * 39 + "é",
    ]
    rng = random.Random(1)
    rows = [(n, "\n".join(rng.choices([*variants, ""], k=3))) for n in range(14)]
    assert collect_row_counts(
        drop_repeated_lines(create_documents_df(spark, rows)), *RESULT_COLUMNS
    ) == brute_force(rows)


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_handles_edge_cases_and_empty_input(spark, rows):
    docs_df = create_documents_df(spark, rows)
    deduped_df = drop_repeated_lines(docs_df, min_documents=2)
    assert deduped_df.columns == [*docs_df.columns, "n_lines", "n_dropped"]
    assert collect_row_counts(deduped_df, *RESULT_COLUMNS) == brute_force(
        rows, min_documents=2
    )


def test_skewed_lines_are_range_partitioned_without_python_udfs(spark, as_if_large):
    common_line = prose("everywhere", 12)
    below_threshold_line = prose("four", 12)
    rows = [(n, f"{common_line}\n{prose(n % 700, 12)}") for n in range(3000)]
    rows += [(-n, "\n".join([below_threshold_line] * 1500)) for n in range(1, 5)]
    with recorded_writes() as written_dfs:
        deduped_df = drop_repeated_lines(create_documents_df(spark, rows))
    assert collect_row_counts(deduped_df, *RESULT_COLUMNS) == brute_force(rows)
    plans = "".join(map(physical_plan, [*written_dfs, deduped_df]))
    assert "rangepartitioning(hash" in plans
    assert not re.search("Python|InPandas|InArrow", plans)
