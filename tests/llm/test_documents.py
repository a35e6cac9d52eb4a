from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import create_documents_df, edge_case_rows, collect_row_counts
from tests.support import physical_plan
from wardstar.llm import documents
from wardstar.llm.documents import ROW_KEY, join_decisions, select_keyed_texts
from wardstar.scratch import materialize


@pytest.mark.parametrize("filter_words", [0, 1000], ids=["too many ids", "filtered"])
def test_large_decision_table_joins_only_matching_rows(
    spark, as_if_large, monkeypatch, filter_words
):
    monkeypatch.setattr(documents, "MAX_FILTER_WORDS", filter_words)
    rows = edge_case_rows() + [(n, "x" * (n % 7)) for n in range(10, 3000)]
    docs_df = materialize(create_documents_df(spark, rows))
    keys_df = (
        select_keyed_texts(docs_df)
        .where(F.length("text") % 7 == 0)
        .select(*ROW_KEY)
        .distinct()
    )
    decisions_df = materialize(keys_df.withColumn("decided", F.lit(True)))
    expected = Counter((row[0], len(row[1] or "") % 7 == 0 or None) for row in rows)

    joined_df = join_decisions(docs_df, decisions_df, "left")
    assert ("Broadcast" in physical_plan(joined_df)) == bool(filter_words)
    assert collect_row_counts(joined_df, "doc_id", "decided") == expected
    for how, expected_flag in (("left_semi", True), ("left_anti", None)):
        assert collect_row_counts(
            join_decisions(docs_df, decisions_df, how), "doc_id"
        ) == Counter(
            (doc_id,) for doc_id, flag in expected.elements() if flag is expected_flag
        )
