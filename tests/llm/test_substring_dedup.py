import random
from collections import Counter

import pytest

from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    prose,
    collect_row_counts,
)
from wardstar.folders import Folder
from wardstar.llm.substring_dedup import find_repeats, remove_repeats
from wardstar.llm.tasks import ship_package
from wardstar.scratch import get_checkpoint_dir


def brute_force(rows, min_words):
    tokenized = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text, *_ in rows
    ]
    min_id_by_ngram = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(words) - min_words + 1):
            min_id_by_ngram.setdefault(words[start : start + min_words], doc_id)
    expected = Counter()
    for doc_id, words in tokenized:
        removed_positions = set()
        for start in range(0 if doc_id is None else len(words) - min_words + 1):
            if min_id_by_ngram[words[start : start + min_words]] < doc_id:
                removed_positions.update(range(start, start + min_words))
        kept_words = tuple(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        expected[doc_id, len(words), len(removed_positions), kept_words] += 1
    return expected


def run_substring_dedup(spark, rows, min_words, **kwargs):
    docs_df = create_documents_df(spark, rows)
    deduped_df = remove_repeats(docs_df, find_repeats(docs_df, min_words, **kwargs))
    assert deduped_df.columns == [*docs_df.columns, "n_words", "n_removed"]
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple(row.text.encode().split()))
        for row in deduped_df.collect()
    )


def test_removes_maximal_repeats_and_preserves_remaining_whitespace(spark):
    passage = prose("passage", 80).split()
    rows = [
        (1, " ".join(passage)),
        (2, "Before\tit\n" + "\n".join(passage) + "  after\n"),
        (3, " ".join(["x", *passage[:49], "x", *passage[30:]])),
    ]
    docs_df = create_documents_df(spark, rows)
    repeats_df = find_repeats(docs_df)
    assert set(collect_row_counts(repeats_df, "doc_id", "start", "end")) == {
        (2, 2, 82),
        (3, 51, 101),
    }
    texts = dict(remove_repeats(docs_df, repeats_df).select("doc_id", "text").collect())
    assert (texts[1], texts[2]) == (rows[0][1], "Before\tit\nafter\n")


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_handles_edge_cases_and_empty_input(spark, rows):
    rows = rows and [*rows, (30, "a " * 300), (31, "a " * 50), (32, "b c " * 200)]
    assert run_substring_dedup(spark, rows, 50) == brute_force(rows, 50)


@pytest.mark.parametrize(("size", "anchor_words"), [(12, 3), (9, 9), (13, 1)])
def test_matches_brute_force_on_two_word_vocabulary(spark, size, anchor_words):
    rows = [(n, prose(n, 20 + n, vocabulary=2)) for n in range(40)]
    assert run_substring_dedup(
        spark, rows, size, anchor_words=anchor_words
    ) == brute_force(rows, size)


def test_splits_skewed_seeds_without_missing_repeats(spark, as_if_large):
    rng = random.Random(7)
    common_words = prose("common", 60).split()
    rows = []
    for n in rng.sample(range(10**6), 400):
        middle = " ".join(
            common_words[rng.choice([0, 0, 15]) : rng.choice([45, 60, 60])]
        )
        rows.append((n, f"{prose(n % 90, 25)} {middle} {prose(-(n % 70), 25)}"))
    assert run_substring_dedup(spark, rows, 50, seed_rows=40) == brute_force(rows, 50)


def test_removes_intermediate_data_from_checkpoint_dir(spark):
    ship_package(spark)
    checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
    initial_entries = set(checkpoint_dir.names())
    repeats_df = find_repeats(
        create_documents_df(spark, [(n, prose("same", 60)) for n in (1, 2)])
    )
    assert len(set(checkpoint_dir.names()) - initial_entries) == 1
    assert collect_row_counts(repeats_df, "doc_id", "start", "end") == {(2, 0, 60): 1}
