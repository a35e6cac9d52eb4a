from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import create_documents_df, edge_case_rows, collect_row_counts
from wardstar.llm import exact_dedup
from wardstar.llm.exact_dedup import (
    Snapshot,
    drop_exact_duplicates,
    find_exact_duplicates,
    match_batch,
)
from wardstar.llm.fuse_filter import FuseFilter

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def group_ids_by_text(rows):
    """Map each text to (id to keep, all ids with that text)."""
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    return {
        text: (max(set(ids) - {None}, default=None), ids)
        for text, ids in groups.items()
    }


def brute_force(rows):
    return Counter(
        (doc_id, keep_id, len(ids), doc_id == keep_id)
        for keep_id, ids in group_ids_by_text(rows).values()
        for doc_id in ids
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 17, 1000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys, absent_keys = np.split(
        np.random.default_rng(size).integers(-(2**63), 2**63, size + 50_000), [size]
    )
    fuse_filter = FuseFilter.of(np.tile(keys, 2))
    assert fuse_filter.may_hold(keys).all()
    assert fuse_filter.may_hold(absent_keys).mean() < 1.5 / 256
    assert size < 100_000 or len(fuse_filter.cells) < 1.2 * size


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_handles_edge_cases_and_empty_input(spark, rows):
    docs_df = create_documents_df(spark, rows)
    assert collect_row_counts(
        find_exact_duplicates(docs_df), *RESULT_COLUMNS
    ) == brute_force(rows)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert Counter(
        (row.doc_id, row.text or "") for row in deduped_df.collect()
    ) == Counter(
        (keep_id, text) for text, (keep_id, _) in group_ids_by_text(rows).items()
    )


def test_handles_hash_collisions_and_skew(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(exact_dedup, "text_digest", lambda text: F.xxhash64(text) % 300)
    rows = [(n, "hot" if n % 2 else f"text {n * n % 1009}") for n in range(9000)]
    assert collect_row_counts(
        find_exact_duplicates(create_documents_df(spark, rows), batches=3),
        *RESULT_COLUMNS,
    ) == brute_force(rows)


def test_matches_batch_against_reloaded_snapshots(spark, tmp_path):
    existing_dfs = [
        create_documents_df(spark, [(1, "a"), (2, "b")]),
        create_documents_df(spark, [(3, "c")]),
        create_documents_df(spark, []),
    ]
    for index, docs_df in enumerate(existing_dfs):
        Snapshot.seal(docs_df, str(tmp_path / str(index)))
    snapshots = [
        Snapshot.open(df, str(tmp_path / str(n))) for n, df in enumerate(existing_dfs)
    ]
    batch_df = create_documents_df(
        spark, [(1, "a"), (7, "c"), (8, "d"), (9, "d"), (10, "A")]
    )
    assert set(
        collect_row_counts(
            match_batch(batch_df, snapshots), "doc_id", "keep_id", "kept"
        )
    ) == {
        (1, 1, False),
        (7, 3, False),
        (8, 9, False),
        (9, 9, True),
        (10, 10, True),
    }
    unseen_digests_df = spark.range(5000).select(F.xxhash64("id").alias("digest"))
    assert snapshots[0].screen(unseen_digests_df).count() < 50
