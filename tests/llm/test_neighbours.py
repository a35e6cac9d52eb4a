import math
from collections import defaultdict

import numpy as np
import pytest

from wardstar.llm import neighbours
from wardstar.llm.kmeans_tree import KMeansTree, unit_vectors
from wardstar.llm.neighbours import VectorIndex, find_nearest_neighbours


def create_embeddings_df(spark, rows):
    return spark.createDataFrame(
        [(*row, "extra", "extra") for row in rows],
        "vec_id long, embedding array<double>, leaf string, score string",
    )


def group_neighbours_by_query(result_df):
    groups = defaultdict(list)
    for row in result_df.orderBy("rank").collect():
        assert row.rank == len(groups[row.query_id]) + 1
        groups[row.query_id].append((row.vec_id, row.score))
    return groups


def clustered(count, seed):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(30, 16))
    return centroids[rng.integers(0, 30, count)] + 0.4 * rng.normal(size=(count, 16))


def test_search_starts_at_assigned_leaf_and_visits_each_leaf_once():
    vectors = unit_vectors(clustered(2000, seed=0))
    tree = KMeansTree.fit(vectors, leaf_size=20, branching=4, seed=0)
    leaves = [node for node, children in enumerate(tree.children) if not children]
    for vector, assigned_leaf in zip(vectors[:20], tree.leaves_of(vectors)):
        visit_order = list(tree.best_bin_first(vector))
        assert visit_order[0] == assigned_leaf and sorted(visit_order) == leaves


def test_calibrated_recall_generalizes_to_held_out_queries(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MIN_SHARD_ROWS", 100)
    vectors = clustered(6000, seed=1)
    vectors[::3] = vectors[0]
    df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    index = VectorIndex.build(df, sample_rows=1500)
    assert index.leaf_sizes.sum() == len(vectors)
    calibration = index.calibrate(df.where("vec_id % 10 = 1"), k=5, recall=0.96)
    assert (
        calibration.recall >= 0.96
        and calibration.visits < np.count_nonzero(index.leaf_sizes) / 4
    )

    actual = group_neighbours_by_query(
        index.search(df.where("vec_id % 10 = 0"), 5, calibration.visits)
    )
    normalized, hits = unit_vectors(vectors), 0
    for query_id, pairs in actual.items():
        similarities = (normalized * normalized[query_id]).sum(axis=1)
        ids, scores = zip(*pairs)
        assert scores == pytest.approx(similarities[list(ids)], abs=1e-12)
        similarities[query_id] = -2
        hits += len(set(ids) & set(np.argsort(-similarities, kind="stable")[:5]))
    assert len(actual) == 600 and hits >= 0.92 * 5 * 600
    assert [vec_id for vec_id, _ in actual[0]] == [3, 6, 9, 12, 15]


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, math.inf],
        [1.0] * 3,
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [0.0, 1e300]),
        (2, [0.0, 1e-300]),
        (4, [-2.0, 0.0]),
    ]
    df = create_embeddings_df(
        spark, [*enumerate(invalid_vectors, 10), (None, [1.0, 1.0]), *valid_rows]
    )
    actual = group_neighbours_by_query(find_nearest_neighbours(df, df))
    assert set(actual) == {1, 2, 3, 4}
    assert actual[1] == [(2, 0.0), (3, 0.0), (4, -1.0)]
    assert actual[2] == [(3, 1.0), (1, 0.0), (4, 0.0)]


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])]], ids=["empty", "single"])
def test_returns_no_rows_without_candidates(spark, rows):
    assert (
        find_nearest_neighbours(
            create_embeddings_df(spark, rows), create_embeddings_df(spark, rows)
        ).collect()
        == []
    )
