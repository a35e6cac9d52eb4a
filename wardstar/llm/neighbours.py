"""Approximate nearest neighbour search by cosine similarity, with calibrated recall.

A k-means tree is fitted on a bounded sample, and every row is assigned to a leaf. Leaves are
concatenated and split into equal-sized shards, so a skewed leaf spans several shards. Each query
is sent once to every shard containing a leaf it probes, and is streamed against that shard's rows.
"""

import math
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstar.llm.arrays import group_start_indices, hash_int64
from wardstar.llm.kmeans_tree import KMeansTree, unit_vectors
from wardstar.llm.tasks import Batches, Columns, map_batches, split_batches_by_key
from wardstar.operators.columns import require_columns
from wardstar.scratch import materialize
from wardstar.session import shuffle_partitions

# Maximum vector components per shard. A task holds one shard in memory at a time.
SHARD_COMPONENTS = 2**22
# Below this shard size, shuffling a query costs more than scoring it.
MIN_SHARD_ROWS = 2048
PROBE_GROWTH_FACTOR = 1.1

_MATCH_COLUMNS = "query_id long, query_key long, vec_id long, leaf int, score double"
_QUERY_BATCH_SIZE = 256
_PAIR_BATCH_SIZE = 2**13
_ROUNDING_TOLERANCE = 1e-12


class Calibration(NamedTuple):
    """The number of leaves to probe per query, and the recall measured against brute force."""

    visits: int
    recall: float


def find_nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int = 5, recall: float = 0.96
) -> DataFrame:
    """Index the embeddings, calibrate to the target ``recall``, and run ``VectorIndex.search``."""
    index = VectorIndex.build(embeddings)
    return index.search(queries, k, index.calibrate(queries, k, recall).visits)


class VectorIndex(NamedTuple):
    """An index of ``vec_id`` and ``embedding`` rows, each assigned to a ``leaf`` of the tree.

    A row is excluded, as both query and candidate, if its id is null or its vector is null, is all
    zeros, differs from the most common dimension, or has a null or non-finite component. Rows are
    deduplicated by id and vector.
    """

    rows: DataFrame
    tree: KMeansTree
    leaf_sizes: np.ndarray

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        sample_rows: int = 20_000,
        branching: int = 16,
        seed: int = 0,
    ) -> "VectorIndex":
        """Index every valid row, fitting the tree on at most ``sample_rows`` of them.

        The tree has fewer than ``2 * sample_rows`` nodes.
        """
        valid_df = materialize(_filter_valid_vectors(embeddings))
        dim_counts_df = valid_df.groupBy(F.size("embedding").alias("length")).count()
        dimensions, num_rows = dim_counts_df.orderBy(
            F.desc("count"), "length"
        ).first() or (1, 0)
        df = valid_df.where(F.size("embedding") == dimensions)
        bucket = F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(max(num_rows, 1)))
        sample_df = (
            df.where(bucket < sample_rows)
            .orderBy(bucket, *df.columns)
            .limit(sample_rows)
        )
        sample = unit_vectors(
            _to_scaled_matrix(
                sample_df.toArrow()["embedding"].combine_chunks(), dimensions
            )
        )
        # Target about 2 * sqrt(num_rows) leaves to balance routing cost against scan cost.
        tree = KMeansTree.fit(
            sample, len(sample) / math.sqrt(4 * num_rows + 1), branching, seed
        )

        def assign_leaves(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                leaves = tree.leaves_of(
                    _to_scaled_matrix(batch["embedding"], dimensions)
                )
                yield {
                    "vec_id": batch["vec_id"],
                    "embedding": batch["embedding"],
                    "leaf": leaves,
                }

        indexed_df = materialize(
            map_batches(df, assign_leaves, f"{df.schema.toDDL()}, leaf int")
        )
        leaf_sizes = np.zeros(len(tree.children), np.int64)
        for leaf, size in indexed_df.groupBy("leaf").count().collect():
            leaf_sizes[leaf] = size
        return cls(indexed_df, tree, leaf_sizes)

    @property
    def dimensions(self) -> int:
        return self.tree.centres.shape[1]

    def calibrate(
        self, queries: DataFrame, k: int, recall: float, sample_rows: int = 256
    ) -> Calibration:
        """Increase the probe count until a sample of queries reaches the target ``recall``."""
        sample_df = materialize(
            self._queries(queries).orderBy("query_key").limit(sample_rows)
        )
        ground_truth = (
            self._ranked(sample_df, k, len(self.leaf_sizes))
            .select("query_key", "leaf")
            .collect()
        )
        sample_table, leaf_ranks = sample_df.toArrow(), {}
        vectors = _to_scaled_matrix(
            sample_table["embedding"].combine_chunks(), self.dimensions
        )
        for key, vector in zip(sample_table["query_key"].to_pylist(), vectors):
            order = [
                leaf
                for leaf in self.tree.best_bin_first(vector)
                if self.leaf_sizes[leaf]
            ]
            leaf_ranks[key] = np.zeros(len(self.leaf_sizes), np.int32)
            leaf_ranks[key][order] = np.arange(len(order))
        true_leaf_ranks = np.array(
            [leaf_ranks[key][leaf] for key, leaf in ground_truth] or [0]
        )
        num_probes = 1
        while np.mean(true_leaf_ranks < num_probes) < min(recall, 1):
            num_probes = math.ceil(num_probes * PROBE_GROWTH_FACTOR)
        return Calibration(num_probes, float(np.mean(true_leaf_ranks < num_probes)))

    def search(self, queries: DataFrame, k: int, num_probes: int) -> DataFrame:
        """Return each query's top ``k``: ``query_id``, ``rank``, ``vec_id`` and exact ``score``.

        Rows with the query's own id are excluded, and ties are broken by the smaller id. A query
        probes beyond ``num_probes`` leaves if needed, until it has covered more than ``k`` rows.
        """
        ranked_df = self._ranked(self._queries(queries), k, num_probes)
        return ranked_df.select("query_id", "rank", "vec_id", "score")

    def _queries(self, queries: DataFrame) -> DataFrame:
        valid_df = _filter_valid_vectors(queries).where(
            F.size("embedding") == self.dimensions
        )
        return valid_df.withColumn("query_key", F.xxhash64("vec_id", "embedding"))

    def _ranked(self, queries: DataFrame, k: int, num_probes: int) -> DataFrame:
        num_rows = int(self.leaf_sizes.sum())
        num_tasks = shuffle_partitions(queries.sparkSession)
        rows_per_task = max(MIN_SHARD_ROWS, math.ceil(num_rows / num_tasks))
        shard_rows = min(rows_per_task, math.ceil(SHARD_COMPONENTS / self.dimensions))
        searcher = _ShardSearcher(self.tree, self.leaf_sizes, shard_rows, k, num_probes)
        sharded_df = map_batches(
            self.rows, searcher.place, f"{self.rows.schema.toDDL()}, shard int"
        )
        # Queries are small but expensive to route, so repartition to spread the work over all tasks.
        queries_df = queries.repartition(num_tasks, "query_key")
        routed_df = map_batches(
            queries_df,
            searcher.route,
            f"{queries.schema.toDDL()}, shard int, leaves array<int>",
        )
        combined_df = (
            sharded_df.unionByName(routed_df, allowMissingColumns=True)
            .repartitionById(num_rows // shard_rows + 1, "shard")
            .sortWithinPartitions("shard", F.asc_nulls_last("leaf"), "vec_id")
        )
        matches_df = map_batches(combined_df, searcher.scan, _MATCH_COLUMNS)
        window = Window.partitionBy("query_id", "query_key").orderBy(
            F.desc("score"), "vec_id"
        )
        return matches_df.withColumn("rank", F.row_number().over(window)).where(
            F.col("rank") <= k
        )


class _ShardSearcher:
    """Executor-side logic that assigns rows and queries to shards and searches each shard."""

    def __init__(
        self,
        tree: KMeansTree,
        sizes: np.ndarray,
        shard_rows: int,
        k: int,
        num_probes: int,
    ):
        self.tree = tree
        self.dimensions = tree.centres.shape[1]
        self.sizes = sizes
        self.starts = np.cumsum(sizes) - sizes
        self.shard_rows = shard_rows
        self.k, self.visits = k, num_probes

    def place(self, batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            leaves = batch["leaf"].to_numpy()
            offsets = (
                hash_int64(batch["vec_id"].to_numpy()).view(np.int64)
                % self.sizes[leaves]
            )
            shards = (self.starts[leaves] + offsets) // self.shard_rows
            yield dict(zip(batch.column_names, batch.columns), shard=shards)

    def route(self, batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for start in range(0, len(batch), _QUERY_BATCH_SIZE):
                queries = batch[start : start + _QUERY_BATCH_SIZE]
                routes = list(
                    map(
                        self._trip,
                        _to_scaled_matrix(queries["embedding"], self.dimensions),
                    )
                )
                exploded = queries.take(
                    np.repeat(np.arange(len(routes)), [len(r) for r in routes])
                )
                yield dict(
                    zip(exploded.column_names, exploded.columns),
                    shard=[shard for route in routes for shard in route],
                    leaves=[leaves for route in routes for leaves in route.values()],
                )

    def scan(self, batches: Batches) -> Iterator[Columns]:
        """Buffer each shard's indexed rows, which sort first, then stream its queries over them."""
        for _, shard_batches in groupby(
            split_batches_by_key(batches, "shard"), key=lambda kv: kv[0]
        ):
            buffered, candidates = [], None
            for _, batch in shard_batches:
                num_indexed = len(batch) - batch["leaf"].null_count
                buffered += [batch[:num_indexed]] * bool(num_indexed)
                for start in range(
                    num_indexed, len(batch) if buffered else 0, _QUERY_BATCH_SIZE
                ):
                    candidates = candidates or _Candidates(
                        pa.concat_batches(buffered), self.dimensions, self.k
                    )
                    yield candidates.nearest(batch[start : start + _QUERY_BATCH_SIZE])

    def _trip(self, query: np.ndarray) -> dict[int, list[int]]:
        """Return the leaves to probe for a query, grouped by shard."""
        leaves_by_shard = {}
        leaves_probed = 0
        rows_covered = 0
        for leaf in filter(self.sizes.item, self.tree.best_bin_first(query)):
            start = self.starts.item(leaf)
            size = self.sizes.item(leaf)
            for shard in range(
                start // self.shard_rows, (start + size - 1) // self.shard_rows + 1
            ):
                leaves_by_shard.setdefault(shard, []).append(leaf)
            leaves_probed = leaves_probed + 1
            rows_covered = rows_covered + size
            if leaves_probed >= self.visits and rows_covered > self.k:
                break
        return leaves_by_shard


class _Candidates:
    """A shard's candidate rows, sorted by leaf and id.

    Only the first ``k + 1`` copies of a vector are kept, as later ones can never reach the top k.
    """

    def __init__(self, rows: pa.RecordBatch, dimensions: int, k: int):
        vectors = _to_scaled_matrix(rows["embedding"], dimensions)
        group_ids = np.unique(
            vectors.view(f"V{vectors.strides[0]}").ravel(), return_inverse=True
        )[1]
        order = np.argsort(group_ids, kind="stable")
        keep_idx = np.sort(
            order[np.arange(len(order)) - group_start_indices(group_ids[order]) <= k]
        )
        self.ids, self.leaves = (
            rows[name].to_numpy()[keep_idx] for name in ("vec_id", "leaf")
        )
        self.vectors, self.k = vectors[keep_idx], k
        self.units = unit_vectors(self.vectors)

    def nearest(self, queries: pa.RecordBatch) -> Columns:
        query_ids = queries["vec_id"].to_numpy()
        vectors = _to_scaled_matrix(queries["embedding"], self.vectors.shape[1])
        query_idx, row_idx = self._shortlist(
            query_ids, unit_vectors(vectors), queries["leaves"]
        )
        scores = np.zeros(len(row_idx))
        for start in range(0, len(row_idx), _PAIR_BATCH_SIZE):
            chunk = slice(start, start + _PAIR_BATCH_SIZE)
            scores[chunk] = _cosine_similarities(
                vectors[query_idx[chunk]], self.vectors[row_idx[chunk]]
            )
        order = np.lexsort((self.ids[row_idx], -scores, query_idx))
        top_k = order[
            np.arange(len(order)) - group_start_indices(query_idx[order]) < self.k
        ]
        return {
            "query_id": query_ids[query_idx[top_k]],
            "query_key": queries["query_key"].take(query_idx[top_k]),
            "vec_id": self.ids[row_idx[top_k]],
            "leaf": self.leaves[row_idx[top_k]],
            "score": scores[top_k],
        }

    def _shortlist(
        self, ids: np.ndarray, unit_queries: np.ndarray, probes: pa.Array
    ) -> np.ndarray:
        """Return (query, row) index pairs in each probed leaf's top k, within rounding error."""
        probe_query_idx = np.repeat(np.arange(len(probes)), probes.value_lengths())
        probed_leaves = probes.flatten().to_numpy()
        pairs = [np.zeros((2, 0), np.int64)]
        for leaf in np.intersect1d(probed_leaves, self.leaves):
            query_idx = probe_query_idx[probed_leaves == leaf]
            start, end = np.searchsorted(self.leaves, [leaf, leaf + 1])
            is_not_self = ids[query_idx, None] != self.ids[start:end]
            scores = np.where(
                is_not_self, unit_queries[query_idx] @ self.units[start:end].T, -np.inf
            )
            kth = max(0, end - start - self.k)
            threshold = (
                np.partition(scores, kth, axis=1)[:, [kth]] - _ROUNDING_TOLERANCE
            )
            query_pos, row_pos = np.nonzero((scores >= threshold) & is_not_self)
            pairs.append(np.array([query_idx[query_pos], start + row_pos]))
        return np.hstack(pairs)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    require_columns(df, ["vec_id", "embedding"], "a vector search")
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    vectors_df = df.select(F.col("vec_id").cast("long"), "embedding")
    return vectors_df.where(F.isnotnull("vec_id") & is_finite & is_nonzero).distinct()


def _to_scaled_matrix(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    """Return a float64 matrix with each row scaled by a power of two so squares cannot overflow."""
    vectors = embeddings.flatten().to_numpy().astype(np.float64).reshape(-1, dimensions)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise cosine similarity.

    Unlike a matrix product, this rounds identical pairs the same way regardless of their position.
    """
    norm_products = np.sqrt((left * left).sum(axis=1)) * np.sqrt(
        (right * right).sum(axis=1)
    )
    return (left * right).sum(axis=1) / norm_products
