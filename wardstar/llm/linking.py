"""Connected components of large graphs with 64-bit vertex ids, using union-find in each task."""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.llm.arrays import hash_int64
from wardstar.llm.tasks import Batches, Columns, map_batches
from wardstar.operators.joins import lookup_join
from wardstar.scratch import materialize, materialize_and_clean_up

EDGES_PER_TASK = 1_000_000

Edges = tuple[np.ndarray, np.ndarray]


def label_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``vertex`` of the edges (``a``, ``b``) with its component's ``root`` vertex.

    In each iteration, a task finds the components of its range partition of the edges, and every
    vertex maps to its lowest-ranked candidate root across tasks. Ranks are hashes reseeded per
    iteration, so each removes a constant fraction of the vertices (usually most), even on a chain.
    """
    return materialize_and_clean_up(
        edges.sparkSession, lambda: _compute_labels(edges, edges_per_task)
    )


def _compute_labels(edges: DataFrame, edges_per_task: int) -> DataFrame:
    mappings = []
    while n_edges := (edges := materialize(_deduplicate_edges(edges))).count():
        partitioned = edges.repartitionByRange(
            math.ceil(n_edges / edges_per_task), "a", "b"
        )
        candidates = map_batches(
            partitioned,
            partial(_emit_candidate_roots, seed=len(mappings)),
            "vertex long, root long, rank long",
        )
        mapping = materialize(
            candidates.groupBy("vertex").agg(F.min_by("root", "rank").alias("root"))
        )
        edges = _relabel_vertices(_relabel_vertices(edges, "a", mapping), "b", mapping)
        mappings.append(mapping)
    labels = mappings.pop() if mappings else edges.toDF("vertex", "root")
    for mapping in reversed(mappings):
        labels = _relabel_vertices(mapping, "root", materialize(labels))
    return labels


def find_component_roots(chunks: Iterable[Edges], seed: int = 0) -> Edges:
    """Return the vertices of an edge stream and the lowest-ranked vertex in each one's component.

    Edges are contracted incrementally, so memory use scales only with the number of vertices.
    """
    contracted = (np.zeros(0, np.int64),) * 2
    buffer, n_edges = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_edges += len(chunk[0])
        if n_edges > EDGES_PER_TASK:
            contracted = _contract([contracted, *buffer], seed)
            buffer = []
            n_edges = 0
    return _contract([contracted, *buffer], seed)


def _contract(chunks: list[Edges], seed: int) -> Edges:
    endpoints = np.concatenate([chunk[side] for side in (0, 1) for chunk in chunks])
    _, first_indices, inverse = np.unique(
        _ranks(endpoints, seed), return_index=True, return_inverse=True
    )
    vertices = endpoints[first_indices]
    parent = np.arange(len(first_indices))
    left, right = np.split(inverse, 2)
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
    return vertices, vertices[parent]


def _ranks(vertices: np.ndarray, seed: int) -> np.ndarray:
    return hash_int64(vertices, seed).view(np.int64)


def _emit_candidate_roots(batches: Batches, seed: int) -> Iterator[Columns]:
    chunks = ((batch["a"].to_numpy(), batch["b"].to_numpy()) for batch in batches)
    vertices, roots = find_component_roots(chunks, seed)
    yield {"vertex": vertices, "root": roots, "rank": _ranks(roots, seed)}


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.where(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _relabel_vertices(df: DataFrame, name: str, mapping: DataFrame) -> DataFrame:
    joined = lookup_join(
        df, mapping.toDF(name, "target"), [name], "left", spread_by=df.columns
    )
    return joined.withColumn(name, F.coalesce("target", name)).select(*df.columns)
