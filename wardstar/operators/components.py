"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.operators.joins import lookup_join
from wardstar.operators.sizing import fits_broadcast
from wardstar.scratch import materialize, materialize_and_clean_up


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``vertex`` that has an edge to another vertex.

    ``edges`` has the columns ``a`` and ``b``; a label is an arbitrary vertex of the component.
    Each iteration maps every vertex to the one with the lowest hash among itself and its
    neighbours, then relabels the edges. This shrinks any graph by a constant fraction, so a chain
    of n vertices takes about log2(n) iterations and the total cost is a small multiple of the
    first iteration's.
    """
    return materialize_and_clean_up(edges.sparkSession, lambda: _contract_graph(edges))


def _contract_graph(edges: DataFrame) -> DataFrame:
    remaining = materialize(_deduplicate_edges(edges))
    mappings = []
    while not remaining.isEmpty():
        mapping = materialize(_find_min_neighbours(remaining, seed=len(mappings)))
        remaining = materialize(
            _deduplicate_edges(
                _relabel_vertices(
                    _relabel_vertices(remaining, "a", mapping), "b", mapping
                )
            )
        )
        mappings.append(mapping)
    if not mappings:
        return remaining.toDF("vertex", "component")

    # Compose the mappings in reverse so that each join is no larger than its iteration's mapping.
    # Mappings small enough to broadcast are applied together, without materializing in between.
    later_mappings: list[DataFrame] = []
    for mapping in reversed(mappings):
        if fits_broadcast(mapping) and mapping is not mappings[0]:
            later_mappings.insert(0, mapping)
            continue
        for next_mapping in later_mappings:
            mapping = _relabel_vertices(mapping, "component", next_mapping)
        later_mappings = [materialize(mapping)]
    return later_mappings[0]


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct undirected edges, excluding self-loops."""
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.where(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def hash_sort_key(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("vertex"),
        )

    min_endpoint = F.least(hash_sort_key("a"), hash_sort_key("b")).alias("best")
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("vertex"), min_endpoint
    )
    return candidates.groupBy("vertex").agg(F.min("best")["vertex"].alias("component"))


def _relabel_vertices(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Apply ``mapping`` to the vertices in ``column``, leaving unmapped vertices unchanged."""
    targets = mapping.select(
        F.col("vertex").alias(column), F.col("component").alias("_target")
    )
    joined = lookup_join(df, targets, [column], "left")
    return joined.withColumn(column, F.coalesce("_target", column)).select(*df.columns)
