"""Near-duplicate detection by SimHash (Charikar, 2002), using Golay-code blocking keys.

Texts are read once. All later stages work on distinct fingerprints, so any number of exact
duplicates costs the same as a single document.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wardstar.llm import golay
from wardstar.llm.arrays import group_start_indices
from wardstar.llm.documents import ROW_KEY, filter_by_verdicts, select_keyed_texts
from wardstar.llm.linking import Edges, label_components, find_component_roots
from wardstar.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_texts,
    rebatch_by_group,
)
from wardstar.operators.joins import lookup_join
from wardstar.scratch import materialize

HASH_SEED = 42
# Sample one in this many fingerprints to detect skewed keys. This only affects load balancing.
PROBE_STEP = 64

_SHINGLE_BATCH_SIZE = 2**15


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_rows: int = 4096,
) -> DataFrame:
    """Cluster near-duplicate documents by SimHash fingerprint.

    Returns each row's ``doc_id``, ``text_key``, ``fingerprint``, ``component_id`` and ``kept``.
    Fingerprints within Hamming distance ``max_distance`` are linked, with no false negatives.
    ``component_id`` is the smallest id in the connected component, and is null only if all its ids
    are null. ``kept`` marks the row with that id, choosing one text if the id has several. Texts
    without words have fingerprint zero and are linked like any other. ``tile_rows`` is the
    approximate maximum number of fingerprints compared as one group and doesn't affect the result.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(
            f"the keys cover distances from 0 to {golay.MAX_DISTANCE} bits"
        )
    simhash = map_texts(
        F.col("text"),
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "long",
    )
    fingerprints = materialize(
        select_keyed_texts(documents).select(*ROW_KEY, simhash.alias("fingerprint"))
    )
    return link_fingerprints(fingerprints, max_distance, tile_rows)


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest id, with all its columns."""
    return filter_by_verdicts(
        documents, find_near_duplicates(documents, shingle_words, max_distance)
    )


def link_fingerprints(
    df: DataFrame, max_distance: int = 3, tile_rows: int = 4096
) -> DataFrame:
    """Add ``component_id`` and ``kept`` to rows of ``doc_id``, ``text_key`` and ``fingerprint``."""
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), *ROW_KEY)
    distinct_df = materialize(
        df.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("rows")
        )
    )
    edges_df = _build_verified_edges(
        distinct_df.select("fingerprint"), max_distance, tile_rows
    )
    roots_df = label_components(edges_df).toDF("fingerprint", "root")
    members_df = materialize(
        distinct_df.join(roots_df, "fingerprint", "left")
        .where(F.isnotnull("root") | (F.col("rows") > 1))
        .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    )
    leaders_df = materialize(
        members_df.groupBy("root").agg(F.min("first").alias("leader"))
    )
    leader_lookup_df = lookup_join(
        members_df, leaders_df, ["root"], spread_by=["fingerprint"]
    )
    leader_lookup_df = materialize(leader_lookup_df.select("fingerprint", "leader"))
    leader = F.coalesce("leader", sort_key)
    return lookup_join(df, leader_lookup_df, ["fingerprint"], "left").select(
        *ROW_KEY,
        "fingerprint",
        leader["doc_id"].alias("component_id"),
        leader.eqNullSafe(sort_key).alias("kept"),
    )


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute a text's SimHash as a signed long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words`` words
    is treated as a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[start:] for start in range(width))))
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    counts = np.zeros(64, np.int64)
    n_shingles = len(words) - width + 1
    for _ in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        batch = np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")
        counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * counts > n_shingles).view("<i8")[0])


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> list[int]:
    return [
        fingerprint(text, shingle_words)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def _build_verified_edges(
    fingerprints: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Connect fingerprints within ``max_distance`` by a spanning forest per task, not all pairs."""
    tiled_df = _build_tiled_keys(fingerprints, tile_rows)
    partitioned_df = tiled_df.repartition("key", "tile").sortWithinPartitions(
        "key", "tile"
    )
    return map_batches(
        partitioned_df,
        partial(_build_spanning_forests, max_distance=max_distance),
        "a long, b long",
    )


def _build_tiled_keys(fingerprints: DataFrame, tile_rows: int) -> DataFrame:
    """Emit each fingerprint under all its blocking keys, splitting skewed keys into tiles.

    A skewed key's fingerprints are hashed into buckets, and each pair of buckets forms one tile.
    """

    def explode_keys(df: DataFrame) -> DataFrame:
        return map_batches(df, _emit_blocking_keys, "key long, fingerprint long")

    sample_df = fingerprints.where(
        F.pmod(F.hash("fingerprint"), F.lit(PROBE_STEP)) == 0
    )
    n_buckets = F.ceil(F.count("*") * PROBE_STEP * 2 / tile_rows).alias("parts")
    skewed_df = materialize(
        explode_keys(sample_df).groupBy("key").agg(n_buckets).where(F.col("parts") > 2)
    )
    if skewed_df.isEmpty():
        return explode_keys(fingerprints).withColumn("tile", F.lit(0))
    keyed_df = lookup_join(
        explode_keys(fingerprints),
        skewed_df,
        ["key"],
        "left",
        spread_by=["fingerprint"],
    )
    keyed_df = keyed_df.fillna({"parts": 2}).withColumn(
        "own", F.pmod(F.xxhash64("fingerprint"), "parts")
    )
    other_buckets = F.array_remove(
        F.sequence(F.lit(0), F.col("parts") - 1), F.col("own")
    )
    tile_ids = F.transform(
        other_buckets,
        lambda x: F.least("own", x) * F.col("parts") + F.greatest("own", x),
    )
    return keyed_df.select("key", "fingerprint", F.explode(tile_ids).alias("tile"))


def _emit_blocking_keys(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        row_idx, keys = golay.fingerprint_keys(fingerprints)
        yield {"key": keys, "fingerprint": fingerprints[row_idx]}


def _build_spanning_forests(batches: Batches, max_distance: int) -> Iterator[Columns]:
    for batch in rebatch_by_group(batches, ["key", "tile"]):
        groups = group_start_indices(batch["key"].to_numpy(), batch["tile"].to_numpy())
        edges = _find_close_pairs(groups, batch["fingerprint"].to_numpy(), max_distance)
        vertices, roots = find_component_roots(edges)
        yield {"a": vertices[vertices != roots], "b": roots[vertices != roots]}


def _find_close_pairs(
    groups: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[Edges]:
    """Yield each group's pairs within ``max_distance``, comparing rows at increasing offsets."""
    n_following = (
        np.searchsorted(groups, groups, side="right") - np.arange(len(groups)) - 1
    )
    row_idx = np.flatnonzero(n_following)
    for offset in count(1):
        if not len(row_idx):
            return
        left = fingerprints[row_idx]
        right = fingerprints[row_idx + offset]
        is_close = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        yield left[is_close], right[is_close]
        row_idx = row_idx[n_following[row_idx] > offset]
