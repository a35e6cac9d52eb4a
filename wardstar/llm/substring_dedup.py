"""Exact substring deduplication across documents using seed-and-extend matching.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the n-gram with the minimum hash in each
word window as its anchor. Identical windows select the same anchor, and one anchor covers about
twenty windows. Only anchors shared by multiple documents are joined with their surrounding text.

Seed occurrences are never compared pairwise. Each is extended in both directions against the
seed's leader, its occurrence in the earliest document. Windows that span a mismatch can only match
windows with the same mismatch, so they are regrouped under a longer seed that includes it.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstar.llm.arrays import Words, to_byte_buffer
from wardstar.llm.documents import (
    ROW_KEY,
    join_decisions,
    select_keyed_texts,
    unpack_document,
)
from wardstar.llm.seeds import ANCHOR_COLUMNS, SEED_COLUMNS, extend_seeds, winnow
from wardstar.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_texts,
    text_slices,
    rebatch_by_group,
    materialize_and_clean_shuffle,
)
from wardstar.operators.columns import union_all
from wardstar.operators.joins import lookup_join
from wardstar.scratch import materialize, materialize_and_clean_up

_ANCHOR_FIELDS = ("seed", "start", "lead", "length")


def find_repeats(
    documents: DataFrame,
    min_words: int = 50,
    anchor_words: int = 12,
    seed_rows: int = 1_000,
) -> DataFrame:
    """Return maximal duplicate spans as ``doc_id``, ``text_key`` and word range ``[start, end)``.

    Words are split on ASCII whitespace and compared bytewise. A word is a duplicate if it is part
    of ``min_words`` consecutive words that also occur in a document with a smaller id. Repeats
    within one id and documents with a null id are ignored. ``anchor_words`` and ``seed_rows`` (the
    approximate limit on a seed's occurrences per task) do not affect the result. Only the result
    is retained in the shared folder; intermediate anchors and passages are deleted.
    """
    if min(min_words, anchor_words, seed_rows) < 1:
        raise ValueError("windows, anchors and seed groups can't be empty")
    anchor = min(anchor_words, min_words)
    return materialize_and_clean_up(
        documents.sparkSession,
        lambda: _merge_overlapping_matches(
            _find_matches(documents, min_words, anchor, seed_rows)
        ),
    )


def remove_repeats(documents: DataFrame, repeats: DataFrame) -> DataFrame:
    """Remove the spans returned by ``find_repeats`` and add ``n_words`` and ``n_removed``.

    Each span is removed with its trailing whitespace; the rest of ``text`` is unchanged. A
    document is retained even if all its words are removed. Null text becomes an empty string.
    """
    spans = F.sort_array(F.collect_list(F.array("start", "end"))).alias("spans")
    joined = join_decisions(
        documents, materialize(repeats.groupBy(*ROW_KEY).agg(spans)), "left"
    )
    result = map_texts(
        F.col("document.text"),
        _remove_spans,
        "text string, n_words long, n_removed long",
        F.col("spans"),
    )
    text = F.coalesce(result["text"], "document.text", F.lit(""))
    return unpack_document(
        joined, text=text, n_words=result["n_words"], n_removed=result["n_removed"]
    )


def _find_matches(
    documents: DataFrame, window: int, anchor: int, seed_rows: int
) -> DataFrame:
    """Extend shared seeds, then the longer seeds produced by mismatches, until none remain."""
    extend = partial(_extend_groups, window=window, anchor=anchor)
    seeds = materialize_and_clean_shuffle(_find_shared_seeds(documents, window, anchor))
    matches = []
    while not matches or not seeds.isEmpty():
        partitioned = _partition_by_seed(seeds, seed_rows)
        extended = materialize_and_clean_shuffle(
            map_batches(partitioned, extend, SEED_COLUMNS)
        )
        matches.append(extended.where(F.isnull("seed")))
        seeds = extended.where(F.isnotnull("seed"))
    return union_all(matches)


def _find_shared_seeds(documents: DataFrame, window: int, anchor: int) -> DataFrame:
    """Return occurrences of anchors shared by multiple ids, with the text their windows cover."""
    texts = select_keyed_texts(documents).where(F.isnotnull("doc_id"))
    anchors = materialize(
        map_batches(
            texts,
            partial(_extract_anchors, window=window, anchor=anchor),
            ANCHOR_COLUMNS,
        )
    )
    is_shared = F.min("doc_id") < F.max("doc_id")
    shared_seeds = (
        anchors.groupBy("seed")
        .agg(is_shared.alias("shared"))
        .where("shared")
        .select("seed")
    )
    shared_anchors = lookup_join(
        anchors,
        materialize_and_clean_shuffle(shared_seeds),
        ["seed"],
        "left_semi",
        spread_by=["doc_id", "start"],
    )
    occurrences = F.sort_array(
        F.collect_set(F.struct("start", "lead", "length", "seed"))
    )
    per_document = materialize_and_clean_shuffle(
        shared_anchors.groupBy(*ROW_KEY).agg(occurrences.alias("places"))
    )
    joined = join_decisions(documents, per_document, "inner")
    return map_batches(
        joined.select(*ROW_KEY, "document.text", "places"), _passages, SEED_COLUMNS
    )


def _partition_by_seed(seeds: DataFrame, seed_rows: int) -> DataFrame:
    """Partition occurrences by seed, salting hot seeds and copying their leader to each slice."""
    num_slices = F.ceil(F.count("*") / seed_rows).alias("slices")
    hot_seeds = materialize(
        seeds.groupBy("seed").agg(num_slices).where(F.col("slices") > 1)
    )
    with_slice_counts = lookup_join(
        seeds, hot_seeds, ["seed"], "left", spread_by=["doc_id", "start"]
    )
    with_slice_counts = with_slice_counts.fillna({"slices": 1})
    sort_keys = [*ROW_KEY, "start", "lead", "length"]
    leaders = (
        with_slice_counts.where(F.col("slices") > 1)
        .groupBy("seed", "slices")
        .agg(F.min(F.struct(*sort_keys, "shifts", "passage")).alias("leader"))
        .withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .select("seed", "slices", "slice", "leader.*")
    )
    salted = with_slice_counts.withColumn(
        "slice", F.pmod(F.xxhash64("doc_id", "start"), "slices")
    )
    partitioned = salted.unionByName(leaders).repartition("seed", "slice")
    return partitioned.sortWithinPartitions("seed", "slice", *sort_keys)


def _merge_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches within each document."""
    window_spec = Window.partitionBy(*ROW_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    start = F.col("start") + F.col("shift")
    return (
        matches.withColumn("shift", F.explode("shifts"))
        .select(*ROW_KEY, start.alias("start"), (start + F.col("length")).alias("end"))
        .withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("passage", F.count_if("opens").over(window_spec))
        .groupBy(*ROW_KEY, "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("passage")
    )


def _extract_anchors(batches: Batches, window: int, anchor: int) -> Iterator[Columns]:
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            text_indices, anchors = winnow(
                Words.of(batch["text"][row_slice]), window, anchor
            )
            keys = {name: batch[name][row_slice].take(text_indices) for name in ROW_KEY}
            yield {**keys, **anchors}


def _passages(batches: Batches) -> Iterator[Columns]:
    """Yield each document's distinct passages; a run of one word would otherwise emit one per word."""
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            words, anchor_lists = (
                Words.of(batch["text"][row_slice]),
                batch["places"][row_slice],
            )
            text_indices = np.repeat(
                np.arange(len(anchor_lists)), anchor_lists.value_lengths()
            )
            anchors = {
                name: anchor_lists.flatten().field(name).to_numpy()
                for name in _ANCHOR_FIELDS
            }
            first_words = words.text_bounds[text_indices] + anchors["start"]
            passages = words.passages(first_words, first_words + anchors["length"] - 1)
            starts, rows_by_passage = anchors["start"].tolist(), defaultdict(list)
            for row, key in enumerate(zip(text_indices.tolist(), passages)):
                rows_by_passage[key].append(row)
            first_rows = [rows[0] for rows in rows_by_passage.values()]
            yield {
                **{
                    name: batch[name][row_slice].take(text_indices[first_rows])
                    for name in ROW_KEY
                },
                **{name: values[first_rows] for name, values in anchors.items()},
                "shifts": [
                    [starts[i] - starts[rows[0]] for i in rows]
                    for rows in rows_by_passage.values()
                ],
                "passage": [passage for _, passage in rows_by_passage],
            }


def _extend_groups(batches: Batches, window: int, anchor: int) -> Iterator[Columns]:
    for batch in rebatch_by_group(batches, ["seed", "slice"], batch_bytes=2**21):
        yield from extend_seeds(batch, window, anchor)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Columns:
    """Remove word spans from each text, returning a null ``text`` for unchanged rows."""
    words, (data, text_offsets) = Words.of(texts), to_byte_buffer(texts)
    deduplicated = [None] * len(texts)
    removed_counts = np.zeros(len(texts), np.int64)
    for row in np.flatnonzero(spans.is_valid()):
        start_word, end_word = words.text_bounds[row : row + 2]
        span_bounds = np.array(spans[row].as_py())
        word_offsets = np.append(
            words.starts[start_word:end_word], text_offsets[row + 1]
        )
        keep_bounds = [
            text_offsets[row],
            *word_offsets[span_bounds.ravel()],
            text_offsets[row + 1],
        ]
        deduplicated[row] = b"".join(
            data[a:b].tobytes() for a, b in zip(keep_bounds[::2], keep_bounds[1::2])
        )
        removed_counts[row] = np.diff(span_bounds).sum()
    return {
        "text": deduplicated,
        "n_words": words.per_text(),
        "n_removed": removed_counts,
    }
