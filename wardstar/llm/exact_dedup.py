"""Exact deduplication of a corpus that grows by immutable snapshots.

A snapshot's text digests are bucketed, with one binary fuse filter per bucket. The filters
prefilter a new batch's digests, and only those that pass are looked up in the buckets. Texts are
then fetched only for digests that exist in a snapshot or repeat within the batch, and are compared
byte for byte, so a hash collision never merges different texts.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.llm.documents import ROW_KEY, filter_by_verdicts, select_keyed_texts
from wardstar.llm.fuse_filter import FuseFilter
from wardstar.llm.tasks import Batches, Columns, map_batches, split_batches_by_key
from wardstar.operators.columns import union_all
from wardstar.operators.joins import lookup_join
from wardstar.scratch import materialize, scratch_folder, write_parquet
from wardstar.session import shuffle_partitions

# One task builds a bucket's filter in memory, at about 100 bytes per digest.
DIGESTS_PER_BUCKET = 1_000_000

_FILTER_COLUMNS = "bucket int, buckets int, seed int, segment_length int, cells binary"


def text_digest(text: Column) -> Column:
    """Return the 64-bit hash used to find candidate duplicates of a text."""
    return F.xxhash64(text)


class Snapshot(NamedTuple):
    """An immutable set of documents and its digest index."""

    documents: DataFrame
    digests: DataFrame
    filters: DataFrame

    @classmethod
    def seal(
        cls, documents: DataFrame, folder: str, digests: DataFrame | None = None
    ) -> "Snapshot":
        """Write the documents' digest index to a new folder, without copying their texts.

        Pass precomputed ``digests``, such as the ``match_batch`` result, to skip reading the texts.
        """
        spark = documents.sparkSession
        all_digests = (_with_digest(documents) if digests is None else digests).select(
            "digest"
        )
        buckets = max(
            shuffle_partitions(spark),
            math.ceil(all_digests.count() / DIGESTS_PER_BUCKET),
        )
        bucketed = _assign_buckets(all_digests.distinct(), buckets)
        write_parquet(
            _repartition_by_bucket(bucketed, buckets, F.col("digest")),
            f"{folder}/digests",
        )
        stored = spark.read.schema(bucketed.schema).parquet(f"{folder}/digests")
        filters = map_batches(
            _repartition_by_bucket(stored, buckets),
            lambda batches: _build_filters(batches, buckets),
            _FILTER_COLUMNS,
        )
        write_parquet(filters, f"{folder}/filters")
        return cls.open(documents, folder)

    @classmethod
    def open(cls, documents: DataFrame, folder: str) -> "Snapshot":
        """Load a snapshot of the documents from the index that ``seal`` wrote to ``folder``."""
        spark = documents.sparkSession
        digests = spark.read.schema("digest long, bucket int").parquet(
            f"{folder}/digests"
        )
        filters = spark.read.schema(_FILTER_COLUMNS).parquet(f"{folder}/filters")
        return cls(documents, digests, filters)

    def screen(self, incoming: DataFrame) -> DataFrame:
        """Return the incoming digests that pass their bucket's filter, with their ``bucket``."""
        metadata = self.filters.select("buckets").first()
        buckets = metadata["buckets"] if metadata else 1
        combined = _assign_buckets(incoming, buckets).unionByName(
            self.filters, allowMissingColumns=True
        )
        filter_first = _repartition_by_bucket(combined, buckets, F.isnull("cells"))
        return map_batches(filter_first, _probe_filters, "digest long, bucket int")

    def holds(self, incoming: DataFrame) -> DataFrame:
        """Return the incoming digests confirmed to be in the snapshot. Expects distinct digests."""
        candidates = materialize(self.screen(incoming))
        return self.digests.join(candidates, ["bucket", "digest"], "left_semi").select(
            "digest"
        )


def match_batch(batch: DataFrame, snapshots: Sequence[Snapshot] = ()) -> DataFrame:
    """Flag which rows of a batch to keep, deduplicating within it and against the snapshots.

    Returns ``doc_id``, ``text_key``, ``digest``, ``text_sha256``, ``keep_id`` and ``kept``. For a
    text already in a snapshot, ``keep_id`` is its largest stored id and no batch row is kept.
    Otherwise it is the largest id with that text in the batch. Null ids sort lowest.
    """
    hashed = _with_digest(batch)
    sha256 = F.sha2("text", 256).alias("text_sha256")
    row_digests = materialize(hashed.select(*ROW_KEY, "digest", sha256))
    digest_counts = row_digests.groupBy("digest").count()
    existing = [materialize(snapshot.holds(digest_counts)) for snapshot in snapshots]
    repeated = digest_counts.where(F.col("count") > 1).select("digest")

    candidates = [
        _select_texts_by_digest(
            hashed, materialize(union_all([repeated, *existing])), stored=False
        )
    ]
    for snapshot, digests in zip(snapshots, existing):
        candidates.append(
            _select_texts_by_digest(
                _with_digest(snapshot.documents), digests, stored=True
            )
        )
    is_stored = F.bool_or("stored")
    canonical_id = F.when(
        is_stored, F.max(F.when(F.col("stored"), F.col("doc_id")))
    ).otherwise(F.max("doc_id"))
    by_text = union_all(candidates).groupBy("digest", "text")
    groups = by_text.agg(canonical_id.alias("keeper"), is_stored.alias("stored"))
    groups = materialize(groups.select("digest", sha256, "keeper", "stored"))

    matched = lookup_join(row_digests, groups, ["digest", "text_sha256"], "left")
    keep_id = F.when(F.isnull("stored"), F.col("doc_id")).otherwise(F.col("keeper"))
    is_kept = keep_id.eqNullSafe(F.col("doc_id")) & ~F.coalesce("stored", F.lit(False))
    return matched.select(
        *row_digests.columns, keep_id.alias("keep_id"), is_kept.alias("kept")
    )


def find_exact_duplicates(documents: DataFrame, batches: int = 2) -> DataFrame:
    """Return the ``match_batch`` columns plus ``group_size`` for every row of a corpus.

    Among identical texts (null counts as empty), the largest ``doc_id`` is kept; all rows with that
    id and text are marked ``kept``. ``group_size`` is the number of rows with the text. The corpus
    is processed in roughly equal ``batches`` in descending id order, each indexed as a snapshot
    for later batches. The batch count doesn't affect the result.
    """
    matched = _match_in_batches(documents, batches)
    group_sizes = matched.groupBy("text_sha256").agg(F.count("*").alias("group_size"))
    duplicate_groups = materialize(group_sizes.where(F.col("group_size") > 1))
    return lookup_join(matched, duplicate_groups, ["text_sha256"], "left").fillna(
        {"group_size": 1}
    )


def drop_exact_duplicates(documents: DataFrame, batches: int = 2) -> DataFrame:
    """Keep exactly one row per text, the one with the largest ``doc_id``, with all its columns."""
    return filter_by_verdicts(documents, _match_in_batches(documents, batches))


def _match_in_batches(documents: DataFrame, batches: int) -> DataFrame:
    texts = select_keyed_texts(documents).select("doc_id", "text")
    quantiles = [i / batches for i in range(1, batches)]
    bounds = {
        int(bound)
        for bound in texts.approxQuantile("doc_id", quantiles, 0.01)
        if abs(bound) < 2**63
    }
    snapshots, results = [], []
    for bound in sorted(bounds, reverse=True):
        batch = texts.where(F.col("doc_id") > bound)
        texts = texts.where((F.col("doc_id") <= bound) | F.isnull("doc_id"))
        results.append(match_batch(batch, snapshots))
        snapshots.append(
            Snapshot.seal(batch, scratch_folder(batch.sparkSession), results[-1])
        )
    return union_all([*results, match_batch(texts, snapshots)])


def _with_digest(documents: DataFrame) -> DataFrame:
    return select_keyed_texts(documents).withColumn(
        "digest", text_digest(F.col("text"))
    )


def _select_texts_by_digest(
    df: DataFrame, digests: DataFrame, stored: bool
) -> DataFrame:
    matched = lookup_join(df, digests, ["digest"], "left_semi", spread_by=["doc_id"])
    return matched.select("digest", "text", "doc_id", F.lit(stored).alias("stored"))


def _assign_buckets(digests: DataFrame, buckets: int) -> DataFrame:
    return digests.select(
        "digest", F.pmod("digest", F.lit(buckets)).cast("int").alias("bucket")
    )


def _repartition_by_bucket(df: DataFrame, buckets: int, *order: Column) -> DataFrame:
    return df.repartitionById(buckets, "bucket").sortWithinPartitions("bucket", *order)


def _build_filters(batches: Batches, buckets: int) -> Iterator[Columns]:
    for bucket, chunks in groupby(
        split_batches_by_key(batches, "bucket"), key=lambda item: item[0]
    ):
        fuse_filter = FuseFilter.of(
            np.concatenate([chunk["digest"].to_numpy() for _, chunk in chunks])
        )
        yield {
            "bucket": [bucket],
            "buckets": [buckets],
            "seed": [fuse_filter.seed],
            "segment_length": [fuse_filter.segment_length],
            "cells": [fuse_filter.cells.tobytes()],
        }


def _probe_filters(batches: Batches) -> Iterator[Columns]:
    """Yield the digests that pass their bucket's filter. A bucket with no filter is empty."""
    filters: dict[int, FuseFilter] = {}
    for bucket, chunk in split_batches_by_key(batches, "bucket"):
        if chunk["cells"][0].is_valid:
            filter_row = chunk[:1].to_pylist()[0]
            chunk = chunk[1:]
            cells = np.frombuffer(filter_row["cells"], np.uint8)
            filters = {
                bucket: FuseFilter(
                    filter_row["seed"], filter_row["segment_length"], cells
                )
            }
        if bucket in filters:
            candidates = chunk.filter(
                filters[bucket].may_hold(chunk["digest"].to_numpy())
            )
            yield {"digest": candidates["digest"], "bucket": candidates["bucket"]}
