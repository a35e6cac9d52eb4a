"""Line-level deduplication across documents, using only DataFrame functions.

Only line hashes are sorted, and the result is a small keep bitmap per document. Bitmaps can be
stored alongside an unchanged corpus and applied on read.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.llm.documents import (
    ROW_KEY,
    ascii_lower,
    join_decisions,
    select_keyed_texts,
    let,
    unpack_document,
)
from wardstar.operators.skew import find_hot_keys
from wardstar.scratch import materialize

WHITE_SPACE = " \t\n\x0b\f\r"


def compute_keep_bitmaps(
    documents: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Return each document's keep bitmap: ``doc_id``, ``text_key``, ``n_dropped``, ``keep_runs``.

    Texts are split on line feeds; a null or empty text is one empty line. A line's key is the line
    with whitespace trimmed and A to Z lower-cased. A key of at least ``min_length`` code points
    that appears under at least ``min_documents`` distinct ids is kept only under the largest id,
    including all its repeats there. All null ids count as a single id that sorts lowest.

    ``keep_runs`` is the run-length encoded bitmap: the zero-based ``first`` and ``last`` line of
    each run of kept lines. Documents with no dropped lines have no output row.
    """
    hashes = F.transform(
        F.split("text", "\n"), lambda line: _line_hash(line, min_length)
    )
    hashed = materialize(
        select_keyed_texts(documents).select(*ROW_KEY, hashes.alias("hashes"))
    )
    occurrences = hashed.select(
        *ROW_KEY,
        F.size("hashes").alias("n_lines"),
        F.posexplode("hashes").alias("position", "hash"),
    ).where(F.isnotnull("hash"))
    positions = F.sort_array(F.collect_set("position")).alias("dropped")
    dropped_lines = (
        _find_duplicate_occurrences(occurrences, min_documents)
        .groupBy(*ROW_KEY, "n_lines")
        .agg(positions)
    )
    return dropped_lines.select(
        *ROW_KEY,
        F.size("dropped").cast("long").alias("n_dropped"),
        _complement_runs(F.col("dropped"), F.col("n_lines")).alias("keep_runs"),
    )


def apply_keep_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each document's ``text`` to its kept lines, and add ``n_lines`` and ``n_dropped``.

    Documents with a null text or with every line dropped are returned with an empty text.
    """
    text = F.coalesce("document.text", F.lit(""))
    kept_positions = F.flatten(
        F.transform("keep_runs", lambda run: F.sequence(run["first"], run["last"]))
    )
    filtered_text = let(
        F.split(text, "\n"),
        lambda lines: F.array_join(
            F.transform(kept_positions, lambda position: lines[position]), "\n"
        ),
    )
    n_line_feeds = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
    return unpack_document(
        join_decisions(documents, bitmaps, "left"),
        text=F.when(F.isnull("keep_runs"), text).otherwise(filtered_text),
        n_lines=n_line_feeds.cast("long") + 1,
        n_dropped=F.coalesce("n_dropped", F.lit(0)),
    )


def drop_repeated_lines(
    documents: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Deduplicate lines by running ``compute_keep_bitmaps`` and applying the result."""
    bitmaps = materialize(compute_keep_bitmaps(documents, min_length, min_documents))
    return apply_keep_bitmaps(documents, bitmaps)


def _line_hash(line: Column, min_length: int) -> Column:
    """Return the first 128 bits of the SHA-256 of a line's key, or null if the key is too short."""

    def digest(stripped: Column) -> Column:
        hex_digest = F.sha2(ascii_lower(stripped), 256)
        return F.when(
            F.length(stripped) >= min_length, F.unhex(F.substring(hex_digest, 1, 32))
        )

    return let(F.btrim(line, F.lit(WHITE_SPACE)), digest)


def _find_duplicate_occurrences(
    occurrences: DataFrame, min_documents: int
) -> DataFrame:
    """Return the line occurrences to drop.

    For each hash, the first document in descending id order keeps the line. Hot keys too frequent
    for one task are salted, and are evaluated against their pre-aggregated totals instead.
    There are at most a few hot keys per shuffle partition, so their totals are broadcast.
    """
    hot_keys = F.broadcast(materialize(find_hot_keys(occurrences, ["hash"])))
    totals = (
        occurrences.join(hot_keys, "hash")
        .groupBy("hash", "_fan_out")
        .agg(
            F.max("doc_id").alias("keeper"),
            F.count_distinct(F.struct("doc_id")).alias("holders"),
        )
    )
    salt = F.pmod(F.xxhash64(*ROW_KEY, "position"), F.coalesce("_fan_out", F.lit(1)))
    doc_id_desc = F.desc_nulls_last("doc_id")
    ordered = (
        occurrences.join(F.broadcast(totals), "hash", "left")
        .withColumn("slice", salt)
        .repartitionByRange("hash", "slice")
        .sortWithinPartitions("hash", "slice", doc_id_desc, "position")
    )
    window = Window.partitionBy("hash", "slice")
    ranked = ordered.withColumn(
        "turn", F.dense_rank().over(window.orderBy(doc_id_desc))
    )
    is_first = F.when(F.isnull("holders"), F.col("turn") == 1).otherwise(
        F.col("doc_id").eqNullSafe(F.col("keeper"))
    )
    is_common = F.coalesce("holders", F.max("turn").over(window)) >= min_documents
    return ranked.withColumn("surplus", is_common & ~is_first).where("surplus")


def _complement_runs(dropped: Column, n_lines: Column) -> Column:
    """Return the runs of positions below ``n_lines`` missing from the sorted ``dropped`` array."""
    gaps = F.zip_with(
        F.array_prepend(dropped, -1),
        F.array_append(dropped, n_lines),
        lambda before, after: F.struct(
            (before + 1).alias("first"), (after - 1).alias("last")
        ),
    )
    return F.filter(gaps, lambda run: run["first"] <= run["last"])
