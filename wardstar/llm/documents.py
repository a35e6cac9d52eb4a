"""Helpers for reading documents and joining narrow operator results back to the full rows."""

from collections.abc import Callable, Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.operators.columns import column, require_columns
from wardstar.operators.joins import equi_join
from wardstar.operators.sizing import fits_broadcast
from wardstar.scratch import materialize

# IDs may be null or duplicated, so the key includes a text hash to help distinguish rows.
ROW_KEY = ("doc_id", "text_key")

# The Bloom filter uses one byte per ID and is skipped if it would exceed 16 MB.
IDS_PER_FILTER_WORD = 8
MAX_FILTER_WORDS = 2**21


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_key() -> list[Column]:
    """Return the expressions that compute a document's ``ROW_KEY`` columns."""
    return [F.col("doc_id").cast("long"), F.xxhash64(text_or_empty()).alias("text_key")]


def select_keyed_texts(documents_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``ROW_KEY``, a non-null ``text`` and any ``extra_cols``."""
    require_columns(documents_df, ["doc_id", "text"], "a corpus operator")
    return documents_df.select(*row_key(), text_or_empty().alias("text"), *extra_cols)


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only, using Spark's much faster ``lower`` for all-ASCII text."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not guarantee common subexpression elimination inside lambdas.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def join_decisions(
    documents_df: DataFrame,
    decisions_df: DataFrame,
    how: str,
    also_by: Sequence[str] = (),
) -> DataFrame:
    """Pack each document into a ``document`` struct and join it to at most one decision.

    If the decisions are too large to broadcast, they become the build side of a shuffle hash join
    so texts are never sorted, and a Bloom filter on their IDs keeps nearly all unmatched texts out
    of the shuffle. Duplicate texts have different IDs, so they do not cause partition skew.
    """
    doc_struct = F.struct(*map(column, documents_df.columns)).alias("document")
    packed_df = documents_df.select(
        *row_key(), *(F.col(name).cast("string") for name in also_by), doc_struct
    )

    def join_with_hint(df: DataFrame, strategy: str) -> DataFrame:
        return equi_join(
            df, decisions_df.hint(strategy), [*ROW_KEY, *also_by], how, null_safe=True
        )

    if fits_broadcast(decisions_df):
        return join_with_hint(packed_df, "broadcast")
    if (num_words := _bloom_word_count(decisions_df)) > MAX_FILTER_WORDS:
        return join_with_hint(packed_df, "shuffle_hash")
    candidates_df, unmatched_df = _split_by_ids(packed_df, decisions_df, num_words)
    joined_df = join_with_hint(candidates_df, "shuffle_hash")
    return (
        joined_df.unionByName(unmatched_df, True)
        if how in ("left", "left_anti")
        else joined_df
    )


def bloom_filter_by_ids(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Filter ``df`` to the IDs in ``ids_df`` with a Bloom filter, without shuffling ``df``.

    The result may include false positives. All rows are returned if the filter would be too large.
    """
    num_words = _bloom_word_count(ids_df)
    return (
        df if num_words > MAX_FILTER_WORDS else _split_by_ids(df, ids_df, num_words)[0]
    )


def _bloom_word_count(ids_df: DataFrame) -> int:
    return ids_df.count() // IDS_PER_FILTER_WORD + 1


def _split_by_ids(df: DataFrame, ids_df: DataFrame, num_words: int) -> list[DataFrame]:
    """Split rows into possible ID matches and non-matches using a Bloom filter of 64-bit words."""
    id_hash = F.xxhash64("doc_id")
    word_idx = F.pmod(F.shiftright(id_hash, 18), F.lit(num_words)).alias("word")
    bits = (
        F.expr(f"shiftleft(1L, int((xxhash64(doc_id) >> {shift}) & 63))")
        for shift in (0, 6, 12)
    )
    id_mask = reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
    masks_df = F.broadcast(
        ids_df.groupBy(word_idx).agg(F.bit_or(id_mask).alias("mask"))
    )
    joined_df = df.select("*", word_idx).join(masks_df, "word", "left")
    is_candidate = F.zeroifnull("mask").bitwiseAND(id_mask) == id_mask
    return [
        joined_df.where(cond).select(*df.columns)
        for cond in (is_candidate, ~is_candidate)
    ]


def unpack_document(joined_df: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``document`` struct and add ``results``, overwriting columns of the same name."""
    field_names = joined_df.schema["document"].dataType.names
    document_cols = {
        name.lower(): F.col("document")[name].alias(name) for name in field_names
    }
    result_cols = {name: value.alias(name) for name, value in results.items()}
    return joined_df.select(*(document_cols | result_cols).values())


def filter_by_verdicts(documents_df: DataFrame, verdicts_df: DataFrame) -> DataFrame:
    """Return the documents flagged as ``kept``, deduplicated by ID and text.

    ``verdicts_df`` must have ``ROW_KEY`` and one row per input row. Only rejected or duplicate
    keys are joined.
    """
    counts_df = verdicts_df.groupBy(*ROW_KEY, "kept").count()
    exceptions_df = materialize(counts_df.where(~F.col("kept") | (F.col("count") > 1)))
    unique_df = unpack_document(
        join_decisions(documents_df, exceptions_df.select(*ROW_KEY), "left_anti")
    )
    duplicate_keys_df = exceptions_df.where("kept").select(*ROW_KEY)
    if duplicate_keys_df.isEmpty():
        return unique_df
    min_doc = F.min_by("document", F.col("document").cast("string")).alias("document")
    deduped_df = (
        join_decisions(documents_df, duplicate_keys_df, "left_semi")
        .groupBy(*ROW_KEY)
        .agg(min_doc)
    )
    return unique_df.union(unpack_document(deduped_df))
