"""Exact token counts for texts and all their prefixes.

``with_token_counts`` stores a one-byte token count delta per character. Truncation and token
budget queries can then use that column without rerunning the tokenizer.
"""

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.llm.arrays import to_byte_buffer
from wardstar.llm.documents import text_or_empty
from wardstar.llm.prefix_bpe import PrefixCounter, require_byte_level_bpe
from wardstar.llm.tasks import map_texts
from wardstar.llm.tokenizing import CHUNK_SLICE_BYTES, ChunkTable, broadcast_tokenizer
from wardstar.operators.columns import require_columns


def with_token_counts(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``prefix_steps`` for each row's full ``text``.

    The tokenizer must be a byte-level BPE in a ``tokenizers`` JSON file. No special tokens are
    added, and any already in the text count as one token each. The first n signed bytes of
    ``prefix_steps`` sum to the token count of the first n characters encoded on their own. Null
    text is treated as empty.
    """
    require_columns(documents, ["text"], "token counts")
    definition = broadcast_tokenizer(documents.sparkSession, tokenizer_path)
    require_byte_level_bpe(json.loads(definition.value))

    def count_tokens(texts: pa.Array) -> dict:
        steps = _build_step_table(definition.value)(texts)
        return {
            "n_tokens": [row.sum() for row in _split_step_arrays(steps)],
            "prefix_steps": steps,
        }

    counts = map_texts(
        F.col("text"),
        count_tokens,
        "n_tokens long, prefix_steps binary",
        slice_bytes=CHUNK_SLICE_BYTES,
    )
    return documents.withColumns(
        {
            "n_bytes": F.octet_length(text_or_empty()).cast("long"),
            "n_tokens": counts["n_tokens"],
            "prefix_steps": counts["prefix_steps"],
        }
    )


def tokens_in_prefix(prefix_steps: Column, num_chars: Column) -> Column:
    """Count the tokens in the first ``num_chars`` characters; null if either input is null."""
    return _query_prefix_steps(
        lambda steps, length: steps[: max(length, 0)].sum(), prefix_steps, num_chars
    )


def longest_prefix_within(prefix_steps: Column, budget: Column) -> Column:
    """Return the character length of the longest prefix with at most ``budget`` tokens.

    Token counts are not monotonic, so the result may extend past the first prefix that exceeds
    the budget. Returns null if either input is null.
    """

    def find_longest_prefix(steps: np.ndarray, max_tokens: int) -> int:
        return np.flatnonzero(np.cumsum(steps) <= max_tokens).max(initial=-1) + 1

    return _query_prefix_steps(find_longest_prefix, prefix_steps, budget)


def truncate_to_budget(df: DataFrame, budget: Column | int) -> DataFrame:
    """Truncate ``with_token_counts`` rows to the longest prefix within budget and update counts."""
    length = longest_prefix_within(F.col("prefix_steps"), F.lit(budget))
    text = F.substring(text_or_empty(), 1, length)
    return df.withColumns(
        {
            "text": text,
            "n_bytes": F.octet_length(text).cast("long"),
            "n_tokens": tokens_in_prefix(F.col("prefix_steps"), length),
            "prefix_steps": F.substring("prefix_steps", 1, length),
        }
    )


@lru_cache(maxsize=1)
def _build_step_table(definition: str) -> ChunkTable:
    counter = PrefixCounter(definition)
    return ChunkTable(
        lambda chunks: pa.array(map(counter.steps, chunks), pa.large_binary())
    )


def _split_step_arrays(steps: pa.Array) -> list[np.ndarray]:
    data, offsets = to_byte_buffer(steps)
    return np.split(data.view(np.int8), offsets[1:-1])


def _query_prefix_steps(query_func, prefix_steps: Column, query_arg: Column) -> Column:
    def evaluate_batch(steps: pa.Array, query_args: pa.Array) -> pa.Array:
        results = (
            (
                None
                if None in (row, value)
                else int(query_func(np.frombuffer(row, np.int8), value))
            )
            for row, value in zip(steps.tolist(), query_args.tolist())
        )
        return pa.array(results, pa.int64())

    return F.arrow_udf(evaluate_batch, "long")(prefix_steps, query_arg.cast("long"))
