import os
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import create_documents_df, edge_case_rows, collect_row_counts
from tests.llm.fragments import FRAGMENTS, generate_random_texts
from wardstar.llm.prefix_bpe import PrefixCounter
from wardstar.llm.recipe import COUNTING_TOKENIZER, PACKING_TOKENIZER
from wardstar.llm.token_counts import (
    tokens_in_prefix,
    truncate_to_budget,
    with_token_counts,
)


@pytest.fixture(scope="module")
def definition():
    return Path(os.environ["TOKENIZER_DIR"], COUNTING_TOKENIZER).read_text(
        encoding="utf-8"
    )


@pytest.fixture(scope="module")
def encoded_length(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.fixture(scope="module")
def counter(definition):
    return PrefixCounter(definition)


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map("".join)
)
def test_prefix_token_counts_match_tokenizer(counter, encoded_length, text):
    assert counter.counts(text) == [
        encoded_length(text[:n]) for n in range(len(text) + 1)
    ]


@pytest.mark.parametrize(
    "rows", [edge_case_rows() + generate_random_texts(500), []], ids=["odd", "empty"]
)
def test_counts_bytes_and_tokens_per_document(spark, encoded_length, rows):
    counts_df = with_token_counts(create_documents_df(spark, rows), COUNTING_TOKENIZER)
    assert collect_row_counts(counts_df, "doc_id", "n_bytes", "n_tokens") == Counter(
        (doc_id, len((text or "").encode()), encoded_length(text or ""))
        for doc_id, text, *_ in rows
    )


def test_stored_prefix_steps_support_prefix_counts_and_truncation(
    spark, encoded_length, tmp_path
):
    rows = [*generate_random_texts(200), (200, None)]
    with_token_counts(
        create_documents_df(spark, rows), COUNTING_TOKENIZER
    ).write.parquet(str(tmp_path / "counts"))
    counts_df = spark.read.parquet(str(tmp_path / "counts"))
    prefix_token_count = tokens_in_prefix(F.col("prefix_steps"), F.col("doc_id") % 40)
    assert collect_row_counts(counts_df, "doc_id", prefix_token_count) == Counter(
        (n, encoded_length((text or "")[: n % 40])) for n, text in rows
    )
    expected = Counter()
    for n, text in rows:
        prefixes = ((text or "")[:end] for end in range(len(text or ""), -1, -1))
        longest_prefix = next(
            prefix for prefix in prefixes if encoded_length(prefix) <= n % 25
        )
        expected[n, longest_prefix, encoded_length(longest_prefix)] += 1
    truncated_df = truncate_to_budget(counts_df, F.col("doc_id") % 25)
    assert collect_row_counts(truncated_df, "doc_id", "text", "n_tokens") == expected


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        with_token_counts(create_documents_df(spark, []), PACKING_TOKENIZER)
