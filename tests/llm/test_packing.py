import math
import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tests.llm.corpora import create_documents_df, edge_case_rows, prose
from tests.llm.fragments import generate_random_texts
from wardstar.llm import packing, tokenizing
from wardstar.llm.packing import Piece, assemble_sequences, best_fit, pack_documents
from wardstar.llm.recipe import COUNTING_TOKENIZER, PACKING_TOKENIZER


def load_tokenizer(name):
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def ids_of(content):
    return np.frombuffer(content, "<u4").tolist()


def pack_lengths(lengths, **kwargs):
    pieces = (
        Piece(n, 0, length, bytes(4 * length)) for n, length in enumerate(lengths)
    )
    return [
        [piece.length for piece in window.pieces]
        for window in best_fit(pieces, 10, **kwargs)
    ]


def check_packing(pieces_df, rows, capacity):
    """Assert that each token is packed once, with no gaps or overflow, and return the sequences."""
    tokenizer = load_tokenizer(PACKING_TOKENIZER)
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    actual, sequences = Counter(), defaultdict(list)
    for piece in sorted(pieces_df.collect(), key=lambda piece: piece.offset):
        ids = ids_of(piece.ids)
        assert piece.length == len(ids) > 0 and piece.offset == len(
            sequences[piece.sequence_id]
        )
        sequences[piece.sequence_id] += ids
        actual.update(
            (piece.doc_id, piece.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, piece.start)
        )
    assert actual == expected
    assert all(len(ids) <= capacity for ids in sequences.values())
    return sequences


def test_best_fit_selects_tightest_window_and_closes_fullest():
    assert pack_lengths([6, 7, 2, 5, 4, 23], open_windows=2, max_padding=9) == [
        [7, 2],
        [6, 4],
        [10],
        [10],
        [5, 3],
    ]


def test_best_fit_splits_piece_to_avoid_excess_padding():
    assert pack_lengths([6, 6, 6], open_windows=2, max_padding=1) == [[6, 4], [6, 2]]


@pytest.mark.parametrize(
    "rows", [edge_case_rows() + generate_random_texts(500), []], ids=["odd", "empty"]
)
def test_handles_edge_cases_and_empty_input(spark, rows):
    check_packing(
        pack_documents(create_documents_df(spark, rows), PACKING_TOKENIZER, end_id=1),
        rows,
        2048,
    )


def test_merges_partial_sequences_across_partitions_with_little_padding(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "PIECES_PER_MERGE", 150)
    rng = random.Random(6)
    rows = [(n, prose(n, rng.choice([1, 27, 28, 29, 90]))) for n in range(1500)]
    docs_df = create_documents_df(spark, rows, partitions=16)
    pieces_df = pack_documents(
        docs_df, PACKING_TOKENIZER, 1, 256, open_windows=16, max_padding=2
    )
    sequences = check_packing(pieces_df, rows, 256)
    assert len(sequences) <= 1.01 * math.ceil(sum(map(len, sequences.values())) / 256)
    for row in assemble_sequences(pieces_df, 256, pad_id=7).collect():
        ids = sequences.pop(row.sequence_id)
        assert ids_of(row.ids) == ids + [7] * (
            0 if len(ids).bit_count() == 1 else 256 - len(ids)
        )
    assert not sequences


@pytest.mark.parametrize("prefix_space", [False, True], ids=["by chunks", "whole"])
def test_encoder_matches_tokenizer_under_cache_eviction(monkeypatch, prefix_space):
    monkeypatch.setattr(tokenizing, "REMEMBERED_CHUNKS", 40)
    tokenizer = load_tokenizer(COUNTING_TOKENIZER)
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=prefix_space)
    encode = tokenizing.id_encoder(tokenizer.to_str())
    for count in range(20, 30):
        texts = ["", *(text for _, text in generate_random_texts(count))]
        assert list(map(ids_of, encode(pa.array(texts)).to_pylist())) == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
