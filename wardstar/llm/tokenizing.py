"""Tokenization with a per-chunk cache, so that frequent words are encoded only once."""

import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wardstar.llm.arrays import from_byte_buffer, is_blank, to_byte_buffer

ID_TYPE = np.dtype("<u4")
# Every lookup rehashes all cached chunks, so use large slices to amortize the cost.
CHUNK_SLICE_BYTES = 8 * 2**20
# The cache plus a slice's new chunks usually stays below 2^20, where Arrow's hash table grows 4x.
REMEMBERED_CHUNKS = 850_000

# The last two UTF-8 bytes of each non-ASCII whitespace character.
_WIDE_SPACE_ENDINGS = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]
# Synthetic text covering the chunk boundaries where some tokenizers merge or insert tokens.
_PROBE_TEXT = (
    "It's the end.\n\n  Of the 12 345 lines,\tall;\r\n \n(in  a row)\n    é 中 "
)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a ``tokenizers`` JSON file. Bare filenames resolve against ``$TOKENIZER_DIR``."""
    base_dir = "" if os.path.dirname(path) else os.environ.get("TOKENIZER_DIR", "")
    return spark.sparkContext.broadcast(
        Path(base_dir, path).read_text(encoding="utf-8")
    )


class ChunkTable:
    """Encodes texts to bytes chunk by chunk, using a bounded cache of encoded chunks.

    A chunk is a run of whitespace followed by a run of non-whitespace characters.
    """

    def __init__(self, encode_chunks: Callable[[list[str]], pa.Array]):
        self._translate = encode_chunks
        self._chunks = self._values = pa.array([], pa.large_binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        encoded = self._look_up(texts)
        # Python workers are reused across tasks, so release the lookup's temporary memory.
        pa.default_memory_pool().release_unused()
        return encoded

    def _look_up(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = to_byte_buffer(texts)
        chunk_offsets = _chunk_bounds(data, text_offsets)
        num_cached = len(self._chunks)
        dict_array = pa.concat_arrays(
            [self._chunks, from_byte_buffer(data, chunk_offsets)]
        ).dictionary_encode()
        uncached = dict_array.dictionary[num_cached:].cast(pa.large_string())
        batches = (
            uncached[start : start + 1000].tolist()
            for start in range(0, len(uncached), 1000)
        )
        values = pa.concat_arrays([self._values, *map(self._translate, batches)])
        # Frequent chunks tend to appear early, so evict the newest entries first.
        cache_size = (
            len(values)
            if len(values) <= REMEMBERED_CHUNKS
            else REMEMBERED_CHUNKS * 3 // 4
        )
        self._chunks, self._values = (
            dict_array.dictionary[:cache_size],
            values[:cache_size],
        )
        output, output_offsets = to_byte_buffer(
            values.take(dict_array.indices[num_cached:])
        )
        return from_byte_buffer(
            output, output_offsets[np.searchsorted(chunk_offsets, text_offsets)]
        )


@lru_cache(maxsize=1)
def id_encoder(definition: str) -> Callable[[pa.Array], pa.Array]:
    """Return an encoder from texts to token ids as ``ID_TYPE`` bytes, adding no special tokens.

    Falls back to encoding whole texts if tokenization depends on context across whitespace.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_batch(texts: list[str]) -> pa.Array:
        encoded = tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(
            np.array(encoded.word_ids, np.int64), np.arange(len(texts) + 1)
        )
        return from_byte_buffer(
            np.array(encoded.ids, ID_TYPE), offsets * ID_TYPE.itemsize
        )

    chunk_encoder = ChunkTable(encode_batch)
    if chunk_encoder(pa.array([_PROBE_TEXT])).equals(encode_batch([_PROBE_TEXT])):
        return chunk_encoder
    return lambda texts: pa.concat_arrays(
        [encode_batch([text]) for text in texts.tolist()]
    )


def _chunk_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of ASCII whitespace following non-whitespace."""
    is_whitespace = is_blank(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_whitespace[1:] & ~is_whitespace[:-1]
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    suffixes = (
        data[after_multibyte - 2].astype(np.int32) << 8 | data[after_multibyte - 1]
    )
    is_boundary[after_multibyte[np.isin(suffixes, _WIDE_SPACE_ENDINGS)]] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
