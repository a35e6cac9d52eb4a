"""Measure how well windows of text compress with a zstandard dictionary.

On raw text, a dictionary saves about as much on a partial word match as on an exact match, and
almost nothing on short words. Each word is therefore encoded as a fixed-width 16-byte cell: its
first eight bytes followed by a checksum of the whole word. An exact match then saves a full cell
regardless of word length, and a prefix match saves part of one.
"""

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from wardstar.llm.arrays import Words, ragged_indices, hash_int64

CELL_BYTES = 16
WINDOW_WORDS = 16

_IS_ASCII_SEPARATOR = np.array(
    [byte < 0x80 and not chr(byte).isalnum() for byte in range(256)]
)
# Zero padding after each window lets matches extend to its end and keeps every frame compressible.
_TAIL_CELLS = 2


def encode_word_cells(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased words as (prefix, checksum) int64 cells, and the word count per text."""
    words = Words.of(pc.utf8_lower(texts), _is_separator)
    checksums = words.hashes()
    padding_bits = 8 * np.maximum(8 - (words.ends - words.starts), 0).astype(np.uint64)
    prefix_mask = ~np.uint64(0) >> padding_bits
    prefixes = (words.eights()[words.starts] & prefix_mask) | (
        hash_int64(checksums) & ~prefix_mask
    )
    return np.column_stack([prefixes, checksums]).view(np.int64), words.per_text()


def train_dictionary(passages: Sequence[np.ndarray]) -> bytes:
    """Build a zstandard dictionary containing every word in the cell-encoded passages."""
    samples = [passage.tobytes() for passage in passages if len(passage)]
    content = b"".join(samples)
    unique_cells = np.unique(np.frombuffer(content, f"V{CELL_BYTES}")).tolist()
    dict_size = 4 * CELL_BYTES * len(unique_cells) + 1024
    # Training needs much more data than the dictionary size, so use small inputs directly.
    if len(samples) < 16 or len(content) < 4 * dict_size:
        return bytes(CELL_BYTES) + content + bytes(CELL_BYTES)
    trained = zstandard.train_dictionary(
        dict_size, samples, k=2 * CELL_BYTES, d=8, split_point=1.0
    )
    dict_bytes = trained.as_bytes()
    # Training stops early on runs of redundant passages (e.g. near-duplicates); add missed cells.
    return (
        dict_bytes
        + b"".join(cell for cell in unique_cells if cell not in dict_bytes)
        + bytes(CELL_BYTES)
    )


def compressed_window_lengths(
    texts: pa.Array, dictionaries: Sequence[bytes]
) -> tuple[np.ndarray, list]:
    """Split texts into windows; return their text indices and compressed sizes per dictionary."""
    cells, word_counts = encode_word_cells(texts)
    window_counts = -(-word_counts // WINDOW_WORDS)
    text_idx, word_idx = ragged_indices(word_counts)
    windows = np.zeros((window_counts.sum(), WINDOW_WORDS + _TAIL_CELLS, 2), np.int64)
    window_offsets = np.cumsum(window_counts) - window_counts
    windows[
        window_offsets[text_idx] + word_idx // WINDOW_WORDS, word_idx % WINDOW_WORDS
    ] = cells
    frames = [window.tobytes() for window in windows]
    compressed_lengths = [
        np.fromiter(map(len, map(_compressor(dictionary).compress, frames)), np.int64)
        for dictionary in dictionaries
    ]
    return ragged_indices(window_counts)[0], compressed_lengths


def _is_separator(data: np.ndarray) -> np.ndarray:
    """Flag bytes of non-alphanumeric ASCII and U+2000 to U+203F (spaces, dashes and quotes)."""
    separator_mask = _IS_ASCII_SEPARATOR[data]
    punctuation_starts = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
    separator_mask[punctuation_starts[:, None] + [0, 1, 2]] = True
    return separator_mask


@lru_cache(maxsize=8)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor without entropy coding, so compressed sizes differ only due to matches."""
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=6,
        hash_log=18,
        window_log=20,
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=zstd_dict, compression_params=params)
