"""Array helpers shared by operator tasks: hashing, ragged array indexing and word tokenization."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB


def hash_int64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash 64-bit integers to uint64 with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + np.uint64(_GOLDEN * (seed + 1) % 2**64)
    for shift, factor in ((30, _FIRST_FACTOR), (27, _SECOND_FACTOR)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each flattened element's list index and position in that list."""
    list_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        list_indices,
        np.arange(len(list_indices)) - (np.cumsum(lengths) - lengths)[list_indices],
    )


def group_start_indices(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each row's group. Rows must be sorted by ``keys``."""
    starts = np.zeros(len(keys[0]), np.int64)
    boundaries = (
        np.flatnonzero(np.logical_or.reduce([key[1:] != key[:-1] for key in keys])) + 1
    )
    starts[boundaries] = boundaries
    return np.maximum.accumulate(starts)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and its value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from bytes and offsets. Inverse of ``to_byte_buffer``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def is_blank(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class Words(NamedTuple):
    """Byte spans of separator-delimited words, indexed consecutively across a batch of texts."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, is_separator: Callable = is_blank) -> "Words":
        data, offsets = to_byte_buffer(texts)
        separator_mask = is_separator(data)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = separator_mask[1:] != separator_mask[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        start_indices = np.flatnonzero(~separator_mask[boundaries[:-1]])
        starts = boundaries[start_indices]
        return cls(
            data,
            starts,
            boundaries[start_indices + 1],
            np.searchsorted(starts, offsets),
        )

    def per_text(self) -> np.ndarray:
        return np.diff(self.text_bounds)

    def values(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at the given indices."""
        offsets = np.append(0, np.column_stack([self.starts, self.ends]))
        return from_byte_buffer(self.data, offsets).take(2 * indices + 1)

    def passages(self, first: np.ndarray, last: np.ndarray) -> list[bytes]:
        """Return the bytes of each span from word index ``first`` to ``last``, inclusive."""
        content = self.data.tobytes()
        spans = map(slice, self.starts[first].tolist(), self.ends[last].tolist())
        return [content[span] for span in spans]

    def eights(self) -> np.ndarray:
        """Return the 8-byte sliding window at each byte offset as a little-endian uint64."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, processing all of its bytes in 8-byte blocks."""
        byte_windows = self.eights()

        def hash_block(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining = (ends - starts).astype(np.uint64)
            excess_bits = (
                np.uint64(8) - np.minimum(remaining, np.uint64(8))
            ) << np.uint64(3)
            return hash_int64(
                (byte_windows[starts] << excess_bits) + remaining * np.uint64(_GOLDEN)
            )

        hashes = hash_block(self.starts, self.ends)
        long_word_idx = np.flatnonzero(self.ends - self.starts > 8)
        parent_idx, block_idx = ragged_indices(
            (self.ends[long_word_idx] - self.starts[long_word_idx] - 1) // 8
        )
        word_idx = long_word_idx[parent_idx]
        np.add.at(
            hashes,
            word_idx,
            hash_block(
                self.starts[word_idx] + 8 * (block_idx + 1), self.ends[word_idx]
            ),
        )
        return hashes
