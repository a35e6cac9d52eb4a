"""Join keys for 64-bit fingerprints: any two within Hamming distance 3 share at least one key.

The binary Golay code is perfect: each 23-bit word lies within three bits of exactly one of 4,096
codewords. A word and its one-bit neighbours decode to either one or six codewords, whose indices
are the word's fuzzy keys.
"""

from functools import cache
from itertools import combinations

import numpy as np

MAX_DISTANCE = 3

_WORD_BITS, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
# Generator polynomial: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101
_NO_KEY = -1


def fingerprint_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and join keys, with about 36 keys of 30 to 35 bits per fingerprint.

    A fingerprint is split into segments of 23, 23 and 18 bits, in cyclic order. Three bit errors
    either leave one segment intact with at most two in the next, or fall one in each segment. In
    the latter case, one half of the short segment is intact. Each of the five cases has a key table.
    """
    mask = 2**_WORD_BITS - 1
    first = fingerprints & mask
    second = (fingerprints >> _WORD_BITS) & mask
    third = (fingerprints >> 2 * _WORD_BITS) & (2**18 - 1)
    single_error_keys = _combine_keys(
        keys_within_one(first), keys_within_one(second), _INDEX_BITS
    )
    tables = [
        _combine_keys(keys_within_two(second), first[:, None], _WORD_BITS),
        _combine_keys(keys_within_two(third), second[:, None], _WORD_BITS),
        _combine_keys(keys_within_two(first), third[:, None], _WORD_BITS),
        _combine_keys(single_error_keys, third[:, None] >> 9, 9),
        _combine_keys(single_error_keys, third[:, None] & (2**9 - 1), 9),
    ]
    keys = np.hstack([table | table_id << 40 for table_id, table in enumerate(tables)])
    rows, columns = np.nonzero(keys != _NO_KEY)
    return rows, keys[rows, columns]


def keys_within_two(words: np.ndarray) -> np.ndarray:
    """Return six columns of codeword indices per word, nearest first, padded with -1.

    Words within Hamming distance 2 share a key: the codeword index of the word halfway between.
    """
    errors = _error_patterns()[_syndromes(words)]
    return np.where(errors < 0, _NO_KEY, (words[:, None] ^ errors) >> _CHECK_BITS)


def keys_within_one(words: np.ndarray) -> np.ndarray:
    """Return the keys for Hamming distance 1, half as many as ``keys_within_two``.

    Words one bit apart share the lower of their two nearest-codeword indices.
    """
    keys = keys_within_two(words)
    return np.where(keys <= keys[:, :1], keys, _NO_KEY)


def _combine_keys(high: np.ndarray, low: np.ndarray, low_bits: int) -> np.ndarray:
    """Concatenate the bits of every ``high`` key with every ``low`` key, row by row."""
    combined = high[:, :, None] << low_bits | low[:, None, :]
    return np.maximum(combined, _NO_KEY).reshape(
        len(high), high.shape[1] * low.shape[1]
    )


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder after polynomial division by the generator."""
    for bit in range(_WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ ((words >> bit) & 1) * (_GENERATOR << (bit - _CHECK_BITS))
    return words


@cache
def _error_patterns() -> np.ndarray:
    """Map each syndrome to a word's bit differences from its own and its neighbours' codewords."""
    bits = [1 << bit for bit in range(_WORD_BITS)]
    errors = np.array(
        [sum(flips) for weight in range(5) for flips in combinations(bits, weight)]
    )
    table = np.full((2**_CHECK_BITS, 6), _NO_KEY)
    counts = np.zeros(len(table), np.int64)
    for error, syndrome in zip(errors, _syndromes(errors)):
        table[syndrome, counts[syndrome]] = error
        counts[syndrome] += 1
    return table
