"""Anchor selection by winnowing, and seed-and-extend matching, within a single task.

An occurrence represents a run of consecutive windows that share an anchor. It spans ``length``
words from word offset ``start`` in its document, of which ``lead`` precede the anchor. ``shifts``
lists the offsets from ``start`` at which the document contains an identical passage.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from wardstar.llm.arrays import Words, group_start_indices, ragged_indices, hash_int64
from wardstar.llm.tasks import Columns

ANCHOR_COLUMNS = (
    "doc_id long, text_key long, seed long, start int, lead int, length int"
)
# A null seed marks a completed match.
SEED_COLUMNS = f"{ANCHOR_COLUMNS}, shifts array<int>, passage binary"

_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


def winnow(words: Words, window: int, anchor: int) -> tuple[np.ndarray, Columns]:
    """Return each anchor's text index and position. Hash ties in a window go to the leftmost."""
    text_idx, starts = ragged_indices(np.maximum(words.per_text() - window + 1, 0))
    ngram_hashes = _rolling_reduce(
        words.hashes(), anchor, lambda left, right: hash_int64(left) + right
    )
    sort_keys = (ngram_hashes & ~_LOW_32_BITS_MASK) | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    min_keys = _rolling_reduce(sort_keys, window - anchor + 1, np.minimum)
    window_starts = words.text_bounds[text_idx] + starts
    anchor_starts = (min_keys[window_starts] & _LOW_32_BITS_MASK).astype(np.int64)
    run_starts = np.flatnonzero(np.diff(anchor_starts, prepend=-1))
    return text_idx[run_starts], {
        "seed": ngram_hashes[anchor_starts[run_starts]].view(np.int64),
        "start": starts[run_starts],
        "lead": anchor_starts[run_starts] - window_starts[run_starts],
        "length": np.diff(run_starts, append=len(anchor_starts)) + window - 1,
    }


def extend_seeds(batch: pa.RecordBatch, window: int, anchor: int) -> Iterator[Columns]:
    """Resolve matches in complete groups of occurrences, each sorted with its reference row first.

    Passages are dictionary-encoded, so words compare exactly, and aligned at their anchors as rows
    of a matrix. An occurrence's unresolved windows start in columns ``low`` to ``high``. Extended
    seeds are also resolved here, unless their group is only a slice of a larger one. In that case
    they are emitted, to be regrouped with those from the other slices.
    """
    words = Words.of(batch["passage"])
    doc_id, start, lead = (
        batch[name].to_numpy() for name in ("doc_id", "start", "lead")
    )
    is_slice = batch["slices"].to_numpy() > 1
    anchor_col = window - anchor
    left_pad = anchor_col - lead
    text_idx, positions = ragged_indices(words.per_text())
    encoded = words.values(np.arange(len(text_idx))).dictionary_encode()
    word_hashes = Words.of(encoded.dictionary).hashes()
    aligned = np.full((len(batch), anchor_col + window), -1, np.int32)
    aligned[text_idx, left_pad[text_idx] + positions] = encoded.indices

    def to_columns(
        rows: np.ndarray, low: np.ndarray, high: np.ndarray, seeds=None
    ) -> Columns:
        offset = low - left_pad[rows]
        length = high - low + window
        first = words.text_bounds[rows] + offset
        nulls = pa.nulls(len(rows))
        return {
            "doc_id": doc_id[rows],
            "text_key": batch["text_key"].take(rows),
            "seed": nulls if seeds is None else seeds,
            "start": start[rows] + offset,
            "lead": anchor_col - low,
            "length": length,
            "shifts": batch["shifts"].take(rows),
            "passage": (
                nulls if seeds is None else words.passages(first, first + length - 1)
            ),
        }

    rows, seeds = np.arange(len(batch)), batch["seed"].to_numpy()
    low, high = left_pad, left_pad + words.per_text() - window
    group_starts = group_start_indices(seeds, batch["slice"].to_numpy())
    while (pending := group_starts != np.arange(len(rows))).any():
        reference_rows = rows[group_starts[pending]]
        rows, seeds, low, high = (
            rows[pending],
            seeds[pending],
            low[pending],
            high[pending],
        )
        left, right = _find_match_bounds(
            aligned[rows] == aligned[reference_rows], anchor_col
        )
        first, last = np.maximum(low, left), np.minimum(high, right - window)
        is_duplicate = (first <= last) & (doc_id[rows] > doc_id[reference_rows])
        yield to_columns(rows[is_duplicate], first[is_duplicate], last[is_duplicate])

        # Extend the seed with the left mismatch for windows that contain it, else the right one.
        low = np.concatenate([low, np.maximum(first, last + 1)])
        high = np.concatenate([np.minimum(high, left - 1), high])
        has_windows = low <= high
        mismatch_col = np.concatenate([left - 1, right])[has_windows]
        rows, seeds = np.tile(rows, 2)[has_windows], np.tile(seeds, 2)[has_windows]
        low, high = low[has_windows], high[has_windows]
        seeds = (
            hash_int64(seeds + mismatch_col) + word_hashes[aligned[rows, mismatch_col]]
        ).view(np.int64)
        deferred = is_slice[rows]
        yield to_columns(rows[deferred], low[deferred], high[deferred], seeds[deferred])

        order = np.lexsort((doc_id[rows], seeds, deferred))[
            : np.count_nonzero(~deferred)
        ]
        rows, seeds, low, high = rows[order], seeds[order], low[order], high[order]
        group_starts = group_start_indices(seeds)


def _find_match_bounds(
    is_equal: np.ndarray, anchor_col: int
) -> tuple[np.ndarray, np.ndarray]:
    """Extend each match both ways from ``anchor_col`` and return its [start, end) columns."""
    padded = np.pad(is_equal, ((0, 0), (1, 1)))
    backward = padded[:, anchor_col::-1]
    forward = padded[:, anchor_col + 1 :]
    return anchor_col - backward.argmin(axis=1), anchor_col + forward.argmin(axis=1)


def _rolling_reduce(values: np.ndarray, length: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``length`` by doubling; the last two halves may overlap."""
    span = 1
    while span < length:
        step = min(span, length - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values
