"""Pack tokenized documents into training sequences using online bin packing in bounded memory.

Each partition keeps a fixed number of windows open and packs its documents as they are tokenized.
Only the windows still open at the end of a partition are shuffled and merged.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.llm.documents import select_keyed_texts
from wardstar.llm.tasks import Batches, Columns, map_batches, text_slices
from wardstar.llm.tokenizing import (
    CHUNK_SLICE_BYTES,
    ID_TYPE,
    id_encoder,
    broadcast_tokenizer,
)
from wardstar.scratch import materialize

# Target number of leftover pieces per merge group. Each group can leave one underfilled sequence.
PIECES_PER_MERGE = 2_000

_PLACEMENT_COLUMNS = (
    "doc_id long, start long, doc_tokens long, ids binary, "
    "length long, sequence_id long, offset long, free int"
)


class Piece(NamedTuple):
    """A contiguous span of token ids from one document."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: memoryview | bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_TYPE.itemsize

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        head = self.ids[: length * ID_TYPE.itemsize]
        tail = self.ids[length * ID_TYPE.itemsize :]
        return self._replace(ids=head), self._replace(
            start=self.start + length, ids=tail
        )


@dataclass
class OpenWindow:
    free: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.free -= piece.length


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    open_windows: int = 128,
    max_padding: int = 8,
) -> DataFrame:
    """Return one row per packed ``Piece``, with its ``length``, ``sequence_id`` and ``offset``.

    Every input row, including duplicates, is encoded as its token ids followed by ``end_id``, so
    null or empty text yields only ``end_id``. ``ids`` holds little-endian uint32 values. ``start``
    is the piece's token position in its document, and ``offset`` is its position in its sequence.
    Sequence ids are unique but not consecutive. At most one sequence per merge group has more than
    ``max_padding`` unused positions; a larger value splits fewer documents that would fit whole.
    """
    if not (0 <= max_padding < capacity and open_windows > 0):
        raise ValueError("packing needs an open window, and less padding than capacity")
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        tokenized = _tokenize_batches(batches, tokenizer_broadcast.value, end_id)
        windows = best_fit(tokenized, capacity, open_windows, max_padding)
        return _emit_piece_rows(windows, series=2 * TaskContext.get().partitionId())

    def merge_groups(batches: Batches) -> Iterator[Columns]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for group_id, group_rows in groupby(rows, key=lambda row: row.pop("group")):
            windows = merge_leftovers(
                [Piece(**row) for row in group_rows], capacity, max_padding
            )
            yield from _emit_piece_rows(windows, series=2 * group_id + 1)

    texts_df = select_keyed_texts(documents).select("doc_id", "text")
    packed_df = materialize(map_batches(texts_df, pack_partition, _PLACEMENT_COLUMNS))
    is_underfilled = F.col("free") > max_padding
    num_groups = max(
        1, math.ceil(packed_df.where(is_underfilled).count() / PIECES_PER_MERGE)
    )
    group_id = (
        F.pmod(F.xxhash64("sequence_id"), F.lit(num_groups)).cast("int").alias("group")
    )
    leftovers_df = packed_df.where(is_underfilled).select(group_id, *Piece._fields)
    partitioned_df = leftovers_df.repartitionById(
        num_groups, "group"
    ).sortWithinPartitions("group")
    merged_df = map_batches(partitioned_df, merge_groups, _PLACEMENT_COLUMNS)
    return packed_df.where(~is_underfilled).unionByName(merged_df).drop("free")


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, piece ``offsets`` and ``ids``.

    The ids are padded to ``capacity`` unless the token count is a power of two.
    """
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    pad_len = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        capacity - F.col("n_tokens")
    )
    pad = F.unhex(
        F.repeat(F.lit(np.array(pad_id, ID_TYPE).tobytes().hex()), pad_len.cast("int"))
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    offsets = F.col("pieces.offset").alias("offsets")
    return sequences_df.select(
        "sequence_id", "n_tokens", offsets, F.concat(ids, pad).alias("ids")
    )


def best_fit(
    pieces: Iterable[Piece], capacity: int, open_windows: int, max_padding: int
) -> Iterator[OpenWindow]:
    """Add each piece to the fullest open window it fits in, and yield windows as they close.

    If the piece fits nowhere and the ``open_windows`` limit is reached, the fullest window is
    closed. If that would waste more than ``max_padding`` tokens, the piece is split and its head
    fills the window first. Windows still open at the end are yielded last.
    """
    by_free_space = attrgetter("free")
    windows: list[OpenWindow] = []
    for piece in pieces:
        while piece.length > capacity:
            head, piece = piece.cut(capacity)
            yield OpenWindow(0, [head])
        if len(windows) == open_windows and windows[-1].free < piece.length < capacity:
            fullest = windows.pop(0)
            if fullest.free > max_padding:
                head, piece = piece.cut(fullest.free)
                fullest.add(head)
            yield fullest
        index = bisect_left(windows, piece.length, key=by_free_space)
        window = windows.pop(index) if index < len(windows) else OpenWindow(capacity)
        window.add(piece)
        if window.free:
            insort(windows, window, key=by_free_space)
        else:
            yield window
    yield from windows


def merge_leftovers(
    pieces: list[Piece], capacity: int, max_padding: int
) -> Iterator[OpenWindow]:
    """Pack pieces using best-fit decreasing, then repack any underfilled windows sequentially."""
    pieces = sorted(
        pieces, key=lambda p: (-p.length, p.ids, p.start, p.doc_tokens, str(p.doc_id))
    )
    remaining_pieces = []
    for window in best_fit(pieces, capacity, len(pieces), max_padding):
        if window.free <= max_padding:
            yield window
        else:
            remaining_pieces += window.pieces
    yield from best_fit(remaining_pieces, capacity, 1, max_padding)


def _tokenize_batches(
    batches: Batches, tokenizer_definition: str, end_id: int
) -> Iterator[Piece]:
    encode = id_encoder(tokenizer_definition)
    end_bytes = np.array(end_id, ID_TYPE).tobytes()
    for batch in batches:
        for chunk in text_slices(batch["text"], CHUNK_SLICE_BYTES):
            for doc_id, encoded in zip(
                batch["doc_id"][chunk].tolist(), encode(batch["text"][chunk])
            ):
                ids = encoded.as_py() + end_bytes
                yield Piece(doc_id, 0, len(ids) // ID_TYPE.itemsize, memoryview(ids))


def _emit_piece_rows(windows: Iterable[OpenWindow], series: int) -> Iterator[Columns]:
    """Assign each window a sequence id and yield its pieces in columnar batches.

    ``series`` forms the high bits of each id, so it must be unique across tasks.
    """

    def generate_rows() -> Iterator[tuple]:
        for sequence_id, window in enumerate(windows, start=series << 32):
            offset = 0
            for piece in window.pieces:
                placement = piece.length, sequence_id, offset, window.free
                yield *piece._replace(ids=bytes(piece.ids)), *placement
                offset += piece.length

    row_iter = generate_rows()
    while batch := list(islice(row_iter, 1000)):
        yield dict(
            zip(
                (*Piece._fields, "length", "sequence_id", "offset", "free"), zip(*batch)
            )
        )
