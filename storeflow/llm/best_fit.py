"""Packing documents into as few token sequences of fixed length as possible, in any order.

A document no longer than a sequence stays whole.  A longer one is cut so that all its pieces
but the first fill a sequence.  Every piece goes to the open sequence with the least room that
still suffices; a bitset, one bit for each amount of free space, finds it in one step.  Only a
fixed number of sequences is open at a time, and the fullest closes first.  Pieces arrive in
blocks, the longest of a block first, which leaves small pieces for the gaps.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeflow.llm.tokens import encoder

LENGTH = 1024
# Sequences kept open by a task, and documents whose pieces are placed together.
OPEN_SEQUENCES = 8192
BLOCK_ROWS = 4096


class OpenSequences:
    """Numbered sequences that still have room, found by their free space."""

    def __init__(self, length: int, most: int, first: int = 0):
        self._length, self._most, self._next = length, most, first
        self._by_room: list[list[int]] = [[] for _ in range(length)]
        self._rooms = 0  # bit r is set while a sequence with r free places is open
        self._open = 0

    def _take(self, room: int) -> int:
        found = self._by_room[room]
        sequence = found.pop()
        if not found:
            self._rooms ^= 1 << room
        self._open -= 1
        return sequence

    def place(self, size: int) -> tuple[int, int]:
        """The sequence for a piece of ``size`` tokens, and the piece's offset there."""
        fitting = self._rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            sequence = self._take(room)
        else:
            room, sequence = self._length, self._next
            self._next += 1
        left = room - size
        if left:
            self._by_room[left].append(sequence)
            self._rooms |= 1 << left
            self._open += 1
            if self._open > self._most:
                self._take((self._rooms & -self._rooms).bit_length() - 1)
        return sequence, self._length - room


def piece_bounds(n_tokens: int, length: int) -> list[int]:
    """Where a document's pieces begin, and its end: only the first may be shorter than ``length``."""
    first = n_tokens % length or length
    return [0, *range(min(first, n_tokens), n_tokens, length), n_tokens]


def pack_tightly(docs: DataFrame, tokenizer: str, end_id: int, length: int = LENGTH) -> DataFrame:
    """The pieces of all sequences: doc_id, piece, start, ids, sequence_id, offset.

    ``tokenizer`` is the text of a tokenizer file; ``end_id`` closes every document.  ``piece``
    numbers a document's pieces from 0, ``start`` counts its ids before the piece, ``offset``
    the sequence's; ``ids`` holds little-endian unsigned 32-bit integers.  Every id is in
    exactly one piece.  A NULL or empty text is the end id alone, repeated rows are packed as
    often as they occur, other columns are not looked at, and an empty table gives an empty one.
    Each task fills its own sequences, so at most its last few stay part empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, close = encoder(tokenizer), end_id.to_bytes(4, "little")
        sequences = OpenSequences(length, OPEN_SEQUENCES, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(first, BLOCK_ROWS)
                pieces = []
                texts = [t or "" for t in block.column(1).to_pylist()]
                for doc_id, ids in zip(block.column(0).to_pylist(), known.encode(texts)):
                    ids += close
                    bounds = piece_bounds(len(ids) // 4, length)
                    pieces += [(doc_id, i, a, ids[4 * a:4 * b]) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
                pieces.sort(key=lambda p: -len(p[3]))
                placed = [sequences.place(len(p[3]) // 4) for p in pieces]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*(p + q for p, q in zip(pieces, placed))), types)],
                    names=["doc_id", "piece", "start", "ids", "sequence_id", "offset"])

    types = [pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, piece int, start bigint, ids binary, sequence_id bigint, offset bigint")
