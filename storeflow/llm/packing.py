"""Packing documents into token sequences of fixed length, in order, with little padding.

Documents stay in the order of their table.  Where one sequence ends and the next begins is
chosen by dynamic programming over document and sentence ends: a plan's cost is its padding
plus a penalty for each document it cuts.  Only sentences longer than a sequence are cut inside.
The best start for each end is the least of a sliding window, which a monotone queue yields in
constant time.  A sequence of half, a quarter or an eighth of the length needs no padding
either, as such shapes suit the hardware; that lets more sequences end where sentences do.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeflow.llm.tokens import TextEncoder, encoder

LENGTH = 1024
# Penalties in tokens of padding: for a cut at a sentence end, inside a sentence, and for a
# short sequence without padding.
SENTENCE_CUT, INNER_CUT, SHORT = 2, 12, 4
# Tokens planned together; each such run ends with one shorter sequence at most.
RUN_TOKENS = 1 << 20
# A cut inside a long sentence can fall on every so many of its tokens.
_INNER_STEP = 16


def best_cuts(places: np.ndarray, penalties: np.ndarray, length: int, exact: tuple[int, ...] = ()) -> np.ndarray:
    """The cheapest sequence ends among ``places``, the last one included.

    ``places`` rises from above 0, with gaps of at most ``length``.  A plan costs ``length``
    minus its size for each sequence, or ``SHORT`` if the size is one of ``exact``, and the
    penalty of each cut.
    """
    at, fee = places.tolist(), penalties.tolist()
    window = deque([(0, 0, -1)])  # (cost so far plus place, place, index), cost rising
    known = {0: (0, -1)}  # by place
    before = []
    for k, place in enumerate(at):
        while place - window[0][1] > length:
            window.popleft()
        least, _, index = window[0]
        least += length  # the place itself cancels out
        for size in exact:
            if (start := known.get(place - size)) and start[0] + size + SHORT < least:
                least, index = start[0] + size + SHORT, start[1]
        before.append(index)
        cost = least + fee[k]
        known[place] = cost, k
        while window and window[-1][0] >= cost:
            window.pop()
        window.append((cost, place, k))
    ends, k = [], len(at) - 1
    while k >= 0:
        ends.append(at[k])
        k = before[k]
    return np.array(ends[::-1], dtype=np.int64)


def sentence_ends(text_encoder: TextEncoder) -> tuple[np.ndarray, ...]:
    """By token id: whether a sentence ends after it if white space follows, whether it begins
    with white space, whether one ends after it in any case, and whether one ends before it."""
    texts = text_encoder.token_texts()

    def having(pattern: str) -> np.ndarray:
        return np.array([bool(re.search(pattern, t)) for t in texts])

    return having(r"[.!?…؟।][\"'”’»)]*$"), having(r"^\s"), having(r"[\n。！？]$"), having(r"^\n")


def plan(ids: np.ndarray, doc_ends: np.ndarray, marks: tuple[np.ndarray, ...], length: int) -> np.ndarray:
    """Sequence ends for a run of documents."""
    closes, opens, after, before = marks
    fees = np.full(len(ids) + 1, -1, dtype=np.int64)
    left, right = ids[:-1], ids[1:]
    fees[1:-1][(closes[left] & opens[right]) | after[left] | before[right]] = SENTENCE_CUT
    fees[doc_ends] = 0
    ends = np.flatnonzero(fees >= 0)
    starts = np.concatenate([[0], ends[:-1]])
    for start, end in zip(starts[ends - starts > length], ends[ends - starts > length]):
        fees[start + _INNER_STEP:end:_INNER_STEP] = INNER_CUT
    places = np.flatnonzero(fees >= 0)
    return best_cuts(places, fees[places], length, tuple(length // k for k in (2, 4, 8) if length % 8 == 0))


def pack(docs: DataFrame, tokenizer: str, end_id: int, length: int = LENGTH) -> DataFrame:
    """The pieces of all sequences: doc_id, start, ids, doc_tokens, sequence_id, offset.

    ``tokenizer`` is the text of a tokenizer file; ``end_id`` closes every document.  ``start``
    counts the document's ids before the piece, ``offset`` the sequence's; ``ids`` holds
    little-endian unsigned 32-bit integers.  Every id is in exactly one piece.  A NULL or
    empty text is the end id alone, repeated rows are packed as often as they occur, other
    columns are not looked at, and an empty table gives an empty one.
    """

    def pieces(doc_ids: list, texts: list[bytes], first: int, tables: tuple) -> pa.RecordBatch:
        data = b"".join(texts)
        ids = np.frombuffer(data, dtype="<u4")
        doc_ends = np.cumsum([len(t) // 4 for t in texts])
        ends = plan(ids, doc_ends, tables, length)
        stops = np.union1d(doc_ends, ends)
        starts = np.concatenate([[0], stops[:-1]])
        doc, sequence = (np.searchsorted(e, starts, side="right") for e in (doc_ends, ends))
        doc_start, sequence_start = (np.concatenate([[0], e[:-1]]) for e in (doc_ends, ends))
        return pa.record_batch([
            pa.array([doc_ids[d] for d in doc], pa.int64()),
            pa.array(starts - doc_start[doc]),
            pa.array([data[4 * a:4 * b] for a, b in zip(starts.tolist(), stops.tolist())], pa.binary()),
            pa.array((doc_ends - doc_start)[doc]),
            pa.array(first + sequence),
            pa.array(starts - sequence_start[sequence]),
        ], names=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, close = encoder(tokenizer), np.array([end_id], dtype="<u4").tobytes()
        tables = sentence_ends(known)
        first, doc_ids, texts, size = TaskContext.get().partitionId() << 40, [], [], 0
        for batch in batches:
            found = known.encode([t or "" for t in batch.column(1).to_pylist()])
            for doc_id, ids in zip(batch.column(0).to_pylist(), found):
                doc_ids.append(doc_id)
                texts.append(ids + close)
                size += len(ids) // 4 + 1
                if size >= RUN_TOKENS:
                    yield (packed := pieces(doc_ids, texts, first, tables))
                    first, doc_ids, texts, size = packed.column(4)[-1].as_py() + 1, [], [], 0
        if texts:
            yield pieces(doc_ids, texts, first, tables)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")
