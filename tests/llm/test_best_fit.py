"""Tight packing: every id once, whole documents stay whole, and few sequences."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest

from storeflow.llm import best_fit, common
from storeflow.llm.tokens import encoder, read_tokenizer


@pytest.fixture(scope="module")
def tokenizer():
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_pieces_hold_every_document_in_few_sequences(spark, tokenizer):
    common.share_package(spark)
    draw = random.Random(3)
    texts = [" ".join(draw.choice(("river", "stone", "Grün", "日本")) for _ in range(draw.randrange(1, 90)))
             for _ in range(300)]
    # Made-up odd rows: missing and empty texts, a very long one, and a repeated row.
    rows = list(enumerate([*texts, None, "", "x " * 3000]))
    rows.append(rows[5])
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, piece string")
    found = best_fit.pack_tightly(docs.coalesce(1), tokenizer, 2, length=64).collect()

    ids, want = defaultdict(list), defaultdict(list)
    for (doc_id, _), encoded in zip(rows, encoder(tokenizer).encode([t or "" for _, t in rows])):
        want[doc_id].append(encoded + (2).to_bytes(4, "little"))
    used = defaultdict(list)
    for r in found:
        ids[r.doc_id].append((r.piece, r.start, bytes(r.ids)))
        used[r.sequence_id].append((r.offset, len(r.ids) // 4))
    total = 0
    for doc_id, (text, *copies) in want.items():
        pieces = sorted(ids[doc_id])
        each = pieces[::len(copies) + 1]
        assert b"".join(p for _, _, p in each) == text and pieces == sorted(each * (len(copies) + 1))
        assert [n for n, *_ in each] == list(range(len(each)))
        assert [s for _, s, _ in each] == [sum(len(p) // 4 for *_, p in each[:i]) for i in range(len(each))]
        assert len(each) == -(-len(text) // (4 * 64)) and all(len(p) == 4 * 64 for *_, p in each[1:])
        total += len(text) // 4 * (len(copies) + 1)
    for places in used.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 64
    assert len(used) <= 1.02 * total / 64 + 1


def test_the_fullest_sequence_closes_first():
    sequences = best_fit.OpenSequences(10, most=2)
    assert [sequences.place(n) for n in (6, 7, 9)] == [(0, 0), (1, 0), (2, 0)]  # the third closes at once
    assert [sequences.place(n) for n in (1, 3, 2)] == [(1, 7), (0, 6), (1, 8)]
    assert sequences.place(2) == (3, 0)


def test_an_empty_table_stays_empty(spark, tokenizer):
    common.share_package(spark)
    assert best_fit.pack_tightly(spark.createDataFrame([], "doc_id bigint, text string"), tokenizer, 2).isEmpty()
