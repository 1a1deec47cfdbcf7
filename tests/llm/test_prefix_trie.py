"""The conversation trie against a plain version that looks at every beginning."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from storeflow.llm import common, prefix_trie


def _plain(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children, below = defaultdict(list), defaultdict(list), {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for start in members:
        if start:
            children[start[:-1]].append(start)
    rows = []
    for start in sorted(members, key=len, reverse=True):
        here = members[start]
        again = (len(here) - 1) * len(start[-1][1].split()) if start else 0
        below[start] = (sum(below[c][0] for c in children[start]) or 1, again + sum(below[c][1] for c in children[start]))
        ends = ",".join(str(c) for c in sorted(here) if len(conversations[c]) == len(start))
        rows.append((min(here), len(start), min(members[start[:-1]]) if start else None, len(here), len(children[start]),
                     *below[start], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("subtree_rows", [1, 12, 10_000])
def test_nodes_equal_those_of_all_beginnings(spark, monkeypatch, subtree_rows):
    common.share_package(spark)
    monkeypatch.setattr(prefix_trie, "SUBTREE_ROWS", subtree_rows)
    draw = random.Random(5)
    # Made-up chats: few distinct turns, so that many begin alike; copies; one very long; some without turns.
    chats = {c: [(draw.choice("ua"), draw.choice(("yes", "no  no", ""))) for _ in range(draw.randrange(7))]
             for c in range(80)}
    chats |= {c: chats[7] for c in range(80, 120)} | {200: [("u", "on and on")] * 60, 201: [], -3: []}
    rows = [(c, n if n else None, role or None, text or None, "x")
            for c, turns in chats.items() for n, (role, text) in enumerate(turns)]
    rows.append((None, 1, "u", "belongs to no conversation", "x"))
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id bigint")
    found = prefix_trie.prefix_trie(turns.repartition(3), ids)
    assert sorted((tuple(r) for r in found.collect()), key=repr) == _plain(chats)


def test_without_conversations_there_are_no_nodes(spark):
    common.share_package(spark)
    none = spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")
    assert prefix_trie.prefix_trie(none).collect() == []
