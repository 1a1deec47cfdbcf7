"""Spelling variants against a plain version that compares all words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from storeflow.llm import common, spelling


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and (a[i + 1:] if len(a) == len(b) else a[i:]) == b[i + 1:]


def _plain(texts: list[str | None]) -> list[tuple]:
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").encode().lower().decode()))
    counts = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    near = {w: [v for v in counts if _one_edit(w, v)] for w in counts}
    form = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 5 * n:
            form[word] = best
    rows = []
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.append((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return sorted(rows, key=repr)


def test_variants_equal_those_of_all_pairs(spark):
    common.share_package(spark)
    draw = random.Random(11)
    words = ["".join(draw.choice("abé") for _ in range(draw.randrange(5, 11))) for _ in range(150)]
    words += ["aaaaaa", "aaaaaaa", "aaaaaaaa", "bbbbbb", "abababab", "babababa"]
    # Made-up texts: few letters, so that many words are one edit apart; one very frequent chain.
    often = [5, 6, 30, 180]
    texts = [" ".join([w] * draw.choice(often)) for w in words]
    texts += ["Letter " * 1000, "lettre, " * 40, "lettr " * 9, "letterr-" * 150, "letterrr\n" * 25, "letterrrr1" * 5]
    texts += [None, "", "x", "ÉCOLES école " * 6, texts[0], texts[0]]
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(3)
    found = [tuple(r) for r in spelling.group_spellings(docs).collect()]
    want = _plain(texts)
    assert sorted(found, key=repr) == want
    assert any(r[2] not in (r[0], r[1]) for r in want)  # a chain of more than one step


def test_pivots_are_the_rarest_pairs_that_do_not_overlap():
    draw = random.Random(2)
    for _ in range(300):
        places = sorted(draw.sample(range(9), draw.randrange(3, 7)))
        costs = [draw.randrange(9) for _ in places]
        pairs = [(i, j) for j in range(len(places)) for i in range(j) if places[j] - places[i] >= 2]
        i, j = spelling.pivots(places, costs)
        assert (i, j) in pairs and costs[i] + costs[j] == min(costs[a] + costs[b] for a, b in pairs)


def test_odd_arguments(spark):
    common.share_package(spark)
    none = spark.createDataFrame([], "text string")
    assert spelling.group_spellings(none).collect() == []
    with pytest.raises(ValueError):
        spelling.group_spellings(none, min_length=3)
