"""Mixing documents so that sources, languages and topics have wanted shares of the tokens.

Tokens are summed for each combination of source, language and topic.  Iterative
proportional fitting rakes these sums until each of the three has its target shares, and a
document is drawn with the probability that its combination's fitted sum asks for.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.llm.common import saved, words_of

PASSES, TOLERANCE = 1000, 1e-9

# Topics by what a text contains; the first that matches counts.
TOPICS: dict[str, str] = {
    "licence": r"(?i)\blicen[cs]e",
    "table": r" \| ",
    "contact": r"[\w.]+@[\w-]+\.\w",
}


def topic_of(text: Column, topics: Mapping[str, str] = TOPICS, default: str = "prose") -> Column:
    """The first topic whose pattern a text contains."""
    topic = F.lit(default)
    for name, pattern in reversed(topics.items()):
        topic = F.when(F.coalesce(text, F.lit("")).rlike(pattern), F.lit(name)).otherwise(topic)
    return topic


def rake(tokens: np.ndarray, targets: list[np.ndarray]) -> np.ndarray:
    """Scale ``tokens`` until its shares along each axis are that axis's ``targets``.

    Groups without tokens cannot be filled: their target is spread over the others.
    """
    fitted = tokens / max(tokens.sum(), 1)
    wanted = []
    for axis, target in enumerate(targets):
        others = tuple(i for i in range(tokens.ndim) if i != axis)
        share = np.where(tokens.sum(axis=others) > 0, target, 0)
        wanted.append((axis, others, share / max(share.sum(), 1e-300)))
    for _ in range(PASSES):
        worst = 0.0
        for axis, others, share in wanted:
            now = fitted.sum(axis=others)
            worst = max(worst, np.abs(now - share).max())
            shape = [-1 if i == axis else 1 for i in range(tokens.ndim)]
            fitted = fitted * np.divide(share, now, out=np.zeros_like(share), where=now > 0).reshape(shape)
        if worst < TOLERANCE:
            break
    return fitted


def draw_probabilities(tokens: np.ndarray, fitted: np.ndarray, share: float) -> np.ndarray:
    """Probabilities, at most one, that keep ``share`` of all tokens in the fitted mix.

    If the mix asks for more of a group than there is, all of it is kept and the rest of the
    groups make up the tokens in their own proportions.
    """
    budget, full = share * tokens.sum(), np.zeros(tokens.shape, dtype=bool)
    chance = np.zeros(tokens.shape)
    while True:
        open_mix = np.where(full, 0, fitted)
        left = budget - tokens[full].sum()
        wanted = open_mix / max(open_mix.sum(), 1e-300) * max(left, 0)
        chance = np.where(full, 1.0, np.divide(wanted, tokens, out=np.zeros(tokens.shape), where=tokens > 0))
        over = (chance > 1) & ~full
        if not over.any():
            return chance
        full |= over


def mix(docs: DataFrame, targets: Mapping[str, Mapping[str, float]], share: float = 0.9,
        seed: int = 0) -> DataFrame:
    """``docs`` with ``tokens``, ``probability`` and ``drawn``.

    ``targets`` gives, for one or more columns of ``docs``, the wanted share of tokens of each
    value; what a column's shares leave up to one goes to its other values together.  ``share``
    of all tokens is kept.  The draw depends on ``seed``, ``doc_id`` and the text only, so a
    document is drawn alike in every run and repeated rows stay together.  NULLs belong to a
    column's other values, a NULL text has no tokens, and an empty table stays empty.
    """
    columns = list(targets)
    marked = docs.withColumn("tokens", F.size(words_of(F.col("text"))).cast("bigint"))
    # Groups are numbered in the order of their targets; 0 holds all values without one.
    place = [F.coalesce(F.array_position(F.array(*map(F.lit, targets[c])).cast("array<string>"), F.col(c)),
                        F.lit(0)).cast("int").alias(c) for c in columns]
    # At most one row for each combination of the values named in ``targets``.
    cells = marked.select("tokens", *place).groupBy(*columns).agg(F.sum("tokens").alias("tokens")).collect()
    tokens = np.zeros([len(targets[c]) + 1 for c in columns])
    for row in cells:
        tokens[tuple(row[c] for c in columns)] = row["tokens"]
    wanted = [np.array([max(0.0, 1 - sum(targets[c].values())), *targets[c].values()]) for c in columns]
    chance = draw_probabilities(tokens, rake(tokens, wanted), share)
    table = F.split(F.lit(",".join(map(repr, chance.ravel().tolist()))), ",").cast("array<double>")
    cell = F.lit(0)
    for column, size in zip(place, tokens.shape):
        cell = cell * size + column
    luck = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 40)) / float(1 << 40)
    return marked.withColumn("probability", F.get(table, cell)).withColumn("drawn", luck < F.col("probability"))


def even_targets(docs: DataFrame, columns: tuple[str, ...], power: float = 0.7,
                 most: int = 1000) -> dict[str, dict[str, float]]:
    """Targets that lift small groups: each value's share of documents to a power below one.

    The ``most`` largest values of each column get a share of their own.  The shares of NULL
    and of all smaller values are left over, for ``mix`` to give to them together.
    """
    targets = {}
    for column in columns:
        counts = saved(docs.groupBy(F.col(column).alias("value")).count().withColumn(
            "weight", F.pow("count", F.lit(power))), "value_counts")
        total = counts.agg(F.sum("weight")).first()[0]
        largest = counts.where("value IS NOT NULL").orderBy(F.desc("count"), "value").limit(most).collect()
        targets[column] = {r["value"]: r["weight"] / total for r in largest}
    return targets
