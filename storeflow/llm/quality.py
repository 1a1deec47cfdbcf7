"""Quality rules as a short-circuit cascade.

A document is dropped by the first rule that rejects it, so the order of the rules decides
only how much work is done.  Each rule is timed on a bounded sample, and the rules run in
descending order of documents rejected per second.  Everything is a SQL expression: a
CASE evaluates a rule only for documents that all earlier rules passed.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.llm.common import SPACES, let, sample_of, words_of

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 3
SAMPLE_DOCS = 1_000

# Looks up a measure by name.
Measures = Callable[[str], Column]


@dataclass(frozen=True)
class Rule:
    """``rejects`` gets a lookup from a measure's name to its column and says what to drop."""

    name: str
    rejects: Callable[[Measures], Column]


def _count(text: Column, characters: str) -> Column:
    """How many characters of a regular expression class a text has."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("bigint")


def _repeat_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text.

    Windows are compared by 64-bit hash.  Sorting them by hash puts equal ones side by side,
    and the places of the repeated ones, sorted again, give the length of their union.
    """
    def windows(w: Column) -> Column:
        starts = F.slice(w, F.lit(1), F.greatest(F.size(w) - (WINDOW_WORDS - 1), F.lit(0)))
        return F.transform(starts, lambda x, i: F.struct(
            F.xxhash64(x, *[F.get(w, i + k) for k in range(1, WINDOW_WORDS)]).alias("h"), i.alias("i")))

    def repeated(s: Column) -> Column:
        return F.filter(s, lambda x, k: (F.get(s, k + 1)["h"] == x["h"]) | (
            (k > 0) & (F.get(s, F.greatest(k - 1, F.lit(0)))["h"] == x["h"])))

    def covered(places: Column) -> Column:
        return F.aggregate(
            places, F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("n")),
            lambda a, i: F.struct((i + WINDOW_WORDS).alias("end"),
                                  (a["n"] + i + WINDOW_WORDS - F.greatest(i, a["end"])).alias("n")),
            lambda a: a["n"])

    def several(s: Column) -> Column:
        return covered(F.sort_array(F.transform(repeated(s), lambda x: x["i"])))

    return let(words, lambda w: let(F.sort_array(windows(w)), several))


def _duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{SPACES}]"))
    return let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("bigint"))


# Each measure as an expression over the text and its words.
MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_chars": lambda t, w: F.length(t).cast("bigint"),
    "n_words": lambda t, w: F.size(w).cast("bigint"),
    "word_chars": lambda t, w: F.length(F.regexp_replace(t, f"[{SPACES}]+", "")).cast("bigint"),
    "n_symbols": lambda t, w: _count(t, SYMBOLS),
    "n_capitals": lambda t, w: _count(t, "A-Z"),
    "n_lines": lambda t, w: _count(t, r"\n") + 1,
    "n_dup_lines": lambda t, w: _duplicate_lines(t),
    "n_repeat_words": lambda t, w: _repeat_words(w),
}

SHORT = Rule("short", lambda m: m("n_words") < 50)
# Rejected outright, before the cascade: too little text, or most of it repeated.
BASE = Rule("short_or_repeated", lambda m: (m("n_words") < 50) | (
    100 * m("n_repeat_words") > 50 * m("n_words")))

# Shares are of words, characters or lines; each is far from what running prose reaches.
RULES = (
    Rule("symbols", lambda m: 10 * m("n_symbols") > 3 * m("n_words")),
    Rule("capitals", lambda m: 100 * m("n_capitals") > 40 * m("word_chars")),
    Rule("repeated_lines", lambda m: (m("n_dup_lines") >= 4) & (100 * m("n_dup_lines") > 30 * m("n_lines"))),
    Rule("word_length", lambda m: (m("word_chars") < 2 * m("n_words")) | (
        m("word_chars") > 20 * m("n_words"))),
    Rule("repeated_phrases", lambda m: 100 * m("n_repeat_words") > 40 * m("n_words")),
)


def _rejects(rule: Rule, text: Column, words: Column) -> Column:
    """A rule with its measures computed on the spot, so only documents that reach it pay."""
    return rule.rejects(lambda name: MEASURES[name](text, words))


def order_rules(docs: DataFrame, rules: tuple[Rule, ...], sample_docs: int = SAMPLE_DOCS) -> list[Rule]:
    """``rules`` by documents rejected per second, timed on about ``sample_docs`` documents.

    The sample only decides the order, never a verdict.  Each task picks its own part of it,
    so next to nothing moves between tasks.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sample = sample_of(docs.select(text.alias("text")), sample_docs).withColumn("words", words_of(text)).persist()
    try:
        sample.count()
        rate = {}
        for rule in rules:
            began = time.perf_counter()
            rejected = sample.agg(F.count_if(_rejects(rule, F.col("text"), F.col("words")))).first()[0]
            rate[rule.name] = rejected / (time.perf_counter() - began)
        return sorted(rules, key=lambda r: -rate[r.name])
    finally:
        sample.unpersist()


def _cascade(tests: list[Column]) -> Column:
    """True where no test holds; a test runs only where all earlier ones failed."""
    passed = F.lit(True)
    for test in reversed(tests):
        passed = F.when(test, F.lit(False)).otherwise(passed)
    return passed


def quality_report(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every document's measures and verdict: ``base_failed`` and ``kept``.

    A NULL text has no words and fails the base rule.  Repeated rows are judged alike,
    columns other than ``doc_id`` and ``text`` are not looked at, and an empty table gives an
    empty one.
    """
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    text, words = F.coalesce(F.col("text"), F.lit("")), F.col("_words")
    ordered = order_rules(docs, rules)
    measured = docs.select("doc_id", "text", words_of(F.col("text")).alias("_words")).withColumns(
        {name: MEASURES[name](text, words) for name in names})

    def measure(name: str) -> Column:  # what only a rule needs is computed where the cascade gets to it
        return F.col(name) if name in names else MEASURES[name](text, words)

    return measured.withColumn("base_failed", BASE.rejects(F.col)).select(
        "doc_id", *names, "base_failed",
        _cascade([F.col("base_failed"), *[rule.rejects(measure) for rule in ordered]]).alias("kept"))


def apply_quality_rules(docs: DataFrame, rules: tuple[Rule, ...] = (SHORT, *RULES)) -> DataFrame:
    """The documents that no rule rejects, with all their columns.

    A NULL or empty text is too short and goes, repeated rows stay or go together, and an
    empty table gives an empty one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    ordered = order_rules(docs, rules)
    return docs.where(let(words_of(text), lambda words: _cascade(
        [_rejects(rule, text, words) for rule in ordered])))
