"""Words of a corpus grouped with the frequent word that each is probably a misspelling of.

Words one letter apart are found through their rarest letter pairs.  One edit cannot touch two
pairs of letters that do not overlap, so of two such pairs, a word's pivots, a word one edit
away still has one.  Rare pairs first, it is among the first three of the two words whose
third pair is the more frequent, so an index of those three yields all candidates.  An edit
behind the first pivot leaves the word's start up to that pivot as it is; any other edit leaves
the second pivot and all that follows.  So pivots are looked up with the letters that lie
before or behind them, and what the index finds is compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeflow.llm.common import saved

# Letters of which words consist, after A-Z have become a-z: at most 90 and thus 8,100 pairs.
LETTERS = "a-zÀ-ÿ"
MIN_LENGTH, MIN_COUNT = 6, 5
# A spelling counts as a variant of a neighbour at least so many times as frequent.
FORM_RATIO = 5
# Letter pairs of each word in the index, rarest first: one edit changes at most two pairs.
_INDEXED = 3
# Distinct words that a task counts before it passes them on.
_WORDS_HELD = 500_000


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) of the runs of letters in all texts that are long and frequent enough."""
    find = re.compile(f"[{LETTERS}]{{{min_length},}}").findall

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(find((text or b"").lower().decode()))  # bytes lower only A-Z
            if len(counts) > _WORDS_HELD:
                yield held(counts)
                counts.clear()
        yield held(counts)

    def held(counts: Counter[str]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                               names=["word", "n"])

    return docs.select(F.col("text").cast("binary")).mapInArrow(run, "word string, n bigint").groupBy("word").agg(
        F.sum("n").alias("n")).where(F.col("n") >= min_count)


def pivots(places: list[int], costs: list[int]) -> tuple[int, int]:
    """The two letter pairs, by index, that do not overlap and are rarest together.

    ``places`` rise.  The cheapest first pivot so far is carried along, two places behind.
    """
    best, first, ready = None, 0, 0
    for i, place in enumerate(places):
        while places[ready] <= place - 2:
            first = min(first, ready, key=costs.__getitem__)
            ready += 1
        if ready and (best is None or costs[first] + costs[i] < costs[best[0]] + costs[best[1]]):
            best = first, i
    return best


def _letter_pairs(words: DataFrame) -> DataFrame:
    """(part, from_start, length, word, n, last, pivot) for the rarest letter pairs of each word.

    ``part`` is the word from one of its ends up to and including the pair, and ``pivot`` is
    true where it is to be looked up: for the first pivot from the start, for the second from
    the end.
    """
    at = F.explode(F.sequence(F.lit(1), F.length("word") - 1))
    counts = words.select("word", at.alias("at")).groupBy(F.expr("substring(word, at, 2)").alias("gram")).count()
    by_count = sorted(counts.collect(), key=lambda r: (r[1], r[0]))
    order, total = {gram: i for i, (gram, _) in enumerate(by_count)}, [n for _, n in by_count]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word, n in zip(*(c.to_pylist() for c in batch.columns)):
                ranks = [order[word[i:i + 2]] for i in range(len(word) - 1)]
                last = sorted(ranks)[_INDEXED - 1]
                places = [i for i, rank in enumerate(ranks) if rank <= last]
                first, second = pivots(places, [total[ranks[i]] for i in places])
                for i, p in enumerate(places):
                    rows.append((word[:p + 2], True, len(word), word, n, last, i == first))
                    rows.append((word[p:], False, len(word), word, n, last, i == second))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    schema = pa.schema([("part", pa.string()), ("from_start", pa.bool_()), ("length", pa.int32()), ("word", pa.string()),
                        ("n", pa.int64()), ("last", pa.int32()), ("pivot", pa.bool_())])
    return words.select("word", "n").mapInArrow(
        run, "part string, from_start boolean, length int, word string, n bigint, last int, pivot boolean")


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for every two of the distinct ``words`` one edit apart, both ways.

    An edit inserts, deletes or replaces one letter.  Words need at least four letters.
    """
    indexed = saved(_letter_pairs(words), "letter_pairs")
    lengths = F.explode(F.array(*(F.col("length") + edit for edit in (-1, 0, 1))))
    probes = indexed.where("pivot").select("part", "from_start", lengths.alias("length"), F.col("word").alias("near"),
                                           F.col("n").alias("near_n"), F.col("last").alias("near_last"))
    pairs = indexed.join(probes, ["part", "from_start", "length"]).where(
        (F.col("last") >= F.col("near_last")) & (F.levenshtein("word", "near", 1) == 1))
    both = F.explode(F.array(F.struct("word", "n", "near", "near_n"),
                             F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"),
                                      F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return pairs.select(both.alias("pair")).select("pair.*").distinct()


def _follow(forms: DataFrame) -> DataFrame:
    """(word, root): the end of each chain of forms; every pass doubles the steps taken.

    A form is several times as frequent as its variants, so chains are short and have no loops.
    """
    pointers, moved = saved(forms.select("word", F.col("form").alias("root")), "spelling_roots"), True
    while moved:
        ahead = pointers.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = saved(pointers.join(ahead, "root", "left"), "spelling_roots")
        moved = not stepped.where("next IS NOT NULL").isEmpty()
        pointers = stepped.select("word", F.coalesce("next", "root").alias("root"))
    return pointers


def group_spellings(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Words of all texts with the neighbour each is probably a variant of.

    Words are the longest runs of Latin letters, in lower case for A-Z, of at least
    ``min_length`` letters that occur ``min_count`` times or more.  Columns: word; form, the
    most frequent word one edit away (of equals the first in code-point order) if that is at
    least ``FORM_RATIO`` times as frequent, else NULL; root, where following the forms ends,
    the word itself without one; n, its occurrences; n_near, the words one edit away; form_n,
    the form's occurrences.  NULL and empty texts have no words, repeated rows count again,
    other columns are not looked at, and an empty table gives an empty one.
    """
    if min_length < _INDEXED + 1:
        raise ValueError(f"words need at least {_INDEXED + 1} letters")
    words = saved(word_counts(docs, min_length, min_count), "words")
    best = F.min(F.struct(-F.col("near_n"), F.col("near")))
    nearest = saved(near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.when(-F.col("best.col1") >= FORM_RATIO * F.col("n"), F.struct(
            F.col("best.near").alias("form"), (-F.col("best.col1")).alias("form_n"))).alias("found")), "near_words")
    forms = nearest.where("found IS NOT NULL").select("word", "found.*")
    return words.join(nearest, "word", "left").join(_follow(forms), "word", "left").select(
        "word", "found.form", F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "found.form_n")
