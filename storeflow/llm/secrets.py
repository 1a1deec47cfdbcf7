"""Secrets in texts: fixed formats found by pattern, and random strings found by their letters.

Two character Markov models, one of random strings and one of ordinary identifiers, give
each candidate string a log-likelihood ratio per letter pair.  Both are trained by counting
letter pairs in labelled strings.  All of it is SQL expressions over whole texts.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.llm.common import let, sample_of

# Each format: what must match, split into a head and the secret itself, and the fewest
# characters the secret needs.  A match that is too short still uses up its characters.
FORMATS: tuple[tuple[str, str, str, int], ...] = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)""",
     r"([A-Za-z0-9+/_.=-]+)", 8),
    ("access", "()", "(AKIA[A-Z0-9]{12,})", 16),
    ("hex", "()", "([0-9a-f]{32,})", 32),
)
# A candidate for the letter models: a long run of letters and digits with both in it.
RANDOM = "random"
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])([A-Za-z0-9+/_-]{20,})"

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
TRAIN_DOCS = 2_000
# Pairs that the overall share of a letter counts for.
LEAN = 5.0
THRESHOLD = 2.0
# Marks around matches inside a copy of the text; texts that hold them get other characters
# in that copy, which match no pattern either, so places stay right.
_OPEN, _MID, _OTHER = "\x01", "\x02", "\x03"

_SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def _matches(text: Column, kind: str, rank: int, head: str, secret: str, least: int) -> Column:
    """The spans of one format in a text, in characters, the end exclusive."""
    marked = F.regexp_replace(F.translate(text, _OPEN + _MID, _OTHER * 2), head + secret,
                              f"{_OPEN}$1{_MID}$2{_OPEN}")
    # Between marks stand, in turn, plain text and a match written as head, mark, secret.
    pieces = F.split(marked, _OPEN)
    none = F.array().cast(_SPANS)

    def step(state: Column, piece: Column) -> Column:
        parts = F.split(piece, _MID)
        length = F.length(piece) - F.size(parts) + 1
        span = F.struct(state["at"].alias("start"), F.lit(rank).alias("rank"),
                        (state["at"] + length).alias("end"), F.lit(kind).alias("kind"))
        found = (F.size(parts) == 2) & (F.length(F.get(parts, F.lit(1))) >= least)
        return F.struct((state["at"] + length).alias("at"), F.when(
            found, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    scanned = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), step,
                          lambda s: s["spans"])
    return F.when(text.rlike(head + secret), scanned).otherwise(none)


def format_spans(text: Column) -> Column:
    """Spans of all fixed formats by start, then in the order of ``FORMATS``."""
    return F.sort_array(F.concat(*[
        _matches(text, kind, rank, *rest) for rank, (kind, *rest) in enumerate(FORMATS)]))


def train_letter_models(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of letter pairs from (value, is_secret) rows.

    Entry ``a * len(LETTERS) + b`` is the logarithm of how much likelier letter b follows
    letter a in a secret than in an identifier.  Where letter a is rare, the chance leans on
    how common letter b is.  Without rows every ratio is zero.
    """
    size = len(LETTERS)
    pairs = samples.where("value IS NOT NULL AND is_secret IS NOT NULL").select(
        "is_secret", F.explode(F.transform(
            F.sequence(F.lit(1), F.greatest(F.length("value") - 1, F.lit(1))),
            lambda i: F.substring("value", i, F.lit(2)))).alias("pair"))
    counts = {True: np.zeros((size, size)), False: np.zeros((size, size))}
    # At most two rows for each pair of letters.
    known = pairs.where(F.col("pair").rlike("^[A-Za-z0-9+/_-]{2}$"))
    for is_secret, pair, n in known.groupBy("is_secret", "pair").count().collect():
        counts[is_secret][LETTERS.index(pair[0]), LETTERS.index(pair[1])] += n

    def chances(table: np.ndarray) -> np.ndarray:
        common = (table.sum(axis=0) + 1) / (table.sum() + size)
        return (table + LEAN * common) / (table.sum(axis=1, keepdims=True) + LEAN)

    return np.log(chances(counts[True]) / chances(counts[False])).ravel().tolist()


def likeness(value: Column, model: Sequence[float]) -> Column:
    """Mean log-likelihood ratio of a string's letter pairs; above zero it looks random."""
    table = F.split(F.lit(",".join(map(repr, model))), ",").cast("array<double>")  # folded to a constant
    last = F.length(value) - 1

    def ratio(i: Column) -> Column:
        first, second = (F.instr(F.lit(LETTERS), F.substring(value, i + k, F.lit(1))) for k in (0, 1))
        return F.get(table, (first - 1) * len(LETTERS) + second - 1)

    total = F.aggregate(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), F.lit(0.0),
                        lambda a, i: a + F.coalesce(ratio(i), F.lit(0.0)))
    return total / F.greatest(last, F.lit(1))


def random_spans(text: Column, model: Sequence[float], threshold: float = THRESHOLD) -> Column:
    """Spans of candidate strings that the letter models take for random."""
    found = _matches(text, RANDOM, len(FORMATS), "()", CANDIDATE, 1)
    return F.filter(found, lambda s: likeness(
        F.substring(text, s["start"] + 1, s["end"] - s["start"]), model) > threshold)


def labelled_samples(docs: DataFrame, sample_docs: int = TRAIN_DOCS) -> DataFrame:
    """(value, is_secret) rows from about ``sample_docs`` documents.

    Values in a fixed format are the secrets; words of eight or more plain letters, digits
    and joining signs in the same documents are the ordinary identifiers.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def found(pattern: str, group: int, is_secret: bool) -> Column:
        return F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), lambda v: F.struct(
            v.alias("value"), F.lit(is_secret).alias("is_secret")))

    assign, access, number = FORMATS
    return sample_of(docs.select("text"), sample_docs).select(F.inline(F.concat(
        found(assign[1] + r"([A-Za-z0-9+/_.=-]{8,})", 2, True),
        found(access[2], 1, True),
        found(number[2], 1, True),
        found(r"(?<![\w+/=-])([A-Za-z][A-Za-z_-]{7,})(?![\w+/=-])", 1, False))))


def _overlaps(span: Column, spans: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"]))


def all_spans(text: Column, model: Sequence[float]) -> Column:
    """Spans in a fixed format, and random strings that overlap none of them."""
    return let(format_spans(text), lambda fixed: F.sort_array(F.concat(fixed, F.filter(
        random_spans(text, model), lambda s: ~_overlaps(s, fixed)))))


def find_secrets(docs: DataFrame, model: Sequence[float] | None = None) -> DataFrame:
    """(doc_id, spans) of every document; a span has kind, start and end in characters.

    Without a ``model`` the letter models are trained on the documents themselves.  A NULL
    or empty text has no spans, repeated rows are scanned alike, other columns are not looked
    at, and an empty table gives an empty one.
    """
    model = model or train_letter_models(labelled_samples(docs))
    return docs.select("doc_id", all_spans(F.coalesce("text", F.lit("")), model).alias("spans"))


def mask_secrets(docs: DataFrame, mask: str = "[secret]", model: Sequence[float] | None = None) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; a NULL text stays NULL."""
    model = model or train_letter_models(labelled_samples(docs))
    text = F.col("text")

    def cut(state: Column, span: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(
            span["start"] < state["at"], state["out"]).otherwise(
            F.concat(state["out"], kept, F.lit(mask))).alias("out"))

    def masked(spans: Column) -> Column:
        return F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut,
                           lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))

    return docs.withColumn("text", let(all_spans(text, model), lambda s: F.when(
        F.size(s) > 0, masked(s)).otherwise(text)))
