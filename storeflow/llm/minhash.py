"""MinHash fingerprints of documents and their likeness.

A text's shingles of five words are hashed from its bytes in numpy.  The fingerprint keeps,
for each of many universal hash permutations, the least value over all shingles; the share
of equal values estimates the share of common shingles.

Near duplicates are found by bands: documents whose fingerprints agree in all values of some
band are candidates, and their shingles are then compared exactly.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeflow.llm.common import saved
from storeflow.llm.components import connected_components

SHINGLE_WORDS = 5
PERMUTATIONS = 128
# Two texts that share 0.8 of their shingles miss each other in all bands once in 20,000 times.
BANDS, BAND_ROWS = 25, 5
LIKENESS = 0.8
# Documents of a group whose shingles one task holds at once.
GROUP_ROWS = 256
# Size of the filter that finds the candidates' texts, whatever their number: 16 MB.
_FILTER_BITS = 1 << 27
_SHINGLES_AT_ONCE = 2048
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2 ** 64

_random = np.random.default_rng(20_240_229)
_FACTORS = _random.integers(0, 1 << 32, PERMUTATIONS, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, PERMUTATIONS, dtype=np.uint32)
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2 ** 64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread a number's differences over all its bits."""
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def shingles(text: bytes, width: int = SHINGLE_WORDS) -> np.ndarray:
    """64-bit hashes of a UTF-8 text's word shingles, in order.

    A text of fewer than ``width`` words is one shingle; one without words has none.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    edge = np.flatnonzero(np.diff(np.concatenate([[True], _IS_SPACE[data], [True]])))
    start, end = edge[::2], edge[1::2]
    if not len(start):
        return np.zeros(0, dtype=np.uint64)
    power, inverse = _powers(1 << max(16, (len(data) + 1).bit_length()))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=sums[1:])
    words = _mixed((sums[end] - sums[start]) * inverse[start])
    width = min(width, len(words))
    found = words[:len(words) - width + 1].copy()
    for i in range(1, width):
        found = found * np.uint64(_BASE) + words[i:len(words) - width + 1 + i]
    return _mixed(found)


def signature(found: np.ndarray) -> np.ndarray:
    """The least value of every permutation over a text's shingles; all ones where it has none."""
    found = (found >> np.uint64(32)).astype(np.uint32)
    least = np.full(PERMUTATIONS, 0xFFFFFFFF, dtype=np.uint32)
    for first in range(0, len(found), _SHINGLES_AT_ONCE):
        some = _FACTORS[:, None] * found[None, first:first + _SHINGLES_AT_ONCE]
        some += _SHIFTS[:, None]
        np.minimum(least, some.min(axis=1), out=least)
    return least


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The estimated share of shingles that two texts have in common."""
    return float((a == b).mean())


def fingerprint(least: np.ndarray) -> str:
    """A signature as hexadecimal digits, eight for each permutation."""
    return least.astype(">u4").tobytes().hex()


def with_next(docs: DataFrame, n_blocks: int) -> DataFrame:
    """``docs`` dealt to blocks of consecutive doc_ids: block and follows beside their columns.

    In descending order of doc_id within a block, every document but the last is followed by
    the next one of the whole table; the last, marked ``follows``, is the first of another
    block.  Behind the last document of all stands the first.  Ids cut the table into at most
    ``n_blocks`` blocks of like size, so no task sees more than a block.
    """
    bounds = docs.approxQuantile("doc_id", [i / n_blocks for i in range(1, n_blocks)], 0.1 / n_blocks) \
        if n_blocks > 1 else []
    cuts = np.unique(np.array(bounds, dtype=np.int64))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = np.searchsorted(cuts, batch.column(0).to_numpy())
            yield pa.record_batch([pa.array(block), *batch.columns], names=["block", *batch.schema.names])

    ids = docs.select("doc_id").mapInArrow(find, "block bigint, doc_id bigint")
    # One row for each block: its first document also closes the block before it.
    first = [r for r in sorted(ids.groupBy("block").agg(F.max("doc_id")).collect())]
    closes = {first[i][1]: first[(i + 1) % len(first)][0] for i in range(len(first))}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column(0).to_numpy()
            again = np.flatnonzero(np.isin(doc_ids, list(closes)))
            rows = np.concatenate([np.arange(len(doc_ids)), again])
            block = np.concatenate([np.searchsorted(cuts, doc_ids), [closes[i] for i in doc_ids[again].tolist()]])
            yield pa.record_batch([
                pa.array(block.astype(np.int64)), pa.array(np.arange(len(rows)) >= len(doc_ids)),
                *[c.take(pa.array(rows)) for c in batch.columns]], names=["block", "follows", *batch.schema.names])

    return docs.mapInArrow(deal, "block bigint, follows boolean, doc_id bigint, text string, component_id bigint")


def fingerprint_documents(
        docs: DataFrame, n_blocks: int | None = None, groups: DataFrame | None = None) -> DataFrame:
    """Fingerprints of all documents and of an edit of each, with their likeness.

    The edit replaces the second half of a text, rounded down, by as many characters from
    the start of the next document, or all it has; the next document has the next smaller
    doc_id, and after the last comes the first.  Returns doc_id, n_chars, edited (the text),
    fingerprint, edited_fingerprint, near_edited, near_next and component_id, which comes
    from ``groups``, the result of ``near_duplicates``, and is NULL without it.  A NULL text
    is empty; texts without words are alike.  Rows without a doc_id are left out, as they have no
    place in the order; of rows that repeat a doc_id each is returned, in any order.  Other
    columns are not looked at, and an empty table gives an empty one.
    """
    docs = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"),
        F.lit(None).cast("bigint").alias("component_id"))
    if groups is not None:  # they travel as rows without a text, so wide rows need no join
        docs = docs.union(groups.select("doc_id", F.lit(None).cast("string"), "component_id"))
    n_blocks = n_blocks or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, group = None, (None, None)
        for batch in batches:
            out = []
            for block, follows, doc_id, text, component_id in zip(*(c.to_pylist() for c in batch.columns)):
                if text is None:
                    group = doc_id, component_id
                    continue
                now = (block, doc_id, text, signature(shingles(text.encode())), follows,
                       component_id if group[0] != doc_id else group[1])
                if last and last[0] == block and not last[4]:
                    half = len(last[2]) // 2
                    edited = last[2][:len(last[2]) - half] + text[:half]
                    changed = signature(shingles(edited.encode()))
                    out.append((last[1], len(last[2]), edited, fingerprint(last[3]), fingerprint(changed),
                                likeness(last[3], changed), likeness(last[3], now[3]), last[5]))
                last = now
            yield pa.record_batch([pa.array(c, t) for c, t in zip(
                zip(*out) if out else [[]] * 8, (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(),
                                                 pa.float64(), pa.float64(), pa.int64()))],
                names=["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next",
                       "component_id"])

    return (with_next(docs, n_blocks).repartition(n_blocks, "block")
            .sortWithinPartitions("block", "follows", F.desc("doc_id"), F.col("text").isNotNull()).mapInArrow(
        run, "doc_id bigint, n_chars bigint, edited string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double, component_id bigint"))


def _bands(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, same, bands): a digest of a text's set of shingles, and one hash for each band."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same, bands = [], np.zeros((len(batch), BANDS), dtype=np.uint64)
            for row, text in enumerate(batch.column(1)):
                found = shingles(text.as_py() or b"", width)
                same.append(hashlib.blake2b(np.unique(found), digest_size=16).digest())
                values = signature(found)[:BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS)
                bands[row] = np.arange(BANDS)
                for i in range(BAND_ROWS):
                    bands[row] = _mixed(bands[row] * np.uint64(_BASE) + values[:, i])
            ends = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * BANDS)
            yield pa.record_batch([
                batch.column(0), pa.array(same, pa.binary()),
                pa.ListArray.from_arrays(ends, pa.array(bands.ravel().view(np.int64)))],
                names=["doc_id", "same", "bands"])

    return docs.mapInArrow(run, "doc_id bigint, same binary, bands array<bigint>")


def _alike(a: np.ndarray, b: np.ndarray, least: float) -> bool:
    """Whether two sorted sets share ``least`` of their union; empty sets are alike."""
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return False
    both = np.sort(np.concatenate([a, b]), kind="stable")
    common = np.count_nonzero(both[1:] == both[:-1])
    return common >= least * (len(both) - common)


class _Group:
    """Documents compared with each other, unless links already connect them."""

    def __init__(self, least: float):
        self.least = least
        self.parent: dict[int, int] = {}
        self.held: dict[tuple[int, bytes], tuple[int, int, int, np.ndarray]] = {}

    def root(self, part: int) -> int:
        while self.parent.setdefault(part, part) != part:
            part = self.parent[part]
        return part

    def add(self, doc_id: int, part: int, piece: int, across: bool, found: np.ndarray) -> Iterator[tuple[int, int]]:
        """Links of one more document.  With ``across``, only other pieces are compared."""
        for other, its_part, its_piece, its_set in self.held.values():
            mine, its = self.root(part), self.root(its_part)
            if mine != its and not (across and piece == its_piece) and _alike(found, its_set, self.least):
                self.parent[mine] = its
                yield doc_id, other
        self.held.setdefault((doc_id, hashlib.blake2b(found).digest()), (doc_id, part, piece, found))


def _growing(df: DataFrame) -> DataFrame:
    """``df`` marked as growing with the input: joins sort it and never broadcast it."""
    return df.hint("merge")


def _shingle_sets(docs: DataFrame, doc_ids: DataFrame, width: int) -> DataFrame:
    """(doc_id, found): the shingles of ``doc_ids`` and a few others, without moving their texts.

    ``found`` holds the sorted upper halves of the hashes, four bytes a shingle.  A bit for each
    hash of a wanted id is set in a filter of fixed size that every task holds.  The more ids
    there are, the more other documents pass it, so users of the result still join by id.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(_FILTER_BITS))
    words = doc_ids.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(place % 64 AS INT))")).alias("bits")).toArrow()
    wanted = np.zeros(_FILTER_BITS // 64, dtype=np.int64)
    wanted[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    bits = docs.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(2).to_numpy()
            some = batch.filter(pa.array(bits.value[at // 64] >> (at % 64) & 1 == 1))
            found = [np.unique(shingles(t, width) >> np.uint64(32)).astype("<u4").tobytes()
                     for t in some.column(1).to_pylist()]
            yield pa.record_batch([some.column(0), pa.array(found, pa.binary())], names=["doc_id", "found"])

    return docs.select("doc_id", "text", place.alias("place")).mapInArrow(run, "doc_id bigint, found binary")


def _links(groups: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """(u, v) links that connect whatever is alike within each group, by ``sets`` of shingles.

    ``groups`` has the group's name in ``bucket``, ``low`` and ``high``, and for each member
    ``doc_id``, ``part`` (equal for documents known to be connected) and ``piece``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, group = None, None
        for batch in batches:
            links = []
            for *now, doc_id, part, piece, found in zip(*(c.to_pylist() for c in batch.columns)):
                if now != name:
                    name, group = now, _Group(least)
                links += group.add(doc_id, part, piece, now[1] != now[2], np.frombuffer(found, dtype="<u4"))
            u, v = zip(*links) if links else ((), ())
            yield pa.record_batch([pa.array(u, pa.int64()), pa.array(v, pa.int64())], names=["u", "v"])

    name = ["bucket", "low", "high"]
    return (sets.join(_growing(saved(groups, "minhash_groups")), "doc_id")
            .select(*name, "doc_id", "part", "piece", "found")
            .repartition(*name).sortWithinPartitions(*name, "doc_id").mapInArrow(run, "u bigint, v bigint"))


def _stars(shared: DataFrame) -> DataFrame:
    """Every document beside the first one of each of its buckets, in groups of bounded size."""
    pairs = shared.where("doc_id > first").select("first", "doc_id").distinct()
    sizes = pairs.groupBy("first").agg(F.ceil(F.count("*") / GROUP_ROWS).alias("pieces"))
    around = pairs.join(sizes, "first").select(
        "first", F.pmod(F.xxhash64("doc_id"), "pieces").alias("low"), "doc_id")
    middle = sizes.select("first", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("pieces") - 1)).alias("low"),
                          F.col("first").alias("doc_id"))
    return around.union(middle).select(
        F.col("first").alias("bucket"), "low", F.col("low").alias("high"), "doc_id",
        F.col("doc_id").alias("part"), F.col("low").alias("piece"))


def _unconnected(shared: DataFrame, roots: DataFrame) -> DataFrame:
    """What the stars left apart in a bucket, in pairs of pieces.

    The part of the bucket's first document may be huge, but is already connected: its pieces
    meet only those of the other documents.
    """
    part = F.coalesce("root", "doc_id")
    placed = shared.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "bucket", "doc_id", part.alias("part"), (F.col("doc_id") == F.col("first")).alias("leads"))
    mixed = placed.groupBy("bucket").agg(
        F.max(F.when(F.col("leads"), F.col("part"))).alias("main"), F.count("*").alias("n"),
        F.min("part").alias("least"), F.max("part").alias("most"),
        F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("members")).where("least < most")
    # Bands often repeat a bucket with the same members.
    mixed = mixed.groupBy("n", "members").agg(F.min_by("main", "bucket").alias("main"), F.min("bucket").alias("bucket"))
    rows = placed.join(mixed.select("bucket", "main"), "bucket").withColumn("rest", F.col("part") != F.col("main"))
    sizes = rows.groupBy("bucket").agg(
        F.ceil(F.count_if(~F.col("rest")) / GROUP_ROWS).alias("ahead"),
        F.ceil(F.count_if("rest") / GROUP_ROWS).alias("behind"))
    piece = F.when(F.col("rest"), F.col("ahead") + F.pmod(F.xxhash64("doc_id"), "behind")).otherwise(
        F.pmod(F.xxhash64("doc_id"), "ahead"))
    begin = F.when(F.col("rest"), F.lit(0)).otherwise(F.col("ahead"))
    return (rows.join(sizes, "bucket").withColumn("piece", piece)
            .withColumn("other", F.explode(F.sequence(begin, F.col("ahead") + F.col("behind") - 1)))
            .select("bucket", F.least("piece", "other").alias("low"), F.greatest("piece", "other").alias("high"),
                    "doc_id", "part", "piece"))


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, least: float = LIKENESS) -> DataFrame:
    """(doc_id, component_id) of every document.

    Documents link when they share at least ``least`` of the union of their shingles of
    ``width`` words; ``component_id`` is the smallest doc_id reachable over links, the
    document's own included.  Texts without words, NULL among them, link to each other.
    Rows without a doc_id are left out.  Rows that repeat a doc_id are one document, linked
    by any of its texts, and give one row.  Other columns are not looked at, and an empty
    table gives an empty one.

    Equal sets of shingles are joined first.  Of the others, each document is compared with
    the first one of every bucket (documents that agree in a band), which connects crowded
    groups in few comparisons; then whatever is still apart within a bucket is compared.
    """
    docs = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    prints = saved(_bands(docs, width), "minhash")
    firsts = prints.groupBy("same").agg(F.min("doc_id").alias("first"))
    copies = saved(prints.select("doc_id", "same").join(_growing(firsts), "same").where("doc_id > first"), "minhash_copies")
    banded = prints.join(_growing(copies), ["doc_id", "same"], "left_anti").select("doc_id", F.explode("bands").alias("bucket"))
    crowded = banded.groupBy("bucket").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where(
        "first < last").drop("last")
    shared = saved(banded.join(_growing(saved(crowded, "minhash_buckets")), "bucket").distinct(), "minhash_shared")
    sets = saved(_shingle_sets(docs, shared, width), "minhash_candidates")
    links = saved(_links(_stars(shared), sets, least).union(copies.select("doc_id", "first")), "minhash_links")
    more = _links(_unconnected(shared, connected_components(links)), sets, least)
    roots = connected_components(links.union(more))
    return prints.select("doc_id").distinct().join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", F.coalesce("root", "doc_id").alias("component_id"))
