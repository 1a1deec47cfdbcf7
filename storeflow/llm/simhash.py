"""Near-duplicate documents by SimHash fingerprints and exact Hamming comparison in tiles.

A fingerprint is the bitwise majority of the hashes of a text's word shingles.  Equal
fingerprints are one node.  The distinct ones are cut into tiles ordered by population
count; two fingerprints within ``radius`` bits differ in population count by at most
``radius``, so tile pairs further apart are never formed.  The remaining pairs are compared
in full with exclusive-or and bit counts.  The comparison is exact: its cost grows with the
square of the number of distinct fingerprints, spread evenly over the tile pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from storeflow.llm.common import saved
from storeflow.llm.components import connected_components

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
TILE_ROWS = 16_384
_ROWS_AT_ONCE = 32
_SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of one UTF-8 text; zero without any word.

    A-Z is lower-cased, words are joined by single spaces, repeated shingles count again,
    and a text of fewer than ``width`` words is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    columns = [words[i:] for i in range(min(width, len(words)))]
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*columns)), repeat(SEED))
    n = len(columns[-1])
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, n, _SHINGLES_AT_ONCE):
        some = np.fromiter(hashes, dtype="<u8", count=min(_SHINGLES_AT_ONCE, n - start))
        bits = np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def _digest(text: Column) -> Column:
    """Equal for equal texts only; NULL counts as the empty text."""
    return F.md5(F.coalesce(text.cast("binary"), F.lit(b"")))


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, digest, fp) of every document; fp holds the 64 bits as a bigint."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py() or b"", width) for t in batch.column(2)),
                                dtype="<u8", count=batch.num_rows)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(found.view("<i8"))],
                                  names=["doc_id", "digest", "fp"])

    return docs.select(F.col("doc_id").cast("bigint"), _digest(F.col("text")).alias("digest"),
                       F.col("text").cast("binary")).mapInArrow(run, "doc_id bigint, digest string, fp bigint")


def _tiles(nodes: DataFrame, n_tiles: int) -> DataFrame:
    """Distinct fingerprints in tiles of similar population count: (tile, low, high, fps).

    A tile is named by its first fingerprint; low and high are its extreme counts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b.column(0).to_numpy() for b in batches]
        fps = np.concatenate(held) if held else np.zeros(0, dtype=np.int64)
        fps = fps[np.argsort(np.bitwise_count(fps.view(np.uint64)), kind="stable")]
        for start in range(0, len(fps), TILE_ROWS):
            tile = fps[start:start + TILE_ROWS]
            ones = np.bitwise_count(tile.view(np.uint64))
            yield pa.record_batch(
                [pa.array([int(tile[0])]), pa.array([int(ones[0])], pa.int32()),
                 pa.array([int(ones[-1])], pa.int32()), pa.array([tile.tobytes()], pa.binary())],
                names=["tile", "low", "high", "fps"])

    ranged = nodes.select("fp").repartitionByRange(n_tiles, F.bit_count("fp"), "fp")
    return ranged.mapInArrow(run, "tile bigint, low int, high int, fps binary")


def near_links(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges joining whatever lies within ``radius`` bits of each other in ``a`` and ``b``.

    Both are uint64 and ordered by population count.  A crowded group is joined through one
    member of each part instead of through all its pairs, so there are at most
    ``len(a) + len(b)`` edges, with the same connected components.
    """
    part = np.arange(len(b))
    ones_a, ones_b = np.bitwise_count(a).astype(int), np.bitwise_count(b).astype(int)
    left, right = [], []
    for start in range(0, len(a), _ROWS_AT_ONCE):
        rows = a[start:start + _ROWS_AT_ONCE]
        counts = ones_a[start:start + _ROWS_AT_ONCE]
        low, high = np.searchsorted(ones_b, [counts[0] - radius, counts[-1] + radius + 1])
        near = np.bitwise_count(rows[:, None] ^ b[None, low:high]) <= radius
        for i in np.flatnonzero(near.any(axis=1)):
            parts = np.unique(part[low:high][near[i]])
            left += [rows[i]] * len(parts)
            right += [b[p] for p in parts]
            if len(parts) > 1:
                part[np.isin(part, parts)] = parts[0]
    return np.array(left, dtype=np.uint64), np.array(right, dtype=np.uint64)


def near_edges(nodes: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(u, v) edges that connect all distinct fingerprints within ``radius`` bits."""
    n = nodes.count()
    tiles = saved(_tiles(nodes, max(1, -(-n // TILE_ROWS))), "tiles")
    # Pair the tiles by their small descriptions first; fingerprints join only near pairs.
    about = tiles.select("tile", "low", "high")
    later = about.select(F.col("tile").alias("other"), F.col("low").alias("reached"))
    pairs = saved(about.withColumn("reached", F.explode(F.sequence("low", F.col("high") + radius)))
                  .join(later, "reached")
                  .where((F.col("reached") > F.col("low")) | (F.col("other") >= F.col("tile")))
                  .select("tile", "other"), "tile_pairs")
    work = (pairs.join(tiles.select("tile", "fps"), "tile")
            .join(tiles.select(F.col("tile").alias("other"), F.col("fps").alias("others")), "other")
            .repartition(min(4096, max(1, pairs.count())), "tile", "other"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in zip(batch.column(0), batch.column(1)):
                u, v = near_links(np.frombuffer(a.as_buffer(), dtype="<u8"),
                                  np.frombuffer(b.as_buffer(), dtype="<u8"), radius)
                far = u != v
                yield pa.record_batch([pa.array(u[far].view(np.int64)), pa.array(v[far].view(np.int64))],
                                      names=["u", "v"])

    return work.select("fps", "others").mapInArrow(run, "u bigint, v bigint")


def _with_roots(nodes: DataFrame, radius: int) -> DataFrame:
    """``nodes``, one for each distinct fp, with the ``root`` that names their group."""
    roots = connected_components(near_edges(nodes, radius)).select(F.col("node").alias("fp"), "root")
    return nodes.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Documents link when their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest ``doc_id`` reachable over links, the document's own
    included.  A NULL text is an empty one, and all texts without words link.  Repeated rows
    are returned as often as they occur; a NULL ``doc_id`` names no component.  Other
    columns are not looked at.  An empty table gives an empty one.
    """
    prints = saved(fingerprints(docs, width).drop("digest"), "simhash")
    nodes = saved(prints.groupBy("fp").agg(F.min("doc_id").alias("least")), "simhash_nodes")
    placed = _with_roots(nodes, radius)
    named = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = placed.join(named, "root").select("fp", "component_id")
    return prints.join(classes, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, one of the smallest id.

    Missing ids come last.  Ids may repeat: rows are told apart by id and text.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")).alias("first")
    nodes = saved(fingerprints(docs, width).groupBy("fp").agg(first), "simhash_nodes")
    kept = _with_roots(nodes, radius).groupBy("root").agg(F.min("first").alias("first")).select(
        F.col("first.doc_id").alias("_kept_id"), F.col("first.digest").alias("_kept_digest"))
    return docs.withColumn("_digest", _digest(F.col("text"))).join(
        kept, F.col("doc_id").eqNullSafe(F.col("_kept_id")) & (F.col("_digest") == F.col("_kept_digest")),
        "left_semi").dropDuplicates(["doc_id", "_digest"]).drop("_digest")
