"""Conversations that begin alike, as a trie whose nodes are distinct sequences of first turns.

The trie is found from its deepest nodes up.  At each depth the conversations that end there
join the nodes that survive from below; then every node loses its last turn, and nodes that
have become equal are merged together with their counts.  A node is thus discovered and
summed up in the same step.

Subtrees of few conversations are peeled whole inside one task, however long their
conversations are.  Only where more conversations share a beginning does each depth take a
shuffle of its own, in which every task first merges what it holds.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.llm.common import saved, words_of

# Distinct conversations with a common beginning that one task may peel by itself.
SUBTREE_ROWS = 250
# Parts into which the children of one node are dealt when they look up their parent.
_SPREAD = 32

_NODE = ("key binary, parent_key binary, depth int, conv_id bigint, parent_conv_id bigint, n_convs bigint, "
         "n_children bigint, n_leaves bigint, saved_tokens bigint")
_PATH = "keys array<binary>, words array<int>"


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, keys, words): a key for each first d turns, and the words of each turn."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("bigint"), F.struct(
        "turn", F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text))).alias("digest"),
        F.size(words_of(text)).alias("words")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("bigint")), allowMissingColumns=True)
    ordered = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(
        F.sort_array(F.collect_list("turn")).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = []
            for digests in batch.column(1).to_pylist():
                so_far = hashlib.md5(usedforsecurity=False)
                keys.append([])
                for digest in digests:
                    so_far.update(digest)
                    keys[-1].append(so_far.digest())
            yield pa.record_batch([batch.column(0), pa.array(keys, pa.list_(pa.binary())), batch.column(2)],
                                  names=["conv_id", "keys", "words"])

    return ordered.select("conv_id", "turns.digest", "turns.words").mapInArrow(run, f"conv_id bigint, {_PATH}")


def _last(keys: str = "keys") -> Column:
    """The key of a whole path; empty for the root."""
    return F.coalesce(F.get(keys, F.size(keys) - 1), F.lit(b""))


class _Node:
    """One node while its subtree is summed up; it knows the path of one conversation through it."""

    __slots__ = ("keys", "words", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")

    def __init__(self, keys: list[bytes], words: list[int]):
        self.keys, self.words = keys, words
        self.conv_id, self.n_convs, self.n_children, self.n_leaves, self.saved_tokens = None, 0, 0, 0, 0

    def add(self, conv_id: int, n_convs: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n_convs

    def row(self, depth: int, key: bytes, parent: _Node | None) -> tuple:
        """The node's row; one without a known parent keeps its path to be merged further up."""
        return (key, self.keys[-1] if self.keys else b"", depth, self.conv_id, parent and parent.conv_id,
                self.n_convs, self.n_children, self.n_leaves, self.saved_tokens,
                None if parent else self.keys, None if parent else self.words)


def peel(sequences: list[tuple], top: int) -> Iterator[tuple]:
    """The nodes from depth ``top`` down of distinct (keys, words, conv_id, n_convs)."""
    ended = defaultdict(list)
    for sequence in sequences:
        ended[len(sequence[0])].append(sequence)
    below: dict[bytes, _Node] = {}
    for depth in range(max(ended), top - 1, -1):
        nodes: dict[bytes, _Node] = {}
        for child in below.values():  # each has lost its last turn already, and lends its path
            node = nodes.setdefault(child.keys[-1], _Node(child.keys, child.words))
            node.add(child.conv_id, child.n_convs)
            node.n_children += 1
            node.n_leaves += child.n_leaves
            node.saved_tokens += child.saved_tokens
        for keys, words, conv_id, n_convs in ended[depth]:
            nodes.setdefault(keys[-1], _Node(keys, words)).add(conv_id, n_convs)
        yield from (child.row(depth + 1, key, nodes[child.keys[-1]]) for key, child in below.items())
        for node in nodes.values():
            node.n_leaves = node.n_leaves or 1
            node.saved_tokens += (node.n_convs - 1) * node.words[-1]
            node.keys.pop()
            node.words.pop()
        below = nodes
    yield from (node.row(top, key, None) for key, node in below.items())


def _peel_subtrees(sequences: DataFrame, top: int) -> DataFrame:
    """Nodes of depth ``top`` and more; those of depth ``top`` keep the path above them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last = [], None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[0][top - 1] != last and len(held) >= SUBTREE_ROWS:
                    yield written(held)
                    held = []
                last = row[0][top - 1]
                held.append(row)
        if held:
            yield written(held)

    def written(held: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*peel(held, top)), schema)], schema=schema)

    schema = pa.schema([("key", pa.binary()), ("parent_key", pa.binary()), ("depth", pa.int32())]
                       + [(name, pa.int64()) for name in ("conv_id", "parent_conv_id", "n_convs", "n_children",
                                                          "n_leaves", "saved_tokens")]
                       + [("keys", pa.list_(pa.binary())), ("words", pa.list_(pa.int32()))])
    first = F.get("keys", top - 1)
    return sequences.where(F.size("keys") >= top).select("keys", "words", "conv_id", "n_convs").repartition(
        first).sortWithinPartitions(first).mapInArrow(run, f"{_NODE}, {_PATH}")


def _strip_and_merge(below: DataFrame, ended: DataFrame, depth: int) -> DataFrame:
    """Nodes of ``depth`` from those one turn deeper and from the sequences that end here."""
    nothing = F.lit(0).cast("bigint")
    parts = below.select("keys", "words", "conv_id", "n_convs", F.lit(1).alias("child"), "n_leaves",
                         "saved_tokens").unionByName(
        ended.where(F.size("keys") == depth).select(
            "keys", "words", "conv_id", "n_convs", F.lit(0).alias("child"), nothing.alias("n_leaves"),
            nothing.alias("saved_tokens")))
    merged = parts.groupBy(_last().alias("key")).agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("child").alias("n_children"),
        F.greatest(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"), F.sum("saved_tokens").alias("below"),
        F.first("keys").alias("keys"), F.first("words").alias("words"))
    own = (F.col("n_convs") - 1) * F.coalesce(F.get("words", depth - 1), F.lit(0)) if depth else nothing
    above = max(depth - 1, 0)
    return merged.withColumn("keys", F.slice("keys", 1, above)).select(
        "key", _last().alias("parent_key"), F.lit(depth).alias("depth"), "conv_id",
        F.lit(None).cast("bigint").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        (F.col("below") + own).alias("saved_tokens"), "keys", F.slice("words", 1, above).alias("words"))


def _find_parents(nodes: DataFrame, top: int) -> DataFrame:
    """``nodes`` with the parent's conv_id; the many children of one node are dealt over tasks."""
    parents = nodes.where(F.col("depth") < top).select(
        F.col("key").alias("parent_key"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("found"),
        F.explode(F.sequence(F.lit(0), F.lit(_SPREAD - 1))).alias("part"))
    return nodes.withColumn("part", F.pmod(F.hash("key"), F.lit(_SPREAD))).join(
        parents, ["parent_key", "depth", "part"], "left").withColumn("parent_conv_id", F.col("found"))


def _ends(paths: DataFrame) -> DataFrame:
    """(key, ends_sha256): digest of the ascending conv_ids that end at a node, comma-joined.

    A digest needs its ids in one order, so they are sorted over all tasks, joined to long
    texts there, and only those texts of a node meet in one task, which reads them in turn.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[bytes, list[int]] = defaultdict(list)
            for key, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found[key].append(conv_id)
            yield pa.record_batch([pa.array(list(found), pa.binary()), pa.array([ids[0] for ids in found.values()]),
                                   pa.array([",".join(map(str, ids)) for ids in found.values()])],
                                  names=["key", "conv_id", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, so_far = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if key == last:
                    so_far.update(b"," + ids.encode())
                    continue
                if so_far:
                    done.append((last, so_far.hexdigest()))
                last, so_far = key, hashlib.sha256(ids.encode())
            yield rows(done)
        if so_far:
            yield rows([(last, so_far.hexdigest())])

    def rows(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([k for k, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())],
                               names=["key", "ends_sha256"])

    joined = paths.select(_last().alias("key"), "conv_id").repartitionByRange("key", "conv_id").sortWithinPartitions(
        "key", "conv_id").mapInArrow(join, "key binary, conv_id bigint, ids string")
    return joined.repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(
        digest, "key binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns (role and text), the empty one included.

    ``turns`` has conv_id, turn, role and text.  A conversation's turns are ordered by turn,
    NULL first, and those of equal number by a digest of their content.  ``conversations`` may
    name further conv_ids, so that some can be without turns.  A NULL role or text counts as
    empty, repeated rows are turns of their own, rows without a conv_id belong to no
    conversation, other columns are not looked at, and without conversations there are no nodes.

    Members of a node are the conversations that start with its sequence.  Columns: conv_id,
    the smallest member; depth, the number of turns; parent_conv_id, that of the sequence one
    turn shorter; n_convs, the members; n_children and n_leaves, the nodes right below and the
    childless ones in the subtree; saved_tokens, the words that need no second computation when
    members share their beginnings: (n_convs - 1) times the words of the last turn, summed over
    the subtree; ends_sha256, a digest of the members that have no further turn.
    """
    paths = saved(_paths(turns, conversations), "conversation_paths")
    sequences = saved(paths.groupBy(_last().alias("key")).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("keys").alias("keys"),
        F.first("words").alias("words")), "conversation_sequences")
    shared = sequences.select(F.posexplode("keys").alias("depth", "key")).groupBy("depth", "key").count().where(
        F.col("count") > SUBTREE_ROWS).agg(F.max("depth") + 2).first()[0]
    top = shared or 1  # every sequence of so many turns is the start of few conversations

    below = saved(_peel_subtrees(sequences, top), "trie_nodes")
    deep, upper = below.where(F.col("depth") > top), [below.where(F.col("depth") == top)]
    for depth in range(top - 1, -1, -1):
        upper.append(saved(_strip_and_merge(upper[-1], sequences, depth), "trie_nodes"))
    nodes = upper[0]
    for level in upper[1:]:
        nodes = nodes.unionByName(level)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return deep.select("key", *columns).unionByName(_find_parents(nodes, top).select("key", *columns)).join(
        _ends(paths), "key", "left").select(
        *columns, F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
