"""A byte-level language model by prediction by partial matching.

Texts are spelled byte by byte, across words.  The model is a trie of byte contexts: the chance
of the next byte comes from the longest context in which it was seen, and each step to a shorter
context costs an escape.  Escapes are estimated from how many bytes were seen once and twice,
and bytes that the longer context would have predicted are excluded from the shorter one.

Every byte of the training texts counts, and the model is never in one place.  Texts are cut into
blocks, and a block names each of its words and windows (a byte with its whole context) once.
They travel packed, one row for each block and part of the model.  A part holds all windows that
share their last context bytes: it adds up what the blocks counted, finds the chance of each
window, and returns the chances to the blocks that hold the window.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeflow.llm.common import saved

ORDER = 5
# Contexts up to this length go to every task: there are at most 256 ** 3 bytes after them.
SHARED = 2
BLOCK_BYTES = 16_000_000
SLICE_BYTES = 1_000_000
# Bytes of text for each part of the model, and so its windows with all repeats, on average.
GROUP_WINDOWS = 64_000_000
# Windows from several blocks that a part adds up at once, which bounds its memory.
MERGED_WINDOWS = 2_000_000
_END = b"\x00"

# For one context length, sorted: bytes with their contexts, the chance of each, the contexts,
# and the factor for a step to a shorter context.
Level = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]

_BLOCKS = pa.schema([
    ("block", pa.int64()), ("place", pa.int32()), ("doc_id", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())),
    ("texts", pa.binary()), ("words", pa.binary()), ("windows", pa.binary()), ("n", pa.binary())])


def _mask(order: int) -> int:
    return (1 << 8 * (order + 1)) - 1


def windows_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of each text with the ``ORDER`` bytes before it, packed into one number, and
    where each text begins.  Words are spelled with one space after each, then comes an end."""
    spelled = [b" " * ORDER + b" ".join([*text.split(), _END]) for text in texts]
    data = np.frombuffer(b"".join(spelled), dtype=np.uint8).astype(np.int64)
    packed = np.zeros(len(data) - ORDER, dtype=np.int64)
    for i in range(ORDER + 1):
        packed = packed << 8 | data[i:len(data) - ORDER + i]
    sizes = np.array([len(s) for s in spelled])
    first = np.cumsum(sizes) - sizes
    wanted = np.ones(len(data), dtype=bool)
    for i in range(ORDER):
        wanted[first + i] = False
    return packed[wanted[ORDER:]], first - ORDER * np.arange(len(first))


def _slices(texts: list[bytes]) -> Iterator[slice]:
    """The texts in runs of about ``SLICE_BYTES``, which bounds the memory for their windows."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= SLICE_BYTES or i == len(texts) - 1:
            yield slice(start, i + 1)
            start, size = i + 1, 0


def _numbered(texts: list[bytes]) -> tuple[list[np.ndarray], list[bytes]]:
    """The texts as word numbers, and the distinct words in the order of their numbers."""
    number: defaultdict[bytes, int] = defaultdict()
    number.default_factory = number.__len__
    ids = []
    for text in texts:
        words = [*text.split(), b""]
        ids.append(np.fromiter(map(number.__getitem__, words), dtype=np.int32, count=len(words)))
    return ids, list(number)


def _discount(once: int, twice: int) -> float:
    return min(0.95, max(0.05, once / max(once + 2 * twice, 1)))


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted number is among the sorted keys, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), dtype=np.int64), np.zeros(len(wanted), dtype=bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def add_levels(levels: list[Level], order: int, keys: np.ndarray, counts: np.ndarray,
               discounts: dict[int, float] | None = None) -> list[Level]:
    """``levels`` continued up to contexts of ``order`` bytes, from the sorted entries of that order.

    A shorter context counts the distinct longer ones that end in it.  Without ``discounts``,
    the entries must be all there are, and each length's discount is taken from its counts.
    """
    entries = [(keys, counts)]
    for k in range(order - 1, len(levels) - 1, -1):
        entries.append(np.unique(entries[-1][0] & _mask(k), return_counts=True))
    levels = list(levels)
    for keys, n in reversed(entries):
        discount = discounts[len(levels)] if discounts else _discount((n == 1).sum(), (n == 2).sum())
        contexts, start = np.unique(keys >> 8, return_index=True)
        if not len(keys):
            levels.append((keys, np.zeros(0), contexts, np.zeros(0)))
            continue
        total, seen = np.add.reduceat(n, start), np.diff(np.append(start, len(keys)))
        below = np.full(len(keys), 1 / 256)
        if levels:
            below = levels[-1][1][np.searchsorted(levels[-1][0], keys & _mask(len(levels) - 1))]
        escape = discount * seen / total / np.maximum(1 - np.add.reduceat(below, start), 1e-6)
        levels.append((keys, (n - discount) / np.repeat(total, seen), contexts, escape))
    return levels


def log_chances(levels: list[Level], windows: np.ndarray) -> np.ndarray:
    """The log10 chance of the last byte of each window after the bytes before it."""
    total, left = np.zeros(len(windows)), np.arange(len(windows))
    for order in range(len(levels) - 1, -1, -1):
        keys, chance, contexts, escape = levels[order]
        now = windows[left] & _mask(order)
        at, hit = _find(keys, now)
        total[left[hit]] += np.log10(chance[at[hit]])
        left, now = left[~hit], now[~hit] >> 8
        at, known = _find(contexts, now)
        total[left[known]] += np.log10(escape[at[known]])
    total[left] -= np.log10(256)
    return total


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers in few bytes: all their first bytes, then all second ones, and so on, compressed."""
    planes = numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(data: bytes, kind: str) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, -1).T).reshape(-1).view(kind)


def _turned(windows: np.ndarray) -> np.ndarray:
    """Windows with the two bytes farthest back put last.  Sorted like this they differ little."""
    return (windows & _mask(ORDER - 2)) << 16 | windows >> 8 * (ORDER - 1)


def _pack_windows(turned: np.ndarray) -> bytes:
    return _packed(np.diff(turned, prepend=0))


def _unpack_windows(data: bytes) -> np.ndarray:
    turned = np.cumsum(_unpacked(data, "<i8"))
    return (turned & 0xFFFF) << 8 * (ORDER - 1) | turned >> 16


def _distinct(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct numbers in any order, and the place of each number among them."""
    coded = pa.array(numbers).dictionary_encode()
    return coded.dictionary.to_numpy(), coded.indices.to_numpy()


def _added_up(numbers: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct numbers in any order, with the sum of their counts."""
    distinct, place = _distinct(np.concatenate(numbers))
    return distinct, np.bincount(place, weights=np.concatenate(counts), minlength=len(distinct)).astype(np.int64)


def _by_part(part: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each part that occurs, and where it does."""
    order = np.argsort(part, kind="stable")
    found, start = np.unique(part[order], return_index=True)
    yield from zip(found.tolist(), np.split(order, start[1:]))


def _word_parts(words: list[bytes], parts: int) -> Iterator[tuple[int, np.ndarray]]:
    return _by_part(np.fromiter(map(crc32, words), dtype=np.int64, count=len(words)) % parts)


def _window_parts(turned: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """Windows with equal last three context bytes are in one part."""
    return _by_part((turned >> 24) * 0x9E3779B1 % (1 << 32) * parts >> 32)


def _blocks(docs: DataFrame, parts: int) -> DataFrame:
    """For each block its texts, a row for each slice, and its distinct words and windows with
    their training counts, a row for each part."""

    def batch(block: int, **columns: object) -> pa.RecordBatch:
        return pa.record_batch([pa.array([block if f.name == "block" else columns.get(f.name)], f.type)
                                for f in _BLOCKS], schema=_BLOCKS)

    def close(block: int, ids: list, held: list, texts: list) -> Iterator[pa.RecordBatch]:
        found, counts = [], []
        for i, part in enumerate(_slices(texts)):
            yield batch(block, place=i, doc_id=ids[part], held_out=held[part],
                        texts=_packed(np.frombuffer(b"\n".join(texts[part]), np.uint8)))
            windows, first = windows_of(texts[part])
            weight = np.repeat(~np.array(held[part]), np.diff(np.append(first, len(windows))))
            distinct, place = _distinct(windows)
            found.append(distinct)
            counts.append(np.bincount(place, weights=weight))
        windows, n = _added_up(found, counts)
        turned = _turned(windows)
        order = np.argsort(turned)
        turned, n = turned[order], n[order]
        for part, at in _window_parts(turned, parts):
            yield batch(block, place=part, windows=_pack_windows(turned[at]), n=_packed(n[at]))
        numbers, words = _numbered(texts)
        trained = [x for x, out in zip(numbers, held) if not out]
        n = np.bincount(np.concatenate(trained) if trained else np.zeros(0, dtype=int), minlength=len(words))
        for part, at in _word_parts(words, parts):
            joined = b" ".join([words[i] for i in at.tolist()])
            yield batch(block, place=part, words=_packed(np.frombuffer(joined, np.uint8)), n=_packed(n[at]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = TaskContext.get().partitionId(), 0
        ids, held, texts = [], [], []
        for rows in batches:
            for doc_id, text, out in zip(*rows.columns):
                ids.append(doc_id.as_py())
                held.append(out.as_py())
                texts.append(b" ".join((text.as_py() or b"").lower().split()))
                size += len(texts[-1])
                if size >= BLOCK_BYTES:
                    yield from close(block, ids, held, texts)
                    block, size, ids, held, texts = block + (1 << 32), 0, [], [], []
        if ids:
            yield from close(block, ids, held, texts)

    return docs.mapInArrow(run, "block bigint, place int, doc_id array<bigint>, held_out array<boolean>, "
                                "texts binary, words binary, windows binary, n binary")


def _word_counts(words: DataFrame) -> DataFrame:
    """The training counts of each block's words in all blocks, and for each part, in one of its
    rows, how many distinct words were trained and how often."""

    def count(group: pa.Table) -> pa.Table:
        total: Counter[bytes] = Counter()
        asked = [_unpacked(x, "u1").tobytes() for x in group.column("words").to_pylist()]
        for joined, n in zip(asked, group.column("n").to_pylist()):
            for word, k in zip(joined.split(b" "), _unpacked(n, "<i8").tolist()):
                total[word] += k
        counts = [_packed(np.array([total[w] for w in joined.split(b" ")], dtype="<i8")) for joined in asked]
        rest = [0] * (len(asked) - 1)
        return pa.table({
            "block": group.column("block"), "place": group.column("place"), "counts": pa.array(counts, pa.binary()),
            "known": pa.array([sum(n > 0 for n in total.values()), *rest], pa.int64()),
            "trained": pa.array([sum(total.values()), *rest], pa.int64())})

    return words.select("block", "place", "words", "n").groupBy("place").applyInArrow(
        count, "block bigint, place int, counts binary, known bigint, trained bigint")


def _merged(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct windows of a part, with their training counts in all blocks."""
    found, counts, size = [], [], 0
    for windows, n in zip(group.column("windows").to_pylist(), group.column("n").to_pylist()):
        found.append(_unpack_windows(windows))
        counts.append(_unpacked(n, "<i8"))
        size += len(found[-1])
        if size > MERGED_WINDOWS:
            windows, n = _added_up(found, counts)
            found, counts, size = [windows], [n], 0
    windows, n = _added_up(found, counts)
    order = np.argsort(windows)
    return windows[order], n[order]


def _chances(windows: DataFrame) -> DataFrame:
    """The log10 chance of each window of each block, from the training counts of all blocks."""

    def tally(group: pa.Table) -> pa.Table:
        """How many entries of the long contexts were seen once and twice, and the entries of
        the longest shared ones."""
        keys, n = _merged(group)
        keys, n = keys[n > 0], n[n > 0]
        rows = []
        for order in range(ORDER, SHARED, -1):
            rows += [(order, k, int((n == k).sum())) for k in (1, 2)]
            keys, n = np.unique(keys & _mask(order - 1), return_counts=True)
        orders, values, counts = map(np.array, zip(*rows))
        return pa.table({"order": pa.array(np.append(orders, np.full(len(keys), SHARED)), pa.int32()),
                         "entry": np.append(values, keys), "n": np.append(counts, n)})

    parts = windows.select("block", "place", "windows", "n").groupBy("place")
    table = parts.applyInArrow(tally, "order int, entry bigint, n bigint").groupBy("order", "entry").agg(
        F.sum("n").alias("n")).orderBy("order", "entry").toArrow()
    orders, entries, n = (c.to_numpy() for c in table.columns)
    discounts = {k: _discount(*n[orders == k]) for k in range(SHARED + 1, ORDER + 1) if (orders == k).any()}
    short = orders == SHARED
    shared = windows.sparkSession.sparkContext.broadcast(add_levels([], SHARED, entries[short], n[short]))

    def score(group: pa.Table) -> pa.Table:
        keys, n = _merged(group)
        levels = add_levels(shared.value, ORDER, keys[n > 0], n[n > 0], discounts)
        chance = log_chances(levels, keys).astype("<f4")
        found = [_packed(chance[np.searchsorted(keys, _unpack_windows(x))]) for x in group.column("windows").to_pylist()]
        return pa.table({"block": group.column("block"), "place": group.column("place"),
                         "windows": group.column("windows"), "chances": pa.array(found, pa.binary())})

    return parts.applyInArrow(score, "block bigint, place int, windows binary, chances binary")


def score_documents(docs: DataFrame) -> DataFrame:
    """Scores of all documents under a model of those that are not ``held_out``.

    Needs ``doc_id``, ``text`` and the boolean ``held_out`` (NULL: false); other columns are
    not looked at.  A-Z is lower-cased.  The tokens of a text are its words and one end.
    Returns, for each document, n_tokens; n_known, tokens that training texts have;
    train_tokens, the length of all training texts; base_score, the log10 chance by token
    counts with one added to each; and score, the log10 chance by the byte model.  A NULL or
    empty text is its end alone, repeated rows are scored alike, and an empty table gives an
    empty one.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"),
                       F.coalesce("held_out", F.lit(False)).alias("held_out"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // GROUP_WINDOWS + 1)
    blocks = saved(_blocks(docs, parts), "text_blocks")
    counts = saved(_word_counts(blocks.where("words IS NOT NULL")), "word_counts")
    known, trained = counts.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("known", "trained"))).first()
    chances = _chances(blocks.where("windows IS NOT NULL"))

    def add_up(rows: pa.Table) -> pa.Table:
        def of(name: str) -> list[dict]:
            return rows.filter(rows.column(name).is_valid()).sort_by("place").to_pylist()

        slices = of("texts")
        texts = [t for r in slices for t in _unpacked(r["texts"], "u1").tobytes().split(b"\n")]
        ids, distinct = _numbered(texts)
        count = np.zeros(len(distinct))
        for (_, at), r in zip(_word_parts(distinct, parts), of("counts"), strict=True):
            count[at] = _unpacked(r["counts"], "<i8")
        base = np.log10((count + 1) / (trained + known + 1))
        spelled = of("chances")
        keys = np.concatenate([_unpack_windows(r["windows"]) for r in spelled])
        order = np.argsort(keys)
        keys, chance = keys[order], np.concatenate([_unpacked(r["chances"], "<f4") for r in spelled])[order].astype(float)
        scores = []
        for part in _slices(texts):
            windows, first = windows_of(texts[part])
            used, place = _distinct(windows)
            scores.append(np.add.reduceat(chance[np.searchsorted(keys, used)][place], first))
        return pa.table({
            "doc_id": pa.array([i for r in slices for i in r["doc_id"]], pa.int64()),
            "held_out": pa.array([h for r in slices for h in r["held_out"]], pa.bool_()),
            "n_tokens": pa.array([len(x) for x in ids], pa.int64()),
            "n_known": pa.array([int((count[x] > 0).sum()) for x in ids], pa.int64()),
            "train_tokens": pa.array([trained] * len(ids), pa.int64()),
            "base_score": pa.array([float(base[x].sum()) for x in ids], pa.float64()),
            "score": pa.array(np.concatenate(scores), pa.float64())})

    texts = blocks.where("texts IS NOT NULL").select("block", "place", "doc_id", "held_out", "texts")
    rows = texts.unionByName(counts.drop("known", "trained"), allowMissingColumns=True).unionByName(
        chances, allowMissingColumns=True)
    # The first blocks of all tasks are numbered without gaps, and so are the second ones and the
    # others, so remainders deal them out evenly.
    return rows.withColumn("task", F.pmod("block", F.lit(parts)).cast("int")).repartitionById(parts, "task").groupBy(
        "task", "block").applyInArrow(
        add_up, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
                "base_score double, score double")
