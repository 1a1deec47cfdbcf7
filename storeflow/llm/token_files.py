"""Token files: documents as frequency-ranked ids in a byte-aligned code.

Ids are replaced by their rank in the corpus, the most frequent being 0, so most take one
byte.  A document has two byte strings: control bytes with two bits for the length of each
number, four numbers to a byte, and the numbers' own bytes.  Decoding looks each control
byte up in a table of which output bytes are filled.

A folder holds ``documents``, Parquet files in ascending order of doc_id, and ``ranking``,
the id of every rank.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.llm.common import saved
from storeflow.llm.tokens import encoder

# For each control byte, which of its four numbers' 16 bytes are stored.
_STORED = (np.arange(4) <= (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3)[:, :, None]).reshape(256, 16)


def encode_numbers(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    padded = np.zeros(-len(numbers) % 4 + len(numbers), dtype="<u4")
    padded[:len(numbers)] = numbers
    sizes = (padded > 0xFF).astype(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    control = (sizes.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    stored = _STORED[control].reshape(-1)[:4 * len(numbers)]
    return control.tobytes(), padded.view(np.uint8)[:4 * len(numbers)][stored].tobytes()


def decode_numbers(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that ``encode_numbers`` wrote."""
    out = np.zeros(4 * n, dtype=np.uint8)
    out[_STORED[np.frombuffer(control, dtype=np.uint8)].reshape(-1)[:4 * n]] = np.frombuffer(data, dtype=np.uint8)
    return out.view("<u4")


def _tokenized(docs: DataFrame, tokenizer: str, end_id: int, kind: str) -> DataFrame:
    """(doc_id, ids, counts): documents with their ids as numbers of type ``kind``, and for
    each task a last row with only counts, how often each id occurs in its documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, names = encoder(tokenizer), ["doc_id", "ids", "counts"]
        total = np.zeros(max(len(known.vocabulary), end_id + 1), dtype=np.int64)
        for batch in batches:
            out = []
            for found in known.encode([t or "" for t in batch.column(1).to_pylist()]):
                ids = np.append(np.frombuffer(found, dtype="<u4"), end_id).astype(kind)
                out.append(ids.tobytes())
                np.add.at(total, ids, 1)
            yield pa.record_batch([batch.column(0), pa.array(out, pa.binary()), pa.nulls(len(out), pa.binary())], names)
        yield pa.record_batch([pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.array([total.tobytes()])], names)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, ids binary, counts binary")


def _ranking(counts: DataFrame) -> DataFrame:
    """(id, n): how often each id occurs; at most one row for each entry of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for counts in batch.column(0):
                n = np.frombuffer(counts.as_buffer(), dtype=np.int64)
                seen = np.flatnonzero(n)
                yield pa.record_batch([pa.array(seen), pa.array(n[seen])], names=["id", "n"])

    return counts.mapInArrow(run, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every text, close it with ``end_id``, and write token files to ``path``.

    ``tokenizer`` is the text of a tokenizer file.  A NULL or empty text is the end id alone;
    repeated rows are written as often as they occur, a NULL doc_id comes first, other
    columns are not looked at, and an empty table gives files without documents.
    """
    spark = docs.sparkSession
    largest = max(end_id, *json.loads(tokenizer)["model"]["vocab"].values())
    kind = "<u2" if largest < 1 << 16 else "<u4"
    tokenized = saved(_tokenized(docs, tokenizer, end_id, kind), "tokenized")
    counts = tokenized.where("counts IS NOT NULL").select("counts")
    by_rank = [int(r.id) for r in _ranking(counts).orderBy(F.desc("n"), "id").collect()]
    rank = np.zeros(max(by_rank, default=0) + 1, dtype="<u4")
    rank[by_rank] = np.arange(len(by_rank))
    spark.createDataFrame(list(enumerate(by_rank)), "rank bigint, id bigint").coalesce(1).write.parquet(
        f"{path}/ranking")

    # Shards are ranges of doc_id of like size, found from the ids alone.
    texts = tokenized.where("counts IS NULL").select("doc_id", "ids")
    n_shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = np.unique(np.array(texts.approxQuantile(
        "doc_id", [i / n_shards for i in range(1, n_shards)], 0.1 / n_shards) if n_shards > 1 else [], dtype=np.int64))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(x.as_buffer(), dtype=kind) for x in batch.column(1)]
            shard = np.searchsorted(cuts, batch.column(0).fill_null(-1 << 63).to_numpy()).astype(np.int32)
            coded = [encode_numbers(rank[x]) for x in ids]
            yield pa.record_batch([
                pa.array(shard), batch.column(0), pa.array([len(x) for x in ids], pa.int64()),
                pa.array([c for c, _ in coded], pa.binary()), pa.array([d for _, d in coded], pa.binary()),
            ], names=["shard", "doc_id", "n_tokens", "control", "data"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            sizes = batch.column(2).to_numpy()
            starts = before + np.cumsum(sizes) - sizes
            before += int(sizes.sum())
            yield pa.record_batch([*batch.columns, pa.array(starts)], names=[*batch.schema.names, "shard_start"])

    fields = "shard int, doc_id bigint, n_tokens bigint, control binary, data binary"
    ordered = texts.mapInArrow(encode, fields).repartitionById(len(cuts) + 1, "shard").sortWithinPartitions("doc_id")
    ordered.mapInArrow(place, f"{fields}, shard_start bigint").write.option(
        "compression", "zstd").parquet(f"{path}/documents")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) from token files.

    ``start`` counts the ids of all documents before this one; ``ids`` holds little-endian
    unsigned 32-bit integers.
    """
    by_rank = np.array([r.id for r in spark.read.parquet(f"{path}/ranking").orderBy("rank").collect()], dtype="<u4")
    files = spark.read.parquet(f"{path}/documents").select(
        "shard", "shard_start", "doc_id", "n_tokens", "control", "data")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, _, _, sizes, control, data = batch.columns
            ids = [by_rank[decode_numbers(c.as_py(), d.as_py(), n)].tobytes()
                   for n, c, d in zip(sizes.to_pylist(), control, data)]
            yield pa.record_batch([*batch.columns[:4], pa.array(ids, pa.binary())],
                                  names=["shard", "shard_start", "doc_id", "n_tokens", "ids"])

    documents = files.mapInArrow(decode, "shard int, shard_start bigint, doc_id bigint, n_tokens bigint, ids binary")
    # One number for each file: the ids in all files before it.
    sizes = sorted(files.groupBy("shard").agg(F.sum("n_tokens")).collect())
    before = np.concatenate([[0], np.cumsum([n for _, n in sizes])]).tolist()
    bases = spark.createDataFrame([(s, b) for (s, _), b in zip(sizes, before)], "shard int, base bigint")
    return documents.join(F.broadcast(bases), "shard").select(
        "doc_id", (F.col("base") + F.col("shard_start")).alias("start"), "n_tokens", "ids")
