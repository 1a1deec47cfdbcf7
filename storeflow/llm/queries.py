"""The corpus operators applied to the whole tables of a data folder.

Each function takes (spark, data_dir).  Where an operator yields texts, token ids or files,
the function returns digests of them, so that results can be compared between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.llm import (
    best_fit, byte_model, minhash, mixing, packing, quality, secrets, simhash, site_quality, token_files)
from storeflow.llm.common import read_corpus, saved
from storeflow.llm.tokens import read_tokenizer
from storeflow.session import fresh_output_dir

# Closes every document in token files and tight sequences, and in sequences packed in order.
FILE_END, PACK_END = 2, 0


def _tokenizer() -> str:
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def encoded_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files written for all documents, read back: place, size and checksum of each."""
    path = fresh_output_dir(spark, "token_files")
    token_files.write_tokens(read_corpus(spark, data_dir), path, _tokenizer(), FILE_END)
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return quality.quality_report(read_corpus(spark, data_dir))


def site_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that a document is good and not toxic, from its text, source and language."""
    labels = read_corpus(spark, data_dir, "labels").select(
        "doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    return site_quality.score_quality(read_corpus(spark, data_dir), labels, "source", "lang")


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document under a byte model of six sevenths of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return byte_model.score_documents(read_corpus(spark, data_dir).withColumn("held_out", held_out))


def token_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw of half of all tokens in which small sources, languages and topics weigh more."""
    docs = read_corpus(spark, data_dir).withColumn("topic", mixing.topic_of(F.col("text")))
    targets = mixing.even_targets(docs, ("source", "lang", "topic"))
    return mixing.mix(docs, targets, share=0.5).select(
        "doc_id", "source", "lang", "topic", "tokens", "probability", "drawn")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 1024 tokens, with a checksum of each piece."""
    return packing.pack(read_corpus(spark, data_dir), _tokenizer(), PACK_END).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def tight_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in as few sequences of 1024 tokens as possible, with checksums."""
    return best_fit.pack_tightly(read_corpus(spark, data_dir), _tokenizer(), FILE_END).select(
        "doc_id", "piece", "start", (F.octet_length("ids") / 4).cast("bigint").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near duplicates it is in."""
    return simhash.near_duplicates(read_corpus(spark, data_dir))


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """MinHash fingerprints of every document and of an edit of it, how alike they are, and
    the group of near duplicates that the document is in."""
    docs = read_corpus(spark, data_dir)
    groups = saved(minhash.near_duplicates(docs), "minhash_groups")
    return minhash.fingerprint_documents(docs, groups=groups).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        "near_edited", "near_next", "component_id")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of secrets in every document, with counts and a checksum of the fixed formats."""
    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    fixed = F.filter("spans", lambda s: s["kind"] != secrets.RANDOM)
    return secrets.find_secrets(read_corpus(spark, data_dir)).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(written(fixed), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
