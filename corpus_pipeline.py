"""From raw documents to packed training sequences, in five stages.

``run`` applies the stages to the documents of a folder.  Each stage's result is written as
Parquet to the shared folder and read back before the next begins, so a lost executor never
repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.llm import mixing, packing, quality, secrets, simhash
from storeflow.llm.common import read_corpus, saved, share_package
from storeflow.llm.tokens import read_tokenizer

# Closes every packed document.
END_ID = 0


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality.apply_quality_rules(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    share_package(spark)
    return simhash.without_near_duplicates(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked and ``n_chars`` brought up to date."""
    return secrets.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A draw of documents in which small sources, languages and topics weigh more."""
    with_topic = docs.withColumn("topic", mixing.topic_of(F.col("text")))
    targets = mixing.even_targets(with_topic, ("source", "lang", "topic"), power=0.9)
    return mixing.mix(with_topic, targets, share=0.95).where("drawn").select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of the documents, by the tokenizer in ``TOKENIZER_DIR``."""
    share_package(spark)
    tokenizer = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packing.pack(docs, tokenizer, END_ID)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("secret scan", secret_scan),
    ("source mix", source_mix),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of a folder's documents."""
    docs = read_corpus(spark, data_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
