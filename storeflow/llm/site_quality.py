"""Document quality from the text and from the site it comes from.

A linear classifier, fitted on labelled documents, gives each text its evidence.  Sites give
the prior: the share of good documents of a host is drawn towards the share of all
documents, and that of a path towards its host's, the more so the fewer documents there are.
How strongly is estimated from how much hosts, or the paths of a host, differ.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.llm.common import sample_of, saved, words_of

TRAIN_DOCS = 10_000
FEATURES = 1 << 16


def _terms(text: Column) -> Column:
    """A text's distinct words in lower case, and the distinct shapes of its words."""
    shape = F.regexp_replace(F.coalesce(text, F.lit("")), r"\p{Ll}+", "a")
    shape = F.regexp_replace(F.regexp_replace(shape, r"\p{Lu}+", "A"), r"\d+", "0")
    return F.concat(F.array_distinct(words_of(F.lower(text))), F.transform(
        F.array_distinct(words_of(shape)), lambda s: F.concat(F.lit("\n"), s)))


def _features(docs: DataFrame) -> DataFrame:
    hashing = HashingTF(inputCol="_terms", outputCol="_features", numFeatures=FEATURES, binary=True)
    return hashing.transform(docs.withColumn("_terms", _terms(F.col("text")))).drop("_terms")


def _logit(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(p / (1 - p))


def _pull(groups: DataFrame, share: Column, prior: Column) -> float:
    """How many documents the prior of a level counts for, from how much its groups differ.

    ``groups`` has n documents with ``good`` expected good ones in each row.  The spread of
    their shares beyond chance gives the precision of a beta distribution around the prior.
    """
    mean, spread, noise = groups.agg(
        F.sum(F.col("n") * prior) / F.sum("n"),
        F.sum(F.col("n") * (share - prior) ** 2) / F.sum("n"),
        F.sum(prior * (1 - prior)) / F.sum("n")).first()
    if mean is None:
        return 1.0
    return min(max(mean * (1 - mean) / max(spread - noise, 1e-9) - 1, 1.0), 1e6)


def score_quality(docs: DataFrame, labels: DataFrame, host: str, path: str,
                  train_docs: int = TRAIN_DOCS) -> DataFrame:
    """(doc_id, evidence, host_prior, path_prior, score, kept) of every document.

    ``labels`` has doc_id and the boolean ``good``; the classifier is fitted on about
    ``train_docs`` of them.  ``host`` and ``path`` name columns of ``docs``; NULL is a site of
    its own.  ``score`` is the chance that a document is good, and ``kept`` holds from one half.
    A NULL text is an empty one and repeated rows are scored alike.  Labels of one kind only,
    or none that match a document, leave the evidence at zero.  An empty table gives an empty one.
    """
    chosen = sample_of(labels.where("doc_id IS NOT NULL AND good IS NOT NULL"), train_docs)
    # The sample's size is bounded by ``train_docs``, so it is sent to the documents.
    training = saved(_features(docs.select("doc_id", "text").join(F.broadcast(chosen.groupBy("doc_id").agg(
        F.min("good").cast("double").alias("label"))), "doc_id")).select("label", "_features"), "training")
    counted, good = training.agg(F.count("*"), F.sum("label")).first()
    texts = docs.select("doc_id", F.col(host).alias("host"), F.col(path).alias("path"), "text")
    if counted and 0 < good < counted:
        model = LogisticRegression(featuresCol="_features", labelCol="label", regParam=0.001, maxIter=40,
                                   rawPredictionCol="_raw", probabilityCol="_chance", predictionCol="_class").fit(training)
        prior = F.lit(good / counted)
        scored = model.transform(_features(texts)).withColumn("chance", vector_to_array("_chance")[1])
    else:
        prior = F.lit(0.5)
        scored = texts.withColumn("chance", prior)
    scored = saved(scored.select("doc_id", "host", "path", "chance", (
        _logit(F.col("chance")) - _logit(prior)).alias("evidence")), "evidence")

    sites = saved(scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("chance").alias("good")), "sites")
    share = F.col("good") / F.col("n")
    everywhere = F.lit(sites.agg(F.sum("good") / F.sum("n")).first()[0] or 0.5)
    hosts = sites.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    pull = _pull(hosts, share, everywhere)
    hosts = hosts.select(F.col("host").alias("of_host"), (
        (F.col("good") + pull * everywhere) / (F.col("n") + pull)).alias("host_prior"))
    placed = sites.join(hosts, F.col("host").eqNullSafe(F.col("of_host")))
    pull = _pull(placed, share, F.col("host_prior"))
    priors = placed.select("of_host", F.col("path").alias("of_path"), "host_prior", (
        (F.col("good") + pull * F.col("host_prior")) / (F.col("n") + pull)).alias("path_prior"))
    score = 1 / (1 + F.exp(-(F.col("evidence") + _logit(F.col("path_prior")))))
    return scored.join(priors, F.col("host").eqNullSafe(F.col("of_host")) & F.col("path").eqNullSafe(
        F.col("of_path"))).select("doc_id", "evidence", "host_prior", "path_prior", score.alias("score"),
                                  (score >= 0.5).alias("kept"))
