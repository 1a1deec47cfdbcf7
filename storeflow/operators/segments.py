"""Behaviour segments of buying customers from recency, frequency and spend (k-means).

Features are ln(1 + recency_days), ln(1 + frequency) and ln(1 + max(monetary, 0)),
each standardised over the customers to mean 0 and population standard deviation 1
(0 when constant).  Spark ML's KMeans (k-means|| seeding, distributed Lloyd steps)
finds the centres; a few more Lloyd passes then run until no customer changes
segment, so every customer ends nearest to the mean of its own segment.  Each pass
is one distributed aggregation: the k centres travel as literals (k x 3 numbers),
never as a join.  A segment left empty is re-seeded with the customer farthest from
its centre.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.model import DEFAULT_RULES, Rules
from storeflow.operators.customers import rfm_base
from storeflow.sources.tables import StoreTables

FEATURES = ("f_recency", "f_frequency", "f_monetary")


def standardized_features(base: DataFrame) -> DataFrame:
    """``base`` plus the three log-scaled, standardised feature columns."""
    raw = base.select(
        "*",
        F.log1p(F.col("recency_days").cast("double")).alias("_r"),
        F.log1p(F.col("frequency").cast("double")).alias("_f"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))).alias("_m"))
    stats = raw.agg(*[e for c in ("_r", "_f", "_m") for e in (
        F.avg(c).alias(f"{c}_mean"), F.stddev_pop(c).alias(f"{c}_sd"))])
    stat = stats.select(F.struct(*stats.columns).alias("s")).scalar()
    out = raw
    for src, name in zip(("_r", "_f", "_m"), FEATURES):
        sd = stat.getField(f"{src}_sd")
        z = F.when(sd > 0, (F.col(src) - stat.getField(f"{src}_mean")) / sd).otherwise(F.lit(0.0))
        out = out.withColumn(name, z)
    return out.drop("_r", "_f", "_m")


def _sq_distance(center: list[float]) -> Column:
    return reduce(lambda a, b: a + b,
                  [(F.col(f) - F.lit(float(c))) ** 2 for f, c in zip(FEATURES, center)])


def assign_nearest(df: DataFrame, centers: list[list[float]], out: str = "segment") -> DataFrame:
    """Index of the nearest centre (first on ties) as column ``out``, and its squared distance."""
    dists = [_sq_distance(c) for c in centers]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    df = df.withColumn("_best", best)
    idx = F.lit(len(centers) - 1)
    for i in reversed(range(len(centers) - 1)):
        idx = F.when(dists[i] <= F.col("_best"), F.lit(i)).otherwise(idx)
    return df.withColumn(out, idx.cast("int")).withColumnRenamed("_best", "_dist")


def _means_and_farthest(assigned: DataFrame, k: int):
    """Per-segment feature means (None for an empty segment) and the farthest point."""
    point = F.struct(*FEATURES)
    rows = assigned.groupBy("segment").agg(
        *[F.avg(f).alias(f) for f in FEATURES],
        F.max("_dist").alias("far_dist"), F.max_by(point, "_dist").alias("far")).collect()
    means: list[list[float] | None] = [None] * k
    far, far_dist = None, -1.0
    for r in rows:
        means[r["segment"]] = [r[f] for f in FEATURES]
        if r["far_dist"] > far_dist:
            far, far_dist = [r["far"][f] for f in FEATURES], r["far_dist"]
    return means, far


def refine_to_fixed_point(features: DataFrame, centers: list[list[float]],
                          max_passes: int = 200, tol: float = 1e-12) -> DataFrame:
    """Lloyd passes from ``centers`` until each segment's mean is its centre.

    Returns ``features`` with ``segment``.  Only the k centres carry from pass to
    pass, so the plan never grows; each pass is one aggregation over the features
    that brings k rows to the driver.  At the fixed point every customer is nearest
    to the mean of its own segment.
    """
    k = len(centers)
    for _ in range(max_passes):
        means, far = _means_and_farthest(assign_nearest(features, centers), k)
        if any(m is None for m in means):
            # Re-seed one empty segment with the point farthest from its centre.
            means[means.index(None)] = far
            means = [m if m is not None else c for m, c in zip(means, centers)]
        elif all(abs(a - b) <= tol * max(1.0, abs(b))
                 for m, c in zip(means, centers) for a, b in zip(m, c)):
            centers = means
            break
        centers = means
    return assign_nearest(features, centers).drop("_dist")


def customer_segments_kmeans(t: StoreTables, k: int = 4, seed: int = 7,
                             rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``customer_id, segment, recency_days, frequency, monetary`` for every dated buyer."""
    base = rfm_base(t, rules)
    features = standardized_features(base).checkpoint()
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(features)
    distinct_points = features.select(*FEATURES).distinct().limit(k).count()
    if distinct_points == 0:
        return features.select("customer_id", F.lit(None).cast("int").alias("segment"),
                               "recency_days", "frequency", "monetary")
    model = KMeans(k=min(k, distinct_points), seed=seed, maxIter=50, tol=1e-9,
                   featuresCol="features").fit(vectors)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    segmented = refine_to_fixed_point(features, centers)
    return segmented.select("customer_id", "segment", "recency_days", "frequency", "monetary")
