"""Product recommendations: five products each reviewer has not reviewed yet, from the ratings.

Model.  Spark ML's ALS factorises the matrix of valid ratings (repeated reviews of
one product by one customer count once, at their mean rating).  A reviewer whose
ratings are all invalid has no factors of their own and is treated as the average
reviewer (the mean of all user factors).

Exact top five without storing all pairs.  Each reviewer needs the best five products among
those they have not reviewed, so the best ``5 + reviewed`` products of the whole
catalogue always contain them.  Reviewers and products are packed into blocks, and Spark
pairs every block of reviewers with every block of products.  Each pair of blocks gives just
those ``5 + reviewed`` candidates per reviewer; the already reviewed ones are then removed by
an anti-join and a per-user rank keeps five.  Products are met by falling length of their
factors, so a reviewer is done when no later product can reach what they already have.  The
work still grows with reviewers x products, but a task holds one pair of blocks only.

Only catalogue products that are not marked inactive and have factors (someone
rated them) are recommended.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storeflow.model import DEFAULT_RULES, Rules
from storeflow.operators.sales import join_dimension
from storeflow.operators.staging import stage_products
from storeflow.sources.tables import StoreTables

INT_MAX = 2**31 - 1
USER_BLOCK_ROWS = 8_192
ITEM_BLOCK_ROWS = 1_000_000
# Users and products scored at once inside a block.
TILE = (256, 4_096)
# More than the relative error of a score in single precision.
ROUNDING = 1e-5


@dataclass(frozen=True)
class RatingsModel:
    """Factors of all rated products and of their reviewers: frames of ``id, features``."""

    rank: int
    userFactors: DataFrame
    itemFactors: DataFrame


def valid_ratings(reviews: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``customer_id, product_id, rating``: mean valid rating per reviewed pair."""
    r = F.col("rating")
    ok = r.isNotNull() & r.between(rules.rating_min, rules.rating_max) \
        & F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
    return reviews.where(ok).groupBy("customer_id", "product_id").agg(
        F.avg(r.cast("double")).alias("rating"))


def reviewed_pairs(reviews: DataFrame) -> DataFrame:
    """``customer_id, product_id`` for every product a customer reviewed, valid rating or not."""
    return reviews.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()) \
        .select("customer_id", "product_id").distinct()


def catalogue(products: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per product id that is not marked inactive, with its name and clean category."""
    staged = stage_products(products, rules).where(F.col("product_id").isNotNull())
    per_id = staged.groupBy("product_id").agg(
        F.min("product_name").alias("product_name"),
        F.min("category_clean").alias("category_clean"),
        F.max(F.coalesce(F.col("active"), F.lit(1))).alias("_active"))
    return per_id.where(F.col("_active") != 0).drop("_active")


def _fits_int(df: DataFrame, col: str) -> bool:
    lo, hi = df.agg(F.min(col), F.max(col)).first()
    return lo is None or (lo >= -INT_MAX - 1 and hi <= INT_MAX)


def _numbered(ratings: DataFrame, col: str) -> DataFrame:
    """``col, number``: the distinct values of ``col``, numbered from 0 without gaps."""
    placed = ratings.select(col).distinct().checkpoint().withColumn("_at", F.monotonically_increasing_id())
    # The upper bits tell the partition, the lower 33 the place in it.
    placed = placed.select(col, F.shiftright("_at", 33).alias("_part"), F.col("_at").bitwiseAND((1 << 33) - 1).alias("_at"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("_part").count().select(  # one row for each partition
        "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    return placed.join(F.broadcast(parts), "_part").select(col, (F.col("_before") + F.col("_at")).alias("number"))


def fit_ratings_model(ratings: DataFrame, rank: int = 10, max_iter: int = 10,
                      reg: float = 0.1, seed: int = 11) -> RatingsModel:
    """ALS on ``customer_id, product_id, rating``.

    ALS takes 32-bit ids only, so larger ones are numbered for it.
    """
    numbers = {col: _numbered(ratings, col) for col in ("customer_id", "product_id") if not _fits_int(ratings, col)}
    for col, numbered in numbers.items():
        ratings = ratings.join(numbered, col).drop(col).withColumnRenamed("number", col)
    als = ALS(userCol="customer_id", itemCol="product_id", ratingCol="rating",
              rank=rank, maxIter=max_iter, regParam=reg, seed=seed,
              coldStartStrategy="drop", nonnegative=False)
    model = als.fit(ratings)

    def by_id(factors: DataFrame, col: str) -> DataFrame:
        if col not in numbers:
            return factors
        return factors.join(numbers[col], F.col("id") == F.col("number")).select(F.col(col).alias("id"), "features")

    return RatingsModel(rank, by_id(model.userFactors, "customer_id"), by_id(model.itemFactors, "product_id"))


def best_items(users: np.ndarray, need: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """User, item and score of the ``need`` highest products of each user's row with an item's row."""
    length = np.linalg.norm(items, axis=1)
    order = np.argsort(-length, kind="stable")
    items, length = items[order], length[order]
    reach = np.linalg.norm(users, axis=1) * (1 + ROUNDING)
    rows, columns = users.astype(np.float32), np.ascontiguousarray(items.T, dtype=np.float32)
    floor = np.full(len(users), -np.inf)  # the lowest score that still counts, by user
    user, item, score = np.zeros(0, dtype=int), np.zeros(0, dtype=int), np.zeros(0)
    start = 0
    while start < len(items):
        stop = min(max(2 * start, 64), len(items))
        new_users, new_items = [user], [item]
        for first in range(start, stop, TILE[1]):
            last = min(first + TILE[1], stop)
            left = np.flatnonzero(reach * length[first] >= floor)
            for some in np.split(left, range(TILE[0], len(left), TILE[0])):
                lowest = (floor[some] - ROUNDING * reach[some] * length[first]).astype(np.float32)
                scores = rows[some] @ columns[:, first:last]
                hits = np.flatnonzero(scores.max(axis=1) >= lowest)  # few users, once floors are high
                at, place = np.nonzero(scores[hits] >= lowest[hits, None])
                new_users.append(some[hits[at]])
                new_items.append(first + place)
        old = len(user)
        user, item = np.concatenate(new_users), np.concatenate(new_items)
        score = np.append(score, np.einsum("ij,ij->i", users[user[old:]], items[item[old:]]))
        by_score = np.lexsort((-score, user))
        user, item, score = user[by_score], item[by_score], score[by_score]
        n = np.bincount(user, minlength=len(users))
        begin = np.cumsum(n) - n
        full = n >= need
        floor[full] = score[(begin + need - 1)[full]]
        keep = np.arange(len(user)) - begin[user] < need[user]
        user, item, score = user[keep], item[keep], score[keep]
        start = stop
    return user, order[item], score


def _packed(rows: DataFrame, block_rows: int, prefix: str) -> DataFrame:
    """``id, need, features`` in one row for each block of about ``block_rows``, each in a partition of its own."""
    names = [f"{prefix}_{name}" for name in ("id", "need", "features")]

    def pack(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        block = block.sort_by("id")  # of equal products the one with the smaller id comes first
        features = np.array(block.column("features").combine_chunks().flatten(), dtype=np.float32)
        values = [block.column("id").to_numpy(), block.column("need").to_numpy(), features]
        return pa.table({"block": pa.array([key[0].as_py()], pa.int32())} | {
            name: pa.array([value.tobytes()], pa.binary()) for name, value in zip(names, values)})

    blocks = rows.count() // block_rows + 1
    packed = rows.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks))).applyInArrow(
        pack, "block int, " + ", ".join(f"{name} binary" for name in names))
    return packed.repartitionById(blocks, "block").drop("block").checkpoint()


def _score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The candidates of each pair of blocks."""
    for batch in batches:
        for user_id, need, users, item_id, _, items in zip(*batch.columns):
            user_id, need, item_id = (np.frombuffer(x.as_buffer(), dtype=np.int64) for x in (user_id, need, item_id))
            users, items = (np.frombuffer(x.as_buffer(), dtype=np.float32).reshape(len(ids), -1).astype(float)
                            for x, ids in ((users, user_id), (items, item_id)))
            user, item, score = best_items(users, need, items)
            yield pa.record_batch([pa.array(user_id[user]), pa.array(item_id[item]), pa.array(score)],
                                  names=["customer_id", "product_id", "score"])


def recommend_unreviewed(model: RatingsModel, reviews: DataFrame, items: DataFrame,
                         k: int = 5, block_rows: int = ITEM_BLOCK_ROWS) -> DataFrame:
    """``customer_id, rank, product_id, score``: the best ``k`` unreviewed ``items`` per reviewer."""
    reviewed = reviewed_pairs(reviews)
    mean = dict(model.userFactors.select(F.posexplode("features").alias("i", "v")).groupBy("i").agg(F.avg("v")).collect())
    average = F.array(*[F.lit(mean.get(i, 0.0)).cast("float") for i in range(model.rank)])
    users = reviewed.groupBy(F.col("customer_id").alias("id")).agg((F.count("*") + k).alias("need")).join(
        model.userFactors, "id", "left").select("id", "need", F.coalesce("features", average).alias("features"))
    factors = model.itemFactors.join(items.select(F.col("product_id").alias("id")), "id").select(
        F.col("id").cast("bigint"), F.lit(0).cast("bigint").alias("need"), "features")

    pairs = _packed(users, USER_BLOCK_ROWS, "user").crossJoin(
        _packed(factors, block_rows, "item").hint("shuffle_replicate_nl"))
    candidates = pairs.mapInArrow(_score_blocks, "customer_id long, product_id long, score double")
    fresh = candidates.join(reviewed, ["customer_id", "product_id"], "left_anti")
    by_user = Window.partitionBy("customer_id").orderBy(F.col("score").desc(), "product_id")
    ranked = fresh.withColumn("rank", F.row_number().over(by_user)).where(F.col("rank") <= k)
    return ranked.select("customer_id", F.col("rank").cast("int").alias("rank"), "product_id", "score")


def product_recommendations(t: StoreTables, k: int = 5, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``customer_id, rank, product_id, product_name, category_clean, score`` per reviewer."""
    ratings = valid_ratings(t.reviews, rules).checkpoint()
    model = fit_ratings_model(ratings)
    items = catalogue(t.products, rules)
    recs = recommend_unreviewed(model, t.reviews, items, k)
    named = join_dimension(recs, items, "product_id")
    return named.select("customer_id", "rank", "product_id", "product_name", "category_clean", "score")
