"""Product recommendations: checked against a brute-force scoring of every pair."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from storeflow.operators import recommend
from storeflow.sources.tables import load_store_tables

from conftest import data_root


def _brute_force(model, reviews_pd, items: set[int], k: int) -> dict[int, list[tuple[int, float]]]:
    """Score every reviewer against every item and keep the best ``k`` unreviewed ones."""
    users = {r.id: np.asarray(r.features) for r in model.userFactors.collect()}
    mean = np.mean(np.stack(list(users.values())), axis=0)
    products = {r.id: np.asarray(r.features) for r in model.itemFactors.collect() if r.id in items}
    ids = np.array(sorted(products))
    mat = np.stack([products[i] for i in ids])
    pairs = reviews_pd.dropna(subset=["customer_id", "product_id"])
    seen = pairs.groupby("customer_id")["product_id"].agg(set).to_dict()
    out = {}
    for user, done in seen.items():
        scores = mat @ users.get(user, mean)
        ranked = sorted(((-s, int(p)) for p, s in zip(ids, scores) if p not in done))
        out[int(user)] = [(p, -s) for s, p in ranked[:k]]
    return out


def _check(got_rows, want: dict, k: int) -> None:
    got: dict[int, list[tuple[int, int, float]]] = {}
    for r in got_rows:
        got.setdefault(r.customer_id, []).append((r.rank, r.product_id, r.score))
    assert set(got) == set(want)
    for user, recs in got.items():
        recs.sort()
        assert [rank for rank, _, _ in recs] == list(range(1, len(recs) + 1))
        expected = want[user]
        assert len(recs) == min(k, len(expected))
        # Equal scores may swap products; the score sequence must be the same.
        assert np.allclose([s for _, _, s in recs], [s for _, s in expected], rtol=1e-6, atol=1e-9)
        allowed = {p for p, s in expected} | {p for p, s in want[user][len(recs):]
                                              if np.isclose(s, expected[-1][1])}
        assert {p for _, p, _ in recs} <= allowed


@pytest.mark.parametrize("block_rows", [250_000, 7])
def test_small_ratings_match_brute_force(spark, block_rows):
    # Made-up reviews for the test: a repeated review, a null and an out-of-range
    # rating, a reviewer with only invalid ratings, and a review of an inactive product.
    reviews = spark.createDataFrame(
        [(1, 10, 5), (1, 11, 4), (1, 11, 2), (1, 12, None), (2, 10, 1), (2, 13, 5),
         (3, 14, 4), (3, 15, 3), (3, 16, 5), (4, 17, 9), (5, 10, 3), (5, 18, 4),
         (6, 19, 2), (6, 11, 5), (7, 12, 4), (7, 13, 3), (None, 10, 5), (8, None, 4)],
        "customer_id long, product_id long, rating int")
    products = spark.createDataFrame(
        [(p, f"product {p}", "ropa", 10.0, 20.0, 0 if p == 19 else 1) for p in range(10, 21)],
        "product_id long, product_name string, category string, unit_cost double, "
        "unit_price double, active int")
    ratings = recommend.valid_ratings(reviews)
    model = recommend.fit_ratings_model(ratings, rank=3, max_iter=5)
    items = recommend.catalogue(products)
    got = recommend.recommend_unreviewed(model, reviews, items, k=5, block_rows=block_rows).collect()
    active = {r.product_id for r in items.collect()}
    assert 19 not in active
    _check(got, _brute_force(model, reviews.toPandas(), active, 5), 5)


def test_sample_recommendations_match_brute_force(spark):
    tables = load_store_tables(spark, f"{data_root()}/sf0.001")
    ratings = recommend.valid_ratings(tables.reviews)
    model = recommend.fit_ratings_model(ratings)
    items = recommend.catalogue(tables.products)
    got = recommend.recommend_unreviewed(model, tables.reviews, items).collect()
    active = {r.product_id for r in items.collect()}
    _check(got, _brute_force(model, tables.reviews.select("customer_id", "product_id").toPandas(),
                             active, 5), 5)


def test_every_reviewer_gets_five_unreviewed_active_products(spark):
    recs = recommend.product_recommendations(load_store_tables(spark, f"{data_root()}/sf0.001"))
    tables = load_store_tables(spark, f"{data_root()}/sf0.001")
    reviewers = tables.reviews.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()) \
        .select("customer_id").distinct().count()
    per_user = recs.groupBy("customer_id").count()
    assert per_user.count() == reviewers
    assert per_user.where("count != 5").count() == 0
    seen = tables.reviews.select("customer_id", "product_id")
    assert recs.join(seen, ["customer_id", "product_id"]).count() == 0
    assert recs.where(F.col("product_name").isNull()).count() == 0


def test_ids_beyond_32_bits_get_the_same_recommendations(spark):
    # Made-up reviews for the test, once with small ids and once with the same ids far above 2**31.
    reviews = spark.createDataFrame(
        [(u, p, 1 + (u * p) % 5) for u in range(1, 9) for p in range(10, 22) if (u + p) % 3],
        "customer_id long, product_id long, rating int")
    far = 5_000_000_000
    shifted = reviews.select(F.col("customer_id") + far, F.col("product_id") + far, "rating").toDF(*reviews.columns)
    items = shifted.select("product_id").distinct()
    model = recommend.fit_ratings_model(recommend.valid_ratings(shifted), rank=3, max_iter=5)
    assert {r.id for r in model.userFactors.collect()} == {far + u for u in range(1, 9)}
    got = recommend.recommend_unreviewed(model, shifted, items).collect()
    _check(got, _brute_force(model, shifted.toPandas(), {r.product_id for r in items.collect()}, 5), 5)


def test_best_items_are_those_of_all_scores():
    rng = np.random.default_rng(3)
    users, items = rng.normal(size=(700, 4)), rng.normal(size=(9_000, 4)) * rng.uniform(0, 2, size=(9_000, 1))
    need = rng.integers(1, 9, size=700)
    need[5] = 10_000  # more than there are
    user, item, score = recommend.best_items(users, need, items)
    scores = users @ items.T
    assert np.allclose(score, scores[user, item])
    for u in range(700):
        assert np.allclose(score[user == u], -np.sort(-scores[u])[:need[u]])
