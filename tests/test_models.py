"""Models: k-means behaviour segments and repeat-purchase propensity, checked by their laws."""

from __future__ import annotations

import dataclasses
import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from storeflow import jobs
from storeflow.functions.dates import parse_date
from storeflow.operators import propensity
from storeflow.sources.tables import load_store_tables

from conftest import data_root


def _auc(labels: np.ndarray, scores: np.ndarray) -> float:
    """Area under the ROC curve, ties counted half (Mann-Whitney)."""
    ranks = pd.Series(scores).rank(method="average").to_numpy()
    pos = labels == 1
    n_pos, n_neg = int(pos.sum()), int((~pos).sum())
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    return os.path.join(data_root(), request.param)


def test_segments_carry_the_rfm_measures(spark, data_dir):
    seg = jobs.customer_segments_kmeans(spark, data_dir).drop("segment")
    rfm = jobs.rfm_scores(spark, data_dir).select(*seg.columns)
    assert seg.exceptAll(rfm).count() == 0 and rfm.exceptAll(seg).count() == 0


def test_propensity_ranks_repeat_buyers(spark, sf001):
    got = jobs.repeat_purchase_propensity(spark, sf001)
    assert got.columns == ["customer_id", "label", "score"]
    p = got.toPandas()
    assert p.customer_id.is_unique
    assert p.score.between(0.0, 1.0).all()
    assert _auc(p.label.to_numpy(), p.score.to_numpy()) >= 0.65


def test_propensity_labels_and_rows_match_a_brute_force_count(spark, data_dir):
    t = load_store_tables(spark, data_dir)
    orders = propensity.dated_buyer_orders(t).select("customer_id", "order_date").toPandas()
    cut = dt.date(2025, 12, 31)
    before = set(orders[orders.order_date <= cut].customer_id)
    after = set(orders[orders.order_date > cut].customer_id)
    p = jobs.repeat_purchase_propensity(spark, data_dir).toPandas()
    assert set(p.customer_id) == before
    assert dict(zip(p.customer_id, p.label)) == {c: int(c in after) for c in before}


def test_propensity_never_sees_orders_after_the_cutoff(spark, sf001):
    t = load_store_tables(spark, sf001)
    full = propensity.repeat_purchase_propensity(t).select("customer_id", "score")
    # Cut the order history at the cutoff: the scores must not move.
    cut_orders = t.orders.where(parse_date("order_date") <= F.lit(dt.date(2025, 12, 31)))
    trimmed = propensity.repeat_purchase_propensity(dataclasses.replace(t, orders=cut_orders)) \
        .select("customer_id", F.col("score").alias("trimmed"))
    both = full.join(trimmed, "customer_id").toPandas()
    assert len(both) == full.count()
    assert np.allclose(both.score, both.trimmed, atol=1e-6)
