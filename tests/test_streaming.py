"""Streaming loads: files arrive in several drops, queries restart from their checkpoints,
and the final sinks equal the batch jobs over the same tables."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from storeflow import jobs, model
from storeflow.operators import reference_sql, sales, staging
from storeflow.sources.tables import load_store_tables
from storeflow.streaming import orders as so
from storeflow.streaming import revenue as sr
from storeflow.streaming import reviews as sv

from conftest import assert_same_rows, duckdb_rows


def _drop(landing: str, data_dir: str, table: str, part: int, parts: int, name: str) -> None:
    """Write the ``part``-th of ``parts`` slices of a table's rows as a new file ``name``."""
    rows = pq.read_table(os.path.join(data_dir, f"{table}.parquet"))
    step = -(-rows.num_rows // parts)
    pq.write_table(rows.slice(part * step, step), os.path.join(landing, f"{table}-{name}.parquet"))


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture()
def run_dir():
    return tempfile.mkdtemp(prefix="stream-test-")


def test_new_orders_resume_after_restart(spark, sf001, run_dir, monkeypatch):
    monkeypatch.setattr(so, "ORDERS_PER_RANGE", 5000)
    landing, sink, ckpt = (os.path.join(run_dir, p) for p in ("in", "sink", "ckpt"))
    os.makedirs(landing)
    want = _rows(sales.unique_orders(load_store_tables(spark, sf001).orders).select(
        "order_id", "customer_id", "order_date", "status"))
    # The file slices arrive in reverse date order, so later drops carry older orders.  Then one
    # slice is sent again, and a last restart finds no new input.
    for name, part in [("2", 2), ("1", 1), ("0", 0), ("again", 1), (None, None)]:
        if name:
            _drop(landing, sf001, model.ORDERS, part, 3, name)
        query = so.stream_new_orders(so.file_stream(spark, landing, model.ORDERS, "shop_orders*.parquet"), sink, ckpt)
        so.run_until_caught_up(query)
        assert not any(p["stateOperators"] for p in query.recentProgress)
    assert_same_rows(_rows(so.loaded_orders(spark, sink).drop("epoch", "id_range")), want)


def test_a_repeated_batch_of_new_orders_replaces_itself(spark, sf001, run_dir):
    """The progress of the last batch is lost after its orders were stored."""
    landing, sink, ckpt = (os.path.join(run_dir, p) for p in ("in", "sink", "ckpt"))
    os.makedirs(landing)
    for part in range(2):
        _drop(landing, sf001, model.ORDERS, part, 2, str(part))
        src = so.file_stream(spark, landing, model.ORDERS, "shop_orders*.parquet")
        so.run_until_caught_up(so.stream_new_orders(src, sink, ckpt))
    for name in ("1", ".1.crc"):
        os.remove(os.path.join(ckpt, "commits", name))
    src = so.file_stream(spark, landing, model.ORDERS, "shop_orders*.parquet")
    so.run_until_caught_up(so.stream_new_orders(src, sink, ckpt))
    got = so.loaded_orders(spark, sink)
    assert got.count() == got.select("order_id").distinct().count() == sales.unique_orders(
        load_store_tables(spark, sf001).orders).count()


def test_stage_reviews_stream_equals_batch(spark, sf001, run_dir):
    landing, sink, ckpt = (os.path.join(run_dir, p) for p in ("in", "sink", "ckpt"))
    os.makedirs(landing)
    for part in range(2):
        _drop(landing, sf001, model.REVIEWS, part, 2, str(part))
        src = so.file_stream(spark, landing, model.REVIEWS, "reviews*.parquet")
        so.run_until_caught_up(so.stream_stage_reviews(src, sink, ckpt))
    want = staging.stage_reviews(load_store_tables(spark, sf001).reviews)
    assert_same_rows(_rows(spark.read.parquet(sink)), _rows(want))


def test_daily_status_counts_do_not_double_count(spark, sf001, run_dir):
    landing, sink, ckpt = (os.path.join(run_dir, p) for p in ("in", "sink", "ckpt"))
    os.makedirs(landing)
    for part in range(2):
        _drop(landing, sf001, model.ORDERS, part, 2, str(part))
        src = so.file_stream(spark, landing, model.ORDERS, "shop_orders*.parquet")
        so.run_until_caught_up(so.stream_daily_status_counts(src, sink, ckpt))
    # The same rows sent again as a new file are re-sends and change no count.
    _drop(landing, sf001, model.ORDERS, 0, 1, "resent")
    src = so.file_stream(spark, landing, model.ORDERS, "shop_orders*.parquet")
    so.run_until_caught_up(so.stream_daily_status_counts(src, sink, ckpt))
    want = sales.unique_orders(load_store_tables(spark, sf001).orders).groupBy(
        "order_date", "status").count()
    assert_same_rows(_rows(so.latest_counts(spark, sink)), _rows(want))


def test_monthly_revenue_with_lines_before_orders(spark, sf001, run_dir):
    landing, sink, ckpt = (os.path.join(run_dir, p) for p in ("in", "sink", "ckpt"))
    os.makedirs(landing)
    products = load_store_tables(spark, sf001).products
    # All lines arrive first, then the orders in two drops, then the lines again.
    drops = [(model.ORDER_ITEMS, 0, 1), (model.ORDERS, 1, 2), (model.ORDERS, 0, 2),
             (model.ORDER_ITEMS, 0, 1)]
    for i, (table, part, parts) in enumerate(drops):
        _drop(landing, sf001, table, part, parts, str(i))
        orders = so.file_stream(spark, landing, model.ORDERS, "shop_orders*.parquet")
        lines = so.file_stream(spark, landing, model.ORDER_ITEMS, "order_items*.parquet")
        query = sr.stream_monthly_category_revenue(orders, lines, products, sink, ckpt)
        so.run_until_caught_up(query)
        # No streaming state, which would hold every order and line in memory.
        assert not any(p["stateOperators"] for p in query.recentProgress)
    got = _rows(sr.current_report(spark, sink))
    assert_same_rows(got, _rows(jobs.monthly_category_revenue(spark, sf001)))


def test_rating_trend_survives_restarts(spark, sf001, run_dir):
    """Reviews arrive in three drops, each read by a fresh query on the same checkpoint."""
    landing, sink, ckpt = (os.path.join(run_dir, p) for p in ("in", "sink", "ckpt"))
    os.makedirs(landing)
    for part in range(3):
        _drop(landing, sf001, model.REVIEWS, part, 3, str(part))
        src = so.file_stream(spark, landing, model.REVIEWS, "reviews*.parquet")
        so.run_until_caught_up(sv.stream_review_rating_trend(src, sink, ckpt))
    # DuckDB states the same figures over the whole table.
    want = duckdb_rows(sf001, reference_sql()["stream_review_rating_trend"])
    assert_same_rows(_rows(sv.current_trend(spark, sink)), want)
