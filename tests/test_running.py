"""Running aggregates cut into ranges, and the order backfill built on them."""

from __future__ import annotations

import random
from datetime import date

import pytest

from storeflow import jobs
from storeflow.functions.running import aggregate_before
from storeflow.plans import backfill, incremental


@pytest.mark.parametrize("range_rows", [1, 7, 40, 1000])
@pytest.mark.parametrize("kind", ["max", "sum"])
def test_ranges_carry_the_result_forward(spark, kind, range_rows):
    draw = random.Random(range_rows)
    rows = [(i, draw.choice([None, *range(-50, 50)])) for i in draw.sample(range(-10**6, 10**6), 150)]
    rows += [(10**7 + i, None) for i in range(10)] + [(-10**7, None)]
    before, want = [], {}
    for key, value in sorted(rows):
        want[key] = {"max": max, "sum": sum}[kind](before) if before else None
        before += [value] if value is not None else []
    df = spark.createDataFrame(rows, "key bigint, value bigint").repartition(3)
    found = aggregate_before(df, "key", "value", kind, "out", range_rows)
    assert {r.key: r.out for r in found.collect()} == want and found.columns == ["key", "value", "out"]


ORDER = "order_id bigint, customer_id bigint, order_date string, status string"


@pytest.mark.parametrize("range_rows", [2, 100])
def test_missed_orders_of_made_up_feed(spark, range_rows):
    texts = ["bad", "2024-01-05", "2024-01-05", "2024-01-04", None, "2024-02-30", "2024-03-01", "2024-1-7", "2024-02-29"]
    rows = [(i, None, text, "Completado") for i, text in enumerate(texts)]
    orders = spark.createDataFrame(rows + rows[3:5] * 3, ORDER).repartition(4)
    found = {r.order_id: (r.order_date, r.mark, r.days_late) for r in backfill.missed_orders(orders, range_rows).collect()}
    fifth, march = date(2024, 1, 5), date(2024, 3, 1)
    assert found == {0: (None, None, None), 3: (date(2024, 1, 4), fifth, 1), 4: (None, fifth, None),
                     5: (None, fifth, None), 7: (None, march, None), 8: (date(2024, 2, 29), march, 1)}


def test_backfill_completes_the_order_store_once(spark, sf001, tmp_path):
    folder = str(tmp_path)
    jobs.incremental_order_load(spark, sf001, folder).collect()
    loaded = {r.order_id for r in incremental.stored_orders(spark, f"{folder}/orders").collect()}
    missed = {r.order_id for r in jobs.backfill_missed_orders(spark, sf001, folder).collect()}
    assert missed - loaded
    for _ in range(2):
        raw = [r.order_id for r in spark.read.parquet(f"{folder}/orders").collect()]
        assert len(raw) == len(set(raw)) and set(raw) == loaded | missed
        jobs.backfill_missed_orders(spark, sf001, folder)


def test_a_mark_set_back_shows_no_order_twice(spark, sf001, tmp_path):
    folder = str(tmp_path)
    jobs.upsert_process_mark(spark, sf001, folder, mark="2026-01-01")
    jobs.incremental_order_load(spark, sf001, folder).collect()
    jobs.upsert_process_mark(spark, sf001, folder, mark="2025-12-01")
    jobs.incremental_order_load(spark, sf001, folder).collect()
    stored = incremental.stored_orders(spark, f"{folder}/orders")
    assert stored.count() == stored.select("order_id").distinct().count() < spark.read.parquet(f"{folder}/orders").count()
