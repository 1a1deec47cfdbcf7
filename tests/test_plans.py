"""Loads, publishing and exports: what they write, and the laws of re-running them."""

from __future__ import annotations

import json
import os
import tempfile

from storeflow import jobs, model
from storeflow.operators import reports
from storeflow.plans import feed, incremental, publish
from storeflow.sources import ingest
from storeflow.sources.tables import load_store_tables, read_table

from conftest import assert_same_rows


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _control(spark, data_dir, log_path):
    return incremental.ControlTable(spark, log_path, seed=read_table(spark, data_dir, model.ETL_CONTROL))


def test_second_load_run_finds_nothing(spark, sf001):
    run = tempfile.mkdtemp(prefix="load-test-")
    t = load_store_tables(spark, sf001)
    control = _control(spark, sf001, f"{run}/control")
    before = dict(_rows(control.table()))
    first = incremental.incremental_order_load(spark, t.orders, control, f"{run}/orders").first()
    assert first["old_mark"] == before["sync_orders"]
    assert first["n_rows"] == jobs.extract_new_orders(spark, sf001).count()
    second = incremental.incremental_order_load(spark, t.orders, control, f"{run}/orders").first()
    assert (second["n_rows"], second["old_mark"], second["new_mark"]) == (
        0, first["new_mark"], first["new_mark"])
    after = dict(_rows(control.table()))
    assert after == {**before, "sync_orders": first["new_mark"]}
    stored = incremental.stored_orders(spark, f"{run}/orders")
    assert stored.count() == first["n_rows"]


def test_interrupted_load_repeats_the_same_batch_once(spark, sf001):
    run = tempfile.mkdtemp(prefix="load-test-")
    t = load_store_tables(spark, sf001)
    # The first run stops after storing its batch: its control log is lost, so the
    # repeated run still sees the old mark.
    lost = _control(spark, sf001, f"{run}/lost-control")
    first = incremental.incremental_order_load(spark, t.orders, lost, f"{run}/orders").first()
    control = _control(spark, sf001, f"{run}/control")
    again = incremental.incremental_order_load(spark, t.orders, control, f"{run}/orders").first()
    assert tuple(again) == tuple(first)
    stored = incremental.stored_orders(spark, f"{run}/orders")
    assert stored.count() == stored.select("order_id").distinct().count() == first["n_rows"]


def test_missing_mark_defaults_to_the_start(spark, sf001):
    run = tempfile.mkdtemp(prefix="load-test-")
    control = incremental.ControlTable(spark, f"{run}/control")
    assert control.read_mark("sync_orders") == "1900-01-01"
    t = load_store_tables(spark, sf001)
    batch = incremental.extract_new_orders(t.orders, "1900-01-01")
    valid = t.orders.where("order_date rlike '^[0-9]{4}-[0-9]{2}-[0-9]{2}$'").select(
        "order_id").distinct()
    assert batch.count() <= valid.count()
    assert batch.where("order_date is null").count() == 0


def test_upsert_laws(spark, sf001):
    run = tempfile.mkdtemp(prefix="control-test-")
    control = _control(spark, sf001, f"{run}/control")
    before = dict(_rows(control.table()))
    control.upsert_mark("sync_orders", "2026-06-30")
    once = sorted(_rows(control.table()))
    control.upsert_mark("sync_orders", "2026-06-30")
    assert sorted(_rows(control.table())) == once
    assert dict(once) == {**before, "sync_orders": "2026-06-30"}
    control.upsert_mark("new_process", "2025-01-01")
    control.upsert_mark("new_process", "2025-02-01")
    # A new reader of the same log sees the persisted marks.
    reread = _control(spark, sf001, f"{run}/control")
    assert reread.read_mark("new_process") == "2025-02-01"
    assert reread.read_mark("sync_orders") == "2026-06-30"


def test_dedupe_feed_writes_each_key_once(spark, sf001):
    out = tempfile.mkdtemp(prefix="feed-test-")
    t = load_store_tables(spark, sf001)
    stats = {r["table_name"]: r for r in feed.dedupe_order_feed(spark, t, out).collect()}
    for table in (model.ORDERS, model.ORDER_ITEMS):
        key = model.KEYS[table]
        written = spark.read.parquet(f"{out}/{table}")
        assert written.count() == written.select(key).distinct().count() == stats[table]["rows_out"]
        raw = read_table(spark, sf001, table)
        assert stats[table]["rows_in"] == raw.count()
        assert_same_rows(_rows(written), _rows(raw.distinct()))


def test_ingest_types_dates_and_reruns_in_place(spark, sf001):
    out = tempfile.mkdtemp(prefix="ingest-test-")
    first = sorted(_rows(ingest.ingest_store_tables(spark, sf001, out)))
    second = sorted(_rows(ingest.ingest_store_tables(spark, sf001, out)))
    assert first == second
    assert {r[0] for r in first} == set(model.ALL_TABLES)
    for table, cols in model.DATE_COLUMNS.items():
        schema = spark.read.parquet(f"{out}/{table}").schema
        for c in cols:
            assert schema[c].dataType.simpleString() == "date"
    control = spark.read.parquet(f"{out}/{model.ETL_CONTROL}").schema
    assert control["last_processed_date"].dataType.simpleString() == "string"


def test_published_tables_equal_the_reports(spark, sf001):
    out = tempfile.mkdtemp(prefix="publish-test-")
    t = load_store_tables(spark, sf001)
    publish.publish_reports(spark, t, out)
    counts = dict(_rows(publish.publish_reports(spark, t, out)))
    assert set(counts) == set(reports.REPORTS)
    for name in reports.REPORTS:
        written = _rows(spark.read.parquet(f"{out}/{name}"))
        assert len(written) == counts[name]
        assert_same_rows(written, _rows(getattr(jobs, name)(spark, sf001)))


def test_views_are_queryable_and_replaced(spark, sf0001):
    t = load_store_tables(spark, sf0001)
    names = [r[0] for r in publish.register_report_views(spark, t).collect()]
    names_again = [r[0] for r in publish.register_report_views(spark, t).collect()]
    assert names == names_again and len(set(names)) == 13
    for view, job in [("stg_reviews", "stage_reviews"), ("aov_by_country", "aov_by_country"),
                      ("completed_order_count", "completed_order_count")]:
        assert_same_rows(_rows(spark.sql(f"SELECT * FROM {view}")),
                         _rows(getattr(jobs, job)(spark, sf0001)))


def test_json_export_round_trips(spark, sf001):
    out = tempfile.mkdtemp(prefix="json-test-")
    t = load_store_tables(spark, sf001)
    records = publish.export_report_json(spark, t, out).collect()
    for name in ("top_products", "revenue_by_channel"):
        want = getattr(jobs, name)(spark, sf001)
        parsed = [json.loads(r["record"]) for r in records if r["report"] == name]
        assert all(set(p) == set(want.columns) for p in parsed)
        assert_same_rows([tuple(p[c] for c in want.columns) for p in parsed], _rows(want))
        assert os.path.isdir(f"{out}/{name}")


def test_published_reports_share_matched_lines(spark, sf0001):
    t = reports.with_order_lines(load_store_tables(spark, sf0001), tempfile.mkdtemp(prefix="lines-test-") + "/lines")
    for name in ("monthly_category_revenue", "aov_by_country", "campaign_roi", "rating_vs_sales", "cancellation_rate"):
        report = reports.REPORTS[name](t)
        assert not any(model.ORDER_ITEMS in file for file in report.inputFiles())
        assert_same_rows(_rows(report), _rows(getattr(jobs, name)(spark, sf0001)))
