"""Jobs called twice with the same folder, tables stored as folders of files, CSV imports."""

from __future__ import annotations

import os
import tempfile

import pytest
from conftest import assert_same_rows

from storeflow import jobs, model
from storeflow.sources.ingest import import_csv_tables, ingest_store_tables
from storeflow.sources.tables import read_table


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def split_tables(spark, sf0001):
    """The sample's tables, each as a folder of several files; no control table."""
    folder = tempfile.mkdtemp(prefix="split-")
    for table in model.ALL_TABLES:
        if table != model.ETL_CONTROL:
            read_table(spark, sf0001, table).repartition(3).write.parquet(f"{folder}/{table}.parquet")
    return folder


STREAMS = ["stream_new_orders", "stream_stage_reviews", "stream_daily_status_counts",
           "stream_review_rating_trend", "stream_monthly_category_revenue"]


@pytest.mark.parametrize("name", STREAMS)
def test_streams_read_folders_and_resume(spark, sf0001, split_tables, name):
    job, out = getattr(jobs, name), tempfile.mkdtemp(prefix="stream-")
    want = _rows(job(spark, sf0001))
    assert_same_rows(_rows(job(spark, split_tables, out)), want)
    assert_same_rows(_rows(job(spark, split_tables, out)), want)


def test_second_load_finds_nothing_new(spark, split_tables):
    out = tempfile.mkdtemp(prefix="load-")
    first = jobs.incremental_order_load(spark, split_tables, out).first()
    second = jobs.incremental_order_load(spark, split_tables, out).first()
    assert first.old_mark == "1900-01-01" and first.n_rows > 0
    assert tuple(second) == (0, first.new_mark, first.new_mark)
    assert jobs.extract_new_orders(spark, split_tables, out).count() == 0
    assert jobs.extract_new_orders(spark, split_tables).count() == first.n_rows


def test_marks_stay_in_their_folder(spark, sf0001):
    out = tempfile.mkdtemp(prefix="marks-")
    jobs.upsert_process_mark(spark, sf0001, out, "sync_reviews", "2026-01-31")
    marks = dict(_rows(jobs.upsert_process_mark(spark, sf0001, out)))
    assert marks["sync_reviews"] == "2026-01-31" and marks["sync_orders"] == "2026-06-30"


@pytest.mark.parametrize("name", ["publish_reports", "ingest_store_tables"])
def test_tables_are_replaced(spark, sf0001, name):
    out = tempfile.mkdtemp(prefix="replace-")
    first = _rows(getattr(jobs, name)(spark, sf0001, out))
    assert_same_rows(_rows(getattr(jobs, name)(spark, sf0001, out)), first)
    for table, *counts in first:
        assert spark.read.parquet(f"{out}/{table}").count() == counts[-1 if name == "publish_reports" else 1]


# Made up for the test: quotes, a line break, outer spaces, accents and malformed fields.
CSV = '''review_id,product_id,customer_id,rating,review_date,comment
1,10,20,5,2026-01-02,"dijo ""bueno"", y bien"
2,10,,4,2026/01/02,"línea una
línea dos"
3,diez,21,,, con espacios 
'''


def test_csv_keeps_text_and_marks_bad_fields(spark):
    folder, out = tempfile.mkdtemp(prefix="csv-"), tempfile.mkdtemp(prefix="csv-out-")
    with open(os.path.join(folder, "reviews.csv"), "w", encoding="utf-8") as file:
        file.write(CSV)
    report = {r.column_name: r for r in import_csv_tables(spark, folder, out, ["reviews"]).collect()}
    rows = spark.read.parquet(f"{out}/reviews").orderBy("review_id").collect()
    assert [r.comment for r in rows] == ['dijo "bueno", y bien', "línea una\nlínea dos", " con espacios "]
    assert [r.malformed_fields for r in rows] == [[], ["review_date"], ["product_id"]]
    assert rows[0].raw_text is None and '"product_id":"diez"' in rows[2].raw_text
    assert (report["product_id"].n_rows, report["product_id"].filled, report["product_id"].malformed) == (3, 2, 1)
    assert report["comment"].characters == sum(len(r.comment) for r in rows)
    assert report["rating"].characters is None
