"""Laws of the catalogue and review analyses, on made-up rows and on the sample tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from storeflow import model
from storeflow.operators import feedback
from storeflow.sources.tables import StoreTables, load_store_tables


@pytest.fixture
def made_up(spark):
    """Builds store tables from rows given as dicts; columns left out are NULL."""
    names = {"orders": model.ORDERS, "order_items": model.ORDER_ITEMS, "products": model.PRODUCTS,
             "reviews": model.REVIEWS, "customers": model.CUSTOMERS, "campaigns": model.CAMPAIGNS}

    def build(**tables: list[dict]) -> StoreTables:
        frames = {}
        for name, table in names.items():
            schema = model.RAW_SCHEMAS[table]
            rows = [tuple(row.get(f.name) for f in schema) for row in tables.get(name, [])]
            frames[name] = spark.createDataFrame(rows, schema)
        return StoreTables(**frames)

    return build


def _sales(*sold):
    """One completed order and line for each (product, date, quantity, price, customer)."""
    orders = [dict(order_id=i, order_date=s[1], status="Completado", customer_id=s[4]) for i, s in enumerate(sold)]
    lines = [dict(order_item_id=i, order_id=i, product_id=s[0], quantity=s[2], unit_price=s[3], discount_pct=0.0)
             for i, s in enumerate(sold)]
    return {"orders": orders, "order_items": lines}


def test_a_review_counts_once_however_often_the_product_was_bought(made_up):
    def review(i, customer, day, rating):
        return dict(review_id=i, product_id=1, customer_id=customer, review_date=day, rating=rating)

    t = made_up(**_sales(*((1, f"2024-02-{d:02}", 1, 1.0, 5) for d in range(10, 20)), (2, "2024-01-01", 1, 1.0, 6)),
                reviews=[review(1, 5, "2024-02-10", 5), review(2, 5, "2024-02-09", 1), review(3, 5, "2024-12-01", 9),
                         review(4, 6, "2024-12-01", 3), review(5, None, "2024-12-01", None), review(6, 5, "soon", 2)])
    assert [tuple(r) for r in feedback.verified_purchase_ratings(t).collect()] == [(1, 2, 4, 5.0, 2.0)]


def test_terms_ignore_case_order_and_repetition_but_not_accents(made_up):
    comments = [("Envío LENTO, lento!", 1), ("envio lento", 2), ("lento ENVÍO", 1), ("bien", 5), ("ENVÍO bien", 4),
                ("\U0001f600", 1), (None, 2), ("lento", 3)]
    t = made_up(products=[dict(product_id=1, category="ROPA")],
                reviews=[dict(review_id=i, product_id=1, comment=c, rating=r) for i, (c, r) in enumerate(comments)])
    found = {r.term: (r.low_reviews, r.high_reviews, round(r.odds_ratio, 6))
             for r in feedback.review_complaint_terms(t).collect()}
    assert found == {"envío": (2, 1, round(2.5 * 1.5 / (1.5 * 1.5), 6)), "lento": (3, 0, round(3.5 * 2.5 / (0.5 * 0.5), 6)),
                     "envio": (1, 0, round(1.5 * 2.5 / (0.5 * 2.5), 6))}


def test_completed_rows_of_the_mart_add_up_to_all_completed_lines(spark, sf001, tmp_path):
    from storeflow import jobs
    mart = jobs.build_sales_mart(spark, sf001, str(tmp_path))
    total = jobs.revenue_reconciliation(spark, sf001).first().base_total
    assert math.isclose(mart.where("completed").agg(F.sum("net")).first()[0], total, rel_tol=1e-9)
    lines = load_store_tables(spark, sf001).order_items.select("order_item_id").distinct().count()
    assert mart.count() == lines == jobs.build_sales_mart(spark, sf001, str(tmp_path)).count()
