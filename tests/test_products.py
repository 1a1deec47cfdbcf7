"""Product analytics against brute force: basket pairs over hand-made baskets, average ranks."""

from __future__ import annotations

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from storeflow import model
from storeflow.operators import products
from storeflow.operators.products import market_basket_pairs
from storeflow.sources.tables import StoreTables

from conftest import assert_same_rows

# Made-up orders: (order_id, status, product ids of its lines).  Order 100 is a hot
# basket with most of the catalogue; 105 repeats a product and names an unknown one
# (99); 104 is cancelled; 106 is sent twice; 110 has a line without a product.
ORDERS = [
    (100, "Completado", [1, 2, 3, 4, 5, 6, 7]),
    (101, "Completado", [1, 2, 3]),
    (102, "Completado", [1, 2]),
    (103, "Completado", [2, 3, 4]),
    (104, "Cancelado", [1, 2, 3]),
    (105, "Completado", [1, 1, 2, 3, 5, 99]),
    (106, "Completado", [4, 5]),
    (106, "Completado", [4, 5]),
    (107, "Completado", [5, 6, 4]),
    (108, "Completado", [1, 3]),
    (109, "Completado", [6, 7, 1]),
    (110, "Completado", [None, 7]),
    (111, "Completado", [99]),
]


def _tables(spark) -> StoreTables:
    empty = {name: spark.createDataFrame([], model.RAW_SCHEMAS[name]) for name in model.STORE_TABLES}
    products = spark.createDataFrame(
        [(p, f"p{p}", "hogar", 1.0, 2.0, 1) for p in range(1, 9)], model.RAW_SCHEMAS[model.PRODUCTS])
    orders = spark.createDataFrame(
        [(o, 1, "2025-01-01", status, "card", 0.0, None) for o, status, _ in ORDERS],
        model.RAW_SCHEMAS[model.ORDERS])
    lines = []
    for o, _, items in ORDERS:
        for i, p in enumerate(items):
            line_id = o * 100 + i
            lines.append((line_id, o, p, 1, 2.0, 0.0))
    items = spark.createDataFrame(lines, model.RAW_SCHEMAS[model.ORDER_ITEMS])
    return StoreTables(customers=empty[model.CUSTOMERS], products=products,
                       campaigns=empty[model.CAMPAIGNS], orders=orders, order_items=items,
                       reviews=empty[model.REVIEWS])


def _brute_force(min_orders: int) -> list[tuple]:
    known = set(range(1, 9))
    baskets = {}
    for o, status, items in ORDERS:
        if status == "Completado":
            basket = {p for p in items if p in known}
            if basket:
                baskets[o] = basket
    n = len(baskets)
    item = {p: sum(p in b for b in baskets.values()) for p in known}
    pair = {}
    for b in baskets.values():
        for a, c in combinations(sorted(b), 2):
            pair[(a, c)] = pair.get((a, c), 0) + 1
    return [(a, c, k, k / n, k / item[a], k / item[c], k * n / (item[a] * item[c]))
            for (a, c), k in pair.items() if k >= min_orders]


@pytest.mark.parametrize("hot_basket_products", [1000, 2, 0])
@pytest.mark.parametrize("min_orders", [1, 2, 3])
def test_pairs_match_brute_force(spark, hot_basket_products, min_orders):
    got = market_basket_pairs(_tables(spark), min_orders, hot_basket_products).collect()
    want = _brute_force(min_orders)
    assert want
    assert_same_rows([tuple(r) for r in got], want)


@pytest.mark.parametrize("ranges", [1, 3, 64])
def test_average_rank_matches_pandas(spark, ranges):
    import pandas as pd

    from storeflow.operators.products import _average_rank

    values = [5.0, 1.0, 3.0, 3.0, 2.5, 9.0, 9.0, 9.0, -4.0, 0.0, 3.0, 7.5, 1.0, 2.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v double")
    got = {r["id"]: r["rk"] for r in _average_rank(df, "v", "rk", ranges).collect()}
    want = pd.Series(values).rank(method="average")
    assert got == {i: want[i] for i in range(len(values))}


# Made-up catalogue for category pairs: mixed case and an accented spelling clean to one
# category, product 6 has no category, and product 8 is never ordered.
CATEGORIES = {1: "Hogar", 2: "hogar", 3: "Electrónica", 4: "electronica", 5: "Moda",
              6: None, 7: "Juguetes", 8: "moda"}


def _clean_category(raw):
    if raw is None:
        return None
    low = raw.lower()
    return "electronica" if low == "electrónica" else low


def _category_tables(spark) -> StoreTables:
    t = _tables(spark)
    products = spark.createDataFrame(
        [(p, f"p{p}", c, 1.0, 2.0, 1) for p, c in CATEGORIES.items()],
        model.RAW_SCHEMAS[model.PRODUCTS])
    return StoreTables(customers=t.customers, products=products, campaigns=t.campaigns,
                       orders=t.orders, order_items=t.order_items, reviews=t.reviews)


def _category_brute_force(min_orders: int) -> list[tuple]:
    baskets = {}
    for o, status, items in ORDERS:
        if status == "Completado":
            basket = {_clean_category(CATEGORIES[p]) for p in items if p in CATEGORIES}
            basket.discard(None)
            if basket:
                baskets[o] = basket
    n = len(baskets)
    item = {}
    for b in baskets.values():
        for c in b:
            item[c] = item.get(c, 0) + 1
    pair = {}
    for b in baskets.values():
        for a, c in combinations(sorted(b), 2):
            pair[(a, c)] = pair.get((a, c), 0) + 1
    return [(a, c, k, k / n, k / item[a], k / item[c], k * n / (item[a] * item[c]))
            for (a, c), k in pair.items() if k >= min_orders]


@pytest.mark.parametrize("min_orders", [1, 2, 4])
def test_category_pairs_match_brute_force(spark, min_orders):
    from storeflow.operators.products import category_pair_lift

    got = category_pair_lift(_category_tables(spark), min_orders).collect()
    want = _category_brute_force(min_orders)
    assert want
    assert_same_rows([tuple(r) for r in got], want)


def test_product_performance_counts_orders_and_buyers_once(spark):
    # Made-up sales for the test: two lines of one product in an order, an order without a known
    # customer, a line without a price, and a product without any cost.
    orders = spark.createDataFrame(
        [(1, 7, "Completado"), (2, 7, "Completado"), (3, None, "Completado"), (4, 8, "Completado"), (5, 8, "Cancelado")],
        "order_id long, customer_id long, status string").withColumns({
            "order_date": F.lit("2024-01-01"), "payment_method": F.lit("x"), "campaign_id": F.lit(1)})
    items = spark.createDataFrame(
        [(1, 1, 10, 2, 5.0), (2, 1, 10, 1, 5.0), (3, 2, 10, 1, 4.0), (4, 3, 10, 1, None), (5, 4, 10, 3, 5.0),
         (6, 5, 10, 9, 5.0), (7, 4, 11, 1, 3.0), (8, 3, 12, 1, None)],
        "order_item_id long, order_id long, product_id long, quantity int, unit_price double").withColumn(
            "discount_pct", F.lit(0.0))
    catalogue = spark.createDataFrame(
        [(10, "a", 1.0, 5.0), (11, "b", None, None), (12, "c", 1.0, 2.0)],
        "product_id long, product_name string, unit_cost double, unit_price double").withColumns({
            "category": F.lit("Ropa"), "active": F.lit(1)})
    tables = StoreTables(None, catalogue, None, orders, items, None)
    found = products.product_performance(tables)
    # Distinct counts side by side would copy every line for each of them.
    assert "Expand" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, found.collect())) == [
        (10, "a", "ropa", 4, 2, 8, 34.0, 27.0), (11, "b", "ropa", 1, 1, 1, 3.0, None), (12, "c", "ropa", 1, 0, 1, None, None)]
