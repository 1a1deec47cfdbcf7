"""Product analytics: sales facts, price deviations, margins, discounts, baskets, ratings.

A best-selling product may sit in a large share of all lines.  Lines meet the
catalogue through a size-checked broadcast, and per-product figures are partial
aggregates, so no task receives all lines of one product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeflow.functions.money import line_margin, pct
from storeflow.model import DEFAULT_RULES, Rules
from storeflow.operators import sales
from storeflow.operators.reports import product_rating_sales
from storeflow.sources.tables import StoreTables
from storeflow.functions.rows import attach_row


def _completed_product_lines(t: StoreTables, rules: Rules, order_columns=(),
                             product_columns=("category_clean",)) -> DataFrame:
    lines = sales.completed_lines(t.orders, t.order_items, order_columns, rules)
    return sales.lines_with_products(lines, t.products, product_columns, rules)


def product_performance(t: StoreTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per product id with completed lines: orders, buyers, units, revenue and margin.

    Lines are summed per order, then per buyer, then per product, so that distinct orders and
    buyers are plain counts and no task holds a line more than once.  Names and costs join last.
    """
    lines = sales.completed_lines(t.orders, t.order_items, ("customer_id",), rules)
    sums = {"units": "quantity", "revenue": "net", "costed": "costed"}
    lines = lines.withColumn("costed", F.when(F.col("net").isNotNull(), F.col("quantity")))
    per_order = lines.groupBy("product_id", "customer_id", "order_id").agg(
        *[F.sum(col).alias(name) for name, col in sums.items()])
    per_buyer = per_order.groupBy("product_id", "customer_id").agg(
        F.count("*").alias("orders"), *[F.sum(name).alias(name) for name in sums])
    per_product = per_buyer.groupBy("product_id").agg(
        F.sum("orders").alias("orders"), F.count("customer_id").alias("buyers"),
        *[F.sum(name).alias(name) for name in sums])
    named = sales.join_dimension(
        per_product, sales.product_dimension(t.products, ("product_name", "category_clean", "unit_cost"), rules),
        "product_id")
    return named.groupBy("product_id", "product_name", "category_clean").agg(
        F.max("orders").alias("orders"), F.max("buyers").alias("buyers"),
        F.sum("units").alias("units"), F.sum("revenue").alias("revenue"),
        F.sum(line_margin("revenue", "costed")).alias("margin"))


def price_deviation_lines(t: StoreTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Completed lines charged at a price different from the product's list price."""
    lines = sales.completed_lines(t.orders, t.order_items, (), rules)
    listed = t.products.select("product_id", F.col("unit_price").alias("list_price"))
    lines = sales.join_dimension(lines, listed, "product_id")
    dev = lines.where(F.col("unit_price").isNotNull() & F.col("list_price").isNotNull()
                      & (F.col("unit_price") != F.col("list_price")))
    return dev.select(
        "order_item_id", "order_id", "product_id", F.col("unit_price").alias("line_price"),
        "list_price",
        pct(F.col("unit_price") - F.col("list_price"), F.col("list_price")).alias("deviation_pct"))


def negative_margin_products(t: StoreTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Products whose completed sales lose money after the staged unit cost."""
    lines = _completed_product_lines(
        t, rules, (), ("product_name", "cost_estimated", "unit_cost"))
    per = sales.with_margin(lines).groupBy("product_id", "product_name", "cost_estimated").agg(
        F.sum("net").alias("revenue"), F.sum("margin").alias("margin"))
    return per.where(F.col("margin") < 0).select(
        "product_id", "product_name", "cost_estimated", "revenue", "margin")


def discount_depth_by_category(t: StoreTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """How much revenue discounts take away, per clean category."""
    lines = _completed_product_lines(t, rules)
    gross = F.when(F.col("net").isNotNull(), F.col("quantity") * F.col("unit_price"))
    out = lines.groupBy("category_clean").agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("discount_pct") > 0).alias("discounted_lines"),
        F.avg("discount_pct").alias("avg_discount_pct"),
        F.sum(gross).alias("gross"),
        F.sum("net").alias("net"))
    return out.withColumn("discount_amount", F.col("gross") - F.col("net"))


def estimated_cost_exposure(t: StoreTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Share of completed revenue and margin that rests on estimated product costs, per category."""
    lines = sales.with_margin(_completed_product_lines(
        t, rules, (), ("category_clean", "cost_estimated", "unit_cost")))
    est = F.col("cost_estimated")
    out = lines.groupBy("category_clean").agg(
        F.sum("net").alias("revenue"),
        F.coalesce(F.sum(F.when(est, F.col("net"))), F.lit(0.0)).alias("estimated_revenue"),
        F.coalesce(F.sum(F.when(est, F.col("margin"))), F.lit(0.0)).alias("estimated_margin"))
    return out.select(
        "category_clean", "revenue", "estimated_revenue",
        pct(F.col("estimated_revenue"), F.col("revenue")).alias("estimated_pct"),
        "estimated_margin")


def top_products_per_category(t: StoreTables, n: int = 5, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The ``n`` products with most completed revenue in each clean category.

    Lines are summed per product first.  The rank filter lets Spark keep only the top
    ``n`` rows per category in each task before the shuffle (a window group limit), so
    a category holding most of the catalogue still sends ``n`` rows per task.
    """
    lines = _completed_product_lines(t, rules, (), ("product_name", "category_clean"))
    per = lines.groupBy("product_id", "product_name", "category_clean").agg(
        F.sum("net").alias("revenue")).where(F.col("revenue").isNotNull())
    w = Window.partitionBy("category_clean").orderBy(F.col("revenue").desc(), F.col("product_id"))
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("category_clean", F.col("rank").cast("int"), "product_id", "product_name",
                         "revenue")


# A basket with more frequent products than this may be kept out of the pairing
# self-join (see ``market_basket_pairs``); smaller baskets pair within themselves.
HOT_BASKET_PRODUCTS = 1000


def market_basket_pairs(t: StoreTables, min_orders: int = 3,
                        hot_basket_products: int = HOT_BASKET_PRODUCTS,
                        rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Product pairs bought together in completed orders, with support, confidence and lift.

    Baskets are the sets of known products of completed orders.  Only products found in
    at least ``min_orders`` baskets can form a frequent pair, so rarer products are
    dropped before pairs are formed.  Pairs are formed inside each basket by a self-join
    on order_id, which is co-partitioned.

    A single basket holding a large share of all lines would make that self-join
    quadratic in its size, so the ``min_orders - 1`` largest baskets with more than
    ``hot_basket_products`` frequent products are never paired within themselves.
    Instead each product carries a bit mask of the hot baskets it is in, and a pair's
    count gains the number of hot baskets the two masks share.  This stays exact: a
    pair found only in hot baskets is in fewer than ``min_orders`` baskets, so every
    reported pair also occurs in an ordinary basket and is found by the self-join.
    """
    lines = _completed_product_lines(t, rules, (), ())
    baskets = lines.select("order_id", "product_id").distinct()
    n_baskets = baskets.agg(F.count_distinct("order_id").alias("n_baskets"))
    item_counts = baskets.groupBy("product_id").agg(F.count("*").alias("item_orders"))
    frequent = item_counts.where(F.col("item_orders") >= min_orders)
    kept = baskets.join(frequent.select("product_id"), "product_id", "left_semi")

    # At most min_orders - 1 rows (a top-k of the basket sizes), so broadcasting is bounded.
    n_hot = max(min_orders - 1, 0)
    sizes = kept.groupBy("order_id").agg(F.count("*").alias("size"))
    hot = sizes.where(F.col("size") > hot_basket_products) \
        .orderBy(F.desc("size"), "order_id").limit(n_hot)
    hot = hot.select("order_id", (F.row_number().over(Window.orderBy(F.desc("size"), "order_id")) - 1)
                     .alias("bit"))
    marked = kept.join(F.broadcast(hot), "order_id", "left")
    ordinary = marked.where(F.col("bit").isNull()).select("order_id", "product_id")
    masks = marked.where(F.col("bit").isNotNull()).groupBy("product_id").agg(
        F.bit_or(F.expr("shiftleft(CAST(1 AS BIGINT), bit)")).alias("mask"))

    a = ordinary.select("order_id", F.col("product_id").alias("product_a"))
    b = ordinary.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("ordinary_orders"))
    ma = masks.select(F.col("product_id").alias("product_a"), F.col("mask").alias("mask_a"))
    mb = masks.select(F.col("product_id").alias("product_b"), F.col("mask").alias("mask_b"))
    shared = F.coalesce(F.bit_count(F.col("mask_a").bitwiseAND(F.col("mask_b"))), F.lit(0))
    counted = counted.join(ma, "product_a", "left").join(mb, "product_b", "left") \
        .select("product_a", "product_b", (F.col("ordinary_orders") + shared).cast("long").alias("orders")) \
        .where(F.col("orders") >= min_orders)

    ca = frequent.select(F.col("product_id").alias("product_a"), F.col("item_orders").alias("orders_a"))
    cb = frequent.select(F.col("product_id").alias("product_b"), F.col("item_orders").alias("orders_b"))
    out = attach_row(counted.join(ca, "product_a").join(cb, "product_b"), n_baskets)
    n = F.col("n_baskets").cast("double")
    return out.select(
        "product_a", "product_b", "orders",
        (F.col("orders") / n).alias("support"),
        (F.col("orders") / F.col("orders_a")).alias("confidence_ab"),
        (F.col("orders") / F.col("orders_b")).alias("confidence_ba"),
        (F.col("orders") * n / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))


def category_pair_lift(t: StoreTables, min_orders: int = 1,
                       rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Cleaned category pairs bought in the same completed order: support, confidence, lift.

    A basket here is the set of known cleaned categories of one completed order.  An
    order holding a large share of all lines still has at most one row per category
    after the partial aggregate, so collecting its set stays small.  Orders are then
    counted per distinct category set, and pairs are formed once per set, weighted by
    its order count, instead of once per order: the pairing work grows with the number
    of distinct sets, not with the orders.
    """
    lines = _completed_product_lines(t, rules, (), ("category_clean",))
    sets = lines.where(F.col("category_clean").isNotNull()).groupBy("order_id").agg(
        F.array_sort(F.collect_set("category_clean")).alias("categories"))
    # Order and per-category counts come from the same per-order sets, so the lines
    # are staged and shuffled once and the three branches reuse that exchange.
    n_baskets = sets.agg(F.count("*").alias("n_baskets"))
    item_counts = sets.select(F.explode("categories").alias("category_clean")) \
        .groupBy("category_clean").agg(F.count("*").alias("item_orders"))
    weighted = sets.where(F.size("categories") >= 2) \
        .groupBy("categories").agg(F.count("*").alias("set_orders"))
    firsts = weighted.select("categories", "set_orders",
                             F.posexplode("categories").alias("i", "category_a"))
    pairs = firsts.select("set_orders", "i", "category_a",
                          F.posexplode("categories").alias("j", "category_b")) \
        .where(F.col("j") > F.col("i"))
    counted = pairs.groupBy("category_a", "category_b") \
        .agg(F.sum("set_orders").cast("long").alias("orders")) \
        .where(F.col("orders") >= min_orders)

    ca = item_counts.select(F.col("category_clean").alias("category_a"),
                            F.col("item_orders").alias("orders_a"))
    cb = item_counts.select(F.col("category_clean").alias("category_b"),
                            F.col("item_orders").alias("orders_b"))
    out = attach_row(counted.join(ca, "category_a").join(cb, "category_b"), n_baskets)
    n = F.col("n_baskets").cast("double")
    return out.select(
        "category_a", "category_b", "orders",
        (F.col("orders") / n).alias("support"),
        (F.col("orders") / F.col("orders_a")).alias("confidence_ab"),
        (F.col("orders") / F.col("orders_b")).alias("confidence_ba"),
        (F.col("orders") * n / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))


def rating_distribution(t: StoreTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Histogram of ratings 1-5 per reviewed product, invalid and missing ratings aside."""
    r = F.col("rating")
    valid = r.between(rules.rating_min, rules.rating_max)
    return t.reviews.groupBy("product_id").agg(
        *[F.count_if(r == k).alias(f"r{k}") for k in range(1, 6)],
        F.count_if(~valid).alias("invalid"),
        F.count_if(r.isNull()).alias("missing"),
        F.avg(F.when(valid, r)).alias("avg_valid"))


# Value ranges the rank histogram is cut into, so its running count is spread over tasks.
RANK_RANGES = 64


def _average_rank(df: DataFrame, col: str, out: str, ranges: int = RANK_RANGES) -> DataFrame:
    """Adds the 1-based average rank of ``col`` (ties share the mean rank).

    Ranks come from a histogram of distinct values.  The histogram is cut into value
    ranges at approximate quantiles (equal values always fall in one range); each range
    runs its own window, offset by the counts of all lower ranges, so no single task
    sorts the whole histogram.
    """
    hist = df.groupBy(col).agg(F.count("*").alias("_cnt"))
    if ranges > 1:
        probs = [i / ranges for i in range(1, ranges)]
        cuts = hist.agg(F.array_distinct(F.percentile_approx(col, probs, 10_000)).alias("_cuts"))
        hist = attach_row(hist, cuts).select(
            col, "_cnt", F.size(F.filter("_cuts", lambda c: c < F.col(col))).alias("_r"))
    else:
        hist = hist.withColumn("_r", F.lit(0))
    # One row per range (at most ``ranges``), so the offsets are a small broadcast.
    totals = hist.groupBy("_r").agg(F.sum("_cnt").alias("_tot"))
    lower = Window.orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_r", F.coalesce(F.sum("_tot").over(lower), F.lit(0)).alias("_off"))
    hist = hist.join(F.broadcast(offsets), "_r")
    w = Window.partitionBy("_r").orderBy(col).rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("_off") + F.coalesce(F.sum("_cnt").over(w), F.lit(0))
    hist = hist.select(col, (below + (F.col("_cnt") + 1) / 2.0).alias(out))
    return df.join(hist, col)


def rating_sales_correlation(t: StoreTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Whether better-rated products sell more: Pearson and Spearman correlation, one row.

    Over products with completed units and a mean valid rating.  NULL with fewer than
    two products or a constant variable.
    """
    per = product_rating_sales(t, rules).where(
        F.col("units").isNotNull() & F.col("avg_rating").isNotNull()).select(
        "product_id", F.col("units").cast("double").alias("units"), "avg_rating")
    ranked = _average_rank(_average_rank(per, "units", "r_units"), "avg_rating", "r_rating")
    stats = ranked.agg(
        F.count("*").alias("products"),
        F.corr("avg_rating", "units").alias("pearson"),
        F.corr("r_rating", "r_units").alias("spearman"),
        F.stddev_pop("units").alias("_su"), F.stddev_pop("avg_rating").alias("_sr"))
    defined = (F.col("products") >= 2) & (F.col("_su") > 0) & (F.col("_sr") > 0)
    return stats.select(
        "products",
        F.when(defined, F.col("pearson")).alias("pearson"),
        F.when(defined, F.col("spearman")).alias("spearman"))
