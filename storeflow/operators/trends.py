"""Time trends and multi-dimensional revenue: monthly KPIs, margins, growth, daily trend, cube."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeflow.functions.dates import month_of
from storeflow.functions.money import pct
from storeflow.model import DEFAULT_RULES, Rules
from storeflow.operators import sales
from storeflow.operators.reports import monthly_category_revenue
from storeflow.operators.staging import staged_country
from storeflow.sources.tables import StoreTables


def _orders_with_revenue(t: StoreTables, where, columns, rules: Rules) -> DataFrame:
    """Orders (each once) with their line revenue and line count, joined inside order_id partitions."""
    orders = sales.unique_orders(t.orders, where, columns)
    rev = sales.order_revenue(t.order_items)
    return orders.join(rev, "order_id", "left")


def monthly_kpis(t: StoreTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per month with a dated order: orders, completed, buyers, revenue, AOV, cancelled %."""
    o = _orders_with_revenue(t, None, ("customer_id", "order_date", "status"), rules)
    o = o.where(F.col("order_date").isNotNull())
    done = sales.is_completed(rules)
    out = o.groupBy(month_of("order_date").alias("month")).agg(
        F.count("*").alias("orders"),
        F.count_if(done).alias("completed_orders"),
        F.count_distinct(F.when(done, F.col("customer_id"))).alias("buyers"),
        F.coalesce(F.sum(F.when(done, F.col("revenue"))), F.lit(0.0)).alias("revenue"),
        F.count_if(done & F.col("revenue").isNotNull()).alias("_valued"),
        F.count_if(sales.is_cancelled(rules)).alias("_cancelled"))
    return out.select(
        "month", "orders", "completed_orders", "buyers", "revenue",
        F.try_divide(F.col("revenue"), F.col("_valued").cast("double")).alias("aov"),
        pct(F.col("_cancelled"), F.col("orders")).alias("cancelled_pct"))


def category_monthly_margin(t: StoreTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Completed revenue, margin and margin % per month and clean category."""
    lines = sales.completed_lines(t.orders, t.order_items, ("order_date",), rules)
    lines = sales.with_margin(
        sales.lines_with_products(lines, t.products, ("category_clean", "unit_cost"), rules))
    out = lines.groupBy(month_of("order_date").alias("month"), "category_clean").agg(
        F.sum("net").alias("revenue"), F.sum("margin").alias("margin"))
    return out.withColumn("margin_pct", pct(F.col("margin"), F.col("revenue")))


def category_revenue_growth(t: StoreTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Month-over-month growth of completed revenue per clean category.

    The previous month is the calendar month before (not the previous row), found by
    joining the report to itself shifted by one month; the report is small.
    """
    m = monthly_category_revenue(t, rules).where(F.col("month").isNotNull())
    prev = m.select(
        F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1), "yyyy-MM")
        .alias("month"), F.col("category_clean").alias("prev_category"),
        F.col("revenue").alias("prev_revenue"))
    cond = (m["month"] == prev["month"]) & m["category_clean"].eqNullSafe(prev["prev_category"])
    j = m.join(prev, cond, "left")
    return j.select(
        m["category_clean"], m["month"], m["revenue"], "prev_revenue",
        pct(m["revenue"] - F.col("prev_revenue"), F.col("prev_revenue")).alias("growth_pct"))


def daily_revenue_trend(t: StoreTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Daily completed revenue with a trailing 7-day mean, every calendar day filled.

    The calendar spans the first to the last dated completed order with lines.  The
    moving average is one window over one row per calendar day: its single task holds
    the calendar, not the orders, so it stays small at any data size.  (Shifting each
    day forward and aggregating avoids the single task but measured slower.)
    """
    lines = sales.completed_lines(t.orders, t.order_items, ("order_date",), rules)
    daily = lines.where(F.col("order_date").isNotNull()).groupBy(
        F.col("order_date").alias("day")).agg(F.sum("net").alias("rev"))
    span = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    filled = calendar.join(daily, "day", "left").select(
        "day", F.coalesce("rev", F.lit(0.0)).alias("revenue"))
    w = Window.orderBy("day").rowsBetween(-6, 0)
    return filled.withColumn("avg_7d", F.avg("revenue").over(w))


def basket_size_stats(t: StoreTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Lines and units per dated completed order with lines, by month."""
    lines = sales.completed_lines(t.orders, t.order_items, ("order_date",), rules)
    per_order = lines.where(F.col("order_date").isNotNull()).groupBy("order_id", "order_date").agg(
        F.count("*").alias("n_lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
    return per_order.groupBy(month_of("order_date").alias("month")).agg(
        F.count("*").alias("orders"),
        F.avg("n_lines").alias("avg_lines"),
        F.avg("units").alias("avg_units"),
        F.max("n_lines").alias("max_lines"))


def payment_method_mix(t: StoreTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Monthly completed revenue and its share per payment method."""
    o = _orders_with_revenue(t, sales.is_completed(rules), ("order_date", "payment_method"), rules)
    o = o.where(F.col("order_date").isNotNull())
    per = o.groupBy(month_of("order_date").alias("month"), "payment_method").agg(
        F.count("*").alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy("month"))
    return per.withColumn("share_pct", pct(F.col("revenue"), total))


def shipping_cost_ratio(t: StoreTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Shipping charged (once per order) relative to completed revenue, per clean country.

    Summed per customer before meeting the customers table.
    """
    o = _orders_with_revenue(
        t, sales.is_completed(rules) & F.col("customer_id").isNotNull(),
        ("customer_id", "shipping_cost"), rules)
    per_customer = o.groupBy("customer_id").agg(
        F.count("*").alias("orders"), F.sum("shipping_cost").alias("shipping"),
        F.sum("revenue").alias("revenue"))
    j = per_customer.join(staged_country(t.customers, rules), "customer_id")
    out = j.groupBy("country").agg(
        F.sum("orders").alias("orders"), F.sum("shipping").alias("shipping"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
    return out.withColumn("shipping_pct", pct(F.col("shipping"), F.col("revenue")))


def cancellation_trend(t: StoreTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Monthly share of orders cancelled or refunded, per payment method."""
    o = sales.unique_orders(t.orders, None, ("order_date", "status", "payment_method"))
    o = o.where(F.col("order_date").isNotNull())
    out = o.groupBy(month_of("order_date").alias("month"), "payment_method").agg(
        F.count("*").alias("orders"),
        F.count_if(sales.is_cancelled(rules)).alias("cancelled"))
    return out.withColumn("cancelled_pct", pct(F.col("cancelled"), F.col("orders")))


def revenue_cube(t: StoreTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Completed revenue and distinct orders by country, channel and category, every subtotal.

    ``level`` is the bit mask of rolled-up columns (4 country, 2 channel, 1 category).
    An order belongs to one customer, so distinct orders add up across customers:
    figures are summed per customer (and category) first, then joined to customers and
    cubed.  That keeps a high-volume customer to a handful of rows before any join.
    """
    lines = sales.completed_lines(t.orders, t.order_items, ("customer_id",), rules)
    lines = sales.lines_with_products(lines, t.products, ("category_clean",), rules)
    lines = lines.where(F.col("customer_id").isNotNull())
    per_cat = lines.groupBy("customer_id", "category_clean").agg(
        F.sum("net").alias("revenue"), F.count_distinct("order_id").alias("orders"))
    per_cust = lines.groupBy("customer_id").agg(
        F.sum("net").alias("revenue"), F.count_distinct("order_id").alias("orders"))
    dims = staged_country(t.customers, rules)
    by_cat = per_cat.join(dims, "customer_id").cube("country", "acquisition_channel", "category_clean") \
        .agg(F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders"),
             F.grouping_id().alias("level"))
    by_cat = by_cat.where(F.col("level") % 2 == 0)
    by_cust = per_cust.join(dims, "customer_id").cube("country", "acquisition_channel") \
        .agg(F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders"),
             F.grouping_id().alias("gid"))
    by_cust = by_cust.select("country", "acquisition_channel",
                             F.lit(None).cast("string").alias("category_clean"),
                             "revenue", "orders", (F.col("gid") * 2 + 1).alias("level"))
    cols = ["country", "acquisition_channel", "category_clean", "level", "revenue", "orders"]
    return by_cat.select(*cols).unionByName(by_cust.select(*cols)).select(
        "country", "acquisition_channel", "category_clean", F.col("level").cast("int"), "revenue",
        F.col("orders").cast("long"))
