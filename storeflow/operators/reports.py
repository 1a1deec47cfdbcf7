"""The ten KPI reports of the store.

Shared terms: each order and line key counts once; a completed order has status
exactly 'Completado'; the net of a line is quantity x charged price x
(1 - discount_pct / 100), NULL when a factor is NULL; dates are strict yyyy-MM-dd.
Aggregations run as partial (map-side) plus final hash aggregates, and every
per-customer or per-campaign figure is summed before it meets its dimension, so a
customer or campaign holding a large share of the orders adds rows to no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeflow.functions.dates import month_of
from storeflow.functions.money import pct
from storeflow.model import DEFAULT_RULES, Rules
from storeflow.operators import sales
from storeflow.operators.staging import rating_valid, staged_country
from storeflow.sources.tables import StoreTables


def _completed_lines(t: StoreTables, columns: Sequence[str], rules: Rules) -> DataFrame:
    if t.order_lines is None:
        return sales.completed_lines(t.orders, t.order_items, columns, rules)
    return t.order_lines.where(sales.is_completed(rules)).select("order_id", "product_id", "quantity", "net", *columns)


def with_order_lines(t: StoreTables, path: str) -> StoreTables:
    """``t`` with its order lines matched to their orders once, in files under ``path``, for several reports."""
    orders = sales.unique_orders(
        t.orders, columns=("customer_id", "campaign_id", "order_date", "status", "payment_method"))
    lines = sales.order_lines(orders, t.order_items).drop("order_item_id", "unit_price", "discount_pct")
    lines.write.option("compression", "zstd").parquet(path)
    return t.replace(order_lines=lines.sparkSession.read.schema(lines.schema).parquet(path))


def monthly_category_revenue(t: StoreTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Completed revenue per 'yyyy-MM' and clean category; months without sales are absent.

    A NULL date forms a NULL month.  Lines of unknown orders or products drop.
    """
    lines = _completed_lines(t, ("order_date",), rules)
    lines = sales.lines_with_products(lines, t.products, ("category_clean",), rules)
    return lines.groupBy(month_of("order_date").alias("month"), "category_clean").agg(
        F.sum("net").alias("revenue"))


def _product_sales(t: StoreTables, rules: Rules, columns=("product_name",)) -> DataFrame:
    lines = _completed_lines(t, (), rules)
    lines = sales.lines_with_products(lines, t.products, (*columns, "unit_cost"), rules)
    return sales.with_margin(lines)


def product_revenue_margin(t: StoreTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Completed revenue, margin and margin % per product name, best sellers first.

    Products sharing a name merge; the margin uses the staged (possibly estimated)
    cost.  Sorted by revenue descending (NULL last), ties by name.
    """
    agg = _product_sales(t, rules).groupBy("product_name").agg(
        F.sum("net").alias("revenue"), F.sum("margin").alias("margin"))
    return agg.select(
        "product_name", "revenue", pct(F.col("margin"), F.col("revenue")).alias("margin_pct"),
        "margin",
    ).orderBy(F.col("revenue").desc_nulls_last(), F.col("product_name").asc_nulls_last())


def _customer_order_values(t: StoreTables, rules: Rules) -> DataFrame:
    """Per customer: sum and count of non-NULL completed order values (orders with lines)."""
    lines = _completed_lines(t, ("customer_id",), rules)
    per_order = lines.groupBy("order_id", "customer_id").agg(F.sum("net").alias("value"))
    return per_order.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.sum("value").alias("value_sum"), F.count("value").alias("value_n"))


def aov_by_country(t: StoreTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Average completed order value per clean customer country, ascending.

    Only completed orders with lines and a known customer count.  The mean is taken
    over non-NULL order values: sums and counts are added per customer first, then
    per country, which equals the mean over orders.
    """
    per_customer = _customer_order_values(t, rules)
    joined = per_customer.join(staged_country(t.customers, rules), "customer_id")
    out = joined.groupBy("country").agg(
        F.try_divide(F.sum("value_sum"), F.sum("value_n").cast("double")).alias("aov"))
    return out.orderBy(F.col("aov").asc_nulls_first(), F.col("country").asc_nulls_first())


def _buyer_revenue(t: StoreTables, rules: Rules) -> DataFrame:
    lines = _completed_lines(t, ("customer_id",), rules)
    return lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.sum("net").alias("revenue"))


def ltv_by_channel(t: StoreTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Buyers, completed revenue and mean revenue per buyer, per raw acquisition channel.

    A buyer is a known customer with at least one line of a completed order.
    """
    buyers = _buyer_revenue(t, rules).join(
        t.customers.select("customer_id", "acquisition_channel"), "customer_id")
    return buyers.groupBy("acquisition_channel").agg(
        F.count("*").alias("customers"), F.sum("revenue").alias("revenue"),
        F.avg("revenue").alias("ltv"))


def campaign_revenue(t: StoreTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``campaign_id, revenue, orders``: completed net revenue and orders per carried campaign."""
    lines = _completed_lines(t, ("campaign_id",), rules)
    return lines.where(F.col("campaign_id").isNotNull()).groupBy("campaign_id").agg(
        F.sum("net").alias("revenue"))


def campaign_roi(t: StoreTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Completed revenue attributed to each campaign and its return on budget.

    Attribution is by the order's campaign_id only.  Relaunches (same name, channel and
    budget) merge, with the budget counted once.  No sales gives revenue 0; a NULL or
    zero budget gives a NULL return.
    """
    rev = campaign_revenue(t, rules)
    camps = t.campaigns.select("campaign_id", "campaign_name", "channel", "budget_usd")
    joined = camps.join(rev, "campaign_id", "left")
    out = joined.groupBy("campaign_name", "channel", "budget_usd").agg(
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
    return out.select(
        "campaign_name", "channel", "budget_usd", "revenue",
        pct(F.col("revenue") - F.col("budget_usd"), F.col("budget_usd")).alias("roi_pct"))


def repeat_purchase_rate(t: StoreTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row: buyers, repeat buyers (2+ completed orders), one-time buyers and repeat %.

    Reads orders alone, so orders without lines count; unknown customers count too.
    """
    orders = sales.completed_orders(t.orders, ("customer_id",), rules)
    per_customer = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count("*").alias("n"))
    out = per_customer.agg(
        F.count("*").alias("customers"),
        F.count_if(F.col("n") >= 2).alias("repeat_customers"),
        F.count_if(F.col("n") == 1).alias("one_time_customers"))
    return out.withColumn(
        "repeat_pct", pct(F.col("repeat_customers"), F.col("customers")))


def weekday_name(date_col: str, rules: Rules = DEFAULT_RULES):
    """Weekday label of a date (Sunday first), NULL for a NULL date."""
    names = F.array(*[F.lit(n) for n in rules.weekday_names])
    return F.try_element_at(names, F.dayofweek(date_col))


def seasonality(t: StoreTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Completed revenue by month of year ('01'-'12') and weekday, years pooled.

    Products are not joined, so lines of unknown products count.  A NULL date is one
    row with NULL in both columns.
    """
    lines = _completed_lines(t, ("order_date",), rules)
    return lines.groupBy(
        F.date_format("order_date", "MM").alias("month_of_year"),
        weekday_name("order_date", rules).alias("weekday"),
    ).agg(F.sum("net").alias("revenue"))


def product_rating_sales(t: StoreTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per known product id with completed lines and a valid review: units and valid ratings.

    Both sides are aggregated per product before they are joined, so the best seller
    adds one row, not one per line, to the join.
    """
    lines = _completed_lines(t, (), rules)
    units = lines.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    reviews = t.reviews.where(rating_valid(rules=rules)).groupBy("product_id").agg(
        F.count("rating").alias("review_count"), F.avg("rating").alias("avg_rating"))
    products = t.products.select("product_id", "product_name")
    joined = sales.join_dimension(units.join(reviews, "product_id"), products, "product_id")
    return joined.select("product_id", "product_name", "units", "review_count", "avg_rating")


def rating_vs_sales(t: StoreTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Units sold against count and mean of valid ratings, per product with both."""
    return product_rating_sales(t, rules).drop("product_id")


def cancellation_rate(t: StoreTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Share of order lines cancelled or refunded per payment method and clean category.

    All statuses count in the denominator; lines, not orders, are counted.  Groups with
    no cancelled line or a NULL key are left out.
    """
    paid = F.col("payment_method").isNotNull()
    if t.order_lines is None:
        orders = sales.unique_orders(t.orders, paid, ("status", "payment_method"), typed_date=False)
        lines = sales.order_lines(orders, t.order_items)
    else:
        lines = t.order_lines.where(paid)
    lines = sales.lines_with_products(lines, t.products, ("category_clean",), rules)
    out = lines.where(F.col("category_clean").isNotNull()).groupBy(
        "payment_method", "category_clean").agg(
        F.count("*").alias("total_lines"),
        F.count_if(sales.is_cancelled(rules)).alias("cancelled_lines"))
    return out.where(F.col("cancelled_lines") > 0).withColumn(
        "cancelled_pct", pct(F.col("cancelled_lines"), F.col("total_lines")))


def completed_order_count(t: StoreTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row: the number of distinct completed order ids, with or without lines."""
    return t.orders.where(sales.is_completed(rules)).agg(
        F.count_distinct("order_id").alias("completed_orders"))


REPORTS = {
    "monthly_category_revenue": monthly_category_revenue,
    "product_revenue_margin": product_revenue_margin,
    "aov_by_country": aov_by_country,
    "ltv_by_channel": ltv_by_channel,
    "campaign_roi": campaign_roi,
    "repeat_purchase_rate": repeat_purchase_rate,
    "seasonality": seasonality,
    "rating_vs_sales": rating_vs_sales,
    "cancellation_rate": cancellation_rate,
    "completed_order_count": completed_order_count,
}
