"""Sketch-based reports for dashboards at scale.

HyperLogLog++ (``approx_count_distinct``) and Greenwald-Khanna quantile sketches
(``percentile_approx``) merge per partition, so each group is reduced map-side to a
fixed-size sketch: no group's values are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeflow.functions.dates import month_of, parse_date
from storeflow.model import DEFAULT_RULES, Rules
from storeflow.operators import sales
from storeflow.operators.explore import completed_order_values
from storeflow.operators.staging import staged_country
from storeflow.sources.tables import StoreTables

# Relative standard deviation of the distinct-count sketch; 1% keeps estimates well
# within a 5% error band.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_buyers_by_month(t: StoreTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Estimated distinct buying customers per month of dated completed orders."""
    o = t.orders.where(sales.is_completed(rules) & F.col("customer_id").isNotNull()).select(
        "customer_id", month_of(parse_date("order_date")).alias("month"))
    return o.where(F.col("month").isNotNull()).groupBy("month").agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("buyers_estimate"))


def approx_line_price_quantiles(t: StoreTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Line count and sketched p25, p50, p75, p95 of charged prices, per clean category."""
    lines = sales.completed_lines(t.orders, t.order_items, (), rules)
    lines = sales.lines_with_products(lines, t.products, ("category_clean",), rules)
    q = lines.where(F.col("unit_price").isNotNull()).groupBy("category_clean").agg(
        F.count("*").alias("lines"),
        F.percentile_approx("unit_price", [0.25, 0.5, 0.75, 0.95], QUANTILE_ACCURACY).alias("q"))
    return q.select("category_clean", "lines",
                    *[F.col("q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p95"])])


def approx_order_value_median_by_country(t: StoreTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Number of completed order values and their sketched median, per clean customer country."""
    vals = completed_order_values(t, rules).where(F.col("customer_id").isNotNull())
    j = vals.join(staged_country(t.customers, rules), "customer_id")
    return j.groupBy("country").agg(
        F.count("*").alias("orders"),
        F.percentile_approx("order_value", 0.5, QUANTILE_ACCURACY).alias("median_estimate"))
