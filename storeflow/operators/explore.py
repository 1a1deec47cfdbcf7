"""Exploratory statistics: rankings, box-plot figures and interquartile outliers.

Catalogue prices are bounded by the catalogue size, so their exact percentiles use
Spark's ``percentile``.  Order values grow with the data, so their fences come from
the distributed exact order statistics in ``storeflow.functions.quantiles``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeflow.functions.quantiles import exact_percentiles, join_groups
from storeflow.model import DEFAULT_RULES, Rules
from storeflow.operators import sales
from storeflow.operators.reports import aov_by_country
from storeflow.operators.staging import stage_products
from storeflow.sources.tables import StoreTables
from storeflow.functions.rows import attach_row

IQR_K = 1.5


def aov_ranking(t: StoreTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Countries ranked 1..n by average order value, highest first; ties by country descending.

    NULL values rank last.  The input has one row per country, so the single window
    partition is bounded by the number of countries.
    """
    aov = aov_by_country(t, rules)
    w = Window.orderBy(F.col("aov").desc_nulls_last(), F.col("country").desc_nulls_last())
    return aov.select(F.row_number().over(w).alias("rank"), "country", "aov")


def _fence_columns(q1: str = "q1", q3: str = "q3", k: float = IQR_K):
    iqr = F.col(q3) - F.col(q1)
    return [(F.col(q1) - F.lit(k) * iqr).alias("lower_fence"),
            (F.col(q3) + F.lit(k) * iqr).alias("upper_fence")]


def box_stats(df: DataFrame, col: str, by: Sequence[str] = (), k: float = IQR_K) -> DataFrame:
    """Box-plot figures of a bounded numeric column, per group.

    ``n, q1, median, q3, iqr, lower_fence, upper_fence, lower_whisker, upper_whisker``:
    linear-interpolated quartiles, fences at k x IQR, and whiskers as the extreme
    values inside the fences.  NULLs are skipped.
    """
    by = list(by)
    vals = df.where(F.col(col).isNotNull()).select(*by, F.col(col).alias("_x"))
    q = vals.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.percentile("_x", [0.25, 0.5, 0.75]).alias("_q"))
    q = q.select(*by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                 F.col("_q")[2].alias("q3"))
    q = q.select("*", (F.col("q3") - F.col("q1")).alias("iqr"), *_fence_columns(k=k))
    joined = join_groups(vals, q.select(*by, "lower_fence", "upper_fence"), by)
    whiskers = joined.groupBy(*by).agg(
        F.min(F.when(F.col("_x") >= F.col("lower_fence"), F.col("_x"))).alias("lower_whisker"),
        F.max(F.when(F.col("_x") <= F.col("upper_fence"), F.col("_x"))).alias("upper_whisker"))
    out = join_groups(q, whiskers, by)
    return out


def price_box_stats(t: StoreTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Box-plot figures of catalogue list prices (one row)."""
    return box_stats(t.products, "unit_price").drop("n")


def category_price_box_stats(t: StoreTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Box-plot figures of list prices per clean category (NULL its own group)."""
    staged = stage_products(t.products, rules)
    return box_stats(staged, "unit_price", ["category_clean"]).select(
        "category_clean", F.col("n").alias("n_products"), "q1", "median", "q3",
        "lower_fence", "upper_fence", "lower_whisker", "upper_whisker")


def iqr_outliers(df: DataFrame, col: str, fences: DataFrame) -> DataFrame:
    """Rows of ``df`` strictly outside a one-row frame of ``lower_fence, upper_fence``."""
    joined = attach_row(df, fences.select("lower_fence", "upper_fence"))
    return joined.where((F.col(col) < F.col("lower_fence")) | (F.col(col) > F.col("upper_fence"))) \
        .drop("lower_fence", "upper_fence")


def price_outliers(t: StoreTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Catalogue products whose list price lies strictly outside the 1.5 x IQR fences."""
    staged = stage_products(t.products, rules).select(
        "product_id", "product_name", "category_clean", "unit_price")
    priced = staged.where(F.col("unit_price").isNotNull())
    q = priced.agg(F.percentile("unit_price", [0.25, 0.75]).alias("_q")).select(
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))
    return iqr_outliers(priced, "unit_price", q.select(*_fence_columns()))


def approx_price_outliers(t: StoreTables, rules: Rules = DEFAULT_RULES,
                          accuracy: int = 10_000) -> DataFrame:
    """Price outliers from sketched quartiles, for catalogues too large for exact ones.

    ``percentile_approx`` has rank error at most 1 / accuracy; with the default that is
    well inside the 1% error allowed for fences of this report.
    """
    staged = stage_products(t.products, rules).select(
        "product_id", "product_name", "category_clean", "unit_price")
    priced = staged.where(F.col("unit_price").isNotNull())
    q = priced.agg(F.percentile_approx("unit_price", [0.25, 0.75], accuracy).alias("_q")).select(
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))
    return iqr_outliers(priced, "unit_price", q.select(*_fence_columns()))


def completed_order_values(t: StoreTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``order_id, customer_id, order_value`` of completed orders with a non-NULL value."""
    lines = sales.completed_lines(t.orders, t.order_items, ("customer_id",), rules)
    vals = lines.groupBy("order_id", "customer_id").agg(F.sum("net").alias("order_value"))
    return vals.where(F.col("order_value").isNotNull())


def order_value_outliers(t: StoreTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Completed orders whose value lies strictly outside the 1.5 x IQR fences of all values.

    Order values grow with the data, so the quartiles are exact distributed order
    statistics rather than one buffer of all values.
    """
    vals = completed_order_values(t, rules)
    q = exact_percentiles(vals, "order_value", [0.25, 0.75], names=["q1", "q3"])
    return iqr_outliers(vals, "order_value", q.select(*_fence_columns()))
