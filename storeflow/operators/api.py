"""The answers the store's API serves: top products and revenue by acquisition channel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeflow.model import DEFAULT_RULES, Rules
from storeflow.operators.reports import ltv_by_channel, product_revenue_margin
from storeflow.sources.tables import StoreTables


def top_products(t: StoreTables, n: int = 10, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The ``n`` product names with the most completed revenue.

    Sorted by revenue descending (NULL after all values), ties by name (NULL last).
    Planned as one top-k (``TakeOrderedAndProject``): no global sort of all names.
    """
    return product_revenue_margin(t, rules).select("product_name", "revenue").orderBy(
        F.col("revenue").desc_nulls_last(), F.col("product_name").asc_nulls_last()).limit(n)


def revenue_by_channel(t: StoreTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Completed revenue per raw acquisition channel, largest first (NULL last), ties by channel."""
    return ltv_by_channel(t, rules).select("acquisition_channel", "revenue").orderBy(
        F.col("revenue").desc_nulls_last(), F.col("acquisition_channel").asc_nulls_last())


def revenue_for_channel(t: StoreTables, channel: str | None = "Referidos",
                        rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``revenue_by_channel`` for one exact channel name; empty or missing means all.

    A channel without buyers gives an empty frame (the caller reports not found).
    The filter is pushed below the aggregation to the customers scan.
    """
    out = revenue_by_channel(t, rules)
    if channel:
        out = out.where(F.col("acquisition_channel") == F.lit(channel))
    return out
