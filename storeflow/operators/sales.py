"""The sales frames every report starts from.

Orders and lines are re-sent verbatim now and then, so each key is kept once.  That takes one
shuffle of the lines by their own key, and another by ``order_id`` brings them to their orders
or sums them per order.  Dimension tables (products, campaigns) are joined by broadcast when
they pass a size check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.functions.dates import parse_date
from storeflow.functions.money import line_margin, line_net
from storeflow.model import DEFAULT_RULES, Rules
from storeflow.operators.staging import stage_products, staged_country
from storeflow.sources.tables import StoreTables

# A dimension is broadcast only when it has at most this many rows.  The store's
# catalogue tops out at 200,000 products and 2,000 campaigns.
BROADCAST_MAX_ROWS = 250_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (stops reading after max_rows + 1).

    Asked anew each time, as a table may have grown since.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def join_dimension(fact: DataFrame, dim: DataFrame, on: str | Sequence[str],
                   how: str = "inner", max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join a fact frame to a dimension, broadcasting the dimension if it is small enough.

    Beyond the size bound the join is left to the planner (sort-merge with adaptive
    skew splitting), so a hot key such as a best-selling product cannot stall a task.
    """
    side = F.broadcast(dim) if fits_broadcast(dim, max_rows) else dim
    return fact.join(side, on, how)


def is_completed(rules: Rules = DEFAULT_RULES) -> Column:
    """Order status exactly equal to the completed status (case and spaces matter)."""
    return F.col("status") == F.lit(rules.completed_status)


def is_cancelled(rules: Rules = DEFAULT_RULES) -> Column:
    """Order status exactly one of the cancelled or refunded statuses."""
    return F.col("status").isin(*rules.cancelled_statuses)


def unique_orders(orders: DataFrame, where: Column | None = None,
                  columns: Sequence[str] | None = None, typed_date: bool = True) -> DataFrame:
    """Orders with each ``order_id`` once, optionally filtered and projected first.

    Filtering before the deduplication is exact (re-sent rows are identical) and lets
    the predicate reach the Parquet scan.  ``order_date`` becomes a strict date.
    """
    o = orders if where is None else orders.where(where)
    if columns is not None:
        o = o.select(*dict.fromkeys(["order_id", *columns]))
    # Rows sharing an order_id are identical copies, so keeping one row per order_id is
    # exact.  The deduplication is an aggregate on order_id: each task drops its own
    # copies before the shuffle, so an order re-sent a huge number of times never
    # floods one task, and the result is partitioned by order_id for the joins on it.
    o = o.dropDuplicates(["order_id"])
    if typed_date and "order_date" in o.columns:
        o = o.withColumn("order_date", parse_date("order_date"))
    return o


def completed_orders(orders: DataFrame, columns: Sequence[str] | None = None,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Completed orders, each once."""
    return unique_orders(orders, is_completed(rules), columns)


LINE_COLUMNS = ("order_item_id", "order_id", "product_id", "quantity", "unit_price", "discount_pct")


def unique_lines(order_items: DataFrame) -> DataFrame:
    """Order lines with each ``order_item_id`` once and a ``net`` column.

    Re-sent lines are identical copies, so one row per line key is exact.  Each task
    drops its own copies before the shuffle on the line key, so a line sent a huge
    number of times does not land whole in one task, and the later join on order_id
    stays free for adaptive skew splitting of a very large order.
    """
    lines = order_items.select(*LINE_COLUMNS).dropDuplicates(["order_item_id"])
    return lines.withColumn("net", line_net())


def order_lines(orders_once: DataFrame, order_items: DataFrame) -> DataFrame:
    """Lines joined to their (deduplicated) order; lines of unknown orders drop."""
    return unique_lines(order_items).join(orders_once, "order_id")


def completed_lines(orders: DataFrame, order_items: DataFrame,
                    order_columns: Sequence[str] = ("customer_id", "order_date"),
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Lines of completed orders, each once, with their order's columns and ``net``."""
    return order_lines(completed_orders(orders, order_columns, rules), order_items)


def order_revenue(order_items: DataFrame) -> DataFrame:
    """``order_id, revenue, n_lines``: sum of non-NULL line nets per order (NULL if all NULL).

    Computed from the lines alone and left partitioned by order_id, as orders are.
    """
    return unique_lines(order_items).groupBy("order_id").agg(
        F.sum("net").alias("revenue"), F.count("*").alias("n_lines"))


def product_dimension(products: DataFrame, columns: Sequence[str],
                      rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Staged product columns for joining to lines."""
    return stage_products(products, rules).select("product_id", *columns)


def lines_with_products(lines: DataFrame, products: DataFrame,
                        columns: Sequence[str] = ("category_clean",),
                        rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Lines joined to staged products; lines of unknown products drop."""
    return join_dimension(lines, product_dimension(products, columns, rules), "product_id")


def with_margin(lines_and_cost: DataFrame) -> DataFrame:
    """Adds ``margin`` = net - quantity x staged unit cost (expects ``unit_cost``)."""
    return lines_and_cost.withColumn("margin", line_margin())


def join_spread(rows: DataFrame, other: DataFrame, on: str, row_key: str) -> DataFrame:
    """Left join that keeps every row and spreads those without a key over all tasks.

    A NULL key matches nothing, yet a plain join would send all such rows to one task.  A hot
    key is split by adaptive execution.  ``row_key`` names a column that differs between rows.
    """
    spread = F.when(F.col(on).isNull(), F.pmod(F.hash(row_key), F.lit(9999)) + 1).otherwise(0)
    return rows.withColumn("_spread", spread).join(other.withColumn("_spread", F.lit(0)), [on, "_spread"], "left").drop(
        "_spread")


def sales_mart(t: StoreTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every order line once, whatever its order's status, with all that reports group by.

    Attributes of an unknown order, product, customer or campaign are NULL.  Customers and
    campaigns join the orders, of which there are fewer than lines.
    """
    customers = staged_country(t.customers, rules)
    campaigns = t.campaigns.select("campaign_id", F.col("channel").alias("campaign_channel"))
    orders = unique_orders(t.orders, columns=("customer_id", "campaign_id", "order_date", "status", "payment_method"))
    orders = join_spread(orders, customers, "customer_id", "order_id")
    orders = join_dimension(orders, campaigns, "campaign_id", "left")
    products = product_dimension(t.products, ("product_name", "category_clean", "unit_cost"), rules)
    lines = join_spread(unique_lines(t.order_items).withColumnRenamed("unit_price", "charged"), orders, "order_id",
                        "order_item_id")
    return with_margin(join_dimension(lines, products, "product_id", "left")).select(
        "order_item_id", "order_id", "product_id", "customer_id", "campaign_id", "order_date", "status",
        F.coalesce(is_completed(rules), F.lit(False)).alias("completed"), "payment_method", "product_name",
        "category_clean", "country", "acquisition_channel", "campaign_channel", "quantity", "net", "margin")
