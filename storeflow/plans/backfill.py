"""Orders that a load by high-water mark never reads, found and stored afterwards.

The load reads orders dated after its mark, the latest date it has seen.  An order that arrives
later than others but is dated before them, or whose date text is malformed, is skipped by
every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.functions.running import RANGE_ROWS, aggregate_before
from storeflow.operators import sales
from storeflow.plans.incremental import stored_orders


def missed_orders(orders: DataFrame, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Orders without a valid date, or dated before an order of smaller order_id (arrival order).

    ``mark`` is the latest valid date among the orders before, NULL without one; ``days_late``
    counts from the order's own date to it.  An order dated on its mark's day is not missed.
    """
    once = sales.unique_orders(orders, columns=("customer_id", "order_date", "status"))
    marked = aggregate_before(once, "order_id", "order_date", "max", "mark", range_rows)
    return marked.where(F.col("order_date").isNull() | (F.col("order_date") < F.col("mark"))).select(
        "order_id", "customer_id", "order_date", "status", "mark", F.datediff("mark", "order_date").alias("days_late"))


def backfill_missed_orders(spark: SparkSession, orders: DataFrame, sink_path: str, report_path: str) -> DataFrame:
    """Add the missed orders to the order store at ``sink_path``; returns all of them.

    The list of missed orders replaces the one at ``report_path``.  Only orders that the store
    does not hold yet are appended, whichever run stored them, so a rerun adds none twice.
    """
    missed_orders(orders).write.mode("overwrite").parquet(report_path)
    missed = spark.read.parquet(report_path)
    fresh = missed.select("order_id", "customer_id", "order_date", "status").join(
        stored_orders(spark, sink_path).select("order_id"), "order_id", "left_anti")
    fresh.write.mode("append").parquet(f"{sink_path}/from_mark=backfill")
    return missed
