"""Deduplicating the order feeds, which re-send rows verbatim."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow import model
from storeflow.sources.ingest import once
from storeflow.sources.tables import StoreTables


def feed_key_stats(df: DataFrame, key: str) -> DataFrame:
    """``rows_in, distinct_keys, repeated_keys`` of a feed in one aggregation pass."""
    per_key = df.groupBy(key).agg(F.count("*").alias("n"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows_in"),
        F.count("*").alias("distinct_keys"),
        F.count_if(F.col("n") > 1).alias("repeated_keys"))


def dedupe_order_feed(spark: SparkSession, t: StoreTables, out_dir: str) -> DataFrame:
    """Write shop_orders and order_items with each key once; other rows untouched.

    Orphans and bad values are kept.  Returns ``table_name, rows_in, rows_out,
    repeated_keys`` with rows_out read back from the written tables.
    """
    feeds = {model.ORDERS: t.orders, model.ORDER_ITEMS: t.order_items}
    results = []
    for table, df in feeds.items():
        key = model.KEYS[table]
        path = f"{out_dir}/{table}"
        once(df, table).write.mode("overwrite").parquet(path)
        stats = feed_key_stats(df, key).first()
        results.append((table, stats["rows_in"], spark.read.parquet(path).count(),
                        stats["repeated_keys"]))
    return spark.createDataFrame(
        results, "table_name string, rows_in bigint, rows_out bigint, repeated_keys bigint")
