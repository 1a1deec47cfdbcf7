"""The monthly category revenue report, kept current while orders and lines arrive as streams.

A line may arrive before or after its order, and orders may be dated long before
earlier arrivals, so no event-time watermark is used and no row is dropped for
lateness.  What has arrived is kept as Parquet files in the checkpoint, not in
streaming state, which would hold every order and line in the executors' memory for ever:

* a micro-batch stores its completed orders and its lines, each key once, without
  those that earlier batches stored (re-sent copies are identical);
* new lines meet all stored orders and new orders meet the earlier lines, so each pair is
  matched once, whichever arrives first.  The files are laid out by order_id: as ids rise
  with arrival, a batch reads few of the earlier ones;
* the matched lines are summed per (month, category) and written to the epoch's own
  folder.  The report is the sum over epochs, which is additive and exact.

A batch repeated after a failure ignores and replaces what it had written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storeflow.functions.dates import month_of, parse_date
from storeflow.functions.money import line_net
from storeflow.model import DEFAULT_RULES, Rules
from storeflow.operators import sales
from storeflow.sources.tables import read_or_empty

# What is stored of each stream, by the key that is kept once.
ARRIVED = {
    "order_id": "order_id bigint, month string",
    "order_item_id": "order_item_id bigint, order_id bigint, product_id bigint, net double",
}


def arrivals(orders: DataFrame, order_items: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Completed orders and all lines in one stream; ``key`` names the stream a row is from."""
    o = orders.where(sales.is_completed(rules)).select(
        F.lit("order_id").alias("key"), "order_id", month_of(parse_date("order_date")).alias("month"))
    li = order_items.select(
        F.lit("order_item_id").alias("key"), "order_item_id", "order_id", "product_id", line_net().alias("net"))
    return li.unionByName(o, allowMissingColumns=True).where(F.col("order_id").isNotNull())


def stream_monthly_category_revenue(orders: DataFrame, order_items: DataFrame, products: DataFrame,
                                    sink_path: str, checkpoint: str, available_now: bool = True,
                                    rules: Rules = DEFAULT_RULES) -> StreamingQuery:
    """Maintain per-epoch (month, category) revenue deltas from the order and line streams."""
    categories = sales.product_dimension(products, ("category_clean",), rules)

    def write(batch: DataFrame, epoch_id: int) -> None:
        near = F.lit(True)
        if epoch_id:
            near = F.col("order_id").between(*batch.agg(F.min("order_id"), F.max("order_id")).first())

        def arrived(key: str, epochs) -> DataFrame:
            stored = read_or_empty(batch.sparkSession, f"{checkpoint}/arrived/{key}", f"{ARRIVED[key]}, epoch bigint")
            return stored.where(epochs & near).drop("epoch")

        earlier, now = F.col("epoch") < epoch_id, F.col("epoch") == epoch_id
        for key in ARRIVED:
            columns = [c.split()[0] for c in ARRIVED[key].split(", ")]
            fresh = batch.where(F.col("key") == key).select(*columns).dropDuplicates([key])
            if epoch_id:
                known = arrived(key, earlier).select(F.col(key).alias("known"))
                fresh = fresh.join(known, F.col(key).eqNullSafe(F.col("known")), "left_anti")
            fresh.repartitionByRange("order_id").sortWithinPartitions("order_id").write.mode("overwrite").parquet(
                f"{checkpoint}/arrived/{key}/epoch={epoch_id}")

        matched = arrived("order_item_id", now).join(arrived("order_id", earlier | now), "order_id")
        if epoch_id:
            matched = matched.unionByName(arrived("order_item_id", earlier).join(arrived("order_id", now), "order_id"))
        # Summed per product first, so a best seller adds few rows to the join.
        per_product = matched.groupBy("month", "product_id").agg(F.sum("net").alias("net"))
        delta = sales.join_dimension(per_product, categories, "product_id").groupBy("month", "category_clean").agg(
            F.sum("net").alias("revenue"))
        delta.write.mode("overwrite").parquet(f"{sink_path}/epoch={epoch_id}")

    writer = arrivals(orders, order_items, rules).writeStream.foreachBatch(write).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_report(spark: SparkSession, sink_path: str) -> DataFrame:
    """The report now: revenue per (month, category) summed over all epochs' deltas."""
    deltas = spark.read.parquet(sink_path)
    return deltas.groupBy("month", "category_clean").agg(F.sum("revenue").alias("revenue"))
