"""Structured Streaming loads of arriving order, line and review files.

Every query keeps its progress in a checkpoint on shared storage, so a restart reads
only unseen files, and writes through an exactly-once sink: the file sink's commit
log, or ``foreachBatch`` writing each micro-batch to a folder named after its epoch
(a retried epoch rewrites its own folder).  No row is dropped for lateness: there is
no event-time watermark, because order dates may lie months before earlier arrivals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storeflow import model
from storeflow.functions.dates import parse_date
from storeflow.operators.staging import stage_reviews
from storeflow.sources.tables import read_or_empty

ORDERS_PER_RANGE = 1_000_000
LOADED_ORDER = ("order_id bigint, customer_id bigint, order_date date, status string, "
                "epoch bigint, id_range bigint")


def file_stream(spark: SparkSession, source_dir: str, table: str, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files of one store table arriving in ``source_dir``.

    ``glob`` selects what belongs to the table inside a shared landing folder, by default
    ``<table>*.parquet``: files, or folders of files with any names.  The declared schema is
    applied, never inferred.
    """
    reader = spark.readStream.schema(model.RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir.rstrip('/')}/{glob or f'{table}*.parquet'}")


def run_until_caught_up(query: StreamingQuery) -> None:
    """Block until an ``availableNow`` query has processed all input, surfacing failures."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def loaded_orders(spark: SparkSession, sink_path: str) -> DataFrame:
    """The orders that ``stream_new_orders`` has stored, with the batch and id range of each."""
    return read_or_empty(spark, sink_path, LOADED_ORDER)


def stream_new_orders(orders: DataFrame, sink_path: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Load arriving orders into an order store, each order_id once across restarts.

    The store itself tells which orders are known, so the stream keeps no state that would grow
    with every order.  It is laid out by batch and range of order_id.  As ids rise with
    arrival, a batch meets few ranges, and only their keys are read to find re-sent copies.  A
    batch repeated after a failure ignores and replaces what it had written.
    """
    typed = orders.select(
        "order_id", "customer_id", parse_date("order_date").alias("order_date"), "status",
        F.floor(F.col("order_id") / ORDERS_PER_RANGE).alias("id_range"))

    def store(batch: DataFrame, epoch_id: int) -> None:
        ranges = [r.id_range for r in batch.select("id_range").distinct().collect()]
        known = loaded_orders(batch.sparkSession, sink_path).where(
            (F.col("epoch") < epoch_id) & F.col("id_range").isin(ranges))
        fresh = batch.dropDuplicates(["order_id"]).join(known.select("order_id"), "order_id", "left_anti")
        # Neighbouring ids in one task: few files for each range, however many tasks write.
        fresh.repartitionByRange("order_id").write.partitionBy("id_range").mode("overwrite").parquet(
            f"{sink_path}/epoch={epoch_id}")

    writer = typed.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_stage_reviews(reviews: DataFrame, sink_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Flag and store arriving reviews; invalid ratings are marked, never dropped."""
    staged = stage_reviews(reviews)
    writer = staged.writeStream.format("parquet").option("path", sink_path) \
        .option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def epoch_writer(sink_path: str):
    """``foreachBatch`` function writing each micro-batch to its own ``epoch=<id>`` folder."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_path}/epoch={epoch_id}")
    return write


def stream_daily_status_counts(orders: DataFrame, sink_path: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Running count of distinct orders per order day and status.

    Update mode emits only the (day, status) counts that changed in a micro-batch;
    each epoch's changes are written to their own folder, and ``latest_counts`` reads
    the newest count per key.
    """
    typed = orders.select("order_id", parse_date("order_date").alias("order_date"), "status")
    counts = typed.dropDuplicates(["order_id"]).groupBy("order_date", "status").agg(
        F.count("*").alias("orders"))
    writer = counts.writeStream.outputMode("update").foreachBatch(epoch_writer(sink_path)) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_counts(spark: SparkSession, sink_path: str) -> DataFrame:
    """The current result of ``stream_daily_status_counts``: newest count per (day, status)."""
    log = spark.read.parquet(sink_path)
    return log.groupBy("order_date", "status").agg(F.max_by("orders", "epoch").alias("orders"))
