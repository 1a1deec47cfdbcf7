"""Monthly rating trend per product, kept current from the review stream.

Each arriving review updates the figures of its (product, review month) cell: all
reviews, valid ratings with their sum, and ratings off the 1-5 scale.  The streaming
aggregate combines partial counts inside each task before the shuffle, and its state
holds one row per cell, so it grows with the catalogue and the calendar, not with the
reviews.  There is no watermark: a review dated months back still updates its cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storeflow.functions.dates import month_of, parse_date
from storeflow.model import DEFAULT_RULES, Rules
from storeflow.operators.staging import rating_valid
from storeflow.streaming.orders import epoch_writer

CELL = ("product_id", "month")
FIGURES = ("reviews", "valid_ratings", "rating_sum", "invalid_ratings")


def stream_review_rating_trend(reviews: DataFrame, sink_path: str, checkpoint: str,
                               rules: Rules = DEFAULT_RULES,
                               available_now: bool = True) -> StreamingQuery:
    """Running review figures per product and review month from arriving reviews.

    Update mode emits only the cells a micro-batch changed; each epoch's changes go to
    their own folder (a retried epoch rewrites its own), and ``current_trend`` reads
    the newest figures per cell.  A NULL rating counts as a review but not as a rating.
    """
    valid = rating_valid(rules=rules) & F.col("rating").isNotNull()
    cells = reviews.select(
        "product_id", month_of(parse_date("review_date")).alias("month"), "rating",
        valid.alias("counted"), (~rating_valid(rules=rules)).alias("off_scale"))
    figures = cells.groupBy(*CELL).agg(
        F.count("*").alias("reviews"),
        F.count_if("counted").alias("valid_ratings"),
        F.sum(F.when(F.col("counted"), F.col("rating"))).cast("long").alias("rating_sum"),
        F.count_if("off_scale").alias("invalid_ratings"))
    writer = figures.writeStream.outputMode("update").foreachBatch(epoch_writer(sink_path)) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_trend(spark: SparkSession, sink_path: str) -> DataFrame:
    """Newest figures per (product, month), with the mean valid rating of the cell."""
    log = spark.read.parquet(sink_path)
    latest = log.groupBy(*CELL).agg(
        F.max_by(F.struct(*FIGURES), "epoch").alias("f"))
    return latest.select(
        *CELL, *[F.col(f"f.{c}").alias(c) for c in FIGURES]
    ).select(
        *CELL, "reviews", "valid_ratings",
        F.try_divide(F.col("rating_sum").cast("double"), F.col("valid_ratings")).alias("avg_rating"),
        "invalid_ratings")
