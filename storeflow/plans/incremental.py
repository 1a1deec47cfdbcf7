"""High-water-mark loading of new orders, with a control table of marks per process.

The control table is an append-only log of ``(process, last_processed_date, version)``
rows on shared storage, optionally on top of a seed table of initial marks.  A mark
is resolved as the value of the highest version per process, so an upsert is one
small append: the same upsert twice resolves to the same table, the last upsert of
a process wins, and other processes are untouched.  Plain Parquet has no MERGE, and
an append never rewrites what other processes wrote.

A load run fixes its batch from the mark, writes the batch to a folder named after
the *old* mark (overwriting it), and only then appends the new mark.  A run stopped
between the two writes is repeated with the same old mark, rewrites the same folder
and so stores each order exactly once.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeflow.model import DEFAULT_RULES, Rules
from storeflow.operators import sales
from storeflow.sources.tables import read_or_empty

CONTROL_LOG_SCHEMA = T.StructType([
    T.StructField("process", T.StringType(), False),
    T.StructField("last_processed_date", T.StringType(), False),
    T.StructField("version", T.LongType(), False),
])

STORED_ORDER = "order_id bigint, customer_id bigint, order_date date, status string"


class ControlTable:
    """Marks of load processes: a seed table (version 0) plus an append-only log."""

    def __init__(self, spark: SparkSession, log_path: str, seed: DataFrame | None = None):
        self.spark = spark
        self.log_path = log_path
        self.seed = seed

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(CONTROL_LOG_SCHEMA).parquet(self.log_path)
        except Exception as exc:  # a log that was never written counts as empty
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def entries(self) -> DataFrame:
        parts = []
        if self.seed is not None:
            parts.append(self.seed.select(
                "process", "last_processed_date", F.lit(0).cast("long").alias("version")))
        log = self._log()
        if log is not None:
            parts.append(log)
        if not parts:
            return self.spark.createDataFrame([], CONTROL_LOG_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def table(self) -> DataFrame:
        """The resolved control table: one row per process with its latest mark."""
        return self.entries().groupBy("process").agg(
            F.max_by("last_processed_date", "version").alias("last_processed_date"))

    def read_mark(self, process: str, default: str = DEFAULT_RULES.default_mark) -> str:
        """The process's mark, or ``default`` when it has none (one row reaches the driver)."""
        row = self.table().where(F.col("process") == F.lit(process)).select(
            "last_processed_date").first()
        return default if row is None or row[0] is None else row[0]

    def upsert_mark(self, process: str, mark: str) -> None:
        """Insert or replace one process's mark by appending a newer version."""
        row = self.spark.createDataFrame([(process, mark, time.time_ns())], CONTROL_LOG_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self.log_path)


def extract_new_orders(orders: DataFrame, mark: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Orders (each once, any status) dated strictly after ``mark``.

    NULL or malformed dates are never selected, nor orders dated on or before the mark
    even if they arrived later.  A text comparison on the raw date runs first: it is
    implied by the exact date test for well-formed dates and reaches the Parquet scan,
    so row groups of older orders are skipped.
    """
    pre = F.col("order_date") > F.lit(mark)
    batch = sales.unique_orders(orders, pre, ("customer_id", "order_date", "status"))
    return batch.where(F.col("order_date") > F.to_date(F.lit(mark))).select(
        "order_id", "customer_id", "order_date", "status")


def incremental_order_load(spark: SparkSession, orders: DataFrame, control: ControlTable,
                           sink_path: str, process: str = "sync_orders",
                           rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One run: read the mark, store newer orders, then advance the mark.

    Returns one row ``n_rows, old_mark, new_mark``.  The mark moves to the latest
    stored order date only when the batch is non-empty.
    """
    old_mark = control.read_mark(process, rules.default_mark)
    batch = extract_new_orders(orders, old_mark, rules)
    batch_path = f"{sink_path}/from_mark={old_mark}"
    batch.write.mode("overwrite").parquet(batch_path)
    stored = spark.read.parquet(batch_path).agg(
        F.count("*").alias("n"), F.max("order_date").alias("latest")).first()
    n_rows = int(stored["n"])
    new_mark = old_mark
    if n_rows > 0:
        new_mark = stored["latest"].strftime("%Y-%m-%d")
        control.upsert_mark(process, new_mark)
    schema = "n_rows bigint, old_mark string, new_mark string"
    return spark.createDataFrame([(n_rows, old_mark, new_mark)], schema)


def stored_orders(spark: SparkSession, sink_path: str) -> DataFrame:
    """All orders stored so far, each once; none before the first run.

    A mark that was set back makes the next load store some orders again, in another folder.
    """
    stored = read_or_empty(spark, sink_path, STORED_ORDER)
    return stored.drop("from_mark").dropDuplicates(["order_id"])


__all__ = ["ControlTable", "extract_new_orders", "incremental_order_load", "stored_orders"]
