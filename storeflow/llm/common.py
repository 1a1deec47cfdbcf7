"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.session import fresh_output_dir
from storeflow.sources.tables import table_path

# What separates words, as a regular expression class: the ASCII white space characters.
# ``bytes.split()`` splits on exactly these, so Python tasks and SQL see the same words.
SPACES = r" \t-\r"


def share_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python, once per Spark application."""
    context = spark.sparkContext
    if not any(path.endswith("storeflow_package.zip") for path in context.listFiles):
        package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        folder = tempfile.mkdtemp(prefix="storeflow-package-")  # Spark serves the file from here
        context.addPyFile(shutil.make_archive(
            os.path.join(folder, "storeflow_package"), "zip", os.path.dirname(package), "storeflow"))


def read_corpus(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """One corpus table of a data folder."""
    share_package(spark)
    return spark.read.parquet(table_path(data_dir, table))


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Later stages then start from files that every executor can read, so a lost executor
    costs only its running tasks, and nothing upstream is computed twice.
    """
    path = fresh_output_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """The words of a text: runs of characters outside ``SPACES``; none for NULL."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\t-\r]", " ")
    return F.array_remove(F.split(spaced, " "), "")


def sample_of(df: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` distinct rows of ``df``, or all of them if it has fewer.

    A row is chosen by its hash, so the sample is the same however the table is cut into
    files.  Repeated rows count once, which keeps the sample small where one row fills a table.
    """
    n = df.count()
    if n > rows:
        df = df.where(F.pmod(F.xxhash64(*df.columns), F.lit(1 << 40)) < int(rows / n * (1 << 40)))
    return df.distinct()
