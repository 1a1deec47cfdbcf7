"""Publishing the KPI reports: tables for dashboards, SQL views, JSON Lines for API consumers."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.model import DEFAULT_RULES, Rules
from storeflow.operators import api, reports, sales
from storeflow.operators.staging import stage_customers, stage_products, stage_reviews
from storeflow.session import fresh_output_dir
from storeflow.sources.sinks import export_json
from storeflow.sources.tables import StoreTables


def publish_reports(spark: SparkSession, t: StoreTables, out_dir: str,
                    rules: Rules = DEFAULT_RULES, parallel_reports: int = 4) -> DataFrame:
    """Write the ten KPI reports as Parquet tables under ``out_dir``, one folder each.

    Each table is replaced whole on every run (overwrite), so no partial or appended
    output remains.  The reports are independent, so up to ``parallel_reports`` of
    them run as concurrent Spark jobs: while one report is in a small final stage,
    the others keep the executors busy.  Lines are matched to their orders once, for all
    reports.  Returns ``report, n_rows`` as read back from
    the written tables, in report order.
    """
    t = reports.with_order_lines(t, fresh_output_dir(spark, "order_lines"))

    def publish(item):
        name, build = item
        path = f"{out_dir}/{name}"
        build(t, rules).write.mode("overwrite").parquet(path)
        return name, spark.read.parquet(path).count()

    with ThreadPoolExecutor(max_workers=max(parallel_reports, 1)) as pool:
        counts = list(pool.map(publish, reports.REPORTS.items()))
    return spark.createDataFrame(counts, "report string, n_rows bigint")


def build_sales_mart(spark: SparkSession, t: StoreTables, out_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Write the wide table of all order lines to ``out_dir``, replacing it whole; returns it."""
    path = f"{out_dir}/sales_mart"
    sales.sales_mart(t, rules).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


STAGED_VIEWS = {
    "stg_customers": lambda t, rules: stage_customers(t.customers, rules),
    "stg_products": lambda t, rules: stage_products(t.products, rules),
    "stg_reviews": lambda t, rules: stage_reviews(t.reviews, rules),
}


def register_report_views(spark: SparkSession, t: StoreTables,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Make the three staged tables and ten reports queryable by name in SQL.

    Temporary views are replaced on every call, never duplicated.  The views are lazy
    plans: each SQL query over them is optimised as a whole.
    """
    names = []
    for name, build in STAGED_VIEWS.items():
        build(t, rules).createOrReplaceTempView(name)
        names.append(name)
    for name, build in reports.REPORTS.items():
        build(t, rules).createOrReplaceTempView(name)
        names.append(name)
    return spark.createDataFrame([(n,) for n in names], "view_name string")


API_REPORTS = {
    "top_products": api.top_products,
    "revenue_by_channel": api.revenue_by_channel,
}


def export_report_json(spark: SparkSession, t: StoreTables, out_dir: str,
                       rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Write the two API answers as JSON Lines folders under ``out_dir``.

    Every object has exactly the report's column names as keys, with NULL written as
    null.  Returns ``report, record`` with the written text of each object.
    """
    parts = []
    for name, build in API_REPORTS.items():
        path = f"{out_dir}/{name}"
        export_json(build(t, rules=rules), path)
        parts.append(spark.read.text(path).select(
            F.lit(name).alias("report"), F.col("value").alias("record")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
