"""Data-quality checks: key faults, orphan references, known dirty data, revenue reconciliation.

The store tables declare keys but nothing enforces them on write, so these checks
find the faults after the fact.  Each check is a handful of aggregates and anti
joins; none collects rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeflow import model
from storeflow.functions.dates import parse_date
from storeflow.functions.text import ascii_lower
from storeflow.model import DEFAULT_RULES, Rules
from storeflow.operators import sales
from storeflow.operators.reports import (
    ltv_by_channel, monthly_category_revenue, product_revenue_margin, seasonality)
from storeflow.operators.staging import rating_valid
from storeflow.sources.tables import StoreTables
from storeflow.functions.rows import attach_row


def _once(t: StoreTables, table: str, columns: list[str]) -> DataFrame:
    """Rows of a table with each key once (re-sent feed rows are identical)."""
    df = t.by_name()[table].select(*dict.fromkeys([model.KEYS[table], *columns]))
    if table in model.RESENT_FEEDS:
        df = df.distinct()
    return df


def check_primary_keys(t: StoreTables) -> DataFrame:
    """Key values that are NULL or held by more than one row, per store table.

    ``table_name, key_value, n_rows``; rows are counted as read, so verbatim re-sends
    count.  Tables without faults contribute no rows.
    """
    parts = []
    for table in model.STORE_TABLES:
        key = model.KEYS[table]
        counts = t.by_name()[table].groupBy(F.col(key).alias("key_value")).agg(
            F.count("*").alias("n_rows"))
        faults = counts.where(F.col("key_value").isNull() | (F.col("n_rows") > 1))
        parts.append(faults.select(F.lit(table).alias("table_name"),
                                   F.col("key_value").cast("long"), "n_rows"))
    return reduce(DataFrame.unionByName, parts)


def check_foreign_keys(t: StoreTables) -> DataFrame:
    """Orphan references per foreign key: ``table_name, column_name, n_orphans`` (six rows).

    Child rows are counted once (verbatim re-sends once); NULL references are not orphans.
    """
    frames = t.by_name()
    parts = []
    for child, col, parent, parent_col in model.FOREIGN_KEYS:
        rows = _once(t, child, [col]).where(F.col(col).isNotNull())
        keys = frames[parent].select(F.col(model.KEYS[parent]).alias(col))
        orphans = rows.join(keys, col, "left_anti")
        parts.append(orphans.agg(F.count("*").alias("n_orphans")).select(
            F.lit(child).alias("table_name"), F.lit(col).alias("column_name"), "n_orphans"))
    return reduce(DataFrame.unionByName, parts)


def _bad_dates(df: DataFrame, columns: tuple[str, ...]) -> F.Column:
    bad = [F.when(F.col(c).isNotNull() & parse_date(c).isNull(), 1).otherwise(0) for c in columns]
    return F.sum(reduce(lambda a, b: a + b, bad)).cast("long")


def data_quality_report(t: StoreTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Counts of the store's known dirty-data issues, one row per (check, table).

    missing costs and budgets, invalid ratings, customers sharing an email, country
    alias spellings, and malformed date texts (summed over a table's date columns).
    Rows are counted once per key.
    """
    aliases = list(rules.country_aliases)
    checks = [
        t.products.agg(F.count_if(F.col("unit_cost").isNull()).alias("n_rows"))
        .select(F.lit("missing_cost").alias("check_name"), F.lit(model.PRODUCTS).alias("table_name"),
                "n_rows"),
        t.campaigns.agg(F.count_if(F.col("budget_usd").isNull()).alias("n_rows"))
        .select(F.lit("missing_budget").alias("check_name"), F.lit(model.CAMPAIGNS).alias("table_name"),
                "n_rows"),
        t.reviews.agg(F.count_if(~rating_valid(rules=rules)).alias("n_rows"))
        .select(F.lit("invalid_rating").alias("check_name"), F.lit(model.REVIEWS).alias("table_name"),
                "n_rows"),
        t.customers.where(F.col("email").isNotNull()).groupBy("email").agg(F.count("*").alias("n"))
        .agg(F.coalesce(F.sum(F.when(F.col("n") >= 2, F.col("n"))), F.lit(0)).alias("n_rows"))
        .select(F.lit("shared_email").alias("check_name"), F.lit(model.CUSTOMERS).alias("table_name"),
                "n_rows"),
        t.customers.agg(F.count_if(ascii_lower("country").isin(*aliases)).alias("n_rows"))
        .select(F.lit("country_alias").alias("check_name"), F.lit(model.CUSTOMERS).alias("table_name"),
                "n_rows"),
    ]
    for table in (model.CUSTOMERS, model.CAMPAIGNS, model.ORDERS, model.REVIEWS):
        cols = model.DATE_COLUMNS[table]
        df = _once(t, table, list(cols))
        checks.append(df.agg(F.coalesce(_bad_dates(df, cols), F.lit(0)).alias("n_rows")).select(
            F.lit("bad_date").alias("check_name"), F.lit(table).alias("table_name"), "n_rows"))
    return reduce(DataFrame.unionByName, checks).select(
        "check_name", "table_name", F.col("n_rows").cast("long"))


def revenue_reconciliation(t: StoreTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Do the revenue reports add up?  Report totals against all completed lines of known orders.

    The gap is 0 for seasonality, the revenue of lines of unknown products for the
    category and product reports, and of lines without a known customer for LTV.
    """
    base = sales.completed_lines(t.orders, t.order_items, (), rules).agg(
        F.sum("net").alias("base_total"))
    reports = {
        "monthly_category_revenue": monthly_category_revenue(t, rules),
        "product_revenue_margin": product_revenue_margin(t, rules),
        "ltv_by_channel": ltv_by_channel(t, rules),
        "seasonality": seasonality(t, rules),
    }
    totals = reduce(DataFrame.unionByName, [
        df.agg(F.sum("revenue").alias("report_total")).select(F.lit(name).alias("report"), "report_total")
        for name, df in reports.items()])
    out = attach_row(totals, base)
    return out.select("report", "report_total", "base_total",
                      (F.col("base_total") - F.col("report_total")).alias("gap"))
