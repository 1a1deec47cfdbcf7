"""Demand forecast: completed units per clean category for the months after the data ends.

The heavy step is one aggregation of the completed lines to units per category and
calendar month (partial aggregation before the shuffle, so the shuffle carries at
most categories x months rows per task).  Everything after works on that series,
a few hundred rows, with built-in windows and aggregates:

* the series is made dense: every month from the category's first sale to the last
  month of the data, months without sales counting 0 units;
* a classical multiplicative decomposition estimates a month-of-year index from each
  month's ratio to the centred 2x12 moving average, normalised to a mean of 1 (a
  category with fewer than two full years of history gets index 1);
* a straight line is fitted by least squares to the seasonally adjusted units of the
  last ``trend_months`` months and extended; the forecast is the line times the
  month's index, never below 0, with an interval of +-1.96 residual deviations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeflow.model import DEFAULT_RULES, Rules
from storeflow.operators import sales
from storeflow.sources.tables import StoreTables

CATEGORY = "category_clean"


def month_index(date_col: Column) -> Column:
    """Months since year 0 (year * 12 + month - 1), so consecutive months differ by 1."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_label(index_col: Column) -> Column:
    """'yyyy-MM' of a month index."""
    return F.format_string("%04d-%02d", F.floor(index_col / 12).cast("int"),
                           (index_col % 12 + 1).cast("int"))


def monthly_category_units(t: StoreTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``category_clean, m, units``: completed units per category and month index (dated orders)."""
    lines = sales.completed_lines(t.orders, t.order_items, ("order_date",), rules)
    lines = sales.lines_with_products(lines, t.products, (CATEGORY,), rules)
    return lines.where(F.col("order_date").isNotNull()).groupBy(
        CATEGORY, month_index(F.col("order_date")).alias("m")).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("units"))


def dense_series(monthly: DataFrame, end: Column) -> DataFrame:
    """Every month from each category's first month up to ``end``; missing months are 0."""
    span = monthly.groupBy(CATEGORY).agg(F.min("m").alias("first"))
    grid = span.select(CATEGORY, F.explode(F.sequence("first", end)).alias("m"))
    sold = monthly.select(F.col(CATEGORY).alias("_c"), F.col("m").alias("_m"), "units")
    on = grid[CATEGORY].eqNullSafe(sold["_c"]) & (grid["m"] == sold["_m"])
    return grid.join(sold, on, "left").select(
        CATEGORY, "m", F.coalesce("units", F.lit(0.0)).alias("units"))


def seasonal_index(series: DataFrame, season: int = 12) -> DataFrame:
    """``category_clean, moy, index``: month-of-year factors with a mean of 1 per category."""
    half = season // 2
    by_time = Window.partitionBy(CATEGORY).orderBy("m")
    ma = series.select(
        "*",
        F.avg("units").over(by_time.rowsBetween(-half, half - 1)).alias("_ma"),
        F.count("units").over(by_time.rowsBetween(-half, half - 1)).alias("_n"))
    ma = ma.withColumn("_ma", F.when(F.col("_n") == season, F.col("_ma")))
    centred = ma.select(
        "*", F.avg("_ma").over(by_time.rowsBetween(0, 1)).alias("_cma"),
        F.count("_ma").over(by_time.rowsBetween(0, 1)).alias("_cn"))
    ratios = centred.where((F.col("_cn") == 2) & (F.col("_cma") > 0)).select(
        CATEGORY, (F.col("m") % season).alias("moy"), (F.col("units") / F.col("_cma")).alias("r"))
    raw = ratios.groupBy(CATEGORY, "moy").agg(F.avg("r").alias("raw"))
    per_cat = Window.partitionBy(CATEGORY)
    full = raw.select("*", F.count("*").over(per_cat).alias("_months"),
                      F.avg("raw").over(per_cat).alias("_mean"))
    return full.where((F.col("_months") == season) & (F.col("_mean") > 0)).select(
        CATEGORY, "moy", (F.col("raw") / F.col("_mean")).alias("index"))


def forecast_category_demand(monthly: DataFrame, horizon: int = 3, trend_months: int = 24,
                             season: int = 12) -> DataFrame:
    """Forecast of ``monthly`` (``category_clean, m, units``) for ``horizon`` months after its end.

    Columns: category_clean, month ('yyyy-MM'), forecast_units, lower_units,
    upper_units, history_months.
    """
    end = monthly.agg(F.max("m")).scalar()
    series = dense_series(monthly, end)
    index = seasonal_index(series, season).select(
        F.col(CATEGORY).alias("_ic"), "moy", "index")

    def with_index(left: DataFrame) -> DataFrame:
        on = left[CATEGORY].eqNullSafe(index["_ic"]) & ((left["m"] % season) == index["moy"])
        return left.join(index, on, "left").withColumn(
            "s", F.coalesce(F.col("index"), F.lit(1.0))).drop("_ic", "moy", "index")

    adjusted = with_index(series)
    recent = adjusted.where(F.col("m") > end - trend_months).withColumn(
        "adj", F.when(F.col("s") > 0, F.col("units") / F.col("s")).otherwise(F.col("units")))
    fit = recent.groupBy(CATEGORY).agg(
        F.coalesce(F.regr_slope("adj", "m"), F.lit(0.0)).alias("slope"),
        F.avg("adj").alias("_ybar"), F.avg("m").alias("_xbar"))
    fit = fit.select(F.col(CATEGORY).alias("_fc"), "slope",
                     (F.col("_ybar") - F.col("slope") * F.col("_xbar")).alias("intercept"))

    with_fit = recent.join(fit, recent[CATEGORY].eqNullSafe(fit["_fc"])).select(
        CATEGORY, "units", "s", "slope", "intercept",
        (F.col("units") - (F.col("intercept") + F.col("slope") * F.col("m")) * F.col("s")).alias("e"))
    resid = with_fit.groupBy(CATEGORY).agg(
        F.first("slope").alias("slope"), F.first("intercept").alias("intercept"),
        F.coalesce(F.stddev_samp("e"), F.lit(0.0)).alias("sd"))
    history = series.groupBy(F.col(CATEGORY).alias("_hc")).agg(
        F.count("*").alias("history_months"))
    models = resid.join(history, resid[CATEGORY].eqNullSafe(history["_hc"])).drop("_hc")

    ahead = models.select("*", F.explode(F.sequence(end + 1, end + horizon)).alias("m"))
    future = with_index(ahead).withColumn(
        "point", (F.col("intercept") + F.col("slope") * F.col("m")) * F.col("s"))
    return future.select(
        CATEGORY, month_label(F.col("m")).alias("month"),
        F.greatest(F.col("point"), F.lit(0.0)).alias("forecast_units"),
        F.greatest(F.col("point") - 1.96 * F.col("sd"), F.lit(0.0)).alias("lower_units"),
        F.greatest(F.col("point") + 1.96 * F.col("sd"), F.lit(0.0)).alias("upper_units"),
        F.col("history_months").cast("int").alias("history_months"))


def category_demand_forecast(t: StoreTables, horizon: int = 3,
                             rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Units per clean category forecast for the ``horizon`` months after the last dated sale."""
    return forecast_category_demand(monthly_category_units(t, rules), horizon)
