"""Demand forecast: the Spark plan against a pandas replica, and held-out accuracy."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from pyspark.sql import functions as F

from storeflow import jobs
from storeflow.operators import forecast
from storeflow.sources.tables import load_store_tables


def _replica(monthly: pd.DataFrame, horizon: int = 3, trend_months: int = 24,
             season: int = 12) -> pd.DataFrame:
    """The same decomposition and trend line, written month by month in pandas."""
    end = int(monthly.m.max())
    out = []
    for cat, g in monthly.groupby("category_clean", dropna=False):
        sold = dict(zip(g.m.astype(int), g.units))
        ms = list(range(int(g.m.min()), end + 1))
        y = np.array([sold.get(m, 0.0) for m in ms])
        half = season // 2
        ma = [y[i - half:i + half].mean() if i - half >= 0 and i + half <= len(y) else None
              for i in range(len(y))]
        ratios: dict[int, list[float]] = {}
        for i in range(len(y) - 1):
            if ma[i] is not None and ma[i + 1] is not None:
                cma = (ma[i] + ma[i + 1]) / 2
                if cma > 0:
                    ratios.setdefault(ms[i] % season, []).append(y[i] / cma)
        index = {}
        if len(ratios) == season:
            raw = {k: np.mean(v) for k, v in ratios.items()}
            mean = np.mean(list(raw.values()))
            if mean > 0:
                index = {k: v / mean for k, v in raw.items()}
        s = np.array([index.get(m % season, 1.0) for m in ms])
        keep = np.array(ms) > end - trend_months
        adj_all = np.divide(y, s, out=y.copy(), where=s > 0)
        x, adj = np.array(ms)[keep].astype(float), adj_all[keep]
        slope = 0.0 if len(x) < 2 or np.var(x) == 0 else \
            float(((x - x.mean()) * (adj - adj.mean())).sum() / ((x - x.mean()) ** 2).sum())
        intercept = adj.mean() - slope * x.mean()
        e = y[keep] - (intercept + slope * x) * s[keep]
        sd = float(np.std(e, ddof=1)) if len(e) > 1 else 0.0
        for m in range(end + 1, end + horizon + 1):
            point = (intercept + slope * m) * index.get(m % season, 1.0)
            out.append((None if pd.isna(cat) else cat, f"{m // 12:04d}-{m % 12 + 1:02d}",
                        max(point, 0.0), max(point - 1.96 * sd, 0.0), max(point + 1.96 * sd, 0.0),
                        len(ms)))
    return pd.DataFrame(out, columns=["category_clean", "month", "forecast_units",
                                      "lower_units", "upper_units", "history_months"])


def _keyed(df: pd.DataFrame) -> dict:
    return {(r.category_clean, r.month): r for r in df.itertuples(index=False)}


def test_forecast_matches_a_pandas_replica(spark, sf001):
    t = load_store_tables(spark, sf001)
    monthly = forecast.monthly_category_units(t)
    got = _keyed(jobs.category_demand_forecast(spark, sf001).toPandas())
    want = _keyed(_replica(monthly.toPandas()))
    assert got.keys() == want.keys() and len(got) > 0
    for key, w in want.items():
        g = got[key]
        assert g.history_months == w.history_months
        for col in ("forecast_units", "lower_units", "upper_units"):
            assert math.isclose(getattr(g, col), getattr(w, col), rel_tol=1e-6, abs_tol=1e-6), key


def test_forecast_covers_three_months_after_the_last_sale(spark, sf001):
    got = jobs.category_demand_forecast(spark, sf001)
    assert got.columns == ["category_clean", "month", "forecast_units", "lower_units",
                           "upper_units", "history_months"]
    rows = got.toPandas()
    last = forecast.monthly_category_units(load_store_tables(spark, sf001)).agg(F.max("m")).first()[0]
    assert sorted(rows.month.unique()) == [f"{m // 12:04d}-{m % 12 + 1:02d}" for m in
                                           range(last + 1, last + 4)]
    assert rows.groupby("category_clean", dropna=False).size().eq(3).all()
    assert (rows.lower_units <= rows.forecast_units).all()
    assert (rows.forecast_units <= rows.upper_units).all() and (rows.lower_units >= 0).all()


def test_forecast_recovers_a_held_out_season_and_trend(spark):
    # Made-up monthly units for the test: a growing line times a fixed yearly
    # pattern with a little noise, for a named and an unnamed category.
    rng = np.random.default_rng(3)
    pattern = np.array([0.8, 0.85, 0.9, 1.0, 1.0, 0.95, 0.9, 0.95, 1.0, 1.1, 1.35, 1.2])
    rows = []
    for cat, base, growth in (("toys", 500.0, 6.0), (None, 80.0, -0.5)):
        for i in range(39):
            m = 2023 * 12 + i
            level = (base + growth * i) * pattern[m % 12]
            rows.append((cat, m, float(max(level * (1 + rng.normal(0, 0.02)), 0.0))))
    series = spark.createDataFrame(rows, "category_clean string, m int, units double")
    train = series.where(F.col("m") < 2023 * 12 + 36)
    held = series.where(F.col("m") >= 2023 * 12 + 36).withColumn(
        "month", forecast.month_label(F.col("m"))).toPandas()
    fc = forecast.forecast_category_demand(train, horizon=3).toPandas()
    both = held.merge(fc, on=["category_clean", "month"], how="outer")
    named = both[both.category_clean.notna()]
    unnamed = both[both.category_clean.isna()]
    assert len(both) == 6 and len(named) == 3 and len(unnamed) == 3
    # Match the unnamed category too: the outer merge keeps NULL keys apart.
    unnamed_fc = fc[fc.category_clean.isna()].set_index("month").forecast_units
    unnamed_held = held[held.category_clean.isna()].set_index("month").units
    wape_named = (named.forecast_units - named.units).abs().sum() / named.units.sum()
    wape_unnamed = (unnamed_fc - unnamed_held).abs().sum() / unnamed_held.sum()
    assert wape_named < 0.05 and wape_unnamed < 0.05
