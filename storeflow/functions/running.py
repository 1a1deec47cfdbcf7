"""Running aggregates over a whole ordered table, without sorting it in one task.

A window without partitions puts all rows into one task.  Here the rows are cut into ranges of
the ordering column at approximate quantiles.  Each range is aggregated once, a window over
these few rows carries the results forward, and only rows of the same range are sorted together.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A range holds about so many rows, and more when that would take too many ranges.
RANGE_ROWS = 500_000
MOST_RANGES = 2_000

# By kind: the aggregate, and how two of its results become one when either may be NULL.
_KINDS = {
    "max": (F.max, F.greatest),
    "sum": (F.sum, lambda a, b: F.coalesce(a + b, a, b)),
}


def range_cuts(df: DataFrame, by: str, range_rows: int = RANGE_ROWS) -> list[float]:
    """Rising values of the numeric column ``by`` that cut ``df`` into ranges of about equal size."""
    ranges = min(df.count() // range_rows + 1, MOST_RANGES)
    wanted = [i / ranges for i in range(1, ranges)]
    return sorted(set(df.approxQuantile(by, wanted, 1 / (4 * ranges)))) if wanted else []


def _range_of(by: Column, cuts: list[float]) -> Column:
    """How many cuts lie below a value, found through groups of cuts and then inside one group."""
    if not cuts:
        return F.lit(0)

    def below(some: Column) -> Column:
        return F.size(F.filter(some, lambda cut: cut < by))

    step = isqrt(len(cuts)) + 1
    groups = [cuts[i:i + step] for i in range(0, len(cuts), step)]
    whole = below(F.lit([g[-1] for g in groups]))
    within = F.get(F.array(*map(F.lit, groups)), whole)
    return whole * step + F.coalesce(F.when(within.isNotNull(), below(within)), F.lit(0))


def aggregate_before(df: DataFrame, by: str, value: str, kind: str, out: str,
                     range_rows: int = RANGE_ROWS) -> DataFrame:
    """``df`` with ``out`` = "max" or "sum" (``kind``) of ``value`` over all rows whose ``by`` is smaller.

    ``by`` is numeric, without NULLs and unique.  A row has NULL when no row before it has a value.
    """
    aggregate, merge = _KINDS[kind]
    ranged = df.withColumn("_range", _range_of(F.col(by), range_cuts(df, by, range_rows)))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranged.groupBy("_range").agg(aggregate(value).alias("_result")).select(
        "_range", aggregate("_result").over(earlier).alias("_carried"))  # one row for each range
    inside = Window.partitionBy("_range").orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
    return ranged.join(F.broadcast(carried), "_range").withColumn("_inside", aggregate(value).over(inside)).select(
        *df.columns, merge(F.col("_carried"), F.col("_inside")).alias(out))
