"""Exact row numbers within groups that may be far too large for one task.

``row_number() over (partition by g order by ...)`` sorts each group inside one
task.  A group holding a large share of all rows (one email shared by millions of
accounts) then runs on a single core and spills.  ``group_row_number`` gives the same
numbers in steps that each touch a bounded slice of a group:

1. rows are counted per (group, order value); a window per group over these counts
   (one row per distinct order value, e.g. per calendar day) gives the rows of the
   group with a smaller order value;
2. an (group, order value) cell with more than ``big_cell`` rows is cut into
   ``pieces`` ranges of the tie-breaker at approximate quantiles; each piece is
   numbered by its own window, offset by the sizes of the lower pieces;
3. smaller cells are numbered by a window per cell.

When no cell is large, which one small job checks first, step 2 is left out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BIG_CELL = 100_000
PIECES = 64


def group_row_number(df: DataFrame, by: Sequence[str], order: Sequence[str], tiebreak: str,
                     out: str, big_cell: int = BIG_CELL, pieces: int = PIECES) -> DataFrame:
    """``df`` with ``out`` = 1-based position of each row in its ``by`` group.

    Rows are ordered by the ``order`` columns, then by ``tiebreak``.  ``by`` and
    ``order`` must hold no NULLs; ``order`` should have few distinct values per group
    (dates, flags); ``tiebreak`` is numeric and unique within a group.
    """
    by, order = list(by), list(order)
    cell = by + order
    counts = df.groupBy(*cell).agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    rows = df.join(counts, cell)

    in_cell = Window.partitionBy(*cell).orderBy(tiebreak)
    numbered = (F.col("_before") + F.row_number().over(in_cell)).cast("int")
    # Planning the split path costs several stages even when it gets no rows, so a
    # small job first asks whether any cell is that large.
    if counts.where(F.col("_n") > big_cell).isEmpty():
        return rows.withColumn(out, numbered).select(*df.columns, out)

    small = rows.where(F.col("_n") <= big_cell).withColumn(out, numbered)
    big = rows.where(F.col("_n") > big_cell)
    probs = [i / pieces for i in range(1, max(pieces, 2))]
    cuts = big.groupBy(*cell).agg(F.percentile_approx(tiebreak, probs, 10_000).alias("_cuts"))
    big = big.join(cuts, cell).withColumn(
        "_piece", F.size(F.filter("_cuts", lambda c: c < F.col(tiebreak))))
    sizes = big.groupBy(*cell, "_piece").agg(F.count("*").alias("_pn"))
    lower = Window.partitionBy(*cell).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(*cell, "_piece", F.coalesce(F.sum("_pn").over(lower), F.lit(0)).alias("_poff"))
    big = big.join(sizes, [*cell, "_piece"])
    in_piece = Window.partitionBy(*cell, "_piece").orderBy(tiebreak)
    big = big.withColumn(
        out, (F.col("_before") + F.col("_poff") + F.row_number().over(in_piece)).cast("int"))

    return small.select(*df.columns, out).unionByName(big.select(*df.columns, out))
