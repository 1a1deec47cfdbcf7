"""Strict date parsing of the store's date texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMAT = "yyyy-MM-dd"


def parse_date(col: Column | str) -> Column:
    """Date of a text of the exact form yyyy-MM-dd naming a real day, else NULL.

    '2024-3-5', '2024/03/05', ' 2024-03-05', '2024-03-05 10:00', '2023-02-29' and
    '' all give NULL; no row is dropped.  Malformed text never raises.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.length(c) == 10, F.try_to_date(c, DATE_FORMAT))


def month_of(date_col: Column | str) -> Column:
    """'yyyy-MM' of a date; NULL for a NULL date."""
    return F.date_format(date_col, "yyyy-MM")


def month_index(date_col: Column | str) -> Column:
    """Months since year 0 (year * 12 + month - 1), for whole-calendar-month arithmetic."""
    return F.year(date_col) * 12 + F.month(date_col) - 1
