"""Column expressions shared by the operators: text folding, strict dates, money."""

from storeflow.functions.dates import month_of, parse_date
from storeflow.functions.money import line_margin, line_net
from storeflow.functions.text import ascii_lower, clean_with_aliases

__all__ = [
    "ascii_lower", "clean_with_aliases", "line_margin", "line_net", "month_of", "parse_date",
]
