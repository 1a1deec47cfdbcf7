"""Money expressions of an order line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_net(quantity: str = "quantity", price: str = "unit_price",
             discount_pct: str = "discount_pct") -> Column:
    """Net revenue of a line: quantity x charged price x (1 - discount_pct / 100).

    NULL when any factor is NULL, so sums skip the line (a missing discount is not
    read as 0).  Negative quantities and discounts above 100 are kept as given.
    Shipping is not part of revenue.
    """
    return F.col(quantity) * F.col(price) * (F.lit(1.0) - F.col(discount_pct) / F.lit(100.0))


def line_margin(net: str = "net", quantity: str = "quantity", cost: str = "unit_cost") -> Column:
    """Margin of a line: net revenue - quantity x staged unit cost; NULL if any part is NULL."""
    return F.col(net) - F.col(quantity) * F.col(cost)


def pct(numerator: Column, denominator: Column) -> Column:
    """100 x numerator / denominator as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double") * F.lit(100.0), denominator.cast("double"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
