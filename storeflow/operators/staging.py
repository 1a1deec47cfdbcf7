"""Cleaning of the raw tables.  Cleaning flags or fills bad values and never drops a row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.functions.dates import parse_date
from storeflow.functions.ranking import BIG_CELL, PIECES, group_row_number
from storeflow.functions.text import clean_with_aliases
from storeflow.model import DEFAULT_RULES, Rules


def normalize_country(col: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Country with ASCII letters lower-cased and known alias spellings unified."""
    return clean_with_aliases(col, rules.country_aliases)


def normalize_category(col: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Category with ASCII letters lower-cased and known alias spellings unified."""
    return clean_with_aliases(col, rules.category_aliases)


def with_email_rank(customers: DataFrame, out: str = "email_rank", email: str = "email",
                    signup_date: str = "signup_date", customer_id: str = "customer_id",
                    big_cell: int = BIG_CELL, pieces: int = PIECES) -> DataFrame:
    """Adds the position of each account among the accounts with the same email text.

    Emails are compared exactly.  Accounts are ordered by signup date (NULL first),
    ties by customer id.  A NULL email ranks 1 on its own: its group key then holds
    the customer id.  One email may be shared by a large share of all accounts (a
    placeholder address), so the numbering runs per email and signup day, and a large
    day is split further by customer id (see ``group_row_number``).
    """
    null_email = F.col(email).isNull()
    keyed = customers.withColumns({
        "_e_null": null_email,
        "_e": F.coalesce(F.col(email), F.lit("")),
        "_e_own": F.when(null_email, F.col(customer_id)).otherwise(F.lit(0).cast("long")),
        "_d_known": F.col(signup_date).isNotNull(),
        "_d": F.coalesce(F.col(signup_date), F.lit("1970-01-01").cast("date")),
    })
    ranked = group_row_number(keyed, ["_e_null", "_e", "_e_own"], ["_d_known", "_d"], customer_id, out,
                              big_cell, pieces)
    return ranked.select(*customers.columns, out)


def stage_customers(customers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Staged customers: clean country, typed signup date and ``email_rank``; every row kept."""
    typed = customers.select(
        "customer_id", "first_name", "last_name", "email",
        parse_date("signup_date").alias("signup_date"),
        "city",
        normalize_country("country", rules).alias("country"),
        "segment", "acquisition_channel",
    )
    return with_email_rank(typed)


def staged_country(customers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``customer_id, country, acquisition_channel`` with the clean country (no window)."""
    return customers.select(
        "customer_id", normalize_country("country", rules).alias("country"), "acquisition_channel")


def staged_cost(cost: str = "unit_cost", price: str = "unit_price",
                rules: Rules = DEFAULT_RULES) -> Column:
    """The loaded cost, or ``cost_ratio`` x list price when the cost is missing."""
    return F.coalesce(F.col(cost), F.col(price) * F.lit(rules.cost_ratio))


def stage_products(products: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Staged products: clean category and estimated missing costs, flagged; every row kept.

    The flag reads the cost before it is filled.  A zero cost is kept; with no price
    either, the cost stays NULL.
    """
    return products.select(
        "product_id", "product_name",
        normalize_category("category", rules).alias("category_clean"),
        F.col("unit_cost").isNull().alias("cost_estimated"),
        staged_cost(rules=rules).alias("unit_cost"),
        "unit_price", "active",
    )


def rating_valid(rating: str = "rating", rules: Rules = DEFAULT_RULES) -> Column:
    """False exactly when the rating lies outside the scale; a NULL rating is valid."""
    r = F.col(rating)
    return F.coalesce(r.between(rules.rating_min, rules.rating_max), F.lit(True))


def stage_reviews(reviews: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Staged reviews: typed review date and ``rating_valid``; every row kept."""
    return reviews.select(
        "review_id", "product_id", "customer_id", "rating",
        parse_date("review_date").alias("review_date"),
        "comment",
        rating_valid(rules=rules).alias("rating_valid"),
    )
