"""What reviews tell: whether their authors bought the product, and what they complain about."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeflow.functions.dates import parse_date
from storeflow.model import DEFAULT_RULES, Rules
from storeflow.operators import sales
from storeflow.sources.tables import StoreTables


def verified_purchase_ratings(t: StoreTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Reviews and mean ratings per product, by authors who had bought it and by all others.

    Only the earliest completed purchase of a customer and product can decide, so purchases
    shrink to one row each before the join, and a review counts once however many there were.
    """
    bought = sales.completed_lines(t.orders, t.order_items, ("customer_id", "order_date"), rules).where(
        F.col("customer_id").isNotNull()).groupBy("customer_id", "product_id").agg(F.min("order_date").alias("first"))
    reviews = t.reviews.where(F.col("product_id").isNotNull()).select(
        "product_id", "customer_id", "rating", parse_date("review_date").alias("review_date"))
    verified = F.coalesce(F.col("first") <= F.col("review_date"), F.lit(False))
    rating = F.when(F.col("rating").between(rules.rating_min, rules.rating_max), F.col("rating"))
    return reviews.join(bought, ["customer_id", "product_id"], "left").groupBy("product_id").agg(
        F.count_if(verified).alias("verified_reviews"), F.count_if(~verified).alias("unverified_reviews"),
        F.avg(F.when(verified, rating)).alias("verified_rating"),
        F.avg(F.when(~verified, rating)).alias("unverified_rating"))


def review_complaint_terms(t: StoreTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """How much likelier each word is in bad reviews (1 or 2) than in good ones (4 or 5), per category.

    Words are runs of letters of any alphabet in lower case and count once per review.  The
    odds ratio is smoothed by half a review, so words that no good review has stay finite.
    """
    terms = F.array_distinct(F.regexp_extract_all(F.lower("comment"), F.lit(r"([\p{L}\p{M}]+)"), F.lit(1)))
    reviews = t.reviews.where(F.col("rating").isin(1, 2, 4, 5)).select(
        "product_id", (F.col("rating") < 3).alias("low"), terms.alias("terms")).where(F.size("terms") > 0)
    reviews = sales.lines_with_products(reviews, t.products, ("category_clean",), rules)
    low, high = F.count_if("low").alias("low_reviews"), F.count_if(~F.col("low")).alias("high_reviews")
    totals = reviews.groupBy(F.col("category_clean").alias("category")).agg(
        F.count_if("low").alias("all_low"), F.count_if(~F.col("low")).alias("all_high"))
    found = reviews.select("category_clean", "low", F.explode("terms").alias("term")).groupBy(
        "category_clean", "term").agg(low, high).where("low_reviews > 0")
    with_term = (F.col("low_reviews") + 0.5) / (F.col("high_reviews") + 0.5)
    without = (F.col("all_low") - F.col("low_reviews") + 0.5) / (F.col("all_high") - F.col("high_reviews") + 0.5)
    return found.join(totals, F.col("category_clean").eqNullSafe(F.col("category"))).select(
        "category_clean", "term", "low_reviews", "high_reviews", (with_term / without).alias("odds_ratio"))
