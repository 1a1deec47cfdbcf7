"""Repeat-purchase propensity: how likely each buyer is to order again after a cutoff.

Only data dated on or before the cutoff is learned from.  The model is trained on a
window shifted back by ``horizon_days``: customer features as of ``cutoff - horizon``
against the label "ordered again within (cutoff - horizon, cutoff]".  It then scores
features as of the cutoff.  The label column of the result (an order after the
cutoff) is reported beside the score for evaluation and is never seen in training.

Features per customer, from completed orders with a valid date up to the as-of day:
days since the last and first order, number of orders, spend, average order value,
orders in the last 90 and 365 days, days since signup, and the acquisition channel.
They are aggregated per customer in one pass each (partial aggregation before the
shuffle), and the model is Spark ML's logistic regression on standardised features.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeflow.functions.dates import parse_date
from storeflow.model import DEFAULT_RULES, Rules
from storeflow.operators import sales
from storeflow.sources.tables import StoreTables

NUMERIC_FEATURES = ("log_recency", "log_tenure", "log_orders", "log_spend", "log_aov",
                    "log_orders_90", "log_orders_365", "log_signup_age")


def dated_buyer_orders(t: StoreTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Completed orders with a valid date and a customer, each once, with their revenue."""
    where = sales.is_completed(rules) & F.col("customer_id").isNotNull()
    orders = sales.unique_orders(t.orders, where, ("customer_id", "order_date")) \
        .where(F.col("order_date").isNotNull())
    rev = sales.order_revenue(t.order_items).select("order_id", "revenue")
    return orders.join(rev, "order_id", "left").withColumn(
        "revenue", F.coalesce(F.col("revenue"), F.lit(0.0)))


def features_as_of(orders: DataFrame, customers: DataFrame, as_of: dt.date) -> DataFrame:
    """One feature row per customer with an order on or before ``as_of``."""
    day = F.lit(as_of)
    past = orders.where(F.col("order_date") <= day)
    per = past.groupBy("customer_id").agg(
        F.max("order_date").alias("last_date"), F.min("order_date").alias("first_date"),
        F.count("*").alias("n_orders"), F.sum("revenue").alias("spend"),
        F.count_if(F.col("order_date") > F.date_sub(day, 90)).alias("orders_90"),
        F.count_if(F.col("order_date") > F.date_sub(day, 365)).alias("orders_365"))
    profile = customers.select(
        "customer_id", parse_date("signup_date").alias("signup"),
        F.coalesce(F.col("acquisition_channel"), F.lit("unknown")).alias("channel")
    ).dropDuplicates(["customer_id"])
    joined = per.join(profile, "customer_id", "left")
    recency = F.datediff(day, "last_date")
    tenure = F.datediff(day, "first_date")
    signup_age = F.when(F.col("signup") <= day, F.datediff(day, "signup")).otherwise(tenure)
    return joined.select(
        "customer_id", F.coalesce(F.col("channel"), F.lit("unknown")).alias("channel"),
        F.log1p(recency.cast("double")).alias("log_recency"),
        F.log1p(tenure.cast("double")).alias("log_tenure"),
        F.log1p(F.col("n_orders").cast("double")).alias("log_orders"),
        F.log1p(F.greatest(F.col("spend"), F.lit(0.0))).alias("log_spend"),
        F.log1p(F.greatest(F.col("spend") / F.col("n_orders"), F.lit(0.0))).alias("log_aov"),
        F.log1p(F.col("orders_90").cast("double")).alias("log_orders_90"),
        F.log1p(F.col("orders_365").cast("double")).alias("log_orders_365"),
        F.log1p(F.greatest(signup_age, F.lit(0)).cast("double")).alias("log_signup_age"))


def labels_between(orders: DataFrame, start: dt.date, end: dt.date | None = None) -> DataFrame:
    """``customer_id, label`` = 1 for customers with an order in (start, end]."""
    after = orders.where(F.col("order_date") > F.lit(start))
    if end is not None:
        after = after.where(F.col("order_date") <= F.lit(end))
    return after.select("customer_id").distinct().withColumn("label", F.lit(1))


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="channel", outputCol="channel_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["channel_idx"], outputCols=["channel_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=[*NUMERIC_FEATURES, "channel_vec"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
    ])


def repeat_purchase_propensity(t: StoreTables, cutoff: str = "2025-12-31", horizon_days: int = 180,
                               rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``customer_id, label, score`` for every customer with a dated completed order by the cutoff."""
    cut = dt.date.fromisoformat(cutoff)
    train_as_of = cut - dt.timedelta(days=horizon_days)
    orders = dated_buyer_orders(t, rules).where(F.col("order_date").isNotNull()).checkpoint()
    customers = t.customers

    train = features_as_of(orders, customers, train_as_of) \
        .join(labels_between(orders, train_as_of, cut), "customer_id", "left") \
        .withColumn("label", F.coalesce(F.col("label"), F.lit(0)).cast("double"))
    scoring = features_as_of(orders, customers, cut) \
        .join(labels_between(orders, cut), "customer_id", "left") \
        .withColumn("label", F.coalesce(F.col("label"), F.lit(0)).cast("int"))

    classes = train.select("label").distinct().count()
    if classes < 2:
        # Nothing to contrast in the training window: rank by recency alone.
        score = F.lit(1.0) / (F.lit(1.0) + F.col("log_recency"))
        return scoring.select("customer_id", "label", score.alias("score"))
    model = _pipeline().fit(train)
    scored = model.transform(scoring)
    return scored.select("customer_id", "label",
                         vector_to_array("probability")[1].alias("score"))
