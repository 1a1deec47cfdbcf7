"""Jobs: each report or load as a function of a Spark session and a folder of store tables.

Every job reads the store tables of ``data_dir`` lazily and returns a DataFrame.
Jobs that write (publishing, exports, incremental and streaming loads) return what they
wrote.  Their ``out_dir`` holds the output and the job's own state, such as marks and stream
progress: called again with the same folder, a load or stream goes on where it stopped, and
the others replace what is there.  Without it, a call gets a new folder of its own under the
session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeflow.operators import (
    api, approx, campaigns, catalogue, customers, explore, feedback, products, quality, reports, staging, trends)
from storeflow.session import shared_dir
from storeflow.sources.tables import load_store_tables


def _tables(spark: SparkSession, data_dir: str):
    # Some jobs cut lineage with checkpoint(); make sure the shared folder is known.
    shared_dir(spark)
    return load_store_tables(spark, data_dir)


# Staging ------------------------------------------------------------------------

def stage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged customers: clean country, typed signup date, email rank."""
    return staging.stage_customers(_tables(spark, data_dir).customers)


def stage_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged products: clean category, estimated missing costs with a flag."""
    return staging.stage_products(_tables(spark, data_dir).products)


def stage_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged reviews: typed review date and a rating-validity flag."""
    return staging.stage_reviews(_tables(spark, data_dir).reviews)


# The ten KPI reports ---------------------------------------------------------------

def monthly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed revenue per month and clean category (the flagship report)."""
    return reports.monthly_category_revenue(_tables(spark, data_dir))


def product_revenue_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed revenue, margin and margin % per product name."""
    return reports.product_revenue_margin(_tables(spark, data_dir))


def aov_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average completed order value per clean country."""
    return reports.aov_by_country(_tables(spark, data_dir))


def ltv_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers, revenue and revenue per buyer per acquisition channel."""
    return reports.ltv_by_channel(_tables(spark, data_dir))


def campaign_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributed completed revenue and return on budget per campaign."""
    return reports.campaign_roi(_tables(spark, data_dir))


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of buyers with two or more completed orders."""
    return reports.repeat_purchase_rate(_tables(spark, data_dir))


def seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed revenue by month of year and weekday."""
    return reports.seasonality(_tables(spark, data_dir))


def rating_vs_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold against valid ratings per product."""
    return reports.rating_vs_sales(_tables(spark, data_dir))


def cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled or refunded share of lines per payment method and category."""
    return reports.cancellation_rate(_tables(spark, data_dir))


def completed_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of completed orders."""
    return reports.completed_order_count(_tables(spark, data_dir))


# API answers ----------------------------------------------------------------------------

def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-selling product names by completed revenue."""
    return api.top_products(_tables(spark, data_dir))


def revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed revenue per acquisition channel, largest first."""
    return api.revenue_by_channel(_tables(spark, data_dir))


def revenue_for_channel(spark: SparkSession, data_dir: str, channel: str | None = "Referidos") -> DataFrame:
    """Completed revenue of one acquisition channel (all channels when empty)."""
    return api.revenue_for_channel(_tables(spark, data_dir), channel)


# Exploration ------------------------------------------------------------------------

def aov_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries ranked by average order value."""
    return explore.aov_ranking(_tables(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue products priced outside the interquartile fences."""
    return explore.price_outliers(_tables(spark, data_dir))


def approx_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue price outliers from sketched quartiles."""
    return explore.approx_price_outliers(_tables(spark, data_dir))


def price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of catalogue list prices."""
    return explore.price_box_stats(_tables(spark, data_dir))


def category_price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of list prices per category."""
    return explore.category_price_box_stats(_tables(spark, data_dir))


def order_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed orders valued outside the interquartile fences."""
    return explore.order_value_outliers(_tables(spark, data_dir))


# Sketches ---------------------------------------------------------------------------

def approx_distinct_buyers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers per month."""
    return approx.approx_distinct_buyers_by_month(_tables(spark, data_dir))


def approx_line_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched quantiles of charged line prices per category."""
    return approx.approx_line_price_quantiles(_tables(spark, data_dir))


def approx_order_value_median_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched median completed order value per country."""
    return approx.approx_order_value_median_by_country(_tables(spark, data_dir))


# Customers ----------------------------------------------------------------------------

def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime value per buying customer."""
    return customers.customer_order_summary(_tables(spark, data_dir))


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per customer."""
    return customers.customer_360(_tables(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly retention by first-purchase cohort."""
    return customers.cohort_retention(_tables(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores per buyer."""
    return customers.rfm_scores(_tables(spark, data_dir))


def customer_churn_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat buyers flagged when overdue against their own median repurchase gap."""
    return customers.customer_churn_flags(_tables(spark, data_dir))


def repurchase_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between consecutive orders per acquisition channel."""
    return customers.repurchase_interval(_tables(spark, data_dir))


def signup_to_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from signup to first order per acquisition channel."""
    return customers.signup_to_first_purchase(_tables(spark, data_dir))


def new_vs_returning_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue from first orders against repeat orders."""
    return customers.new_vs_returning_revenue(_tables(spark, data_dir))


def duplicate_email_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts sharing an email with another account."""
    return customers.duplicate_email_accounts(_tables(spark, data_dir))


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered customers who never completed an order."""
    return customers.customers_without_orders(_tables(spark, data_dir))


def orders_without_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed orders with no order lines."""
    return customers.orders_without_lines(_tables(spark, data_dir))


# Products ---------------------------------------------------------------------------

def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole catalogue in classes A, B and C by share of completed revenue."""
    return catalogue.product_abc_classes(_tables(spark, data_dir))


def price_elasticity_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """How units sold respond to the price charged, per clean category."""
    return catalogue.price_elasticity_by_category(_tables(spark, data_dir))


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue change against the year before, split into volume, price and range of products."""
    return catalogue.revenue_change_drivers(_tables(spark, data_dir))


def verified_purchase_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings by reviewers who had bought the product against all others, per product."""
    return feedback.verified_purchase_ratings(_tables(spark, data_dir))


def review_complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that set bad reviews apart from good ones, per clean category."""
    return feedback.review_complaint_terms(_tables(spark, data_dir))


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales facts per product id."""
    return products.product_performance(_tables(spark, data_dir))


def price_deviation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed lines charged off the list price."""
    return products.price_deviation_lines(_tables(spark, data_dir))


def negative_margin_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products selling at a loss."""
    return products.negative_margin_products(_tables(spark, data_dir))


def discount_depth_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue taken by discounts per category."""
    return products.discount_depth_by_category(_tables(spark, data_dir))


def estimated_cost_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and margin resting on estimated costs per category."""
    return products.estimated_cost_exposure(_tables(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five best-selling products per category."""
    return products.top_products_per_category(_tables(spark, data_dir))


def market_basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought together, with support, confidence and lift."""
    return products.market_basket_pairs(_tables(spark, data_dir))


def category_pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned categories bought together, with support, confidence and lift."""
    return products.category_pair_lift(_tables(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of ratings per product."""
    return products.rating_distribution(_tables(spark, data_dir))


def rating_sales_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of mean rating and units sold across products."""
    return products.rating_sales_correlation(_tables(spark, data_dir))


# Trends -----------------------------------------------------------------------------

def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One KPI row per month."""
    return trends.monthly_kpis(_tables(spark, data_dir))


def category_monthly_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and margin per month and category."""
    return trends.category_monthly_margin(_tables(spark, data_dir))


def category_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month revenue growth per category."""
    return trends.category_revenue_growth(_tables(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue with a trailing seven-day mean."""
    return trends.daily_revenue_trend(_tables(spark, data_dir))


def basket_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and units per order by month."""
    return trends.basket_size_stats(_tables(spark, data_dir))


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue share per payment method."""
    return trends.payment_method_mix(_tables(spark, data_dir))


def shipping_cost_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipping relative to revenue per country."""
    return trends.shipping_cost_ratio(_tables(spark, data_dir))


def cancellation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cancelled share of orders per payment method."""
    return trends.cancellation_trend(_tables(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by country, channel and category with every subtotal."""
    return trends.revenue_cube(_tables(spark, data_dir))


# Campaigns --------------------------------------------------------------------------

def campaign_roi_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget, revenue and return per marketing channel."""
    return campaigns.campaign_roi_by_channel(_tables(spark, data_dir))


def campaign_window_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign business inside its own run dates."""
    return campaigns.campaign_window_attribution(_tables(spark, data_dir))


def campaign_uplift_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per customer won by each campaign channel, against customers won without."""
    return campaigns.campaign_uplift_by_cohort(_tables(spark, data_dir))


# Quality ----------------------------------------------------------------------------

def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL or repeated key values per store table."""
    return quality.check_primary_keys(_tables(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan references per foreign key."""
    return quality.check_foreign_keys(_tables(spark, data_dir))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of known dirty-data issues."""
    return quality.data_quality_report(_tables(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue report totals against all completed lines."""
    return quality.revenue_reconciliation(_tables(spark, data_dir))


# Loads, publishing and exports ---------------------------------------------------------

def _folder(spark: SparkSession, out_dir: str | None, purpose: str) -> str:
    from storeflow.session import fresh_output_dir
    return out_dir.rstrip("/") if out_dir else fresh_output_dir(spark, purpose)


def _control(spark: SparkSession, data_dir: str, log_path: str):
    from storeflow import model
    from storeflow.plans.incremental import ControlTable
    from storeflow.sources.tables import read_table_if_present
    return ControlTable(spark, log_path, seed=read_table_if_present(spark, data_dir, model.ETL_CONTROL))


def ingest_store_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        fmt: str = "parquet") -> DataFrame:
    """Typed store tables written from the raw ones (``fmt`` "parquet" or "csv"), with counts."""
    from storeflow.sources.ingest import ingest_store_tables as ingest
    return ingest(spark, data_dir, _folder(spark, out_dir, "ingest"), fmt)


def dedupe_order_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Order and line feeds written with each key once."""
    from storeflow.plans.feed import dedupe_order_feed as dedupe
    return dedupe(spark, _tables(spark, data_dir), _folder(spark, out_dir, "feeds"))


def publish_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ten KPI reports written as tables, with their row counts."""
    from storeflow.plans.publish import publish_reports as publish
    return publish(spark, _tables(spark, data_dir), _folder(spark, out_dir, "reports"))


def register_report_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged tables and KPI reports registered as SQL views."""
    from storeflow.plans.publish import register_report_views as register
    return register(spark, _tables(spark, data_dir))


def export_report_json(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The two API answers written as JSON Lines, with the written records."""
    from storeflow.plans.publish import export_report_json as export
    return export(spark, _tables(spark, data_dir), _folder(spark, out_dir, "api"))


def extract_new_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Orders dated after the order-sync process's high-water mark.

    With the folder of an incremental load, the mark is the one that load left there.
    """
    from storeflow.plans.incremental import extract_new_orders as extract
    control = _control(spark, data_dir, f"{_folder(spark, out_dir, 'order_load')}/control")
    return extract(_tables(spark, data_dir).orders, control.read_mark("sync_orders"))


def incremental_order_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One high-water-mark load run of new orders."""
    from storeflow.plans.incremental import incremental_order_load as load
    folder = _folder(spark, out_dir, "order_load")
    return load(spark, _tables(spark, data_dir).orders, _control(spark, data_dir, f"{folder}/control"),
                f"{folder}/orders")


def backfill_missed_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Orders that the high-water-mark load never reads, added to its order store."""
    from storeflow.plans.backfill import backfill_missed_orders as backfill
    folder = _folder(spark, out_dir, "order_load")
    return backfill(spark, _tables(spark, data_dir).orders, f"{folder}/orders", f"{folder}/missed_orders")


def build_sales_mart(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every order line with its order, product, customer and campaign, written as one table."""
    from storeflow.plans.publish import build_sales_mart as build
    return build(spark, _tables(spark, data_dir), _folder(spark, out_dir, "sales_mart"))


def upsert_process_mark(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        process: str = "sync_orders", mark: str = "2026-06-30") -> DataFrame:
    """The control table after inserting or replacing one process's mark."""
    control = _control(spark, data_dir, f"{_folder(spark, out_dir, 'order_load')}/control")
    control.upsert_mark(process, mark)
    return control.table()


# Streaming ----------------------------------------------------------------------------
# Each job streams the table's files in ``data_dir`` through to the end of the
# available input (``availableNow``) and returns what its sink holds.

def _stream_dirs(spark: SparkSession, out_dir: str | None, purpose: str) -> tuple[str, str]:
    folder = _folder(spark, out_dir, purpose)
    return f"{folder}/sink", f"{folder}/checkpoint"


def stream_new_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Order store loaded from the order file stream."""
    from storeflow import model
    from storeflow.streaming import orders as so
    sink, ckpt = _stream_dirs(spark, out_dir, "stream_orders")
    so.run_until_caught_up(so.stream_new_orders(so.file_stream(spark, data_dir, model.ORDERS), sink, ckpt))
    return so.loaded_orders(spark, sink).drop("epoch", "id_range")


def stream_stage_reviews(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Staged reviews stored from the review file stream."""
    from storeflow import model
    from storeflow.streaming import orders as so
    sink, ckpt = _stream_dirs(spark, out_dir, "stream_reviews")
    so.run_until_caught_up(so.stream_stage_reviews(so.file_stream(spark, data_dir, model.REVIEWS), sink, ckpt))
    return spark.read.parquet(sink)


def stream_review_rating_trend(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly review figures and mean valid rating per product from the review stream."""
    from storeflow import model
    from storeflow.streaming import orders as so
    from storeflow.streaming import reviews as sv
    sink, ckpt = _stream_dirs(spark, out_dir, "stream_rating_trend")
    so.run_until_caught_up(sv.stream_review_rating_trend(so.file_stream(spark, data_dir, model.REVIEWS), sink, ckpt))
    return sv.current_trend(spark, sink)


def stream_daily_status_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running distinct-order counts per day and status from the order stream."""
    from storeflow import model
    from storeflow.streaming import orders as so
    sink, ckpt = _stream_dirs(spark, out_dir, "stream_status_counts")
    so.run_until_caught_up(so.stream_daily_status_counts(so.file_stream(spark, data_dir, model.ORDERS), sink, ckpt))
    return so.latest_counts(spark, sink)


def stream_monthly_category_revenue(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly category revenue kept current from the order and line streams."""
    from storeflow import model
    from storeflow.streaming import orders as so
    from storeflow.streaming import revenue as sr
    sink, ckpt = _stream_dirs(spark, out_dir, "stream_revenue")
    orders = so.file_stream(spark, data_dir, model.ORDERS)
    lines = so.file_stream(spark, data_dir, model.ORDER_ITEMS)
    query = sr.stream_monthly_category_revenue(orders, lines, _tables(spark, data_dir).products, sink, ckpt)
    so.run_until_caught_up(query)
    return sr.current_report(spark, sink)


# Models ---------------------------------------------------------------------------

def customer_segments_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four k-means behaviour segments of buyers from recency, frequency and spend."""
    from storeflow.operators.segments import customer_segments_kmeans as segments
    return segments(_tables(spark, data_dir))


def repeat_purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each buyer's score of ordering again after 2025-12-31, learned from earlier data."""
    from storeflow.operators.propensity import repeat_purchase_propensity as propensity
    return propensity(_tables(spark, data_dir))


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed units per clean category forecast for the three months after the data ends."""
    from storeflow.operators.forecast import category_demand_forecast as demand
    return demand(_tables(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five active products each reviewer has not reviewed yet, ranked by an ALS model."""
    from storeflow.operators.recommend import product_recommendations as recommend
    return recommend(_tables(spark, data_dir))
