"""storeflow: e-commerce analytics as Spark DataFrame jobs.

Cleans the store's customers, products, orders, order lines, campaigns and reviews;
computes revenue, margin, order value, lifetime value, campaign return, repeat
purchase, seasonality, rating and cancellation reports; and loads new orders
incrementally in batches or with Structured Streaming.

Operators are lazy functions of DataFrames (see ``storeflow.operators``); the
``storeflow.jobs`` module wraps each one as a job over a folder of store tables.
"""

from storeflow.model import DEFAULT_RULES, Rules
from storeflow.sources.tables import StoreTables, load_store_tables

__all__ = ["DEFAULT_RULES", "Rules", "StoreTables", "load_store_tables"]
