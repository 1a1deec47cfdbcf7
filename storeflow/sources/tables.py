"""Reading the raw store tables under their declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from storeflow import model


def table_path(data_dir: str, table: str) -> str:
    """Location of one store table inside a data folder (``<dir>/<table>.parquet``)."""
    return os.path.join(data_dir, f"{table}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one raw table with its declared schema (no inference).

    Only the columns a query uses are read and filters reach the Parquet scan, because
    the read is lazy and Catalyst prunes and pushes through it.
    """
    return spark.read.schema(model.RAW_SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_table_if_present(spark: SparkSession, data_dir: str, table: str) -> DataFrame | None:
    """``read_table``, or None when the folder has no such table."""
    try:
        return read_table(spark, data_dir, table)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Parquet files under ``path``; an empty table when nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


@dataclass(frozen=True)
class StoreTables:
    """The six store tables (plus the ETL control table) as lazy DataFrames.

    ``order_lines``, if given, holds the lines of known orders, each once and with its order's
    columns, so that several reports need not match them anew.
    """

    customers: DataFrame
    products: DataFrame
    campaigns: DataFrame
    orders: DataFrame
    order_items: DataFrame
    reviews: DataFrame
    etl_control: DataFrame | None = None
    order_lines: DataFrame | None = None

    def by_name(self) -> dict[str, DataFrame]:
        out = {
            model.CUSTOMERS: self.customers,
            model.PRODUCTS: self.products,
            model.CAMPAIGNS: self.campaigns,
            model.ORDERS: self.orders,
            model.ORDER_ITEMS: self.order_items,
            model.REVIEWS: self.reviews,
        }
        if self.etl_control is not None:
            out[model.ETL_CONTROL] = self.etl_control
        return out

    def replace(self, **frames: DataFrame) -> StoreTables:
        """A copy with some tables swapped, e.g. a deduplicated or streamed one."""
        current = {
            "customers": self.customers, "products": self.products, "campaigns": self.campaigns,
            "orders": self.orders, "order_items": self.order_items, "reviews": self.reviews,
            "etl_control": self.etl_control,
        }
        # Matched lines hold only for the tables they were made from.
        current.update(frames)
        return StoreTables(**current)


def load_store_tables(spark: SparkSession, data_dir: str) -> StoreTables:
    """Lazily open every store table of ``data_dir``; the control table only if present."""
    return StoreTables(
        customers=read_table(spark, data_dir, model.CUSTOMERS),
        products=read_table(spark, data_dir, model.PRODUCTS),
        campaigns=read_table(spark, data_dir, model.CAMPAIGNS),
        orders=read_table(spark, data_dir, model.ORDERS),
        order_items=read_table(spark, data_dir, model.ORDER_ITEMS),
        reviews=read_table(spark, data_dir, model.REVIEWS),
        etl_control=read_table_if_present(spark, data_dir, model.ETL_CONTROL),
    )
