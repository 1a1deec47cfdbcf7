"""Store data model: raw table schemas, keys and the business rules of the reports.

Raw tables arrive as the store's jobs export them: dates are text, money is a
double, nothing is trimmed or case-folded.  Every column except the key may be
NULL.  Schemas are declared here and applied on read; nothing is inferred.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

CUSTOMERS = "customers"
PRODUCTS = "products"
CAMPAIGNS = "marketing_campaigns"
ORDERS = "shop_orders"
ORDER_ITEMS = "order_items"
REVIEWS = "reviews"
ETL_CONTROL = "etl_control"

STORE_TABLES = (CUSTOMERS, PRODUCTS, CAMPAIGNS, ORDERS, ORDER_ITEMS, REVIEWS)
ALL_TABLES = STORE_TABLES + (ETL_CONTROL,)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()

RAW_SCHEMAS: dict[str, T.StructType] = {
    CUSTOMERS: _schema(
        ("customer_id", _L), ("first_name", _S), ("last_name", _S), ("email", _S),
        ("signup_date", _S), ("city", _S), ("country", _S), ("segment", _S),
        ("acquisition_channel", _S),
    ),
    PRODUCTS: _schema(
        ("product_id", _L), ("product_name", _S), ("category", _S),
        ("unit_cost", _D), ("unit_price", _D), ("active", _I),
    ),
    CAMPAIGNS: _schema(
        ("campaign_id", _L), ("campaign_name", _S), ("channel", _S),
        ("start_date", _S), ("end_date", _S), ("budget_usd", _D),
    ),
    ORDERS: _schema(
        ("order_id", _L), ("customer_id", _L), ("order_date", _S), ("status", _S),
        ("payment_method", _S), ("shipping_cost", _D), ("campaign_id", _L),
    ),
    ORDER_ITEMS: _schema(
        ("order_item_id", _L), ("order_id", _L), ("product_id", _L), ("quantity", _I),
        ("unit_price", _D), ("discount_pct", _D),
    ),
    REVIEWS: _schema(
        ("review_id", _L), ("product_id", _L), ("customer_id", _L), ("rating", _I),
        ("review_date", _S), ("comment", _S),
    ),
    ETL_CONTROL: _schema(("process", _S), ("last_processed_date", _S)),
}

# Primary key of each table.
KEYS: dict[str, str] = {
    CUSTOMERS: "customer_id",
    PRODUCTS: "product_id",
    CAMPAIGNS: "campaign_id",
    ORDERS: "order_id",
    ORDER_ITEMS: "order_item_id",
    REVIEWS: "review_id",
    ETL_CONTROL: "process",
}

# Feeds whose key may repeat; rows sharing a key there are verbatim re-sends.
RESENT_FEEDS = (ORDERS, ORDER_ITEMS)

# Date texts of each table (yyyy-MM-dd when well formed).
DATE_COLUMNS: dict[str, tuple[str, ...]] = {
    CUSTOMERS: ("signup_date",),
    CAMPAIGNS: ("start_date", "end_date"),
    ORDERS: ("order_date",),
    REVIEWS: ("review_date",),
}

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    (ORDERS, "customer_id", CUSTOMERS, "customer_id"),
    (ORDERS, "campaign_id", CAMPAIGNS, "campaign_id"),
    (ORDER_ITEMS, "order_id", ORDERS, "order_id"),
    (ORDER_ITEMS, "product_id", PRODUCTS, "product_id"),
    (REVIEWS, "product_id", PRODUCTS, "product_id"),
    (REVIEWS, "customer_id", CUSTOMERS, "customer_id"),
)


@dataclass(frozen=True)
class Rules:
    """Business rules shared by the cleaning steps and the reports."""

    # Order status values, compared exactly (case and spaces matter).
    completed_status: str = "Completado"
    cancelled_statuses: tuple[str, ...] = ("Cancelado", "Reembolsado")
    # Country spellings unified after ASCII lower-casing: alias -> clean name.
    country_aliases: dict[str, str] = field(default_factory=lambda: {
        "arg.": "argentina",
        "brazil": "brasil",
        "ee.uu.": "estados unidos",
        "usa": "estados unidos",
        "méxico": "mexico",
    })
    # Category spellings unified after ASCII lower-casing: alias -> clean name.
    category_aliases: dict[str, str] = field(default_factory=lambda: {
        "electrónica": "electronica",
    })
    # A missing product cost is estimated as this share of the list price.
    cost_ratio: float = 0.65
    # Valid rating scale, inclusive.
    rating_min: int = 1
    rating_max: int = 5
    # Weekday labels from Sunday to Saturday, as the seasonality report shows them.
    weekday_names: tuple[str, ...] = (
        "Domingo", "Lunes", "Martes", "Miercoles", "Jueves", "Viernes", "Sabado",
    )
    # High-water mark of a process that has never run.
    default_mark: str = "1900-01-01"


DEFAULT_RULES = Rules()
