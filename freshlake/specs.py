"""Declarative description of the four raw feeds.

Each feed names its raw schema (every field nullable, applied on read and never
inferred), its file format, its business key and its table names in the three layers.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import types as T

INGESTED_DATE = "_ingested_date"
SOURCE_FILE = "_source_file"
LINEAGE_COLUMNS = (INGESTED_DATE, SOURCE_FILE)


@dataclass(frozen=True)
class FeedSpec:
    """One raw feed: how it arrives and where it is stored."""

    name: str  # folder name of the feed in the landing area
    file_format: str  # "csv" (with header) or "json" (multi-line array)
    schema: T.StructType
    key: str
    bronze_table: str
    silver_table: str

    @property
    def feed_columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def with_columns(self, names: list[str]) -> FeedSpec:
        """The same feed with further string columns after its own."""
        return replace(self, schema=T.StructType([*self.schema.fields, *[T.StructField(n, T.StringType()) for n in names]]))


def _schema(ddl_fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in ddl_fields])


S, I, D = T.StringType(), T.IntegerType(), T.DoubleType()

ORDERS = FeedSpec(
    name="orders",
    file_format="csv",
    schema=_schema([("order_id", S), ("customer_id", S), ("order_date", S), ("city", S),
                    ("payment_mode", S), ("status", S)]),
    key="order_id",
    bronze_table="raw_orders",
    silver_table="orders",
)

ORDER_ITEMS = FeedSpec(
    name="order_items",
    file_format="csv",
    schema=_schema([("item_id", S), ("order_id", S), ("product_id", S), ("product_name", S),
                    ("category", S), ("qty", I), ("unit_price", D), ("discount_pct", D)]),
    key="item_id",
    bronze_table="raw_order_items",
    silver_table="order_items",
)

DELIVERIES = FeedSpec(
    name="delivery",
    file_format="csv",
    schema=_schema([("delivery_id", S), ("order_id", S), ("rider_id", S), ("pickup_time", S),
                    ("delivery_time", S), ("zone", S), ("distance_km", D), ("status", S)]),
    key="delivery_id",
    bronze_table="raw_delivery_logs",
    silver_table="delivery_logs",
)

CUSTOMERS = FeedSpec(
    name="customers",
    file_format="json",
    schema=_schema([("customer_id", S), ("name", S), ("email", S), ("phone", S), ("city", S),
                    ("registered_on", S), ("loyalty_points", I)]),
    key="customer_id",
    bronze_table="raw_customers",
    silver_table="customers",
)

# Ingestion order; silver is built customers, items, orders, deliveries (items first,
# because order totals are computed from stored silver items).
FEEDS: tuple[FeedSpec, ...] = (ORDERS, ORDER_ITEMS, DELIVERIES, CUSTOMERS)
SILVER_ORDER: tuple[FeedSpec, ...] = (CUSTOMERS, ORDER_ITEMS, ORDERS, DELIVERIES)
FEEDS_BY_BRONZE = {f.bronze_table: f for f in FEEDS}

# Gold report table names, in refresh order.
GOLD_TABLES = ("daily_revenue_by_city", "product_return_summary",
               "delivery_zone_performance", "customer_summary")

# Names under which silver tables are registered for SQL.
SILVER_VIEW_NAMES = {
    "customers": "silver_customers",
    "order_items": "silver_order_items",
    "orders": "silver_orders",
    "delivery_logs": "silver_delivery_logs",
}
