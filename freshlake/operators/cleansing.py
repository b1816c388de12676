"""Silver cleansing: raw feed rows to one typed, masked, enriched row per key.

Each function deduplicates first (latest version per key) and passes through every
column it does not rewrite, lineage included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshlake.functions import expressions as X
from freshlake.operators.dedupe import latest_row_per_key
from freshlake.specs import CUSTOMERS, DELIVERIES, ORDER_ITEMS, ORDERS


def clean_customers(raw_customers: DataFrame) -> DataFrame:
    """One row per ``customer_id``, masked by :func:`mask_customers`."""
    return mask_customers(latest_row_per_key(raw_customers, CUSTOMERS.key))


def mask_customers(customers: DataFrame) -> DataFrame:
    """``registered_on`` as a date; email and phone hashed."""
    return customers.withColumns({
        "registered_on": X.parse_date("registered_on"),
        "loyalty_points": F.col("loyalty_points").cast("int"),
        "email": X.mask_sha256("email"),
        "phone": X.mask_sha256("phone"),
    })


def clean_order_items(raw_items: DataFrame) -> DataFrame:
    """One row per ``item_id``, priced by :func:`price_lines`."""
    return price_lines(latest_row_per_key(raw_items, ORDER_ITEMS.key))


def price_lines(lines: DataFrame) -> DataFrame:
    """Prices as exact decimals; net price and discount per line.

    No range is checked: zero or negative quantities and out-of-range discounts are used
    as given.
    """
    typed = lines.withColumns({
        "qty": F.col("qty").cast("int"),
        "unit_price": X.to_money("unit_price"),
        "discount_pct": X.to_percent("discount_pct"),
    })
    return typed.withColumns({
        "net_price": X.net_price("qty", "unit_price", "discount_pct"),
        "discount_amount": X.discount_amount("qty", "unit_price", "discount_pct"),
    })


def order_totals(silver_items: DataFrame) -> DataFrame:
    """Per ``order_id`` (NULL one group): summed ``net_price`` and ``discount_amount``.

    ``sum`` of ``decimal(10,2)`` is ``decimal(20,2)``, so no total can overflow.
    """
    return silver_items.groupBy("order_id").agg(
        F.sum("net_price").alias("order_total"),
        F.sum("discount_amount").alias("total_discount"),
    )


def parse_orders(orders: DataFrame) -> DataFrame:
    """Order time parsed (``yyyy-MM-dd HH:mm:ss`` only); an empty customer id is a guest."""
    return orders.withColumns({
        "order_date": X.parse_timestamp("order_date"),
        "customer_id": X.blank_to_null("customer_id"),
    })


def attach_totals(orders: DataFrame, totals: DataFrame,
                  on: str | list[str] = "order_id") -> DataFrame:
    """Add ``order_total`` and ``total_discount`` from :func:`order_totals`.

    Orders without lines get 0.00; a total that does not fit ``decimal(10,2)`` becomes
    NULL (zero is filled first and the cast comes second, so an overflow never looks like
    zero). A NULL order id matches no total.
    """
    joined = orders.join(totals, on=on, how="left")
    return joined.withColumns({
        "order_total": X.fill_zero("order_total", "decimal(20,2)").try_cast(X.MONEY),
        "total_discount": X.fill_zero("total_discount", "decimal(20,2)").try_cast(X.MONEY),
    }).select(*orders.columns, "order_total", "total_discount")


def clean_orders(raw_orders: DataFrame, totals: DataFrame) -> DataFrame:
    """One row per ``order_id``; order time parsed; guests as NULL; totals attached.

    ``totals`` is :func:`order_totals` over silver items.
    """
    return attach_totals(parse_orders(latest_row_per_key(raw_orders, ORDERS.key)), totals)


def clean_deliveries(raw_deliveries: DataFrame) -> DataFrame:
    """One row per ``delivery_id``, timed by :func:`time_deliveries`."""
    return time_deliveries(latest_row_per_key(raw_deliveries, DELIVERIES.key))


def time_deliveries(deliveries: DataFrame) -> DataFrame:
    """Times parsed with a minute fallback; duration in minutes (any status, possibly
    negative) and an incompleteness flag."""
    parsed = deliveries.withColumns({
        "pickup_time": X.parse_timestamp_fallback("pickup_time"),
        "delivery_time": X.parse_timestamp_fallback("delivery_time"),
        "distance_km": X.to_money("distance_km"),
    })
    return parsed.withColumns({
        "delivery_duration_mins": X.minutes_between("pickup_time", "delivery_time"),
        "is_incomplete": X.flag_incomplete("status", "pickup_time", "delivery_time"),
    })


def clean_all(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All four silver tables from raw tables keyed by bronze name.

    Returned keys are the silver table names. Order totals come from the cleaned items
    in the same plan.
    """
    items = clean_order_items(raw[ORDER_ITEMS.bronze_table])
    return {
        CUSTOMERS.silver_table: clean_customers(raw[CUSTOMERS.bronze_table]),
        ORDER_ITEMS.silver_table: items,
        ORDERS.silver_table: clean_orders(raw[ORDERS.bronze_table], order_totals(items)),
        DELIVERIES.silver_table: clean_deliveries(raw[DELIVERIES.bronze_table]),
    }
