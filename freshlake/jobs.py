"""Job entry points: each takes a session and the folder holding the raw feed tables and
returns the result as a DataFrame.

These are what a scheduler or notebook calls. They read the tables with
:mod:`freshlake.sources.raw`, pin the session to UTC and compose the operators; the
returned DataFrame is lazy unless the job has to store tables to produce it.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshlake.operators import audit, cleansing
from freshlake.operators.dedupe import latest_row_per_key as _latest_row_per_key
from freshlake.plans import layers
from freshlake.plans import (customers, delivery, handover, history, models, products, quality, reports, revenue,
                             segments, sql_reports)
from freshlake.session import ensure_utc, new_work_dir, store_once
from freshlake.sources import tables
from freshlake.sources.raw import read_raw_table, read_raw_tables
from freshlake.specs import CUSTOMERS, DELIVERIES, ORDER_ITEMS, ORDERS, SILVER_ORDER

log = logging.getLogger(__name__)


def silver_from_raw(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four silver tables as lazy plans over the raw tables in ``root``."""
    ensure_utc(spark)
    return cleansing.clean_all(read_raw_tables(spark, root))


def _orders_with(spark: SparkSession, root: str, items: DataFrame) -> DataFrame:
    """Silver orders with totals from the given silver lines."""
    ensure_utc(spark)
    return cleansing.clean_orders(read_raw_table(spark, root, ORDERS.bronze_table), cleansing.order_totals(items))


def _orders_silver(spark: SparkSession, root: str) -> DataFrame:
    return _orders_with(spark, root, clean_order_items(spark, root))


# --- dedupe and silver -----------------------------------------------------------------

def latest_row_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of every raw order."""
    return _latest_row_per_key(read_raw_table(spark, root, ORDERS.bronze_table), ORDERS.key)


def clean_customers(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return cleansing.clean_customers(read_raw_table(spark, root, CUSTOMERS.bronze_table))


def clean_order_items(spark: SparkSession, root: str) -> DataFrame:
    return cleansing.clean_order_items(read_raw_table(spark, root, ORDER_ITEMS.bronze_table))


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    return cleansing.order_totals(clean_order_items(spark, root))


def clean_orders(spark: SparkSession, root: str) -> DataFrame:
    return _orders_silver(spark, root)


def clean_deliveries(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return cleansing.clean_deliveries(read_raw_table(spark, root, DELIVERIES.bronze_table))


# --- gold reports ----------------------------------------------------------------------

def daily_revenue_by_city(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_revenue_by_city(_orders_silver(spark, root))


def product_return_summary(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    items = cleansing.clean_order_items(read_raw_table(spark, root, ORDER_ITEMS.bronze_table))
    orders = cleansing.clean_orders(read_raw_table(spark, root, ORDERS.bronze_table),
                                    cleansing.order_totals(items))
    return reports.product_return_summary(items, orders)


def delivery_zone_performance(spark: SparkSession, root: str) -> DataFrame:
    return reports.delivery_zone_performance(clean_deliveries(spark, root))


def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_summary(_orders_silver(spark, root), clean_customers(spark, root))


# --- the same reports in SQL -----------------------------------------------------------

def _sql_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    sql_reports.register_silver_views(silver_from_raw(spark, root))
    return sql_reports.run_report_sql(spark, name)


def sql_daily_revenue_by_city(spark: SparkSession, root: str) -> DataFrame:
    return _sql_report(spark, root, "daily_revenue_by_city")


def sql_product_return_summary(spark: SparkSession, root: str) -> DataFrame:
    return _sql_report(spark, root, "product_return_summary")


def sql_delivery_zone_performance(spark: SparkSession, root: str) -> DataFrame:
    return _sql_report(spark, root, "delivery_zone_performance")


def sql_customer_summary(spark: SparkSession, root: str) -> DataFrame:
    return _sql_report(spark, root, "customer_summary")


# --- revenue ---------------------------------------------------------------------------

def revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    silver = silver_from_raw(spark, root)
    return revenue.revenue_reconciliation(silver["orders"], silver["customers"])


def payment_mode_mix_by_city(spark: SparkSession, root: str) -> DataFrame:
    return revenue.payment_mode_mix_by_city(_orders_silver(spark, root))


def weekly_revenue_by_city(spark: SparkSession, root: str) -> DataFrame:
    return revenue.weekly_revenue_by_city(_orders_silver(spark, root))


def revenue_rollup_by_month(spark: SparkSession, root: str) -> DataFrame:
    return revenue.revenue_rollup_by_month(_orders_silver(spark, root))


def running_revenue_by_city(spark: SparkSession, root: str) -> DataFrame:
    return revenue.running_revenue_by_city(_orders_silver(spark, root))


def revenue_day_over_day(spark: SparkSession, root: str) -> DataFrame:
    return revenue.revenue_day_over_day(_orders_silver(spark, root))


def daily_active_customers_by_city(spark: SparkSession, root: str) -> DataFrame:
    return revenue.daily_active_customers_by_city(_orders_silver(spark, root))


def approx_distinct_customers_by_city_day(spark: SparkSession, root: str) -> DataFrame:
    return revenue.approx_distinct_customers_by_city_day(_orders_silver(spark, root))


def hourly_order_volume_by_city(spark: SparkSession, root: str) -> DataFrame:
    return revenue.hourly_order_volume_by_city(_orders_silver(spark, root))


def approx_order_value_quantiles_by_city(spark: SparkSession, root: str) -> DataFrame:
    return revenue.approx_order_value_quantiles_by_city(_orders_silver(spark, root))


# --- customers -------------------------------------------------------------------------

def customer_first_last_order(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_first_last_order(_orders_silver(spark, root),
                                               clean_customers(spark, root))


def customer_order_gaps(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_order_gaps(_orders_silver(spark, root))


def repeat_purchase_rate_by_city(spark: SparkSession, root: str) -> DataFrame:
    return customers.repeat_purchase_rate_by_city(_orders_silver(spark, root),
                                                  clean_customers(spark, root))


def signup_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return customers.signup_cohort_retention(_orders_silver(spark, root),
                                             clean_customers(spark, root))


def customer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_rfm_scores(_orders_silver(spark, root), clean_customers(spark, root))


def contact_digest_collisions(spark: SparkSession, root: str) -> DataFrame:
    return customers.contact_digest_collisions(clean_customers(spark, root))


def contact_clear_text_check(spark: SparkSession, root: str) -> DataFrame:
    silver_customers = clean_customers(spark, root)
    summary = reports.customer_summary(_orders_silver(spark, root), silver_customers)
    return customers.contact_clear_text_check(silver_customers, summary)


# --- products --------------------------------------------------------------------------

def _items_and_orders(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    ensure_utc(spark)
    items = cleansing.clean_order_items(read_raw_table(spark, root, ORDER_ITEMS.bronze_table))
    orders = cleansing.clean_orders(read_raw_table(spark, root, ORDERS.bronze_table),
                                    cleansing.order_totals(items))
    return items, orders


def category_return_summary(spark: SparkSession, root: str) -> DataFrame:
    return products.category_return_summary(*_items_and_orders(spark, root))


def product_catalogue(spark: SparkSession, root: str) -> DataFrame:
    return products.product_catalogue(clean_order_items(spark, root))


def top_products_by_city(spark: SparkSession, root: str) -> DataFrame:
    return products.top_products_by_city(*_items_and_orders(spark, root))


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    return products.basket_size_distribution(*_items_and_orders(spark, root))


def discount_by_category(spark: SparkSession, root: str) -> DataFrame:
    return products.discount_by_category(*_items_and_orders(spark, root))


def product_pair_affinity(spark: SparkSession, root: str) -> DataFrame:
    return products.product_pair_affinity(*_items_and_orders(spark, root))


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    return products.approx_top_products(clean_order_items(spark, root))


# --- delivery --------------------------------------------------------------------------

def rider_performance(spark: SparkSession, root: str) -> DataFrame:
    return delivery.rider_performance(clean_deliveries(spark, root))


def zone_daily_sla(spark: SparkSession, root: str) -> DataFrame:
    return delivery.zone_daily_sla(clean_deliveries(spark, root))


def zone_hourly_performance(spark: SparkSession, root: str) -> DataFrame:
    return delivery.zone_hourly_performance(clean_deliveries(spark, root))


def delivered_without_success(spark: SparkSession, root: str) -> DataFrame:
    return delivery.delivered_without_success(_orders_silver(spark, root), clean_deliveries(spark, root))


def order_delivery_attempts(spark: SparkSession, root: str) -> DataFrame:
    return delivery.order_delivery_attempts(_orders_silver(spark, root), clean_deliveries(spark, root))


def order_to_pickup_by_city(spark: SparkSession, root: str) -> DataFrame:
    return delivery.order_to_pickup_by_city(_orders_silver(spark, root), clean_deliveries(spark, root))


def approx_delivery_time_quantiles_by_zone(spark: SparkSession, root: str) -> DataFrame:
    return delivery.approx_delivery_time_quantiles_by_zone(clean_deliveries(spark, root))


# --- data quality ----------------------------------------------------------------------

def feed_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.feed_quality_report(read_raw_tables(spark, root))


def quarantine_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stores accepted and quarantined silver rows in a new folder under the shared one."""
    return quality.store_split(silver_from_raw(spark, root), new_work_dir(spark, "quarantine"))


def orphan_reference_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_reference_report(silver_from_raw(spark, root))


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_key_report(read_raw_tables(spark, root))


def order_status_changes(spark: SparkSession, root: str) -> DataFrame:
    return quality.order_status_changes(read_raw_table(spark, root, ORDERS.bronze_table))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return quality.late_arrival_report(read_raw_tables(spark, root), _orders_silver(spark, root))


# --- stored layers ---------------------------------------------------------------------

UPSERT_SPLIT_DATE = dt.date(2024, 2, 15)


def refresh_silver(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the four silver tables from the raw tables (as bronze) into a fresh lake
    under the shared folder; rows stored per silver table."""
    lake = layers.Lake(new_work_dir(spark, "silver"))
    counts = layers.refresh_silver(spark, lake, bronze=read_raw_tables(spark, root))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def refresh_gold(spark: SparkSession, root: str) -> DataFrame:
    """Store silver from the raw tables, then replace the four gold tables from it; rows
    written per gold table."""
    lake = layers.Lake(new_work_dir(spark, "gold"))
    layers.refresh_silver(spark, lake, bronze=read_raw_tables(spark, root))
    counts = layers.refresh_gold(spark, lake)
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def upsert_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Customers cleaned from loads before the split date, upserted with customers
    cleaned from later loads (applied twice: the second time changes nothing)."""
    ensure_utc(spark)
    raw = read_raw_table(spark, root, CUSTOMERS.bronze_table)
    day = F.col("_ingested_date")
    target = cleansing.clean_customers(raw.where(day < F.lit(UPSERT_SPLIT_DATE)))
    source = cleansing.clean_customers(raw.where(day >= F.lit(UPSERT_SPLIT_DATE)))
    table_root = f"{new_work_dir(spark, 'upsert')}/customers"
    tables.upsert_by_key(target, table_root, CUSTOMERS.key)
    tables.upsert_by_key(source, table_root, CUSTOMERS.key)
    tables.upsert_by_key(source, table_root, CUSTOMERS.key)
    return tables.read_table(spark, table_root)


def upsert_change_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per silver table: keys a later batch would insert, change, leave unchanged, keep."""
    ensure_utc(spark)
    raw = read_raw_tables(spark, root)
    day = F.col("_ingested_date")
    before = cleansing.clean_all({t: df.where(day < F.lit(UPSERT_SPLIT_DATE)) for t, df in raw.items()})
    after = cleansing.clean_all({t: df.where(day >= F.lit(UPSERT_SPLIT_DATE)) for t, df in raw.items()})
    out = None
    for spec in SILVER_ORDER:
        part = audit.upsert_changes(before[spec.silver_table], after[spec.silver_table], spec.key,
                                    spec.silver_table)
        out = part if out is None else out.unionByName(part)
    return out


def revenue_restatement(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return revenue.revenue_restatement(read_raw_table(spark, root, ORDERS.bronze_table),
                                       read_raw_table(spark, root, ORDER_ITEMS.bronze_table),
                                       _orders_silver(spark, root))


# --- stored tables: taking data out, and what versions cost ----------------------------

def _full_lake(spark: SparkSession, root: str, label: str) -> layers.Lake:
    """A fresh lake whose bronze is the raw tables, with silver and gold built from it."""
    lake = layers.Lake(new_work_dir(spark, label))
    raw = read_raw_tables(spark, root)
    layers.import_bronze(spark, lake, raw, layers.new_run_id())
    layers.refresh_silver(spark, lake, bronze=raw)
    layers.refresh_gold(spark, lake)
    return lake


def withdraw_load_date(spark: SparkSession, root: str, load_date: dt.date = dt.date(2024, 2, 15)) -> DataFrame:
    """Withdraw one load date from a lake; keys removed and reverted, and rows left, per silver table."""
    rows = layers.withdraw_load_date(spark, _full_lake(spark, root, "withdraw"), load_date)
    return spark.createDataFrame(rows, "table_name string, removed bigint, reverted bigint, rows bigint")


def erase_customers(spark: SparkSession, root: str, registered: str = "2020") -> DataFrame:
    """Erase the customers registered in a period from a lake; rows affected and left per table."""
    lake = _full_lake(spark, root, "erase")
    asked = read_raw_table(spark, root, CUSTOMERS.bronze_table).where(F.col("registered_on").startswith(registered))
    rows, _ = layers.erase_customers(spark, lake, asked)
    return spark.createDataFrame(rows, "layer string, table_name string, affected bigint, rows bigint")


def silver_vacuum_report(spark: SparkSession, root: str) -> DataFrame:
    """Store silver as of three dates; rows and bytes of each version, and whether it is needed."""
    lake, raw = layers.Lake(new_work_dir(spark, "vacuum")), read_raw_tables(spark, root)
    for last in (dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date.max):
        layers.refresh_silver(spark, lake, bronze={t: df.where(F.col("_ingested_date") <= F.lit(last)) for t, df in raw.items()})
    return spark.createDataFrame(layers.silver_versions(spark, lake),
                                 "table_name string, version bigint, rows bigint, size_bytes bigint, needed boolean")


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return history.customer_history(read_raw_table(spark, root, CUSTOMERS.bronze_table))


def revenue_by_profile_city(spark: SparkSession, root: str) -> DataFrame:
    return history.revenue_by_profile_city(_orders_silver(spark, root), customer_history(spark, root))


def order_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """New and changed orders of every load date, stored by load date."""
    ensure_utc(spark)
    changes = handover.order_changes(read_raw_table(spark, root, ORDERS.bronze_table),
                                     read_raw_table(spark, root, ORDER_ITEMS.bronze_table))
    return handover.store_by_load_date(changes, new_work_dir(spark, "order-changes"))


def customer_data_export(spark: SparkSession, root: str, registered: str = "2020-06") -> DataFrame:
    """Write out the records of the customers registered in a period; records per customer and kind."""
    raw = read_raw_table(spark, root, CUSTOMERS.bronze_table)
    asked = raw.where(F.col("registered_on").startswith(registered))
    return handover.export_customers(asked, raw, silver_from_raw(spark, root), new_work_dir(spark, "customer-export"))


LOOKED_UP_ORDERS = ("ORD-100003", "ORD-100777", "ORD-101200", "ORD-104321", "ORD-111111", "ORD-222222",
                    "ORD-1234567", "ORD-10000100777", "ord-100250")


def orders_by_id(spark: SparkSession, root: str, order_ids: tuple[str, ...] = LOOKED_UP_ORDERS) -> DataFrame:
    """Look up a few orders in stored silver, and log how many of its data files that takes."""
    lake = layers.Lake(new_work_dir(spark, "lookup"))
    layers.refresh_silver(spark, lake, bronze=read_raw_tables(spark, root))
    tables.sort_by_key(spark, lake.silver(ORDERS.silver_table))
    found = tables.find_keys(spark, lake.silver(ORDERS.silver_table), list(order_ids))
    log.info("read %d of %d data files", found.files_read, found.files)
    return found.rows


def peak_deliveries_under_way(spark: SparkSession, root: str) -> DataFrame:
    return delivery.peak_deliveries_under_way(clean_deliveries(spark, root))


# --- identity and segments -------------------------------------------------------------

def customer_identity_resolution(spark: SparkSession, root: str) -> DataFrame:
    new_work_dir(spark, "identity")  # makes sure a checkpoint folder is configured
    return segments.customer_identity_resolution(clean_customers(spark, root))


def customer_segments_kmeans(spark: SparkSession, root: str) -> DataFrame:
    new_work_dir(spark, "segments")
    return segments.customer_segments_kmeans(_orders_silver(spark, root), clean_customers(spark, root))


# --- models and forecasts --------------------------------------------------------------

def delivery_failure_model(spark: SparkSession, root: str) -> DataFrame:
    s = silver_from_raw(spark, root)
    return models.delivery_failure_model(s["delivery_logs"], s["orders"], s["order_items"])


def delivery_duration_model(spark: SparkSession, root: str) -> DataFrame:
    s = silver_from_raw(spark, root)
    return models.delivery_duration_model(s["delivery_logs"], s["orders"], s["order_items"])


def return_propensity_model(spark: SparkSession, root: str) -> DataFrame:
    items = store_once(clean_order_items(spark, root), "items")
    return models.return_propensity_model(_orders_with(spark, root, items), items)


def product_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return models.product_demand_forecast(*reversed(_items_and_orders(spark, root)))


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return models.product_recommendations(*reversed(_items_and_orders(spark, root)), clean_customers(spark, root))


def customer_value_model(spark: SparkSession, root: str) -> DataFrame:
    return models.customer_value_model(_orders_silver(spark, root), clean_customers(spark, root))
