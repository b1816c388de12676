"""Input that must not be lost: old files, corrected dates, quarantined rows, odd folders."""

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from freshlake import jobs
from freshlake.plans import layers, quality, revenue
from freshlake.operators import cleansing


def _read_all(stream, scratch):
    out = tempfile.mkdtemp(dir=scratch)
    query = (stream.writeStream.format("parquet").option("checkpointLocation", f"{out}/log")
             .trigger(availableNow=True).start(f"{out}/rows"))
    query.awaitTermination()
    return stream.sparkSession.read.parquet(f"{out}/rows").count()


def test_corrected_date_counts_once_in_each_first_report(spark):
    orders = spark.createDataFrame(
        [("ORD-1", None, f"2024-01-0{day} 10:00:00", "Ulm", None, "delivered", dt.date(2024, 1, day),
          f"file:/landing/raw/orders/orders_2024-01-0{day}_s000.csv") for day in (1, 5)],
        "order_id string, customer_id string, order_date string, city string, payment_mode string, status string, "
        "_ingested_date date, _source_file string")
    items = spark.createDataFrame(
        [("ITM-1", "ORD-1", "PRD-1", "Milk", "Dairy", 1, 10.0, 0.0, dt.date(2024, 1, 1),
          "file:/landing/raw/order_items/order_items_2024-01-01_s000.csv")],
        "item_id string, order_id string, product_id string, product_name string, category string, qty int, "
        "unit_price double, discount_pct double, _ingested_date date, _source_file string")
    final = cleansing.clean_orders(orders, cleansing.order_totals(cleansing.clean_order_items(items)))
    rows = revenue.revenue_restatement(orders, items, final).orderBy("order_date").collect()
    assert [(r["order_date"].day, r["first_revenue"], r["final_revenue"]) for r in rows] == [(1, 10, None), (5, 10, 10)]


def test_accepted_and_quarantined_rows_are_all_rows(spark, scratch_dir, data_root):
    folder = f"{tempfile.mkdtemp(dir=scratch_dir)}/split"
    silver = jobs.silver_from_raw(spark, f"{data_root}/odd")
    found = quality.store_split(silver, folder)
    for table, rows in silver.items():
        accepted = spark.read.parquet(f"{folder}/accepted/{table}")
        held = spark.read.parquet(f"{folder}/quarantine/{table}").drop("reasons")
        both = accepted.unionByName(held)
        assert both.exceptAll(rows).isEmpty() and rows.exceptAll(both).isEmpty()
        assert found.where(F.col("table_name") == table).count() == held.count()


def test_odd_landing_folders_are_reported(spark, scratch_dir):
    landing = tempfile.mkdtemp(dir=scratch_dir)
    for name in ("2024-01-02", "_work", "2024-1-3"):
        os.mkdir(f"{landing}/{name}")
    with pytest.raises(ValueError, match="2024-1-3"):
        layers.landing_dates(spark, landing)


def test_forecast_covers_every_pair_sold(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    silver = jobs.silver_from_raw(spark, tables_dir)
    sold = (silver["order_items"].where("product_id IS NOT NULL").select("order_id", "product_id").join(
        silver["orders"].where("status = 'delivered' AND order_date IS NOT NULL").select("order_id", "city"), "order_id")
        .select("product_id", "city").distinct())
    forecast = jobs.product_demand_forecast(spark, tables_dir)
    assert forecast.select("product_id", "city").distinct().count() == sold.count()
    assert forecast.where("forecast_units > 0").count() > 0
