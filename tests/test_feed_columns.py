"""A feed that gains a column midway. All rows are invented for the test."""

import os

import pytest

from freshlake.plans import layers
from freshlake.sources import tables
from freshlake.specs import ORDERS
from tests.test_layers import lake, landing  # fixtures

HEADER = "order_id,customer_id,order_date,city,payment_mode,status"
DAYS = ["2024-01-06", "2024-01-07"]


def write(landing, day, name, text):
    os.makedirs(f"{landing}/{day}", exist_ok=True)
    with open(f"{landing}/{day}/{name}", "w", encoding="utf-8") as out:
        out.write(text)


@pytest.fixture
def wider(landing):
    """The landing folder with two more days: files with and without the column on the first, and a
    reload of an old file on the second."""
    write(landing, DAYS[0], "orders_2024-01-05_s000.csv", f"{HEADER},channel\n"
          "O1,C1,2024-01-01 10:00:00,A,UPI,delivered,app\nO5,C1,2024-01-05 10:00:00,A,UPI,delivered,\n")
    write(landing, DAYS[0], "orders_2024-01-05_s001.csv", f"{HEADER}\nO6,C1,2024-01-05 10:00:00,A,UPI,delivered\n")
    write(landing, DAYS[1], "orders_2024-01-01_s000.csv", f"{HEADER}\nO1,C1,2024-01-01 10:00:00,A,UPI,cancelled\n")
    return landing


def channels(rows):
    return sorted((r.order_id or "", r.channel) for r in rows.where("channel is not null").collect())


def without_channel(rows):
    return sorted(map(str, rows.drop("channel").select(sorted(set(rows.columns) - {"channel"})).collect()))


@pytest.mark.parametrize("daily", [False, True])
def test_layers_gain_the_column_and_nothing_else_changes(spark, wider, lake, daily):
    days = layers.landing_dates(spark, wider)
    adopted = []
    for portion in (days[:3], days[3:]):
        adopted.append(layers.adopt_new_columns(spark, wider, lake, portion))
        if daily:
            layers.incremental_daily_loads(spark, wider, lake, portion)
        else:
            layers.load_bronze_dates(spark, wider, lake, portion, "run")
            layers.refresh_silver(spark, lake)
    assert adopted == [{}, {"raw_orders": ["channel"]}]
    assert layers.adopt_new_columns(spark, wider, lake, days) == {}
    bronze, silver = layers.read_bronze(spark, lake, ORDERS), layers.read_silver(spark, lake)["orders"]
    assert channels(bronze) == channels(silver) == [("O1", "app")]

    plain = layers.Lake(f"{lake.root}-plain")
    layers.run_all_layers(spark, wider, plain)
    assert without_channel(bronze) == without_channel(layers.read_bronze(spark, plain, ORDERS))
    assert without_channel(silver) == without_channel(layers.read_silver(spark, plain)["orders"])

    # Maintenance and erasure keep the column.
    tables.compact(spark, lake.silver("orders"))
    layers.maintain_stored_tables(spark, lake)
    layers.erase_customers(spark, lake, spark.createDataFrame([("C2",)], "customer_id string"))
    assert channels(layers.read_bronze(spark, lake, ORDERS)) == channels(layers.read_silver(spark, lake)["orders"]) == [("O1", "app")]


def test_checked_loads_take_files_with_and_without_the_column(spark, wider, lake):
    days = layers.landing_dates(spark, wider)
    write(wider, DAYS[1], "orders_2024-01-06_s000.csv", f"{HEADER},coupon\nO7,C1,2024-01-05 10:00:00,A,UPI,delivered,X\n")
    layers.adopt_new_columns(spark, wider, lake, days[:4])
    found = layers.load_checked_bronze(spark, wider, lake, days, "run")
    assert [name for table, _, name, accepted, _ in found if not accepted] == ["orders_2024-01-06_s000.csv"]
    assert channels(layers.read_bronze(spark, lake, ORDERS)) == [("O1", "app")]


@pytest.mark.parametrize("more", ["coupon", "status", "channel,Channel", "a b", ""])
def test_columns_that_clash_are_refused(spark, wider, lake, more):
    write(wider, DAYS[1], "orders_2024-01-06_s000.csv", f"{HEADER},{more}\nO7,C1,2024-01-05 10:00:00,A,UPI,delivered,X\n")
    with pytest.raises(ValueError, match="orders"):
        layers.adopt_new_columns(spark, wider, lake, layers.landing_dates(spark, wider))
    assert layers.read_bronze(spark, lake, ORDERS).columns[-3] == "status"
