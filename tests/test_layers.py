"""Layer jobs on small landing folders written by the test (all rows are invented)."""

import datetime as dt
import json
import os
import uuid

import pytest

from freshlake.plans import layers
from freshlake.sources import tables
from freshlake.specs import FEEDS

L1, L2, L3 = "2024-01-02", "2024-01-03", "2024-01-05"

# Made-up feed files: a short row, a non-integer quantity, empty fields, a late line
# that changes an earlier order, and a status correction in a later file.
FILES = {
    L1: {
        "orders_2024-01-01_s000.csv": "order_id,customer_id,order_date,city,payment_mode,status\n"
                                      "O1,C1,2024-01-01 10:00:00,A,UPI,delivered\n"
                                      "O2,,2024-01-01 11:00:00,A,COD,delivered\n"
                                      "O3,C2,2024-01-01 12:00:00,B\n",
        "order_items_2024-01-01_s000.csv": "item_id,order_id,product_id,product_name,category,qty,unit_price,discount_pct\n"
                                           "I1,O1,P1,Milk,Dairy,2,100,10\n"
                                           "I2,O2,P2,\"Eggs, large\",Dairy,2.5,40,0\n"
                                           "I3,O3,P1,Milk,Dairy,1,,\n",
        "delivery_2024-01-01_s000.csv": "delivery_id,order_id,rider_id,pickup_time,delivery_time,zone,distance_km,status\n"
                                        "D1,O1,R1,2024-01-01 10:10:00,2024-01-01 10:40:00,Z1,2.5,success\n"
                                        "D2,O2,R1,2024-01-01 11:10,,Z1,x,failed\n",
        "customers_2024-01-01_s000.json": json.dumps([
            {"customer_id": "C1", "name": "Ann", "email": "ann@example.com", "phone": "+00-1",
             "city": "A", "registered_on": "2023-05-20", "loyalty_points": 5},
            {"customer_id": "C2", "name": "Bo", "email": None, "phone": "", "city": "B",
             "registered_on": "2023/05/20", "loyalty_points": 2.5}], indent=1),
    },
    L2: {
        "orders_2024-01-02_s000.csv": "order_id,customer_id,order_date,city,payment_mode,status\n"
                                      "O1,C1,2024-01-01 10:00:00,A,UPI,returned\n"
                                      "O4,C1,2024-01-02 09:00:00,A,Card,delivered\n",
        "order_items_2024-01-02_s000.csv": "item_id,order_id,product_id,product_name,category,qty,unit_price,discount_pct\n"
                                           "I4,O2,P1,Milk,Dairy,1,100,0\n"
                                           "I5,O4,P2,Eggs,Dairy,3,40,5\n",
    },
    L3: {
        # a reload of the first orders file, later than the correction
        "orders_2024-01-01_s000.csv": "order_id,customer_id,order_date,city,payment_mode,status\n"
                                      "O1,C1,2024-01-01 10:00:00,A,UPI,delivered\n",
        "order_items_2024-01-02_s000.csv": "item_id,order_id,product_id,product_name,category,qty,unit_price,discount_pct\n"
                                           "I4,O4,P1,Milk,Dairy,1,100,0\n",
    },
}


@pytest.fixture
def landing(scratch_dir):
    root = f"{scratch_dir}/landing-{uuid.uuid4().hex[:8]}"
    for day, files in FILES.items():
        os.makedirs(f"{root}/{day}")
        for name, text in files.items():
            with open(f"{root}/{day}/{name}", "w", encoding="utf-8") as out:
                out.write(text)
    return root


@pytest.fixture
def lake(scratch_dir):
    return layers.Lake(f"{scratch_dir}/lake-{uuid.uuid4().hex[:8]}")


def snapshot(spark, lake):
    out = {}
    for name, df in {**layers.read_silver(spark, lake), **layers.read_gold(spark, lake)}.items():
        out[name] = sorted(map(str, df.collect()))
    return out


def test_load_bronze_reads_permissively_and_stamps_lineage(spark, landing, lake):
    run = layers.new_run_id()
    counts = layers.load_bronze(spark, landing, lake, dt.date(2024, 1, 2), run)
    assert sorted(counts) == [("raw_customers", dt.date(2024, 1, 2), 2),
                              ("raw_delivery_logs", dt.date(2024, 1, 2), 2),
                              ("raw_order_items", dt.date(2024, 1, 2), 3),
                              ("raw_orders", dt.date(2024, 1, 2), 3)]
    orders = {r["order_id"]: r for r in layers.read_bronze(spark, lake, FEEDS[0]).collect()}
    assert orders["O3"]["payment_mode"] is None and orders["O3"]["status"] is None  # short row
    assert orders["O2"]["customer_id"] is None                                     # empty field
    assert orders["O1"]["_source_file"].endswith("/2024-01-02/orders_2024-01-01_s000.csv")
    assert orders["O1"]["_ingested_date"] == dt.date(2024, 1, 2)
    items = {r["item_id"]: r for r in layers.read_bronze(spark, lake, FEEDS[1]).collect()}
    assert items["I2"]["qty"] is None and items["I2"]["product_name"] == "Eggs, large"
    customers = {r["customer_id"]: r for r in layers.read_bronze(spark, lake, FEEDS[3]).collect()}
    assert customers["C2"]["loyalty_points"] is None and customers["C1"]["loyalty_points"] == 5


def test_run_all_layers_twice(spark, landing, lake):
    layers.run_all_layers(spark, landing, lake)
    first = snapshot(spark, lake)
    counts = {(layer, t): n for layer, t, n in layers.stored_row_counts(spark, lake)}
    assert counts[("bronze", "raw_orders")] == 6 and counts[("silver", "orders")] == 4
    orders = {r["order_id"]: r for r in layers.read_silver(spark, lake)["orders"].collect()}
    assert orders["O1"]["status"] == "returned"  # the reload does not undo the correction
    assert str(orders["O2"]["order_total"]) == "0.00"  # its only priced line moved to O4 later
    assert str(orders["O4"]["order_total"]) == "214.00"
    layers.run_all_layers(spark, landing, lake)
    counts2 = {(layer, t): n for layer, t, n in layers.stored_row_counts(spark, lake)}
    assert counts2[("bronze", "raw_orders")] == 12
    assert snapshot(spark, lake) == first


class Stop(Exception):
    pass


@pytest.mark.parametrize("event,nth", [("bronze_committed", 2), ("silver_stored", 2), ("version_written", 6)])
def test_resume_after_stop_equals_one_run(spark, landing, scratch_dir, event, nth):
    whole = layers.Lake(f"{scratch_dir}/whole-{uuid.uuid4().hex[:8]}")
    layers.run_all_layers(spark, landing, whole)
    stopped = layers.Lake(f"{scratch_dir}/stopped-{uuid.uuid4().hex[:8]}")
    seen = {"n": 0}

    def hook(name, *_):
        if name == event:
            seen["n"] += 1
            if seen["n"] == nth:
                raise Stop()
    run = layers.new_run_id()
    with pytest.raises(Stop):
        layers.run_all_layers(spark, landing, stopped, run, hook=hook)
    layers.run_all_layers(spark, landing, stopped, run)
    assert snapshot(spark, stopped) == snapshot(spark, whole)
    for spec in FEEDS:
        b1 = sorted(map(str, layers.read_bronze(spark, stopped, spec).drop("_source_file").collect()))
        b2 = sorted(map(str, layers.read_bronze(spark, whole, spec).drop("_source_file").collect()))
        assert b1 == b2


def test_incremental_equals_full_rebuild(spark, landing, scratch_dir):
    inc = layers.Lake(f"{scratch_dir}/inc-{uuid.uuid4().hex[:8]}")
    run = layers.new_run_id()
    for day in layers.landing_dates(spark, landing):
        layers.incremental_daily_load(spark, landing, inc, day, run)
    full = layers.Lake(f"{scratch_dir}/full-{uuid.uuid4().hex[:8]}")
    layers.run_all_layers(spark, landing, full)
    assert snapshot(spark, inc) == snapshot(spark, full)
    # all dates in one call, with layers working on different dates at once
    at_once = layers.Lake(f"{scratch_dir}/at-once-{uuid.uuid4().hex[:8]}")
    days = layers.landing_dates(spark, landing)
    counts = layers.incremental_daily_loads(spark, landing, at_once, days)
    assert snapshot(spark, at_once) == snapshot(spark, full)
    assert [n for day, table, n in counts if table == "orders"] == [3, 4, 4]
    # repeating a date changes nothing
    layers.incremental_daily_load(spark, landing, inc, dt.date(2024, 1, 5), layers.new_run_id())
    assert snapshot(spark, inc) == snapshot(spark, full)


def test_refresh_silver_rerun_changes_nothing(spark, landing, lake):
    layers.load_bronze_dates(spark, landing, lake, layers.landing_dates(spark, landing), "r1")
    layers.refresh_silver(spark, lake)
    before = {t: sorted(map(str, df.collect())) for t, df in layers.read_silver(spark, lake).items()}
    layers.refresh_silver(spark, lake)
    after = {t: sorted(map(str, df.collect())) for t, df in layers.read_silver(spark, lake).items()}
    assert before == after
    assert tables.read_table(spark, lake.silver("customers")).count() == 2


@pytest.mark.parametrize("day", [dt.date(2024, 1, 2), dt.date(2024, 1, 3), dt.date(2024, 1, 5), dt.date(2024, 2, 1)])
def test_a_withdrawn_load_never_was(spark, landing, scratch_dir, day):
    lake = layers.Lake(f"{scratch_dir}/withdrawn-{uuid.uuid4().hex[:8]}")
    layers.run_all_layers(spark, landing, lake)
    before = {t: (df.count(), df.where(f"_ingested_date = DATE'{day}'").count()) for t, df in layers.read_silver(spark, lake).items()}
    counts = layers.withdraw_load_date(spark, lake, day)
    without = layers.Lake(f"{scratch_dir}/without-{uuid.uuid4().hex[:8]}")
    dates = [d for d in layers.landing_dates(spark, landing) if d != day]
    layers.load_bronze_dates(spark, landing, without, dates, "r1")
    layers.refresh_silver(spark, without)
    layers.refresh_gold(spark, without)
    assert snapshot(spark, lake) == snapshot(spark, without)
    for table, removed, reverted, left in counts:
        assert left + removed == before[table][0] and removed + reverted == before[table][1]
        assert left == layers.read_silver(spark, lake)[table].count()
    assert [(t, 0, 0, n) for t, _, _, n in counts] == layers.withdraw_load_date(spark, lake, day)
    assert snapshot(spark, lake) == snapshot(spark, without)


def test_erased_customers_are_in_no_stored_file(spark, landing, lake):
    layers.run_all_layers(spark, landing, lake)
    layers.refresh_silver(spark, lake)
    revenue = sorted(map(str, layers.read_gold(spark, lake)["daily_revenue_by_city"].collect()))
    asked = spark.createDataFrame([(" C1 ",), ("C1",), (None,), ("",)], "customer_id string")
    counts, left = layers.erase_customers(spark, lake, asked)
    assert counts == [("bronze", "raw_customers", 1, 1), ("bronze", "raw_orders", 4, 6), ("silver", "customers", 1, 1),
                      ("silver", "orders", 2, 4), ("gold", "customer_summary", 1, 1)]
    assert left == []
    assert sorted(map(str, layers.read_gold(spark, lake)["daily_revenue_by_city"].collect())) == revenue
    for folder, _, names in os.walk(lake.root):
        for name in names:
            if name.startswith("part-"):
                stored = spark.read.parquet(f"{folder}/{name}")
                if "customer_id" in stored.columns:
                    assert stored.where("trim(customer_id) = 'C1'").isEmpty(), folder
    assert [c[2] for c in layers.erase_customers(spark, lake, asked)[0]] == [0] * 5


def test_files_with_another_header_are_set_aside(spark, landing, lake):
    day = dt.date(2024, 1, 2)
    path = f"{landing}/{day}/orders_2024-01-01_s001.csv"
    text = "order_id,customer_id,order_date,city,status,payment_mode\nO7,C1,2024-01-01 10:00:00,A,delivered,UPI\n"
    with open(path, "w", encoding="utf-8") as out:
        out.write(text)
    found = layers.load_checked_bronze(spark, landing, lake, [day], "r1")
    assert sorted(f[2:] for f in found) == [("delivery_2024-01-01_s000.csv", True, 2), ("order_items_2024-01-01_s000.csv", True, 3),
                                            ("orders_2024-01-01_s000.csv", True, 3), ("orders_2024-01-01_s001.csv", False, 1)]
    assert layers.read_bronze(spark, lake, FEEDS[0]).count() == 3 and layers.read_bronze(spark, lake, FEEDS[3]).count() == 2
    with open(f"{landing}/_refused/{day}/orders_2024-01-01_s001.csv", encoding="utf-8") as kept:
        assert kept.read() == text
