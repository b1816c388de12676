"""Silver cleansing and the latest-version rule, on small rows built here."""

import datetime as dt
import random
from decimal import Decimal


from freshlake.operators import cleansing
from freshlake.operators.dedupe import latest_row_per_key

ORDERS = ("order_id string, customer_id string, order_date string, city string, payment_mode string, "
          "status string, _ingested_date date, _source_file string")
ITEMS = ("item_id string, order_id string, product_id string, product_name string, category string, "
         "qty int, unit_price double, discount_pct double, _ingested_date date, _source_file string")
DELIVERIES = ("delivery_id string, order_id string, rider_id string, pickup_time string, "
              "delivery_time string, zone string, distance_km double, status string, "
              "_ingested_date date, _source_file string")
CUSTOMERS = ("customer_id string, name string, email string, phone string, city string, "
             "registered_on string, loyalty_points int, _ingested_date date, _source_file string")
D1, D2, D3 = dt.date(2024, 1, 2), dt.date(2024, 1, 3), dt.date(2024, 1, 6)
F1, F2 = "file:/landing/orders_2024-01-01_s000.csv", "file:/landing/orders_2024-01-02_s000.csv"


def test_latest_row_prefers_newer_file_then_later_load(spark):
    rows = [
        ("O1", "C1", "2024-01-01 10:00:00", "A", "UPI", "delivered", D1, F1),
        ("O1", "C1", "2024-01-01 10:00:00", "A", "UPI", "returned", D2, F2),   # correction
        ("O1", "C1", "2024-01-01 10:00:00", "A", "UPI", "delivered", D3, F1),  # reload of old file
        ("O2", "", "2024-01-01 11:00:00", "B", "COD", "cancelled", D1, F1),
        ("O2", "", "2024-01-01 11:00:00", "B", "COD", "cancelled", D1, F1),    # exact copy
        (None, "C9", "x", "C", "Card", "pending", D1, F1),
        (None, "C9", "y", "C", "Card", "pending", D2, F2),
    ]
    out = latest_row_per_key(spark.createDataFrame(rows, ORDERS), "order_id")
    got = {r["order_id"]: r for r in out.collect()}
    assert len(got) == 3
    assert got["O1"]["status"] == "returned"
    assert got[None]["order_date"] == "y"
    assert out.columns == spark.createDataFrame(rows, ORDERS).columns


def test_latest_row_is_independent_of_input_order(spark):
    rng = random.Random(3)
    rows = [(f"K{rng.randint(0, 5)}", str(rng.randint(0, 3)), None, None, None, str(rng.randint(0, 2)),
             D1 + dt.timedelta(days=rng.randint(0, 3)), f"f{rng.randint(0, 2)}") for _ in range(60)]
    a = latest_row_per_key(spark.createDataFrame(rows, ORDERS), "order_id").collect()
    rng.shuffle(rows)
    b = latest_row_per_key(spark.createDataFrame(rows, ORDERS).repartition(5), "order_id").collect()
    assert sorted(a) == sorted(b)
    # every output row is an input row
    assert set(map(tuple, a)) <= set(map(tuple, rows))


def test_clean_customers(spark):
    # invented customers, made up for the test
    rows = [("C1", "Ann", "ann@example.com", "+00-1", "A", "2023-05-20", 5, D1, F1),
            ("C1", "Ann", "ann@example.com", "+00-1", "A", "2023-05-20", 5, D1, F1),
            ("C2", "Bo", "", None, "B", "2023/05/20", -3, D1, F1)]
    out = {r["customer_id"]: r for r in cleansing.clean_customers(spark.createDataFrame(rows, CUSTOMERS)).collect()}
    assert len(out) == 2
    assert len(out["C1"]["email"]) == 64 and out["C1"]["email"] != "ann@example.com"
    assert out["C1"]["registered_on"] == dt.date(2023, 5, 20)
    assert out["C2"]["registered_on"] is None and out["C2"]["phone"] is None
    assert out["C2"]["email"] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert out["C2"]["loyalty_points"] == -3


def test_clean_items_and_orders_totals(spark):
    items = spark.createDataFrame([
        ("I1", "O1", "P1", "Milk", "Dairy", 2, 100.0, 10.0, D1, F1),
        ("I1", "O1", "P1", "Milk", "Dairy", 2, 100.0, 10.0, D1, F1),
        ("I2", "O1", "P2", "Egg", "Dairy", 3, 40.0, 0.0, D1, F1),
        ("I3", None, "P2", "Egg", "Dairy", 1, 40.0, 0.0, D1, F1),
        ("I4", "O3", "P3", "Gold", "Misc", 1, 1e9, 0.0, D1, F1)], ITEMS)
    silver_items = cleansing.clean_order_items(items)
    assert silver_items.count() == 4
    orders = spark.createDataFrame([
        ("O1", "", "2024-01-01 10:00:00", "A", "UPI", "delivered", D1, F1),
        ("O2", "C2 ", "2024-01-01 10:00", "A", "UPI", "delivered", D1, F1),
        ("O3", "C3", "2024-01-01 10:00:00", "A", "UPI", "delivered", D1, F1),
        (None, "C4", "2024-01-01 10:00:00", "A", "UPI", "delivered", D1, F1)], ORDERS)
    out = {r["order_id"]: r for r in cleansing.clean_orders(orders, cleansing.order_totals(silver_items)).collect()}
    assert out["O1"]["customer_id"] is None
    assert out["O1"]["order_total"] == Decimal("300.00") and out["O1"]["total_discount"] == Decimal("20.00")
    assert out["O2"]["customer_id"] == "C2 " and out["O2"]["order_date"] is None
    assert out["O2"]["order_total"] == Decimal("0.00")  # no lines
    assert out["O3"]["order_total"] == Decimal("0.00")  # its only line has no price
    assert out[None]["order_total"] == Decimal("0.00")  # NULL id matches no total


def test_clean_orders_overflowing_total_is_null(spark):
    items = spark.createDataFrame([
        (f"I{i}", "O1", "P", "n", "c", 1, 99999999.0, 0.0, D1, F1) for i in range(3)], ITEMS)
    orders = spark.createDataFrame([("O1", "C", "2024-01-01 10:00:00", "A", "UPI", "delivered", D1, F1)], ORDERS)
    items_silver = cleansing.clean_order_items(items)
    row = cleansing.clean_orders(orders, cleansing.order_totals(items_silver)).first()
    assert row["order_total"] is None


def test_clean_deliveries(spark):
    rows = [("D1", "O1", "R1", "2024-01-01 10:00:00", "2024-01-01 11:03:00", "Z", 2.25, "success", D1, F1),
            ("D2", "O1", "R1", "2024-01-01 10:00", None, "Z", 1.0, "failed", D1, F1),
            ("D3", "O2", "R1", "2024-01-01 10:00:00", None, "Z", None, "success", D1, F1),
            ("D4", "O2", "R1", "2024-01-01 10:00:00", "2024-01-01 09:59:00", "Z", 3.0, None, D1, F1)]
    out = {r["delivery_id"]: r for r in cleansing.clean_deliveries(spark.createDataFrame(rows, DELIVERIES)).collect()}
    assert out["D1"]["delivery_duration_mins"] == 63.0 and out["D1"]["is_incomplete"] is False
    assert out["D1"]["distance_km"] == Decimal("2.25")
    assert out["D2"]["pickup_time"] == dt.datetime(2024, 1, 1, 10, 0)
    assert out["D2"]["delivery_duration_mins"] is None and out["D2"]["is_incomplete"] is True
    assert out["D3"]["is_incomplete"] is True
    assert out["D4"]["delivery_duration_mins"] == -1.0 and out["D4"]["is_incomplete"] is False


def test_dedupe_plan_combines_before_the_shuffle(spark):
    df = spark.createDataFrame([("O1", None, None, None, None, "x", D1, F1)], ORDERS)
    plan = latest_row_per_key(df, "order_id")._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan
