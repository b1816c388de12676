"""Order changes, customer exports and lookups by key, on made-up rows."""

import datetime as dt
import json
import os
import random
import uuid

from freshlake.operators import cleansing
from freshlake.plans import handover
from freshlake.sources import tables

ORDERS = "order_id string, customer_id string, order_date string, city string, payment_mode string, status string, "
ITEMS = ("item_id string, order_id string, product_id string, product_name string, category string, qty int, "
         "unit_price double, discount_pct double, ")
LINEAGE = "_ingested_date date, _source_file string"


def raw_rows(spark, n=150, days=7):
    """Orders and lines with reloads of older files, moved lines, and NULL keys."""
    rng = random.Random(7)

    def lineage(feed):
        business = rng.randrange(1, days)
        return dt.date(2024, 1, rng.randrange(business, days + 1)), f"file:/in/{feed}_2024-01-0{business}_s000.csv"

    orders = [(rng.choice(["O1", "O2", "O3", "O4", "O5", None]), rng.choice(["C1", " C1", "C2", ""]), "2024-01-01 10:00:00",
               rng.choice("AB"), None, rng.choice(["delivered", "returned"]), *lineage("orders")) for _ in range(n // 5)]
    items = [(rng.choice([None, *[f"I{i}" for i in range(25)]]), rng.choice(["O1", "O2", "O3", "O9", None]), "P", "Milk", "Dairy",
              rng.choice([None, 1, 2]), rng.choice([5.0, 7.5, 1e7]), 10.0, *lineage("order_items")) for _ in range(n)]
    return spark.createDataFrame(orders, ORDERS + LINEAGE), spark.createDataFrame(items, ITEMS + LINEAGE)


def silver_orders(orders, items):
    return cleansing.clean_orders(orders, cleansing.order_totals(cleansing.clean_order_items(items)))


def test_order_changes_equal_silver_compared_day_by_day(spark, scratch_dir):
    orders, items = raw_rows(spark)
    want, former = set(), {}
    for day in [dt.date(2024, 1, n) for n in range(1, 8)]:
        loaded = [t.where(t["_ingested_date"] <= day) for t in (orders, items)]
        now = {r[0]: tuple(r) for r in silver_orders(*loaded).drop("_ingested_date", "_source_file").collect() if r[0]}
        want |= {(day, key, "update" if key in former else "insert", *row[1:]) for key, row in now.items() if former.get(key) != row}
        former = now
    root = f"{scratch_dir}/changes-{uuid.uuid4().hex}"
    found = handover.store_by_load_date(handover.order_changes(orders, items), root)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert {"insert", "update"} == {r[2] for r in got}
    one = spark.read.parquet(f"{root}/load_date=2024-01-05")
    assert one.count() == sum(r[0] == dt.date(2024, 1, 5) for r in want) > 0
    assert handover.order_changes(orders.limit(0), items).isEmpty()


def test_export_holds_the_records_of_those_who_asked(spark, scratch_dir):
    customers = spark.createDataFrame(
        [("C1", "Ann", "a@example.com", "1", "A", "2020-06-01", 1, dt.date(2024, 1, 1), "f1"),
         (" C1", "Ann", "a@example.com", "1", "A", "2020-06-01", 1, dt.date(2024, 1, 2), "f2"),
         ("C1", "Ann", "a@example.com", "1", "B", "2020-06-01", 1, dt.date(2024, 1, 3), "f3"),
         ("C2", "Bo", None, None, "A", "2021-01-01", 1, dt.date(2024, 1, 1), "f1")],
        "customer_id string, name string, email string, phone string, city string, registered_on string, loyalty_points int, " + LINEAGE)
    orders, items = raw_rows(spark)
    deliveries = spark.createDataFrame([("D1", "O1", "R7"), ("D2", "O2", "R7"), ("D3", None, "R7")],
                                       "delivery_id string, order_id string, rider_id string")
    silver = {"orders": silver_orders(orders, items), "order_items": cleansing.clean_order_items(items), "delivery_logs": deliveries}
    asked = spark.createDataFrame([("C1",), ("C1  ",), ("C7",), (" ",), (None,)], "customer_id string")
    root = f"{scratch_dir}/export-{uuid.uuid4().hex}"
    found = {r[0]: tuple(r)[1:] for r in handover.export_customers(asked, customers, silver, root).collect()}

    theirs = [r for r in silver["orders"].collect() if (r["customer_id"] or "").strip() == "C1"]
    ids = {r["order_id"] for r in theirs} - {None}
    lines = sum(r["order_id"] in ids for r in silver["order_items"].collect())
    assert found == {"C1": (2, len(theirs), lines, len(ids & {"O1", "O2"})), "C7": (0, 0, 0, 0)}
    assert 0 < len(ids) < 5 and lines > 0
    records = handover.exported(spark, root).collect()
    assert {r["customer_id"] for r in records} == {"C1"}
    assert not any("R7" in r["value"] or "C2" in r["value"] for r in records)
    assert {json.loads(r["value"])["email"] for r in records if r["kind"] == "profiles"} == {"a@example.com"}
    assert len([name for name in os.listdir(f"{root}/customer_id=C1") if name.startswith("part-")]) == 1
    nobody = handover.export_customers(asked.limit(0), customers, silver, f"{root}-empty")
    assert nobody.isEmpty()


def test_lookup_reads_only_files_that_can_hold_the_keys(spark, scratch_dir):
    root = f"{scratch_dir}/lookup-{uuid.uuid4().hex}"
    rows = spark.range(2000).selectExpr("concat('K', lpad(id, 5, '0')) AS k", "id AS n").union(
        spark.createDataFrame([(None, 1)], "k string, n long"))
    tables.write_version(rows, root, key="k")
    unsorted = tables.find_keys(spark, root, ["K00007"])
    assert unsorted.files_read == unsorted.files and [r["n"] for r in unsorted.rows.collect()] == [7]

    tables.sort_by_key(spark, root)
    asked = ["K00007", "K01900", "K01900", None, "k00007", "K99999", " K00007"]
    found = tables.find_keys(spark, root, asked)
    assert sorted(r["n"] for r in found.rows.collect()) == [7, 1900]
    assert found.files == 16 and found.files_read == 2 == len(found.rows.inputFiles())
    assert tables.find_keys(spark, root, [None]).rows.isEmpty()

    changed = spark.createDataFrame([("K00007", -7), ("K99999", 5)], "k string, n long")
    tables.append_changes(changed, root, "k")
    assert sorted(r["n"] for r in tables.find_keys(spark, root, asked).rows.collect()) == [-7, 5, 1900]
    assert tables.read_table(spark, root).count() == 2002
