"""Alerts for orders without a pickup equal a plain search over all rows, however the rows are cut
into batches. Rows are invented for the test."""

import datetime as dt
import os
import random
import uuid

from freshlake.streaming import alerts
from tests.test_cleansing import DELIVERIES, ORDERS

FIRST = dt.datetime(2024, 1, 1)


def made_up_rows(seed: int):
    """Orders and deliveries of 30 days by load date: late rows, copies, cancelled versions, rows
    without id or time, and pickups around the limit."""
    rng = random.Random(seed)
    orders, deliveries = [], []
    for n in range(150):
        at = FIRST + dt.timedelta(days=rng.randrange(30), seconds=rng.randrange(86400))
        name = None if n % 40 == 7 else f"O{n}"
        shown = "no time" if n % 40 == 9 else str(at)
        for status in rng.choice([["delivered"], ["placed", "placed"], ["placed", "cancelled"], [None]]):
            loaded = at.date() + dt.timedelta(days=rng.choice([0, 1, 1, 7, 8, -1]))
            orders.append((name, "C1", shown, rng.choice(["A", "A", None]) if n % 2 else "B", "UPI", status, loaded, "f"))
        for wait in rng.choice([[], [0], [1800], [1801], [-1], [90000], [1801, 600]]):
            picked = at + dt.timedelta(seconds=wait)
            loaded = picked.date() + dt.timedelta(days=rng.choice([0, 1, 7, 8]))
            deliveries.append((f"D{n}", name, "R1", str(picked), None, "Z", 1.0, "success", loaded, "f"))
    return orders, deliveries


def expected(orders, deliveries):
    def counted(rows, column, order_id):
        for row in rows:
            if row[order_id] and row[column] != "no time":
                at = dt.datetime.fromisoformat(row[column])
                if 0 <= (row[-2] - at.date()).days <= 7:
                    yield row, at
    placed, picked = list(counted(orders, 2, 0)), list(counted(deliveries, 3, 1))
    cancelled = {row[0] for row, _ in placed if row[5] == "cancelled"}
    return {(row[0], at) for row, at in placed if row[0] not in cancelled and not any(
        d[1] == row[0] and dt.timedelta(0) <= p - at <= dt.timedelta(minutes=30) for d, p in picked)}


def land(spark, rows, schema, folder, name):
    """One file of rows in a watched folder."""
    staged = f"{folder}-staged/{name}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staged)
    part = next(f for f in os.listdir(staged) if f.endswith(".parquet"))
    os.rename(f"{staged}/{part}", f"{folder}/{name}.parquet")


def test_table_equals_search(spark):
    orders, deliveries = made_up_rows(1)
    found = alerts.unpicked_orders(spark.createDataFrame(orders, ORDERS), spark.createDataFrame(deliveries, DELIVERIES)).collect()
    assert {(r.order_id, r.order_date) for r in found} == expected(orders, deliveries)
    assert len(found) == len(expected(orders, deliveries)) > 20
    cities = {(o[0], o[2], o[3]) for o in orders}
    assert all((r.order_id, str(r.order_date), r.city) in cities for r in found)


def test_stream_raises_each_alert_once_after_restarts(spark, scratch_dir):
    root = f"{scratch_dir}/alerts-{uuid.uuid4().hex[:8]}"
    orders, deliveries = made_up_rows(2)
    want = expected(orders, deliveries)
    os.makedirs(f"{root}/orders")
    os.makedirs(f"{root}/deliveries")

    def run():
        query = alerts.start_alerts(spark, f"{root}/orders", f"{root}/deliveries", f"{root}/alerts", f"{root}/checkpoint")
        query.awaitTermination()
        return query

    # Deliveries lag behind orders, and one call finds nothing new in them.
    days = [FIRST.date() + dt.timedelta(days=d) for d in (-1, 9, 20, 60)]
    portions = [[[r for r in rows if a <= r[-2] < b] for a, b in zip(days, days[1:])] for rows in (orders, deliveries)]
    steps = [(portions[0][0], []), (portions[0][1], portions[1][0]), (portions[0][2], portions[1][1]), ([], portions[1][2])]
    for n, (new_orders, new_deliveries) in enumerate(steps):
        if new_orders:
            land(spark, new_orders, ORDERS, f"{root}/orders", str(n))
        if new_deliveries:
            land(spark, new_deliveries, DELIVERIES, f"{root}/deliveries", str(n))
        run()
        if n == 0:
            assert alerts.read_alerts(spark, f"{root}/alerts").count() == 0
    early = alerts.read_alerts(spark, f"{root}/alerts").count()
    assert 0 < early < len(want)
    # Later days of both feeds bring the last alerts, and the state is given up.
    late = dt.datetime(2024, 3, 20, 12)
    land(spark, [("LATER", None, str(late), None, None, None, late.date(), "f")], ORDERS, f"{root}/orders", "later")
    land(spark, [("L", "LATER", None, str(late), None, None, None, None, late.date(), "f")], DELIVERIES, f"{root}/deliveries", "later")
    query = run()
    found = [(r.order_id, r.order_date) for r in alerts.read_alerts(spark, f"{root}/alerts").collect()]
    assert len(found) == len(set(found)) and set(found) == want
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1
