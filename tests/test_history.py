"""Customer versions, figures by the city of the time, and deliveries under way, against plain
Python on made-up rows."""

import datetime as dt
import random
from collections import defaultdict

from freshlake.functions.expressions import mask_sha256
from freshlake.plans import delivery, history

RAW = ("customer_id string, name string, email string, phone string, city string, registered_on string, "
       "loyalty_points int, _ingested_date date, _source_file string, extra string")


def day(n):
    return dt.date(2024, 1, n)


def customer_rows():
    rng, rows = random.Random(4), []
    for _ in range(400):
        n = rng.randrange(1, 12)
        rows.append((rng.choice(["C1", "C1 ", "C2", "C3", "", None]), rng.choice(["Ann", None]), None, "1",
                     rng.choice(["Ulm", "Köln", None]), "2023-01-01", rng.choice([0, 0, None]), day(n + rng.randrange(1, 9)),
                     f"file:/in/customers_{day(n)}_s00{rng.randrange(2)}.json", "x"))
    return rows


def versions_of(rows):
    """(customer, from, to, name, city, points) by going through each customer's days."""
    latest = defaultdict(dict)
    for row in rows:
        if row[0] is not None:
            key = (row[8], row[7], *[(v is not None, v or 0 if isinstance(v, int) else v or "") for v in row[1:7]])
            date = dt.date.fromisoformat(row[8].split("_")[1])
            latest[row[0]][date] = max(latest[row[0]].get(date, (("",), None)), (key, row), key=lambda x: x[0])
    out = []
    for customer, days in latest.items():
        periods = []
        for date, (_, row) in sorted(days.items()):
            if not periods or periods[-1][1] != row[1:7]:
                periods.append((date, row[1:7]))
        ends = [p[0] for p in periods[1:]] + [None]
        out += [(customer, start, end, p[0], p[3], p[5]) for (start, p), end in zip(periods, ends, strict=True)]
    return out


def test_versions_follow_each_other(spark):
    rows = customer_rows()
    found = history.customer_history(spark.createDataFrame(rows, RAW))
    assert found.where("is_current <> (valid_to IS NULL)").isEmpty()
    got = [(r["customer_id"], r["valid_from"], r["valid_to"], r["name"], r["city"], r["loyalty_points"]) for r in found.collect()]
    assert sorted(map(str, got)) == sorted(map(str, versions_of(rows)))
    hashed = spark.createDataFrame([("1",)], "phone string").select(mask_sha256("phone")).first()[0]
    assert {r["phone"] for r in found.collect()} == {hashed}
    assert history.customer_history(spark.createDataFrame([], RAW)).collect() == []


def test_revenue_goes_to_the_city_of_the_day(spark):
    rows, rng = customer_rows(), random.Random(5)
    versions = versions_of(rows)
    orders = [(f"O{i}", rng.choice(["C1", "C2", "C9", None]), rng.choice([None, dt.datetime(2024, 1, rng.randrange(1, 20), 9)]),
               rng.choice(["delivered", "returned"]), rng.choice([None, 5])) for i in range(300)]
    want = defaultdict(lambda: [0, 0, 0])
    for _, customer, at, status, total in orders:
        if status == "delivered":
            date = at and at.date()
            city = next((v[4] for v in versions if at and v[0] == customer and v[1] <= date and (v[2] is None or date < v[2])), None)
            group = want[date, city]
            group[0] += total or 0
            group[1] += total is not None
            group[2] += 1
    found = history.revenue_by_profile_city(
        spark.createDataFrame([(*o[:4], o[4]) for o in orders], "order_id string, customer_id string, order_date timestamp, status string, n int")
        .selectExpr("*", "CAST(n AS DECIMAL(10,2)) AS order_total"),
        history.customer_history(spark.createDataFrame(rows, RAW)))
    got = {(r["order_date"], r["profile_city"]): (r["total_revenue"], r["total_orders"]) for r in found.collect()}
    assert got == {key: (s if n else None, c) for key, (s, n, c) in want.items()}


def test_peak_of_deliveries_under_way(spark):
    rng = random.Random(6)
    times = [dt.datetime(2024, 1, 1, 22) + dt.timedelta(minutes=rng.choice([0, 60, 120, 121, 150, 1560, 1600])) for _ in range(60)]
    rows = [(rng.choice(["Z", "z", None]), t, rng.choice([None, t, t + dt.timedelta(minutes=rng.choice([-5, 1, 60, 120, 3000]))])) for t in times]
    want = {}
    valid = [r for r in rows if r[2] and r[2] > r[1]]
    for zone, date in {(r[0], r[1].date()) for r in valid}:
        mine = [r for r in valid if r[0] == zone]
        midnight = dt.datetime.combine(date, dt.time())
        instants = sorted({midnight, *(t for r in mine for t in r[1:] if t.date() == date)})
        under_way = [(sum(start <= t < end for _, start, end in mine), t) for t in instants]
        peak = max(n for n, _ in under_way)
        want[zone, date] = (sum(r[1].date() == date for r in mine), peak, next(t for n, t in under_way if n == peak))
    found = delivery.peak_deliveries_under_way(spark.createDataFrame(rows, "zone string, pickup_time timestamp, delivery_time timestamp"))
    got = {(r["zone"], r["delivery_day"]): (r["deliveries"], r["peak"], r["peak_at"]) for r in found.collect()}
    assert got == want and len(want) > 4
