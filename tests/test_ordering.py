"""Distributed positions and gaps against brute force in Python."""

import datetime as dt
import random

from pyspark.sql import functions as F

from freshlake.operators.ordering import consecutive_gaps, global_position


def test_global_position_matches_sorted_order(spark):
    rng = random.Random(1)
    data = [(f"c{i:03d}", rng.randint(0, 5)) for i in range(300)]
    df = spark.createDataFrame(data, "id string, score int")
    out = global_position(df, [F.col("score").desc(), F.col("id")], "pos", total="n", partitions=7)
    got = {r["id"]: (r["pos"], r["n"]) for r in out.collect()}
    want = sorted(data, key=lambda r: (-r[1], r[0]))
    assert {cid: (i + 1, len(data)) for i, (cid, _) in enumerate(want)} == got


def test_consecutive_gaps_brute_force(spark):
    rng = random.Random(2)
    base = dt.datetime(2024, 1, 1)
    data = [(f"k{rng.randint(0, 6)}", base + dt.timedelta(seconds=rng.randint(0, 10 * 86400)))
            for _ in range(200)]
    data += [("k0", data[0][1] if data[0][0] == "k0" else base), ("k9", None)]
    df = spark.createDataFrame(data, "key string, ts timestamp")
    got = {r["key"]: (r["n"], r["max_gap_seconds"]) for r in consecutive_gaps(df, "key", "ts").collect()}
    want = {}
    for key in {k for k, t in data if t is not None}:
        ts = sorted(t for k, t in data if k == key and t is not None)
        gaps = [(b - a).total_seconds() for a, b in zip(ts, ts[1:])]
        want[key] = (len(ts), int(max(gaps)) if gaps else None)
    assert got == want
