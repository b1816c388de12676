"""Scalar rules: parsing, hashing, decimal pricing, durations and flags."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from freshlake.functions import expressions as X


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_sha256_digest_and_null(spark):
    assert one(spark, X.mask_sha256, "abc", "string") == (
        "ba7816bf8f01cfea414140de5dae2223b00361a396177a9cb410ff61f20015ad")
    assert one(spark, X.mask_sha256, None, "string") is None
    # no case folding or trimming
    assert one(spark, X.mask_sha256, "A@x", "string") != one(spark, X.mask_sha256, "a@x", "string")


def test_blank_to_null_keeps_whitespace(spark):
    assert one(spark, X.blank_to_null, "", "string") is None
    assert one(spark, X.blank_to_null, " ", "string") == " "


@pytest.mark.parametrize("text,expected", [
    ("2023-05-20", dt.date(2023, 5, 20)), ("2024-02-30", None), ("2024/01/05", None),
    ("2024-1-05", None), (" 2024-01-05", None), (None, None)])
def test_parse_date(spark, text, expected):
    assert one(spark, X.parse_date, text, "string") == expected


@pytest.mark.parametrize("text,expected", [
    ("2020-01-02 03:04:05", dt.datetime(2020, 1, 2, 3, 4, 5)), ("2020-01-02 03:04", None),
    ("2020-01-02T03:04:05", None), ("2020-01-02 24:00:00", None), ("N/A", None), ("", None)])
def test_parse_timestamp_has_no_fallback(spark, text, expected):
    assert one(spark, X.parse_timestamp, text, "string") == expected


@pytest.mark.parametrize("text,expected", [
    ("2020-01-02 03:04", dt.datetime(2020, 1, 2, 3, 4)), ("junk", None),
    ("2020-01-02 03:04:05.6", None), ("2020/01/02 03:04:05", None),
    ("2020-01-02 03:04:05", dt.datetime(2020, 1, 2, 3, 4, 5))])
def test_parse_timestamp_with_minute_fallback(spark, text, expected):
    assert one(spark, X.parse_timestamp_fallback, text, "string") == expected


@pytest.mark.parametrize("value,expected", [
    (12.345, Decimal("12.35")), (2.675, Decimal("2.68")), (1e9, None), (-12.345, Decimal("-12.35"))])
def test_money_from_shortest_text_half_up(spark, value, expected):
    assert one(spark, X.to_money, value, "double") == expected


@pytest.mark.parametrize("qty,price,pct,net,disc", [
    (2, 100.0, 10.0, Decimal("180.00"), Decimal("20.00")),
    (3, 40.0, 0.0, Decimal("120.00"), Decimal("0.00")),
    (5, 0.14, 5.0, Decimal("0.67"), Decimal("0.04")),  # double arithmetic would give 0.66
    (2, 100.0, None, None, None),
    (-1, 10.0, 150.0, Decimal("5.00"), Decimal("-15.00")),  # no range check
])
def test_line_pricing(spark, qty, price, pct, net, disc):
    df = spark.createDataFrame([(qty, price, pct)], "qty int, price double, pct double").select(
        X.to_money("price").alias("p"), X.to_percent("pct").alias("d"), "qty")
    row = df.select(X.net_price("qty", "p", "d").alias("n"), X.discount_amount("qty", "p", "d").alias("a")).first()
    assert (row["n"], row["a"]) == (net, disc)


def test_line_pricing_overflow_is_null(spark):
    df = spark.createDataFrame([(60, 99999999.0, 0.0)], "qty int, price double, pct double")
    row = df.select(X.net_price("qty", X.to_money("price"), X.to_percent("pct")).alias("n")).first()
    assert row["n"] is None


def test_minutes_between(spark):
    df = spark.createDataFrame([
        (dt.datetime(2024, 1, 1, 10, 0, 0), dt.datetime(2024, 1, 1, 11, 3, 0)),
        (dt.datetime(2024, 1, 1, 10, 0, 0), dt.datetime(2024, 1, 1, 10, 1, 40)),
        (dt.datetime(2024, 1, 1, 10, 1, 0), dt.datetime(2024, 1, 1, 10, 0, 0)),
        (dt.datetime(2024, 1, 1, 10, 0, 0), None)], "s timestamp, e timestamp")
    got = [r[0] for r in df.select(X.minutes_between("s", "e")).collect()]
    assert got == [63.0, 1.67, -1.0, None]


def test_flag_incomplete(spark):
    t = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([("success", t, t), ("failed", t, None), ("success", t, None),
                                (None, t, t), ("pending", t, t), ("Success", t, t)],
                               "status string, s timestamp, e timestamp")
    got = [r[0] for r in df.select(X.flag_incomplete("status", "s", "e")).collect()]
    assert got == [False, True, True, False, True, True]


def test_exact_ratio_rounds_half_up(spark):
    df = spark.createDataFrame([(1, 8), (2, 8), (1, 3), (5, 0), (None, 4)], "n long, d long")
    got = [r[0] for r in df.select(X.exact_ratio("n", "d", 4)).collect()]
    assert got == [0.125, 0.25, 0.3333, None, None]
    half = spark.createDataFrame([(1, 2000000)], "n long, d long")  # 0.0000005 exactly
    assert half.select(X.exact_ratio("n", "d", 6)).first()[0] == 0.000001
