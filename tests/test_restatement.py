"""Revenue restatement against recomputing the city report from each day's cutoff."""

import datetime as dt

from pyspark.sql import functions as F

from freshlake import jobs
from freshlake.operators import cleansing
from freshlake.plans import reports
from freshlake.sources.raw import read_raw_table


def test_first_and_final_figures(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    got = {(r["order_date"], r["city"]): r for r in jobs.revenue_restatement(spark, tables_dir).collect()}
    final = {(r["order_date"], r["city"]): r
             for r in jobs.daily_revenue_by_city(spark, tables_dir).where("order_date IS NOT NULL").collect()}
    orders = read_raw_table(spark, tables_dir, "raw_orders")
    items = read_raw_table(spark, tables_dir, "raw_order_items")
    days = sorted({d for d, _ in final})[::5]
    for day in days:
        cutoff = F.lit(day + dt.timedelta(days=1))
        seen_items = cleansing.clean_order_items(items.where(F.col("_ingested_date") <= cutoff))
        first = reports.daily_revenue_by_city(cleansing.clean_orders(
            orders.where(F.col("_ingested_date") <= cutoff), cleansing.order_totals(seen_items)))
        first = {(r["order_date"], r["city"]): r for r in first.where(F.col("order_date") == F.lit(day)).collect()}
        for group in set(first) | {g for g in final if g[0] == day}:
            row = got[group]
            f, last = first.get(group), final.get(group)
            assert row["first_revenue"] == (f["total_revenue"] if f else None)
            assert row["first_orders"] == (f["total_orders"] if f else None)
            assert row["final_revenue"] == (last["total_revenue"] if last else None)
            zero = 0
            assert row["revenue_change"] == ((last["total_revenue"] if last else zero)
                                             - (f["total_revenue"] if f else zero))
