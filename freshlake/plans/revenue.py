"""Revenue analytics over silver orders (and the daily city report).

All of them count delivered orders only (status exactly ``delivered``) unless stated.
They aggregate first; windows run on the aggregated day × city rows, whose number is
bounded by the calendar and the city list, not by the order volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freshlake.functions import expressions as X
from freshlake.plans.reports import DELIVERED, filter_status, revenue_by_day_and_city, spend_by_customer


def revenue_reconciliation(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row checking that delivered revenue agrees across the city report, the
    customer report, guest orders and orders naming unknown customers.

    The four sums are computed as one global aggregate over tagged amounts, so no join
    of partial results is needed; ``difference`` should be 0.00.
    """
    money = "decimal(38,2)"
    city = revenue_by_day_and_city(orders).select(F.lit("city").alias("_src"),
                                                F.col("total_revenue").cast(money).alias("_amt"))
    cust = spend_by_customer(orders, customers).select(F.lit("customer").alias("_src"),
                                                       F.col("total_spend").cast(money).alias("_amt"))
    delivered = filter_status(orders, DELIVERED)
    guest = delivered.where(F.col("customer_id").isNull()).select(
        F.lit("guest").alias("_src"), F.col("order_total").cast(money).alias("_amt"))
    unmatched = (delivered.where(F.col("customer_id").isNotNull())
                 .join(customers.select("customer_id"), "customer_id", "left_anti")
                 .select(F.lit("unmatched").alias("_src"), F.col("order_total").cast(money).alias("_amt")))
    tagged = city.unionByName(cust).unionByName(guest).unionByName(unmatched)

    def total(src: str):
        return F.coalesce(F.sum(F.when(F.col("_src") == src, F.col("_amt"))), F.lit(0).cast(money))

    sums = tagged.agg(total("city").alias("city_revenue"), total("customer").alias("customer_revenue"),
                      total("guest").alias("guest_revenue"), total("unmatched").alias("unmatched_revenue"))
    return sums.withColumn(
        "difference",
        (F.col("city_revenue") - F.col("customer_revenue") - F.col("guest_revenue")
         - F.col("unmatched_revenue")).cast(money))


def payment_mode_mix_by_city(orders: DataFrame) -> DataFrame:
    """Delivered orders and revenue per city and payment mode, with each mode's share of
    its city's delivered revenue (4 places)."""
    grouped = filter_status(orders, DELIVERED).groupBy("city", "payment_mode").agg(
        F.count("order_id").alias("orders"),
        X.fill_zero(F.sum("order_total"), "decimal(20,2)").alias("revenue"))
    city_total = F.sum("revenue").over(Window.partitionBy("city"))
    return grouped.withColumn(
        "revenue_share", F.round(F.try_divide(F.col("revenue"), city_total), 4).cast("double"))


def weekly_revenue_by_city(orders: DataFrame) -> DataFrame:
    """Delivered revenue, orders and trading days per city per week starting Monday."""
    delivered = filter_status(orders, DELIVERED)
    return delivered.groupBy(
        F.date_trunc("week", "order_date").cast("date").alias("week_start"), "city"
    ).agg(
        F.sum("order_total").alias("total_revenue"),
        F.count("order_id").alias("total_orders"),
        F.count_distinct(X.calendar_day("order_date")).alias("active_days"),
    )


def revenue_rollup_by_month(orders: DataFrame) -> DataFrame:
    """Delivered revenue and orders per month and city, per month, and overall.

    One ``rollup`` (a single Expand and aggregate); ``grouping_id`` tells a real NULL city
    or month from a rolled-up one.
    """
    delivered = filter_status(orders, DELIVERED).withColumn(
        "month", F.trunc(F.col("order_date").cast("date"), "month"))
    rolled = delivered.rollup("month", "city").agg(
        F.sum("order_total").alias("revenue"),
        F.count("order_id").alias("orders"),
        F.grouping_id().alias("_gid"),
    )
    level = (F.when(F.col("_gid") == 0, "month_city").when(F.col("_gid") == 1, "month")
             .otherwise("total"))
    return rolled.select(level.alias("level"), "month", "city", "revenue", "orders")


def _dated_daily(orders: DataFrame) -> DataFrame:
    return revenue_by_day_and_city(orders).where(F.col("order_date").isNotNull()).select(
        "order_date", "city", "total_revenue")


def running_revenue_by_city(orders: DataFrame) -> DataFrame:
    """Cumulative delivered revenue per city, day by day (NULL city its own series)."""
    w = (Window.partitionBy("city").orderBy("order_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return _dated_daily(orders).withColumn("cumulative_revenue", F.sum("total_revenue").over(w))


def revenue_day_over_day(orders: DataFrame) -> DataFrame:
    """Each city's delivered revenue per day against its previous trading day."""
    w = Window.partitionBy("city").orderBy("order_date")
    daily = _dated_daily(orders).withColumns({
        "previous_date": F.lag("order_date").over(w),
        "previous_revenue": F.lag("total_revenue").over(w),
    })
    change = (F.col("total_revenue") - F.col("previous_revenue")).cast("decimal(22,2)")
    return daily.withColumn("change", change).withColumn(
        "change_pct",
        F.round(F.try_divide(F.col("change") * F.lit(100), F.col("previous_revenue")), 2)
        .cast("double"))


def daily_active_customers_by_city(orders: DataFrame) -> DataFrame:
    """Distinct customers with a delivered order per day and city; guests apart."""
    return filter_status(orders, DELIVERED).groupBy(
        X.calendar_day("order_date").alias("order_date"), "city"
    ).agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count_if(F.col("customer_id").isNull()).alias("guest_orders"),
        F.count("order_id").alias("orders"),
    )


def approx_distinct_customers_by_city_day(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct delivered customers per day and city.

    Mergeable sketches: each map task sketches its rows, and only sketches shuffle.
    """
    return filter_status(orders, DELIVERED).groupBy(
        X.calendar_day("order_date").alias("order_date"), "city"
    ).agg(
        F.approx_count_distinct("customer_id", rsd).alias("est_customers"),
        F.count("order_id").alias("orders"),
    )


def hourly_order_volume_by_city(orders: DataFrame) -> DataFrame:
    """Orders placed per city and hour of day (all statuses), with delivered and
    cancelled counts; wall-clock hours as recorded."""
    has_id = F.col("order_id").isNotNull()
    return orders.groupBy("city", F.hour("order_date").alias("hour_of_day")).agg(
        F.count("order_id").alias("orders"),
        F.count_if(has_id & (F.col("status") == DELIVERED)).alias("delivered"),
        F.count_if(has_id & (F.col("status") == "cancelled")).alias("cancelled"),
    )


def approx_order_value_quantiles_by_city(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of delivered order value per city.

    ``percentile_approx`` keeps a mergeable summary per task; its rank error is at most
    n / accuracy, and every returned value is an actual order total.
    """
    rows = filter_status(orders, DELIVERED).where(F.col("order_total").isNotNull())
    q = F.percentile_approx("order_total", [0.5, 0.95], accuracy)
    return rows.groupBy("city").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q")).select(
        "city", "orders",
        F.col("_q")[0].cast("decimal(10,2)").alias("p50_total"),
        F.col("_q")[1].cast("decimal(10,2)").alias("p95_total"))


def as_of_versions(raw: DataFrame, key: str) -> DataFrame:
    """Per key, the winning raw row as of each load date on which the key got a row,
    valid from that date (``_from``) until the key's next load date (``_to``, exclusive;
    NULL for the last).

    The same rule as :func:`freshlake.operators.dedupe.latest_row_per_key`, applied to
    each prefix of loads, in two steps: the best row per (key, load date) is a map-side
    combined ``max``; a running ``max`` then runs over those, at most one row per load
    date per key, so even a key with a large share of all rows never needs its rows in
    one task.
    """
    from freshlake.specs import INGESTED_DATE, SOURCE_FILE
    others = [c for c in raw.columns if c not in (key, SOURCE_FILE, INGESTED_DATE)]
    packed = F.struct(X.file_name(SOURCE_FILE).alias("_n"), F.col(INGESTED_DATE).alias("_1"),
                      F.col(SOURCE_FILE).alias("_0"),
                      *[F.col(c).alias(f"_{i + 2}") for i, c in enumerate(others)])
    per_load = raw.groupBy(key, F.col(INGESTED_DATE).alias("_from")).agg(F.max(packed).alias("_b"))
    running = Window.partitionBy(key).orderBy("_from").rowsBetween(Window.unboundedPreceding,
                                                                   Window.currentRow)
    versions = per_load.select(key, "_from", F.max("_b").over(running).alias("_w"),
                               F.lead("_from").over(Window.partitionBy(key).orderBy("_from")).alias("_to"))
    return versions.select(
        key, "_from", "_to",
        F.col("_w._0").alias(SOURCE_FILE), F.col("_w._1").alias(INGESTED_DATE),
        *[F.col(f"_w._{i + 2}").alias(c) for i, c in enumerate(others)]).select(
        *raw.columns, "_from", "_to")


def revenue_restatement(raw_orders: DataFrame, raw_items: DataFrame, final_orders: DataFrame,
                        lag_days: int = 1) -> DataFrame:
    """How each day's delivered revenue per city changed between its first report and
    the final figures.

    The first report of day d is the city report computed from the rows loaded up to
    d + ``lag_days``. Instead of recomputing the report once per day, every order's and
    line's versions are laid out on the load-date axis (:func:`as_of_versions`); an
    order counts in the first report of its day d when the version valid at d + lag has
    that day, and its total sums the line versions valid at the same cutoff (an
    equi-join on the order id with a range condition). ``final_orders`` is silver orders
    over all rows.
    """
    from freshlake.operators.cleansing import attach_totals, parse_orders, price_lines

    orders = parse_orders(as_of_versions(raw_orders, "order_id"))
    dated = orders.withColumn("_day", X.calendar_day("order_date")).withColumn(
        "_cutoff", F.date_add("_day", lag_days))
    valid = ((F.col("_from") <= F.col("_cutoff"))
             & (F.col("_to").isNull() | (F.col("_cutoff") < F.col("_to"))))
    first_orders = dated.where(F.col("_day").isNotNull() & valid)

    # Each line version priced as the silver step prices it.
    priced = price_lines(as_of_versions(raw_items, "item_id")).select(
        "item_id", "_from", "_to", "order_id", "net_price", "discount_amount")
    cut = first_orders.where(F.col("order_id").isNotNull()).select("order_id", "_cutoff")
    line_at_cut = cut.join(priced, "order_id").where(
        (F.col("_from") <= F.col("_cutoff")) & (F.col("_to").isNull() | (F.col("_cutoff") < F.col("_to"))))
    # A corrected order date gives an order two cutoffs, each with lines of its own.
    totals = line_at_cut.groupBy("order_id", "_cutoff").agg(F.sum("net_price").alias("order_total"),
                                                 F.sum("discount_amount").alias("total_discount"))
    first = revenue_by_day_and_city(attach_totals(first_orders.select(*raw_orders.columns, "_cutoff"), totals,
                                                  ["order_id", "_cutoff"]))
    final = revenue_by_day_and_city(final_orders).where(F.col("order_date").isNotNull())
    f1 = first.select("order_date", F.col("city").alias("_c1"), F.col("total_revenue").alias("first_revenue"),
                      F.col("total_orders").alias("first_orders"))
    f2 = final.select(F.col("order_date").alias("_d2"), F.col("city").alias("_c2"),
                      F.col("total_revenue").alias("final_revenue"), F.col("total_orders").alias("final_orders"))
    joined = f1.join(f2, (f1["order_date"] == f2["_d2"]) & f1["_c1"].eqNullSafe(f2["_c2"]), "full_outer")
    zero = F.lit(0).cast("decimal(21,2)")
    return joined.select(
        F.coalesce("order_date", "_d2").alias("order_date"),
        F.when(F.col("order_date").isNotNull(), F.col("_c1")).otherwise(F.col("_c2")).alias("city"),
        "first_revenue", "final_revenue", "first_orders", "final_orders",
        (F.coalesce("final_revenue", zero) - F.coalesce("first_revenue", zero)).cast("decimal(22,2)")
        .alias("revenue_change"))
