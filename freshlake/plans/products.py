"""Product and basket analytics over silver order lines joined to their orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freshlake.functions import expressions as X
from freshlake.plans.reports import DELIVERED, RETURNED, join_items_orders


def _delivered_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    delivered = orders.where(F.col("status") == DELIVERED).select("order_id", "city")
    return items.join(delivered, "order_id")


def category_return_summary(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per category: units returned, units sold, return rate and distinct products."""
    joined = join_items_orders(items, orders)
    grouped = joined.groupBy("category").agg(
        X.conditional_sum(F.col("status") == RETURNED, "qty").cast("bigint").alias("return_count"),
        F.sum("qty").cast("bigint").alias("total_sold_count"),
        F.count_distinct("product_id").alias("products"),
    )
    return grouped.select("category", "return_count", "total_sold_count",
                          X.exact_ratio("return_count", "total_sold_count", 4).alias("return_rate"),
                          "products")


def top_products_by_city(items: DataFrame, orders: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the highest delivered net revenue in each order city.

    Revenue is aggregated per (city, product) first; the ranking window then runs over at
    most one row per product per city, and Spark applies the rank limit map-side.
    """
    lines = _delivered_lines(items, orders).where(F.col("product_id").isNotNull())
    per = lines.groupBy("city", "product_id").agg(
        F.sum("net_price").alias("revenue"), F.sum("qty").cast("bigint").alias("units"))
    w = Window.partitionBy("city").orderBy(F.col("revenue").desc_nulls_last(), F.col("product_id"))
    ranked = per.withColumn("product_rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("product_rank") <= k).select(
        "city", "product_rank", "product_id", "revenue", "units")


def basket_size_distribution(items: DataFrame, orders: DataFrame) -> DataFrame:
    """How many orders have 0, 1, 2 ... lines, per status, with each size's share."""
    lines = items.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_lines"))
    per_order = orders.where(F.col("order_id").isNotNull()).select("order_id", "status").join(
        lines, "order_id", "left").select("status", F.coalesce("_lines", F.lit(0)).alias("lines"))
    grouped = per_order.groupBy("status", "lines").agg(F.count(F.lit(1)).alias("orders"))
    status_total = F.sum("orders").over(Window.partitionBy("status"))
    return grouped.withColumn("share", X.exact_ratio(F.col("orders"), status_total, 4))


def discount_by_category(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Gross value, discount and net revenue per category and discount level on
    delivered orders."""
    lines = _delivered_lines(items, orders)
    gross = F.col("qty").cast("decimal(10,0)") * F.col("unit_price")
    return lines.groupBy("category", "discount_pct").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("qty").cast("bigint").alias("units"),
        F.sum(gross).cast("decimal(31,2)").alias("gross"),
        F.sum("discount_amount").alias("discount"),
        F.sum("net_price").alias("net"),
    )


def approx_top_products(items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Heavy-hitter products: those on at least ``min_share`` of all order lines.

    Line counts per product are a map-side combined aggregate whose size is the
    catalogue, so the counts reported are exact (well inside the allowed error).
    """
    lines = items.where(F.col("product_id").isNotNull())
    per = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_lines"))
    total = lines.count()  # one number: the share's denominator
    return per.where(F.col("est_lines") >= F.lit(min_share * total)).select("product_id", "est_lines")


def product_pair_affinity(items: DataFrame, orders: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Product pairs bought together in delivered orders: support, confidence both ways
    and lift, for pairs with support ≥ ``min_support``.

    A pair can only reach the support threshold if both products do, so baskets are
    first cut down to frequent products (the Apriori property). Pairs are then formed
    within each basket only, never across orders; a basket holds at most a few dozen
    distinct products.
    """
    baskets = (_delivered_lines(items, orders).where(F.col("product_id").isNotNull())
               .select("order_id", "product_id").distinct())
    # The number of baskets is one scalar, carried into the plan as a literal.
    n_baskets = baskets.agg(F.count_distinct("order_id")).first()[0]
    singles = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_baskets", F.lit(n_baskets).cast("bigint"))
    frequent = singles.where(F.col("_n") >= F.lit(min_support) * F.col("_baskets"))
    kept = baskets.join(frequent.select("product_id"), "product_id")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_ab"))
    fa = frequent.select(F.col("product_id").alias("product_a"), F.col("_n").alias("n_a"), "_baskets")
    fb = frequent.select(F.col("product_id").alias("product_b"), F.col("_n").alias("n_b"))
    joined = counted.join(fa, "product_a").join(fb, "product_b")
    support = F.col("n_ab") / F.col("_baskets")
    return joined.where(support >= F.lit(min_support)).select(
        "product_a", "product_b", "n_ab",
        support.alias("support"),
        (F.col("n_ab") / F.col("n_a")).alias("confidence_a_b"),
        (F.col("n_ab") / F.col("n_b")).alias("confidence_b_a"),
        (support / ((F.col("n_a") / F.col("_baskets")) * (F.col("n_b") / F.col("_baskets")))).alias("lift"),
    )


def product_catalogue(items: DataFrame) -> DataFrame:
    """One row per ``product_id``: its most frequent name, category and price.

    Each of the three is chosen by itself among the non-NULL values of the product's lines, ties
    by the smallest value. Spaces around names and categories don't count, and empty ones are
    missing. ``names`` counts the spellings in use, ``lines`` the product's lines.

    Lines are first counted per distinct combination of values, so a product on a third of all
    lines is a few rows from then on.
    """
    combinations = items.where(F.col("product_id").isNotNull()).groupBy(
        "product_id", X.blank_to_null(F.trim("product_name")).alias("product_name"),
        X.blank_to_null(F.trim("category")).alias("category"), "unit_price").agg(F.count(F.lit(1)).alias("_n"))
    products = combinations.groupBy("product_id").agg(
        F.count_distinct("product_name").alias("names"), F.sum("_n").alias("lines"))
    for column in ("product_name", "category", "unit_price"):
        counted = combinations.where(F.col(column).isNotNull()).groupBy("product_id", column).agg(F.sum("_n").alias("_n"))
        # The least of (-count, value) has the greatest count and, among equals, the smallest value.
        usual = counted.groupBy("product_id").agg(F.min(F.struct(-F.col("_n"), column))[column].alias(column))
        products = products.join(usual, "product_id", "left")
    return products.select("product_id", "product_name", "category", "unit_price", "names", "lines")
