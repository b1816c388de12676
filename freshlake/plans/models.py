"""Predictive models on silver data, trained and scored with Spark ML.

Every feature is known at the moment of prediction (pickup, or order placement);
labels and anything recorded later are excluded. High-cardinality categories (rider,
zone, city, product) are target-encoded from the training rows only: a smoothed mean
label per value, an aggregate joined back by key, so no category list is gathered on the
driver. Training and scoring are split by date.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshlake.operators.ordering import global_position
from freshlake.plans.reports import DELIVERED, FAILED, RETURNED, SUCCESS
from freshlake.session import store_once

DELIVERY_SPLIT = dt.date(2024, 3, 10)
RETURN_SPLIT = dt.date(2024, 3, 1)
VALUE_MONTH = dt.date(2024, 3, 1)
SMOOTHING = 20.0


def target_encode(train: DataFrame, rows: DataFrame, column: str | Column, name: str,
                  label: str = "label", smoothing: float = SMOOTHING) -> DataFrame:
    """Add ``name``: the training mean of ``label`` for the row's value of ``column``,
    shrunk towards the overall training mean (unseen and NULL values get the mean).

    The per-value table has one row per category value and joins by key.
    """
    key = F.col(column) if isinstance(column, str) else column
    prior = train.agg(F.avg(label)).first()[0]
    prior = 0.0 if prior is None else float(prior)
    encoded = train.groupBy(key.alias("_key")).agg(
        ((F.sum(label) + F.lit(smoothing * prior)) / (F.count(F.lit(1)) + F.lit(smoothing))).alias(name))
    out = rows.withColumn("_key", key).join(encoded, "_key", "left").drop("_key")
    return out.withColumn(name, F.coalesce(F.col(name), F.lit(prior)))


def _linear_score(intercept: float, weights: dict[str, float]) -> Column:
    """A fitted linear model as a column expression, so that scoring needs no model on the
    executors. A fitted regression keeps its training summary, which not every plan can send."""
    score = F.lit(float(intercept))
    for column, weight in weights.items():
        score = score + F.col(column) * F.lit(float(weight))
    return score


def _lines_per_order(items: DataFrame) -> DataFrame:
    return items.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"))


def _delivery_facts(deliveries: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per delivery attempt: facts known at pickup."""
    order_facts = orders.where(F.col("order_id").isNotNull()).select(
        "order_id", F.col("city").alias("order_city"), "payment_mode", "order_total").join(
        _lines_per_order(items), "order_id", "left")
    # Attempts of the same order picked up earlier (a key without order counts alone).
    group = F.coalesce(F.col("order_id"), F.concat(F.lit("~"), F.col("delivery_id")))
    earlier = F.rank().over(Window.partitionBy(group).orderBy(F.col("pickup_time").asc_nulls_last())) - 1
    return deliveries.withColumn("earlier_attempts", earlier).join(order_facts, "order_id", "left").select(
        "delivery_id", "zone", "rider_id", "order_city", "payment_mode", "status", "pickup_time",
        "delivery_duration_mins",
        F.coalesce(F.col("distance_km").cast("double"), F.lit(-1.0)).alias("distance"),
        F.hour("pickup_time").cast("double").alias("pickup_hour"),
        F.dayofweek("pickup_time").cast("double").alias("pickup_weekday"),
        F.coalesce(F.col("line_count").cast("double"), F.lit(0.0)).alias("line_count"),
        F.coalesce(F.col("order_total").cast("double"), F.lit(-1.0)).alias("order_total"),
        F.col("earlier_attempts").cast("double").alias("earlier_attempts"))


def _encode_all(train: DataFrame, rows: DataFrame, columns: dict[str, str], label: str = "label"):
    for column, name in columns.items():
        rows = target_encode(train, rows, column, name, label)
    return rows


def delivery_failure_model(deliveries: DataFrame, orders: DataFrame, items: DataFrame,
                           split: dt.date = DELIVERY_SPLIT) -> DataFrame:
    """``p_failed`` for every attempt picked up on or after ``split``, from gradient
    boosted trees trained on labelled attempts (failed 1, success 0) picked up before."""
    facts = store_once(_delivery_facts(deliveries, orders, items).where(F.col("pickup_time").isNotNull()), "delivery-facts")
    label = F.when(F.col("status") == FAILED, 1.0).when(F.col("status") == SUCCESS, 0.0)
    facts = facts.withColumn("label", label)
    day = F.to_date("pickup_time")
    train = facts.where((day < F.lit(split)) & F.col("label").isNotNull())
    encodings = {"zone": "zone_rate", "rider_id": "rider_rate", "order_city": "city_rate",
                 "payment_mode": "payment_rate"}
    numeric = ["distance", "pickup_hour", "pickup_weekday", "line_count", "order_total",
               "earlier_attempts", *encodings.values()]
    train_x = _encode_all(train, train, encodings)
    score_x = _encode_all(train, facts.where(day >= F.lit(split)), encodings)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=numeric, outputCol="features"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, seed=11),
    ]).fit(train_x)
    return model.transform(score_x).select(
        "delivery_id", vector_to_array("probability")[1].alias("p_failed"))


def delivery_duration_model(deliveries: DataFrame, orders: DataFrame, items: DataFrame,
                            split: dt.date = DELIVERY_SPLIT) -> DataFrame:
    """``predicted_mins`` for successful deliveries picked up on or after ``split``: a
    linear model on the zone's shrunken training mean and the distance.

    Durations vary mostly by zone; on the tables here, richer models (trees, rider and
    hour effects) fitted noise and scored worse on later weeks than this one.
    """
    facts = store_once(_delivery_facts(deliveries, orders, items), "delivery-facts")
    rows = facts.where((F.col("status") == SUCCESS) & F.col("delivery_duration_mins").between(0, 600)
                       & F.col("pickup_time").isNotNull()).withColumn("label", F.col("delivery_duration_mins"))
    day = F.to_date("pickup_time")
    train = rows.where(day < F.lit(split))
    encodings = {"zone": "zone_mins"}
    numeric = ["zone_mins", "distance"]
    train_x = _encode_all(train, train, encodings)
    score_x = _encode_all(train, rows.where(day >= F.lit(split)), encodings)
    _, line = Pipeline(stages=[
        VectorAssembler(inputCols=numeric, outputCol="features"),
        LinearRegression(labelCol="label", featuresCol="features"),
    ]).fit(train_x).stages
    return score_x.select("delivery_id", _linear_score(
        line.intercept, dict(zip(numeric, line.coefficients))).alias("predicted_mins"))


def return_propensity_model(orders: DataFrame, items: DataFrame,
                            split: dt.date = RETURN_SPLIT) -> DataFrame:
    """``p_return`` for completed orders placed on or after ``split``, from a logistic
    regression trained on delivered (0) and returned (1) orders placed before.

    Strong L2 regularisation keeps the probabilities close to the base rate unless a
    fact carries real signal, which keeps the log loss on later orders in check.
    """
    completed = store_once(orders.where(F.col("order_date").isNotNull()
                                        & F.col("status").isin(DELIVERED, RETURNED)).select(
        "order_id", "city", "payment_mode", "customer_id", "order_date", "order_total", "total_discount",
        F.when(F.col("status") == RETURNED, 1.0).otherwise(0.0).alias("label")), "completed-orders")
    day = F.to_date("order_date")
    train = completed.where(day < F.lit(split))
    # Basket facts: line count and the mean training return rate of the basket's
    # categories and products (rates from training orders only).
    lines = store_once(items.where(F.col("order_id").isNotNull()).select("order_id", "category", "product_id").join(
        completed.select("order_id", "label", day.alias("_day")), "order_id"), "completed-lines")
    train_lines = lines.where(F.col("_day") < F.lit(split))
    lines = target_encode(train_lines, lines, "category", "category_rate", smoothing=50.0)
    lines = target_encode(train_lines, lines, "product_id", "product_rate", smoothing=200.0)
    basket = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("line_count"),
                                           F.avg("category_rate").alias("category_rate"),
                                           F.avg("product_rate").alias("product_rate"))
    encodings = {"city": "city_rate", "payment_mode": "payment_rate"}
    feats = store_once(completed.join(basket, "order_id", "left").select(
        "order_id", "label", day.alias("_day"), "city", "payment_mode",
        F.hour("order_date").cast("double").alias("order_hour"),
        F.dayofweek("order_date").cast("double").alias("order_weekday"),
        F.col("customer_id").isNull().cast("double").alias("guest"),
        F.coalesce(F.col("order_total").cast("double"), F.lit(0.0)).alias("order_total"),
        F.coalesce(F.col("total_discount").cast("double"), F.lit(0.0)).alias("total_discount"),
        F.coalesce(F.col("line_count").cast("double"), F.lit(0.0)).alias("line_count"),
        "category_rate", "product_rate"), "order-facts")
    train_f = feats.where(F.col("_day") < F.lit(split))
    prior = train_f.agg(F.avg("label")).first()[0] or 0.0
    feats = feats.fillna({"category_rate": prior, "product_rate": prior})
    train_x = _encode_all(train_f, feats.where(F.col("_day") < F.lit(split)), encodings)
    score_x = _encode_all(train_f, feats.where(F.col("_day") >= F.lit(split)), encodings)
    numeric = ["order_hour", "order_weekday", "guest", "order_total", "total_discount", "line_count",
               "category_rate", "product_rate", *encodings.values()]
    _, scaler, curve = Pipeline(stages=[
        VectorAssembler(inputCols=numeric, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(labelCol="label", featuresCol="features", regParam=1.0, maxIter=100),
    ]).fit(train_x).stages
    # The fitted curve as a column expression, so that scoring needs no model on the executors.
    logit = F.lit(float(curve.intercept))
    for column, weight, mean, sd in zip(numeric, curve.coefficients, scaler.mean, scaler.std):
        if sd > 0:
            logit = logit + (F.col(column) - F.lit(float(mean))) * F.lit(float(weight / sd))
    return score_x.select("order_id", (1 / (1 + F.exp(-logit))).alias("p_return"))


def product_demand_forecast(orders: DataFrame, items: DataFrame, horizon_days: int = 7,
                            weeks: int = 4) -> DataFrame:
    """Daily units per product and order city for the ``horizon_days`` after the last
    day of delivered history: for each forecast day, the mean units sold on the same
    weekday over the last ``weeks`` weeks (days without sales count as 0).

    Seasonal-naive by weekday: a robust baseline that needs only one aggregate per
    (product, city, weekday) over the recent window. Lines with negative quantities
    (data errors) can pull a mean below zero; forecasts are floored at 0.
    """
    delivered = orders.where(F.col("status") == DELIVERED).select(
        "order_id", "city", F.to_date("order_date").alias("day"))
    lines = items.where(F.col("product_id").isNotNull()).select("order_id", "product_id", "qty").join(
        delivered, "order_id").where(F.col("day").isNotNull())
    last_day = lines.agg(F.max("day")).first()[0]
    if last_day is None:
        return lines.sparkSession.createDataFrame(
            [], "product_id string, city string, forecast_date date, forecast_units double")
    window_start = last_day - dt.timedelta(days=7 * weeks - 1)
    recent = lines.where(F.col("day") >= F.lit(window_start))
    by_weekday = recent.groupBy(F.col("product_id").alias("_p"), F.col("city").alias("_c"),
                                F.dayofweek("day").alias("_w")).agg(
        (F.sum(F.coalesce(F.col("qty"), F.lit(0))) / F.lit(float(weeks))).alias("forecast_units"))
    # Every pair of the whole history, also those without a sale in the window.
    pairs = lines.select("product_id", "city").distinct()
    days = F.sequence(F.lit(last_day + dt.timedelta(days=1)), F.lit(last_day + dt.timedelta(days=horizon_days)))
    future = pairs.select("product_id", "city", F.explode(days).alias("forecast_date")).withColumn(
        "_dow", F.dayofweek("forecast_date"))
    cond = ((F.col("product_id") == F.col("_p")) & F.col("city").eqNullSafe(F.col("_c"))
            & (F.col("_dow") == F.col("_w")))
    return future.join(by_weekday, cond, "left").select(
        "product_id", "city", "forecast_date",
        F.greatest(F.coalesce(F.col("forecast_units"), F.lit(0.0)), F.lit(0.0)).alias("forecast_units"))


def product_recommendations(orders: DataFrame, items: DataFrame, customers: DataFrame, k: int = 10, rank: int = 16,
                            seed: int = 5) -> DataFrame:
    """Top ``k`` products each buying customer has not bought yet, by implicit-feedback
    ALS over delivered baskets (confidence grows with units bought).

    Only customers in ``customers`` are served. Ids are numbered with
    :func:`global_position` rather than a driver-side index. Customers are grouped by how
    many products they have bought, in powers of two, and a group's candidate lists hold
    ``k`` plus its bound: after removing bought products the top ``k`` unbought remain,
    and the candidates grow with the purchases.
    """
    bought = store_once(items.where(F.col("product_id").isNotNull()).select("order_id", "product_id", "qty").join(
        orders.where((F.col("status") == DELIVERED) & F.col("customer_id").isNotNull())
        .select("order_id", "customer_id"), "order_id").join(
        customers.select("customer_id"), "customer_id", "left_semi").groupBy("customer_id", "product_id").agg(
        F.sum(F.greatest(F.coalesce(F.col("qty"), F.lit(1)), F.lit(1))).alias("units")), "bought-products")
    users = global_position(bought.select("customer_id").distinct(), [F.col("customer_id")], "user")
    products = global_position(bought.select("product_id").distinct(), [F.col("product_id")], "item")
    ratings = store_once(bought.join(users, "customer_id").join(products, "product_id").select(
        F.col("user").cast("int").alias("user"), F.col("item").cast("int").alias("item"),
        F.log1p(F.col("units").cast("double")).alias("rating")), "ratings")
    model = ALS(rank=rank, maxIter=10, regParam=0.05, implicitPrefs=True, alpha=10.0, seed=seed,
                userCol="user", itemCol="item", ratingCol="rating", coldStartStrategy="drop").fit(ratings)
    sizes = ratings.groupBy("user").count().select(
        "user", F.ceil(F.log2("count")).cast("int").alias("power")).checkpoint()
    powers = [r["power"] for r in sizes.select("power").distinct().collect()]  # at most 31
    lists = [model.recommendForUserSubset(sizes.where(F.col("power") == p), k + 2 ** p) for p in sorted(powers)]
    if not lists:
        return users.sparkSession.createDataFrame([], "customer_id string, rank int, product_id string, score float")
    recs = reduce(DataFrame.unionByName, lists).select(
        "user", F.explode("recommendations").alias("r")).select(
        "user", F.col("r.item").alias("item"), F.col("r.rating").alias("score"))
    unbought = recs.join(ratings.select("user", "item"), ["user", "item"], "left_anti")
    w = Window.partitionBy("user").orderBy(F.col("score").desc(), F.col("item"))
    top = unbought.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.join(users.withColumn("user", F.col("user").cast("int")), "user").join(
        products.withColumn("item", F.col("item").cast("int")), "item").select(
        "customer_id", F.col("rank").cast("int").alias("rank"), "product_id", "score")


# --- customer value --------------------------------------------------------------------

VALUE_FEATURES = ("orders", "spend", "last_days", "first_days", "month_orders", "month_spend", "days_known", "mean_order")


def _buying_facts(orders: DataFrame, customers: DataFrame, before: dt.date) -> DataFrame:
    """Per customer with a delivered order before a date: how often, how much and how recently
    they bought until then. Counts and amounts are logarithms."""
    day = F.datediff(F.lit(before), F.col("order_date").cast("date"))
    month = F.coalesce(day <= 28, F.lit(False))
    bought = orders.where((F.col("status") == DELIVERED) & F.col("customer_id").isNotNull()
                          & (F.col("order_date") < F.lit(before).cast("timestamp")))
    spend = F.coalesce(F.col("order_total").cast("double"), F.lit(0.0))
    facts = bought.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.greatest(F.sum(spend), F.lit(0.0)).alias("s"), F.min(day).alias("last"),
        F.max(day).alias("first"), F.count_if(month).alias("mn"),
        F.greatest(F.sum(F.when(month, spend).otherwise(0.0)), F.lit(0.0)).alias("ms"))
    known = customers.where("customer_id IS NOT NULL").select("customer_id", F.datediff(F.lit(before), "registered_on").alias("known"))
    return facts.join(known, "customer_id", "left").select(
        "customer_id", F.log1p("n").alias("orders"), F.log1p("s").alias("spend"), F.log1p("last").alias("last_days"),
        F.log1p("first").alias("first_days"), F.log1p("mn").alias("month_orders"), F.log1p("ms").alias("month_spend"),
        F.log1p(F.greatest(F.coalesce("known", F.lit(0)), F.lit(0))).alias("days_known"), F.log1p(F.col("s") / F.col("n")).alias("mean_order"))


def customer_value_model(orders: DataFrame, customers: DataFrame, month: dt.date = VALUE_MONTH) -> DataFrame:
    """What each buying customer will spend in the month that begins on ``month``.

    Two parts, learned from the month before and the facts known at its start: whether a customer
    buys at all (logistic regression), and how much those spend who do (linear regression on the
    logarithm). Their product is the expected logarithm of spend, which is turned back."""
    earlier = (month - dt.timedelta(days=1)).replace(day=1)
    bought = orders.where((F.col("status") == DELIVERED) & (F.col("order_date") >= F.lit(earlier).cast("timestamp"))
                          & (F.col("order_date") < F.lit(month).cast("timestamp")))
    spent = bought.groupBy("customer_id").agg(
        F.log1p(F.greatest(F.sum("order_total").cast("double"), F.lit(0.0))).alias("amount"))
    assembler = VectorAssembler(inputCols=list(VALUE_FEATURES), outputCol="features")
    train = assembler.transform(_buying_facts(orders, customers, earlier).join(spent, "customer_id", "left")).select(
        "features", F.coalesce("amount", F.lit(0.0)).alias("amount")).withColumn("buys", (F.col("amount") > 0).cast("double")).persist()
    rows = _buying_facts(orders, customers, month)
    known = train.agg(F.avg("buys"), F.avg(F.when(F.col("buys") == 1, F.col("amount")))).first()
    chance, amount = F.lit(known[0] or 0.0), F.lit(known[1] or 0.0)
    if known[0] and known[0] < 1:  # else there is nothing to tell apart
        curve = LogisticRegression(labelCol="buys", regParam=0.01).fit(train)
        chance = 1 / (1 + F.exp(-_linear_score(curve.intercept, dict(zip(VALUE_FEATURES, curve.coefficients)))))
    if known[0]:
        line = LinearRegression(labelCol="amount", regParam=0.1).fit(train.where("buys = 1"))
        amount = F.greatest(_linear_score(line.intercept, dict(zip(VALUE_FEATURES, line.coefficients))), F.lit(0.0))
    train.unpersist()
    return rows.select("customer_id", F.expm1(chance * amount).alias("predicted_spend"))
