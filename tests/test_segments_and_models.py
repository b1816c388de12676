"""Identity clusters, k-means segments and the predictive models against their laws."""

import datetime as dt
import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from freshlake import jobs
from freshlake.plans import models, segments


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return f"{data_root}/sf0.01"


def test_identity_clusters_match_union_find(spark, tables_dir):
    customers = jobs.clean_customers(spark, tables_dir).where("customer_id IS NOT NULL").collect()
    parent = {c["customer_id"]: c["customer_id"] for c in customers}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    owner = {}
    for c in customers:
        for kind in ("email", "phone"):
            v = c[kind]
            if v is None or v == segments.EMPTY_DIGEST:
                continue
            if (kind, v) in owner:
                a, b = find(owner[(kind, v)]), find(c["customer_id"])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[(kind, v)] = c["customer_id"]
    members = {}
    for cid in parent:
        members.setdefault(find(cid), []).append(cid)
    want = {m: (min(g), len(g)) for g in members.values() for m in g}
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"])
           for r in jobs.customer_identity_resolution(spark, tables_dir).collect()}
    assert got == want


def test_kmeans_is_a_stable_partition(spark, tables_dir):
    seg = jobs.customer_segments_kmeans(spark, tables_dir)
    silver = jobs.silver_from_raw(spark, tables_dir)
    assert segments.segment_check(silver["orders"], silver["customers"], seg) == (5, 0)


def test_failure_model_beats_zone_rates(spark, tables_dir):
    s = jobs.silver_from_raw(spark, tables_dir)
    scored = jobs.delivery_failure_model(spark, tables_dir)
    lab = s["delivery_logs"].where(F.col("status").isin("failed", "success")).select(
        "delivery_id", "zone", F.to_date("pickup_time").alias("day"),
        (F.col("status") == "failed").cast("double").alias("label"))
    train = lab.where(F.col("day") < F.lit(models.DELIVERY_SPLIT))
    rates = train.groupBy("zone").agg(F.avg("label").alias("zone_rate"))
    prior = train.agg(F.avg("label")).first()[0]
    test = (lab.where(F.col("day") >= F.lit(models.DELIVERY_SPLIT)).join(scored, "delivery_id")
            .join(rates, "zone", "left").fillna({"zone_rate": prior}))
    ev = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="p_failed")
    assert ev.evaluate(test) >= ev.evaluate(test, {ev.rawPredictionCol: "zone_rate"}) - 0.01
    assert scored.where((F.col("p_failed") < 0) | (F.col("p_failed") > 1)).count() == 0


def test_duration_model_beats_zone_means(spark, tables_dir):
    s = jobs.silver_from_raw(spark, tables_dir)
    rows = s["delivery_logs"].where((F.col("status") == "success")
                                    & F.col("delivery_duration_mins").between(0, 600)
                                    & F.col("pickup_time").isNotNull()).select(
        "delivery_id", "zone", F.to_date("pickup_time").alias("day"), F.col("delivery_duration_mins").alias("y"))
    train = rows.where(F.col("day") < F.lit(models.DELIVERY_SPLIT))
    means = train.groupBy("zone").agg(F.avg("y").alias("zone_mean"))
    overall = train.agg(F.avg("y")).first()[0]
    test = (rows.where(F.col("day") >= F.lit(models.DELIVERY_SPLIT))
            .join(jobs.delivery_duration_model(spark, tables_dir), "delivery_id")
            .join(means, "zone", "left").fillna({"zone_mean": overall}))
    model, base = test.agg(F.sqrt(F.avg((F.col("y") - F.col("predicted_mins")) ** 2)),
                           F.sqrt(F.avg((F.col("y") - F.col("zone_mean")) ** 2))).first()
    assert model <= 1.01 * base


def test_return_model_log_loss(spark, tables_dir):
    s = jobs.silver_from_raw(spark, tables_dir)
    o = s["orders"].where(F.col("order_date").isNotNull() & F.col("status").isin("delivered", "returned")).select(
        "order_id", F.to_date("order_date").alias("day"), (F.col("status") == "returned").cast("double").alias("y"))
    p = o.where(F.col("day") < F.lit(models.RETURN_SPLIT)).agg(F.avg("y")).first()[0]
    test = o.where(F.col("day") >= F.lit(models.RETURN_SPLIT)).join(
        jobs.return_propensity_model(spark, tables_dir), "order_id")
    eps = 1e-15
    loss = -(F.col("y") * F.log(F.greatest("p_return", F.lit(eps)))
             + (1 - F.col("y")) * F.log(F.greatest(1 - F.col("p_return"), F.lit(eps))))
    base = -(F.col("y") * F.lit(math.log(p)) + (1 - F.col("y")) * F.lit(math.log(1 - p)))
    model_loss, base_loss = test.agg(F.avg(loss), F.avg(base)).first()
    assert model_loss <= 1.01 * base_loss


def test_recommendations_are_unbought_and_ranked(spark, tables_dir):
    recs = jobs.product_recommendations(spark, tables_dir)
    s = jobs.silver_from_raw(spark, tables_dir)
    bought = s["order_items"].join(s["orders"].where("status = 'delivered'").select("order_id", "customer_id"),
                                   "order_id").select("customer_id", "product_id").distinct()
    assert recs.join(bought, ["customer_id", "product_id"]).count() == 0
    per = recs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("top"))
    assert per.where((F.col("n") != F.col("top")) | (F.col("n") > 10)).count() == 0


def test_demand_forecast_covers_a_week(spark, tables_dir):
    f = jobs.product_demand_forecast(spark, tables_dir)
    per = f.groupBy("product_id", "city").agg(F.count(F.lit(1)).alias("days"),
                                              F.min("forecast_units").alias("lo"))
    assert per.where((F.col("days") != 7) | (F.col("lo") < 0)).count() == 0


def _made_up_buyers(spark, totals):
    """Orders and customers made up for a test: customer i has a delivered order of totals[i] in each
    of three months, but every third one buys nothing in February."""
    orders = [(f"o{i}-{month}", f"c{i}", "delivered", dt.datetime(2024, month, 1 + i % 28, 12), total)
              for i, total in enumerate(totals) for month in (1, 2, 3) if month != 2 or i % 3]
    customers = [(f"c{i}", None, None, None, None, dt.date(2023, 1, 1 + i % 28), 0) for i in range(len(totals))]
    return (spark.createDataFrame(orders, "order_id string, customer_id string, status string, order_date timestamp, order_total double")
            .withColumn("order_total", F.col("order_total").cast("decimal(20,2)")),
            spark.createDataFrame(customers, "customer_id string, name string, email string, phone string, city string, "
                                             "registered_on date, loyalty_points int"))


def _counting(rows):
    """The same rows, and an accumulator of how many of them were computed."""
    seen = rows.sparkSession.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    return rows.mapInPandas(counted, rows.schema), seen


def test_values_are_predicted_without_the_fitted_models(spark):
    scored = models.customer_value_model(*_made_up_buyers(spark, [10.0 * (i % 7 + 1) for i in range(40)]))
    assert "UDF" not in scored._jdf.queryExecution().optimizedPlan().toString()
    assert scored.where("predicted_spend >= 0").count() == 40


def test_customers_with_a_negative_total_get_a_segment(spark):
    orders, customers = _made_up_buyers(spark, [-25.0, -1.0, *[3.0 ** (i % 6) for i in range(40)]])
    found = segments.customer_segments_kmeans(orders, customers)
    assert found.select("customer_id").distinct().count() == found.count() == 42
    assert segments.segment_check(orders, customers, found) == (5, 0)


def test_return_model_reads_its_lines_once(spark):
    orders, _ = _made_up_buyers(spark, [10.0 * (i % 7 + 1) for i in range(40)])
    orders = orders.withColumns({"city": F.lit("Pune"), "payment_mode": F.lit("card"), "total_discount": F.lit(0.0),
                                 "status": F.when(F.col("order_id").rlike("[37]-"), "returned").otherwise("delivered")})
    lines = orders.select("order_id", F.lit("fruit").alias("category"), F.lit("p1").alias("product_id"))
    counted, seen = _counting(lines)
    scored = models.return_propensity_model(orders, counted)
    assert scored.where("p_return BETWEEN 0 AND 1").count() == 40
    assert seen.value == lines.count()


def test_failure_model_reads_its_deliveries_once(spark):
    orders, _ = _made_up_buyers(spark, [10.0 * (i % 7 + 1) for i in range(40)])
    orders = orders.withColumns({"city": F.lit("Pune"), "payment_mode": F.lit("card")})
    deliveries = orders.select(
        F.col("order_id").alias("delivery_id"), "order_id", F.lit("east").alias("zone"), F.lit("r1").alias("rider_id"),
        F.when(F.col("order_id").rlike("[37]-"), "failed").otherwise("success").alias("status"),
        (F.col("order_date") + F.expr("INTERVAL 10 DAYS")).alias("pickup_time"), F.lit(20.0).alias("delivery_duration_mins"),
        F.lit(3.0).alias("distance_km"))
    counted, seen = _counting(deliveries)
    scored = models.delivery_failure_model(counted, orders, orders.select("order_id"))
    assert scored.where("p_failed BETWEEN 0 AND 1").count() == deliveries.where("pickup_time >= '2024-03-10'").count() > 0
    assert seen.value == deliveries.count()


def test_recommendations_read_lines_once(spark):
    orders, customers = _made_up_buyers(spark, [10.0 * (i % 7 + 1) for i in range(40)])
    lines = orders.select("order_id", F.concat(F.lit("p"), F.abs(F.hash("order_id")) % 9).alias("product_id"), F.lit(1).alias("qty"))
    counted, seen = _counting(lines)
    assert models.product_recommendations(orders, counted, customers).select("customer_id").distinct().count() == 40
    assert seen.value == lines.count()
