"""Customer identity resolution and behavioural segments."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshlake.operators.graph import connected_components
from freshlake.plans.reports import customer_summary

# SHA-256 of the empty string: an empty email or phone links nobody.
EMPTY_DIGEST = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
SEGMENT_REFERENCE_DATE = dt.date(2024, 4, 1)


def customer_identity_resolution(customers: DataFrame) -> DataFrame:
    """Clusters of silver customers sharing a hashed email or phone, transitively."""
    known = customers.where(F.col("customer_id").isNotNull()).select("customer_id", "email", "phone")
    links = None
    for kind in ("email", "phone"):
        part = known.where(F.col(kind).isNotNull() & (F.col(kind) != EMPTY_DIGEST)).select(
            "customer_id", F.concat(F.lit(kind[0] + ":"), F.col(kind)).alias("value"))
        links = part if links is None else links.unionByName(part)
    comps = connected_components(known.select("customer_id").distinct(), links, "customer_id", "value")
    return comps.select("customer_id", F.col("component").alias("cluster_id"),
                        F.col("size").alias("cluster_size"))


FEATURES = ("f_orders", "f_spend", "f_recency")


def _standardised_features(orders: DataFrame, customers: DataFrame,
                           reference_date: dt.date) -> DataFrame:
    base = customer_summary(orders, customers).where(
        (F.col("order_count") >= 1) & F.col("last_order_date").isNotNull()).select(
        "customer_id",
        F.log1p(F.col("order_count").cast("double")).alias("f_orders"),
        # Corrections can leave a negative total, which has no logarithm; it counts as nothing spent.
        F.coalesce(F.log1p(F.col("total_spend").cast("double")), F.lit(0.0)).alias("f_spend"),
        (F.datediff(F.lit(reference_date), F.to_date("last_order_date")) / F.lit(30.0)).alias("f_recency")).checkpoint()
    stats = base.agg(*[F.avg(f).alias(f"m_{f}") for f in FEATURES],
                     *[F.stddev_pop(f).alias(f"s_{f}") for f in FEATURES]).first()
    cols = []
    for f in FEATURES:
        mean, sd = stats[f"m_{f}"], stats[f"s_{f}"]
        scaled = (F.col(f) - F.lit(mean)) / F.lit(sd) if sd and sd > 0 else F.lit(0.0)
        cols.append(scaled.alias(f))
    return base.select("customer_id", *cols)


def _nearest(centres: list[list[float]]) -> Column:
    """Index of the nearest centre (squared Euclidean distance), lowest index on ties."""
    dists = [sum((F.col(f) - F.lit(c[j])) ** 2 for j, f in enumerate(FEATURES)) for c in centres]
    best = F.lit(0)
    best_d = dists[0]
    for i in range(1, len(dists)):
        better = dists[i] < best_d
        best = F.when(better, F.lit(i)).otherwise(best)
        best_d = F.when(better, dists[i]).otherwise(best_d)
    return best


def customer_segments_kmeans(orders: DataFrame, customers: DataFrame, k: int = 5, seed: int = 7,
                             reference_date: dt.date = SEGMENT_REFERENCE_DATE) -> DataFrame:
    """Five segments of buying customers by order frequency, spend and recency.

    Spark ML's k-means (k-means|| start), run until its centres rest, gives the first ones;
    Lloyd rounds then run until the assignment no longer changes, so every customer ends nearer its own
    segment's mean than any other's. A segment that becomes empty starts again at the
    customer farthest from its own centre. Only the k centres travel to the driver.
    """
    points = _standardised_features(orders, customers, reference_date).checkpoint()
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=1000, tol=0.0, featuresCol="features").fit(vectors)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    assigned = points.withColumn("segment", _nearest(centres)).checkpoint()
    while True:
        means = assigned.groupBy("segment").agg(*[F.avg(f).alias(f) for f in FEATURES]).collect()
        by_seg = {r["segment"]: [r[f] for f in FEATURES] for r in means}
        empty = [i for i in range(k) if i not in by_seg]
        if empty:
            own = F.lit(0.0)
            for i, centre in by_seg.items():
                own = F.when(F.col("segment") == i, sum((F.col(f) - F.lit(c)) ** 2 for f, c in zip(FEATURES, centre))
                             ).otherwise(own)
            far = assigned.withColumn("_far", own).where("_far > 0").select(*FEATURES, "_far").distinct().orderBy(
                F.col("_far").desc(), *FEATURES).limit(len(empty)).collect()
            by_seg |= {i: [r[f] for f in FEATURES] for i, r in zip(empty, far)}
        # Fewer distinct customers than segments leave some segments empty for good.
        centres = [by_seg.get(i, [float("inf")] * len(FEATURES)) for i in range(k)]
        again = assigned.withColumn("_next", _nearest(centres))
        moved = again.where(F.col("_next") != F.col("segment")).limit(1).count()
        if moved == 0:
            break
        assigned = again.select("customer_id", *FEATURES, F.col("_next").alias("segment")).checkpoint()
    return assigned.select("customer_id", F.col("segment").cast("int").alias("segment"))


def segment_check(orders: DataFrame, customers: DataFrame, segments: DataFrame,
                  reference_date: dt.date = SEGMENT_REFERENCE_DATE) -> tuple[int, int]:
    """(non-empty segments, customers nearer another segment's mean than their own by
    more than 1e-9) for a segmentation."""
    pts = _standardised_features(orders, customers, reference_date).join(segments, "customer_id")
    means = {r["segment"]: [r[f] for f in FEATURES]
             for r in pts.groupBy("segment").agg(*[F.avg(f).alias(f) for f in FEATURES]).collect()}

    def dist(c):
        return F.sqrt(sum((F.col(f) - F.lit(c[j])) ** 2 for j, f in enumerate(FEATURES)))
    own = F.lit(None).cast("double")
    for s, c in means.items():
        own = F.when(F.col("segment") == s, dist(c)).otherwise(own)
    nearest = F.least(*[dist(c) for c in means.values()]) if len(means) > 1 else dist(next(iter(means.values())))
    bad = pts.where(own > nearest + F.lit(1e-9)).count()
    return len(means), bad

