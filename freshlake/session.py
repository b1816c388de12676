"""Session settings the jobs rely on.

Feed times carry no zone and are read as UTC, so every job pins the session time zone.
Jobs that store tables or checkpoints work under the shared folder the cluster names in
``spark.checkpoint.dir``; they never pick a machine-local folder themselves.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """Read and render zone-less feed times as UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster it must be set: storing jobs need a folder every executor can reach.
    A single-machine (``local``) session without one gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="freshlake-")
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the shared root for one run of a storing job."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def in_parallel(tasks: list[Callable[[], object]]) -> list:
    """Run independent Spark jobs (e.g. writes of different tables) from threads, so their
    tasks share the cluster; results in task order, first error re-raised."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def store_once(rows: DataFrame, label: str, spark: SparkSession | None = None) -> DataFrame:
    """The same rows, read from Parquet files in a fresh folder under the shared root, by
    another session if one is given.

    For jobs that go over derived rows several times: they are computed once, and each
    further pass reads only the columns that it needs."""
    folder = new_work_dir(rows.sparkSession, label)
    rows.write.parquet(folder)
    return (spark or rows.sparkSession).read.schema(rows.schema).parquet(folder)
