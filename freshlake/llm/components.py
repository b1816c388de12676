"""Connected components of a graph given as an edge table.

Every node first takes its smallest neighbour as its label. A round then takes the smallest
label around each node and follows labels to their own labels, which halves long chains.
Rounds go on until nothing changes. Each one is checkpointed to the shared folder, so that a
lost executor costs one round only. Labels meet edges in joins that adaptive execution can
split, and minima are combined before they are shuffled, so that a node with very many edges
does not fill one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshlake.session import shared_root


def components(edges: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of ``edges`` (``a``, ``b``); ``root`` is the
    smallest node that can be reached. An empty edge table gives an empty result."""
    shared_root(edges.sparkSession)
    both = (edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct()
            .checkpoint())
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m")).select(
        "node", F.least("node", "m").alias("root")).checkpoint()
    while True:
        around = (both.join(labels, both["b"] == labels["node"]).groupBy("a")
                  .agg(F.min("root").alias("m")))
        nearer = labels.join(around, labels["node"] == around["a"]).select(
            "node", F.least("root", "m").alias("root"), F.col("root").alias("old")).checkpoint()
        jump = nearer.select(F.col("node").alias("at"), F.col("root").alias("to"))
        labels = nearer.join(jump, nearer["root"] == jump["at"]).select(
            "node", F.col("to").alias("root"), "old").checkpoint()
        if labels.where("root <> old").isEmpty():
            return labels.select("node", "root")
        labels = labels.select("node", "root")
