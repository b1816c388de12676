"""Connected components of a bipartite graph (entities linked through shared values),
as iterated DataFrame joins and aggregates.

Each entity starts labelled with its own id. One round: every shared value takes the
smallest label among its entities, every entity the smallest label among its values,
then labels jump to their label's label (pointer jumping shortens long chains). Rounds
repeat until no label changes; each round's labels are checkpointed to the shared
checkpoint folder, which cuts the lineage and lets a lost executor recompute only the
current round. A heavily shared value is a group in a map-side combined ``min``, so it
costs one row per map task, not one task holding all its entities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(entities: DataFrame, links: DataFrame, entity: str = "id",
                         value: str = "value") -> DataFrame:
    """(``entity``, ``component``, ``size``) for every entity; the component id is the
    smallest entity id in the component.

    ``entities`` has one row per entity id; ``links`` has (entity, value) pairs. Two
    entities are connected when they share a value, transitively.
    """
    edges = links.select(F.col(entity).alias("_e"), F.col(value).alias("_v")).distinct().checkpoint()
    labels = entities.select(F.col(entity).alias("_e"), F.col(entity).alias("_l")).checkpoint()
    while True:
        value_label = edges.join(labels, "_e").groupBy("_v").agg(F.min("_l").alias("_vl"))
        via_values = edges.join(value_label, "_v").groupBy("_e").agg(F.min("_vl").alias("_nl"))
        stepped = labels.join(via_values, "_e", "left").select(
            "_e", F.least("_l", F.coalesce("_nl", "_l")).alias("_l"))
        hop = stepped.select(F.col("_e").alias("_target"), F.col("_l").alias("_hl"))
        jumped = stepped.join(hop, stepped["_l"] == hop["_target"], "left").select(
            "_e", F.least("_l", F.coalesce("_hl", "_l")).alias("_l")).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("_l", "_old"), "_e").where(
            F.col("_l") != F.col("_old")).limit(1).count()
        labels = jumped
        if changed == 0:
            break
    sizes = labels.groupBy("_l").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "_l").select(F.col("_e").alias(entity), F.col("_l").alias("component"),
                                           "size")
