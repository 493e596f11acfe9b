"""Connected components of a bipartite graph of items and shared keys.

Items that share a key are linked; components are found by propagating the
smallest item id through keys until nothing changes.  Each round takes two
grouped minimums and a join, so a key shared by millions of items is reduced
map-side and never expanded into pairs.  It then replaces every label by that
label's own label, which halves the distance left to go: the rounds grow with
the logarithm of the longest chain of links.  Every round's labels are written
to the shared work folder, which cuts the lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystar.session import stored


def connected_components(edges: DataFrame, item: str = "item", key: str = "key") -> DataFrame:
    """(item, component) for items appearing in ``edges``; component = smallest item.

    ``edges`` holds (item, key) links; items linked through keys, over any
    number of steps, share a component.  Labels only decrease, so the rounds
    always stop.
    """
    named = edges.select(F.col(item).alias("item"), F.col(key).alias("name"))
    # The smallest item of a key stands for it from here on, so that no round shuffles long keys.
    stand_ins = named.groupBy("name").agg(F.min("item").alias("key"))
    links = stored(named.join(stand_ins, "name").select("item", "key").distinct(), "links")
    labels = links.select("item", F.col("item").alias("label")).distinct()
    while True:
        key_min = links.join(labels, "item").groupBy("key").agg(F.min("label").alias("key_label"))
        proposed = (links.join(key_min, "key").groupBy("item").agg(F.min("key_label").alias("near"))
                    .join(labels, "item"))
        jump = labels.select(F.col("item").alias("near"), F.col("label").alias("far"))
        labels = stored(proposed.join(jump, "near")
                        .select("item", F.least("near", "far").alias("label"),
                                (F.least("near", "far") < F.col("label")).alias("changed")), "labels")
        if labels.where("changed").isEmpty():
            break
        labels = labels.select("item", "label")
    return labels.select(F.col("item").alias(item), F.col("label").alias("component"))
