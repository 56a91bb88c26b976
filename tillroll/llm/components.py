"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every end of ``edges`` (``a``, ``b``: long).

    Every round takes over the smallest label among a node's neighbours, then
    the label of that label, so paths shorten by half or more. Rounds are
    written to shared storage; nothing but one count reaches the driver.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = stored(both.select(F.col("a").alias("node")).distinct().withColumn("root", F.col("node")), "labels")
    while True:
        near = (both.join(labels, both["b"] == labels["node"]).groupBy("a")
                .agg(F.min("root").alias("near")).withColumnRenamed("a", "node"))
        lowered = labels.join(near, "node").select("node", F.col("root").alias("before"),
                                                   F.least("root", "near").alias("root"))
        lowered = stored(lowered, "labels")
        onward = lowered.select(F.col("node").alias("root"), F.col("root").alias("onward"))
        labels = stored(lowered.join(onward, "root").select(
            "node", F.least("root", "onward").alias("root"), "before"), "labels")
        if labels.filter("root < before").isEmpty():
            return labels.select("node", "root")
        labels = labels.select("node", "root")
