"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetops.llm.common import saved


def components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has long columns ``a`` and ``b``; the result has ``node`` and
    ``label``.  Each round takes the smallest label among a node's neighbours
    and then the label of that label, so the rounds grow with the logarithm of
    the longest chain.  Minima are combined before the shuffle: a node with
    very many links costs no single task more than others.
    """
    edges = saved(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = saved(edges.groupBy(F.col("a").alias("node"))
                   .agg(F.least(F.min("b"), F.first("a")).alias("label")), "labels")
    while True:
        near = (edges.join(labels, edges["b"] == labels["node"])
                .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        lower = labels.join(near, "node").select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        up = labels.select(F.col("node").alias("label"), F.col("label").alias("up"))
        labels = saved(lower.join(up, "label", "left")
                       .select("node", "old", F.least("label", "up").alias("label")), "labels")
        if labels.where("label < old").isEmpty():
            return labels.select("node", "label")
