"""Connected components of a large link table, by repeated minimum labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitflow.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (columns ``a`` and ``b``,
    undirected): one row (node, component), named by its smallest node.

    Each turn a node takes the smallest label next to it, then its label's own
    label, so long chains halve. Labels and links stay distributed; both sides
    of every join are stored tables, so a node with very many links is split
    over tasks by adaptive execution.
    """
    links = links.where("a <> b")
    both = materialize(links.union(links.select("b", "a")).distinct())
    labels = materialize(both.groupBy(F.col("a").alias("node"))
                         .agg(F.min("b").alias("other"))
                         .select("node", F.least("node", "other").alias("component")))
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        lowered = materialize(labels.join(near, "node").select(
            "node", F.col("component").alias("was"), F.least("component", "near").alias("via")))
        own = lowered.select(F.col("node").alias("via"), F.col("via").alias("further"))
        labels = materialize(lowered.join(own, "via")
                             .select("node", "was", F.col("further").alias("component")))
        if not labels.where("component <> was").limit(1).count():
            return labels.select("node", "component")
        labels = labels.select("node", "component")
