"""Connected groups of a graph that is kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.session import shared_dir


def connected(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the (a, b) links, where component is
    the smallest node that can be reached.

    Every round each node takes the smallest label among its neighbours and
    then the label of that label's node, so long chains shrink quickly. Labels
    are aggregated before they meet a node, and each round is checkpointed in
    the shared folder.
    """
    shared_dir(links.sparkSession)
    links = links.filter("a != b").select("a", "b")
    both = links.union(links.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    labels = labels.select("node", F.least("node", "component").alias("component")).checkpoint()
    while True:
        near = (both.join(labels, both["b"] == labels["node"])
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        lower = (labels.join(near, "node")
                 .select("node", "component", F.least("component", "near").alias("lower")))
        jump = labels.select(F.col("node").alias("lower"), F.col("component").alias("beyond"))
        moved = (lower.join(jump, "lower")
                 .select("node", F.least("lower", "beyond").alias("component"),
                         (F.least("lower", "beyond") != F.col("component")).alias("_moved"))
                 .checkpoint())
        labels = moved.select("node", "component")
        if moved.filter("_moved").isEmpty():
            return labels
