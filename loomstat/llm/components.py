"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in `links` (a, b); a component is named by its smallest node.

    Each pass gives every node the smallest label around it and then the label
    of that label, so the number of passes grows with the logarithm of the
    longest path.  Passes are cut with ``checkpoint()``.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("component")).checkpoint()
    while True:
        around = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(around, labels["node"] == around["a"]).select("node", F.least("component", "near").alias("lower"), F.col("component").alias("old"))
        of = labels.select(F.col("node").alias("label"), F.col("component").alias("next"))
        step = lower.join(of, lower["lower"] == of["label"], "left").select(
            "node", F.least("lower", F.coalesce("next", "lower")).alias("component"), "old",
        ).checkpoint()
        labels = step.select("node", "component")
        if step.where("component <> old").isEmpty():
            return labels
