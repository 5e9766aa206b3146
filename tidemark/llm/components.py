"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import written


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for every end of the links (a, b).

    Every round takes the smallest label among neighbours and then the label of
    that label, so long chains shrink by half each time.  Rounds start from written tables.
    """
    edges = written(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = written(edges.groupBy("a").agg(F.min("b").alias("b")).select(
        F.col("a").alias("id"), F.least("a", "b").alias("component"), F.lit(True).alias("moved")), "labels")
    while not labels.filter("moved").isEmpty():
        near = (edges.join(labels.select(F.col("id").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near")))
        taken = labels.select("id", F.col("component").alias("old")).join(near, "id").select(
            "id", "old", F.least("old", "near").alias("to"))
        parents = labels.select(F.col("id").alias("to"), F.col("component").alias("beyond"))
        labels = written(taken.join(parents, "to").select(
            "id", F.least("to", "beyond").alias("component"),
            (F.least("to", "beyond") < F.col("old")).alias("moved")), "labels")
    return labels.select("id", "component")
