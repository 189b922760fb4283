"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nftally.llm.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label nodes with the smallest node that links reach.

    ``links`` has columns ``a`` and ``b``.  Returns ``node`` and ``component`` for
    every linked node but the smallest of each component, which labels itself.

    Each round points all larger neighbours of a node to its smallest neighbour,
    then all smaller ones; the number of rounds grows with the logarithm of the
    longest chain.  Minima are aggregated before the shuffle and written to tables, as
    Spark splits a join's crowded keys only where no aggregate is between the shuffle
    and the join.  So a node with very many links is no burden to one task.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).distinct()
    edges, before = materialize(edges), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.withColumnRenamed("near", "component")
        before = state
        both = edges.union(edges.select("near", "node"))
        least = materialize(both.groupBy("node").agg(F.least("node", F.min("near")).alias("least")))
        larger = both.join(least, "node").where("near > node").select(F.col("near").alias("node"), F.col("least").alias("near"))
        least = materialize(larger.groupBy("node").agg(F.min("near").alias("least")))
        smaller = larger.join(least, "node").where("near > least").select(F.col("near").alias("node"), F.col("least").alias("near"))
        edges = materialize(smaller.union(least).distinct())
