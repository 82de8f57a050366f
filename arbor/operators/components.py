"""Connected components of links between ids of any type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbor.operators.partitioning import materialise


def components(links: DataFrame) -> DataFrame:
    """(id, component): every linked id with the smallest id that it reaches.

    ``links`` has two columns of ids, in any direction and with repeats.  Each
    round first ties the larger neighbours of an id to its smallest one, then
    the id itself, so that every component becomes a star in a few rounds
    however long its chains are.  There are never more links than at the
    start, and each round is checkpointed.
    """
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    edges = materialise(edges.distinct())
    while True:
        centres = edges.select(F.col("v").alias("u")).distinct()
        several = edges.groupBy("u").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        if several.isEmpty() and edges.join(centres, "u", "left_semi").isEmpty():
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
                centres.select(F.col("u").alias("id"), F.col("u").alias("component")))
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        outer = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        nearest = outer.groupBy("u").agg(F.min("v").alias("m"))
        inner = outer.join(nearest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = materialise(inner.unionByName(nearest.select("u", F.col("m").alias("v"))).distinct())
