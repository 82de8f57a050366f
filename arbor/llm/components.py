"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbor.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every linked id that is not the smallest of its component.

    ``links`` has two columns of ids.  Each round ties the larger neighbours of
    every id to its smallest one, then every id to its smallest neighbour, so
    components shrink to stars in a few rounds.  The table of links never
    grows, and each round is written to the shared folder.
    """
    a, b = links.columns
    edges = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    edges = saved(edges, "links")
    while True:
        ends = edges.select(F.col("u").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionAll(
            edges.select("v", F.lit(0), F.lit(1)))
        open_ids = ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 or up = 1 and down = 1")
        if open_ids.isEmpty():
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        both = edges.unionAll(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.distinct()
        nearest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(nearest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionAll(nearest.select("u", "m")))
        edges = saved(small.distinct(), "links")
