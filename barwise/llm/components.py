"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.common import durable, skew_safe_join



def connected_components(edges: DataFrame) -> DataFrame:
    """The component of each node with an edge, as (node, component): the smallest node it can reach.

    Takes edges (u, v) in any direction; loops and repeated edges do no harm. Alternates large-star and small-star
    steps, which turn every component into a star around its smallest node in a logarithmic number of rounds. Each
    step is a pre-aggregated minimum and a join, so a node with very many neighbours is never gathered in one task.
    """
    edges, before = durable(edges.filter("u <> v").distinct()), None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (skew_safe_join(both.filter("v > u"), smallest, ["u"], "inner")
                 .select(F.col("v").alias("u"), F.least("u", "m").alias("v")))
        down = large.filter("u > v").distinct()
        lowest = down.groupBy("u").agg(F.min("v").alias("m"))
        small = skew_safe_join(down, lowest, ["u"], "inner").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = durable(small.select("e.*").filter("u > v").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
