"""Connected components of graphs that are spread over many machines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.runtime import new_work_dir, write_table


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of ``edges``; a component is named by one of its nodes.

    Each round merges every node into the first of its neighbours and itself, in an order
    drawn by a hash, and goes on with the smaller graph of merged nodes. The number of rounds
    grows with the logarithm of the nodes, for long chains too. Loops and repeated edges do
    no harm; edges with a null end are left out.
    """
    spark = edges.sparkSession
    store = lambda df: write_table(df, new_work_dir(spark, "components"))
    ends = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null")
    left = store(ends.unionByName(ends.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    rounds = []
    while not rounds or not left.isEmpty():
        first = F.least(F.min(F.struct(F.xxhash64("b").alias("h"), F.col("b").alias("id"))),
                        F.struct(F.xxhash64("a").alias("h"), F.col("a").alias("id")))
        merged = store(left.groupBy("a").agg(first["id"].alias("into")))
        rounds.append(merged)
        into = merged.select(F.col("a").alias("b"), F.col("into").alias("into_b"))
        left = store(left.join(merged, "a").join(into, "b").where("into != into_b")
                     .select(F.col("into").alias("a"), F.col("into_b").alias("b")).distinct())
    out = rounds[0].select(F.col("a").alias("node"), F.col("into").alias("component"))
    for merged in rounds[1:]:
        out = out.join(merged, out["component"] == merged["a"], "left").select(
            "node", F.coalesce("into", "component").alias("component"))
    return store(out)
