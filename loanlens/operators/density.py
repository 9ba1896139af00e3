"""Density clusters from grid cells, without a table of neighbour pairs.

The grid's cells are so small that all points of one cell are neighbours. A cell with enough
points consists of core points only, and core points of one cell always share a cluster. So only
points of sparse cells look for their neighbours, which are counted and never stored, and
clusters are components of cells instead of points. Two nearby cells are first compared by the
outermost points of each; the rest of their points meet only if that finds no link and the cells
lie in different components.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.operators.graph import connected_components
from loanlens.runtime import new_work_dir, write_table


def _apart(a: Column, b: Column, dims: int) -> Column:
    return sum(((a[i] - b[i]) ** 2 for i in range(dims)), F.lit(0.0))


def _meeting(left: DataFrame, right: DataFrame, place_left: Column, place_right: Column, side: float, dims: int) -> DataFrame:
    """Rows of both frames whose places may lie within ``side`` of each other in each dimension."""
    g = min(3, dims)
    cell = lambda v: [F.floor(v[i] / F.lit(side)).cast("long") for i in range(g)]
    offsets = F.array(*[F.array(*[F.lit(o).cast("long") for o in off]) for off in product((-1, 0, 1), repeat=g)])
    near = left.withColumn("_off", F.explode(offsets)).withColumn("_at", F.zip_with(F.array(*cell(place_left)), "_off", lambda h, o: h + o))
    return near.drop("_off").join(right.withColumn("_at", F.array(*cell(place_right))), "_at").drop("_at")


def _neighbours(left: DataFrame, right: DataFrame, eps: float, dims: int) -> DataFrame:
    """Rows of ``left`` (id_a, vec_a) joined with those of ``right`` (vec_b, ...) within ``eps``."""
    met = _meeting(left, right, F.col("vec_a"), F.col("vec_b"), eps, dims)
    return met.where(F.sqrt(_apart(F.col("vec_a"), F.col("vec_b"), dims)) <= eps)


def _cell_links(core: DataFrame, eps: float, side: float, dims: int) -> DataFrame:
    """Components (cell, component) of cells whose core points are linked."""
    spark = core.sparkSession
    vec = F.col("vec")
    outermost = [f(vec, vec[i]) for f in (F.min_by, F.max_by) for i in range(dims)]
    cells = write_table(core.groupBy("cell").agg(F.min("id").alias("name"), F.array_distinct(F.array(*outermost)).alias("outer")),
                        new_work_dir(spark, "core-cells"))
    a, b = (cells.select(*(F.col(c).alias(f"{c}_{k}") for c in cells.columns)) for k in "ab")
    gap = lambda i: F.greatest(F.abs(F.col("cell_a")[i] - F.col("cell_b")[i]) - 1, F.lit(0)) * F.lit(side)
    corner = lambda c: F.transform(c, lambda x: x * F.lit(side))
    near = _meeting(a, b, corner("cell_a"), corner("cell_b"), eps + 1.001 * side, dims)
    near = near.where((F.col("name_a") < F.col("name_b")) & (F.sqrt(sum((gap(i) ** 2 for i in range(dims)), F.lit(0.0))) <= eps))
    touch = F.exists("outer_a", lambda x: F.exists("outer_b", lambda y: F.sqrt(_apart(x, y, dims)) <= eps))
    near = write_table(near.select("name_a", "name_b", "cell_a", "cell_b", touch.alias("linked")), new_work_dir(spark, "near-cells"))
    links = near.where("linked").select(F.col("name_a").alias("a"), F.col("name_b").alias("b"))
    found = connected_components(links)
    home = lambda k: found.select(F.col("node").alias(f"name_{k}"), F.col("component").alias(f"home_{k}"))
    open_pairs = near.where("not linked").join(home("a"), "name_a", "left").join(home("b"), "name_b", "left").where(
        F.coalesce("home_a", "name_a") != F.coalesce("home_b", "name_b")).select("name_a", "name_b", "cell_a", "cell_b")
    # only points that reach the other cell's box can link the two
    outside = lambda v, cell, i: F.greatest(cell[i] * F.lit(side) - v[i], v[i] - (cell[i] + 1) * F.lit(side), F.lit(0.0))
    reach = lambda v, cell: F.sqrt(sum((outside(v, cell, i) ** 2 for i in range(dims)), F.lit(0.0))) <= eps * (1 + 1e-9)
    points = core.select("cell", "vec")
    left = open_pairs.join(points.select(F.col("cell").alias("cell_a"), F.col("vec").alias("vec_a")), "cell_a").where(reach(F.col("vec_a"), F.col("cell_b")))
    right = open_pairs.join(points.select(F.col("cell").alias("cell_b"), F.col("vec").alias("vec_b")), "cell_b").where(reach(F.col("vec_b"), F.col("cell_a")))
    more = left.select("name_a", "name_b", "vec_a").join(right.select("name_a", "name_b", "vec_b"), ["name_a", "name_b"]).where(
        F.sqrt(_apart(F.col("vec_a"), F.col("vec_b"), dims)) <= eps).select(F.col("name_a").alias("a"), F.col("name_b").alias("b")).distinct()
    joined = connected_components(links.unionByName(more))
    return cells.join(joined, cells["name"] == joined["node"], "left").select("cell", "name", F.coalesce("component", "name").alias("component"))


def density_clusters(points: DataFrame, eps: float, min_points: int, dims: int) -> DataFrame:
    """Density clusters of (id, vec): (id, cluster, is_core); noise has cluster -1.

    Neighbours are points within ``eps`` by Euclidean distance, the point itself included. A core
    point has at least ``min_points`` of them. A cluster's id is its smallest core id; another point
    takes the smallest id among the clusters of its core neighbours. Ids must be distinct.
    """
    spark = points.sparkSession
    side = eps / math.sqrt(dims) * (1 - 1e-9)
    cell = F.array(*[F.floor(F.col("vec")[i] / F.lit(side)).cast("long") for i in range(dims)])
    placed = write_table(points.select("id", "vec", cell.alias("cell")), new_work_dir(spark, "gridded-points"))
    sizes = placed.groupBy("cell").agg((F.count(F.lit(1)) >= min_points).alias("full"))
    placed = write_table(placed.join(sizes, "cell"), new_work_dir(spark, "gridded-points"))
    sparse = placed.where("not full").select(F.col("id").alias("id_a"), F.col("vec").alias("vec_a"))
    counted = _neighbours(sparse, placed.select(F.col("vec").alias("vec_b")), eps, dims).groupBy("id_a").count()
    crowded = counted.where(F.col("count") >= min_points).select(F.col("id_a").alias("id"), F.lit(True).alias("crowded"))
    flagged = write_table(placed.join(crowded, "id", "left").select(
        "id", "vec", "cell", (F.col("full") | F.coalesce("crowded", F.lit(False))).alias("is_core")), new_work_dir(spark, "core-points"))

    cells = _cell_links(flagged.where("is_core"), eps, side, dims)
    least = cells.groupBy("component").agg(F.min("name").alias("cluster"))
    labels = write_table(cells.join(least, "component").select("cell", "cluster"), new_work_dir(spark, "cell-clusters"))
    core = flagged.where("is_core").join(labels, "cell")
    rest = flagged.where("not is_core")
    reached = _neighbours(rest.select(F.col("id").alias("id_a"), F.col("vec").alias("vec_a")),
                          core.select(F.col("vec").alias("vec_b"), "cluster"), eps, dims).groupBy("id_a").agg(F.min("cluster").alias("cluster"))
    border = rest.join(reached, rest["id"] == reached["id_a"], "left").select(
        "id", F.coalesce("cluster", F.lit(-1)).cast("long").alias("cluster"), "is_core")
    return core.select("id", F.col("cluster").cast("long").alias("cluster"), "is_core").unionByName(border)
