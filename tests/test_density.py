"""Density clusters by cells against a plain search over all pairs, on made-up points."""

import math
import random

import pytest

from loanlens.operators import density


def plain_clusters(points, eps, least):
    near = {a: [b for b in points if math.dist(points[a], points[b]) <= eps] for a in points}
    core = {a for a in points if len(near[a]) >= least}
    home = {}
    for start in sorted(core):
        todo = [start] if start not in home else []
        while todo:
            a = todo.pop()
            if a not in home:
                home[a] = start
                todo += [b for b in near[a] if b in core]
    return {a: (home[a] if a in core else min((home[b] for b in near[a] if b in core), default=-1), a in core) for a in points}


def test_crowded_cells_that_only_inner_points_link(spark):
    # two crowded cells whose outermost points lie apart by more than 1, and one pair in between that doesn't
    side = 1 / math.sqrt(2)
    left = [(0.02, 0.3), (0.3, 0.02), (0.3, 0.68), (0.60, 0.35), (0.02, 0.5)]
    right = [(2 * side + x, y + 0.0) for x, y in [(0.05, 0.36), (0.3, 0.02), (0.3, 0.68), (0.65, 0.3), (0.65, 0.4)]]
    points = dict(enumerate(left + right))
    df = spark.createDataFrame([(k, list(map(float, v))) for k, v in points.items()], "id long, vec array<double>")
    assert {r["id"]: (r["cluster"], r["is_core"]) for r in density.density_clusters(df, 1.0, 5, 2).collect()} == plain_clusters(points, 1.0, 5)
