"""Approximate neighbours: the promised bound for every query, and how many rows queries meet."""

import numpy as np
import pytest

from loanlens.operators.cell_index import approx_knn

SCHEMA = "id long, features array<double>"


def frame(spark, x, first=0):
    return spark.createDataFrame([(first + i, v.tolist()) for i, v in enumerate(x)], SCHEMA)


def distances(q, x):
    return np.sqrt(((q[:, None] - x[None]) ** 2).sum(2))


def by_query(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append(r)
    return out


def test_bound_holds_and_queries_meet_few_rows(spark):
    rng = np.random.default_rng(3)
    homes = rng.normal(size=(60, 8)) * 3
    x = homes[rng.integers(0, 60, 5000)] + rng.normal(size=(5000, 8)) * 0.4
    q = np.vstack([homes[rng.integers(0, 60, 110)] + rng.normal(size=(110, 8)) * 0.4, rng.normal(size=(10, 8)) * 3])
    got = by_query(approx_knn(frame(spark, q), frame(spark, x), 5).collect())
    true = distances(q, x)
    assert sorted(got) == list(range(120))
    for i, rows in got.items():
        assert [r["rank"] for r in rows] == [1, 2, 3, 4, 5] and len({r.neighbour_id for r in rows}) == 5
        assert [r.distance for r in rows] == pytest.approx([true[i, r.neighbour_id] for r in rows])
        assert rows[-1].distance <= 1.5 * np.sort(true[i])[4] + 1e-9
    assert np.mean([rows[0].compared for rows in got.values()]) < 500


def test_exact_without_error_even_in_many_even_dimensions(spark):
    rng = np.random.default_rng(4)
    x, q = rng.normal(size=(900, 12)), rng.normal(size=(30, 12))
    got = by_query(approx_knn(frame(spark, q), frame(spark, x), 4, error=1, near_rows=20, block_rows=64).collect())
    true = distances(q, x)
    for i in range(30):
        assert [r.neighbour_id for r in got[i]] == np.argsort(true[i])[:4].tolist()


def test_crowd_of_equal_rows_and_short_tables(spark):
    x = np.vstack([np.zeros((300, 2)), [[5.0, 5.0]], [[6.0, 5.0]]])
    got = by_query(approx_knn(frame(spark, np.zeros((90, 2))), frame(spark, x), 3, near_rows=3, block_rows=32).collect())
    assert len(got) == 90 and all([r.neighbour_id for r in rows] == [0, 1, 2] for rows in got.values())
    few = approx_knn(frame(spark, x[:1]), frame(spark, x[-2:]), 5).collect()
    assert sorted((r["rank"], r.neighbour_id, r.compared) for r in few) == [(1, 0, 2), (2, 1, 2)]
    none = approx_knn(frame(spark, x[:1]), frame(spark, x[:0]), 5)
    assert none.columns == ["query_id", "neighbour_id", "distance", "rank", "compared"] and none.count() == 0
