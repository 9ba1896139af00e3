"""Gradient boosting learns what no single split shows, however its rows are spread. The rows are made up."""

from dataclasses import replace

import numpy as np
import pytest
from loanlens.operators.models import gradient_boosting, ml_frame, scored


def test_boosted_trees_are_the_same_if_large_nodes_are_split_by_all_partitions(spark):
    x = np.random.default_rng(2).normal(size=(300, 2))
    rows = [(i, 1 if v[0] * v[1] > 0 else -1, v.tolist()) for i, v in enumerate(x)]
    df = ml_frame(spark.createDataFrame(rows, "loan_id long, status int, features array<double>"), "loan_id").persist()
    learner = gradient_boosting(max_depth=4, trees=12)
    one = {r.id: r for r in scored(learner.fit(df), df).collect()}
    assert np.mean([r.predicted == r.status for r in one.values()]) > 0.95 and all(0 <= r.score <= 1 for r in one.values())
    spread = replace(learner, trees=3, rows_together=100).fit(df)
    together = replace(learner, trees=3).fit(df)
    assert len(spread.trees) > len(together.trees) == 3
    expected = {r.id: r.score for r in scored(together, df).collect()}
    assert {r.id: r.score for r in scored(spread, df).collect()} == pytest.approx(expected)
