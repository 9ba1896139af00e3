import math

import numpy as np
import pytest
from loanlens.operators.neighbours import knn
from loanlens.operators.regression import forward_select, ols_table, t_two_sided_p
from loanlens.plans import selection as S
from loanlens.plans.features import FEATURES
from loanlens.plans.training import training_rows
from loanlens.sources.bank import BankTables


def test_knn_blocks_agree_with_brute_force(spark):
    rng = np.random.default_rng(3)
    pts = rng.integers(-3, 4, size=(300, 4)).astype(float)  # small integers give exact ties
    rows = [(i, pts[i].tolist()) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, features array<double>")
    got = knn(df, df, 4, exclude_self=True, block_rows=37).collect()
    got_map = {}
    for r in got:
        got_map.setdefault(r["query_id"], []).append((r["rank"], r["neighbour_id"]))
    for q in range(300):
        d = ((pts - pts[q]) ** 2).sum(1)
        order = sorted((d[j], j) for j in range(300) if j != q)[:4]
        assert [j for _, j in order] == [j for _, j in sorted(got_map[q])]


def test_student_t_p_values(spark):
    assert t_two_sided_p(2.0, 10) == pytest.approx(0.07338803, rel=1e-6)
    assert t_two_sided_p(0.0, 5) == pytest.approx(1.0)
    assert t_two_sided_p(1.96, 100000) == pytest.approx(0.04999, rel=1e-3)


def test_ols_matches_numpy(spark, sf001):
    train = training_rows(spark, BankTables(spark, sf001))
    got = {r[0]: r for r in ols_table(train, FEATURES, "status")}
    pdf = train.select(*FEATURES, "status").toPandas().dropna()
    kept = [c for c in FEATURES if got[c][1] is not None]
    x = np.column_stack([np.ones(len(pdf))] + [pdf[c].to_numpy() for c in kept])
    beta, *_ = np.linalg.lstsq(x, pdf["status"].to_numpy(dtype=float), rcond=None)
    for i, c in enumerate(kept):
        assert got[c][1] == pytest.approx(beta[i + 1], rel=1e-5, abs=1e-9)
    assert got["intercept"][1] == pytest.approx(beta[0], rel=1e-5, abs=1e-9)


def test_ols_drops_copies_and_constants(spark):
    rng = np.random.default_rng(0)
    a = rng.normal(size=200)
    y = np.where(a + 0.3 * rng.normal(size=200) > 0, 1, -1)
    rows = [(float(a[i]), float(a[i]), 3.0, int(y[i])) for i in range(200)]
    df = spark.createDataFrame(rows, "a double, copy double, const double, status int")
    table = {r[0]: r for r in ols_table(df, ["a", "copy", "const"], "status")}
    assert table["a"][1] is not None and table["copy"][1] is None and table["const"][1] is None
    chosen = forward_select(df, ["a", "copy", "const"], "status")
    assert [c for c, _, _ in chosen] == ["a"]


def test_forward_selection_rows(spark, sf001):
    rows = S.forward_feature_selection_job(spark, sf001).collect()
    assert all(r["p_value"] < 0.05 for r in rows)
    assert [r["step"] for r in rows] == list(range(1, len(rows) + 1))


def test_ols_standard_errors_match_scaled_numpy(spark, sf001):
    train = training_rows(spark, BankTables(spark, sf001))
    got = {r[0]: r for r in ols_table(train, FEATURES, "status")}
    pdf = train.select(*FEATURES, "status").toPandas().dropna()
    kept = [c for c in FEATURES if got[c][1] is not None]
    x = np.column_stack([pdf[c].to_numpy(float) for c in kept])
    mu, sd = x.mean(0), x.std(0)
    z = np.column_stack([np.ones(len(pdf)), (x - mu) / sd])  # scaled for a well-conditioned solve
    y = pdf["status"].to_numpy(float)
    b, *_ = np.linalg.lstsq(z, y, rcond=None)
    r = y - z @ b
    se = np.sqrt(np.diag((r @ r / (len(y) - z.shape[1])) * np.linalg.inv(z.T @ z)))[1:] / sd
    for i, c in enumerate(kept):
        assert got[c][2] == pytest.approx(se[i], rel=1e-6)
