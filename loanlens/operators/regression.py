"""Ordinary least squares with t-test p-values, and forward feature selection.

One distributed pass computes the count, the means and the population covariance
of every pair of columns (Spark's ``covar_pop`` merges partial moments stably).
Every fit afterwards, including all rounds of forward selection, works on that
small features-by-features matrix on the driver; no row is read twice.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEPENDENCE_TOL = 1e-10
#: A variance below this share of the squared mean is what rounding leaves of a constant.
ROUNDING_TOL = 1e-20


@dataclass
class Moments:
    names: list[str]
    n: int
    mean: np.ndarray
    cov: np.ndarray  # population covariance, names x names


def moments(df: DataFrame, cols: list[str]) -> Moments:
    """Count, means and population covariances of ``cols`` over rows with no NULL in them.

    A column without any value can't cost the other columns their rows: it counts as constant.
    """
    rows = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    held = rows.agg(*[F.count(c).alias(f"n{i}") for i, c in enumerate(cols)]).first()
    filled = [c for i, c in enumerate(cols) if held[f"n{i}"]]
    rows = rows.na.drop(subset=filled) if filled else rows.limit(0)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            aggs.append(F.covar_pop(a, cols[j]).alias(f"c{i}_{j}"))
    r = rows.agg(*aggs).collect()[0]
    k = len(cols)
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            v = r[f"c{i}_{j}"]
            cov[i, j] = cov[j, i] = 0.0 if v is None else v
    mean = np.array([0.0 if r[f"m{i}"] is None else r[f"m{i}"] for i in range(k)])
    return Moments(list(cols), int(r["n"]), mean, cov)


def t_two_sided_p(t: float, dof: int) -> float:
    """Two-sided p-value of Student's t with ``dof`` degrees of freedom.

    The distribution comes from the mathematics library that Spark ships.
    """
    if dof <= 0 or t is None or math.isnan(t):
        return float("nan")
    if math.isinf(t):
        return 0.0
    student = SparkSession.active()._jvm.org.apache.commons.math3.distribution.TDistribution(float(dof))
    return 2 * student.cumulativeProbability(-abs(float(t)))


def independent_subset(m: Moments, idx: list[int]) -> list[int]:
    """Keep, in order, the columns that are neither constant nor an exact linear
    combination of columns kept before them (relative residual variance test)."""
    kept: list[int] = []
    for j in idx:
        vjj = m.cov[j, j]
        if not vjj > 0 or vjj <= ROUNDING_TOL * m.mean[j] ** 2:
            continue
        if kept:
            s = m.cov[np.ix_(kept, kept)]
            b = m.cov[kept, j]
            try:
                explained = float(b @ np.linalg.solve(s, b))
            except np.linalg.LinAlgError:
                continue
            if (vjj - explained) <= DEPENDENCE_TOL * vjj:
                continue
        kept.append(j)
    return kept


@dataclass
class OlsFit:
    features: list[int]
    coef: np.ndarray
    se: np.ndarray
    intercept: float
    intercept_se: float
    dof: int


def ols(m: Moments, features: list[int], target: int) -> OlsFit:
    """Least squares of ``target`` on an intercept and ``features`` from the moments."""
    n = m.n
    s = m.cov[np.ix_(features, features)]
    sxy = m.cov[features, target]
    beta = np.linalg.solve(s, sxy)
    rss = n * max(m.cov[target, target] - float(sxy @ beta), 0.0)
    dof = n - len(features) - 1
    sigma2 = rss / dof if dof > 0 else float("nan")
    inv = np.linalg.inv(s) / n
    se = np.sqrt(np.maximum(np.diag(inv) * sigma2, 0.0))
    xbar = m.mean[features]
    intercept = m.mean[target] - float(xbar @ beta)
    intercept_se = math.sqrt(max(sigma2 * (1.0 / n + float(xbar @ inv @ xbar)), 0.0))
    return OlsFit(features, beta, se, intercept, intercept_se, dof)


def ols_table(df: DataFrame, features: list[str], target: str) -> list[tuple]:
    """(feature, coefficient, std_error, t, p_value) rows, 'intercept' last.

    Constant and linearly dependent features are left out of the fit and get NULLs.
    """
    m = moments(df, features + [target])
    kept = independent_subset(m, list(range(len(features))))
    fit = ols(m, kept, len(features))
    out = []
    for i, name in enumerate(features):
        if i in kept:
            j = kept.index(i)
            c, se = float(fit.coef[j]), float(fit.se[j])
            t = c / se if se > 0 else float("nan")
            out.append((name, c, se, t, t_two_sided_p(t, fit.dof)))
        else:
            out.append((name, None, None, None, None))
    t0 = fit.intercept / fit.intercept_se if fit.intercept_se > 0 else float("nan")
    out.append(("intercept", fit.intercept, fit.intercept_se, t0, t_two_sided_p(t0, fit.dof)))
    def clean(v):
        if isinstance(v, (float, np.floating)):
            v = float(v)
            return None if math.isnan(v) else v
        return v

    return [tuple(clean(v) for v in row) for row in out]


def forward_select(df: DataFrame, features: list[str], target: str, alpha: float = 0.05) -> list[tuple]:
    """Forward selection by OLS p-value: (feature, step, p_value) in order of addition.

    Each round fits the chosen features plus one candidate and takes the candidate's
    p-value; candidates that are constant or dependent on the chosen ones are skipped.
    The smallest p wins if strictly below ``alpha`` (ties to the earlier feature).
    """
    m = moments(df, features + [target])
    target_i = len(features)
    chosen: list[int] = []
    out = []
    while True:
        best = None
        for j in range(len(features)):
            if j in chosen:
                continue
            if independent_subset(m, chosen + [j]) != chosen + [j]:
                continue
            fit = ols(m, chosen + [j], target_i)
            se = float(fit.se[-1])
            if not se > 0:
                continue
            p = t_two_sided_p(float(fit.coef[-1]) / se, fit.dof)
            if math.isnan(p):
                continue
            if best is None or p < best[1]:
                best = (j, p)
        if best is None or not best[1] < alpha:
            break
        chosen.append(best[0])
        out.append((features[best[0]], len(chosen), float(best[1])))
    return out
