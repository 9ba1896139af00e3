import math

import pytest
from pyspark.sql import functions as F

from loanlens.operators.ranking import exact_quantiles, ranked
from loanlens.operators.sampling import holdout_split, stratified_folds
from loanlens.plans import training as T
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize(
    "job,sql,key",
    [
        (T.holdout_split_job, T.HOLDOUT_SPLIT_SQL, ["loan_id"]),
        (T.downsample_majority_job, T.DOWNSAMPLE_MAJORITY_SQL, ["loan_id"]),
        (T.class_counts_job, T.CLASS_COUNTS_SQL, ["stage", "status"]),
        (T.smote_rows_job, T.SMOTE_ROWS_SQL, ["syn_id"]),
        (T.undersample_to_ratio_job, T.UNDERSAMPLE_TO_RATIO_SQL, ["row_id"]),
        (T.rebalanced_training_set_job, T.REBALANCED_TRAINING_SET_SQL, ["row_id"]),
        (T.stratified_folds_job, T.STRATIFIED_FOLDS_SQL, ["n_folds", "row_id"]),
        (T.upsample_minority_job, T.UPSAMPLE_MINORITY_SQL, ["draw", "loan_id"]),
        (T.standardized_features_job, T.STANDARDIZED_FEATURES_SQL, ["loan_id"]),
        (T.feature_quantiles_job, T.FEATURE_QUANTILES_SQL, ["feature", "p"]),
        (T.trim_feature_outliers_job, T.TRIM_FEATURE_OUTLIERS_SQL, ["loan_id"]),
        (T.loan_encoded_profile_job, T.LOAN_ENCODED_PROFILE_SQL, ["loan_id"]),
        (T.balance_roc_curve_job, T.BALANCE_ROC_CURVE_SQL, ["threshold"]),
        (T.balance_roc_auc_job, T.BALANCE_ROC_AUC_SQL, None),
    ],
)
def test_prep_jobs_match_sql(spark, sf001, duck001, odd, duck_odd, job, sql, key):
    assert_matches_sql(job(spark, sf001), duck001, sql, key, rel=1e-7, abs_=1e-9)
    assert_matches_sql(job(spark, odd), duck_odd, sql, key, rel=1e-7, abs_=1e-9)


def test_ranked_is_a_permutation_across_blocks(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("v"), (F.col("id") % 3).alias("g"))
    r = ranked(df, ["v"], partition_by=["g"], n_blocks=7).collect()
    by_group = {}
    for row in r:
        by_group.setdefault(row["g"], []).append((row["v"], row["_rank"]))
    for rows in by_group.values():
        rows.sort()
        assert [rk for _, rk in rows] == list(range(len(rows)))


def test_quantile_interpolation_law(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 7, 10]], "x double")
    q = {r["p"]: r["value"] for r in exact_quantiles(df, ["x"], [0.001, 0.999]).collect()}
    assert math.isclose(q[0.001], 1.005) and math.isclose(q[0.999], 9.985)
    trimmed = T.trim_outliers(df, ["x"]).collect()
    assert sorted(r["x"] for r in trimmed) == [2.0, 3.0, 4.0, 7.0]


def test_split_sizes_and_repartition_invariance(spark):
    df = spark.range(1, 329).withColumnRenamed("id", "loan_id")
    a = {r["loan_id"]: r["part"] for r in holdout_split(df, "loan_id").collect()}
    b = {r["loan_id"]: r["part"] for r in holdout_split(df.repartition(5), "loan_id").collect()}
    assert a == b
    assert sum(1 for v in a.values() if v == "holdout") == 82


def test_folds_are_balanced(spark):
    df = spark.range(0, 100).select(F.col("id").alias("row_id"), F.when(F.col("id") < 31, -1).otherwise(1).alias("status"))
    rows = stratified_folds(df, "row_id", "status", 3).collect()
    for s in (-1, 1):
        sizes = [sum(1 for r in rows if r["status"] == s and r["fold"] == f) for f in range(3)]
        assert max(sizes) - min(sizes) <= 1


def test_rebalancing_counts(spark, sf001):
    counts = {(r["stage"], r["status"]): r["n_rows"] for r in T.class_counts_job(spark, sf001).collect()}
    n, m = counts[("train", 1)], counts[("train", -1)]
    s = math.floor(0.2 * n - m) if m >= 2 else 0
    s = s if s >= 1 else 0
    assert counts[("after_smote", -1)] == m + s
    assert counts[("rebalanced", 1)] == min(n, int((m + s) / 0.5))
    assert counts[("rebalanced", -1)] == m + s


def test_smote_rows_follow_the_formula(spark, sf001):
    syn = T.smote_rows_job(spark, sf001).collect()
    dev = {r["loan_id"]: r for r in T.training_rows(spark, T.BankTables(spark, sf001)).collect()}
    for r in syn:
        assert r["syn_id"] < 0
        x, z = dev[r["base_loan_id"]], dev[r["neighbour_loan_id"]]
        assert x["status"] == -1 and z["status"] == -1
        for i, c in enumerate(T.FEATURES):
            want = x[c] + r["u"] * (z[c] - x[c])
            assert math.isclose(r["features"][i], want, rel_tol=1e-12, abs_tol=1e-9)
