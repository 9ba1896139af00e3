"""Least-squares significance of the loan features and forward feature selection,
both on the training part of the labelled loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators.regression import forward_select, ols_table
from loanlens.plans.features import FEATURES
from loanlens.plans.training import training_rows
from loanlens.sources.bank import BankTables


def ols_pvalues_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS of status (1 or -1) on an intercept and the 18 features, with p-values."""
    train = training_rows(spark, BankTables(spark, data_dir))
    rows = ols_table(train, FEATURES, "status")
    return spark.createDataFrame(
        rows, "feature string, coefficient double, std_error double, t double, p_value double"
    )


def selected_features(spark: SparkSession, tables: BankTables) -> list[str]:
    """Names chosen by forward selection on the training rows; fails if none."""
    def build():
        chosen = forward_select(training_rows(spark, tables), FEATURES, "status")
        return [name for name, _, _ in chosen]
    names = tables.memo("selected", build)
    if not names:
        raise RuntimeError("forward selection chose no feature; nothing to train on")
    return names


def forward_feature_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = forward_select(training_rows(spark, BankTables(spark, data_dir)), FEATURES, "status")
    return spark.createDataFrame(rows, "feature string, step int, p_value double")
