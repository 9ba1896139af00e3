"""Inputs that a careless job reads wrongly."""

import pytest

from loanlens.operators.graph import connected_components
from loanlens.operators.regression import forward_select, ols_table
from loanlens.sources.bank import BANK_TABLES, bind_columns


def test_a_feature_without_values_leaves_the_others_usable(spark):
    rows = [(float(k), None, 2.0 * k + k % 3) for k in range(40)]
    df = spark.createDataFrame(rows, "x double, empty double, y double")
    assert [r[0] for r in forward_select(df, ["x", "empty"], "y")] == ["x"]
    table = {r[0]: r[1:] for r in ols_table(df, ["x", "empty"], "y")}
    assert table["x"][0] == pytest.approx(2.0, abs=0.05) and table["empty"] == (None,) * 4


def test_a_fraction_in_a_whole_number_column_fails(spark):
    columns = [c for c in BANK_TABLES["loan_train"] if c[0] == "amount"]
    assert bind_columns(spark.createDataFrame([(12.0,)], "amount double"), columns, "loan_train").first()[0] == 12
    with pytest.raises(Exception, match="does not fit"):
        bind_columns(spark.createDataFrame([(12.7,)], "amount double"), columns, "loan_train").collect()


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(300)] + [(1000, 1000 + k) for k in range(1, 50)] + [(5000, 5000)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    names = {r.node: r.component for r in got}
    assert len(got) == 301 + 50 + 1 and len({names[k] for k in range(301)}) == 1
    assert len({names[k] for k in range(1000, 1050)}) == 1 and len(set(names.values())) == 3
