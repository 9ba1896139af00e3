import numpy as np
import pytest
from loanlens.operators.density import density_clusters
from loanlens.plans.profile import CLUSTERING_COLUMNS
from loanlens.streaming import account_features as S
from tests.oracle import assert_matches_sql


def _pts(spark, values):
    return spark.createDataFrame([(i, [float(v)]) for i, v in enumerate(values)], "id long, vec array<double>")


def test_dbscan_law(spark):
    got = {r["id"]: (r["cluster"], r["is_core"]) for r in density_clusters(_pts(spark, [0, 1, 2, 10, 11, 12, 50]), 1.0, 3, 1).collect()}
    assert got[6] == (-1, False)
    assert {got[i][0] for i in (0, 1, 2)} == {1} and {got[i][0] for i in (3, 4, 5)} == {4}


def test_dbscan_follows_a_long_chain(spark):
    got = density_clusters(_pts(spark, range(300)), 1.0, 3, 1).collect()
    assert {r["cluster"] for r in got} == {1} and sum(r["is_core"] for r in got) == 298


@pytest.fixture
def fixed_partitions(spark):
    """Keeps Spark from bringing the partitions of small tables together."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


def test_stream_and_merge_match_sql(spark, sf001, duck001):
    assert_matches_sql(S.stream_account_transaction_features_job(spark, sf001), duck001,
                       S.STREAM_ACCOUNT_TRANSACTION_FEATURES_SQL, ["account_id"], rel=1e-9)
    assert_matches_sql(S.merge_account_transaction_features_job(spark, sf001), duck001,
                       S.MERGE_ACCOUNT_TRANSACTION_FEATURES_SQL, ["account_id"], rel=1e-9)
