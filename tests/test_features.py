import pytest

from loanlens.plans import features as F_
from loanlens.sources.bank import LOAD_BANK_TABLES_SQL, load_bank_tables
from tests.oracle import assert_matches_sql


def test_load_bank_tables(spark, sf001, duck001):
    df = load_bank_tables(spark, sf001)
    assert_matches_sql(df, duck001, LOAD_BANK_TABLES_SQL, ["table_name"])
    assert spark.table("trans_train").count() > 0


@pytest.mark.parametrize(
    "job,sql,key",
    [
        (F_.clean_district_job, F_.CLEAN_DISTRICT_SQL, ["code"]),
        (F_.account_transaction_features_job, F_.ACCOUNT_TRANSACTION_FEATURES_SQL, ["account_id"]),
        (F_.account_amount_balance_stats_job, F_.ACCOUNT_AMOUNT_BALANCE_STATS_SQL, ["account_id"]),
        (F_.account_district_features_job, F_.ACCOUNT_DISTRICT_FEATURES_SQL, ["account_id"]),
        (F_.client_crime_rates_job, F_.CLIENT_CRIME_RATES_SQL, ["disp_id"]),
        (F_.development_loan_features_job, F_.DEVELOPMENT_LOAN_FEATURES_SQL, ["loan_id"]),
        (F_.evaluation_loan_features_job, F_.EVALUATION_LOAN_FEATURES_SQL, ["loan_id"]),
        (F_.drop_incomplete_loans_job, F_.DROP_INCOMPLETE_LOANS_SQL, ["loan_id"]),
    ],
)
def test_feature_jobs_match_sql(spark, sf001, duck001, odd, duck_odd, job, sql, key):
    assert_matches_sql(job(spark, sf001), duck001, sql, key)
    assert_matches_sql(job(spark, odd), duck_odd, sql, key)
