import pytest

from loanlens.plans import profile as P
from loanlens.plans import reports as R
from tests.oracle import assert_matches_sql

CASES = [
    (P.loan_owner_profile_job, P.LOAN_OWNER_PROFILE_SQL, ["loan_id", "disp_id", "card_id"]),
    (P.clustering_features_job, P.CLUSTERING_FEATURES_SQL, ["loan_id"]),
    (R.loans_by_status_job, R.LOANS_BY_STATUS_SQL, ["status"]),
    (R.avg_amount_by_status_job, R.AVG_AMOUNT_BY_STATUS_SQL, ["status"]),
    (R.avg_salary_by_status_job, R.AVG_SALARY_BY_STATUS_SQL, ["status"]),
    (R.avg_balance_by_status_job, R.AVG_BALANCE_BY_STATUS_SQL, ["status"]),
    (R.avg_payments_by_status_job, R.AVG_PAYMENTS_BY_STATUS_SQL, ["status"]),
    (R.avg_amount_by_district_job, R.AVG_AMOUNT_BY_DISTRICT_SQL, ["district_name"]),
    (R.account_frequency_counts_job, R.ACCOUNT_FREQUENCY_COUNTS_SQL, ["account_frequency"]),
    (R.account_frequency_by_status_job, R.ACCOUNT_FREQUENCY_BY_STATUS_SQL, ["account_frequency", "status"]),
    (R.loan_risk_overview_job, R.LOAN_RISK_OVERVIEW_SQL, ["status"]),
    (R.avg_amount_by_card_type_job, R.AVG_AMOUNT_BY_CARD_TYPE_SQL, ["card_type"]),
]


@pytest.mark.parametrize("job,sql,key", CASES)
def test_profile_and_reports_match_sql(spark, sf001, duck001, odd, duck_odd, job, sql, key):
    assert_matches_sql(job(spark, sf001), duck001, sql, key)
    assert_matches_sql(job(spark, odd), duck_odd, sql, key)


def test_overview_agrees_with_single_reports(spark, sf001):
    over = {r["status"]: r for r in R.loan_risk_overview_job(spark, sf001).collect()}
    for r in R.loans_by_status_job(spark, sf001).collect():
        assert over[r["status"]]["n_loans"] == r["n_loans"]
    total = sum(r["n_loans"] for r in R.account_frequency_counts_job(spark, sf001).collect())
    assert total == sum(v["n_loans"] for v in over.values())
