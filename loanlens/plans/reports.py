"""Grouped counts and means behind the loan charts.

The population is every profiled loan whose account has transactions; each loan
counts once, whatever its number of cards. All reports start from one per-loan row,
so they are single aggregations after the profile joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.plans.profile import PROFILE_SQL, PROFILED_LOANS_SQL, loan_owner_profile, profiled_loans
from loanlens.sources.bank import BankTables


def _pop(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiled_loans(BankTables(spark, data_dir))


def loans_by_status(pop: DataFrame) -> DataFrame:
    return pop.groupBy("status").agg(F.count(F.lit(1)).alias("n_loans"))


def avg_amount_by_status(pop: DataFrame) -> DataFrame:
    return pop.groupBy("status").agg(F.avg("loan_amount").alias("avg_loan_amount"))


def avg_salary_by_status(pop: DataFrame) -> DataFrame:
    return pop.groupBy("status").agg(F.avg("avg_salary").alias("avg_salary"))


def avg_balance_by_status(pop: DataFrame) -> DataFrame:
    return pop.groupBy("status").agg(F.avg("avg_balance").alias("avg_balance"))


def avg_payments_by_status(pop: DataFrame) -> DataFrame:
    return pop.groupBy("status").agg(F.avg("loan_payments").alias("avg_payments"))


def avg_amount_by_district(pop: DataFrame) -> DataFrame:
    return pop.groupBy("district_name").agg(F.avg("loan_amount").alias("avg_loan_amount"))


def account_frequency_counts(pop: DataFrame) -> DataFrame:
    return pop.groupBy("account_frequency").agg(F.count(F.lit(1)).alias("n_loans"))


def account_frequency_by_status(pop: DataFrame) -> DataFrame:
    return pop.groupBy("account_frequency", "status").agg(F.count(F.lit(1)).alias("n_loans"))


def loan_risk_overview(pop: DataFrame) -> DataFrame:
    return pop.groupBy("status").agg(
        F.count(F.lit(1)).alias("n_loans"),
        F.avg("loan_amount").alias("avg_loan_amount"),
        F.avg("loan_payments").alias("avg_payments"),
        F.avg("avg_salary").alias("avg_salary"),
        F.avg("avg_balance").alias("avg_balance"),
    )


def avg_amount_by_card_type(tables: BankTables) -> DataFrame:
    """Mean loan amount over the distinct loans having a card of each type; the string
    'null' stands for owners without a card."""
    pop = profiled_loans(tables).select("loan_id")
    cards = loan_owner_profile(tables).select("loan_id", "card_type", "loan_amount").distinct()
    return cards.join(pop, "loan_id", "left_semi").groupBy("card_type").agg(
        F.avg("loan_amount").alias("avg_loan_amount")
    )


def loans_by_status_job(spark, data_dir):
    return loans_by_status(_pop(spark, data_dir))


def avg_amount_by_status_job(spark, data_dir):
    return avg_amount_by_status(_pop(spark, data_dir))


def avg_salary_by_status_job(spark, data_dir):
    return avg_salary_by_status(_pop(spark, data_dir))


def avg_balance_by_status_job(spark, data_dir):
    return avg_balance_by_status(_pop(spark, data_dir))


def avg_payments_by_status_job(spark, data_dir):
    return avg_payments_by_status(_pop(spark, data_dir))


def avg_amount_by_district_job(spark, data_dir):
    return avg_amount_by_district(_pop(spark, data_dir))


def account_frequency_counts_job(spark, data_dir):
    return account_frequency_counts(_pop(spark, data_dir))


def account_frequency_by_status_job(spark, data_dir):
    return account_frequency_by_status(_pop(spark, data_dir))


def loan_risk_overview_job(spark, data_dir):
    return loan_risk_overview(_pop(spark, data_dir))


def avg_amount_by_card_type_job(spark, data_dir):
    return avg_amount_by_card_type(BankTables(spark, data_dir))


_POP = f"({PROFILED_LOANS_SQL})"

LOANS_BY_STATUS_SQL = f"SELECT status, count(*) AS n_loans FROM {_POP} GROUP BY status"
AVG_AMOUNT_BY_STATUS_SQL = f"SELECT status, avg(loan_amount) AS avg_loan_amount FROM {_POP} GROUP BY status"
AVG_SALARY_BY_STATUS_SQL = f"SELECT status, avg(avg_salary) AS avg_salary FROM {_POP} GROUP BY status"
AVG_BALANCE_BY_STATUS_SQL = f"SELECT status, avg(avg_balance) AS avg_balance FROM {_POP} GROUP BY status"
AVG_PAYMENTS_BY_STATUS_SQL = f"SELECT status, avg(loan_payments) AS avg_payments FROM {_POP} GROUP BY status"
AVG_AMOUNT_BY_DISTRICT_SQL = (
    f"SELECT district_name, avg(loan_amount) AS avg_loan_amount FROM {_POP} GROUP BY district_name"
)
ACCOUNT_FREQUENCY_COUNTS_SQL = (
    f"SELECT account_frequency, count(*) AS n_loans FROM {_POP} GROUP BY account_frequency"
)
ACCOUNT_FREQUENCY_BY_STATUS_SQL = (
    f"SELECT account_frequency, status, count(*) AS n_loans FROM {_POP} GROUP BY account_frequency, status"
)
LOAN_RISK_OVERVIEW_SQL = f"""
SELECT status, count(*) AS n_loans, avg(loan_amount) AS avg_loan_amount,
       avg(loan_payments) AS avg_payments, avg(avg_salary) AS avg_salary,
       avg(avg_balance) AS avg_balance
FROM {_POP} GROUP BY status
"""
AVG_AMOUNT_BY_CARD_TYPE_SQL = f"""
SELECT card_type, avg(loan_amount) AS avg_loan_amount
FROM (SELECT DISTINCT loan_id, card_type, loan_amount FROM ({PROFILE_SQL})
      WHERE loan_id IN (SELECT loan_id FROM {_POP}))
GROUP BY card_type
"""
