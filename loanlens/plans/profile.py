"""The wide loan profile (loan, account, owner, cards, account district) and the
six-column clustering input derived from it.

Unlike the loan features, the profile uses the district of the *account*, and only
the owner's disposition ('OWNER' exactly; a lower-case 'owner' does not count).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.plans.features import (
    ACCOUNT_AMOUNT_BALANCE_STATS_SQL,
    CLEAN_DISTRICT_SQL,
    account_amount_balance_stats,
    clean_district,
)
from loanlens.runtime import checked_broadcast, new_work_dir, write_table
from loanlens.sources.bank import BankTables

PROFILE_DISTRICT_COLUMNS = [
    ("name", "district_name"), ("region", "region"), ("inhabitants", "inhabitants"),
    ("muni_lt_499", "muni_lt_499"), ("muni_500_1999", "muni_500_1999"),
    ("muni_2000_9999", "muni_2000_9999"), ("muni_gt_10000", "muni_gt_10000"),
    ("n_cities", "n_cities"), ("urban_ratio", "urban_ratio"), ("avg_salary", "avg_salary"),
    ("unemp_95", "unemp_95"), ("unemp_96", "unemp_96"),
    ("entrepreneurs_per_1000", "entrepreneurs_per_1000"), ("crimes_95", "crimes_95"),
    ("crimes_96", "crimes_96"),
]

PROFILE_COLUMNS = [
    "loan_id", "account_id", "account_date", "account_frequency", "client_birth", "loan_amount",
    "loan_date", "loan_duration", "loan_payments", "status", "disp_id", "disp_type", "card_id",
    "card_type", "card_issued",
] + [new for _, new in PROFILE_DISTRICT_COLUMNS]

# The six numeric columns the clustering jobs work on, in table order.
CLUSTERING_COLUMNS = ["avg_balance", "loan_amount", "avg_salary", "avg_amount", "loan_duration", "loan_payments"]


def owner_loans(tables: BankTables) -> DataFrame:
    """Labelled loans with their account, owner disposition, owner client and the
    account's district; a loan missing any link is left out."""
    loan = tables["loan_train"].select(
        "loan_id", "account_id",
        F.col("amount").alias("loan_amount"), F.col("date").alias("loan_date"),
        F.col("duration").alias("loan_duration"), F.col("payments").alias("loan_payments"), "status",
    )
    account = tables["account"].select(
        "account_id", F.col("date").alias("account_date"),
        F.col("frequency").alias("account_frequency"), "district_id",
    )
    owners = tables["disp"].filter(F.col("type") == F.lit("OWNER")).select(
        "disp_id", "client_id", "account_id", F.col("type").alias("disp_type")
    )
    client = tables["client"].select("client_id", F.col("birth_number").alias("client_birth"))
    d = checked_broadcast(
        clean_district(tables["district"]).select("code", *[F.col(o).alias(n) for o, n in PROFILE_DISTRICT_COLUMNS])
    )
    x = loan.join(account, "account_id").join(owners, "account_id").join(client, "client_id")
    return x.join(d, x["district_id"] == d["code"]).drop("code", "district_id")


def distinct_cards(tables: BankTables) -> DataFrame:
    """Both card files appended, each repeated identical row taken once."""
    cols = ["card_id", "disp_id", "type", "issued"]
    return tables["card_train"].select(*cols).unionByName(tables["card_test"].select(*cols)).distinct()


def loan_owner_profile(tables: BankTables) -> DataFrame:
    """One row per labelled loan, owner disposition and card of that owner.

    An owner without a card gives one row with ``card_type`` the string 'null'.
    """
    cards = distinct_cards(tables).select(
        "disp_id", "card_id", F.col("type").alias("card_type"), F.col("issued").alias("card_issued")
    )
    x = owner_loans(tables).join(cards, "disp_id", "left")
    return x.select(
        *[F.coalesce(F.col("card_type"), F.lit("null")).alias("card_type") if c == "card_type" else F.col(c)
          for c in PROFILE_COLUMNS]
    )


PROFILE_SQL = f"""
SELECT l.loan_id, l.account_id, a.date AS account_date, a.frequency AS account_frequency,
       c.birth_number AS client_birth, l.amount AS loan_amount, l.date AS loan_date,
       l.duration AS loan_duration, l.payments AS loan_payments, l.status,
       p.disp_id, p.type AS disp_type, k.card_id, coalesce(k.type, 'null') AS card_type,
       k.issued AS card_issued,
       {', '.join(f'd.{o} AS {n}' for o, n in PROFILE_DISTRICT_COLUMNS)}
FROM loan_train l
JOIN account a ON l.account_id = a.account_id
JOIN disp p ON p.account_id = a.account_id AND p.type = 'OWNER'
JOIN client c ON c.client_id = p.client_id
JOIN ({CLEAN_DISTRICT_SQL}) d ON a.district_id = d.code
LEFT JOIN (SELECT DISTINCT * FROM (SELECT card_id, disp_id, type, issued FROM card_train
                                   UNION ALL SELECT card_id, disp_id, type, issued FROM card_test)) k
       ON k.disp_id = p.disp_id
"""
LOAN_OWNER_PROFILE_SQL = PROFILE_SQL


def loan_owner_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the profile table and return it."""
    return write_table(loan_owner_profile(BankTables(spark, data_dir)), new_work_dir(spark, "loan_owner_profile"))


def profiled_loans(tables: BankTables) -> DataFrame:
    """One row per profiled loan whose account has at least one transaction in either
    file, with loan-level profile columns and the account's transaction statistics.

    Cards play no part here, so each loan appears once; a loan that somehow had two
    owner rows is still taken once.
    """
    stats = account_amount_balance_stats(tables["trans_train"], tables["trans_test"])
    loans = owner_loans(tables).select(
        "loan_id", "account_id", "status", "loan_amount", "loan_duration", "loan_payments",
        "avg_salary", "account_frequency", "district_name",
    ).dropDuplicates(["loan_id"])
    return loans.join(stats.select("account_id", "avg_balance", "avg_amount"), "account_id")


PROFILED_LOANS_SQL = f"""
SELECT DISTINCT p.loan_id, p.account_id, p.status, p.loan_amount, p.loan_duration, p.loan_payments,
       p.avg_salary, p.account_frequency, p.district_name, s.avg_balance, s.avg_amount
FROM ({PROFILE_SQL}) p JOIN ({ACCOUNT_AMOUNT_BALANCE_STATS_SQL}) s ON p.account_id = s.account_id
"""


def clustering_features(tables: BankTables) -> DataFrame:
    """Six unscaled doubles per profiled loan with transactions."""
    return profiled_loans(tables).select("loan_id", *[F.col(c).cast("double").alias(c) for c in CLUSTERING_COLUMNS])


CLUSTERING_FEATURES_SQL = f"""
SELECT loan_id, {', '.join(f'CAST({c} AS DOUBLE) AS {c}' for c in CLUSTERING_COLUMNS)}
FROM ({PROFILED_LOANS_SQL})
"""


def clustering_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering_features(BankTables(spark, data_dir))
