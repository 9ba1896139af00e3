"""Per-account and per-loan feature tables.

The flagship is :func:`loan_features`: one row per loan with 18 numeric features
built from the account's transactions, the home districts of the account's clients
and the loan itself, with missing values mean-filled.

Plan shape at scale: transactions are de-duplicated on ``trans_id`` (a shuffle on a
uniformly spread key), then partially aggregated per account before the shuffle on
``account_id``, so the one very busy account collapses to a single partial row per
task. Only per-account rows (not transactions) ever meet the loans. The fixed
district table is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from loanlens.functions.scalar import REGION_CODES, numeric_token, packed_date_year, region_code
from loanlens.operators.relational import column_means
from loanlens.runtime import checked_broadcast, new_work_dir, write_table
from loanlens.sources.bank import BankTables

DISTRICT_FEATURES = [
    "urban_ratio", "region_code", "inhabitants", "n_cities", "avg_salary",
    "unemp_95", "unemp_96", "entrepreneurs_per_1000", "crime_rate_95", "crime_rate_96",
]
TRANSACTION_FEATURES = ["avg_amount", "min_balance", "avg_balance", "trans_count", "credit_share"]
LOAN_FEATURES = ["loan_year", "loan_amount", "loan_payments"]
# The 18 features of a loan row, in table order.
FEATURES = LOAN_FEATURES + TRANSACTION_FEATURES + DISTRICT_FEATURES

DISTRICT_COLUMNS = [
    "code", "name", "region", "inhabitants", "muni_lt_499", "muni_500_1999", "muni_2000_9999",
    "muni_gt_10000", "n_cities", "urban_ratio", "avg_salary", "unemp_95", "unemp_96",
    "entrepreneurs_per_1000", "crimes_95", "crimes_96",
]


# --------------------------------------------------------------------------- district

def clean_district(district: DataFrame) -> DataFrame:
    """Typed district rows: '?' becomes NULL; ``unemp_95`` and ``crimes_95`` become numbers."""
    return district.select(
        *[
            numeric_token("unemp_95", "double").alias("unemp_95") if c == "unemp_95"
            else numeric_token("crimes_95", "long").alias("crimes_95") if c == "crimes_95"
            else F.col(c)
            for c in DISTRICT_COLUMNS
        ]
    )


CLEAN_DISTRICT_SQL = """
SELECT code, name, region, inhabitants, muni_lt_499, muni_500_1999, muni_2000_9999,
       muni_gt_10000, n_cities, urban_ratio, avg_salary,
       CASE WHEN unemp_95 = '?' THEN NULL ELSE CAST(trim(unemp_95) AS DOUBLE) END AS unemp_95,
       unemp_96, entrepreneurs_per_1000,
       CASE WHEN crimes_95 = '?' THEN NULL ELSE CAST(trim(crimes_95) AS BIGINT) END AS crimes_95,
       crimes_96
FROM district
"""


def clean_district_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned district table and return it."""
    t = BankTables(spark, data_dir)
    return write_table(clean_district(t["district"]), new_work_dir(spark, "clean_district"))


# ------------------------------------------------------------------ transactions

def distinct_transactions(trans: DataFrame, cols: list[str]) -> DataFrame:
    """One row per ``trans_id``.

    Repeated deliveries are identical in every column, so a hash ``distinct`` over
    the needed columns removes them; unlike keeping the first row per id, it stays a
    hash aggregation and never sorts the transaction table.
    """
    keep = ["trans_id"] + [c for c in cols if c != "trans_id"]
    return trans.select(*keep).distinct()


def account_transaction_features(trans: DataFrame) -> DataFrame:
    """Per account: mean amount, minimum and mean balance, count and credit share."""
    t = distinct_transactions(trans, ["account_id", "type", "amount", "balance"])
    return t.groupBy("account_id").agg(
        F.avg("amount").alias("avg_amount"),
        F.min("balance").cast("double").alias("min_balance"),
        F.avg("balance").alias("avg_balance"),
        F.count(F.lit(1)).alias("trans_count"),
        (F.count_if(F.col("type") == F.lit("credit")).cast("double") / F.count(F.lit(1))).alias("credit_share"),
    )


def account_transaction_features_sql(trans_table: str) -> str:
    return f"""
SELECT account_id, avg(amount) AS avg_amount, CAST(min(balance) AS DOUBLE) AS min_balance,
       avg(balance) AS avg_balance, count(*) AS trans_count,
       CAST(count(*) FILTER (WHERE type = 'credit') AS DOUBLE) / count(*) AS credit_share
FROM (SELECT DISTINCT trans_id, account_id, type, amount, balance FROM {trans_table})
GROUP BY account_id
"""


ACCOUNT_TRANSACTION_FEATURES_SQL = account_transaction_features_sql("trans_train")


def account_transaction_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_transaction_features(BankTables(spark, data_dir)["trans_train"])


def account_amount_balance_stats(trans_train: DataFrame, trans_test: DataFrame) -> DataFrame:
    """Per account over both transaction files: mean, max and min of balance and amount."""
    cols = ["account_id", "amount", "balance"]
    both = distinct_transactions(
        trans_train.select("trans_id", *cols).unionByName(trans_test.select("trans_id", *cols)), cols
    )
    return both.groupBy("account_id").agg(
        F.avg("balance").alias("avg_balance"),
        F.max("balance").alias("max_balance"),
        F.min("balance").alias("min_balance"),
        F.avg("amount").alias("avg_amount"),
        F.max("amount").alias("max_amount"),
        F.min("amount").alias("min_amount"),
    )


ACCOUNT_AMOUNT_BALANCE_STATS_SQL = """
SELECT account_id, avg(balance) AS avg_balance, max(balance) AS max_balance,
       min(balance) AS min_balance, avg(amount) AS avg_amount, max(amount) AS max_amount,
       min(amount) AS min_amount
FROM (SELECT DISTINCT trans_id, account_id, amount, balance
      FROM (SELECT trans_id, account_id, amount, balance FROM trans_train
            UNION ALL SELECT trans_id, account_id, amount, balance FROM trans_test))
GROUP BY account_id
"""


def account_amount_balance_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = BankTables(spark, data_dir)
    return account_amount_balance_stats(t["trans_train"], t["trans_test"])


# ------------------------------------------------------------------ client districts

def _client_districts(disp: DataFrame, client: DataFrame, district: DataFrame, how: str) -> DataFrame:
    """Dispositions with the home district of their client (``how`` = left or inner)."""
    d = checked_broadcast(clean_district(district))
    c = client.select("client_id", F.col("district_id").alias("client_district"))
    cd = c.join(d, c["client_district"] == d["code"], how)
    return disp.select("disp_id", "account_id", "client_id").join(cd, "client_id", how)


def account_district_features(disp: DataFrame, client: DataFrame, district: DataFrame) -> DataFrame:
    """Per account: column-wise minimum of its clients' district figures.

    Every disposition counts, whatever its type. A client with no known district adds
    nothing; an account with none at all gets NULL everywhere. ``region_code`` codes
    the minimum region text. Crime rates divide the minimum crime count ('?' as 0)
    by the maximum population.
    """
    x = _client_districts(disp, client, district, "left")
    known = F.col("code").isNotNull()
    # minimum region text taken over its rank in binary text order, so the
    # aggregation stays hash-based (names outside the list fail in region_code)
    by_text = sorted((name for name, _ in REGION_CODES), key=lambda n: n.encode("utf-8"))
    text_rank = F.create_map(*[x_ for i, n in enumerate(by_text) for x_ in (F.lit(n), F.lit(i))])
    rank_text = F.create_map(*[x_ for i, n in enumerate(by_text) for x_ in (F.lit(i), F.lit(n))])
    region_rank = F.when(F.col("region").isNull(), F.lit(None).cast("int")).otherwise(
        F.coalesce(F.try_element_at(text_rank, F.col("region")), F.lit(len(by_text)))
    )
    agg = x.groupBy("account_id").agg(
        F.min("urban_ratio").alias("urban_ratio"),
        F.min(region_rank).alias("_region_rank"),
        F.min("inhabitants").alias("inhabitants"),
        F.min("n_cities").alias("n_cities"),
        F.min("avg_salary").alias("avg_salary"),
        F.min("unemp_95").alias("unemp_95"),
        F.min("unemp_96").alias("unemp_96"),
        F.min("entrepreneurs_per_1000").alias("entrepreneurs_per_1000"),
        F.min(F.when(known, F.coalesce("crimes_95", F.lit(0)))).alias("_crimes_95"),
        F.min(F.when(known, F.coalesce("crimes_96", F.lit(0)))).alias("_crimes_96"),
        F.max("inhabitants").alias("_max_inh"),
    )
    agg = agg.withColumn(
        "_region",
        F.when(F.col("_region_rank") < F.lit(len(by_text)), F.try_element_at(rank_text, F.col("_region_rank")))
        .when(F.col("_region_rank").isNotNull(), F.lit("(a region outside the known list)")),
    )
    return agg.select(
        "account_id",
        *[
            (region_code("_region") if c == "region_code"
             else F.try_divide(F.col("_crimes_95").cast("double"), F.col("_max_inh").cast("double")) if c == "crime_rate_95"
             else F.try_divide(F.col("_crimes_96").cast("double"), F.col("_max_inh").cast("double")) if c == "crime_rate_96"
             else F.col(c)).cast("double").alias(c)
            for c in DISTRICT_FEATURES
        ],
    )


_REGION_CASE = "CASE {col} " + " ".join(f"WHEN '{n}' THEN {c}" for n, c in REGION_CODES) + " END"

CLIENT_DISTRICTS_SQL = f"""
SELECT p.disp_id, p.account_id, p.client_id, d.*
FROM disp p LEFT JOIN client c ON p.client_id = c.client_id
LEFT JOIN ({CLEAN_DISTRICT_SQL}) d ON c.district_id = d.code
"""

ACCOUNT_DISTRICT_FEATURES_SQL = f"""
SELECT account_id,
       CAST(min(urban_ratio) AS DOUBLE) AS urban_ratio,
       CAST({_REGION_CASE.format(col='min(region)')} AS DOUBLE) AS region_code,
       CAST(min(inhabitants) AS DOUBLE) AS inhabitants,
       CAST(min(n_cities) AS DOUBLE) AS n_cities,
       CAST(min(avg_salary) AS DOUBLE) AS avg_salary,
       CAST(min(unemp_95) AS DOUBLE) AS unemp_95,
       CAST(min(unemp_96) AS DOUBLE) AS unemp_96,
       CAST(min(entrepreneurs_per_1000) AS DOUBLE) AS entrepreneurs_per_1000,
       CAST(min(CASE WHEN code IS NOT NULL THEN coalesce(crimes_95, 0) END) AS DOUBLE)
           / CAST(max(inhabitants) AS DOUBLE) AS crime_rate_95,
       CAST(min(CASE WHEN code IS NOT NULL THEN coalesce(crimes_96, 0) END) AS DOUBLE)
           / CAST(max(inhabitants) AS DOUBLE) AS crime_rate_96
FROM ({CLIENT_DISTRICTS_SQL})
GROUP BY account_id
"""


def account_district_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = BankTables(spark, data_dir)
    return account_district_features(t["disp"], t["client"], t["district"])


def client_crime_rates(disp: DataFrame, client: DataFrame, district: DataFrame) -> DataFrame:
    """Per disposition with a known client district: the account's lowest crime count
    ('?' as 0) over all its clients' districts, divided by this client's population."""
    x = _client_districts(disp, client, district, "inner")
    w = Window.partitionBy("account_id")
    return x.select(
        "disp_id",
        "account_id",
        F.try_divide(F.min(F.coalesce("crimes_95", F.lit(0))).over(w).cast("double"),
                     F.col("inhabitants").cast("double")).alias("crime_rate_95"),
        F.try_divide(F.min(F.coalesce("crimes_96", F.lit(0))).over(w).cast("double"),
                     F.col("inhabitants").cast("double")).alias("crime_rate_96"),
    )


CLIENT_CRIME_RATES_SQL = f"""
SELECT disp_id, account_id,
       CAST(min(coalesce(crimes_95, 0)) OVER (PARTITION BY account_id) AS DOUBLE)
           / CAST(inhabitants AS DOUBLE) AS crime_rate_95,
       CAST(min(coalesce(crimes_96, 0)) OVER (PARTITION BY account_id) AS DOUBLE)
           / CAST(inhabitants AS DOUBLE) AS crime_rate_96
FROM ({CLIENT_DISTRICTS_SQL}) WHERE code IS NOT NULL
"""


def client_crime_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = BankTables(spark, data_dir)
    return client_crime_rates(t["disp"], t["client"], t["district"])


# ------------------------------------------------------------------ loan features

def unfilled_loan_features(
    loan: DataFrame, trans: DataFrame, disp: DataFrame, client: DataFrame, district: DataFrame
) -> DataFrame:
    """Loan rows with their 18 features before mean filling.

    District features are kept only for accounts that have transactions in ``trans``.
    """
    atf = account_transaction_features(trans)
    adf = account_district_features(disp, client, district)
    acct = atf.join(adf, "account_id", "left")
    base = loan.select("loan_id", "account_id", "date", "amount", "payments", "status").join(
        acct, "account_id", "left"
    )
    return base.select(
        "loan_id",
        packed_date_year("date").cast("double").alias("loan_year"),
        F.col("amount").cast("double").alias("loan_amount"),
        F.col("payments").cast("double").alias("loan_payments"),
        *[F.col(c).cast("double").alias(c) for c in TRANSACTION_FEATURES + DISTRICT_FEATURES],
        F.col("status").cast("int").alias("status"),
    )


def fill_feature_means(df: DataFrame, cols: list[str] = FEATURES) -> DataFrame:
    """Replace each NULL feature by its column mean over ``df``, taken before filling."""
    means = column_means(df, cols)
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit(means[c])).alias(c) if c in means and means[c] is not None else F.col(c)
            for c in df.columns
        ]
    )


def loan_features(
    spark: SparkSession, tables: BankTables, labelled: bool = True, write: bool = True
) -> DataFrame:
    """One mean-filled feature row per loan.

    ``labelled=True`` builds the development table (``loan_train`` with
    ``trans_train``); ``False`` the evaluation table (``loan_test`` with
    ``trans_test``), whose means come from its own rows only. The table is written
    under the work folder and read back, so every later use starts from stored rows.
    """
    loan = tables["loan_train" if labelled else "loan_test"]
    trans = tables["trans_train" if labelled else "trans_test"]
    base = unfilled_loan_features(loan, trans, tables["disp"], tables["client"], tables["district"])
    name = "development_loan_features" if labelled else "evaluation_loan_features"
    stored = write_table(base, new_work_dir(spark, name + "_unfilled"))
    filled = fill_feature_means(stored)
    if not write:
        return filled
    return write_table(filled, new_work_dir(spark, name))


def unfilled_loan_features_sql(loan_table: str, trans_table: str) -> str:
    district_cols = ",\n       ".join(
        f"CASE WHEN a.account_id IS NOT NULL THEN f.{c} END AS {c}" for c in DISTRICT_FEATURES
    )
    return f"""
SELECT l.loan_id, CAST(floor(l.date / 10000) AS DOUBLE) AS loan_year,
       CAST(l.amount AS DOUBLE) AS loan_amount, CAST(l.payments AS DOUBLE) AS loan_payments,
       a.avg_amount, a.min_balance, a.avg_balance, CAST(a.trans_count AS DOUBLE) AS trans_count,
       a.credit_share,
       {district_cols},
       CAST(l.status AS INTEGER) AS status
FROM {loan_table} l
LEFT JOIN ({account_transaction_features_sql(trans_table)}) a ON l.account_id = a.account_id
LEFT JOIN ({ACCOUNT_DISTRICT_FEATURES_SQL}) f ON a.account_id = f.account_id
"""


def loan_features_sql(loan_table: str, trans_table: str) -> str:
    filled = ",\n       ".join(f"coalesce({c}, avg({c}) OVER ()) AS {c}" for c in FEATURES)
    return f"""
SELECT loan_id,
       {filled},
       status
FROM ({unfilled_loan_features_sql(loan_table, trans_table)})
"""


DEVELOPMENT_LOAN_FEATURES_SQL = loan_features_sql("loan_train", "trans_train")
EVALUATION_LOAN_FEATURES_SQL = loan_features_sql("loan_test", "trans_test")


def development_loan_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: mean-filled features of every labelled loan, written and read back."""
    return loan_features(spark, BankTables(spark, data_dir), labelled=True)


def evaluation_loan_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-filled features of every loan to be scored, with their own means."""
    return loan_features(spark, BankTables(spark, data_dir), labelled=False)


def drop_incomplete_loans(
    loan: DataFrame, trans: DataFrame, disp: DataFrame, client: DataFrame, district: DataFrame
) -> DataFrame:
    """Loans whose feature row needs no filling: the account has a transaction with both
    amount and balance, and all ten district features are known."""
    t = distinct_transactions(trans, ["account_id", "amount", "balance"])
    has_values = (
        t.filter(F.col("amount").isNotNull() & F.col("balance").isNotNull())
        .groupBy("account_id").agg(F.count(F.lit(1)).alias("_n"))
    )
    adf = account_district_features(disp, client, district)
    complete_district = adf.filter(" AND ".join(f"{c} IS NOT NULL" for c in DISTRICT_FEATURES))
    return (
        loan.select("loan_id", "account_id", "status")
        .join(has_values.select("account_id"), "account_id", "left_semi")
        .join(complete_district.select("account_id"), "account_id", "left_semi")
        .select("loan_id", F.col("status").cast("int"))
    )


DROP_INCOMPLETE_LOANS_SQL = f"""
SELECT l.loan_id, l.status
FROM loan_train l
WHERE l.account_id IN (SELECT account_id FROM trans_train WHERE amount IS NOT NULL AND balance IS NOT NULL)
  AND l.account_id IN (SELECT account_id FROM ({ACCOUNT_DISTRICT_FEATURES_SQL})
                       WHERE {' AND '.join(f'{c} IS NOT NULL' for c in DISTRICT_FEATURES)})
"""


def drop_incomplete_loans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = BankTables(spark, data_dir)
    return drop_incomplete_loans(t["loan_train"], t["trans_train"], t["disp"], t["client"], t["district"])
