"""Preparing labelled loans for learning: split, resample, scale, rank and summarise.

All stages start from the development feature table. Stages that later stages reuse
are written once under the work folder and memoised per :class:`BankTables`, so a
whole training job builds each of them a single time.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.functions.scalar import uniform_draw, uniform_draw_sql
from loanlens.operators.metrics import roc_auc, roc_curve
from loanlens.operators.neighbours import knn
from loanlens.operators.ranking import approx_quantiles, exact_quantiles, ranked
from loanlens.operators.sampling import (
    class_sizes,
    downsample_majority,
    holdout_split,
    stratified_folds,
    undersample_to_ratio,
    upsample_minority,
)
from loanlens.operators.scaling import apply_standard_scaler, fit_standard_scaler
from loanlens.plans.features import (
    CLEAN_DISTRICT_SQL,
    DEVELOPMENT_LOAN_FEATURES_SQL,
    EVALUATION_LOAN_FEATURES_SQL,
    FEATURES,
    clean_district,
    loan_features,
)
from loanlens.runtime import checked_broadcast, new_work_dir, write_table
from loanlens.sources.bank import BankTables

SEED = 42
QUANTILE_PROBS = [0.001, 0.25, 0.5, 0.75, 0.999]
SMOTE_RATIO = 0.2
UNDERSAMPLE_RATIO = 0.5
SMOTE_NEIGHBOURS = 5


# ------------------------------------------------------------------ shared stages

def development(spark: SparkSession, tables: BankTables) -> DataFrame:
    return tables.memo("development", lambda: loan_features(spark, tables, labelled=True))


def evaluation(spark: SparkSession, tables: BankTables) -> DataFrame:
    return tables.memo("evaluation", lambda: loan_features(spark, tables, labelled=False))


def labelled_split(spark: SparkSession, tables: BankTables) -> DataFrame:
    """Development rows with ``part`` 'train' or 'holdout' (25%, seed 42), written once."""
    def build():
        split = holdout_split(development(spark, tables), "loan_id", 0.25, SEED)
        return write_table(split, new_work_dir(spark, "holdout_split"))
    return tables.memo("split", build)


def training_rows(spark: SparkSession, tables: BankTables) -> DataFrame:
    return labelled_split(spark, tables).filter(F.col("part") == "train").drop("part")


def holdout_rows(spark: SparkSession, tables: BankTables) -> DataFrame:
    return labelled_split(spark, tables).filter(F.col("part") == "holdout").drop("part")


def usable_features(df: DataFrame, cols: list[str] = FEATURES) -> list[str]:
    """Columns with at least one value (a column with none cannot give a distance)."""
    row = df.agg(*[F.count(F.col(c)).alias(c) for c in cols]).collect()[0]
    return [c for c in cols if row[c] > 0]


def feature_array(cols: list[str]) -> F.Column:
    return F.array(*[F.col(c).cast("double") for c in cols])


# ------------------------------------------------------------------ split and resampling

def holdout_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_split(spark, BankTables(spark, data_dir)).select("loan_id", "part")


def upsample_minority_job(spark: SparkSession, data_dir: str) -> DataFrame:
    train = training_rows(spark, BankTables(spark, data_dir)).select("loan_id", "status")
    return upsample_minority(train, "loan_id", "status", SEED)


def downsample_majority_job(spark: SparkSession, data_dir: str) -> DataFrame:
    train = training_rows(spark, BankTables(spark, data_dir)).select("loan_id", "status")
    return downsample_majority(train, "loan_id", "status", SEED)


def smote(train: DataFrame, id_col: str, label: str, cols: list[str], ratio: float = SMOTE_RATIO,
          k_max: int = SMOTE_NEIGHBOURS, seed: int = SEED, minority=-1, majority=1) -> DataFrame:
    """Synthetic minority rows: ``x + u (z - x)`` for a uniformly drawn minority row x, one
    of its k nearest minority rows z (x excluded, ties by smaller id) and u in [0, 1).

    Adds ``trunc(ratio * n_major - n_minor)`` rows (none if below 1 or fewer than two
    minority rows). Returns (syn_id, base_id, neighbour_id, u, features); syn_id is
    negative. Distances use the columns that have values; the features array keeps
    all ``cols`` in order.
    """
    spark = train.sparkSession
    sizes = class_sizes(train, label)
    n, m = sizes.get(majority, 0), sizes.get(minority, 0)
    s = int(math.floor(ratio * n - m)) if m >= 2 else 0
    schema = "syn_id long, base_id long, neighbour_id long, u double, features array<double>"
    if s < 1:
        return spark.createDataFrame([], schema)
    k = min(k_max, m - 1)
    minor = train.filter(F.col(label) == F.lit(minority)).select(
        F.col(id_col).cast("long").alias("id"), feature_array(cols).alias("features"),
        feature_array(usable_features(train, cols)).alias("dist_vec"),
    )
    indexed = ranked(minor, ["id"]).withColumnRenamed("_rank", "_idx")
    indexed = write_table(indexed, new_work_dir(spark, "smote_minority"))
    nbrs = knn(indexed, indexed, k, id_col="id", vec_col="dist_vec", exclude_self=True)
    draws = spark.range(1, s + 1).select(
        (-F.col("id")).alias("syn_id"),
        F.floor(uniform_draw(seed, "smote-base", "id") * F.lit(m)).cast("long").alias("_idx"),
        (F.floor(uniform_draw(seed, "smote-neighbour", "id") * F.lit(k)) + 1).cast("int").alias("rank"),
        uniform_draw(seed, "smote-gap", "id").alias("u"),
    )
    base = draws.join(indexed.select("_idx", F.col("id").alias("base_id"), F.col("features").alias("xf")), "_idx")
    with_z = base.join(
        nbrs.select(F.col("query_id").alias("base_id"), "rank", F.col("neighbour_id")), ["base_id", "rank"]
    ).join(indexed.select(F.col("id").alias("neighbour_id"), F.col("features").alias("zf")), "neighbour_id")
    return with_z.select(
        "syn_id", "base_id", "neighbour_id", "u",
        F.zip_with("xf", "zf", lambda a, b: a + F.col("u") * (b - a)).alias("features"),
    )


def smote_stage(spark: SparkSession, tables: BankTables) -> DataFrame:
    def build():
        out = smote(training_rows(spark, tables), "loan_id", "status", FEATURES)
        return write_table(out, new_work_dir(spark, "smote_rows"))
    return tables.memo("smote", build)


def smote_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = smote_stage(spark, BankTables(spark, data_dir))
    return out.select("syn_id", F.col("base_id").alias("base_loan_id"),
                      F.col("neighbour_id").alias("neighbour_loan_id"), "u", "features")


def _after_smote(spark: SparkSession, tables: BankTables) -> DataFrame:
    """Training rows plus synthetic rows: (row_id, status, features)."""
    train = training_rows(spark, tables).select(
        F.col("loan_id").alias("row_id"), "status", feature_array(FEATURES).alias("features")
    )
    syn = smote_stage(spark, tables).select(
        F.col("syn_id").alias("row_id"), F.lit(-1).cast("int").alias("status"), "features"
    )
    return train.unionByName(syn)


def undersample_stage(spark: SparkSession, tables: BankTables) -> DataFrame:
    def build():
        rows = _after_smote(spark, tables).select("row_id", "status")
        kept = undersample_to_ratio(rows, "row_id", "status", UNDERSAMPLE_RATIO, SEED)
        return write_table(kept, new_work_dir(spark, "undersample"))
    return tables.memo("undersample", build)


def undersample_to_ratio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return undersample_stage(spark, BankTables(spark, data_dir))


def rebalanced(spark: SparkSession, tables: BankTables) -> DataFrame:
    """SMOTE then undersampling: (row_id, status, features), written once for all fits."""
    def build():
        kept = undersample_stage(spark, tables).select("row_id")
        out = _after_smote(spark, tables).join(kept, "row_id", "left_semi")
        return write_table(out, new_work_dir(spark, "rebalanced_training_set"))
    return tables.memo("rebalanced", build)


def rebalance_frame(spark: SparkSession, train: DataFrame, name: str = "rebalanced",
                    cols: list[str] = FEATURES) -> DataFrame:
    """SMOTE then undersampling of any set of labelled feature rows, written once.

    Returns (row_id, status, features) with ``cols`` as an array.
    """
    syn = write_table(smote(train, "loan_id", "status", cols), new_work_dir(spark, name + "_smote"))
    rows = train.select(
        F.col("loan_id").alias("row_id"), "status", feature_array(cols).alias("features")
    ).unionByName(syn.select(F.col("syn_id").alias("row_id"), F.lit(-1).cast("int").alias("status"), "features"))
    kept = undersample_to_ratio(rows.select("row_id", "status"), "row_id", "status", UNDERSAMPLE_RATIO, SEED)
    return write_table(rows.join(kept, "row_id", "left_semi"), new_work_dir(spark, name))


def rebalanced_training_set_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rebalanced(spark, BankTables(spark, data_dir))


def stratified_folds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = rebalanced(spark, BankTables(spark, data_dir)).select("row_id", "status")
    parts = [
        stratified_folds(rows, "row_id", "status", n, SEED).select(
            F.lit(n).cast("int").alias("n_folds"), "row_id", "fold"
        )
        for n in (3, 5)
    ]
    return parts[0].unionByName(parts[1])


def class_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = BankTables(spark, data_dir)
    stages = [
        ("train", training_rows(spark, tables).select("status")),
        ("after_smote", _after_smote(spark, tables).select("status")),
        ("rebalanced", rebalanced(spark, tables).select("status")),
    ]
    out = None
    for name, df in stages:
        part = df.groupBy("status").agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("stage"), F.col("status").cast("int"), "n_rows"
        )
        out = part if out is None else out.unionByName(part)
    return out


# ------------------------------------------------------------------ scaling and quantiles

def standardized(spark: SparkSession, tables: BankTables, cols: list[str] = FEATURES) -> DataFrame:
    """Training, holdout and scoring rows scaled with the training rows' statistics."""
    split = labelled_split(spark, tables)
    stats = fit_standard_scaler(split.filter(F.col("part") == "train"), cols)
    lab = split.select("loan_id", F.col("part").alias("set"), "status", *cols)
    sco = evaluation(spark, tables).select("loan_id", F.lit("score").alias("set"), "status", *cols)
    return apply_standard_scaler(lab.unionByName(sco), stats)


def standardized_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardized(spark, BankTables(spark, data_dir))


def feature_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return exact_quantiles(development(spark, BankTables(spark, data_dir)), FEATURES, QUANTILE_PROBS)


def approx_feature_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_quantiles(development(spark, BankTables(spark, data_dir)), FEATURES, QUANTILE_PROBS)


def trim_outliers(df: DataFrame, cols: list[str], low: float = 0.001, high: float = 0.999) -> DataFrame:
    """Rows whose every column is non-NULL and strictly inside its low/high quantiles.

    The bounds are two numbers per column; they are applied as literals in one filter.
    """
    q = exact_quantiles(df, cols, [low, high]).collect()
    bounds = {(r["feature"], r["p"]): r["value"] for r in q}
    cond = F.lit(True)
    for c in cols:
        lo, hi = bounds.get((c, low)), bounds.get((c, high))
        if lo is None or hi is None:
            return df.filter(F.lit(False))
        cond = cond & F.col(c).isNotNull() & (F.col(c) > F.lit(lo)) & (F.col(c) < F.lit(hi))
    return df.filter(cond)


def trim_feature_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    dev = development(spark, BankTables(spark, data_dir))
    return trim_outliers(dev, FEATURES).select("loan_id", "status")


def feature_quantiles_sql(dev_sql: str) -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{c}' AS feature, CAST({p} AS DOUBLE) AS p, CAST(quantile_cont({c}, {p}) AS DOUBLE) AS value FROM dev"
        for c in FEATURES for p in QUANTILE_PROBS
    )
    return f"WITH dev AS ({dev_sql}) {parts}"


FEATURE_QUANTILES_SQL = feature_quantiles_sql(DEVELOPMENT_LOAN_FEATURES_SQL)


# ------------------------------------------------------------------ rank-encoded profile

ENCODED_COLUMNS = [
    "birth_number", "frequency", "account_date", "name", "region", "inhabitants", "muni_lt_499",
    "muni_500_1999", "muni_2000_9999", "muni_gt_10000", "n_cities", "urban_ratio", "avg_salary",
    "unemp_95", "unemp_96", "entrepreneurs_per_1000", "crimes_95", "crimes_96", "amount",
    "duration", "payments",
]


def loan_encoded_profile(tables: BankTables) -> DataFrame:
    """Per labelled loan, 21 attributes replaced by their value ranks and averaged over
    every disposition of the loan's account (client district, account, loan)."""
    loan = tables["loan_train"].select("loan_id", "account_id", "amount", "duration", "payments", "status")
    disp = tables["disp"].select("disp_id", "client_id", "account_id").join(
        loan.select("account_id"), "account_id", "left_semi"
    )
    client = tables["client"].select("client_id", "birth_number", F.col("district_id").alias("_cd"))
    account = tables["account"].select("account_id", "frequency", F.col("date").alias("account_date"))
    d = checked_broadcast(clean_district(tables["district"]))
    x = disp.join(client, "client_id", "left").join(account, "account_id", "left")
    x = x.join(d, x["_cd"] == d["code"], "left").join(loan, "account_id")
    joined = x.select("loan_id", "status", *ENCODED_COLUMNS)
    text_cols = [c for c in ENCODED_COLUMNS if isinstance(joined.schema[c].dataType, T.StringType)]
    num_cols = [c for c in ENCODED_COLUMNS if c not in text_cols]

    def long(cols, cast):
        pairs = F.array(*[F.struct(F.lit(c).alias("col"), F.col(c).cast(cast).alias("value")) for c in cols])
        return joined.select("loan_id", F.explode(pairs).alias("p")).select("loan_id", "p.col", "p.value").filter(
            F.col("value").isNotNull()
        )

    encoded = None
    for cols, cast in ((num_cols, "double"), (text_cols, "string")):
        if not cols:
            continue
        values = long(cols, cast)
        # one distributed ranking per value type covers all of its columns
        codes = ranked(values.select("col", "value").distinct(), ["value"], partition_by=["col"])
        part = values.join(codes.select("col", "value", F.col("_rank").cast("double").alias("code")), ["col", "value"])
        part = part.select("loan_id", "col", "code")
        encoded = part if encoded is None else encoded.unionByName(part)
    wide = encoded.groupBy("loan_id").pivot("col", ENCODED_COLUMNS).agg(F.avg("code"))
    status = loan.select("loan_id", F.col("status").cast("int"))
    # loan amount, duration and payments are never NULL, so every joined loan has codes
    return status.join(wide, "loan_id").select("loan_id", *ENCODED_COLUMNS, "status")


def loan_encoded_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return loan_encoded_profile(BankTables(spark, data_dir))


LOAN_ENCODED_PROFILE_SQL = f"""
WITH j AS (
  SELECT l.loan_id, l.status, c.birth_number, a.frequency, a.date AS account_date,
         d.name, d.region, d.inhabitants, d.muni_lt_499, d.muni_500_1999, d.muni_2000_9999,
         d.muni_gt_10000, d.n_cities, d.urban_ratio, d.avg_salary, d.unemp_95, d.unemp_96,
         d.entrepreneurs_per_1000, d.crimes_95, d.crimes_96, l.amount, l.duration, l.payments
  FROM disp p JOIN loan_train l ON p.account_id = l.account_id
  LEFT JOIN client c ON p.client_id = c.client_id
  LEFT JOIN account a ON p.account_id = a.account_id
  LEFT JOIN ({CLEAN_DISTRICT_SQL}) d ON c.district_id = d.code
)
SELECT loan_id,
       {', '.join(f'avg(r_{c}) AS {c}' for c in ENCODED_COLUMNS)},
       CAST(first(status) AS INTEGER) AS status
FROM (SELECT loan_id, status,
             {', '.join(f'CASE WHEN {c} IS NULL THEN NULL ELSE dense_rank() OVER (ORDER BY {c} NULLS LAST) - 1 END AS r_{c}' for c in ENCODED_COLUMNS)}
      FROM j)
GROUP BY loan_id
"""


# ------------------------------------------------------------------ balance as a score

def balance_roc_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    dev = development(spark, BankTables(spark, data_dir))
    return roc_curve(dev, "status", "avg_balance")


def balance_roc_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    dev = development(spark, BankTables(spark, data_dir))
    return roc_auc(dev, "status", "avg_balance")


# ------------------------------------------------------------------ SQL statements of the same results

HOLDOUT_SPLIT_SQL = f"""
SELECT loan_id,
       CASE WHEN row_number() OVER (ORDER BY {uniform_draw_sql(SEED, 'holdout', 'loan_id')}, loan_id) - 1
                 < ceil(0.25 * count(*) OVER ()) THEN 'holdout' ELSE 'train' END AS part
FROM ({DEVELOPMENT_LOAN_FEATURES_SQL})
"""

SPLIT_FEATURES_SQL = f"""
SELECT d.*, s.part FROM ({DEVELOPMENT_LOAN_FEATURES_SQL}) d JOIN ({HOLDOUT_SPLIT_SQL}) s USING (loan_id)
"""

_SCALED = ",\n       ".join(
    f"(x.{c} - st.m_{c}) / CASE WHEN coalesce(st.s_{c}, 0) = 0 THEN 1 ELSE st.s_{c} END AS {c}" for c in FEATURES
)
_STATS = ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in FEATURES)

STANDARDIZED_FEATURES_SQL = f"""
WITH lab AS ({SPLIT_FEATURES_SQL}),
     st AS (SELECT {_STATS} FROM lab WHERE part = 'train'),
     x AS (SELECT loan_id, part AS set, status, {', '.join(FEATURES)} FROM lab
           UNION ALL
           SELECT loan_id, 'score' AS set, status, {', '.join(FEATURES)} FROM ({EVALUATION_LOAN_FEATURES_SQL}))
SELECT x.loan_id, x.set, x.status,
       {_SCALED}
FROM x, st
"""

TRIM_FEATURE_OUTLIERS_SQL = f"""
WITH dev AS ({DEVELOPMENT_LOAN_FEATURES_SQL}),
     b AS (SELECT {', '.join(f'quantile_cont({c}, 0.001) AS lo_{c}, quantile_cont({c}, 0.999) AS hi_{c}' for c in FEATURES)} FROM dev)
SELECT loan_id, status FROM dev, b
WHERE {' AND '.join(f'{c} > lo_{c} AND {c} < hi_{c}' for c in FEATURES)}
"""

_BAL = f"SELECT status, avg_balance AS score FROM ({DEVELOPMENT_LOAN_FEATURES_SQL}) WHERE avg_balance IS NOT NULL"

BALANCE_ROC_CURVE_SQL = f"""
WITH c AS (SELECT score AS threshold, count(*) FILTER (WHERE status = 1) AS pos,
                  count(*) FILTER (WHERE status = -1) AS neg FROM ({_BAL}) GROUP BY score),
     t AS (SELECT sum(pos) AS P, sum(neg) AS N FROM c)
SELECT CAST(NULL AS DOUBLE) AS threshold,
       CASE WHEN P > 0 AND N > 0 THEN 0.0 END AS fpr, CASE WHEN P > 0 AND N > 0 THEN 0.0 END AS tpr FROM t
UNION ALL
SELECT threshold,
       CASE WHEN P > 0 AND N > 0 THEN sum(neg) OVER (ORDER BY threshold DESC) / N END AS fpr,
       CASE WHEN P > 0 AND N > 0 THEN sum(pos) OVER (ORDER BY threshold DESC) / P END AS tpr
FROM c, t
"""

BALANCE_ROC_AUC_SQL = f"""
WITH s AS ({_BAL}),
     w AS (SELECT sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END) AS wins
           FROM s a JOIN s b ON a.status = 1 AND b.status = -1),
     t AS (SELECT count(*) FILTER (WHERE status = 1) AS P, count(*) FILTER (WHERE status = -1) AS N FROM s)
SELECT CASE WHEN P > 0 AND N > 0 THEN wins / (P * N) END AS roc_auc FROM w, t
"""

_TRAIN = f"SELECT loan_id, status FROM ({SPLIT_FEATURES_SQL}) WHERE part = 'train'"

DOWNSAMPLE_MAJORITY_SQL = f"""
WITH t AS ({_TRAIN}),
     n AS (SELECT count(*) FILTER (WHERE status = 1) AS n1, count(*) FILTER (WHERE status = -1) AS n0 FROM t),
     maj AS (SELECT loan_id, status,
                    row_number() OVER (ORDER BY {uniform_draw_sql(SEED, 'downsample', 'loan_id')}, loan_id) AS rn
             FROM t WHERE status = 1)
SELECT loan_id, status FROM t WHERE status = -1
UNION ALL
SELECT loan_id, status FROM maj, n WHERE rn <= least(n0, n1)
"""

UPSAMPLE_MINORITY_SQL = f"""
WITH t AS ({_TRAIN}),
     n AS (SELECT count(*) FILTER (WHERE status = 1) AS n1, count(*) FILTER (WHERE status = -1) AS n0 FROM t),
     mi AS (SELECT loan_id, status, row_number() OVER (ORDER BY loan_id) - 1 AS idx FROM t WHERE status = -1),
     d AS (SELECT draw, CAST(floor({uniform_draw_sql(SEED, 'upsample', 'draw')} * n0) AS BIGINT) AS idx
           FROM (SELECT unnest(range(1, n1 + 1)) AS draw, n0 FROM n WHERE n0 > 0))
SELECT loan_id, status, CAST(0 AS BIGINT) AS draw FROM t WHERE status = 1
UNION ALL
SELECT mi.loan_id, mi.status, CAST(d.draw AS BIGINT) AS draw FROM d JOIN mi ON d.idx = mi.idx
"""

CLASS_COUNTS_SQL = f"""
WITH t AS ({_TRAIN}),
     n AS (SELECT count(*) FILTER (WHERE status = 1) AS n, count(*) FILTER (WHERE status = -1) AS m FROM t),
     s AS (SELECT n, m, CASE WHEN m >= 2 AND trunc({SMOTE_RATIO} * n - m) >= 1
                             THEN CAST(trunc({SMOTE_RATIO} * n - m) AS BIGINT) ELSE 0 END AS s FROM n),
     c AS (SELECT 'train' AS stage, 1 AS status, n AS n_rows FROM s
           UNION ALL SELECT 'train', -1, m FROM s
           UNION ALL SELECT 'after_smote', 1, n FROM s
           UNION ALL SELECT 'after_smote', -1, m + s FROM s
           UNION ALL SELECT 'rebalanced', 1, least(n, CAST(trunc((m + s) / {UNDERSAMPLE_RATIO}) AS BIGINT)) FROM s
           UNION ALL SELECT 'rebalanced', -1, m + s FROM s)
SELECT stage, CAST(status AS INTEGER) AS status, CAST(n_rows AS BIGINT) AS n_rows FROM c WHERE n_rows > 0
"""

_D2 = " + ".join(f"(a.{c} - b.{c}) * (a.{c} - b.{c})" for c in FEATURES)
_SYN = ", ".join(f"x.{c} + d.u * (z.{c} - x.{c})" for c in FEATURES)

SMOTE_ROWS_SQL = f"""
WITH t AS (SELECT * FROM ({SPLIT_FEATURES_SQL}) WHERE part = 'train'),
     nm AS (SELECT count(*) FILTER (WHERE status = 1) AS n, count(*) FILTER (WHERE status = -1) AS m FROM t),
     p AS (SELECT CASE WHEN m >= 2 AND trunc({SMOTE_RATIO} * n - m) >= 1
                       THEN CAST(trunc({SMOTE_RATIO} * n - m) AS BIGINT) ELSE 0 END AS s,
                  m, least({SMOTE_NEIGHBOURS}, m - 1) AS k FROM nm),
     mi AS (SELECT *, row_number() OVER (ORDER BY loan_id) - 1 AS idx FROM t WHERE status = -1),
     nb AS (SELECT a.loan_id AS base_id, b.loan_id AS nid,
                   row_number() OVER (PARTITION BY a.loan_id ORDER BY {_D2}, b.loan_id) AS rnk
            FROM mi a JOIN mi b ON a.loan_id <> b.loan_id),
     d AS (SELECT -j AS syn_id,
                  CAST(floor({uniform_draw_sql(SEED, 'smote-base', 'j')} * m) AS BIGINT) AS idx,
                  CAST(floor({uniform_draw_sql(SEED, 'smote-neighbour', 'j')} * k) AS BIGINT) + 1 AS rnk,
                  {uniform_draw_sql(SEED, 'smote-gap', 'j')} AS u
           FROM (SELECT unnest(range(1, s + 1)) AS j, m, k FROM p WHERE s > 0))
SELECT d.syn_id, x.loan_id AS base_loan_id, z.loan_id AS neighbour_loan_id, d.u, [{_SYN}] AS features
FROM d JOIN mi x ON d.idx = x.idx
JOIN nb ON nb.base_id = x.loan_id AND nb.rnk = d.rnk
JOIN mi z ON z.loan_id = nb.nid
"""

_AFTER_SMOTE = f"""
SELECT loan_id AS row_id, status, [{', '.join(FEATURES)}] AS features
FROM ({SPLIT_FEATURES_SQL}) WHERE part = 'train'
UNION ALL
SELECT syn_id AS row_id, -1 AS status, features FROM ({SMOTE_ROWS_SQL})
"""

_KEPT = f"""
WITH r AS ({_AFTER_SMOTE}),
     nm AS (SELECT count(*) FILTER (WHERE status = 1) AS n, count(*) FILTER (WHERE status = -1) AS m FROM r),
     maj AS (SELECT row_id, status, features,
                    row_number() OVER (ORDER BY {uniform_draw_sql(SEED, 'undersample', 'row_id')}, row_id) AS rn
             FROM r WHERE status = 1)
SELECT row_id, status, features FROM r WHERE status = -1
UNION ALL
SELECT row_id, status, features FROM maj, nm WHERE rn <= least(n, CAST(trunc(m / {UNDERSAMPLE_RATIO}) AS BIGINT))
"""

UNDERSAMPLE_TO_RATIO_SQL = f"SELECT row_id, CAST(status AS INTEGER) AS status FROM ({_KEPT})"
REBALANCED_TRAINING_SET_SQL = f"SELECT row_id, CAST(status AS INTEGER) AS status, features FROM ({_KEPT})"

STRATIFIED_FOLDS_SQL = " UNION ALL ".join(
    f"""SELECT CAST({n} AS INTEGER) AS n_folds, row_id,
       CAST((row_number() OVER (PARTITION BY status
             ORDER BY {uniform_draw_sql(SEED, f'fold{n}', 'row_id')}, row_id) - 1) % {n} AS INTEGER) AS fold
FROM ({_KEPT})"""
    for n in (3, 5)
)
