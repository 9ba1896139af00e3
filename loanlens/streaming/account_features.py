"""Per-account transaction features kept current as transactions arrive.

Both jobs keep additive statistics per account (sums and counts of amounts and
balances, the minimum balance, the number of transactions and of credits), so a new
batch only touches the accounts it names, and the features follow from the
statistics. A transaction id counts once however often it is delivered.

* :func:`stream_account_features` reads a transaction folder as a Structured
  Streaming source. Each micro-batch drops the transactions that the batches before it
  have counted, however late a copy comes, and upserts the changed accounts into an
  upsert log keyed by batch id. What was counted lies in files, not in the workers'
  memory. A replayed batch looks only at the batches before it and rewrites its own
  folders with the same rows, so a restart from the checkpoint neither loses nor double
  counts rows.
* :func:`merge_delivery` folds a batch delivery into a stored table by upsert,
  skipping transaction ids already applied, so merging the same delivery twice
  changes nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.runtime import new_work_dir, stable_work_dir, write_table
from loanlens.sources.bank import table_schema

FEATURE_COLUMNS = ["account_id", "avg_amount", "min_balance", "avg_balance", "trans_count", "credit_share"]


def _stats(df: DataFrame) -> list:
    return [
        F.sum("amount").alias("sum_amount"),
        F.count("amount").alias("n_amount"),
        F.min("balance").alias("min_balance"),
        F.sum("balance").alias("sum_balance"),
        F.count("balance").alias("n_balance"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("type") == F.lit("credit")).alias("n_credit"),
    ]


def _added(stats: DataFrame) -> DataFrame:
    """One row for each account from the statistics of several parts of its transactions."""
    return stats.groupBy("account_id").agg(
        F.sum("sum_amount").alias("sum_amount"), F.sum("n_amount").alias("n_amount"),
        F.min("min_balance").alias("min_balance"), F.sum("sum_balance").alias("sum_balance"),
        F.sum("n_balance").alias("n_balance"), F.sum("n").alias("n"), F.sum("n_credit").alias("n_credit"),
    )


def features_from_stats(stats: DataFrame) -> DataFrame:
    return stats.select(
        "account_id",
        F.try_divide(F.col("sum_amount"), F.col("n_amount").cast("double")).alias("avg_amount"),
        F.col("min_balance").cast("double").alias("min_balance"),
        F.try_divide(F.col("sum_balance"), F.col("n_balance").cast("double")).alias("avg_balance"),
        F.col("n").cast("long").alias("trans_count"),
        (F.col("n_credit") / F.col("n")).cast("double").alias("credit_share"),
    )


# ------------------------------------------------------------------ streaming

def stream_account_features(spark: SparkSession, source_dir: str, state_dir: str,
                            file_glob: str = "*.parquet", max_files_per_trigger: int = 1000) -> DataFrame:
    """Run the stream over every file of ``source_dir`` matching ``file_glob`` (in
    arrival order) and return the current feature table. ``state_dir`` holds the
    checkpoint, the counted transactions and the upsert log and must persist across
    restarts. Each batch reads the ids counted before, so few large batches do less work."""
    rows = (
        spark.readStream.schema(table_schema("trans_train")).option("maxFilesPerTrigger", max_files_per_trigger)
        .option("pathGlobFilter", file_glob)
        .parquet(source_dir)
        .select("trans_id", "account_id", "type", "amount", "balance")
    )
    log_dir, counted_dir = f"{state_dir}/upserts", f"{state_dir}/counted"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new = batch.dropDuplicates(["trans_id"])
        if batch_id:
            counted = session.read.parquet(counted_dir).where(F.col("batch") < batch_id).select(F.col("trans_id").alias("_counted"))
            new = new.join(counted, new["trans_id"].eqNullSafe(counted["_counted"]), "left_anti")
        new = write_table(new, f"{counted_dir}/batch={batch_id:09d}")
        stats = new.groupBy("account_id").agg(*_stats(new))
        if batch_id:
            before = _latest_stats(session.read.parquet(log_dir).where(F.col("batch") < batch_id))
            changed = stats.select(F.col("account_id").alias("_changed"))
            before = before.join(changed, before["account_id"].eqNullSafe(changed["_changed"]), "left_semi")
            stats = _added(before.unionByName(stats))
        stats.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{log_dir}/batch={batch_id:09d}"
        )

    query = (
        rows.writeStream
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .foreachBatch(upsert)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_table(spark, log_dir)


def _latest_stats(log: DataFrame) -> DataFrame:
    """Statistics of each account as its last batch left them."""
    names = [c for c in log.columns if c not in ("account_id", "batch", "batch_id")]
    return log.groupBy("account_id").agg(F.max_by(F.struct(*names), F.col("batch_id")).alias("s")).select("account_id", "s.*")


def current_table(spark: SparkSession, log_dir: str) -> DataFrame:
    """The latest upserted statistics per account, as features."""
    return features_from_stats(_latest_stats(spark.read.parquet(log_dir)))


def stream_account_transaction_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep per-account features of the training transactions current as they stream in."""
    folder = data_dir.rstrip("/")
    table = f"{folder}/trans_train.parquet"
    state = stable_work_dir(spark, f"account-stream-{hashlib.md5(table.encode()).hexdigest()[:16]}")
    path = spark._jvm.org.apache.hadoop.fs.Path(table)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return stream_account_features(spark, table, state)
    return stream_account_features(spark, folder, state, file_glob="trans_train.parquet")  # streams read folders only


# ------------------------------------------------------------------ batch upsert

def build_store(spark: SparkSession, trans: DataFrame, folder: str) -> str:
    """First version of a stored feature table (statistics plus applied ids)."""
    t = trans.select("trans_id", "account_id", "type", "amount", "balance").dropDuplicates(["trans_id"])
    t.select("trans_id").write.mode("overwrite").parquet(f"{folder}/applied/v=0")
    t.groupBy("account_id").agg(*_stats(t)).write.mode("overwrite").parquet(f"{folder}/stats/v=0")
    return folder


def _latest_version(spark: SparkSession, folder: str) -> int:
    versions = spark.read.parquet(f"{folder}/stats").select(F.max("v")).first()[0]
    return int(versions)


def merge_delivery(spark: SparkSession, folder: str, delivery: DataFrame) -> int:
    """Upsert a delivery into the stored table; returns the new version number.

    Transaction ids already applied are skipped, so a repeated delivery adds nothing.
    Only accounts named by new transactions are rewritten; the others are carried over.
    """
    v = _latest_version(spark, folder)
    stats = spark.read.parquet(f"{folder}/stats").filter(F.col("v") == v).drop("v")
    applied = spark.read.parquet(f"{folder}/applied").select("trans_id")
    new = (
        delivery.select("trans_id", "account_id", "type", "amount", "balance")
        .dropDuplicates(["trans_id"])
        .join(applied, "trans_id", "left_anti")
    )
    new = write_table(new, new_work_dir(spark, "delivery_new"))
    delta = new.groupBy("account_id").agg(*_stats(new))
    touched = delta.select("account_id")
    old = stats.join(touched, "account_id", "left_semi")
    combined = _added(old.unionByName(delta))
    untouched = stats.join(touched, "account_id", "left_anti")
    nxt = v + 1
    untouched.unionByName(combined).write.mode("overwrite").parquet(f"{folder}/stats/v={nxt}")
    new.select("trans_id").write.mode("overwrite").parquet(f"{folder}/applied/v={nxt}")
    return nxt


def stored_features(spark: SparkSession, folder: str) -> DataFrame:
    v = _latest_version(spark, folder)
    return features_from_stats(spark.read.parquet(f"{folder}/stats").filter(F.col("v") == v).drop("v"))


def merge_account_transaction_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store features of ``trans_train``, then upsert ``trans_test`` twice (the second
    merge is a repeat and changes nothing); return the stored table."""
    from loanlens.sources.bank import BankTables

    tables = BankTables(spark, data_dir)
    folder = build_store(spark, tables["trans_train"], new_work_dir(spark, "account_feature_store"))
    merge_delivery(spark, folder, tables["trans_test"])
    merge_delivery(spark, folder, tables["trans_test"])
    return stored_features(spark, folder)


STREAM_ACCOUNT_TRANSACTION_FEATURES_SQL = """
SELECT account_id, avg(amount) AS avg_amount, CAST(min(balance) AS DOUBLE) AS min_balance,
       avg(balance) AS avg_balance, count(*) AS trans_count,
       CAST(count(*) FILTER (WHERE type = 'credit') AS DOUBLE) / count(*) AS credit_share
FROM (SELECT DISTINCT trans_id, account_id, type, amount, balance FROM trans_train)
GROUP BY account_id
"""

MERGE_ACCOUNT_TRANSACTION_FEATURES_SQL = """
SELECT account_id, avg(amount) AS avg_amount, CAST(min(balance) AS DOUBLE) AS min_balance,
       avg(balance) AS avg_balance, count(*) AS trans_count,
       CAST(count(*) FILTER (WHERE type = 'credit') AS DOUBLE) / count(*) AS credit_share
FROM (SELECT DISTINCT trans_id, account_id, type, amount, balance
      FROM (SELECT trans_id, account_id, type, amount, balance FROM trans_train
            UNION ALL SELECT trans_id, account_id, type, amount, balance FROM trans_test))
GROUP BY account_id
"""
