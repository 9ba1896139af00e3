import os
import tempfile

from pyspark.sql import functions as F

from loanlens.plans.features import account_transaction_features
from loanlens.sources.bank import read_table
from loanlens.streaming.account_features import stream_account_features, stream_account_transaction_features_job


def _rows(df):
    return {r["account_id"]: r for r in df.collect()}


def test_stream_restart_neither_loses_nor_double_counts(spark, sf001):
    trans = read_table(spark, sf001, "trans_train")
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, state = os.path.join(base, "landing"), os.path.join(base, "state")
    # deliveries: three slices of the table, and a repeat of the first slice late on
    parts = [trans.filter(F.pmod(F.col("trans_id"), F.lit(3)) == i) for i in range(3)]

    def deliver(df, name):
        df.coalesce(1).write.parquet(os.path.join(base, "tmp-" + name))
        f = [p for p in os.listdir(os.path.join(base, "tmp-" + name)) if p.endswith(".parquet")][0]
        os.makedirs(source, exist_ok=True)
        os.rename(os.path.join(base, "tmp-" + name, f), os.path.join(source, f"{name}.parquet"))

    deliver(parts[0], "d0")
    deliver(parts[1], "d1")
    first = stream_account_features(spark, source, state)
    assert first.count() > 0
    deliver(parts[2], "d2")
    deliver(parts[0], "d3")  # a repeated delivery: its trans_ids must count once
    final = stream_account_features(spark, source, state)
    want = _rows(account_transaction_features(trans))
    got = _rows(final)
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert g["trans_count"] == w["trans_count"]
        for c in ("avg_amount", "min_balance", "avg_balance", "credit_share"):
            if w[c] is None:
                assert g[c] is None
            else:
                assert abs(g[c] - w[c]) <= 1e-9 * max(1.0, abs(w[c]))


def test_stream_reads_a_table_of_part_files(spark, sf0001):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    trans = read_table(spark, sf0001, "trans_train")
    trans.repartition(3).write.parquet(os.path.join(base, "trans_train.parquet"))
    got = _rows(stream_account_transaction_features_job(spark, base))
    want = _rows(account_transaction_features(trans))
    assert {k: r["trans_count"] for k, r in got.items()} == {k: r["trans_count"] for k, r in want.items()}


def test_counted_transactions_lie_in_files(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, state = os.path.join(base, "landing"), os.path.join(base, "state")
    schema = "trans_id long, account_id long, type string, amount double, balance double"
    first, second = [(1, 7, "credit", 10.0, 5.0), (2, 7, "withdrawal", 2.0, None)], [(3, 7, "credit", 6.0, 4.0), (4, 8, "credit", 1.0, 1.0)]
    for rows in (first, second, first + second):  # the last delivery repeats the others
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
    got = _rows(stream_account_features(spark, source, state, max_files_per_trigger=1))
    assert tuple(got[7]) == (7, 6.0, 4.0, 4.5, 3, 2 / 3) and tuple(got[8]) == (8, 1.0, 1.0, 1.0, 1, 1.0)
    assert len([f for f in os.listdir(f"{state}/upserts") if f.startswith("batch=")]) == 3
    assert not os.path.exists(f"{state}/checkpoint/state")  # the workers keep nothing in memory
