import os
import tempfile

import pytest
from pyspark.sql import types as T

from loanlens.sources.bank import BANK_TABLES, load_bank_tables, read_delimited, write_predictions


def _copy_tables(spark, src, dst, change=None):
    for name in BANK_TABLES:
        df = spark.read.parquet(f"{src}/{name}.parquet")
        if change and name in change:
            df = change[name](df)
        df.write.parquet(f"{dst}/{name}.parquet")


def test_missing_column_fails(spark, sf0001):
    dst = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _copy_tables(spark, sf0001, dst, {"account": lambda d: d.drop("frequency")})
    with pytest.raises(ValueError, match="frequency"):
        load_bank_tables(spark, dst)


def test_mistyped_value_fails(spark, sf0001):
    dst = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # a made-up bad value: a loan amount stored as text that is not a number
    from pyspark.sql import functions as F

    def bad(d):
        return d.withColumn("amount", F.when(F.col("loan_id") == F.col("loan_id"), F.lit("12x")).cast("string"))

    _copy_tables(spark, sf0001, dst, {"loan_train": bad})
    with pytest.raises(Exception, match="does not fit"):
        load_bank_tables(spark, dst).collect()


def test_delimited_text_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "district.csv")
    # made-up rows in the shape of the source files: quoted header with a dot and a
    # trailing space, CRLF line ends, '?', an empty last field, no final newline
    text = '"code ";"no. of cities ";"crimes_95"\r\n1;3;?\r\n2;;41536\r\n3;5;'
    with open(path, "w", newline="") as fh:
        fh.write(text)
    cols = [("code", T.IntegerType()), ("n_cities", T.IntegerType()), ("crimes_95", T.LongType())]
    got = read_delimited(spark, path, cols, header_names={"no. of cities ": "n_cities"}).collect()
    assert sorted(tuple(r) for r in got) == [(1, 3, None), (2, None, 41536), (3, 5, None)]
    pred = spark.createDataFrame([(5, 1), (6, -1)], "Id long, Predicted int")
    back = write_predictions(pred, os.path.join(folder, "answer"), single_file=True).collect()
    assert sorted(tuple(r) for r in back) == [(5, 1), (6, -1)]
    files = [f for f in os.listdir(os.path.join(folder, "answer")) if f.endswith(".csv")]
    with open(os.path.join(folder, "answer", files[0])) as fh:
        assert fh.readline().strip() == "Id,Predicted"
