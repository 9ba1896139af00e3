"""Deliveries of text files: exact round trips, and a verdict for each row."""

import pytest

from loanlens.plans.reports import loans_by_status_job
from loanlens.sources.bank import BANK_TABLES, table_schema
from loanlens.sources.delivery import read_delivered, take_in_delivery, write_delivered
from tests.planted import write_planted_bank

# made up to be hard to write as delimited text
HARD = [None, "", " ", "\\N", "\\n", "\\s", "\\", "\\\\N", '"', '""', 'a"b', '"a";"b"', ";", ";;", "a\nb", "\n", "\r\n", "a\r", " lead", "trail ",
        "\ttab\t", "#x", "'", "é日本語😀", "a b\u0085c", "NULL", "null", "?", " ", "﻿", "x" * 50_000]


def test_every_value_comes_back(spark, tmp_path):
    rows = [(k, text, HARD[-1 - k], value) for k, text in enumerate(HARD)
            for value in (None, 0.1, -1e300, 5e-324, float("inf"), 1 / 3)]
    schema = "id long, a string, b string, x double"
    df = spark.createDataFrame(rows, schema).repartition(3)
    write_delivered(df, f"{tmp_path}/t.csv")
    got = read_delivered(spark, f"{tmp_path}/t.csv", [(f.name, f.dataType) for f in df.schema.fields])
    order = lambda r: tuple((v is not None, v) for v in r)
    assert sorted(map(tuple, got.collect()), key=order) == sorted(rows, key=order)


def test_rows_get_one_verdict_each(spark, tmp_path):
    rows = {name: [] for name in BANK_TABLES}
    rows["district"] = [(1, "town", "Prague") + (None,) * 13]
    rows["account"] = [(10, 1, "monthly", 930101), (11, 7, "monthly", 930101), (12, None, "é", 930101), (10, 1, "monthly", 930101)]
    rows["client"] = [(5, 701231, 1)]
    rows["disp"] = [(1, 5, 10, "OWNER"), (2, 6, 99, "OWNER"), (2, 6, 99, "OWNER"), (3, 5, 11, None), (None, 5, 10, "a"), (None, 5, 10, "a")]
    for name, held in rows.items():
        write_delivered(spark.createDataFrame(held, table_schema(name)), f"{tmp_path}/in/{name}.csv")
    got = {r[0]: tuple(r)[1:] for r in take_in_delivery(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()}
    assert got.keys() == BANK_TABLES.keys()
    assert got["account"] == (4, 1, 1, 2, 1, 8)
    # account 11 was set aside itself, but it was delivered; NULL keys repeat nothing
    assert got["disp"] == (6, 1, 1, 4, 3, 7)
    assert got["district"] == (1, 0, 0, 1, 13, 10) and got["trans_train"] == (0,) * 6
    aside = spark.read.parquet(f"{tmp_path}/out/set_aside/disp.parquet").collect()
    assert sorted((r.disp_id, r.reason) for r in aside) == [(2, "repeated disp_id"), (2, "unmatched account_id, client_id")]
    with pytest.raises(Exception, match="(?i)exist"):
        take_in_delivery(spark, f"{tmp_path}/in", f"{tmp_path}/out")


def test_accepted_tables_feed_the_other_jobs(spark, tmp_path):
    (tmp_path / "bank").mkdir()
    write_planted_bank(f"{tmp_path}/bank", labelled=60, to_score=10)
    for name in BANK_TABLES:
        write_delivered(spark.read.parquet(f"{tmp_path}/bank/{name}.parquet"), f"{tmp_path}/in/{name}.csv")
    take_in_delivery(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    before, after = (sorted(loans_by_status_job(spark, f"{tmp_path}/{d}").collect()) for d in ("bank", "out/accepted"))
    assert before == after and before
