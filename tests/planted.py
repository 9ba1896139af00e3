"""A small bank whose bad loans can be told from their accounts, made up for the tests."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

REGIONS = ["Prague", "central Bohemia", "south Moravia", "north Moravia"]


def write_planted_bank(folder: str, labelled: int = 1200, to_score: int = 80, seed: int = 11) -> None:
    """Write all tables; about a fifth of the loans are bad, mostly those with low balances and late grants."""
    draw = np.random.default_rng(seed)
    n = labelled + to_score
    ids = np.arange(1, n + 1)
    bad = draw.random(n) < 0.2
    district = draw.integers(1, 9, n)
    put = lambda table, /, **columns: pq.write_table(pa.table(columns), f"{folder}/{table}.parquet")
    codes = np.arange(1, 9)
    whole = lambda low, high, size: draw.integers(low, high, size).astype(np.int32)
    put("district", code=codes.astype(np.int32), name=[f"town {c}" for c in codes], region=[REGIONS[c % 4] for c in codes],
        inhabitants=draw.integers(30_000, 900_000, 8), muni_lt_499=whole(0, 90, 8), muni_500_1999=whole(0, 50, 8),
        muni_2000_9999=whole(0, 20, 8), muni_gt_10000=whole(0, 5, 8), n_cities=whole(1, 10, 8), urban_ratio=draw.uniform(40, 100, 8),
        avg_salary=whole(8000, 12000, 8), unemp_95=[f"{v:.2f}" for v in draw.uniform(0, 7, 8)], unemp_96=draw.uniform(0, 7, 8),
        entrepreneurs_per_1000=whole(80, 160, 8), crimes_95=[str(v) for v in draw.integers(900, 9000, 8)], crimes_96=draw.integers(900, 9000, 8))
    put("account", account_id=ids, district_id=district.astype(np.int32), frequency=draw.choice(["monthly statement", "weekly statement"], n),
        date=np.full(n, 930101, np.int32))
    put("client", client_id=ids, birth_number=np.where(draw.random(n) < 0.5, 705512, 650312).astype(np.int32), district_id=district.astype(np.int32))
    put("disp", disp_id=ids, client_id=ids, account_id=ids, type=["OWNER"] * n)
    for name, part in (("card_train", ids[:40]), ("card_test", ids[-9:])):
        put(name, card_id=part, disp_id=part, type=["standard"] * len(part), issued=np.full(len(part), 950101, np.int32))
    duration = draw.choice([12, 24, 36, 48, 60], n).astype(np.int32)
    payments = np.where(bad, draw.normal(5500, 1500, n), draw.normal(3800, 1500, n)).clip(300).astype(np.int64)
    year = np.where(bad, 94, 93) + draw.integers(0, 3, n)
    for name, rows, status in (("loan_train", slice(0, labelled), True), ("loan_test", slice(labelled, n), False)):
        put(name, loan_id=ids[rows], account_id=ids[rows], date=(year[rows] * 10_000 + 615).astype(np.int32), amount=payments[rows] * duration[rows],
            duration=duration[rows], payments=payments[rows],
            status=pa.array(np.where(bad[rows], -1, 1), pa.int32()) if status else pa.nulls(n - labelled, pa.int32()))
    times = 8
    level = np.where(bad, draw.normal(24_000, 9000, n), draw.normal(45_000, 12_000, n))
    for name, rows in (("trans_train", slice(0, labelled)), ("trans_test", slice(labelled, n))):
        account = np.repeat(ids[rows], times)
        m = len(account)
        put(name, trans_id=account * 100 + np.tile(np.arange(times), m // times), account_id=account, date=np.full(m, 930701, np.int32),
            type=draw.choice(["credit", "withdrawal"], m), operation=draw.choice(["cash deposit", "cash withdrawal"], m),
            amount=draw.uniform(100, 9000, m).round(1), balance=(np.repeat(level[rows], times) + draw.normal(0, 8000, m)).round(1),
            k_symbol=draw.choice(["", "utilities"], m), bank=pa.nulls(m, pa.string()), account=pa.nulls(m, pa.int64()))
