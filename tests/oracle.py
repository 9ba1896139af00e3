"""DuckDB views over the bank tables, and comparison of Spark results with SQL."""

from __future__ import annotations

import math

import duckdb

from loanlens.sources.bank import BANK_TABLES


def duck_views(data_dir: str):
    con = duckdb.connect()
    for name in BANK_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_matches_sql(df, con, sql: str, key: list[str] | None = None, rel: float = 1e-9, abs_: float = 1e-9):
    """Rows of the Spark frame equal the rows of the SQL, columns by name."""
    cols = df.columns
    got = [tuple(r[c] for c in cols) for r in df.collect()]
    rel_ = con.sql(sql)
    dcols = rel_.columns
    assert sorted(dcols) == sorted(cols), (dcols, cols)
    want = [tuple(r[dcols.index(c)] for c in cols) for r in rel_.fetchall()]
    assert len(got) == len(want), (len(got), len(want))
    idx = [cols.index(k) for k in (key or cols)]

    def sort_key(row):
        return tuple((row[i] is None, str(row[i]) if not isinstance(row[i], (int, float)) else row[i]) for i in idx)

    got.sort(key=sort_key)
    want.sort(key=sort_key)
    for g, w in zip(got, want):
        assert all(_close(a, b, rel, abs_) for a, b in zip(g, w)), (g, w)
