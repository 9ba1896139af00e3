"""Standardisation fitted on one set of rows and applied to others."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_standard_scaler(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float]]:
    """Mean and population deviation per column (NULLs skipped); a deviation of 0 is 1.

    One aggregation; the result is two numbers per column.
    """
    row = df.agg(
        *[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]
    ).collect()[0]
    out = {}
    for c in cols:
        s = row[f"s_{c}"]
        out[c] = (row[f"m_{c}"], 1.0 if (s is None or s == 0.0) else float(s))
    return out


def apply_standard_scaler(df: DataFrame, stats: dict[str, tuple[float | None, float]]) -> DataFrame:
    """``(x - mean) / deviation`` per fitted column; NULL stays NULL."""
    return df.select(
        *[
            ((F.col(c) - F.lit(stats[c][0])) / F.lit(stats[c][1])).alias(c)
            if c in stats and stats[c][0] is not None
            else (F.lit(None).cast("double").alias(c) if c in stats else F.col(c))
            for c in df.columns
        ]
    )
