"""Aggregates of whole columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_means(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Means of ``cols`` (NULLs skipped) in one aggregation; a model-sized result."""
    row = df.agg(*[F.avg(F.col(c)).alias(c) for c in cols]).collect()[0]
    return {c: row[c] for c in cols}
