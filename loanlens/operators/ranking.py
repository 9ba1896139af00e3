"""Global ranks, running sums and exact quantiles without a single-partition window.

A plain ``row_number().over(Window.orderBy(...))`` moves every row into one task.
:func:`ranked` instead range-partitions the rows, fixes the partition layout with a
checkpoint, counts each range block, turns the (small) block counts into offsets,
and adds the offset to a row number taken inside each block. Every step is
distributed; only one row per block and group is ever combined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.runtime import checked_broadcast, checkpointed


def _cols(items) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def ranked(
    df: DataFrame,
    order: Sequence[str | Column],
    partition_by: Sequence[str] = (),
    sums: Sequence[str] = (),
    rank_col: str = "_rank",
    n_blocks: int | None = None,
) -> DataFrame:
    """Add ``rank_col``, the 0-based position of each row within its ``partition_by``
    group in ``order``, and ``cum_<c>`` running sums (inclusive) of each ``sums`` column.

    ``order`` should be a total order (end it with a unique id) for repeatable ranks.
    Group keys must not be NULL. Adaptive execution sizes the blocks unless
    ``n_blocks`` is given.
    """
    parts = list(partition_by)
    order_cols = _cols(order)
    # without an explicit count, adaptive execution sizes the range blocks; merging
    # neighbouring ranges keeps the blocks in order, which is all the offsets need
    keys = [*_cols(parts), *order_cols]
    spread = df.repartitionByRange(n_blocks, *keys) if n_blocks else df.repartitionByRange(*keys)
    staged = checkpointed(spread.withColumn("_blk", F.spark_partition_id()))
    blocks = staged.groupBy("_blk", *parts).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_s_{c}") for c in sums]
    )
    before = Window.partitionBy(*parts).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "_blk", *parts,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        *[F.coalesce(F.sum(f"_s_{c}").over(before), F.lit(0)).alias(f"_soff_{c}") for c in sums],
    )
    inside = Window.partitionBy("_blk", *parts).orderBy(*order_cols)
    running = inside.rowsBetween(Window.unboundedPreceding, 0)
    local = staged.select(
        "*",
        (F.row_number().over(inside) - 1).alias("_rn"),
        *[F.sum(c).over(running).alias(f"_cs_{c}") for c in sums],
    )
    out = local.join(checked_broadcast(offsets), ["_blk", *parts])
    return out.select(
        *[F.col(c) for c in df.columns],
        (F.col("_rn") + F.col("_off")).alias(rank_col),
        *[(F.col(f"_cs_{c}") + F.col(f"_soff_{c}")).alias(f"cum_{c}") for c in sums],
    )


def to_long(df: DataFrame, cols: Sequence[str], id_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``cols`` into (``feature``, ``value``) rows, values as doubles."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols])
    return df.select(*id_cols, F.explode(pairs).alias("_x")).select(*id_cols, "_x.feature", "_x.value")


def _targets(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """(feature, p, n, pos) for every column and probability; n counts non-NULL values."""
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in cols])
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("n")) for c in cols])
    ps = F.array(*[F.lit(float(p)) for p in probs])
    t = counts.select(F.explode(pairs).alias("_x")).select("_x.feature", "_x.n")
    t = t.select("feature", "n", F.explode(ps).alias("p"))
    return t.withColumn("pos", F.when(F.col("n") > 0, F.col("p") * (F.col("n") - 1)))


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Exact quantiles with linear interpolation between neighbouring order statistics.

    For each column, sort its non-NULL values v0..v(n-1); the quantile at p is
    ``v[lo] + (pos - lo) * (v[hi] - v[lo])`` with ``pos = p (n - 1)``, ``lo``/``hi`` its
    floor and ceiling. Columns with no value give NULL. Returns (feature, p, value).
    """
    targets = _targets(df, cols, probs).withColumns(
        {"lo": F.floor("pos").cast("long"), "hi": F.ceil("pos").cast("long")}
    )
    # a row number breaks ties, so a value repeated in a third of the rows can still be
    # split across range blocks instead of landing in one task
    numbered = df.select(*cols).withColumn("_row", F.monotonically_increasing_id())
    long = to_long(numbered, cols, id_cols=["_row"]).filter(F.col("value").isNotNull())
    r = ranked(long, ["value", "_row"], partition_by=["feature"])
    needed = (
        targets.select("feature", F.col("lo").alias("_rank"))
        .unionByName(targets.select("feature", F.col("hi").alias("_rank")))
        .filter(F.col("_rank").isNotNull())
        .distinct()
    )
    picked = r.join(checked_broadcast(needed), ["feature", "_rank"]).select("feature", "_rank", "value")
    lo = picked.select("feature", F.col("_rank").alias("lo"), F.col("value").alias("v_lo"))
    hi = picked.select("feature", F.col("_rank").alias("hi"), F.col("value").alias("v_hi"))
    out = targets.join(lo, ["feature", "lo"], "left").join(hi, ["feature", "hi"], "left")
    value = F.col("v_lo") + (F.col("pos") - F.col("lo")) * (F.col("v_hi") - F.col("v_lo"))
    return out.select("feature", "p", F.when(F.col("n") > 0, value).alias("value"))


def approx_quantiles(
    df: DataFrame, cols: Sequence[str], probs: Sequence[float], accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles from a mergeable sketch, one pass, no sort.

    Each returned value has a rank within ``n / accuracy`` of ``p (n - 1)``.
    Returns (feature, p, value); NULL for a column with no value.
    """
    long = to_long(df, cols).filter(F.col("value").isNotNull())
    ps = [float(p) for p in probs]
    sketch = long.groupBy("feature").agg(
        F.percentile_approx("value", F.array(*[F.lit(p) for p in ps]), accuracy).alias("qs")
    )
    t = _targets(df, cols, probs).select("feature", "p")
    idx = F.array_position(F.array(*[F.lit(p) for p in ps]), F.col("p"))
    return t.join(sketch, "feature", "left").select(
        "feature", "p", F.element_at(F.col("qs"), idx.cast("int")).alias("value")
    )
