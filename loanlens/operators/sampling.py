"""Seeded splitting and resampling with exact counts.

Every random choice is a hash draw of (seed, purpose, row id), so results do not
depend on file order, partitioning or cluster size. Choosing "m rows uniformly
without replacement" keeps the m rows with the smallest draws, which needs a rank,
not a sort into one task (see :func:`loanlens.operators.ranking.ranked`).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.scalar import uniform_draw
from loanlens.operators.ranking import ranked


def class_sizes(df: DataFrame, label: str) -> dict:
    """Rows per label value; a model-sized result."""
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def holdout_split(df: DataFrame, id_col: str, test_size: float = 0.25, seed: int = 42,
                  part_col: str = "part", tag: str = "holdout") -> DataFrame:
    """Mark exactly ``ceil(test_size * n)`` rows 'holdout' and the rest 'train'.

    ``tag`` keeps draws for different purposes independent under one seed.
    """
    n = df.count()
    k = math.ceil(test_size * n)
    x = df.withColumn("_u", uniform_draw(seed, tag, id_col))
    r = ranked(x, ["_u", id_col])
    return r.select(
        *df.columns, F.when(F.col("_rank") < k, "holdout").otherwise("train").alias(part_col)
    )


def keep_smallest_draws(df: DataFrame, id_col: str, n_keep: int, seed: int, tag: str) -> DataFrame:
    """A uniform sample of exactly ``min(n_keep, rows)`` rows without replacement."""
    if n_keep <= 0:
        return df.filter(F.lit(False))
    x = df.withColumn("_u", uniform_draw(seed, tag, id_col))
    return ranked(x, ["_u", id_col]).filter(F.col("_rank") < n_keep).select(*df.columns)


def upsample_minority(df: DataFrame, id_col: str, label: str, seed: int = 42,
                      minority=-1, majority=1) -> DataFrame:
    """Majority rows once (draw 0), plus as many minority draws with replacement
    (draw 1..n) as there are majority rows. Adds a ``draw`` column."""
    sizes = class_sizes(df, label)
    n_major, n_minor = sizes.get(majority, 0), sizes.get(minority, 0)
    major = df.filter(F.col(label) == F.lit(majority)).withColumn("draw", F.lit(0).cast("long"))
    if n_minor == 0 or n_major == 0:
        return major
    minor = ranked(df.filter(F.col(label) == F.lit(minority)), [id_col]).withColumnRenamed("_rank", "_idx")
    draws = df.sparkSession.range(1, n_major + 1).select(
        F.col("id").alias("draw"),
        F.floor(uniform_draw(seed, "upsample", "id") * F.lit(n_minor)).cast("long").alias("_idx"),
    )
    drawn = draws.join(minor, "_idx").select(*df.columns, "draw")
    return major.unionByName(drawn)


def downsample_majority(df: DataFrame, id_col: str, label: str, seed: int = 42,
                        minority=-1, majority=1) -> DataFrame:
    """Minority rows once, plus ``min(n_minor, n_major)`` majority rows without replacement."""
    sizes = class_sizes(df, label)
    n_keep = min(sizes.get(minority, 0), sizes.get(majority, 0))
    major = keep_smallest_draws(df.filter(F.col(label) == F.lit(majority)), id_col, n_keep, seed, "downsample")
    return df.filter(F.col(label) == F.lit(minority)).unionByName(major)


def undersample_to_ratio(df: DataFrame, id_col: str, label: str, ratio: float = 0.5, seed: int = 42,
                         minority=-1, majority=1) -> DataFrame:
    """Minority rows once, plus ``min(n_major, trunc(n_minor / ratio))`` majority rows."""
    sizes = class_sizes(df, label)
    n_keep = min(sizes.get(majority, 0), int(sizes.get(minority, 0) / ratio))
    major = keep_smallest_draws(df.filter(F.col(label) == F.lit(majority)), id_col, n_keep, seed, "undersample")
    return df.filter(F.col(label) == F.lit(minority)).unionByName(major)


def stratified_folds(df: DataFrame, id_col: str, label: str, n_folds: int, seed: int = 42) -> DataFrame:
    """Add ``fold`` in 0..n_folds-1; within each label, fold sizes differ by at most one."""
    x = df.withColumn("_u", uniform_draw(seed, f"fold{n_folds}", id_col))
    r = ranked(x, ["_u", id_col], partition_by=[label])
    return r.select(*df.columns, (F.col("_rank") % F.lit(n_folds)).cast("int").alias("fold"))
