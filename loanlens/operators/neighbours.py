"""Exact nearest-neighbour search and radius joins without materialising all pairs.

The search is a blocked nested loop: query rows are hashed into ``qb`` blocks and
reference rows into ``rb`` blocks; each query row is copied once per reference block
and each reference row once per query block, so every (query block, reference block)
pair meets in exactly one cogroup. Inside a cogroup a NumPy kernel computes the
distances in small chunks and keeps only each query's best ``k`` (ties by smaller
id). A final per-query window keeps the best ``k`` of the ``rb * k`` candidates. Only
candidates, never all pairs, leave a task. Block sizes bound the memory of a task,
so the same code runs on a handful of rows or on billions.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.runtime import ship_with_tasks

ship_with_tasks(__name__)

KNN_SCHEMA = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("neighbour_id", T.LongType()),
    T.StructField("distance", T.DoubleType()),
])


def _matrix(series: pd.Series) -> np.ndarray:
    if len(series) == 0:
        return np.zeros((0, 0))
    return np.stack([np.asarray(v, dtype=float) for v in series.to_numpy()])


def _top_k_kernel(k: int, exclude_self: bool, chunk: int = 128):
    def kernel(q: pd.DataFrame, r: pd.DataFrame) -> pd.DataFrame:
        if len(q) == 0 or len(r) == 0:
            return pd.DataFrame({"query_id": [], "neighbour_id": [], "distance": []})
        qv, rv = _matrix(q["qv"]), _matrix(r["rv"])
        qid = q["qid"].to_numpy(dtype=np.int64)
        rid = r["rid"].to_numpy(dtype=np.int64)
        out_q, out_r, out_d = [], [], []
        for s in range(0, len(qid), chunk):
            diff = qv[s:s + chunk, None, :] - rv[None, :, :]
            d2 = np.einsum("ijk,ijk->ij", diff, diff)
            for i in range(d2.shape[0]):
                row = d2[i]
                cand = np.arange(len(rid))
                if exclude_self:
                    cand = cand[rid != qid[s + i]]
                if len(cand) == 0:
                    continue
                if len(cand) > k:
                    kth = np.partition(row[cand], k - 1)[k - 1]
                    cand = cand[row[cand] <= kth]
                order = np.lexsort((rid[cand], row[cand]))[:k]
                pick = cand[order]
                out_q.append(np.full(len(pick), qid[s + i]))
                out_r.append(rid[pick])
                out_d.append(np.sqrt(row[pick]))
        if not out_q:
            return pd.DataFrame({"query_id": [], "neighbour_id": [], "distance": []})
        return pd.DataFrame({
            "query_id": np.concatenate(out_q),
            "neighbour_id": np.concatenate(out_r),
            "distance": np.concatenate(out_d),
        })

    return kernel


def knn(
    query: DataFrame,
    reference: DataFrame,
    k: int,
    id_col: str = "id",
    vec_col: str = "features",
    exclude_self: bool = False,
    block_rows: int = 4096,
    sizes: tuple[int, int] | None = None,
) -> DataFrame:
    """The ``k`` nearest reference rows of every query row by Euclidean distance.

    Inputs carry a long id and an ``array<double>`` vector. Ties go to the smaller
    reference id. ``exclude_self`` drops a reference row whose id equals the query's.
    Returns (query_id, neighbour_id, distance, rank) with rank 1..k. ``sizes``
    (query rows, reference rows) skips counting when the caller knows them.
    """
    nq, nr = sizes if sizes is not None else (query.count(), reference.count())
    qb = max(1, math.ceil(nq / block_rows))
    rb = max(1, math.ceil(nr / block_rows))
    q = query.select(F.col(id_col).cast("long").alias("qid"), F.col(vec_col).alias("qv")).select(
        "qid", "qv",
        F.pmod(F.xxhash64("qid"), F.lit(qb)).cast("int").alias("qb"),
        F.explode(F.sequence(F.lit(0), F.lit(rb - 1))).alias("rb"),
    )
    r = reference.select(F.col(id_col).cast("long").alias("rid"), F.col(vec_col).alias("rv")).select(
        "rid", "rv",
        F.pmod(F.xxhash64("rid"), F.lit(rb)).cast("int").alias("rb"),
        F.explode(F.sequence(F.lit(0), F.lit(qb - 1))).alias("qb"),
    )
    cands = (
        q.groupBy("qb", "rb")
        .cogroup(r.groupBy("qb", "rb"))
        .applyInPandas(_top_k_kernel(k, exclude_self), KNN_SCHEMA)
    )
    if rb == 1:
        w = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
        return cands.withColumn("rank", F.row_number().over(w))
    w = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    return cands.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def knn_vote(neighbours: DataFrame, labels: DataFrame, k: int, id_col: str, label_col: str,
             positive=1, negative=-1) -> DataFrame:
    """Majority vote of the ``k`` nearest: (query_id, predicted, score).

    ``score`` is the share of positive neighbours; a tied vote predicts ``negative``.
    """
    lab = labels.select(F.col(id_col).cast("long").alias("neighbour_id"), F.col(label_col).alias("_lab"))
    x = neighbours.filter(F.col("rank") <= k).join(lab, "neighbour_id")
    agg = x.groupBy("query_id").agg(
        F.count_if(F.col("_lab") == F.lit(positive)).alias("_pos"), F.count(F.lit(1)).alias("_n")
    )
    return agg.select(
        "query_id",
        F.when(F.col("_pos") * 2 > F.col("_n"), F.lit(positive)).otherwise(F.lit(negative)).cast("int").alias("predicted"),
        (F.col("_pos") / F.col("_n")).cast("double").alias("score"),
    )
