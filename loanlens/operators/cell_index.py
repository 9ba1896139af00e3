"""Approximate nearest neighbours from an index of cells, with a bound on the error.

A bounded number of reference rows serve as centres, and every reference row belongs to the
cell of its nearest centre. A query first looks into the cells around it. The distance of
its ``k``-th neighbour there tells which other cells could hold a row so much nearer that
the promised bound would be broken; only those are searched as well. Two facts bound the
distance to a cell from below: its rows lie no farther from its centre than the cell's
radius, and no nearer to the query's own centre than to the cell's.

Rows of a cell are split into pieces of bounded size, and so are the queries that visit a
piece, so neither a crowded cell nor a crowd of equal queries ends up in one task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.operators.neighbours import KNN_SCHEMA, _matrix, _top_k_kernel
from loanlens.runtime import checkpointed, ship_with_tasks

ship_with_tasks(__name__)

#: Centres are sent to every task, so their number has a bound; larger tables get fuller cells.
MAX_CELLS = 4096
_VISITS = "pieces array<int>, compared long"


def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    squares = (rows**2).sum(1)[:, None] - 2 * rows @ centres.T + (centres**2).sum(1)
    return np.sqrt(np.maximum(squares, 0))


@dataclass(frozen=True)
class Cells:
    """What queries know of the cells: centres, radii, numbers of rows and of pieces."""

    centres: np.ndarray
    radius: np.ndarray
    size: np.ndarray
    pieces: np.ndarray

    def around(self, away: np.ndarray, rows: int) -> np.ndarray:
        """For each query, whether a cell is among the nearest that hold ``rows`` rows together."""
        order = np.argsort(away, axis=1, kind="stable")
        before = np.cumsum(self.size[order], axis=1) - self.size[order]
        out = np.zeros(away.shape, bool)
        np.put_along_axis(out, order, before < rows, axis=1)
        return out

    def at_least(self, away: np.ndarray) -> np.ndarray:
        """A lower bound of each query's distance to the rows of each cell."""
        own = away.argmin(1)
        apart = _distances(self.centres[own], self.centres)
        nearest = away[np.arange(len(away)), own][:, None]
        scale = np.sqrt((self.centres**2).sum(1).max())
        # rounding, which grows with the vectors' lengths, must not rule out a cell
        across = np.divide(away**2 - nearest**2, 2 * apart, out=np.zeros(away.shape), where=apart > 1e-3 * scale)
        return np.maximum(np.maximum(away - self.radius, across) - 1e-6 * (scale + away), 0)

    def visits(self, chosen: np.ndarray) -> pd.DataFrame:
        """Pieces of the chosen cells and the number of rows in them."""
        first = np.cumsum(self.pieces) - self.pieces
        number, cell = np.arange(self.pieces.sum()), np.repeat(np.arange(len(first)), self.pieces)
        return pd.DataFrame({"pieces": [number[c[cell]].astype(np.int32) for c in chosen], "compared": chosen @ self.size})


def _index(reference: DataFrame, rows_per_cell: int, block_rows: int, seed: int) -> tuple[DataFrame, Cells]:
    """(rid, rv, piece) for every row of ``reference`` (rid, rv), and the cells."""
    total = reference.count()
    wanted = min(MAX_CELLS, math.ceil(total / rows_per_cell))
    drawn = reference.orderBy(F.xxhash64("rid", F.lit(seed)), "rid").limit(wanted).select("rv").collect()
    centres = np.unique(np.array([r.rv for r in drawn], float), axis=0)

    @F.pandas_udf("cell int, away double")
    def nearest(vectors: pd.Series) -> pd.DataFrame:
        away = _distances(_matrix(vectors), centres)
        return pd.DataFrame({"cell": away.argmin(1).astype(np.int32), "away": away.min(1)})

    placed = checkpointed(reference.withColumn("at", nearest("rv")).select("rid", "rv", "at.*"))
    radius, size = np.zeros(len(centres)), np.zeros(len(centres), np.int64)
    for r in placed.groupBy("cell").agg(F.max("away").alias("radius"), F.count(F.lit(1)).alias("size")).collect():
        radius[r.cell], size[r.cell] = r.radius, r.size
    pieces = -(-size // block_rows)
    first = np.cumsum(pieces) - pieces
    about = reference.sparkSession.createDataFrame(
        [(k, int(first[k]), int(pieces[k])) for k in np.flatnonzero(size).tolist()], "cell int, first int, pieces int")
    piece = F.col("first") + F.pmod(F.xxhash64("rid"), F.col("pieces")).cast("int")
    # one row for each of at most MAX_CELLS cells
    return placed.join(F.broadcast(about), "cell").select("rid", "rv", piece.alias("piece")), Cells(centres, radius, size, pieces)


def _searched(visits: DataFrame, rows: DataFrame, k: int, block_rows: int) -> DataFrame:
    """The best ``k`` rows of each piece for each query that visits it."""
    visits = visits.select("qid", "qv", F.explode("pieces").alias("piece"))
    parts = visits.groupBy("piece").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("parts"))
    q = visits.join(parts, "piece").withColumn("part", F.pmod(F.xxhash64("qid"), F.col("parts")).cast("int")).drop("parts")
    every = parts.select("piece", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    r = rows.join(every, "piece")
    return q.groupBy("piece", "part").cogroup(r.groupBy("piece", "part")).applyInPandas(_top_k_kernel(k, False), KNN_SCHEMA)


def approx_knn(query: DataFrame, reference: DataFrame, k: int, id_col: str = "id", vec_col: str = "features",
               error: float = 1.5, near_rows: int = 200, rows_per_cell: int = 25, block_rows: int = 4096,
               seed: int = 42) -> DataFrame:
    """``k`` near reference rows of every query row, none farther than ``error`` times the true ``k``-th.

    Inputs are those of :func:`~loanlens.operators.neighbours.knn`: unique ids and vectors of
    finite numbers. Each query meets at least the ``near_rows`` rows of the cells around it, so
    the result is exact for small tables, and for any table with ``error=1``. Returns
    (query_id, neighbour_id, distance, rank, compared); ``compared`` is the number of reference
    rows that the query was compared with. It stays small where the rows form groups or follow few
    directions, and grows where they fill many dimensions evenly. Fewer than ``k`` reference
    rows are all returned; without any, the result is empty.
    """
    if error < 1:
        raise ValueError("error must be at least 1")
    near_rows = max(near_rows, k)
    rows, cells = _index(reference.select(F.col(id_col).cast("long").alias("rid"), F.col(vec_col).alias("rv")),
                         rows_per_cell, block_rows, seed)

    @F.pandas_udf(_VISITS)
    def around(vectors: pd.Series) -> pd.DataFrame:
        return cells.visits(cells.around(_distances(_matrix(vectors), cells.centres), near_rows))

    @F.pandas_udf(_VISITS)
    def beyond(vectors: pd.Series, visited: pd.Series, reach: pd.Series) -> pd.DataFrame:
        cell = np.repeat(np.arange(len(cells.size)), cells.pieces)
        chosen = cells.at_least(_distances(_matrix(vectors), cells.centres)) * error < reach.to_numpy()[:, None]
        chosen &= cells.size > 0
        for seen, own in zip(visited, chosen):
            own[cell[seen]] = False
        return cells.visits(chosen)

    if not len(cells.centres):
        return query.sparkSession.createDataFrame([], KNN_SCHEMA).withColumns(
            {"rank": F.lit(0), "compared": F.lit(0).cast("long")})
    queries = query.select(F.col(id_col).cast("long").alias("qid"), F.col(vec_col).alias("qv"))
    first = checkpointed(queries.withColumn("at", around("qv")).select("qid", "qv", "at.*"))
    best = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    near = checkpointed(_searched(first, rows, k, block_rows).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))
    reach = near.groupBy(F.col("query_id").alias("qid")).agg(
        F.when(F.count(F.lit(1)) >= k, F.max("distance")).otherwise(float("inf")).alias("reach"))
    second = first.join(reach, "qid").withColumn("more", beyond("qv", "pieces", "reach"))
    second = checkpointed(second.select("qid", "qv", "more.pieces", (F.col("compared") + F.col("more.compared")).alias("compared")))
    found = near.drop("rank").unionByName(_searched(second, rows, k, block_rows))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).join(
        second.select(F.col("qid").alias("query_id"), "compared"), "query_id")
