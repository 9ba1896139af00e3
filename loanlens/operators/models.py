"""Gradient-boosted trees on logistic loss, and the frame that model fits work on.

Labels are 1 / -1 in the data and 1.0 / 0.0 in the frame. ``score`` is the model's estimate that
the label is 1; ``predicted`` maps back to 1 / -1.

Every tree fits the errors that the trees before it leave. It is grown by :mod:`loanlens.operators.trees`,
so a round takes one pass over the rows, and few more where they are very many.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.operators.trees import Rules, binned, cut_points, grow_trees
from loanlens.runtime import new_work_dir, ship_with_tasks, write_table

ship_with_tasks(__name__)

#: Rounds after which the rows' sums are stored, so that older trees need not be followed again.
STORED_EVERY = 10
#: Rows of one tree that a task brings together; it deals with them sooner than a further pass over all rows ends.
BOOSTED_TOGETHER = 250_000


def ml_frame(df: DataFrame, id_col: str, array_col: str = "features", label: str = "status") -> DataFrame:
    """(id, status, label, vec) for model fits: a dense vector and a 0/1 double label."""
    return df.select(
        F.col(id_col).alias("id"),
        F.col(label).alias("status"),
        F.when(F.col(label) == 1, 1.0).otherwise(0.0).alias("label"),
        array_to_vector(F.col(array_col)).alias("vec"),
    )


def tree_sums(trees: list[dict[str, np.ndarray]], bins: np.ndarray) -> np.ndarray:
    """Sum of the values that each row of ``bins`` gets from the trees."""
    total = np.zeros(len(bins))
    for t in trees:
        for root in t["root"]:
            node = np.full(len(bins), root)
            while (inner := np.flatnonzero(t["left"][node] >= 0)).size:
                own = node[inner]
                right = bins[inner, t["feature"][own]] > t["cut"][own]
                node[inner] = np.where(right, t["right"][own], t["left"][own])
            total += t["value"][node]
    return total


@dataclass(frozen=True)
class BoostedTrees:
    cuts: list[np.ndarray]
    trees: list[dict[str, np.ndarray]]


def scored(model: BoostedTrees, df: DataFrame) -> DataFrame:
    """(id, status, predicted, score) from fitted boosted trees."""
    shared = df.sparkSession.sparkContext.broadcast((model.cuts, model.trees))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuts, trees = shared.value
        for batch in batches:
            if len(batch):
                x = batch.column("x").flatten().to_numpy().reshape(len(batch), len(cuts))
                found = 1 / (1 + np.exp(-2 * tree_sums(trees, binned(x, cuts))))
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("status"), pa.array(found)], ["id", "status", "score"])

    rows = df.select(F.col("id").cast("long").alias("id"), F.col("status").cast("int").alias("status"), vector_to_array("vec").alias("x"))
    return rows.mapInArrow(score, "id long, status int, score double").select(
        "id", "status", F.when(F.col("score") > 0.5, 1).otherwise(-1).cast("int").alias("predicted"), "score")


#: What a row counts for in the next tree, from its 0/1 label and the sum of its values so far: (weight, error).
Errors = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
#: The value of nodes, from the number of their round and their sums of weight and error.
Values = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


def boosted_rounds(rows: DataFrame, into_bins: Callable[[np.ndarray], np.ndarray], n_features: int, rounds: int, errors: Errors,
                   values: Values, rules: Rules, rows_together: int) -> list[list[dict[str, np.ndarray]]]:
    """The trees of each round, in parts whose values add up; each round fits the errors that those before it leave.

    ``rows`` has the 0/1 ``label`` and the features ``x``, of which ``into_bins`` makes bins.
    """
    spark = rows.sparkSession
    rows = write_table(rows.select(F.col("label").cast("double").alias("label"), "x", F.lit(0.0).alias("sum")), new_work_dir(spark, "boosting"))
    n = rows.count()
    found: list[list[dict[str, np.ndarray]]] = []
    stored = 0
    for number in range(rounds):
        shared = spark.sparkContext.broadcast([t for parts in found[stored:] for t in parts])

        def learned(batch: pa.RecordBatch, shared=shared) -> tuple[np.ndarray, np.ndarray]:
            bins = into_bins(batch.column("x").flatten().to_numpy().reshape(len(batch), n_features))
            return bins, batch.column("sum").to_numpy() + tree_sums(shared.value, bins)

        def pairs(batch: pa.RecordBatch, learned=learned):
            if len(batch):
                bins, total = learned(batch)
                yield bins, np.arange(len(bins)), np.zeros(len(bins), int), *errors(batch.column("label").to_numpy(), total)

        grown = grow_trees(rows, pairs, 1, n_features, n, rules, rows_together).toArrow()
        parts = [{name: grown.column(name)[k].values.to_numpy() for name in grown.column_names} for k in range(len(grown))]
        found.append([{"value": values(number, t["weight"], t["target"])} | {name: t[name] for name in ("root", "feature", "cut", "left", "right")}
                      for t in parts])
        if number % STORED_EVERY == STORED_EVERY - 1 and number + 1 < rounds:
            def summed(batches: Iterator[pa.RecordBatch], learned=learned, more=found[-1]) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    if len(batch):
                        bins, total = learned(batch)
                        yield pa.RecordBatch.from_arrays(
                            [batch.column("label"), batch.column("x"), pa.array(total + tree_sums(more, bins))], ["label", "x", "sum"])

            rows = write_table(rows.mapInArrow(summed, "label double, x array<double>, sum double"), new_work_dir(spark, "boosting"))
            stored = len(found)
    return found


@dataclass(frozen=True)
class GradientBoosting:
    max_depth: int
    trees: int
    step: float
    seed: int
    rows_together: int = BOOSTED_TOGETHER

    def fit(self, train: DataFrame) -> BoostedTrees:
        """Boosted trees from rows with ``vec`` and ``label``; the first tree counts fully, the others by ``step``."""
        rows = train.select("label", vector_to_array("vec").alias("x"))
        (p,) = rows.agg(F.max(F.size("x"))).first()
        cuts = cut_points(rows, "x", p)

        def errors(label: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            y = 2 * label - 1
            return np.ones(len(y)), np.where(total == 0, y, 2 * y / (1 + np.exp(2 * y * total)))

        def values(number: int, weight: np.ndarray, target: np.ndarray) -> np.ndarray:
            return target / np.maximum(weight, 1) * (self.step if number else 1.0)

        found = boosted_rounds(rows, lambda x: binned(x, cuts), p, self.trees, errors, values, Rules(self.max_depth, seed=self.seed),
                               self.rows_together)
        return BoostedTrees(cuts, [t for parts in found for t in parts])


def gradient_boosting(max_depth: int = 15, trees: int = 100, step: float = 0.1, seed: int = 0) -> GradientBoosting:
    return GradientBoosting(max_depth, trees, step, seed)
