"""Compress vectors to a few bytes by learned codebooks, in whole numbers throughout.

Vectors are turned into integers and cut into parts; each part is stored as the number of its
nearest entry in that part's codebook. Nearest entries need very many dot products, which are
fast as matrix products of floats but exact only below 2**53. Integers are therefore split into
limbs so short that no float product can pass that bound, and the products of limbs are put
together again as 64-bit integers. Distances, ties and averages thus come out the same on every
machine and for every way of dealing out the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.workers import ship_package
from loanlens.runtime import checked_broadcast, new_work_dir, write_table

PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Components are multiplied by this and rounded down.
SCALE = 1024
#: Integers up to this size have squared distances that fit 64 bits.
MOST = 1 << 26
#: Vectors that are compared with a codebook at once.
AT_ONCE = 2048


def limbs(x: np.ndarray, bits: int) -> list[np.ndarray]:
    """``x`` as floats of ``bits`` bits each, the lowest first; the last one has the sign."""
    out = []
    while len(x) and max(int(x.max()), -int(x.min())) >> bits:
        out.append((x & ((1 << bits) - 1)).astype(np.float64))
        x = x >> bits
    return [*out, x.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Dot products of the rows of two tables of 64-bit integers, as 64-bit integers."""
    bits = (53 - max(a.shape[1], 1).bit_length()) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    if a.size and b.size:
        right = limbs(b, bits)
        for i, x in enumerate(limbs(a, bits)):
            for j, y in enumerate(right):
                total += (x @ y.T).astype(np.int64) << (bits * (i + j))
    return total


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each part's nearest entry, the first one of equals, and its squared distance."""
    near, far = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    lengths = (book * book).sum(axis=1)
    for at in range(0, len(parts), AT_ONCE):
        x = parts[at : at + AT_ONCE]
        away = lengths - 2 * exact_products(x, book)
        best = away.argmin(axis=1)
        near[at : at + AT_ONCE] = best
        far[at : at + AT_ONCE] = away[np.arange(len(x)), best] + (x * x).sum(axis=1)
    return near, far


def _integers(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """Written rows (id, label, v) of the vectors without missing or infinite components."""
    v = F.col(vector_col)
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf"))
    whole = F.transform(v, lambda x: F.floor(F.greatest(F.least(x.cast("double"), F.lit(2.0**40)), F.lit(-(2.0**40))) * SCALE))
    kept = vectors.where(v.isNotNull() & ~F.exists(v, bad)).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), whole.alias("v"))
    # a vector that can't be told in 32 bits is kept without a code
    fits = F.forall("v", lambda x: F.abs(x) <= MOST)
    kept = kept.withColumn("v", F.when(fits, F.col("v").cast("array<int>")))
    return write_table(kept, new_work_dir(vectors.sparkSession, "whole-vectors"))


def _table(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), width)


def learn_codebooks(points: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) for the integer vectors ``v`` of ``points`` (id, v), all of one length.

    They start as the parts of the vectors with the smallest ids. Each round assigns all vectors
    and moves every entry to the average of its parts, rounded down; an entry without parts stays.
    """
    first = points.orderBy("id", "v").limit(entries).select("v").toArrow().column("v").combine_chunks()
    width = len(first[0]) if len(first) else 0
    books = _table(first, width).reshape(len(first), parts, width // parts).swapaxes(0, 1)

    for _ in range(rounds if books.size else 0):
        # one number for each component of each entry, whatever the number of vectors
        def add(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            totals, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
            for batch in batches:
                x = _table(batch.column(0), width).reshape(len(batch), *books.shape[::2])
                for k, book in enumerate(books):
                    near, _ = nearest(x[:, k], book)
                    np.add.at(totals[k], near, x[:, k])
                    counts[k] += np.bincount(near, minlength=len(book))
            used = np.flatnonzero(np.repeat(counts.ravel(), books.shape[2]))
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals.ravel()[used]), pa.array(
                np.repeat(counts.ravel(), books.shape[2])[used])], ["place", "total", "n"])

        sums = points.select("v").mapInArrow(add, "place long, total long, n long").groupBy("place").agg(
            F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow()
        place, total, n = (sums.column(k).to_numpy() for k in range(3))
        books = books.copy()
        books.reshape(-1)[place] = total // n
    return books


def compressed(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(id, code, error, label_error, codebooks_sha256) for every vector, with the id under its own name.

    ``code`` has two hexadecimal digits for each part, ``error`` is the squared distance between the
    vector and what its code stands for, and ``label_error`` the sum of it over all vectors with
    the same label, those without one together. Rows whose vector is null or holds a null, NaN or
    infinite component are left out. Vectors of another length than that of the smallest id, or with
    a component beyond 65,536, keep their row but get no code and no error. Repeated ids are
    separate vectors.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    points = _integers(vectors, id_col, vector_col, label_col)
    one = points.where((F.size("v") > 0) & (F.size("v") % PARTS == 0)).orderBy("id", "v").select(F.size("v")).first()
    same = F.coalesce(F.size("v") == F.lit(one[0] if one else 0), F.lit(False))
    books = learn_codebooks(points.where(same))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()

    def encode(column: pa.Array) -> pa.Array:
        if not len(column):
            return pa.array([], pa.struct([("code", pa.string()), ("error", pa.int64())]))
        x = _table(column, books.shape[0] * books.shape[2]).reshape(len(column), *books.shape[::2])
        near, far = zip(*(nearest(x[:, k], book) for k, book in enumerate(books)))
        return pa.StructArray.from_arrays(
            [pa.array([row.tobytes().hex() for row in np.stack(near, axis=1).astype(np.uint8)]), pa.array(sum(far))], ["code", "error"])

    coded = points.where(same).select("id", "label", F.arrow_udf(encode, "code string, error long")("v").alias("c"))
    rest = points.where(~same).select("id", "label", F.lit(None).cast("string").alias("code"), F.lit(None).cast("long").alias("error"))
    coded = write_table(coded.select("id", "label", "c.*").unionByName(rest), new_work_dir(spark, "vector-codes"))
    totals = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(checked_broadcast(totals), F.col("label").eqNullSafe(F.col("_label"))).select(
        F.col("id").alias(id_col), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all stored embeddings."""
    return compressed(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
