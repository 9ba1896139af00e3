"""Find near copies with MinHash tables whose keys are pairs from two small collections.

A text's shingle set gets a few codes in each of two collections; a code joins the minima of
two hash functions. Every pair of a first and a second code is the key of one table, so
8 + 8 codes, from 32 minima, serve 64 tables that would need 256 minima by themselves. Two sets
meet in some table exactly if they share a code of each collection: at a similarity of s that
fails with a probability of about 2 * (1 - s**2)**8, which is 0.00007 at 0.85 and 0.000003 at 0.9.

Texts that meet are only candidates. :mod:`loanlens.llm.set_links` confirms each link on the
whole sets.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm import scan, set_links
from loanlens.llm.workers import ship_package
from loanlens.runtime import new_work_dir, write_table

#: Codes in each collection, and minima in each code.
CODES, MINIMA = 8, 2
#: Shingles for which all hash functions are taken at once.
AT_ONCE = 10_000
_STEPS = np.random.default_rng(17).integers(0, 2**63, (2, 2 * CODES * MINIMA, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = np.arange(1, 2 * CODES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def codes(shingles: np.ndarray) -> np.ndarray:
    """The codes of a set: those of the first collection, then those of the second."""
    times, plus = _STEPS
    least = np.full(len(times), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), AT_ONCE):
        least = np.minimum(least, (shingles[at : at + AT_ONCE] * times + plus).min(axis=1))
    joined = np.zeros(2 * CODES, np.uint64)
    for minima in least.reshape(-1, MINIMA).T:
        joined = scan.mix(joined + minima)
    return scan.mix(joined + _PLACE).view(np.int64)


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    Documents link when 100 * shared shingles >= ``percent`` * all their shingles, with distinct
    shingles of five words; a shorter text is one shingle. ``component_id`` is the smallest
    document id that links reach, and ``kept`` tells whether it is the document's own. A text
    without words, or null, has no shingles, links with nothing and is kept. Repeated rows give
    repeated results, each kept or not as the others are.
    """
    ship_package(docs.sparkSession)
    texts = set_links.shingled(docs, id_col, text_col, extra=codes)
    pairs = F.flatten(F.transform(F.slice("extra", 1, CODES), lambda first: F.transform(
        F.slice("extra", CODES + 1, CODES), lambda second: F.xxhash64(first, second))))
    keys = texts.classes.select("class", F.explode(pairs).alias("key"))
    # counted before the shuffle, so a key of very many texts is a few rows
    shared = keys.groupBy("key").agg(F.min("class").alias("a"), F.max("class").alias("last")).where("a < last")
    shared = write_table(shared.select("key", "a"), new_work_dir(docs.sparkSession, "shared-keys"))
    sizes = texts.classes.select("class", "n")
    groups = keys.join(shared, "key").select("a", "class").distinct().join(sizes, "class").join(
        sizes.select(F.col("class").alias("a"), F.col("n").alias("m")), "a")
    found = set_links.components(texts, groups, percent)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all stored documents, by a similarity of 0.85."""
    return near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
