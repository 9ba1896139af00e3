"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept, stored as Parquet, and returns
its own. All but the last return the columns of the input table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm import compression_rules, decontamination, jaccard_join, language_id, packing
from loanlens.runtime import new_work_dir, write_table

#: Documents whose language is less certain than this are dropped.
LEAST_PROBABILITY = 0.4


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one that no column of ``docs`` has."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the word counts or lie outside the compression bands."""
    into = _unused(docs, "_quality")
    return compression_rules.judged(docs, into=into).where(F.col(into)["kept"]).drop(into)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and those that resemble none of the languages.

    Where no document names its language there is nothing to compare with, and all with a letter stay.
    """
    model = language_id.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    into = _unused(docs, "_language")
    seen = docs.withColumn(into, language_id.predicted(spark, model))
    kept = (F.col(into)["language"] != language_id.UNKNOWN) & (F.col(into)["probability"] >= LEAST_PROBABILITY)
    return seen.where(kept).drop(into)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Ids should be distinct: rows repeated under the kept id all stay.
    """
    groups = jaccard_join.near_duplicates(docs)
    copies = groups.where("component_id != doc_id").select("doc_id").distinct()
    copies = write_table(copies, new_work_dir(spark, "near-copies"))
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    into = _unused(docs, "_hits")
    return decontamination.with_benchmark_hits(docs, items, into=into).where(F.col(into)["n_hit"] == 0).drop(into)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' token ids into sequences of 2048, one row for each piece."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.encoded_documents(docs, tokenizer))


STAGES = [
    ("quality rules", good_quality),
    ("language identification", known_language),
    ("near-duplicate removal", without_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each one's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), new_work_dir(spark, "corpus-stage"))
    return docs
