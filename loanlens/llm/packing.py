"""Pack tokenised documents into sequences of a fixed length: concatenate and cut.

All documents' token ids, each followed by an end id, form one stream in the order of the
stored partitions. A first pass encodes the texts and counts ids; the totals of the
partitions, summed up in order, give every document its place in the stream. A second
pass cuts the documents where a sequence ends. No row is moved between machines, only the
last sequence can be shorter than the others, and every cut is recorded.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.llm.word_ids import encoder
from loanlens.llm.workers import ship_package
from loanlens.runtime import new_work_dir, write_table

SEQUENCE_TOKENS = 2048
END_ID = 1


def encoded_documents(docs: DataFrame, tokenizer: str, end_id: int = END_ID, id_col: str = "doc_id",
                      text_col: str = "text", drops_space: bool = True) -> DataFrame:
    """Written table of (part, at, doc_id, ids): ids as little-endian unsigned 32-bit integers.

    ``at`` counts the ids before the document in its partition ``part``. A null or empty
    text has the end id alone. Each row of ``docs`` gives one row, repeated or null ids too.
    """
    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = TaskContext.get().partitionId(), 0
        words = encoder(tokenizer, drops_space)
        for batch in batches:
            for lo, hi in row_slices(batch.column(1)):
                ids, ends = words.encode(batch.column(1).slice(lo, hi - lo))
                full = np.insert(ids, ends[1:], end_id).astype("<u4")
                ends = ends + np.arange(len(ends))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(hi - lo, part, np.int64)), pa.array(at + ends[:-1]),
                    batch.column(0).slice(lo, hi - lo), binary_column(full, ends * 4),
                ], ["part", "at", "doc_id", "ids"])
                at += int(ends[-1])

    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    out = rows.mapInArrow(encode, "part long, at long, doc_id long, ids binary")
    return write_table(out, new_work_dir(docs.sparkSession, "encoded"))


def row_slices(texts: pa.Array, size: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of rows of about ``size`` bytes of text each."""
    from loanlens.llm.scan import slices

    at = 0
    for part in slices(texts, size):
        yield at, at + len(part)
        at += len(part)


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Arrow binary column whose rows are the spans of ``values`` between byte offsets."""
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(np.ascontiguousarray(values)),
    ]).cast(pa.binary())


def pack(encoded: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row for each piece of a document in a sequence.

    ``encoded`` is a table as :func:`encoded_documents` writes it. Columns: doc_id, start
    (the document's ids before the piece), length, doc_tokens, sequence_id, offset (of the
    piece in its sequence) and ids (little-endian unsigned 32-bit integers).
    """
    totals = encoded.groupBy("part").agg(F.sum(F.length("ids") / 4).cast("long").alias("_n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # one row for each stored partition, so the ordered sum is small at any size
    bases = totals.select("part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    placed = encoded.join(F.broadcast(bases), "part").select("doc_id", (F.col("_base") + F.col("at")).alias("at"), "ids")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(1).to_numpy()
            data, ends = binary_spans(batch.column(2))
            count = np.diff(ends) // 4
            pieces = (at + count - 1) // sequence_tokens - at // sequence_tokens + 1
            doc = np.repeat(np.arange(len(at)), pieces)
            nth = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            sequence = at[doc] // sequence_tokens + nth
            start = np.maximum(sequence * sequence_tokens - at[doc], 0)
            stop = np.minimum((sequence + 1) * sequence_tokens - at[doc], count[doc])
            bounds = np.append(ends[:-1][doc] + start * 4, ends[-1])
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(doc)), pa.array(start), pa.array(stop - start), pa.array(count[doc]),
                pa.array(sequence), pa.array(at[doc] + start - sequence * sequence_tokens), binary_column(data, bounds),
            ], ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return placed.mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def binary_spans(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all rows of a binary column, and the n + 1 byte offsets of the rows."""
    from loanlens.llm.scan import text_bytes

    return text_bytes(column)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of all stored documents in sequences of 2048 ids, with a checksum of their ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = pack(encoded_documents(docs, os.path.join(folder, "word_bpe_49k.json")))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
