"""Token files that answer questions without being unpacked: one wavelet matrix per shard.

A wavelet matrix keeps the ids as one bit plane for each bit of an id. Counts of the ones
before each block of 64 bits let a reader fetch the id at any place, count an id up to any
place, and find its n-th occurrence, straight from the planes. A plane takes one bit for
each token, so a shard is as small as ids of just enough bits can be.

A shard file holds, as little-endian integers: the mark ``WMX1``, the number of bits, of
tokens and of documents, the shard's partition and the tokens before it there; then each
document's id, whether the id is null, and its tokens; the number of zeros in each plane;
and the planes, highest bit first, each in whole 64-bit blocks.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.llm.packing import binary_column, row_slices
from loanlens.llm.shared_files import put
from loanlens.llm.word_ids import encoder
from loanlens.llm.workers import ship_package
from loanlens.runtime import new_work_dir, write_table

MARK = b"WMX1"
END_ID = 0
#: A shard ends with the document that brings it to this many tokens.
SHARD_TOKENS = 4_000_000


@dataclass
class WaveletMatrix:
    """Ids of ``size`` tokens as bit planes, highest bit first, in 64-bit blocks."""

    size: int
    planes: np.ndarray  # (bits, blocks) of unsigned 64-bit integers
    zeros: np.ndarray  # zeros in each plane

    @classmethod
    def of(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        planes = np.zeros((bits, len(ids) // 64 + 1), np.uint64)
        zeros = np.zeros(bits, np.int64)
        ids = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        for k in range(bits):
            one = (ids >> (bits - 1 - k) & 1).astype(bool)
            packed = np.packbits(one, bitorder="little")
            planes[k].view(np.uint8)[: len(packed)] = packed
            ids = np.concatenate([ids[~one], ids[one]])
            zeros[k] = len(ids) - np.count_nonzero(one)
        return cls(len(ids), planes, zeros)

    def _bits(self, k: int) -> np.ndarray:
        return np.unpackbits(self.planes[k].view(np.uint8), count=self.size, bitorder="little").view(bool)

    def ids(self) -> np.ndarray:
        """All ids in order."""
        out = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for k in reversed(range(len(self.planes))):
            one, above = self._bits(k), np.empty_like(out)
            above[~one] = out[: self.zeros[k]]
            above[one] = out[self.zeros[k] :] | out.dtype.type(1 << (len(self.planes) - 1 - k))
            out = above
        return out

    @cached_property
    def _ones(self) -> np.ndarray:
        counts = np.bitwise_count(self.planes).astype(np.int64)
        return np.concatenate([np.zeros((len(counts), 1), np.int64), np.cumsum(counts, axis=1)], axis=1)

    def _rank(self, k: int, at: np.ndarray) -> np.ndarray:
        """Ones of plane ``k`` before each position."""
        block = at >> 6
        below = self.planes[k][block] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
        return self._ones[k][block] + np.bitwise_count(below)

    def access(self, at) -> np.ndarray:
        """Ids at positions ``at``."""
        at = np.asarray(at, np.int64)
        out = np.zeros(len(at), np.int64)
        for k in range(len(self.planes)):
            one = (self.planes[k][at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)
            ones = self._rank(k, at)
            at = np.where(one, self.zeros[k] + ones, at - ones)
            out = out * 2 + one
        return out

    def count(self, token: int, upto: int | None = None) -> int:
        """Occurrences of an id before position ``upto`` (by default in the whole shard)."""
        low, high = self._range(token, self.size if upto is None else upto)
        return high - low

    def _range(self, token: int, upto: int) -> tuple[int, int]:
        if token >> len(self.planes):
            return 0, 0
        ends = np.array([0, upto])
        for k in range(len(self.planes)):
            ones = self._rank(k, ends)
            ends = self.zeros[k] + ones if token >> (len(self.planes) - 1 - k) & 1 else ends - ones
        return int(ends[0]), int(ends[1])

    def occurrences(self, token: int) -> np.ndarray:
        """Positions of an id, in order."""
        low, high = self._range(token, self.size)
        at = np.arange(low, high)
        for k in reversed(range(len(self.planes))):
            at = self._select(k, at - self.zeros[k], 1) if token >> (len(self.planes) - 1 - k) & 1 else self._select(k, at, 0)
        return np.sort(at)

    def _select(self, k: int, nth: np.ndarray, bit: int) -> np.ndarray:
        """Position of the ``nth`` bit (from 0) of a kind in plane ``k``."""
        ones = self._ones[k]
        before = ones if bit else np.arange(len(ones)) * 64 - ones
        block = np.searchsorted(before, nth, "right") - 1
        word = self.planes[k][block] if bit else ~self.planes[k][block]
        bits = np.unpackbits(np.ascontiguousarray(word).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        return block * 64 + (np.cumsum(bits, axis=1) == (nth - before[block] + 1)[:, None]).argmax(axis=1)


@dataclass
class Shard:
    """Documents of one file."""

    part: int
    before: int  # tokens of the partition's earlier shards
    doc_ids: pa.Array
    tokens: np.ndarray  # of each document
    matrix: WaveletMatrix

    def to_bytes(self) -> bytes:
        m = self.matrix
        head = np.array([len(m.planes), m.size, len(self.tokens), self.part, self.before], "<i8")
        null = self.doc_ids.is_null().to_numpy(zero_copy_only=False)
        ids = self.doc_ids.fill_null(0).to_numpy()
        parts = (head, ids, null.astype("<i8"), self.tokens, m.zeros)
        return MARK + b"".join(np.asarray(x, "<i8").tobytes() for x in parts) + m.planes.astype("<u8").tobytes()

    @classmethod
    def from_bytes(cls, content: bytes) -> Shard:
        if content[:4] != MARK:
            raise ValueError("not a token shard")
        bits, size, docs, part, before = np.frombuffer(content, "<i8", 5, 4).tolist()
        ids, null, tokens = np.frombuffer(content, "<i8", 3 * docs, 44).reshape(3, docs)
        zeros = np.frombuffer(content, "<i8", bits, 44 + 24 * docs)
        planes = np.frombuffer(content, "<u8", -1, 44 + 24 * docs + 8 * bits).reshape(bits, -1)
        return cls(part, before, pa.array(ids, mask=null.astype(bool)), tokens, WaveletMatrix(size, planes, zeros))


def write_token_shards(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID, id_col: str = "doc_id",
                       text_col: str = "text", shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Encode the texts and write them to ``folder`` in the order of their ids (null first).

    ``folder`` is a path that all executors share, such as ``file:///...`` or ``hdfs://...``.
    A null text counts as empty and has the end id alone. Returns (path, part, tokens) for
    each file. A task that runs again writes the same files under the same names.
    """
    ship_package(docs.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, number = TaskContext.get().partitionId(), 0, 0
        words = encoder(tokenizer, False)
        bits = max(words.tokenizer.get_vocab_size() - 1, end_id).bit_length()
        held, tokens = [], 0

        def close() -> pa.RecordBatch:
            counts = np.concatenate([x[2] for x in held])
            matrix = WaveletMatrix.of(np.concatenate([x[1] for x in held]), bits)
            shard = Shard(part, before, pa.concat_arrays([x[0] for x in held]), counts, matrix)
            path = f"{folder}/part-{part:06d}-{number:06d}.wmx"
            put(path, shard.to_bytes())
            return pa.RecordBatch.from_pydict({"path": [path], "part": [part], "tokens": [matrix.size]})

        for batch in batches:
            for lo, hi in row_slices(batch.column(1)):
                ids, ends = words.encode(batch.column(1).slice(lo, hi - lo))
                ids = np.insert(ids, ends[1:], end_id)
                held.append((batch.column(0).slice(lo, hi - lo), ids, np.diff(ends) + 1))
                tokens += len(ids)
                if tokens >= shard_tokens:
                    yield close()
                    before, number, held, tokens = before + tokens, number + 1, [], 0
        if held:
            yield close()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    written = ordered.mapInArrow(write, "path string, part long, tokens long")
    return write_table(written, new_work_dir(docs.sparkSession, "token-shards"))


def _integer(content: Column) -> Column:
    """Value of eight bytes that hold a little-endian integer.

    Their hexadecimal digits are put in order, as ``reverse`` would keep bytes together that look like one character.
    """
    digits = F.hex(content)
    return F.conv(F.concat(*[F.substring(digits, at, 2) for at in range(15, 0, -2)]), 16, 10).cast("long")


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in the shard files of ``folder``.

    ``start`` counts the ids of all documents before; ``ids`` holds little-endian unsigned
    32-bit integers, the end id included.
    """
    ship_package(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                shard = Shard.from_bytes(content.as_py())
                ends = np.concatenate([[0], np.cumsum(shard.tokens)])
                n = len(shard.tokens)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(n, shard.part)), shard.doc_ids, pa.array(shard.before + ends[:-1]),
                    pa.array(shard.tokens), binary_column(shard.matrix.ids().astype("<u4"), ends * 4),
                ], ["part", "doc_id", "at", "n_tokens", "ids"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*.wmx").load(folder).select("content")
    docs = files.mapInArrow(read, "part long, doc_id long, at long, n_tokens long, ids binary")
    totals = files.select(
        *[_integer(F.substring("content", at, 8)).alias(name) for name, at in (("n", 13), ("part", 29))])
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # one row for each written partition, so the ordered sum is small at any size
    bases = (totals.groupBy("part").agg(F.sum("n").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")))
    return docs.join(F.broadcast(bases), "part").select("doc_id", (F.col("base") + F.col("at")).alias("start"),
                                                        "n_tokens", "ids")


def token_file_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all stored documents as token files, and report each document as the files hold it."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = new_work_dir(spark, "tokens")
    write_token_shards(spark.read.parquet(f"{data_dir}/documents.parquet"), folder, tokenizer)
    return read_token_shards(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
