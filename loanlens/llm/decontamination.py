"""Find benchmark passages in documents with a Wu-Manber multi-pattern search over words.

Every run of ten consecutive words of a benchmark item is a pattern, and so is a shorter
item as a whole. The search looks at the last block of words of each possible place. A
shift table says how far the next possible place is, so most words are never looked at;
where the shift is zero, the block's hash names the patterns that end in it, and those are
compared with the text word by word.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm import scan
from loanlens.llm.workers import ship_package
from loanlens.runtime import new_work_dir, write_table

WINDOW_WORDS = 10
#: Items are searched for in groups of about this many bytes, one pass over the documents each.
GROUP_BYTES = 32_000_000
_BLOCK = 3
_LANE = 256
FOUND = "n_words long, spans array<struct<start:long,end:long>>, items array<string>"


@dataclass
class Patterns:
    """Search tables for patterns of one length."""

    size: int
    block: int
    words: np.ndarray  # word hashes of all items in a row
    at: np.ndarray  # where each pattern starts in them, in the order of the keys
    keys: np.ndarray  # sorted hashes of the patterns' last blocks
    item: np.ndarray  # item of each pattern
    shift: np.ndarray  # places that a block lets the search skip
    bits: int

    @classmethod
    def of(cls, words: np.ndarray, at: np.ndarray, item: np.ndarray, size: int) -> Patterns:
        block = min(_BLOCK, size)
        far = size - block + 1
        bits = max(10, int(len(at) * far * 8).bit_length())
        shift = np.full(1 << bits, far, np.uint8)
        for k in range(far):  # later blocks of a pattern allow shorter shifts and win
            shift[scan.run_hashes_at(words, at + k, block) >> np.uint64(64 - bits)] = far - 1 - k
        keys = scan.run_hashes_at(words, at + far - 1, block)
        order = np.argsort(keys, kind="stable")
        return cls(size, block, words, at[order], keys[order], item[order], shift, bits)

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``text`` (word hashes) where patterns occur, and the items they are from."""
        places = len(text) - self.size + 1
        at = np.arange(0, max(places, 0), _LANE)
        stop = np.minimum(at + _LANE, places)
        where, blocks = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        while len(at):
            seen = scan.run_hashes_at(text, at + self.size - self.block, self.block)
            skip = self.shift[seen >> np.uint64(64 - self.bits)]
            where.append(at[skip == 0])
            blocks.append(seen[skip == 0])
            at = at + np.maximum(skip, 1)
            at, stop = at[at < stop], stop[at < stop]
        where, blocks = np.concatenate(where), np.concatenate(blocks)
        low, high = np.searchsorted(self.keys, blocks), np.searchsorted(self.keys, blocks, "right")
        count = high - low
        where = np.repeat(where, count)
        pattern = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(len(where))
        for k in range(self.size):
            same = text[where + k] == self.words[self.at[pattern] + k]
            where, pattern = where[same], pattern[same]
        return where, self.item[pattern]


def compile_items(texts: list[str | None], window: int = WINDOW_WORDS) -> list[Patterns]:
    """Search tables for the windows of benchmark items; an item's number is its place in ``texts``."""
    words = scan.find_words(pa.array(texts, pa.string()), scan.ALPHANUMERIC)
    by_size = defaultdict(list)
    for item, (first, count) in enumerate(zip(words.first[:-1].tolist(), words.counts.tolist())):
        size = min(window, count)
        if size:
            at = np.arange(first, first + count - size + 1)
            by_size[size].append((at, np.full(len(at), item)))
    return [Patterns.of(words.hashes, *(np.concatenate(x) for x in zip(*group)), size)
            for size, group in sorted(by_size.items())]


def search_texts(texts: pa.Array, tables: list[Patterns], ids: list[str | None]) -> pa.StructArray:
    """The columns of :data:`FOUND` for each text: its words, the hit spans of words, the items' ids."""
    found = [_search(part, tables, ids) for part in scan.slices(texts)]
    kind = pa.struct([("n_words", pa.int64()),
                      ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                      ("items", pa.list_(pa.string()))])
    return pa.concat_arrays([x.cast(kind) for x in found]) if found else pa.array([], kind)


def _search(texts: pa.Array, tables: list[Patterns], ids: list[str | None]) -> pa.StructArray:
    words = scan.find_words(texts, scan.ALPHANUMERIC)
    text, n = words.text, len(words.starts)
    change, pairs = np.zeros(n + 1, np.int64), [np.zeros(0, np.int64)]
    for table in tables:
        at, item = table.search(words.hashes)
        inside = text[at] == text[at + table.size - 1]
        at, item = at[inside], item[inside]
        places = np.unique(at)
        change += np.bincount(places, minlength=n + 1) - np.bincount(places + table.size, minlength=n + 1)
        pairs.append(text[at] * len(ids) + item)
    hit = np.concatenate([[0], np.cumsum(change[:n]) > 0, [0]])
    between = words.first[1:-1]
    cut = between[(hit[between] & hit[between + 1]) > 0]  # hit words on both sides of a text's end
    start = np.union1d(np.flatnonzero(np.diff(hit) > 0), cut)
    end = np.union1d(np.flatnonzero(np.diff(hit) < 0), cut)
    of = np.searchsorted(words.first, start, "right") - 1
    spans = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(of, np.arange(len(texts) + 1)), pa.int32()),
        pa.StructArray.from_arrays([pa.array(start - words.first[of]), pa.array(end - words.first[of])], ["start", "end"]))
    pairs = np.unique(np.concatenate(pairs))
    items = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(pairs, np.arange(len(texts) + 1) * len(ids)), pa.int32()),
        pa.array(ids, pa.string()).take(pa.array(pairs % max(len(ids), 1))))
    return pa.StructArray.from_arrays([pa.array(words.counts), spans, items], ["n_words", "spans", "items"])


def with_benchmark_hits(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id: str = "item_id",
                        item_text: str = "text", into: str = "hits", window: int = WINDOW_WORDS,
                        group_bytes: int = GROUP_BYTES) -> DataFrame:
    """``docs`` with a struct column ``into``: n_words, n_hit (words in an occurrence) and items.

    Words are runs of letters, digits and characters beyond ASCII, A-Z in lower case. An
    item whose id is null hits words but isn't named; ids that repeat are named once. Null
    texts have no words. Benchmark texts of any total size are searched for, in groups that
    fit in a worker.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = int(size // group_bytes) + 1
    out = docs
    for k in range(groups):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(groups)) == k).collect()
        if groups > 1 and k:
            out = write_table(out, new_work_dir(spark, "benchmark-hits"))
        out = out.withColumn(f"_found{k}", _finder(spark, [r.id for r in rows], [r.text for r in rows], window)(text_col))
    found = [F.col(f"_found{k}") for k in range(groups)]
    spans = F.array_sort(F.concat(*[f["spans"] for f in found]))
    upto = F.aggregate(
        spans, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto")),
        lambda s, x: F.struct((s["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(x["start"], s["upto"]))).alias("n"),
                              F.greatest(s["upto"], x["end"]).alias("upto")))
    named = F.array_sort(F.array_distinct(F.array_compact(F.concat(*[f["items"] for f in found]))))
    return out.withColumn(into, F.struct(found[0]["n_words"].alias("n_words"), upto["n"].alias("n_hit"),
                                         named.alias("items"))).drop(*[f"_found{k}" for k in range(groups)])


def _finder(spark: SparkSession, ids: list, texts: list, window: int):
    shared = spark.sparkContext.broadcast((compile_items(texts, window), ids))

    def find(texts: pa.Array) -> pa.Array:
        return search_texts(texts, *shared.value)

    return F.arrow_udf(find, FOUND)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every stored document, the words and items of stored benchmark texts found in it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    hits = with_benchmark_hits(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return hits.select(
        "doc_id", "hits.n_words", "hits.n_hit", F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        (F.col("hits.n_hit") > 0).alias("contaminated"))
