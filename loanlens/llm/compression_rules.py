"""Quality rules for documents: counts of words, symbols and repeats, and compression bands.

Text that zstandard shrinks far more than prose is repetitive; text that it hardly shrinks
is random or encoded data. Both limits depend on the length, because a short text shrinks
less, and on the script, because letters of several bytes shrink otherwise than Latin ones.
The rules look at the whole document and at chunks of fixed size, so that a bad part of a
long document counts too.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm import scan
from loanlens.llm.workers import ship_package

#: (texts from this many bytes on, least ratio, greatest ratio) of compressed to raw size.
#: Base64 text lies above each range, and text that says each word three times or more below
#: it, from 200 bytes on. Words said twice shrink like legal prose, which is kept.
BANDS = ((0, 0.0, 9.9), (100, 0.55, 9.9), (150, 0.52, 0.94), (200, 0.5, 0.89), (300, 0.45, 0.855), (400, 0.41, 0.81),
         (600, 0.375, 0.77), (1000, 0.335, 0.73), (2000, 0.29, 0.69), (4000, 0.275, 0.6))
#: The same for texts with more than WIDE bytes per character, from Sinhala, which shrinks most, to Chinese.
WIDE_BANDS = ((0, 0.0, 9.9), (100, 0.3, 9.9), (300, 0.25, 9.9), (600, 0.2, 0.95), (1000, 0.17, 0.88), (2000, 0.14, 0.8),
              (4000, 0.11, 0.7))
WIDE = 1.3
CHUNK_BYTES = 4096
#: A document goes when more than this share of its full chunks is outside the band.
BAD_CHUNKS = 0.5

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "ratio double, n_chunks long, n_bad_chunks long")

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_COLUMNS = [x.split()[0] for x in MEASURES.split(", ")]


def measure_texts(texts: pa.Array) -> pa.StructArray:
    """The columns of :data:`MEASURES` for each text."""
    parts = [_measure(part) for part in scan.slices(texts)]
    fields = [pa.array(np.concatenate([p[k] for p in parts])) if parts else pa.array([], t)
              for k, t in enumerate([pa.int64()] * 5 + [pa.float64()] + [pa.int64()] * 2)]
    return pa.StructArray.from_arrays(fields, _COLUMNS)


def _measure(texts: pa.Array) -> list[np.ndarray]:
    words = scan.find_words(texts, scan.NOT_SPACE, lower=False)
    raw, n = words.data[:-8], len(texts)
    total = np.zeros(len(raw) + 1, np.int64)

    def per_text_bytes(flags: np.ndarray) -> np.ndarray:
        np.cumsum(flags, out=total[1:])
        return np.diff(total[words.offsets])

    own = scan.mix(np.arange(1, n + 1, dtype=np.uint64))  # keeps equal runs of different texts apart
    at, runs = words.windows(5)
    twice = at[scan.repeated(runs ^ own[words.text[at]])]
    repeats = scan.per_text(scan.covered(twice, 5, len(words.starts)), words.first)

    breaks = np.flatnonzero(raw == 10)
    starts = np.union1d(breaks + 1, words.offsets[:-1])
    starts = starts[starts < len(raw)]
    ends = np.append(starts[1:], len(raw))
    ends = ends - (raw[ends - 1] == 10) if len(ends) else ends
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[filled], ends[filled]
    text = np.searchsorted(words.offsets, starts, "right") - 1
    lines = scan.span_hashes(words.data, starts, ends) ^ own[text]
    _, one = np.unique(lines, return_index=True)
    dup_lines = np.bincount(text, minlength=n) - np.bincount(text[one], minlength=n)

    ratio, chunks, bad = np.ones(n), np.zeros(n, np.int64), np.zeros(n, np.int64)
    press = zstandard.ZstdCompressor(level=1)
    limits = [next(b[1:] for b in reversed(bands) if b[0] <= CHUNK_BYTES) for bands in (BANDS, WIDE_BANDS)]
    data = memoryview(raw)
    for k, (a, b) in enumerate(zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist())):
        if b > a:
            ratio[k] = len(press.compress(data[a:b])) / (b - a)
        if b - a >= 2 * CHUNK_BYTES:
            for c in range(a, b - CHUNK_BYTES + 1, CHUNK_BYTES):
                share = len(press.compress(data[c : c + CHUNK_BYTES])) / CHUNK_BYTES
                letters = np.count_nonzero((raw[c : c + CHUNK_BYTES] & 0xC0) != 0x80)
                low, high = limits[int(CHUNK_BYTES > WIDE * letters)]
                chunks[k] += 1
                bad[k] += not low <= share <= high
    return [words.counts, per_text_bytes(scan.NOT_SPACE[raw] & ((raw & 0xC0) != 0x80)), per_text_bytes(_SYMBOL[raw]),
            dup_lines, repeats, ratio, chunks, bad]


def measures(spark: SparkSession, text: str | Column = "text") -> Column:
    """Struct column of :data:`MEASURES`. A null text counts as empty."""
    ship_package(spark)

    def measure(texts: pa.Array) -> pa.Array:
        return measure_texts(texts)

    return F.arrow_udf(measure, MEASURES)(text)


def in_band(text: Column, ratio: Column) -> Column:
    """Whether a text's compression ratio lies inside the band of its length and script."""
    size = F.octet_length(text)

    def inside(bands: Sequence[tuple[float, float, float]]) -> Column:
        test = F.lit(True)
        for least, low, high in bands:
            test = F.when(size >= least, ratio.between(low, high)).otherwise(test)
        return test

    return F.when(size > WIDE * F.char_length(text), inside(WIDE_BANDS)).otherwise(inside(BANDS))


def judged(docs: DataFrame, text_col: str = "text", into: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``into``: the measures, base_failed and kept.

    The base rule fails documents of under ten words and those with over a fifth of their
    words in repeated five-word runs. The compression bands decide on the others. Null and
    empty texts fail the base rule.
    """
    seen = docs.withColumn(into, measures(docs.sparkSession, F.col(text_col)))
    q = lambda name: F.col(f"{into}.{name}")
    failed = (q("n_words") < 10) | (100 * q("n_repeat_words") > 20 * q("n_words"))
    fits = (in_band(F.coalesce(text_col, F.lit("")), q("ratio"))
            & (q("n_bad_chunks") <= BAD_CHUNKS * q("n_chunks")))
    return seen.withColumn(into, F.col(into).withField("base_failed", failed).withField("kept", ~failed & fits))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every stored document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return judged(docs).select("doc_id", "quality.*")
