"""Tell the language of documents with a sparse multinomial logistic regression.

Features are TF-IDF weights of runs of one to three characters, hashed into a table of
fixed size. Document frequencies are counted over all training documents. The weights are
learned with follow-the-regularised-leader, whose L1 penalty leaves out what doesn't help,
from a bounded sample of each language. A temperature, fitted on sample documents that the
weights never saw, turns scores into probabilities that can be trusted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm import scan
from loanlens.llm.workers import ship_package

FEATURES = 1 << 15
#: Sample documents for each language from which the weights are learned.
SAMPLE_ROWS = 800
UNKNOWN = "und"

_RUN = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Parts of at most 256 texts and about a million bytes."""
    for part in scan.slices(texts, 1_000_000):
        for at in range(0, len(part), 256):
            yield part.slice(at, 256)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all character runs of all texts, and the n + 1 offsets of the texts."""
    raw, offsets = scan.text_bytes(texts)
    starts = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])[offsets]
    chars = np.frombuffer(scan.lower_ascii(raw).tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.uint64)
    # a text's last runs reach into the next text; they count as runs of that text's end
    edge = np.zeros(len(chars) + 2, bool)
    edge[starts[1:-1]] = True
    one = (chars + np.uint64(1)) * _RUN[0]
    two = one[:-1] * _RUN[1] + one[1:]
    three = two[:-1] * _RUN[2] + one[2:]
    out = np.zeros((len(chars), 3), np.uint32)
    for k, run in enumerate((one, two, three)):
        out[: len(run), k] = (run ^ (run >> np.uint64(29))) * _RUN[1] >> np.uint64(64 - 15)
    over = edge[1 : len(chars) + 1]
    out[over, 1] = out[over, 0]
    over = over | edge[2 : len(chars) + 2]
    out[over, 2] = out[over, 0]
    return out.ravel(), starts * 3


@dataclass
class Model:
    """Languages, the weights of the features times their IDF, the biases and the temperature."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        runs, ends = features(texts)
        size = np.diff(ends)
        total = np.zeros((len(texts), len(self.languages)))
        full = np.flatnonzero(size)
        if len(full):
            for k in range(len(self.languages)):
                total[full, k] = np.add.reduceat(self.weights[k][runs], ends[full], dtype=np.float64)
        return total / np.maximum(size, 1)[:, None] + self.bias

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """(language, probability) of each text; ``und`` and 0 where a text has no letter."""
        names, sure = [np.zeros(0, object)], [np.zeros(0)]
        for part in _slices(texts):
            known = has_letter(part)
            if self.languages:
                chance = _softmax(self.scores(part) / self.temperature)
                names.append(np.where(known, np.array(self.languages, object)[chance.argmax(axis=1)], UNKNOWN))
                sure.append(np.where(known, chance.max(axis=1), 0.0))
            else:
                names.append(np.full(len(part), UNKNOWN, object))
                sure.append(np.zeros(len(part)))
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(names), pa.string()), pa.array(np.concatenate(sure))], ["language", "probability"])


def has_letter(texts: pa.Array) -> np.ndarray:
    """Whether each text has a letter of any script."""
    raw, offsets = scan.text_bytes(texts)
    latin = np.concatenate([[0], np.cumsum(((raw | 32) >= 97) & ((raw | 32) <= 122))])
    out = np.diff(latin[offsets]) > 0
    for k in np.flatnonzero(~out & (np.diff(offsets) > 0)):
        out[k] = any(c.isalpha() for c in texts[k].as_py())
    return out


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(rows: Sequence[tuple[str, np.ndarray, np.ndarray]], idf: np.ndarray, epochs: int = 4, alpha: float = 0.5,
          beta: float = 1.0, l1: float = 0.02, l2: float = 0.001) -> Model:
    """Model from rows of (language, features, their shares of the text's runs).

    Every fifth row fits the temperature; the others fit the weights, in ``epochs`` passes.
    """
    languages = sorted({r[0] for r in rows})
    number = {x: k for k, x in enumerate(languages)}
    rows = [(number[a], b, c * idf[b]) for a, b, c in rows]
    order = np.random.default_rng(17).permutation(len(rows))
    held, learned = order[::5], [k for j, k in enumerate(order) if j % 5] or list(order)
    z, n = np.zeros((len(idf) + 1, len(languages))), np.zeros((len(idf) + 1, len(languages)))

    def weights(at) -> np.ndarray:
        w = -(z[at] - np.sign(z[at]) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2)
        return np.where(np.abs(z[at]) <= l1, 0.0, w)

    for _ in range(epochs):
        for k in learned:
            language, at, value = rows[k]
            at, value = np.append(at, len(idf)), np.append(value * SCALE, 1.0)[:, None]
            w = weights(at)
            error = _softmax((w * value).sum(axis=0))
            error[language] -= 1
            step = value * error
            sigma = (np.sqrt(n[at] + step**2) - np.sqrt(n[at])) / alpha
            z[at] += step - sigma * w
            n[at] += step**2
    w = weights(np.arange(len(idf) + 1))
    model = Model(languages, np.ascontiguousarray((w[:-1] * idf[:, None] * SCALE).T.astype(np.float32)), w[-1], 1.0)
    if len(held):
        raw = np.array([(w[rows[k][1]] * rows[k][2][:, None] * SCALE).sum(axis=0) + w[-1] for k in held])
        truth = np.array([rows[k][0] for k in held])
        tried = np.geomspace(0.25, 8, 41)
        loss = [-np.log(_softmax(raw / t)[np.arange(len(held)), truth] + 1e-12).mean() for t in tried]
        model.temperature = float(tried[int(np.argmin(loss))])
    return model


#: TF-IDF values are shares of a text's runs; this brings them near one.
SCALE = 20.0


def fit(docs: DataFrame, language: str = "lang", text_col: str = "text", id_col: str = "doc_id",
        sample_rows: int = SAMPLE_ROWS) -> Model:
    """Learn from the rows of ``docs`` that have a language and a text.

    Document frequencies come from all of them, the weights from about ``sample_rows`` of
    each language, drawn by a hash of the id. Without such rows the model knows no language.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(language).cast("string").alias("lang"),
                       F.col(text_col).alias("text")).where("lang is not null and text is not null")
    counts = {r[0]: r[1] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return Model([], np.zeros((0, FEATURES), np.float32), np.zeros(0), 1.0)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(FEATURES, np.int64)
        for batch in batches:
            for part in _slices(batch.column(0)):
                runs, ends = features(part)
                marks = np.zeros(len(part) * FEATURES, np.uint8)
                marks[np.repeat(np.arange(len(part), dtype=np.int32) * FEATURES, np.diff(ends)) + runs] = 1
                seen += marks.reshape(len(part), FEATURES).sum(axis=0, dtype=np.int64)
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at])], ["feature", "docs"])

    found = rows.select("text").mapInArrow(frequencies, "feature long, docs long").groupBy("feature").agg(F.sum("docs"))
    idf = np.full(FEATURES, 1 + np.log(1 + sum(counts.values())))
    for feature, n in found.collect():  # one row for each feature at most
        idf[feature] -= np.log(1 + n)

    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                runs, _ = features(batch.column(1).slice(k, 1))
                at, n = np.unique(runs, return_counts=True)
                share = (n / max(len(runs), 1)).astype(np.float32)
                yield pa.RecordBatch.from_pydict(
                    {"lang": [batch.column(0)[k].as_py()], "at": [at.astype(np.int32).tobytes()], "share": [share.tobytes()]})

    part = F.lit(0.0)
    for name, n in counts.items():
        part = F.when(F.col("lang") == name, F.lit(sample_rows / n)).otherwise(part)
    drawn = rows.where(F.pmod(F.xxhash64("id", F.lit(7)), F.lit(1_000_000)) < part * 1_000_000)
    sample = drawn.select("lang", "text").mapInArrow(sparse, "lang string, at binary, share binary").collect()
    sample.sort(key=lambda r: (r[0], bytes(r[1]), bytes(r[2])))
    return train([(r[0], np.frombuffer(r[1], np.int32), np.frombuffer(r[2], np.float32)) for r in sample], idf)


def predicted(spark: SparkSession, model: Model, text: str | Column = "text") -> Column:
    """Struct column (language, probability) for a text column."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        return shared.value.predict(texts)

    return F.arrow_udf(predict, "language string, probability double")(text)


def held_out(id_col: str = "doc_id", folds: int = 5) -> Column:
    """Whether a document is kept from training: one of ``folds`` by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language and probability of every stored document, learned from four fifths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "lang", "text")
    model = fit(docs.where(~held_out()))
    seen = docs.select("doc_id", held_out().alias("held_out"), predicted(spark, model).alias("seen"))
    return seen.select("doc_id", "held_out", F.col("seen.language").alias("lang_pred"), F.col("seen.probability").alias("score"))
