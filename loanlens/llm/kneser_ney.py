"""Score texts with an interpolated modified Kneser-Ney model of word triples or pairs.

Spark counts the words, pairs and triples of the training texts. Each machine adds up its own
texts first and sends sorted arrays of keys and counts, cut by ranges of keys. The merged
arrays lie in the shared folder; workers map them into memory and look words up by binary
search, so that the model may be larger than a worker's memory.

A text's tokens are its words in lower case and one end. A pair's first part may be the
start of a text. With c(tuv) a triple's count, N(uv) the number of different first parts
before the pair uv (its count for pairs at the start of a text), N(v) the same for a word, a
dot for the sum over all words, and D discounts for counts of one, two, and three or more
(estimated from the counts' own counts for each order):

    p(v | tu) = (c(tuv) - D) / c(tu.) + (discounts taken from tu) / c(tu.) * p(v | u)
    p(v | u)  = (N(uv) - D) / N(u.) + (discounts taken from u) / N(u.) * p(v)
    p(v)      = (N(v) - D) / sum N + (discounts taken) / sum N / (words + 1)

A model of order 2 ends at pairs, and takes their counts for N(uv). Triples are kept as the
number of their first two words' pair and the third word, so all arrays have the same form.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm import scan
from loanlens.llm.language_id import held_out
from loanlens.llm.shared_files import map_array, put_array
from loanlens.llm.workers import ship_package
from loanlens.runtime import new_work_dir, write_table

#: Training text for each range of keys, which bounds what one task merges.
PART_BYTES = 48_000_000
_HELD = 6_000_000
#: Stands for all counts from here on in arrays of one byte a count.
_LARGE = 255
_END = np.uint64(0xFFFFFFFFFFFFFFFF)
_BLOBS = "part int, keys binary, counts binary"
#: What a range of pairs or triples tells the order ``below`` it, and in its first row about itself.
_SENT = f"below string, {_BLOBS}, own int, entries long, few array<long>"
_WORD = np.uint64(0xFFFFFFFF)  # also stands for an unknown word or pair


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of each one's counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _counted(rows: DataFrame, keys_of: Callable, part_of: Callable, merge: Callable, returns: str) -> DataFrame:
    """Count the keys that ``keys_of`` finds in texts, and give each range's sums to ``merge``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def blobs() -> Iterator[pa.RecordBatch]:
            keys, counts = _summed(np.concatenate([x[0] for x in held]), np.concatenate([x[1] for x in held]))
            parts = part_of(keys)
            edges = np.flatnonzero(np.append(True, parts[1:] != parts[:-1]))
            for a, b in zip(edges, np.append(edges[1:], len(keys))):
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([parts[a]], pa.int32()), "keys": [scan.squeeze(keys[a:b])],
                    "counts": [scan.squeeze(counts[a:b])]})

        for batch in batches:
            for part in scan.slices(batch.column(0)):
                held.append(np.unique(keys_of(part), return_counts=True))
                size += len(held[-1][0])
                if size > _HELD:
                    yield from blobs()
                    held, size = [], 0
        if size:
            yield from blobs()

    return _merged(rows.mapInArrow(count, _BLOBS), merge, returns)


def _merged(blobs: DataFrame, merge: Callable, returns: str) -> DataFrame:
    def add_up(group: pa.Table) -> pa.Table:
        part = group.column("part")[0].as_py()
        keys = np.concatenate([scan.unsqueeze(x.as_py(), np.uint64) for x in group.column("keys")])
        counts = np.concatenate([scan.unsqueeze(x.as_py(), np.int64) for x in group.column("counts")])
        return merge(part, *_summed(keys, counts))

    return blobs.groupBy("part").applyInArrow(add_up, returns)


def text_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' words, each text closed by the end token, and the n + 1 offsets."""
    words = scan.find_words(texts, scan.NOT_SPACE)
    return np.insert(words.hashes, words.first[1:], _END), words.first + np.arange(len(words.first))


@dataclass(frozen=True)
class Model:
    """Where the arrays lie, and the few numbers that hold for all of them."""

    folder: str
    parts: int
    first_word: tuple[int, ...]  # number of the first word of each range, and the number of words
    tokens: int
    places: int  # sum of N over all words
    discounts: tuple[tuple[float, float, float], ...]  # of single words, of pairs, of triples
    taken: float  # discounts taken from single words
    first_pair: tuple[int, ...] = ()  # as first_word, for pairs; only for triples

    @property
    def words(self) -> int:
        return self.first_word[-1]

    @lru_cache(maxsize=None)  # equal models share it, so arrays stay mapped from task to task
    def array(self, name: str, part: int) -> np.ndarray:
        return map_array(f"{self.folder}/{name}-{part:06d}.npy")

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word, -1 for unknown ones; ``hashes`` must be in order."""
        out = np.full(len(hashes), -1, np.int64)
        cut = np.searchsorted(_word_part(hashes, self.parts), np.arange(self.parts + 1))
        for k in np.flatnonzero(np.diff(cut)):
            keys, own = self.array("words", k), hashes[cut[k] : cut[k + 1]]
            at = np.searchsorted(keys, own)
            found = keys[np.minimum(at, len(keys) - 1)] == own if len(keys) else np.zeros(len(own), bool)
            out[cut[k] : cut[k + 1]] = np.where(found, at + self.first_word[k], -1)
        return out

    def of_words(self, name: str, numbers: np.ndarray) -> np.ndarray:
        """Counts kept for each word, for word numbers in order; 0 for unknown words."""
        return self._entries(partial(self.counts, name), numbers, self.first_word, np.int64)

    def last_words(self, pairs: np.ndarray) -> np.ndarray:
        """Number of the second word of each pair; the pairs' numbers must be in order."""
        return self._entries(lambda k, at: self.array("pairs", k)[at], pairs, self.first_pair, np.uint64) & _WORD

    def counts(self, name: str, part: int, at: np.ndarray) -> np.ndarray:
        """The counts at these places of what :func:`_put_small` stored for a range."""
        out = self.array(name, part)[at].astype(np.int64)
        large = np.flatnonzero(out == _LARGE)
        if len(large):
            places, values = self.array(f"{name}_large", part)
            out[large] = values[np.searchsorted(places, at[large])]
        return out

    @staticmethod
    def _entries(read: Callable, numbers: np.ndarray, first: tuple[int, ...], kind: type) -> np.ndarray:
        out = np.zeros(len(numbers), kind)
        cut = np.searchsorted(numbers, first)
        for k in np.flatnonzero(np.diff(cut)):
            out[cut[k] : cut[k + 1]] = read(k, numbers[cut[k] : cut[k + 1]] - first[k])
        return out

    def contexts(self, name: str) -> np.ndarray:
        """Number of the first context of each range of pairs or triples, and of contexts in all."""
        n = self.words + 1 if name == "pairs" else self.first_pair[-1]  # a text's start comes after all words
        return -(-np.arange(self.parts + 1) * n // self.parts)

    def part_of(self, name: str, keys: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.contexts(name), _context(keys), "right") - 1

    def found(self, name: str, keys: np.ndarray) -> Iterator[tuple[int, slice, np.ndarray, np.ndarray]]:
        """For keys in order: range, its slice of them, their places in its array, and whether they are there."""
        cut = np.searchsorted(_context(keys), self.contexts(name))
        for k in np.flatnonzero(np.diff(cut)):
            at, stored = slice(cut[k], cut[k + 1]), self.array(name, k)
            if len(stored):
                where = np.minimum(np.searchsorted(stored, keys[at]), len(stored) - 1)
                yield k, at, where, stored[where] == keys[at]


def _context(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(32)).astype(np.int64)


def _put_small(folder: str, name: str, part: int, counts: np.ndarray) -> None:
    """Store one range's counts in a byte each; places and values of the few large ones lie apart."""
    large = np.flatnonzero(counts >= _LARGE)
    put_array(f"{folder}/{name}-{part:06d}.npy", np.minimum(counts, _LARGE).astype(np.uint8))
    if len(large):
        put_array(f"{folder}/{name}_large-{part:06d}.npy", np.stack([large, counts[large]]))


def _put_counts(model: Model, name: str, part: int, keys: np.ndarray, counts: np.ndarray) -> None:
    """Store one range's counts, and for each context their sum and how many are one, two, and more."""
    first, end = model.contexts(name)[part : part + 2]
    _put_small(model.folder, f"{name}_counts", part, counts)
    for what, values in (("after", counts), ("once", counts == 1), ("twice", counts == 2), ("more", counts > 2)):
        sums = np.bincount(_context(keys) - first, values, minlength=end - first).astype(np.int64)
        _put_small(model.folder, f"{name}_{what}", part, sums)


def _sent(own: int, entries: int, few: np.ndarray, *lower: tuple[str, np.ndarray, np.ndarray, np.ndarray]) -> pa.Table:
    """Rows of :data:`_SENT` from (order below, keys in order, counts, each key's range)."""
    rows = []
    for below, keys, counts, parts in lower:
        edges = np.flatnonzero(np.append(True, parts[1:] != parts[:-1])) if len(parts) else []
        rows += [(below, parts[a], scan.squeeze(keys[a:b]), scan.squeeze(counts[a:b])) for a, b in zip(edges, [*edges[1:], len(keys)])]
    about = [(own, entries, few.tolist())] + [(None, None, None)] * (len(rows) - 1)
    kinds = [pa.string(), pa.int32(), pa.binary(), pa.binary(), pa.int32(), pa.int64(), pa.list_(pa.int64())]
    names = ["below", "part", "keys", "counts", "own", "entries", "few"]
    return pa.table([pa.array(x, t) for x, t in zip(zip(*(r + a for r, a in zip(rows, about))), kinds)], names)


def _word_part(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Range of a word's hash, in the order of the hashes."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _discounts(counts: np.ndarray) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts from how many entries occur once, twice, three and four times."""
    n = [float(x) for x in counts]
    if not all(n):
        return 0.5, 1.0, 1.5
    y = n[0] / (n[0] + 2 * n[1])
    return tuple(min(max(k + 1 - (k + 2) * y * n[k + 1] / n[k], 0.0), k + 1.0) for k in range(3))


def _taken(discounts, counts: np.ndarray) -> np.ndarray:
    return np.array([0.0, *discounts])[np.minimum(counts, 3)]


def _few(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def fit(docs: DataFrame, text_col: str = "text", part_bytes: int = PART_BYTES, order: int = 3) -> Model:
    """Count the words, pairs and (for order 3) triples of all rows of ``docs`` and store the model's arrays."""
    if order not in (2, 3):
        raise ValueError("order must be 2 or 3")
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.coalesce(text_col, F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, folder = int(size // part_bytes) + 1, new_work_dir(spark, "language-model")
    stats = "part int, entries long, total long, few array<long>"

    def row(part: int, entries: int, total: int, few: np.ndarray) -> pa.Table:
        return pa.table({"part": pa.array([part], pa.int32()), "entries": [entries], "total": [total], "few": [few.tolist()]})

    def store_words(part: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        put_array(f"{folder}/words-{part:06d}.npy", keys)
        _put_small(folder, "counts", part, counts)
        return row(part, len(keys), int(counts.sum()), _few(counts))

    words = _counted(rows, lambda t: text_tokens(t)[0], lambda k: _word_part(k, parts), store_words, stats).collect()
    entries = np.zeros(parts, np.int64)
    for r in words:  # one row for each range of keys
        entries[r.part] = r.entries
    first = np.concatenate([[0], np.cumsum(entries)])
    if first[-1] >= 2**32 - 1:
        raise ValueError("word numbers must fit in 32 bits")
    model = Model(folder, parts, tuple(first.tolist()), sum(r.total for r in words), 0, (), 0.0)
    for k in np.flatnonzero(entries == 0):
        put_array(f"{folder}/words-{k:06d}.npy", np.zeros(0, np.uint64))

    def store_pairs(part: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        put_array(f"{folder}/pairs-{part:06d}.npy", keys)
        if order == 2:
            _put_counts(model, "pairs", part, keys, counts)
        words, n = np.unique(keys & _WORD, return_counts=True)
        lower = [("words", words, n, np.searchsorted(first, words.astype(np.int64), "right") - 1)]
        if order == 3:  # nothing comes before a text's start, so no triple tells of these pairs
            begin = _context(keys) == model.words
            lower.append(("pairs", keys[begin], counts[begin], np.full(np.count_nonzero(begin), part)))
        return _sent(part, len(keys), _few(counts), *lower)

    def gathered(name: str, keys_of: Callable, store: Callable) -> tuple[DataFrame, np.ndarray, np.ndarray]:
        """What the ranges send, their numbers of entries, and the sum of their ``few``."""
        sent = write_table(_counted(rows, keys_of, lambda keys: model.part_of(name, keys), store, _SENT), new_work_dir(spark, name))
        size, few = np.zeros(parts, np.int64), np.zeros(4, np.int64)
        for r in sent.where("own is not null").select("own", "entries", "few").collect():
            size[r.own], few = r.entries, few + r.few
        for k in np.flatnonzero(size == 0):
            put_array(f"{folder}/{name}-{k:06d}.npy", np.zeros(0, np.uint64))
        return sent, size, few

    followed, size, pair_few = gathered("pairs", lambda texts: model_pairs(model, texts)[0], store_pairs)
    higher = [pair_few]
    if order == 3:
        if size.sum() >= 2**32 - 1:
            raise ValueError("pair numbers must fit in 32 bits")
        model = replace(model, first_pair=tuple(np.concatenate([[0], np.cumsum(size)]).tolist()))

        def triples_of(texts: pa.Array) -> np.ndarray:
            pairs, _, _, ends = model_pairs(model, texts)
            return np.delete(model_triples(model, pairs, ends), ends[:-1])

        def store_triples(part: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
            put_array(f"{folder}/triples-{part:06d}.npy", keys)
            _put_counts(model, "triples", part, keys, counts)
            pairs, n = np.unique(model.last_words(_context(keys)) << np.uint64(32) | keys & _WORD, return_counts=True)
            return _sent(part, len(keys), _few(counts), ("pairs", pairs, n, model.part_of("pairs", pairs)))

        def store_pair_places(part: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
            _put_counts(model, "pairs", part, keys, counts)
            return row(part, len(keys), int(counts.sum()), _few(counts))

        preceded, _, triple_few = gathered("triples", triples_of, store_triples)
        blobs = preceded.unionByName(followed).where("below = 'pairs'").select("part", "keys", "counts")
        found = _merged(blobs, store_pair_places, stats).collect()
        higher = [np.sum([r.few for r in found] or [[0] * 4], axis=0), triple_few]

    def store_places(part: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        dense = np.zeros(int(entries[part]), np.int64)
        dense[keys.astype(np.int64) - int(first[part])] = counts
        _put_small(folder, "places", part, dense)
        return row(part, len(keys), int(counts.sum()), np.append(_few(counts), np.count_nonzero(counts > 2)))

    places = _merged(followed.where("below = 'words'").select("part", "keys", "counts"), store_places, stats).collect()
    few = np.sum([r.few for r in places] or [[0] * 5], axis=0)
    single = _discounts(few[:4])
    taken = single[0] * few[0] + single[1] * few[1] + single[2] * few[4]
    return replace(model, places=sum(r.total for r in places), discounts=(single, *map(_discounts, higher)), taken=float(taken))


def model_pairs(model: Model, texts: pa.Array) -> tuple[np.ndarray, ...]:
    """(first word << 32 | word) for every token, the distinct words' numbers, each token's place
    among them, and the texts' offsets. Unknown words have the number 2**32 - 1 in pairs."""
    hashes, ends = text_tokens(texts)
    distinct, place = np.unique(hashes, return_inverse=True)
    numbers = model.numbers(distinct)
    word = np.where(numbers < 0, 2**32 - 1, numbers).astype(np.uint64)[place]
    before = np.empty_like(word)
    before[1:] = word[:-1]
    before[ends[:-1]] = model.words
    return before << np.uint64(32) | word, numbers, place, ends


def model_triples(model: Model, pairs: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """(number of the pair before << 32 | word) for every token, from the pairs of :func:`model_pairs`.
    The first token of a text has no pair before it; that and unknown pairs have the number 2**32 - 1."""
    order = np.argsort(pairs)
    number = np.full(len(pairs), _WORD)
    for k, at, where, known in model.found("pairs", pairs[order]):
        number[order[at][known]] = where[known] + model.first_pair[k]
    before = np.empty_like(pairs)
    before[1:] = number[:-1]
    before[ends[:-1]] = _WORD
    return before << np.uint64(32) | pairs & _WORD


def score_texts(texts: pa.Array, model: Model) -> pa.StructArray:
    """Tokens, known tokens, unigram score and model score (log10) of each text."""
    parts = [_score(part, model) for part in scan.slices(texts)]
    kinds = {"n_tokens": pa.int64(), "n_known": pa.int64(), "base_score": pa.float64(), "score": pa.float64()}
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate([p[k] for p in parts]) if parts else [], t) for k, t in enumerate(kinds.values())], list(kinds))


def _score(texts: pa.Array, model: Model) -> list[np.ndarray]:
    pairs, numbers, place, ends = model_pairs(model, texts)
    order = np.argsort(numbers, kind="stable")
    known = order[np.count_nonzero(numbers < 0) :]
    count, chance = np.zeros(len(numbers), np.int64), np.zeros(len(numbers), np.int64)
    count[known] = model.of_words("counts", numbers[known])
    chance[known] = model.of_words("places", numbers[known])
    base = np.log10((count + 0.1) / (model.tokens + 0.1 * (model.words + 1)))
    below = (chance - _taken(model.discounts[0], chance) + model.taken / (model.words + 1)) / max(model.places, 1)
    if not model.places:
        below = np.full(len(numbers), 1.0)

    p = _refined(model, "pairs", pairs, below[place], model.discounts[1])
    if model.first_pair:
        p = _refined(model, "triples", model_triples(model, pairs, ends), p, model.discounts[2])
    logs = np.log10(p)
    size = np.diff(ends)
    total = lambda values: np.add.reduceat(values, ends[:-1])
    return [size, total((count > 0)[place].astype(np.int64)), total(base[place]), total(logs)]


def _refined(model: Model, name: str, keys: np.ndarray, lower: np.ndarray, discounts: tuple[float, ...]) -> np.ndarray:
    """Each token's chance after its context, from its chance after the shorter one."""
    order = np.argsort(keys)
    keys, p = keys[order], lower[order]
    for k, at, where, known in model.found(name, keys):
        own = _context(keys[at]) - model.contexts(name)[k]
        seen = np.where(known, model.counts(f"{name}_counts", k, where), 0)
        after = model.counts(f"{name}_after", k, own)
        back = sum(d * model.counts(f"{name}_{what}", k, own) for d, what in zip(discounts, ("once", "twice", "more")))
        p[at] = np.where(after > 0, (seen - _taken(discounts, seen) + back * p[at]) / np.maximum(after, 1), p[at])
    out = np.empty(len(p))
    out[order] = p
    return out


def scored(spark: SparkSession, model: Model, text: str | Column = "text") -> Column:
    """Struct column (n_tokens, n_known, base_score, score) for a text column; null counts as empty."""
    ship_package(spark)

    def score(texts: pa.Array) -> pa.Array:
        return score_texts(texts, model)

    return F.arrow_udf(score, "n_tokens long, n_known long, base_score double, score double")(text)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model and unigram scores of all stored documents, learned from nine tenths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = fit(docs.where(~held_out(folds=10)))
    seen = docs.select("doc_id", held_out(folds=10).alias("held_out"), scored(spark, model).alias("s"))
    return seen.select("doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                       "s.base_score", "s.score")
