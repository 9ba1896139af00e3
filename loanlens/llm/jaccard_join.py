"""Find documents whose sets of five-word shingles overlap, exactly and without comparing all.

Two documents link when their sets' Jaccard similarity reaches a threshold. Documents with
equal sets form one class, and only classes are compared.

Shingles are put in one order, rare ones first. Linked sets share a shingle among the first
ones of each, so rare shingles there serve as keys. Frequent shingles make poor keys: a
document that runs into them extends its prefix until linked documents share several, and
files pairs of frequent shingles instead. Extending the prefix by the number of groups into
which those shingles fall makes sure that two shared ones meet in a group, so only pairs
inside a group are filed.

:mod:`loanlens.llm.set_links` compares the classes under one key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm import scan, set_links
from loanlens.llm.set_links import set_key, shingle_sets
from loanlens.llm.workers import ship_package
from loanlens.runtime import new_work_dir, write_table

#: Shingles in more classes than this are frequent ...
FREQUENT = 64
#: ... as far as they are among so many most frequent ones, which bounds what workers hold.
MAX_FREQUENT = 1 << 20
#: Levels of set sizes differ by the ratio of linked sets, but by no less than with this threshold.
MOST_PERCENT = 75
#: Text whose keys one task brings together.
PART_BYTES = 16_000_000
#: Shingles or keys that a task holds before it passes them on.
HELD = 2_000_000
_A, _B, _C = np.random.default_rng(5).integers(0, 2**63, 3, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _need(n: int, percent: int) -> int:
    """Shingles that a set of n shares with any linked one, at least."""
    return -(-n * percent // 100)


def keys_of(shingles: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """Keys such that any two linked sets have one in common."""
    n, need = len(shingles), _need(len(shingles), percent)
    rare, often = shingles[~frequent], shingles[frequent]
    if len(rare) > n - need:
        return rare[: n - need + 1]
    out, spare = [rare], len(often) - need
    if spare < 0:  # without a rare one in common, too few are left to link
        return rare
    ratio = 100 / min(percent, MOST_PERCENT)
    here = int(np.log(n) / np.log(ratio) + 1e-9)
    for level in (here, here + 1):  # linked sets differ by one level at most
        least, mark = ratio**level, np.uint64(level * int(_C) % 2**64)
        # linked sets share more frequent shingles than there are groups: a quarter of the level at 75 percent
        groups = int(least * percent**2 / 22500)
        if groups < 2:
            out.append(scan.mix(often[: spare + 1] + mark))
            continue
        first = often[: spare + groups + 1]
        group = (first >> np.uint64(20)) % np.uint64(groups)
        order = np.argsort(group, kind="stable")
        first, group = first[order], group[order]
        for step in range(1, len(first)):
            same = group[step:] == group[:-step]
            if not same.any():
                break
            out.append(scan.mix(first[:-step][same] * _A + first[step:][same] * _B + mark))
    return np.concatenate(out)


def _classes(texts: pa.Array, seen: set[int]) -> Iterator[tuple[int, np.ndarray]]:
    """(class, shingles) of the texts whose class isn't in ``seen`` yet."""
    for part in scan.slices(texts):
        for shingles in shingle_sets(part):
            if len(shingles) and (key := set_key(shingles)) not in seen:
                seen.add(key)
                yield key, shingles


def _frequent_shingles(texts: DataFrame) -> np.ndarray:
    """Sorted hashes of frequent shingles, from counts over all texts.

    A machine reports what occurs in two of its classes; a shingle is thus missed at most
    once for each task. That only costs time: any choice of frequent ones finds all links.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, held, size = set(), [], 0

        def report() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(keys[n > 1].view(np.int64)), pa.array(n[n > 1])], ["shingle", "n"])

        for batch in batches:
            for _, shingles in _classes(batch.column(0), seen):
                held.append(shingles)
                size += len(shingles)
                if size > HELD:
                    yield report()
                    held, size = [], 0
        if size:
            yield report()

    counts = texts.mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    most = counts.where(F.col("n") > FREQUENT).orderBy(F.desc("n"), "shingle").limit(MAX_FREQUENT).select("shingle")
    return np.sort(most.toArrow().column(0).to_numpy().astype(np.int64).view(np.uint64))


def _shared_keys(texts: DataFrame, percent: int) -> DataFrame:
    """Written rows (list, class, n): the classes with a key in common, equal lists once.

    ``n`` is the class's number of shingles.
    """
    spark = texts.sparkSession
    shared = spark.sparkContext.broadcast(_frequent_shingles(texts))
    parts = int((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES) + 1

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, seen = shared.value, set()
        held: list[tuple[int, int, np.ndarray]] = []

        def blobs() -> Iterator[pa.RecordBatch]:
            keys = np.concatenate([x[2] for x in held])
            owner = np.repeat(np.arange(len(held), dtype=np.uint32), [len(x[2]) for x in held])
            order = np.argsort(keys)
            keys, owner = keys[order], owner[order]
            part = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
            cut = np.searchsorted(part, np.arange(parts + 1))
            classes = np.array([x[:2] for x in held], np.int64)
            for k in np.flatnonzero(np.diff(cut)):
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([k], pa.int32()), "keys": [scan.squeeze(keys[cut[k] : cut[k + 1]])],
                    "owner": [scan.squeeze(owner[cut[k] : cut[k + 1]])], "classes": [classes.tobytes()]})

        size = 0
        for batch in batches:
            for key, shingles in _classes(batch.column(0), seen):
                at = np.minimum(np.searchsorted(frequent, shingles), max(len(frequent) - 1, 0))
                often = frequent[at] == shingles if len(frequent) else np.zeros(len(shingles), bool)
                held.append((key, len(shingles), np.unique(keys_of(shingles, often, percent))))
                size += len(held[-1][2])
                if size > HELD:
                    yield from blobs()
                    held, size = [], 0
        if held:
            yield from blobs()

    def gather(group: pa.Table) -> pa.Table:
        keys, names, sizes = [], [], []
        for k in range(len(group)):
            classes = np.frombuffer(group.column("classes")[k].as_py(), np.int64).reshape(-1, 2)
            owner = scan.unsqueeze(group.column("owner")[k].as_py(), np.uint32)
            keys.append(scan.unsqueeze(group.column("keys")[k].as_py(), np.uint64))
            names.append(classes[owner, 0])
            sizes.append(classes[owner, 1])
        keys, names, sizes = map(np.concatenate, (keys, names, sizes))
        twice = scan.repeated(keys)
        keys, names, sizes = keys[twice], names[twice], sizes[twice]
        order = np.lexsort((names, keys))
        keys, names, sizes = keys[order], names[order], sizes[order]
        new = np.append(True, (keys[1:] != keys[:-1]) | (names[1:] != names[:-1]))[: len(keys)]
        keys, names, sizes = keys[new], names[new], sizes[new]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        length = np.diff(np.append(starts, len(keys)))
        # near copies share many keys; the same list of classes is kept once
        marks = np.add.reduceat(scan.mix(names.view(np.uint64)), starts) if len(starts) else np.zeros(0, np.uint64)
        _, one = np.unique(marks, return_index=True)
        keep = np.zeros(len(starts), bool)
        keep[one] = True
        keep = np.repeat(keep & (length > 1), length)
        return pa.table({"list": np.repeat(marks.view(np.int64), length)[keep], "class": names[keep], "n": sizes[keep]})

    lists = texts.mapInArrow(emit, "part int, keys binary, owner binary, classes binary")
    found = lists.groupBy("part").applyInArrow(gather, "list long, class long, n long")
    return write_table(found, new_work_dir(spark, "shared-keys"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Documents link when 100 * shared shingles >= ``percent`` * all their shingles. A
    component is named by its smallest document id. A text without words, or null, has no
    shingles and is its own component. Repeated rows give repeated results.
    """
    ship_package(docs.sparkSession)
    texts = set_links.shingled(docs, id_col, text_col)
    lists = _shared_keys(texts.docs.select("text"), percent)
    first = lists.groupBy("list").agg(F.min(F.struct("class", "n")).alias("f")).select(
        "list", F.col("f.class").alias("a"), F.col("f.n").alias("m"))
    # near copies have many lists that differ little; those with the same first class become one group
    first = write_table(first, new_work_dir(docs.sparkSession, "first-classes"))
    return set_links.components(texts, lists.join(first, "list").select("a", "m", "class", "n"), percent)


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of all stored documents by five-word shingles and a similarity of 0.75."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
