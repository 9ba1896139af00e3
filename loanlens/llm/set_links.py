"""Link texts whose sets of five-word shingles overlap enough, given groups that share a key.

Searches such as :mod:`loanlens.llm.jaccard_join` and :mod:`loanlens.llm.minhash` find keys
that similar texts have in common. This module does what follows for all of them: it keeps
texts with equal sets as one class, compares the classes under one key, and names the
components of the links.

A group is first compared with one of its classes, which joins most near copies. Only classes
outside the group's main component then meet the rest, block by block: small bit marks rule
out most of them, and the texts of the others are compared exactly inside a task. A task
passes on no more links than it takes to join its components, so what a group sends through
Spark grows with its classes and not with their pairs, and no link between two components is
missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm import scan
from loanlens.operators.graph import connected_components
from loanlens.runtime import checked_broadcast, new_work_dir, write_table

SHINGLE_WORDS = 5
#: Classes, and shingles of theirs, in one block of a group.
BLOCK_CLASSES, BLOCK_SHINGLES = 1000, 1_000_000
#: Cells of the table of sets and shingles that a task fills at a time.
TABLE_CELLS = 4_000_000
_A = np.random.default_rng(5).integers(0, 2**63, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    out = []
    for part in scan.slices(texts):
        words = scan.find_words(part, scan.NOT_SPACE)
        _, runs = words.windows(size)
        count = np.maximum(words.counts - size + 1, 0)
        ends = np.cumsum(count)
        for k, (a, b, n) in enumerate(zip((ends - count).tolist(), ends.tolist(), words.counts.tolist())):
            if b > a:
                own = np.sort(runs[a:b])
                out.append(own[np.append(True, own[1:] != own[:-1])])
            else:
                out.append(scan.run_hashes_at(words.hashes, words.first[k : k + 1], n) if n else runs[:0])
    return out


def set_key(shingles: np.ndarray) -> int:
    """Number that equal sets share."""
    total = scan.mix(np.array([np.sum(shingles * _A, dtype=np.uint64) + np.uint64(len(shingles))], np.uint64))
    return int(total.view(np.int64)[0])


def bit_marks(shingles: np.ndarray) -> bytes:
    """Bits that the shingles' hashes set, at least four bits for each shingle."""
    bits = np.zeros(max(64, 1 << (4 * len(shingles) - 1).bit_length()), np.uint8)
    bits[(shingles >> np.uint64(8)) & np.uint64(len(bits) - 1)] = 1
    return np.packbits(bits).tobytes()


def may_link(n: int, m: int, a: bytes, b: bytes, percent: int) -> bool:
    """Whether sets of ``n`` and ``m`` shingles with these marks could link.

    Each bit that only one set has stands for a shingle that the other lacks.
    """
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    size = min(len(x), len(y))
    x, y = (np.bitwise_or.reduce(v.reshape(-1, size), axis=0) for v in (x, y))
    common = min(n - int(np.bitwise_count(x & ~y).sum()), m - int(np.bitwise_count(y & ~x).sum()))
    return 100 * common >= percent * (n + m - common)


def likely_pairs(sizes: np.ndarray, marks: list[bytes], groups: np.ndarray, sides: np.ndarray | None,
                 percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of sets in different groups that :func:`may_link` lets pass, each pair once.

    With ``sides``, only sets on different sides are compared.
    """
    widths = np.array([len(m) for m in marks])
    out = [np.zeros((2, 0), np.int64)]
    for width in np.unique(widths):
        left, right = np.flatnonzero(widths == width), np.flatnonzero(widths >= width)
        bits = np.stack([np.bitwise_or.reduce(np.frombuffer(marks[k], np.uint64).reshape(-1, width // 8), axis=0)
                         for k in right])
        own = bits[np.searchsorted(right, left)]
        step = max(1, 4_000_000 // bits.nbytes)
        for at in range(0, len(left), step):
            i, x = left[at : at + step, None], own[at : at + step, None]
            wanted = (groups[i] != groups[right]) & ((widths[right] > width) | (right > i))
            if sides is not None:
                wanted &= sides[i] != sides[right]
            if not wanted.any():
                continue
            n, m = sizes[i], sizes[right]
            common = np.minimum(n - np.bitwise_count(x & ~bits).sum(axis=2, dtype=np.int64),
                                m - np.bitwise_count(bits & ~x).sum(axis=2, dtype=np.int64))
            a, b = np.nonzero(wanted & (100 * common >= percent * (n + m - common)))
            out.append(np.stack([i[a, 0], right[b]]))
    return tuple(np.concatenate(out, axis=1))


def _likely(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of classes that their marks can't rule out."""

    def possible(n: pa.Array, m: pa.Array, a: pa.Array, b: pa.Array) -> pa.Array:
        rows = zip(n.to_pylist(), m.to_pylist(), a.to_pylist(), b.to_pylist())
        return pa.array([may_link(*row, percent) for row in rows], pa.bool_())

    # marks are a small part of a text's size and settle most pairs
    marked = (pairs.join(classes.select(F.col("class").alias("a"), F.col("n").alias("n_a"), F.col("marks").alias("marks_a")), "a")
              .join(classes.select(F.col("class").alias("b"), F.col("n").alias("n_b"), F.col("marks").alias("marks_b")), "b"))
    return marked.where(F.arrow_udf(possible, "boolean")("n_a", "n_b", "marks_a", "marks_b")).select("a", "b")


def _texts(wanted: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """Written (class, text): one text of each of the ``wanted`` classes."""
    ids = checked_broadcast(classes.join(wanted, "class").select("class", F.col("doc_id").alias("_id")), 2_000_000)
    texts = docs.join(ids, docs["doc_id"] == F.col("_id")).select("class", "text").dropDuplicates(["class"])
    return write_table(texts, new_work_dir(docs.sparkSession, "compared-texts"))


def _linked(pairs: DataFrame, classes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Written pairs (a, b) of classes that truly reach the threshold, by their texts."""
    spark = docs.sparkSession
    pairs = write_table(pairs, new_work_dir(spark, "likely-pairs"))
    ends = pairs.select(F.col("a").alias("class")).unionByName(pairs.select(F.col("b").alias("class"))).distinct()
    texts = _texts(ends, classes, docs)
    both = (pairs.join(texts.select(F.col("class").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("class").alias("b"), F.col("text").alias("text_b")), "b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                left, right = (pc.dictionary_encode(batch.column(k)) for k in (2, 3))
                a, b = shingle_sets(left.dictionary), shingle_sets(right.dictionary)
                keep = []
                for i, j in zip(left.indices.to_pylist(), right.indices.to_pylist()):
                    x, y = (a[i], b[j]) if len(a[i]) <= len(b[j]) else (b[j], a[i])
                    common = np.count_nonzero(y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x)
                    keep.append(100 * common >= percent * (len(x) + len(y) - common))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(k).filter(pa.array(keep, pa.bool_())) for k in (0, 1)], ["a", "b"])

    found = both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")
    return write_table(found, new_work_dir(spark, "links"))


def exact_joins(sets: list[np.ndarray], components: np.ndarray, sides: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between sets on different sides that join all components which such links connect.

    No more links are returned than it takes to join them. Each set is compared with every one
    of the other side, by the whole sets.
    """
    sizes = np.array([len(x) for x in sets])
    shingles, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = count[column] > 1
    column, owner = column[shared], owner[shared]
    order = np.argsort(column, kind="stable")
    _, column = np.unique(column[order], return_inverse=True)
    owner = owner[order]
    left, right = np.flatnonzero(sides == 0), np.flatnonzero(sides == 1)
    common = np.zeros((len(left), len(right)), np.float32)
    width = max(1, TABLE_CELLS // len(sets))
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [at, at + width])
        table = np.zeros((len(sets), width), np.float32)
        table[owner[a:b], column[a:b] - at] = 1
        common += table[left] @ table[right].T
    common = common.astype(np.int64)
    linked = 100 * common >= percent * (sizes[left, None] + sizes[right] - common)
    _, home = np.unique(components, return_inverse=True)
    out = []
    for i, row in zip(left, linked):
        near = right[row]
        met, first = np.unique(home[near], return_index=True)
        for component, j in zip(met, near[first]):
            if component != home[i]:
                out.append((int(i), int(j)))
        home[np.isin(home, met)] = home[i]
    return out


def _cells(member: DataFrame) -> DataFrame:
    """Deal groups out in cells of bounded size, so that components meet.

    ``member`` has (group, class, component, n). Classes outside a group's largest
    component form its rows (side 0), all of its classes its columns (side 1), and each block of
    rows meets each block of columns in one cell. Groups of one component are left out.
    """
    parts = member.groupBy("group", "component").agg(F.count(F.lit(1)).alias("size"), F.sum("n").alias("weight"))
    blocks = lambda size, weight: F.ceil(F.greatest(size / BLOCK_CLASSES, weight / BLOCK_SHINGLES))
    mixed = parts.groupBy("group").agg(
        F.max_by("component", F.struct("size", "component")).alias("main"), F.count(F.lit(1)).alias("components"),
        blocks(F.sum("size") - F.max("size"), F.sum("weight") - F.max_by("weight", F.struct("size", "component"))).alias("rows"),
        blocks(F.sum("size"), F.sum("weight")).alias("columns")).where("components > 1").drop("components")
    dealt = member.join(checked_broadcast(mixed), "group").withColumn("_deal", F.xxhash64("class", "group"))
    numbers = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    rest = dealt.where("component != main").withColumn("side", F.lit(0)).withColumn(
        "row", F.pmod("_deal", "rows")).withColumn("column", numbers("columns"))
    every = dealt.withColumn("side", F.lit(1)).withColumn("column", F.pmod("_deal", "columns")).withColumn("row", numbers("rows"))
    return rest.unionByName(every).drop("_deal", "rows", "columns", "main")


def _in_cells(cells: DataFrame, payloads: DataFrame, compare: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """``compare`` applied to each whole cell, with (group, row, column, side, class, component, n, payload).

    ``payloads`` has (class, payload).
    """
    names = ["group", "row", "column"]
    whole = cells.join(payloads, "class").select(*names, "side", "class", "component", "n", payloads.columns[1])
    dealt = whole.repartition(*names).sortWithinPartitions(*names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            keys = np.stack([batch.column(k).to_numpy() for k in range(3)], axis=1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if held and tuple(keys[a]) != last:
                    yield compare(pa.concat_batches(held))
                    held = []
                last = tuple(keys[a])
                held.append(batch.slice(a, b - a))
        if held:
            yield compare(pa.concat_batches(held))

    return dealt.mapInArrow(run, schema)


def _joins_across(member: DataFrame, classes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Written links (a, b) that join components of ``member`` (group, class, component, n) which share a group."""
    spark = docs.sparkSession

    def possible(cell: pa.RecordBatch) -> pa.RecordBatch:
        side, component, n = (cell.column(k).to_numpy() for k in (3, 5, 6))
        i, j = likely_pairs(n, cell.column(7).to_pylist(), component, side, percent)
        return cell.select(["group", "class", "component", "n"]).take(pa.array(np.unique(np.concatenate([i, j]))))

    marks = classes.select("class", "marks")
    near = _in_cells(_cells(member), marks, possible, "group long, class long, component long, n long").distinct()
    near = write_table(near, new_work_dir(spark, "unruled-classes"))
    texts = _texts(near.select("class").distinct(), classes, docs)

    def join(cell: pa.RecordBatch) -> pa.RecordBatch:
        side, name, component = (cell.column(k).to_numpy() for k in (3, 4, 5))
        found = exact_joins(shingle_sets(cell.column(7)), component, side, percent)
        pairs = np.array([(name[i], name[j]) for i, j in found], np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    # groups that are left with the same classes would only repeat each other's comparisons
    alike = near.groupBy("group").agg(F.bit_xor(F.xxhash64("class")).alias("x"), F.count(F.lit(1)).alias("size"))
    once = alike.groupBy("x", "size").agg(F.min("group").alias("group")).select("group")
    found = _in_cells(_cells(near.join(once, "group", "left_semi")), texts, join, "a long, b long")
    return write_table(found, new_work_dir(spark, "joins-across"))


@dataclass
class ShingledTexts:
    """Documents with what their shingle sets need to be compared."""

    docs: DataFrame  # (doc_id, text)
    sets: DataFrame  # (doc_id, n, class): number of shingles, and the class of equal sets
    classes: DataFrame  # (class, doc_id, n, marks): one document for each class


def shingled(docs: DataFrame, id_col: str, text_col: str, extra: Callable[[np.ndarray], np.ndarray] | None = None) -> ShingledTexts:
    """Written shingle sets of all texts. ``extra`` gives more numbers for each set, kept with its class."""
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def digest(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts)
        each = lambda f, kind: pa.array([f(x) if len(x) else None for x in sets], kind)
        fields = {"n": pa.array([len(x) for x in sets], pa.int64()), "class": each(set_key, pa.int64()), "marks": each(bit_marks, pa.binary())}
        if extra:
            fields["extra"] = each(extra, pa.list_(pa.int64()))
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    kind = "n long, class long, marks binary" + (", extra array<long>" if extra else "")
    sets = docs.select("doc_id", F.arrow_udf(digest, kind)("text").alias("s")).select("doc_id", "s.*")
    sets = write_table(sets, new_work_dir(spark, "shingle-sets"))
    classes = sets.where("class is not null").groupBy("class").agg(
        F.min("doc_id").alias("doc_id"), *(F.any_value(c).alias(c) for c in sets.columns[1:] if c != "class"))
    return ShingledTexts(docs, sets, write_table(classes, new_work_dir(spark, "classes")))


def components(texts: ShingledTexts, groups: DataFrame, percent: int) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    ``groups`` has (a, m, class, n): classes that may link stand under one ``a``, the first of them,
    which is a member of its own group; ``m`` and ``n`` are their numbers of shingles. A component is named by its smallest document id. Texts
    without shingles are their own components.
    """
    docs, sets, classes = texts.docs, texts.sets, texts.classes
    spark = docs.sparkSession
    groups = write_table(groups.distinct(), new_work_dir(spark, "groups"))
    near = F.least("n", "m") * 100 >= F.greatest("n", "m") * percent
    tried = groups.where((F.col("class") != F.col("a")) & near).select("a", F.col("class").alias("b"))
    links = _linked(_likely(tried, classes, percent), classes, docs, percent)

    joined = connected_components(links)
    member = groups.join(joined, groups["class"] == joined["node"], "left").select(
        F.col("a").alias("group"), "class", "n", F.coalesce("component", "class").alias("component"))
    # a group of two is settled by now
    larger = groups.groupBy(F.col("a").alias("group")).agg(F.count(F.lit(1)).alias("size")).where("size > 2").select("group")
    member = write_table(member.join(larger, "group", "left_semi"), new_work_dir(spark, "members"))
    links = links.unionByName(_joins_across(member, classes, docs, percent))

    named = classes.join(connected_components(links), classes["class"] == F.col("node"), "left").select(
        "class", "doc_id", F.coalesce("component", "class").alias("component"))
    named = write_table(named, new_work_dir(spark, "named-classes"))
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    ids = write_table(named.join(least, "component").select(F.col("class").alias("_class"), "component_id"),
                      new_work_dir(spark, "component-ids"))
    return sets.join(ids, sets["class"] == ids["_class"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
