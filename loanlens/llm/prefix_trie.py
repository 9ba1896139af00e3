"""The tree of shared beginnings of conversations, with totals for every beginning.

Conversations that start with the same turns share a path from the root. For training or
serving, the tree tells how often each beginning occurs and how much text is saved by handling
it once.

A beginning is known by a checksum of its turns, so texts are read once and never compared or
moved. Totals over everything below a node can't be had by walking up level by level, since
conversations may be very long; they come from a centroid decomposition. A component of the tree
is split at the node that leaves no part with more than half of its turns. The total of what
hangs there is added to the nodes between it and the component's top, and the parts are split in
turn. Spark does this for large components, of which there are fewer each time; a component of
bounded size is finished inside a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.workers import ship_package
from loanlens.operators.ranking import ranked
from loanlens.runtime import checked_broadcast, new_work_dir, write_table

#: Nodes of a component that one task splits further by itself.
PIECE_NODES = 10_000
#: Conversation ids that are written out as text at a time.
IDS_AT_ONCE = 100_000
#: Name of the beginning without turns: depth and checksum sums are 0.
ROOT = hashlib.md5(b"0,0,0,0,0").digest()


def _beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Written (conv, depth, node, parent, chars, length): each conversation's way down from the root."""
    both = (F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    marked = turns.where("conv is not null").select(
        "conv", "turn", F.xxhash64(F.lit(1), *both).alias("h"), F.xxhash64(F.lit(2), *both).alias("g"),
        F.length(both[1]).cast("long").alias("chars"))
    placed = ranked(marked, [F.col("turn").asc_nulls_first(), "h", "g"], ["conv"], rank_col="place")
    # 128 bits for each turn and its place; sums of 32 bits at a time can't overflow
    one, two = F.xxhash64("place", "h", "g"), F.xxhash64("g", "h", "place")
    low = F.lit((1 << 32) - 1)
    placed = placed.select("conv", "place", "chars", F.shiftrightunsigned(one, 32).alias("s0"), one.bitwiseAND(low).alias("s1"),
                           F.shiftrightunsigned(two, 32).alias("s2"), two.bitwiseAND(low).alias("s3"))
    sums = [f"s{k}" for k in range(4)]
    name = lambda depth, parts: F.unhex(F.md5(F.concat_ws(",", depth, *parts)))  # gives ROOT for no turns
    down = ranked(placed, ["place"], ["conv"], sums=sums, rank_col="_place").select(
        "conv", (F.col("place") + 1).alias("depth"), name(F.col("place") + 1, [F.col(f"cum_{s}") for s in sums]).alias("node"),
        name(F.col("place"), [F.col(f"cum_{s}") - F.col(s) for s in sums]).alias("parent"), "chars")
    zero = F.lit(0).cast("long")
    start = conversations.where("conv is not null").unionByName(placed.select("conv")).distinct().select(
        "conv", zero.alias("depth"), name(zero, [zero] * 4).alias("node"), F.lit(None).cast("binary").alias("parent"), zero.alias("chars"))
    spark = turns.sparkSession
    steps = write_table(start.unionByName(down), new_work_dir(spark, "beginnings"))
    lengths = steps.groupBy("conv").agg(F.max("depth").alias("length"))
    return write_table(steps.join(lengths, "conv"), new_work_dir(spark, "beginnings"))


def piece_totals(parents: Sequence[int], values: np.ndarray) -> np.ndarray:
    """Sum of ``values`` (node, value) over all nodes below each one and itself.

    ``parents`` holds each node's parent, which comes before it, or -1.
    """
    totals = np.zeros_like(values)
    size, home = [0] * len(parents), [-1] * len(parents)
    tops: dict[int, list[int]] = {}
    for i, p in enumerate(parents):
        home[i] = home[p] if p >= 0 else i
        tops.setdefault(home[i], []).append(i)
    left = list(tops.values())
    while left:
        part = left.pop()
        for i in part:
            size[i] = 1
        for i in reversed(part[1:]):
            size[parents[i]] += size[i]
        way = [i for i in part if 2 * size[i] >= len(part)]  # from the top to the centroid
        centre = way[-1]
        parts: dict[int, list[int]] = {}
        for i in part:
            if i != centre:
                home[i] = i if parents[i] == centre or i == part[0] else home[parents[i]]
                parts.setdefault(home[i], []).append(i)
        above = parts.pop(part[0], None) if centre != part[0] else None
        below = [centre, *(i for nodes in parts.values() for i in nodes)]
        totals[way] += values[below].sum(axis=0)
        left += parts.values()
        if above:
            left.append(above)
    return totals


def _finished(pieces: DataFrame, values: list[str]) -> DataFrame:
    """(node, totals) of components that fit into a task."""

    def finish(rows: pa.Table) -> pa.RecordBatch:
        nodes = rows.column("node").to_pylist()
        place = {node: i for i, node in enumerate(nodes)}
        # a parent that has been split off isn't here
        parents = [place.get(p, -1) for p in rows.column("parent").to_pylist()]
        own, more = (np.stack([rows.column(prefix + v).to_numpy() for v in values], axis=1) for prefix in ("", "more_"))
        totals = piece_totals(parents, own) + more
        return pa.RecordBatch.from_arrays([rows.column("node").combine_chunks(), *map(pa.array, totals.T)], ["node", *values])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            # whole components only: the last one of a batch may go on in the next
            last = batch.column("component")[-1]
            at = len(batch)
            while at and batch.column("component")[at - 1] == last:
                at -= 1
            if held and (at or held[-1].column("component")[-1] != last):
                yield finish(pa.Table.from_batches([*held, batch.slice(0, at)]))
                held = []
            elif at:
                yield finish(pa.Table.from_batches([batch.slice(0, at)]))
            held.append(batch.slice(at))
        if held:
            yield finish(pa.Table.from_batches(held))

    columns = ["component", "node", "parent", *values, *(f"more_{v}" for v in values)]
    dealt = pieces.repartition("component").sortWithinPartitions("component", "depth").select(*columns)
    return dealt.mapInArrow(run, "node binary, " + ", ".join(f"{v} long" for v in values))


def subtree_totals(nodes: DataFrame, steps: DataFrame, values: list[str]) -> DataFrame:
    """(node, totals): each of the ``values`` summed over a node and all below it.

    ``nodes`` has (node, parent, conv, depth, weight, values); ``conv`` is one conversation through
    the node and ``weight`` the turns of all conversations from there on. ``steps`` has every
    conversation's way down: (conv, node, parent).
    """
    spark = nodes.sparkSession
    left = nodes.withColumns({"component": F.lit(ROOT), **{f"more_{v}": F.lit(0).cast("long") for v in values}})
    done = []
    while True:
        left = write_table(left, new_work_dir(spark, "components-left"))
        sizes = left.groupBy("component").agg(F.count(F.lit(1)).alias("nodes"), F.max("weight").alias("all"))
        large = write_table(sizes.where(F.col("nodes") > PIECE_NODES).select("component", "all"), new_work_dir(spark, "large-components"))
        done.append(_finished(left.join(checked_broadcast(large), "component", "left_anti"), values))
        if large.isEmpty():
            break
        split = left.join(checked_broadcast(large), "component")
        # two nodes with half of the turns each can only lie on one way down, which ends at the centroid
        centres = write_table(split.where(2 * F.col("weight") >= F.col("all")).groupBy("component").agg(
            F.min_by(F.struct("node", "weight"), "weight").alias("c")).select(
            "component", F.col("c.node").alias("centre"), F.col("c.weight").alias("cut")), new_work_dir(spark, "centroids"))
        small = checked_broadcast(centres)
        below = steps.join(small, steps["parent"] == small["centre"]).select(
            F.col("conv").alias("_conv"), F.col("component").alias("_component"), F.col("node").alias("part"))
        split = split.join(small, "component").join(
            below, (F.col("conv") == F.col("_conv")) & (F.col("component") == F.col("_component")), "left").drop("_conv", "_component")
        is_centre, on_way = F.col("node") == F.col("centre"), 2 * F.col("weight") >= F.col("all")
        # a conversation that passes the centroid also passes the nodes above it, which stay above
        split = write_table(split.withColumn("part", F.when(~on_way, F.col("part"))).withColumn("on_way", on_way).withColumn(
            "is_centre", is_centre), new_work_dir(spark, "split-components"))
        hanging = split.where("is_centre or part is not null").groupBy("component").agg(*(F.sum(v).alias(f"_{v}") for v in values))
        split = split.join(checked_broadcast(hanging), "component").withColumns(
            {f"more_{v}": F.col(f"more_{v}") + F.when(F.col("on_way"), F.col(f"_{v}")).otherwise(0) for v in values})
        done.append(split.where("is_centre").select("node", *(F.col(f"more_{v}").alias(v) for v in values)))
        left = split.where("not is_centre").withColumn("weight", F.col("weight") - F.when(F.col("on_way"), F.col("cut")).otherwise(0)).withColumn(
            "component", F.coalesce("part", "component")).select(*left.columns)
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return write_table(out, new_work_dir(spark, "subtree-totals"))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, int, list]]:
    """(node, first id, entries) of equal neighbours in column 0, in pieces of bounded length."""
    node, first, held = None, None, []
    for batch in batches:
        for key, conv, entry in zip(*(batch.column(k).to_pylist() for k in (0, 1, batch.num_columns - 1))):
            if held and (key != node or len(held) == IDS_AT_ONCE):
                yield node, first, held
                held = []
            if not held:
                node, first = key, conv
            held.append(entry)
    if held:
        yield node, first, held


def _end_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256) for the (node, conv) of conversations that end there, by ascending ids.

    A digest needs all ids of a node in one order. They are sorted and written out as text in many
    tasks; only those few long texts of a node come together, one after the other.
    """

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for node, first, ids in _runs(batches):
            rows.append((node, first, ",".join(map(str, ids))))
            if len(rows) == 10_000 or len(ids) > 1000:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), ["node", "first", "ids"])
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), ["node", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state, rows = None, None, []
        for batch in batches:
            for key, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if key == node:
                    state.update(b",")
                else:
                    if node is not None:
                        rows.append((node, state.hexdigest()))
                    node, state = key, hashlib.sha256()
                state.update(ids.encode())
            if len(rows) > 10_000:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), ["node", "ends_sha256"])
                rows = []
        if node is not None:
            rows.append((node, state.hexdigest()))
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), ["node", "ends_sha256"])

    written = ends.select("node", "conv").repartitionByRange("node", "conv").sortWithinPartitions("node", "conv").mapInArrow(
        texts, "node binary, first long, ids string")
    return written.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one included.

    (conv_id, depth) name a beginning by its smallest conversation and its number of turns; the
    same of its parent is parent_conv_id at the depth above, null for the root. n_convs counts the
    conversations that start so, n_children the beginnings that are one turn longer, n_leaves those
    below or at the node that nothing continues. saved_tokens sums, over the same nodes, the
    characters of the last turn times the conversations beyond the first. ends_sha256 is the
    digest of the comma-joined ids of the conversations that end here, in ascending order.

    Turns are ordered by their number, null first; those with equal numbers in an order that
    depends on their contents alone. A null role or text is an empty one, and repeated rows are
    repeated turns. Turns without a conversation id are left out. ``conversations`` may name more
    ids, which then count although they have no turn. Without any conversation there is no row.
    """
    spark = turns.sparkSession
    ship_package(spark)
    given = turns.select(*(F.col(c).alias(n) for c, n in ((id_col, "conv"), (turn_col, "turn"), (role_col, "role"), (text_col, "text"))))
    ids = given.select("conv") if conversations is None else conversations.select(F.col(id_col).alias("conv"))
    steps = _beginnings(given, ids)
    nodes = write_table(steps.groupBy("node").agg(
        F.min("conv").alias("conv"), F.min("depth").alias("depth"), F.min("parent").alias("parent"), F.count(F.lit(1)).alias("n_convs"),
        F.max("chars").alias("chars"), F.sum(F.col("length") - F.col("depth") + 1).alias("weight"),
        F.max(F.col("length") > F.col("depth")).alias("goes_on")), new_work_dir(spark, "trie-nodes"))
    valued = nodes.select("node", "parent", "conv", "depth", "weight", F.when(F.col("goes_on"), 0).otherwise(1).cast("long").alias("n_leaves"),
                          ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"))
    totals = subtree_totals(valued, steps.select("conv", "node", "parent"), ["n_leaves", "saved_tokens"])

    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children")).where("node is not null")
    ends = _end_digests(steps.where("depth = length"))
    named = nodes.join(totals, "node").join(children, "node", "left").join(ends, "node", "left")
    inner = children.join(nodes, "node").select(F.col("node").alias("_parent"), F.col("conv").alias("parent_conv_id"))
    return named.join(inner, F.col("parent") == F.col("_parent"), "left").select(
        F.col("conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
