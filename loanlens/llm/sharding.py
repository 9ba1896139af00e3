"""Spread documents over shards of equal size that keep linked documents together.

Balanced label propagation: documents start in shards drawn by a hash. In each round a
document looks at the shards of the documents it is linked with and asks to move where
most of them are; as many requests are granted as the shard's quota has room for. At the
end all documents are put in the order of their shards and links and cut into equal runs,
which evens out what the quotas left and cuts few links.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators.ranking import ranked
from loanlens.runtime import new_work_dir, write_table

SHARDS = 24
ROUNDS = 3
#: Room in a shard beyond the mean while documents move.
SLACK = 0.05
#: A line of so many bytes is a passage; shorter ones, such as headings, are shared by chance.
LINE_BYTES = 100


def balanced_shards(docs: DataFrame, link_cols: Sequence[str], id_col: str = "doc_id", shards: int = SHARDS,
                    rounds: int = ROUNDS, slack: float = SLACK, shard_col: str = "shard", slot_col: str = "slot") -> DataFrame:
    """``docs`` with ``shard_col`` (from 0) and ``slot_col`` (from 0 in each shard, without gaps).

    Documents with the same value in one of ``link_cols`` are linked; null links nothing.
    Links are never listed in pairs: each value counts its documents by shard. The first of
    them weighs most, as its documents are put side by side at the end. The shards' numbers of
    rows differ by one at most. Repeated rows and null ids are rows like others. Columns of
    ``docs`` keep their values, but for those named like the two new ones, which are replaced.
    """
    spark = docs.sparkSession
    links = [f"link{k}" for k in range(len(link_cols))]
    # the input's columns travel in one, so that none can clash with those used here
    rows = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in docs.columns if c not in (shard_col, slot_col)]).alias("row"),
        docs[f"`{id_col}`"].alias("id"), *[docs[f"`{c}`"].alias(link) for c, link in zip(link_cols, links)])
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(shards)).cast("int"))
    rows = write_table(rows, new_work_dir(spark, "shards"))
    total = rows.count()
    for turn in range(rounds):
        wished = rows
        votes = F.array(*[F.lit(0).cast("long")] * shards)
        for link in links:
            held = rows.where(F.col(link).isNotNull()).groupBy(link).agg(
                F.array(*[F.count_if(F.col("shard") == s) for s in range(shards)]).alias(f"votes_{link}"),
                F.count(F.lit(1)).alias("n"))
            # written, so that the rows of a very common value can be spread over tasks in the join
            held = write_table(held.where("n > 1").select(F.col(link).alias("held"), f"votes_{link}"),
                               new_work_dir(spark, "shard-votes"))
            wished = wished.join(held, F.col(link) == F.col("held"), "left").drop("held")
            votes = F.zip_with(votes, F.coalesce(f"votes_{link}", votes), lambda a, b: a + b)
        most = F.array_max(votes)
        wish = F.when(most == 0, F.col("shard")).otherwise((F.array_position(votes, most) - 1).cast("int"))
        wished = wished.withColumn("wish", wish).drop(*[f"votes_{link}" for link in links])
        wished = write_table(wished, new_work_dir(spark, "shard-wishes"))
        moving = F.col("wish") != F.col("shard")
        staying = {r[0]: r[1] for r in wished.where(~moving).groupBy("shard").count().collect()}
        asking = {r[0]: r[1] for r in wished.where(moving).groupBy("wish").count().collect()}
        if not asking:
            break
        quota = total * (1 + slack) / shards
        share = [max(0.0, quota - staying.get(s, 0)) / max(asking.get(s, 0), 1) for s in range(shards)]
        # linked documents draw the same number, so that they move together
        draw = F.pmod(F.xxhash64(*links, F.lit(turn)), F.lit(1_000_003)) / 1_000_003
        granted = moving & (draw < F.element_at(F.array(*map(F.lit, share)), F.col("wish") + 1))
        rows = wished.withColumn("shard", F.when(granted, F.col("wish")).otherwise(F.col("shard"))).drop("wish")
    final = rows
    if links:
        # the documents of the first link come to stand side by side, however full their shard
        home = rows.where(F.col(links[0]).isNotNull()).groupBy(links[0], "shard").count()
        home = home.groupBy(F.col(links[0]).alias("held")).agg(F.max(F.struct("count", "shard"))["shard"].alias("home"))
        home = write_table(home, new_work_dir(spark, "shard-homes"))
        final = rows.join(home, F.col(links[0]) == F.col("held"), "left").withColumn(
            "shard", F.coalesce("home", "shard")).drop("held", "home")
    placed = ranked(final, ["shard", *links, "id"], rank_col="rank")
    # shard s holds the ranks from ceil(s * total / shards) on; whole-number arithmetic keeps it exact
    shard = F.expr(f"cast(rank * {shards} div {max(total, 1)} as int)")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    placed = placed.withColumn("shard", shard).withColumn("slot", F.col("rank") - first)
    return placed.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in (shard_col, slot_col)],
                         F.col("shard").alias(shard_col), F.col("slot").alias(slot_col))


def shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_bytes: int = LINE_BYTES) -> DataFrame:
    """Per document with a line of ``least_bytes`` or more that others have too: (id, ``low``, ``high``).

    Both are hashes of such lines, the smallest and the largest; they differ where a document
    shares several lines, perhaps with different documents. Documents without such a line, null
    texts and null ids are left out. Only hashes of lines are shuffled.
    """
    long = F.filter(F.split(text_col, "\n"), lambda line: F.octet_length(line) >= least_bytes)
    lines = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.explode(F.array_distinct(F.transform(long, lambda line: F.xxhash64(line)))).alias("line"))
    lines = write_table(lines, new_work_dir(docs.sparkSession, "long-lines"))
    # written, so that the rows of a line that very many documents share can be spread over tasks in the join
    common = write_table(lines.groupBy("line").count().where("count > 1").select("line"),
                         new_work_dir(docs.sparkSession, "shared-lines"))
    return lines.join(common, "line").groupBy("id").agg(F.min("line").alias("low"), F.max("line").alias("high"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every stored document; equal texts are linked, and so are texts that share a long line."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    slim = docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64("text", F.octet_length(text)).alias("same_text"))
    slim = slim.join(shared_lines(docs).withColumnRenamed("id", "doc_id"), "doc_id", "left")
    placed = balanced_shards(slim, ["same_text", "low", "high"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
