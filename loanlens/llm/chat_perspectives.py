"""Turn conversations into training texts, one for each participant's point of view.

For every speaker the dialogue is written with that speaker as the assistant and all
others as users with their names. The spans that the model shall learn are the speaker's
own turns; everything else is masked. System messages belong to every point of view.

Long conversations are cut into parts of a fixed number of turns, so that a row doesn't grow
with the conversation. Each part is written for every speaker of the whole conversation, also
for those who are silent in it, and begins with the system messages of the parts before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators.ranking import ranked

MAX_TURNS = 256
START, END = "<|im_start|>", "<|im_end|>"


def _plain(text: Column) -> Column:
    """Text that can't be taken for a mark of the format."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def perspectives(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text", max_turns: int = MAX_TURNS) -> DataFrame:
    """One row for each part and each participant of a conversation: conv_id, part, speaker, text, learned.

    ``learned`` lists the character spans (start, end) of the speaker's own turns with their
    end marks. Turns go by number, then role and text. A row delivered twice counts once; a
    null turn number comes first; a null text is empty; a null or empty role is a user
    without a name and has no point of view of its own; so has ``system``. Rows with a null
    conversation are left out, as nothing says which turns belong together.
    """
    rows = turns.select(
        F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text")).where("conv_id is not null").distinct()
    order = ["turn", "role", F.xxhash64("text"), "text"]
    # ranks over all machines: a conversation of any length is spread before it is cut
    placed = ranked(rows, order, partition_by=["conv_id"], rank_col="place").select(
        "conv_id", F.floor(F.col("place") / max_turns).cast("long").alias("part"), "place", "role", "text")
    # what other parts must know of: system messages from the next part on, and each speaker's name, at place -1
    system = placed.where("role = 'system'").withColumn("part", F.col("part") + 1)
    names = placed.where("role not in ('system', '')").select(
        "conv_id", F.lit(0).cast("long").alias("part"), F.lit(-1).cast("long").alias("place"), "role", F.lit("").alias("text")).distinct()
    cut = placed.groupBy("conv_id").agg(F.max("part").alias("last")).where("last > 0")
    carried = system.unionByName(names).join(cut, "conv_id").where("part <= last").withColumn(
        "part", F.explode(F.sequence("part", "last"))).drop("last")
    parts = placed.unionByName(carried).groupBy("conv_id", "part").agg(
        F.array_sort(F.collect_list(F.struct("place", "role", "text"))).alias("turns"))
    speakers = F.array_except(F.array_distinct(F.col("turns.role")), F.array(F.lit("system"), F.lit("")))
    views = parts.select("conv_id", "part", F.filter("turns", lambda t: t["place"] >= 0).alias("turns"),
                         F.explode(speakers).alias("speaker"))

    def written(t: Column) -> Column:
        mine = t["role"] == F.col("speaker")
        head = (F.when(mine, F.lit("assistant")).when(t["role"] == "system", F.lit("system"))
                .when(t["role"] == "", F.lit("user")).otherwise(F.concat(F.lit("user name="), _plain(t["role"]))))
        head = F.concat(F.lit(START), head, F.lit("\n"))
        body = F.concat(_plain(t["text"]), F.lit(END))
        return F.struct(head.alias("head"), body.alias("body"), mine.alias("mine"))

    spans = F.aggregate(
        "segments",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans")),
        lambda s, x: F.struct(
            (s["at"] + F.length(x["head"]) + F.length(x["body"]) + 1).alias("at"),
            F.when(x["mine"], F.concat(s["spans"], F.array(F.struct(
                (s["at"] + F.length(x["head"])).alias("start"),
                (s["at"] + F.length(x["head"]) + F.length(x["body"])).alias("end"))))).otherwise(s["spans"]).alias("spans")))
    return views.withColumn("segments", F.transform("turns", written)).select(
        "conv_id", "part", "speaker",
        F.array_join(F.transform("segments", lambda x: F.concat(x["head"], x["body"], F.lit("\n"))), "").alias("text"),
        spans["spans"].alias("learned"))


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training texts of all stored conversations."""
    return perspectives(spark.read.parquet(f"{data_dir}/conversations.parquet"))
