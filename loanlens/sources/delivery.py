r"""Take in bank deliveries: a folder of delimited text files, one per table.

A file has a header line, semicolons between fields and quotes around them. NULL is written
``\N``. In texts a line break is ``\n``, a carriage return ``\r`` and a backslash ``\s``, so that
a row is always one line and large files can be split among tasks. An empty field is an empty
text with quotes and NULL without.

:func:`take_in_delivery` loads the sound rows as typed tables, in the layout that all other jobs
read, and sets the others aside with the reason.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.runtime import checked_broadcast, new_work_dir, write_table
from loanlens.sources.bank import BANK_TABLES, bind_columns

#: Columns that name a row of another table, with that table and its column.
REFERENCES = {
    "account_id": ("account", "account_id"),
    "client_id": ("client", "client_id"),
    "disp_id": ("disp", "disp_id"),
    "district_id": ("district", "code"),
}

# what stands for what in texts; the backslash comes first when writing and last when reading
_ESCAPES = [("\\", "\\s"), ("\n", "\\n"), ("\r", "\\r")]
_FORMAT = dict(header=True, sep=";", quote='"', escape='"', nullValue="\\N", lineSep="\n", encoding="UTF-8",
               ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def write_delivered(df: DataFrame, path: str) -> None:
    """Write a table as delimited text; ``path`` must not exist yet."""
    def text(field: T.StructField) -> Column:
        value = F.col(field.name).cast("string")
        if isinstance(field.dataType, T.StringType):
            value = reduce(lambda v, e: F.replace(v, F.lit(e[0]), F.lit(e[1])), _ESCAPES, value)
        return value.alias(field.name)

    df.select(*map(text, df.schema.fields)).write.options(**_FORMAT, quoteAll=True).csv(path)


def read_delivered(spark: SparkSession, path: str, columns: list[tuple[str, T.DataType]]) -> DataFrame:
    """Read what :func:`write_delivered` wrote, or a file of that form from elsewhere.

    Columns are found by their header, in any order. A missing column or a value that doesn't
    fit its declared type fails the job.
    """
    raw = spark.read.options(**_FORMAT, mode="FAILFAST").csv(path)
    texts = {name for name, kind in columns if isinstance(kind, T.StringType)}
    plain = raw.select(*[
        reduce(lambda v, e: F.replace(v, F.lit(e[1]), F.lit(e[0])), reversed(_ESCAPES), F.col(f"`{c}`")).alias(c)
        if c in texts else F.col(f"`{c}`") for c in raw.columns])
    return bind_columns(plain, columns, path)


def _stored_lookup(df: DataFrame, name: str) -> DataFrame:
    """Exceptions among the rows, usually few: broadcast if they are, else joined by a shuffle."""
    return checked_broadcast(write_table(df, new_work_dir(df.sparkSession, name)))


def _with_reasons(name: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of a table with ``reason``, which is NULL for sound ones."""
    rows = tables[name]
    key = BANK_TABLES[name][0][0]
    # only keys and references that are at fault meet the rows, so a busy account needs no shuffle
    repeats = rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    judged = rows.join(_stored_lookup(repeats, "repeated-keys"), F.col(key) == F.col("_key"), "left")
    lost = []
    for column, (table, target) in REFERENCES.items():
        if column not in rows.columns or (table, target) == (name, column):
            continue
        known = tables[table].select(F.col(target).alias(column))
        missing = rows.select(column).where(F.col(column).isNotNull()).distinct().join(known, column, "left_anti")
        missing = missing.select(F.col(column).alias(f"_no_{column}"))
        judged = judged.join(_stored_lookup(missing, "unmatched-keys"), F.col(column) == F.col(f"_no_{column}"), "left")
        lost.append(F.when(F.col(f"_no_{column}").isNotNull(), F.lit(column)))
    unmatched = F.concat_ws(", ", *lost) if lost else F.lit("")
    reason = F.when(F.col("_row") != F.col("_first"), F.concat(F.lit("repeated "), F.lit(key))).when(
        unmatched != "", F.concat(F.lit("unmatched "), unmatched))
    return judged.select(*[c for c, _ in BANK_TABLES[name]], reason.alias("reason"))


def _totals(name: str, read: DataFrame, accepted: DataFrame, aside: DataFrame) -> DataFrame:
    """One row of control totals, counted from the stored tables."""
    columns = BANK_TABLES[name]
    nulls = sum((F.col(c).isNull().cast("long") for c, _ in columns), F.lit(0).cast("long"))
    length = sum((F.coalesce(F.char_length(c), F.lit(0)).cast("long") for c, kind in columns if isinstance(kind, T.StringType)),
                 F.lit(0).cast("long"))
    nothing = [F.lit(0).cast("long").alias("nulls"), F.lit(0).cast("long").alias("length")]
    each = accepted.select(F.lit("accepted").alias("what"), nulls.alias("nulls"), length.alias("length")).unionByName(
        aside.select(F.split_part("reason", F.lit(" "), F.lit(1)).alias("what"), *nothing)).unionByName(
        read.select(F.lit("read").alias("what"), *nothing))
    count = lambda what: F.count_if(F.col("what") == what)
    return each.agg(
        count("read").alias("rows_read"), count("repeated").alias("repeated_rows"), count("unmatched").alias("unmatched_rows"),
        count("accepted").alias("accepted_rows"), F.coalesce(F.sum("nulls"), F.lit(0)).alias("null_values"),
        F.coalesce(F.sum("length"), F.lit(0)).alias("text_length")).select(F.lit(name).alias("table_name"), "*")


def take_in_delivery(spark: SparkSession, delivery: str, out: str | None = None) -> DataFrame:
    """Load the delivery in folder ``delivery`` (``<table>.csv`` each) and return its control totals.

    Of rows with the same value in a table's first column, the first in the files counts and the
    others are *repeated*; NULL repeats nothing. Of the rest, a row is *unmatched* if it names an
    account, client, disposition or district of which the delivery has no row at all. All others
    are *accepted*.

    Writes to ``out``, a new folder (one under the work folder if not given): ``accepted/<table>.parquet``,
    ``set_aside/<table>.parquet`` with the ``reason``, and ``totals``. ``out/accepted`` can be
    given to all other jobs. Returns a row per table: rows_read, repeated_rows, unmatched_rows,
    accepted_rows, and over the accepted rows null_values and text_length (characters). The job
    fails if a row got lost on the way.
    """
    out = out or new_work_dir(spark, "intake")
    tables = {}
    for name, columns in BANK_TABLES.items():
        # stored with their numbers, so that a task run again can't number its rows anew
        rows = read_delivered(spark, f"{delivery}/{name}.csv", columns).withColumn("_row", F.monotonically_increasing_id())
        tables[name] = write_table(rows, new_work_dir(spark, f"delivered-{name}"))
    totals = []
    for name in BANK_TABLES:
        judged = _with_reasons(name, tables)
        accepted = write_table(judged.where("reason IS NULL").drop("reason"), f"{out}/accepted/{name}.parquet", "errorifexists")
        aside = write_table(judged.where("reason IS NOT NULL"), f"{out}/set_aside/{name}.parquet", "errorifexists")
        totals.append(_totals(name, tables[name], accepted, aside))
    report = write_table(reduce(DataFrame.unionByName, totals), f"{out}/totals", "errorifexists")
    off = report.where("rows_read != repeated_rows + unmatched_rows + accepted_rows").select("table_name").collect()
    if off:
        raise RuntimeError(f"rows read and rows judged differ in {', '.join(r[0] for r in off)}")
    return report
