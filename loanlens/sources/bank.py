"""Declared schemas of the ten bank tables, and loaders that bind columns by name.

Every table is read with its declared column names and types. Columns are looked up
by name, never by position, so files with extra columns or another column order load
the same way. A missing column fails at once; a value that does not fit its declared
type fails the job when the value is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, I, D, S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()

# Declared columns of each bank table, in table order. The first column is the key.
BANK_TABLES: dict[str, list[tuple[str, T.DataType]]] = {
    "district": [
        ("code", I), ("name", S), ("region", S), ("inhabitants", L),
        ("muni_lt_499", I), ("muni_500_1999", I), ("muni_2000_9999", I), ("muni_gt_10000", I),
        ("n_cities", I), ("urban_ratio", D), ("avg_salary", I), ("unemp_95", S),
        ("unemp_96", D), ("entrepreneurs_per_1000", I), ("crimes_95", S), ("crimes_96", L),
    ],
    "account": [("account_id", L), ("district_id", I), ("frequency", S), ("date", I)],
    "client": [("client_id", L), ("birth_number", I), ("district_id", I)],
    "disp": [("disp_id", L), ("client_id", L), ("account_id", L), ("type", S)],
    "card_train": [("card_id", L), ("disp_id", L), ("type", S), ("issued", I)],
    "card_test": [("card_id", L), ("disp_id", L), ("type", S), ("issued", I)],
    "loan_train": [
        ("loan_id", L), ("account_id", L), ("date", I), ("amount", L),
        ("duration", I), ("payments", L), ("status", I),
    ],
    "loan_test": [
        ("loan_id", L), ("account_id", L), ("date", I), ("amount", L),
        ("duration", I), ("payments", L), ("status", I),
    ],
    "trans_train": [
        ("trans_id", L), ("account_id", L), ("date", I), ("type", S), ("operation", S),
        ("amount", D), ("balance", D), ("k_symbol", S), ("bank", S), ("account", L),
    ],
    "trans_test": [
        ("trans_id", L), ("account_id", L), ("date", I), ("type", S), ("operation", S),
        ("amount", D), ("balance", D), ("k_symbol", S), ("bank", S), ("account", L),
    ],
}


def table_schema(name: str) -> T.StructType:
    return T.StructType([T.StructField(c, t, True) for c, t in BANK_TABLES[name]])


def _checked_cast(col: Column, name: str, target: T.DataType) -> Column:
    """Cast that fails the job on a value that does not fit, whatever the ANSI setting."""
    cast = col.try_cast(target)
    misfit = cast.isNull()
    if isinstance(target, T.IntegralType):  # a cast would cut a fraction off
        misfit = misfit | (col.try_cast("double") != cast.cast("double"))
    return F.when(
        col.isNotNull() & misfit,
        F.raise_error(F.concat(F.lit(f"column {name}: value does not fit {target.simpleString()}: "),
                               col.cast("string"))),
    ).otherwise(cast).cast(target)


def bind_columns(df: DataFrame, columns: list[tuple[str, T.DataType]], table: str) -> DataFrame:
    """Select the declared columns by name, casting where the stored type differs."""
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c, _ in columns if c not in present]
    if missing:
        raise ValueError(f"table {table}: missing column(s) {', '.join(missing)}")
    out = []
    for c, t in columns:
        if present[c] == t:
            out.append(F.col(c))
        else:
            out.append(_checked_cast(F.col(c), f"{table}.{c}", t).alias(c))
    return df.select(*out)


def needs_cast(df: DataFrame, table: str) -> list[str]:
    """Names of declared columns whose stored type differs from the declared one."""
    present = {f.name: f.dataType for f in df.schema.fields}
    return [c for c, t in BANK_TABLES[table] if c in present and present[c] != t]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one bank table from ``<data_dir>/<name>.parquet`` with its declared schema."""
    raw = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return bind_columns(raw, BANK_TABLES[name], name)


class BankTables:
    """Lazily loaded bank tables of one data folder, addressed by table name."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}
        self._memo: dict[str, object] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    def memo(self, key: str, build):
        """Build a derived result once per instance (for jobs that reuse a stage)."""
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]


    def fingerprint(self, names: list[str]) -> str:
        """Text that changes with any value in the named tables, but not with the order of their rows."""
        def build():
            sums = []
            for name in names:
                df = self[name]
                low = F.pmod(F.xxhash64(*df.columns), F.lit(1 << 31))
                row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(low).alias("s")).first()
                sums.append(f"{name}:{row['n']}:{row['s']}")
            return "|".join(sums)
        return self.memo(f"fingerprint_{names}", build)


def load_bank_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all ten tables, register each as a temporary view, and report on them.

    One row per table: ``table_name``, ``row_count`` (every row, repeats and NULLs
    included) and ``distinct_keys`` (distinct non-NULL values of the first column).
    Columns that needed a cast are counted too, so a mistyped value fails the job.
    """
    reports = []
    for name, cols in BANK_TABLES.items():
        raw = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
        df = bind_columns(raw, cols, name)
        df.createOrReplaceTempView(name)
        key = cols[0][0]
        # counting each cast column makes every value pass its checked cast; greatest()
        # keeps the check in the plan while the row count stays count(1)
        casts = [F.count(F.col(c)) for c in needs_cast(raw, name)]
        row_count = F.greatest(F.count(F.lit(1)), *casts) if casts else F.count(F.lit(1))
        agg = df.agg(row_count.alias("row_count"), F.count_distinct(F.col(key)).alias("distinct_keys"))
        reports.append(agg.select(F.lit(name).alias("table_name"), "row_count", "distinct_keys"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


LOAD_BANK_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, "
    f"count(DISTINCT {cols[0][0]}) AS distinct_keys FROM {name}"
    for name, cols in BANK_TABLES.items()
)


def read_delimited(
    spark: SparkSession,
    path: str,
    columns: list[tuple[str, T.DataType]],
    sep: str = ";",
    null_token: str = "?",
    header_names: dict[str, str] | None = None,
) -> DataFrame:
    """Read a delimited text file with a header, binding columns by header name.

    Every field is read as text first, so a file whose columns come in another order
    still binds correctly. ``header_names`` maps a header as written in the file (for
    example with a trailing space) to the declared column name; headers are otherwise
    matched after trimming. ``null_token`` and empty fields become NULL, then each
    column is cast to its declared type and a value that does not fit fails the job.
    """
    raw = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("inferSchema", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    header_names = header_names or {}
    renamed = {}
    for field in raw.schema.fields:
        target = header_names.get(field.name, field.name.strip())
        renamed[field.name] = target
    cleaned = raw.select(
        *[
            F.when(F.trim(F.col(f"`{src}`")).isin(null_token, ""), None)
            .otherwise(F.col(f"`{src}`"))
            .alias(dst)
            for src, dst in renamed.items()
        ]
    )
    return bind_columns(cleaned, columns, path)


def write_predictions(df: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Write ``Id,Predicted`` as comma-separated text with a header and no index column.

    By default each task writes its own part file (each with the header), which keeps
    the write parallel. ``single_file=True`` funnels the rows through one task to give
    one file; use it only for answer files of bounded size.
    """
    out = df.select(F.col("Id").cast("long"), F.col("Predicted").cast("int"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").option("header", True).csv(path)
    schema = T.StructType([T.StructField("Id", L), T.StructField("Predicted", I)])
    return df.sparkSession.read.option("header", True).schema(schema).csv(path)
