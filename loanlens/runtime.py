"""Session-level helpers: where jobs write their tables, and safe reuse of results.

Jobs write intermediate and final tables under the folder the cluster names in
``spark.checkpoint.dir``. That folder must be shared storage reachable by every
executor. Only a session that runs on one machine gets a folder of its own when none is
named.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir() or root
    if not root and re.match(r"local(\[[^,]*\])?$", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="loanlens-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running jobs"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work root, unique to this call."""
    return f"{work_root(spark)}/loanlens/{name}-{uuid.uuid4().hex[:12]}"


def stable_work_dir(spark: SparkSession, name: str) -> str:
    """A folder that is the same on every run and session with the same name.

    Used for logs that a restarted job must find again (search logs, stream state).
    Spark puts each session's checkpoints in a fresh sub-folder of the configured
    folder, so this is placed beside those sub-folders, in the configured folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        root = configured.rstrip("/")
    else:
        root = work_root(spark).rsplit("/", 1)[0]
    return f"{root}/loanlens-state/{name}"


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame reading it back.

    Reading back cuts the lineage, so later stages never recompute the upstream plan,
    and an executor lost later cannot force a recomputation of it.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` as stored in the shared folder, without its lineage."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def checked_broadcast(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Broadcast ``df`` only if it has at most ``max_rows`` rows.

    The count runs once on the (small) dimension side. Above the bound the frame is
    returned untouched and Spark plans a shuffle join instead.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def collect_bounded(df: DataFrame, max_rows: int) -> list:
    """Collect a result that is known to be model-sized; refuse anything larger."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise RuntimeError(f"refusing to collect more than {max_rows} rows to the driver")
    return rows


def ship_with_tasks(module_name: str) -> None:
    """Pickle the named module's functions by value into Python tasks.

    Kernels run by ``applyInPandas`` / ``mapInPandas`` then work on executors where
    this package is not installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
