"""Make this package importable in Python workers, and keep those small."""

from __future__ import annotations

import ctypes
import os
import tempfile
import zipfile

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import SparkSession

import loanlens

_shipped: set[str] = set()
#: Arrays from this size on are given back to the machine as soon as they are freed.
RETURNED_BYTES = 1 << 20
_M_MMAP_THRESHOLD = -3  # the C library's number for this setting


def return_freed_memory() -> None:
    """Stop this process from keeping the memory of freed arrays.

    Spark keeps workers for later tasks. What they hoard meanwhile is missing to the
    executor, whose memory limit covers them too.
    """
    pa.set_memory_pool(pa.system_memory_pool())
    if hasattr(library := ctypes.CDLL(None), "mallopt"):
        library.mallopt(_M_MMAP_THRESHOLD, RETURNED_BYTES)


if TaskContext.get() is not None:
    return_freed_memory()


def ship_package(spark: SparkSession) -> None:
    """Send the package's source files to the workers, once for each application.

    Executors then need no installation of it, and functions keep what they hold in a
    module (such as encoded words) from task to task.
    """
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    top = os.path.dirname(os.path.abspath(loanlens.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="loanlens-"), "loanlens-source.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for folder, _, names in os.walk(top):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(top)))
    context.addPyFile(archive)
    _shipped.add(context.applicationId)
