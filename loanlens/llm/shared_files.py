"""Files that tasks write to and map from the folder that all executors share."""

from __future__ import annotations

import io
import os
import shutil
import tempfile
import uuid

import numpy as np
from pyarrow import fs


def _place(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if ":" in path.split("/")[0] else f"file://{path}")


def put(path: str, content: bytes) -> None:
    """Write a file under a name of its own, then give it its name at once.

    A task that runs twice leaves one whole file.
    """
    files, path = _place(path)
    files.create_dir(os.path.dirname(path), recursive=True)
    own = f"{os.path.dirname(path)}/_writing-{uuid.uuid4().hex}"
    with files.open_output_stream(own) as out:
        out.write(content)
    files.move(own, path)


def put_array(path: str, values: np.ndarray) -> None:
    out = io.BytesIO()
    np.save(out, values)
    put(path, out.getbuffer())


def map_array(path: str) -> np.ndarray:
    """Memory-mapped array of a file that :func:`put_array` wrote.

    A file in a remote store is copied to this machine first; the copy has no name once it
    is mapped, and goes with the mapping.
    """
    files, at = _place(path)
    if isinstance(files, fs.LocalFileSystem):
        return np.load(at, mmap_mode="r")
    with tempfile.NamedTemporaryFile(suffix=".npy") as copy:
        with files.open_input_stream(at) as source:
            shutil.copyfileobj(source, copy)
        copy.flush()
        return np.load(copy.name, mmap_mode="r")
