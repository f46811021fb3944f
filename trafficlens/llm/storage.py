"""Files that tasks write to and read from the shared folder themselves.

Spark's own writers cannot lay out archives or memory-mappable arrays.  Tasks
write such files under a temporary name and move them into place when they are
whole, so a task that is lost or runs twice leaves one complete file.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyarrow import fs


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark names it, and the path within it."""
    scheme, found, rest = uri.partition("://")
    if not found:
        return (fs.LocalFileSystem(), uri[5:] if uri.startswith("file:/") else uri)
    if scheme in ("s3a", "s3n"):
        uri = f"s3://{rest}"
    return fs.FileSystem.from_uri(uri)


@contextmanager
def new_file(folder: str, name: str) -> Iterator:
    """A file to write to, which appears in the folder under its name once it is whole."""
    store, path = open_folder(folder)
    store.create_dir(path, recursive=True)
    unfinished = f"{path}/_{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(unfinished) as out:
        yield out
    store.move(unfinished, f"{path}/{name}")


def mapped_array(folder: str, name: str, dtype: str) -> np.ndarray:
    """A stored array, memory-mapped; a copy is fetched first if the folder is not a local path.

    The fetched copy has no name any more once it is mapped, so it goes with the worker.
    """
    store, path = open_folder(folder)
    source = f"{path}/{name}"
    if store.get_file_info(source).size == 0:
        return np.zeros(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(source, dtype, "r")
    with tempfile.TemporaryFile() as copy, store.open_input_stream(source) as stream:
        while block := stream.read(1 << 22):
            copy.write(block)
        copy.flush()
        return np.memmap(copy, dtype, "r", shape=(os.fstat(copy.fileno()).st_size // np.dtype(dtype).itemsize,))
