"""Byte files that tasks write to, and read from, the folder shared by all executors.

Spark's own writers cover tables; archives and token files have formats of their own.
A task writes each of its files under a new name and reports the name in the rows it
returns.  Only rows of the attempt that Spark commits are kept, so a file left by a lost
executor is never read.
"""

from __future__ import annotations

import re
import uuid

import pyarrow.fs


def _locate(uri: str):
    """The file system and the path in it; ``file:/a`` and ``file:///a`` are the same."""
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))


def new_name(folder: str, suffix: str) -> str:
    """A file name below ``folder`` that no other attempt uses."""
    return f"{folder}/{uuid.uuid4().hex}{suffix}"


def create(uri: str):
    """A writable stream of a new file, its folder included."""
    files, path = _locate(uri)
    files.create_dir(path.rpartition("/")[0], recursive=True)
    return files.open_output_stream(path, compression=None)


def open_file(uri: str):
    """A seekable stream of a written file."""
    files, path = _locate(uri)
    return files.open_input_file(path)
