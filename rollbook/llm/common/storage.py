"""Direct file I/O from Spark tasks, on storage shared by all executors."""

from __future__ import annotations

import re
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs


def attempt_path(folder: str, suffix: str) -> str:
    """Generate a path that is unique across tasks and task attempts.

    The task returns the path in its result. Readers only use results that Spark accepted,
    so they never see partial files left by failed attempts.
    """
    return f"{folder}/{uuid4().hex}{suffix}"


def create_file(path: str) -> pa.NativeFile:
    """Open a new file for writing, creating its parent directory if needed."""
    filesystem, fs_path = _resolve_filesystem(path)
    filesystem.create_dir(fs_path.rpartition("/")[0])
    return filesystem.open_output_stream(fs_path, compression=None, buffer_size=2**20)


def open_file(path: str, mapped: bool = False) -> pa.NativeFile:
    """Open a file for random access. If ``mapped``, locally mounted files are memory-mapped for zero-copy reads."""
    filesystem, fs_path = _resolve_filesystem(path, mapped)
    return filesystem.open_input_file(fs_path)


def _resolve_filesystem(path: str, mapped: bool = False) -> tuple[fs.FileSystem, str]:
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(use_mmap=mapped), re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))
