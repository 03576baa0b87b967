"""Direct file I/O from tasks, for when Spark's writers cannot produce the required file name or exact bytes.

Paths must be fully qualified (see ``Storage.qualified``) and on a file system that PyArrow supports: local, HDFS, S3,
GCS or Azure.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

_BUFFER_BYTES = 1 << 20


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme, authority, fs_path = re.fullmatch(
        r"([\w+.-]+):(//[^/]*)?(/.*)", path, re.DOTALL
    ).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), fs_path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{authority or '//'}{quote(fs_path)}"
    )


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Atomically write a file in a new output directory.

    Each task attempt writes its own hidden temporary file and then renames it, so the last attempt to finish wins.
    """
    filesystem, target = _resolve_filesystem(path)
    parent_dir = posixpath.dirname(target)
    temp_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, target)


def open_file(path: str) -> pa.NativeFile:
    """Open a file as an input stream, decompressing it based on its extension."""
    filesystem, source = _resolve_filesystem(path)
    return filesystem.open_input_stream(source)


def copy_byte_range(path: str, start: int, end: int, target: pa.NativeFile) -> None:
    """Append the byte range ``[start, end)`` of a file to the open ``target`` stream."""
    filesystem, source = _resolve_filesystem(path)
    with filesystem.open_input_file(source) as stream:
        for offset in range(start, end, _BUFFER_BYTES):
            target.write(stream.read_at(min(_BUFFER_BYTES, end - offset), offset))
