"""Binary files that tasks write and read in a folder shared by the cluster.

Spark has no writer for raw binary files, so tasks open them through Arrow's
file systems, which serve local and mounted disks, HDFS, S3 and GCS by URI.
A file appears under its name only when it is complete: a task that is run
again after a lost executor writes the same file anew.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyarrow import fs


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    uri = uri.replace("s3a://", "s3://", 1) if uri.startswith("s3a://") else uri
    return fs.FileSystem.from_uri(uri) if ":/" in uri else (fs.LocalFileSystem(), uri)


@contextmanager
def new_file(uri: str):
    """Write a file that other processes see whole or not at all."""
    system, path = _open(uri)
    system.create_dir(path.rsplit("/", 1)[0], recursive=True)
    draft = f"{path}.{uuid.uuid4().hex}.draft"
    with system.open_output_stream(draft) as out:
        yield out
    system.move(draft, path)


def read_range(uri: str, offset: int, length: int) -> bytes:
    """``length`` bytes of a file from ``offset``, fewer at its end."""
    system, path = _open(uri)
    with system.open_input_file(path) as file:
        return file.read_at(length, offset)


def file_sizes(uri: str) -> list[tuple[str, int]]:
    """URI and size of each finished file directly in a folder, by name."""
    system, path = _open(uri)
    found = system.get_file_info(fs.FileSelector(path))
    return sorted(
        (f"{uri.rstrip('/')}/{f.base_name}", f.size)
        for f in found
        if f.type == fs.FileType.File and not f.base_name.endswith((".draft", ".crc"))
    )
