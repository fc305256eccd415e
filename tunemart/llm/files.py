"""Direct file I/O from Spark tasks, in a directory shared by all executors."""

from __future__ import annotations

from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs


def resolve_location(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style ``location``, with or without a URI scheme, to a filesystem and path."""
    if location.startswith("/"):
        return fs.LocalFileSystem(), location
    scheme, _, rest = location.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


def create(location: str) -> pa.NativeFile:
    """Open a new file for writing, without compression regardless of its extension."""
    filesystem, path = resolve_location(location)
    return filesystem.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, path = resolve_location(location)
    return filesystem.open_input_file(path)
