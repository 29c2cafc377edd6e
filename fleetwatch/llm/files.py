"""Open files from inside tasks, wherever the shared folder lies."""

from __future__ import annotations

from urllib.parse import unquote

from pyarrow import fs


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` and the path on it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), unquote(uri[5:] if not uri.startswith("file://") else uri[7:])
    return fs.FileSystem.from_uri(uri)
