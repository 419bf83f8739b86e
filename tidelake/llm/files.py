"""Files that tasks write themselves into a folder all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyarrow import fs


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder (a path or a URI such as ``file:``, ``hdfs:`` or ``s3:``) and its path there."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


def commit(folder: str, name: str, write: Callable) -> None:
    """Call ``write(stream)`` on a file of a temporary name, which then becomes ``name``.

    A reader never sees half a file, and a task that runs again replaces what
    its first attempt left.
    """
    store, path = open_folder(folder)
    store.create_dir(path, recursive=True)
    temporary = f"{path}/_{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(temporary) as stream:
        write(stream)
    store.move(temporary, f"{path}/{name}")
