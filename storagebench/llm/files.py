"""Files that tasks write to, and read from, the cluster's shared folder."""

from __future__ import annotations

import uuid


def write_file(folder: str, name: str, data: bytes) -> None:
    """Write a file from inside a task.

    It gets its name only when complete, and a repeated task replaces it by the
    same bytes, so lost executors leave no partial file under that name.
    """
    from pyarrow import fs

    store, path = fs.FileSystem.from_uri(folder.replace("s3a://", "s3://"))
    store.create_dir(path, recursive=True)
    partial = f"{path}/_{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(partial) as out:
        out.write(data)
    store.move(partial, f"{path}/{name}")
