"""Binary files in the shared folder, written and read inside tasks.

Every attempt of a task writes files of its own and reports their names in its
output rows. Only names from attempts that Spark accepted are read later, so a
lost executor or a repeated task leaves at most an unused file behind.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs


@contextmanager
def new_file(folder: str, suffix: str) -> Iterator[tuple[str, object]]:
    """Open a new file in ``folder`` (a path or URI); yields its full name and a stream."""
    name = f"{folder}/{uuid.uuid4().hex}{suffix}"
    store, path = fs.FileSystem.from_uri(name)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    with store.open_output_stream(path, compression=None) as out:
        yield name, out


def open_file(name: str):
    """Open a file for reading at any position."""
    store, path = fs.FileSystem.from_uri(name)
    return store.open_input_file(path)
