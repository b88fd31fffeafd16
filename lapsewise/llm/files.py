"""Whole files in the shared storage, written and read by executors."""

from __future__ import annotations

import os
import uuid

from pyarrow import fs


def located(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI or an absolute path."""
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else os.path.abspath(uri))


def new_file(folder: str, suffix: str):
    """An open stream and its URI, with a name no other task or attempt uses."""
    uri = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, path = located(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path, compression=None), uri
