"""File access from inside Spark tasks.

Paths are URIs (``file:/…``, ``hdfs://…``, ``s3://…``) or plain local paths;
``pyarrow.fs`` resolves them, so the same task code reads and writes
cluster storage.  Writes go to a hidden temporary name first and are moved
into place when complete, so a retried task never exposes a partial file.
"""

from __future__ import annotations

import os
import uuid
from typing import Iterable

from pyarrow import fs as pafs
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK = 1 << 20  # copy in 1 MiB pieces; no task holds a whole file


def decoded_path(c: Column) -> Column:
    """A file path as Spark reports it (percent-encoded URI) back in plain
    text.  A literal ``+`` is protected first, since URL decoding would turn
    it into a space."""
    return F.url_decode(F.regexp_replace(c, r"\+", "%2B"))


def resolve(uri: str) -> tuple[pafs.FileSystem, str]:
    """File system and path inside it for a URI or local path."""
    if uri.startswith("file:"):
        path = uri[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return pafs.LocalFileSystem(), path
    if "://" in uri:
        return pafs.FileSystem.from_uri(uri)
    return pafs.LocalFileSystem(), os.path.abspath(uri)


def join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])


def open_input(uri: str):
    """A seekable binary reader."""
    fs, path = resolve(uri)
    return fs.open_input_file(path)


def write_atomically(uri: str, chunks: Iterable[bytes]) -> int:
    """Write chunks to ``uri`` through a temporary sibling and move it into
    place; returns the bytes written.  An existing file is replaced."""
    fs, path = resolve(uri)
    parent, name = path.rsplit("/", 1)
    fs.create_dir(parent, recursive=True)
    tmp = f"{parent}/.{name}.{uuid.uuid4().hex}.tmp"
    written = 0
    with fs.open_output_stream(tmp) as out:
        for chunk in chunks:
            out.write(chunk)
            written += len(chunk)
    fs.move(tmp, path)
    return written


def exists(uri: str) -> bool:
    fs, path = resolve(uri)
    return fs.get_file_info(path).type != pafs.FileType.NotFound


def existing(root: str, relative: list[str]) -> list[str]:
    """Those of the relative paths that exist under ``root``, checked in one
    storage call."""
    if not relative:
        return []
    fs, _ = resolve(root)
    paths = [resolve(join(root, r))[1] for r in relative]
    return [r for r, info in zip(relative, fs.get_file_info(paths)) if info.type != pafs.FileType.NotFound]


def list_level(root: str, below: str = "") -> list[str]:
    """What lies directly in a folder, as paths relative to ``root``; nothing
    for a file or a missing folder."""
    fs, base = resolve(root)
    folder = f"{base}/{below}" if below else base
    if fs.get_file_info(folder).type != pafs.FileType.Directory:
        return []
    return sorted(info.path[len(base):].lstrip("/") for info in fs.get_file_info(pafs.FileSelector(folder)))


def list_files(root: str, below: str = "") -> list[tuple[str, int, int]]:
    """``(path relative to root, size, modification time in ms)`` of every
    regular file in the folder ``below``, recursively, or of ``below`` itself if
    it is a file.  The listing runs where it is called."""
    fs, base = resolve(root)
    start = fs.get_file_info(f"{base}/{below}" if below else base)
    found = fs.get_file_info(pafs.FileSelector(start.path, recursive=True)) if start.type == pafs.FileType.Directory else [start]
    out = []
    for f in found:
        if f.type != pafs.FileType.File or (f.base_name.startswith(".") and f.base_name.endswith(".tmp")):
            continue
        mtime = int(f.mtime.timestamp() * 1000) if f.mtime is not None else None
        out.append((f.path[len(base):].lstrip("/"), int(f.size), mtime))
    return out
