"""Builders for small landing areas and archives used by the tests."""

from __future__ import annotations

import os
import tempfile
import zipfile


def fresh_root(prefix: str = "censoflow-files-") -> str:
    return tempfile.mkdtemp(prefix=prefix)


def csv_bytes(lines: list[str]) -> bytes:
    """ISO-8859-1 bytes of CRLF-terminated lines."""
    return "".join(line + "\r\n" for line in lines).encode("ISO-8859-1")


def write_files(root: str, files: dict[str, bytes]) -> str:
    for rel, data in files.items():
        full = os.path.join(root, rel)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "wb") as f:
            f.write(data)
    return root


def write_zip(root: str, rel: str, members: dict[str, bytes | None]) -> str:
    """A ZIP at ``root/rel``; a member mapped to None is a directory."""
    full = os.path.join(root, rel)
    os.makedirs(os.path.dirname(full), exist_ok=True)
    with zipfile.ZipFile(full, "w", compression=zipfile.ZIP_DEFLATED) as z:
        for name, data in members.items():
            if data is None:
                z.writestr(zipfile.ZipInfo(name), b"")
            else:
                z.writestr(name, data)
    return full
