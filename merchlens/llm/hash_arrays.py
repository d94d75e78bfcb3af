"""Sorted arrays of 64-bit hashes in files that workers map into memory.

The hashes are uniform, so their top bits say in which of 2 ** bits files one
lies. Each file is written by one task, under another name first, so that a task
that runs twice does no harm. Where the shared folder is no mounted one, a
worker fetches a file on first use and keeps the mapping, not the file.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from functools import lru_cache

import numpy as np
from pyarrow import fs


def locate(folder: str) -> tuple[fs.FileSystem, str]:
    if "://" not in folder and not folder.startswith("file:"):
        return fs.LocalFileSystem(), folder
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


def save(folder: str, name: str, values: np.ndarray) -> None:
    system, path = locate(folder)
    system.create_dir(path, recursive=True)
    draft = f"{path}/{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(draft) as out:
        out.write(np.ascontiguousarray(values).data if len(values) else b"")
    system.move(draft, f"{path}/{name}")


@lru_cache(maxsize=4096)
def mapped(folder: str, name: str, kind: str) -> np.ndarray:
    system, path = locate(folder)
    if not system.get_file_info(f"{path}/{name}").size:
        return np.zeros(0, kind)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(f"{path}/{name}", kind, "r")
    with tempfile.NamedTemporaryFile() as copy, system.open_input_stream(f"{path}/{name}") as source:
        while piece := source.read(1 << 24):
            copy.write(piece)
        copy.flush()
        return np.memmap(os.fspath(copy.name), kind, "r")


def part_of(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def save_counts(folder: str, name: str, counts: np.ndarray) -> None:
    """The counts of an array's entries, in four bytes each if all of them fit."""
    save(folder, f"{name}-counts", counts.astype("<u4" if counts.max(initial=0) < 1 << 32 else "<u8"))


def counts_of(folder: str, name: str, entries: int) -> np.ndarray:
    """What save_counts has saved; the size of the file tells the width."""
    raw = mapped(folder, f"{name}-counts", "u1")
    return raw.view("<u4" if len(raw) == 4 * entries else "<u8")


def look_up(folder: str, name: str, bits: int, hashes: np.ndarray, counted: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """File, place in it, and count of each of the ascending `hashes`; the count
    is 0 if a hash isn't there. Entries without counts count once."""
    part = part_of(hashes, bits)
    place, count = np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64)
    edges = np.searchsorted(part, np.arange((1 << bits) + 1))
    for k in np.flatnonzero(np.diff(edges)):
        own = slice(edges[k], edges[k + 1])
        keys = mapped(folder, f"{name}-{k}", "<u8")
        if len(keys):
            at = np.minimum(np.searchsorted(keys, hashes[own]), len(keys) - 1)
            place[own] = at
            count[own] = np.where(keys[at] == hashes[own], counts_of(folder, f"{name}-{k}", len(keys))[at] if counted else 1, 0)
    return part, place, count
