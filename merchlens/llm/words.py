"""Words of whole texts as arrays, for tasks that work on many texts at once.

A word is a run of bytes other than the six ASCII white-space characters
(space and 0x09 to 0x0D). UTF-8 never uses those bytes inside a longer
character, so words can be found on the raw bytes of an Arrow column
without building a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; bounds the 64-bit temporaries.
SLICE = 1 << 20

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the splitmix64 finaliser)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and where each text starts (one more
    entry than rows). A null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; no word crosses two texts."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(_SPACE[data], out=inside[:-1])
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    last = inside[:-1] & ~inside[1:]
    last[edges - 1] = inside[edges - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


@dataclass
class Words:
    """Word hashes of a run of texts; text i has words first[i]:first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def hash_words(column: pa.Array | pa.ChunkedArray) -> Words:
    """64-bit hashes of the words of each text, with A-Z lower-cased."""
    data, offsets = text_bytes(column)
    starts, ends = spans(data, offsets)
    return Words(hash_spans(data, starts, ends), np.searchsorted(starts, offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, counted: np.ndarray = ~_SPACE,
               fold: np.ndarray = _FOLD) -> np.ndarray:
    """Hash of each span from the bytes that the table `counted` marks, with
    A-Z lower-cased by `fold`; the other bytes are passed over."""
    hashes = np.empty(len(starts), np.uint64)
    longest = int((ends - starts).max(initial=0))
    powers = np.ones(longest, np.uint64)
    np.multiply.accumulate(np.full(max(longest - 1, 0), _BASE), out=powers[1:])
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + SLICE, side="right")))
        low, high = int(starts[at]), int(ends[to - 1])
        part = data[low:high]
        begin = starts[at:to] - low
        valid = counted[part]
        place = np.cumsum(valid, dtype=np.int32)
        place -= np.repeat(place[begin] - valid[begin], np.diff(np.append(begin, high - low)))
        value = _BYTES[fold[part]] * powers[np.maximum(place, 1) - 1]
        value[~valid] = 0
        hashes[at:to] = np.add.reduceat(value, begin)
        at = to
    return mix(hashes)


def windows(words: Words, size: int) -> Words:
    """Hash of every run of `size` words that lies within one text. Texts
    with fewer words have none."""
    n = len(words.hashes)
    if n < size:
        return Words(np.zeros(0, np.uint64), np.zeros(len(words.first), np.int64))
    joined = words.hashes[: n - size + 1].copy()
    for k in range(1, size):
        joined = joined * _BASE + words.hashes[k : n - size + 1 + k]
    counts = np.maximum(words.counts - size + 1, 0)
    first = np.concatenate([[0], np.cumsum(counts)])
    # windows of a text start at its first word
    keep = np.repeat(words.first[:-1] - first[:-1], counts) + np.arange(first[-1])
    return Words(mix(joined[keep]), first)


def runs(batch: pa.RecordBatch, column: str = "text", size: int = 1 << 23, rows: int = 10_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of about `size` text bytes and at most `rows` rows."""
    if not batch.num_rows:
        return
    _, offsets = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = min(at + rows, max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1))
        yield batch.slice(at, to - at)
        at = to
