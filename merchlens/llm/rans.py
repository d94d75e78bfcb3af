"""An entropy coder for integer sequences: static range asymmetric numeral
systems (rANS) with interleaved states.

A frequency table over the values that occur is shared by any number of
blocks. Within a block, value i belongs to lane i modulo `LANES`; each lane has
a state of its own, and all lanes take each step together as one array
operation. Every `STEPS` steps the states are kept as a checkpoint, so that a
block can be decoded in pieces, at once or by different workers.
"""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass

import numpy as np

LANES = 1024
STEPS = 128
#: Frequencies sum to 2 ** SCALE.
SCALE = 20
_LOW = np.uint64(1 << 31)
_HEAD = struct.Struct("<4sHHIIII")
MAGIC, VERSION = b"rANS", 1


@dataclass
class Table:
    """Values in ascending order with their frequencies."""

    values: np.ndarray
    frequency: np.ndarray

    @classmethod
    def of(cls, sample: np.ndarray) -> Table:
        """A table for the values of `sample`, up to half a million of them."""
        values, counts = np.unique(sample, return_counts=True)
        if len(values) > 1 << SCALE - 1:
            raise ValueError(f"{len(values)} different values are too many for one table")
        # one each, and the rest in proportion; what rounding leaves goes to the most frequent
        free = (1 << SCALE) - len(values)
        frequency = 1 + counts * free // max(counts.sum(), 1)
        if len(values):
            frequency[counts.argmax()] += (1 << SCALE) - frequency.sum()
        return cls(values.astype(np.uint32), frequency.astype(np.uint32))

    def dump(self) -> bytes:
        return struct.pack("<I", len(self.values)) + self.values.astype("<u4").tobytes() + self.frequency.astype("<u4").tobytes()

    @classmethod
    def load(cls, data: bytes) -> Table:
        n = struct.unpack_from("<I", data)[0]
        return cls(np.frombuffer(data, "<u4", n, 4), np.frombuffer(data, "<u4", n, 4 + 4 * n))

    def starts(self) -> np.ndarray:
        return np.cumsum(self.frequency, dtype=np.uint64) - self.frequency


def encode(sequence: np.ndarray, table: Table) -> bytes:
    """One block: head, checkpoints, words, and a checksum of it all."""
    n = len(sequence)
    steps = -(-n // LANES)
    symbol = np.searchsorted(table.values, sequence)
    frequency, start = table.frequency.astype(np.uint64)[symbol], table.starts()[symbol]
    state = np.full(LANES, _LOW, np.uint64)
    limit = frequency << np.uint64(63 - SCALE)
    words, kept, count = [], [], 0
    for step in range(steps - 1, -1, -1):
        part = slice(step * LANES, min((step + 1) * LANES, n))
        f, x = frequency[part], state[: part.stop - part.start]
        full = x >= limit[part]
        out = x[full].astype(np.uint32)
        words.append(out)
        count += len(out)
        x[full] >>= np.uint64(32)
        quotient = x // f
        x[:] = (quotient << np.uint64(SCALE)) + (x - quotient * f) + start[part]
        if step % STEPS == 0:
            kept.append((count, state.copy()))
    stream = np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32)
    kept.reverse()
    places = np.array([count - c for c, _ in kept], "<u4")
    body = (places.tobytes() + b"".join(s.astype("<u8").tobytes() for _, s in kept) + stream.astype("<u4").tobytes())
    return _HEAD.pack(MAGIC, VERSION, LANES, n, STEPS, len(kept), zlib.crc32(body)) + body


def decode(block: bytes, table: Table, lookup: np.ndarray | None = None, first: int = 0, last: int | None = None) -> np.ndarray:
    """The sequence of a block, or its pieces from checkpoint `first` up to,
    not including, `last`. A damaged block raises ValueError."""
    magic, version, lanes, n, every, pieces, checksum = _HEAD.unpack_from(block)
    body = memoryview(block)[_HEAD.size :]
    if magic != MAGIC or version != VERSION or zlib.crc32(body) != checksum:
        raise ValueError("this is no whole rANS block")
    last = pieces if last is None else min(last, pieces)
    if first >= last:
        return np.zeros(0, np.uint32)
    places = np.frombuffer(body, "<u4", pieces)
    states = np.frombuffer(body, "<u8", pieces * lanes, 4 * pieces).reshape(pieces, lanes)
    stream = np.frombuffer(body, "<u4", offset=(4 + 8 * lanes) * pieces).astype(np.uint64)
    lookup = symbols(table) if lookup is None else lookup
    frequency, start = table.frequency.astype(np.uint64), table.starts()
    begin, end = first * every * lanes, min(last * every * lanes, n)
    out = np.empty(end - begin, np.uint32)
    state, at = states[first].copy(), int(places[first])
    mask = np.uint64((1 << SCALE) - 1)
    for low in range(begin, end, lanes):
        x = state[: min(lanes, end - low)]
        slot = x & mask
        symbol = lookup[slot]
        out[low - begin : low - begin + len(x)] = symbol
        x[:] = frequency[symbol] * (x >> np.uint64(SCALE)) + slot - start[symbol]
        empty = np.flatnonzero(x < _LOW)
        x[empty] = (x[empty] << np.uint64(32)) | stream[at : at + len(empty)]
        at += len(empty)
    return table.values[out]


def symbols(table: Table) -> np.ndarray:
    """Which value each slot of the range stands for, as a row of the table."""
    return np.repeat(np.arange(len(table.values), dtype=np.uint32), table.frequency)
