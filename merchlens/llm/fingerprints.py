"""Fingerprints of whole texts that stay alike when a text is edited.

Every byte of a text forms a triplet with the bytes 4 and 9 places after it.
Triplets are hashed into 1024 buckets and counted, and the fingerprint keeps for
each bucket only the quartile of its count among all buckets, two bits, beside
the length of the text. Bytes so far apart reach over words, so two texts that
merely share a language differ in most buckets, while a text keeps most of its
quartiles when a part of it is replaced.

A fingerprint has one size for any text and no state, so tables are
fingerprinted row by row without a shuffle, and any two fingerprints can be
compared without their texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from merchlens.llm.words import text_bytes

BUCKETS = 1024
GAPS = (4, 9)
#: Differences of a bucket's quartile that unrelated texts have on average.
UNRELATED = 1.25
#: Share of the difference that lengths add, in full from a factor of 4 on.
LENGTH_SHARE, LENGTH_FULL = 0.25, 16
#: Text bytes and texts counted at a time.
BYTES, TEXTS = 1 << 21, 2048


def bucket_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hashed triplets of each text per bucket. Behind its end, a text counts as
    going on with zeros, so that short texts have triplets as well."""
    size = np.diff(offsets)
    left = np.repeat(offsets[1:], size) - np.arange(len(data))
    triplet = data.astype(np.uint32)
    for k, gap in enumerate(GAPS, start=1):
        later = np.zeros(len(data), np.uint32)
        later[: max(len(data) - gap, 0)] = data[gap:]
        later[left <= gap] = 0
        triplet |= later << np.uint32(8 * k)
    # Multiplying by 2^32 over the golden ratio spreads near values; the upper ten bits name the bucket.
    bucket = ((triplet + np.uint32(1)) * np.uint32(2654435769)) >> np.uint32(22)
    text = np.repeat(np.arange(len(size)) * BUCKETS, size)
    return np.bincount(text + bucket, minlength=len(size) * BUCKETS).reshape(len(size), BUCKETS)


def digests(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of bytes per text: its length, then four quartiles to a byte."""
    counts = bucket_counts(data, offsets)
    ordered = np.sort(counts, axis=1)
    quartile = sum((counts > ordered[:, BUCKETS * k // 4 - 1, None]).astype(np.uint8) for k in (1, 2, 3))
    packed = quartile.reshape(len(counts), -1, 4) << np.array([0, 2, 4, 6], np.uint8)
    length = np.minimum(np.round(8 * np.log2(1 + np.diff(offsets))), 255)
    return np.column_stack([length.astype(np.uint8), packed.sum(axis=2, dtype=np.uint8)])


def parts(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    at = 0
    while at < len(offsets) - 1:
        to = int(np.searchsorted(offsets, offsets[at] + BYTES, side="right")) - 1
        to = min(max(at + 1, to), at + TEXTS, len(offsets) - 1)
        yield at, to
        at = to


@F.arrow_udf(StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """The fingerprint of a text, in hexadecimal. A null counts as an empty text;
    equal texts have equal fingerprints."""
    data, offsets = text_bytes(text)
    found = [digests(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]).tobytes().hex() for a, b in parts(offsets)]
    size = 2 * (1 + BUCKETS // 4)
    whole = "".join(found)
    return pa.array([whole[i : i + size] for i in range(0, len(whole), size)], pa.string())


def opened(fingerprints: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    rows = np.frombuffer(bytes.fromhex("".join(fingerprints)), np.uint8).reshape(len(fingerprints), -1)
    quartile = rows[:, 1:, None] >> np.array([0, 2, 4, 6], np.uint8) & 3
    return rows[:, 0].astype(int), quartile.reshape(len(rows), BUCKETS).astype(np.int8)


@F.pandas_udf(DoubleType())
def likeness(one: pd.Series, other: pd.Series) -> pd.Series:
    """How alike two fingerprints are: 1 for equal ones, about 0 for those of
    unrelated texts, and null if either is null."""
    both = (one.notna() & other.notna()).to_numpy()
    result = np.full(len(one), np.nan)
    rows = np.flatnonzero(both)
    for at in range(0, len(rows), TEXTS):
        part = rows[at : at + TEXTS]
        (length, quartile), (other_length, other_quartile) = opened(one.iloc[part]), opened(other.iloc[part])
        apart = np.abs(quartile - other_quartile).sum(axis=1) / (UNRELATED * BUCKETS)
        longer = np.minimum(np.abs(length - other_length) / LENGTH_FULL, 1)
        result[part] = 1 - np.minimum(apart + LENGTH_SHARE * longer, 1)
    return pd.Series(result).astype(object).where(both, None)
