"""Fingerprints against a slow count of the triplets, and how well they tell
edited texts from other ones."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from merchlens.llm.fingerprints import BUCKETS, fingerprint, likeness


def slow(text: str | None) -> str:
    data = (text or "").encode() + bytes(9)
    counts = np.zeros(BUCKETS, int)
    for i in range(len(data) - 9):
        triplet = data[i] | data[i + 4] << 8 | data[i + 9] << 16
        counts[((triplet + 1) * 2654435769 % 2**32) >> 22] += 1
    ranked = sorted(counts)
    codes = [sum(c > ranked[BUCKETS * k // 4 - 1] for k in (1, 2, 3)) for c in counts]
    packed = [codes[i] | codes[i + 1] << 2 | codes[i + 2] << 4 | codes[i + 3] << 6 for i in range(0, BUCKETS, 4)]
    return bytes([min(round(8 * float(np.log2(len(data) - 8))), 255), *packed]).hex()


def sentence(pick: random.Random, n: int) -> str:
    words = "the cat and dog walk with their friends through green garden of old town while rain falls on many small roofs".split()
    return " ".join(pick.choice(words) + pick.choice(["", "s", "ed"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(2)
    return [sentence(pick, pick.randint(1, 600)) for _ in range(200)] + [None, "", "a", "ü漢", "x" * 300_000, sentence(pick, 40_000)]


def test_matches_a_slow_count(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r[0]: r[1] for r in docs.select("doc_id", fingerprint("text")).collect()}
    assert all(found[i] == slow(t) for i, t in enumerate(texts))
    assert found[200] == found[201]


def test_edited_texts_are_nearer_than_others(spark, texts):
    long = [t for t in texts if t and 400 < len(t) < 10_000]
    rows = [(t, t[: -len(t) // 3] + other[: len(t) // 3], other) for t, other in zip(long, long[1:])]
    docs = spark.createDataFrame(pd.DataFrame(rows, columns=["text", "edited", "other"]))
    marks = docs.select(*[fingerprint(c).alias(c) for c in docs.columns])
    near = marks.select(likeness("text", "edited"), likeness("text", "other"), likeness("text", "text")).toPandas().to_numpy()
    assert (near[:, 0] > near[:, 1]).mean() > 0.98
    assert near.min() >= 0 and (near[:, 2] == 1).all()


def test_nulls_and_empty_tables(spark):
    docs = spark.createDataFrame([("a",), (None,)], "mark string")
    assert [r[0] for r in docs.select(likeness("mark", "mark")).where("false").collect()] == []
    assert [r[0] for r in docs.where("mark is null").select(likeness("mark", "mark")).collect()] == [None]
