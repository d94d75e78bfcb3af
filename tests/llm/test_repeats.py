"""Periodic runs against a search that tries every period, on made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from merchlens.llm.repeats import LEAST, collapse_runs, periodic_runs, run_summary

SPACE = r"[\x20\x09-\x0D]+"


def brute_force(words: list, least: int = LEAST) -> list[tuple[int, int, int]]:
    found, n = [], len(words)
    for q in range(1, n // 2 + 1):
        at = 0
        while at + q < n:
            end = at
            while end + q < n and words[end] == words[end + q]:
                end += 1
            length = end - at + q
            part = words[at : at + length]
            if end > at and length >= max(least, 2 * q) and not any(part[p:] == part[:-p] for p in range(1, q)):
                found.append((at, length, q))
            at = max(end, at + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up() -> list[str | None]:
    pick = random.Random(5)
    texts = []
    for k in range(150):
        words = [pick.choice(["a", "A", "b", "é", "cc"][: pick.choice([1, 2, 3, 5])]) for _ in range(pick.randint(0, 60))]
        if k % 3 == 0 and words:
            words = [words[i % pick.randint(1, 9) % len(words)] for i in range(len(words))]
        if k % 5 == 0:
            words = words + [f"w{i}" for i in range(9)] + words
        texts.append(pick.choice([" ", "\n\t"]).join(words) + pick.choice(["", " "]))
    return texts + [None, "", " \n", "the " * 30_000, texts[0], texts[0]]


@pytest.mark.parametrize("least", [2, 5, 12])
def test_runs_of_sequences(least):
    pick = random.Random(least)
    for _ in range(400):
        period = pick.randint(1, 9)
        words = [pick.randint(0, 3) for _ in range(pick.randint(0, 40))]
        if pick.random() < 0.4:
            words = [words[i % period % len(words)] for i in range(len(words))]
        assert [tuple(r) for r in periodic_runs(np.array(words, np.uint64), least).tolist()] == brute_force(words, least), words


def test_runs_and_collapsed_texts(spark):
    texts = made_up()
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, runs int, n_words int").repartition(3)
    found = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = [w for w in re.split(SPACE, text or "") if w]
        runs = [(0, len(words), 1)] if len(words) > 1000 else brute_force(words)
        again = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert found[i].n_words == len(words)
        assert [tuple(r) for r in found[i].runs] == runs, text
        assert found[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in again)


def test_summary_takes_the_longest_run(spark):
    texts = ["a " * 12 + "x " + "b c " * 10 + "x " + "d e " * 10, "no run here", None]
    rows = {r.doc_id: r for r in run_summary(collapse_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))).collect()}
    assert rows[0][1:6] == (3, 13, 20, 2, 10_000)
    assert rows[1][1:6] == rows[2][1:6] == (0, None, None, None, None)
    assert run_summary(collapse_runs(spark.createDataFrame([], "doc_id long, text string"))).collect() == []
