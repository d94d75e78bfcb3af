"""The word-pair model against one kept in dictionaries, and counts beyond 32 bits."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from merchlens.llm import language_model as lm
from merchlens.llm.hash_arrays import look_up


def tokens(text: str | None) -> list[str]:
    return [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w] + ["</end>"]


class Plain:
    """Interpolated modified Kneser-Ney over word pairs; words seen once are one word."""

    def __init__(self, texts: list[str | None]):
        self.count = Counter(w for t in texts for w in tokens(t))
        self.once = sum(n == 1 for n in self.count.values())
        self.pairs = Counter(pair for t in texts for pair in self.pairs_of(t))
        self.follows = Counter(b for _, b in self.pairs)
        self.begun = Counter()
        for (a, _), n in self.pairs.items():
            self.begun[a] += n
        self.pair_cut = self.cuts(self.pairs.values())
        usual = [n for w, n in self.follows.items() if w != "<rare>"]
        self.word_cut = self.cuts(usual)
        self.rest = (sum(self.word_cut[min(n, 3)] for n in usual) + self.word_cut[3]) / len(self.pairs)

    def name(self, word: str) -> str:
        return word if self.count[word] > 1 else "<rare>"

    def pairs_of(self, text: str | None) -> list[tuple[str, str]]:
        names = ["<start>", *map(self.name, tokens(text))]
        return list(zip(names, names[1:]))

    @staticmethod
    def cuts(counts) -> list[float]:
        return [0.0, *lm.discounts([sum(c == k for c in counts) for k in range(1, 5)])]

    def log10(self, text: str | None) -> float:
        total = 0.0
        for word, (a, b) in zip(tokens(text), self.pairs_of(text)):
            follows = self.follows[b]
            alone = (follows - self.word_cut[min(follows, 3)]) / len(self.pairs) + self.rest / (len(self.count) - self.once + 1)
            chance = alone
            if self.begun[a]:
                free = sum(self.pair_cut[min(n, 3)] for (x, _), n in self.pairs.items() if x == a)
                n = self.pairs[(a, b)]
                chance = (n - self.pair_cut[min(n, 3)] + free * alone) / self.begun[a]
            total += math.log10(chance / (self.once + 1 if b == "<rare>" else 1))
        return total


def test_scores_match_a_plain_model(spark):
    pick = random.Random(8)
    words = [f"W{i}" for i in range(60)]
    texts = [" ".join(words[min(int(pick.expovariate(0.12)), 59)] for _ in range(pick.randint(0, 40))) for _ in range(80)] + [None, "", "never seen before"]
    found = {r.doc_id: r for r in lm.perplexities(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)).collect()}
    plain = Plain([t for i, t in enumerate(texts) if zlib.crc32(str(i).encode()) % 5 != 1])
    for i, text in enumerate(texts):
        assert found[i].n_known == sum(plain.count[w] > 0 for w in tokens(text))
        assert found[i].score == pytest.approx(plain.log10(text)), text


def test_counts_beyond_32_bits(scratch_dir):
    """Made-up sums of tasks: one word is seen eight thousand million times, one twice, and one once."""
    keys = np.array([3, 5, 9], np.uint64)
    rows = pd.DataFrame({"part": [0, 0], "keys": [keys.tobytes(), keys[:2].tobytes()],
                         "counts": [np.array([4 * 10**9, 1, 1], "<u4").tobytes(), np.array([4 * 10**9, 1], "<u4").tobytes()]})
    stored = lm.store_words(scratch_dir)(rows).iloc[0]
    assert (stored["tokens"], stored["usual"], stored["rare"]) == (8 * 10**9 + 3, 2, 1)
    assert look_up(scratch_dir, "words", 6, keys)[2].tolist() == [8 * 10**9, 2, 0]
    assert lm.known_words(scratch_dir, 6, keys)[2].tolist() == [8 * 10**9, 2, 1]
