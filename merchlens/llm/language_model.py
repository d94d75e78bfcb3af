"""Perplexity under an interpolated modified Kneser-Ney model of word pairs.

The model is counted in Spark and kept as sorted hash arrays, which the workers
that score texts map into memory:

1. Words: tasks count the words of their texts, and one task per range of
   hashes adds the counts up. A word's number is its place in these arrays.
   Words seen once are kept apart and share one number, and unseen words get
   theirs: what the model learns about rare words is how likely any rare word is.
2. Pairs: the same with pairs of numbers. The tasks that add them up also send
   on, per word, how many words it follows and how many pairs it begins, by
   their counts.
3. Those sums are stored beside the words, in the same order.

What is shuffled are packed arrays, already added up within a task, so a pair
that makes up a third of the corpus costs a few bytes a task. Everything covers
all training texts; sums over the whole vocabulary are a row per file.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlens.llm.corpus import in_fold, read, staged
from merchlens.llm.hash_arrays import look_up, mapped, part_of, save, save_counts
from merchlens.llm.words import Words, hash_words, mix, runs
from merchlens.sources.tables import fresh_dir

END = mix(np.array([0xE4D], np.uint64))[0]
#: Numbers of the rare words and of the start of a text. Words have lower ones.
RARE, START = (1 << 32) - 1, (1 << 32) - 2
#: Text bytes whose words one file holds. Small corpora have 2 ** 6 files.
WORDS_OF = 1 << 28
#: Words or pairs that a task gathers before it passes their counts on.
GATHER = 8_000_000


@dataclass(frozen=True)
class Model:
    """Where the arrays are, and the sums over all of them."""

    folder: str
    word_bits: int
    first: tuple[int, ...]  # number of the first word of each file
    pair_bits: int
    tokens: int
    types: int
    rare: int
    texts: int
    rare_stats: tuple[int, ...] = ()
    start_stats: tuple[int, ...] = ()
    pair_discounts: tuple[float, ...] = ()
    word_discounts: tuple[float, ...] = ()
    pairs: int = 0
    word_rest: float = 0.0


def tokens(column: pa.Array | pa.ChunkedArray) -> Words:
    """Words of each text with the end mark behind them."""
    words = hash_words(column)
    return Words(np.insert(words.hashes, words.first[1:], END), words.first + np.arange(len(words.first)))


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first, dtype=np.int64) if len(first) else counts.astype(np.int64)


def packed(part: np.ndarray, keys: np.ndarray, counts: np.ndarray, parts: int) -> pa.RecordBatch:
    """One row per part with its keys and counts; `part` must ascend."""
    edges = np.searchsorted(part, np.arange(parts + 1))
    own = np.flatnonzero(np.diff(edges))
    return pa.RecordBatch.from_arrays(
        [pa.array(own), pa.array([keys[edges[k] : edges[k + 1]].tobytes() for k in own], pa.binary()),
         pa.array([counts[edges[k] : edges[k + 1]].astype("<u4").tobytes() for k in own], pa.binary())],
        names=["part", "keys", "counts"])


PACKED = "part long, keys binary, counts binary"


def unpacked(rows: pd.DataFrame, kind: str = "<u8") -> tuple[np.ndarray, np.ndarray]:
    return add_up(np.frombuffer(b"".join(rows["keys"]), kind), np.frombuffer(b"".join(rows["counts"]), "<u4"))


def gathered(batches: Iterator[pa.RecordBatch], keys_of, bits: int) -> Iterator[pa.RecordBatch]:
    """Counts of the keys that `keys_of` finds in the texts, by top bits."""
    held: list[np.ndarray] = []
    for batch in batches:
        for run in runs(batch, size=1 << 22):
            held.append(keys_of(run["text"]))
            if sum(map(len, held)) >= GATHER:
                keys, counts = np.unique(np.concatenate(held), return_counts=True)
                yield packed(part_of(keys, bits), keys, counts, 1 << bits)
                held = []
    if held:
        keys, counts = np.unique(np.concatenate(held), return_counts=True)
        yield packed(part_of(keys, bits), keys, counts, 1 << bits)


def count_words(bits: int):
    return lambda batches: gathered(batches, lambda texts: tokens(texts).hashes, bits)


def store_words(folder: str):
    def store(rows: pd.DataFrame) -> pd.DataFrame:
        part = int(rows["part"].iloc[0])
        keys, counts = unpacked(rows)
        often = counts > 1
        save(folder, f"words-{part}", keys[often])
        save_counts(folder, f"words-{part}", counts[often])
        save(folder, f"rare-{part}", keys[~often])
        return pd.DataFrame({"part": [part], "usual": [np.count_nonzero(often)], "tokens": [counts.sum()], "rare": [np.count_nonzero(~often)]})
    return store


def known_words(folder: str, bits: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """File, place in it, and count in training of ascending hashes."""
    part, place, count = look_up(folder, "words", bits, hashes)
    other = np.flatnonzero(count == 0)
    count[other] = look_up(folder, "rare", bits, hashes[other], counted=False)[2]
    return part, place, count


def numbered(model: Model, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and count of each word."""
    different, back = np.unique(hashes, return_inverse=True)
    part, place, count = known_words(model.folder, model.word_bits, different)
    number = np.where(count > 1, np.array(model.first)[part] + place, RARE)
    return number[back].astype(np.uint64), count[back]


def pair_keys(number: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each word with the one before it, as one uniform 64-bit key."""
    before = np.empty_like(number)
    before[1:] = number[:-1]
    before[first[:-1]] = START
    return mix((before << np.uint64(32)) | number)


def unmixed(keys: np.ndarray) -> np.ndarray:
    """The inverse of `mix`."""
    keys = keys ^ (keys >> np.uint64(31)) ^ (keys >> np.uint64(62))
    keys = keys * np.uint64(0x319642B2D24D8EC3)
    keys = keys ^ (keys >> np.uint64(27)) ^ (keys >> np.uint64(54))
    keys = keys * np.uint64(0x96DE1B173F119089)
    return keys ^ (keys >> np.uint64(30)) ^ (keys >> np.uint64(60))


def count_pairs(model: Model):
    def keys(texts: pa.Array) -> np.ndarray:
        found = tokens(texts)
        return pair_keys(numbered(model, found.hashes)[0], found.first)
    return lambda batches: gathered(batches, keys, model.pair_bits)


def store_pairs(model: Model):
    """Stores the pairs and sends on, per word, four sums: words it follows,
    and pairs it begins that were seen once, twice and more often. A key is
    four times the word's number plus the sum's."""
    def store(rows: pd.DataFrame) -> pd.DataFrame:
        part = int(rows["part"].iloc[0])
        keys, counts = unpacked(rows)
        save(model.folder, f"pairs-{part}", keys)
        save_counts(model.folder, f"pairs-{part}", counts)
        pair = unmixed(keys)
        sums = np.concatenate([(pair & np.uint64(0xFFFFFFFF)) * np.uint64(4), (pair >> np.uint64(32)) * np.uint64(4) + np.minimum(counts, 3).astype(np.uint64)])
        keys, sums = np.unique(sums, return_counts=True)
        files = len(model.first)
        out = packed(np.searchsorted(np.array(model.first[1:], np.uint64), keys // np.uint64(4), side="right"), keys, sums, files).to_pandas()
        # how many pairs were seen once to four times
        seen = np.bincount(np.minimum(counts, 5), minlength=6)[1:5]
        return out.assign(**{f"seen_{k + 1}": np.where(np.arange(len(out)) == 0, n, 0) for k, n in enumerate(seen)},
                          pairs=np.where(np.arange(len(out)) == 0, len(counts), 0))
    return store


SEEN = ", ".join(f"seen_{k} long" for k in range(1, 5))


def store_sums(model: Model):
    def store(rows: pd.DataFrame) -> pd.DataFrame:
        part = int(rows["part"].iloc[0])
        keys, sums = unpacked(rows)
        words = len(mapped(model.folder, f"words-{part}", "<u8"))
        table = np.zeros((words, 4), "<u4")
        number, column = (keys >> np.uint64(2)).astype(np.int64), (keys & np.uint64(3)).astype(np.int64)
        usual = number < START
        table[number[usual] - model.first[part], column[usual]] = sums[usual]
        save(model.folder, f"sums-{part}", table.reshape(-1))
        seen = np.bincount(np.minimum(table[:, 0], 5), minlength=6)[1:5]
        special = {(n, c): s for n, c, s in zip(number[~usual], column[~usual], sums[~usual])}
        return pd.DataFrame([{f"seen_{k + 1}": n for k, n in enumerate(seen)} | {"known": np.count_nonzero(table[:, 0])}
                             | {f"{name}_{c}": special.get((n, c), 0) for name, n in (("rare", RARE), ("start", START)) for c in range(4)}])
    return store


SUMS = f"{SEEN}, known long, " + ", ".join(f"{name}_{c} long" for name in ("rare", "start") for c in range(4))


def discounts(seen: list[int]) -> tuple[float, float, float]:
    """What is taken off counts of one, two, and more, from how many counts of
    one to four there are. Too few of them give plain halves."""
    one, two, three, four = (float(n or 0) for n in seen)
    if not (one and two and three):
        return 0.5, 0.5, 0.5
    y = one / (one + 2 * two)
    return tuple(min(max(d, 0.05), k) for d, k in ((1 - 2 * y * two / one, 0.95), (2 - 3 * y * three / two, 1.9), (3 - 4 * y * four / three, 2.9)))


def fit(texts: DataFrame, pair_bits: int | None = None) -> Model | None:
    """A model of the column `text`; None if there is no row."""
    spark = texts.sparkSession
    folder = fresh_dir(spark, "language-model")
    texts = texts.select("text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(6, int(np.ceil(np.log2(max(size, 1) / WORDS_OF))))
    parts = {r["part"]: r for r in texts.mapInArrow(count_words(bits), PACKED).groupBy("part").applyInPandas(
        store_words(folder), "part long, usual long, tokens long, rare long").collect()}  # a row per file
    if not parts:
        return None
    usual = [parts[k]["usual"] if k in parts else 0 for k in range(1 << bits)]
    if sum(usual) >= START:
        raise ValueError("more than four billion words that occur twice; clean the texts first")
    size, rare = (sum(r[c] for r in parts.values()) for c in ("tokens", "rare"))
    end = known_words(folder, bits, np.array([END]))[2][0]
    model = Model(folder, bits, tuple(int(n) for n in np.cumsum([0, *usual[:-1]])), pair_bits or max(6, int(np.ceil(np.log2(size / 2**25)))),
                  size, sum(usual) + rare, rare, int(end))
    sums = staged(texts.mapInArrow(count_pairs(model), PACKED).groupBy("part").applyInPandas(
        store_pairs(model), f"{PACKED}, {SEEN}, pairs long"), "pair-sums")
    total = sums.agg(*[F.sum(c).alias(c) for c in ("seen_1", "seen_2", "seen_3", "seen_4", "pairs")]).first()
    words = sums.select("part", "keys", "counts").groupBy("part").applyInPandas(store_sums(model), SUMS)
    over = words.agg(*[F.sum(c).alias(c) for c in words.columns]).first()
    taken = discounts([over[f"seen_{k}"] for k in range(1, 5)])
    more = over["known"] - over["seen_1"] - over["seen_2"]
    rest = (taken[0] * over["seen_1"] + taken[1] * over["seen_2"] + taken[2] * (more + 1)) / total["pairs"]
    return replace(model, pairs=total["pairs"], pair_discounts=discounts([total[f"seen_{k}"] for k in range(1, 5)]), word_discounts=taken,
                   word_rest=rest, rare_stats=tuple(over[f"rare_{c}"] for c in range(4)), start_stats=tuple(over[f"start_{c}"] for c in range(4)))


def word_table(model: Model, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number, count in training, and the four sums of ascending hashes."""
    part, place, count = known_words(model.folder, model.word_bits, hashes)
    number = np.where(count > 1, np.array(model.first)[part] + place, RARE)
    sums = np.tile(np.array(model.rare_stats, np.int64), (len(hashes), 1))
    edges = np.searchsorted(part, np.arange((1 << model.word_bits) + 1))
    for k in np.flatnonzero(np.diff(edges)):
        own = np.arange(edges[k], edges[k + 1])[count[edges[k] : edges[k + 1]] > 1]
        if len(own) and len(table := mapped(model.folder, f"sums-{k}", "<u4")):
            sums[own] = table.reshape(-1, 4)[place[own]]
    return number.astype(np.uint64), count, sums


def log_probabilities(model: Model, found: Words) -> tuple[np.ndarray, np.ndarray]:
    """log10 probability of each token, and its count in training."""
    different, word = np.unique(found.hashes, return_inverse=True)
    number, count, sums = word_table(model, different)
    rare = number == RARE
    taken = np.array([0.0, *model.word_discounts])[np.minimum(sums[:, 0], 3)]
    alone = (sums[:, 0] - taken) / model.pairs + model.word_rest / (model.types - model.rare + 1)
    # the start of a text stands behind the last word
    begun = np.append(np.where(rare, model.rare, count), model.texts)
    free = np.vstack([sums, model.start_stats])[:, 1:] @ np.array(model.pair_discounts)
    before = np.empty_like(word)
    before[1:] = word[:-1]
    before[found.first[:-1]] = len(different)
    keys, pair = np.unique(pair_keys(number[word], found.first), return_inverse=True)
    seen = look_up(model.folder, "pairs", model.pair_bits, keys)[2][pair]
    taken = np.array([0.0, *model.pair_discounts])[np.minimum(seen, 3)]
    all_before = np.maximum(begun[before], 1)
    back_off = np.where(begun[before] > 0, free[before] / all_before, 1.0)
    chance = (seen - taken) / all_before + back_off * alone[word]
    return np.log10(chance) - np.where(rare, np.log10(model.rare + 1), 0)[word], count[word]


def score_texts(model: Model):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch, size=1 << 22):
                found = tokens(run["text"])
                chance, count = log_probabilities(model, found)
                base = np.log10((count + 0.5) / (model.tokens + 0.5 * (model.types + 1)))
                add = lambda values: pa.array(np.add.reduceat(values, found.first[:-1]))
                yield pa.RecordBatch.from_arrays(
                    [run["doc_id"], pa.array(found.counts), add((count > 0).astype(np.int64)), add(base), add(chance)],
                    names=["doc_id", "n_tokens", "n_known", "base_score", "score"])
    return score


def perplexities(docs: DataFrame, fold: int = 1) -> DataFrame:
    """Scores of all documents of (doc_id, text) under a model of those outside
    `fold`.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score (log10 probability of the text) and perplexity (per token), one row
    per row. A null or empty text is its end mark alone. Repeated rows count
    each time. If every document is held out, there is nothing to learn from,
    and all scores are 0. Other columns are ignored.
    """
    held_out = in_fold(F.col("doc_id"), fold)
    model = fit(docs.where(~held_out))
    if model is None:
        size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")) + 1
        scored = docs.select("doc_id", size.cast("long").alias("n_tokens"), F.lit(0).cast("long").alias("n_known"),
                             F.lit(0.0).alias("base_score"), F.lit(0.0).alias("score"))
    else:
        scored = docs.select("doc_id", "text").mapInArrow(
            score_texts(model), "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.tokens if model else 0).cast("long").alias("train_tokens"), "base_score", "score",
                         F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))


def document_perplexity(spark: SparkSession, base: str) -> DataFrame:
    """Perplexity of all documents."""
    return perplexities(read(spark, base, "documents"))
