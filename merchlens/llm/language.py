"""Language identification with error-correcting output codes.

Each language has a codeword, and one binary classifier per bit predicts that
bit from the counts of hashed letter n-grams. A text gets the language whose
codeword loses least, where a wrong bit costs more the surer its classifier
was. With four languages, any two codewords differ in four of seven bits, so
one classifier may err.

Texts never leave their task: the tasks count n-grams of the whole text and
apply the classifiers, which have a fixed size. They are fitted on a sample in
which every language has the same number of texts, or all that it has: its
share of `MAX_TEXTS`, and `LEAST_TEXTS` at least, in the order of a hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchlens.llm.corpus import in_fold, read, staged
from merchlens.llm.words import runs, text_bytes

MAX_TEXTS = 6000
LEAST_TEXTS = 20
BUCKETS = 2048
GRAMS = 4
#: Texts counted at a time, so that the counts stay in the processor's cache.
ROWS = 128

# ASCII letters are folded, all other ASCII characters count as a space.
_LETTER = np.full(256, 32, np.uint32)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def gram_counts(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Square roots of the counts of 1- to 4-grams by bucket, scaled to length
    1. Grams of spaces only are left out."""
    data, offsets = text_bytes(column)
    n = len(offsets) - 1
    row = np.repeat(np.arange(n, dtype=np.int32) * BUCKETS, np.diff(offsets))
    letters = _LETTER[data]
    counts = np.zeros(n * BUCKETS, np.int64)
    gram = np.zeros(len(letters), np.uint32)
    for size in range(1, GRAMS + 1):
        if len(letters) < size:
            break
        gram = gram[: len(letters) - size + 1] * np.uint32(0x01000193) + letters[size - 1 :]
        bucket = ((gram * np.uint32(0x9E3779B1)) >> np.uint32(21)).astype(np.int32)
        whole = (row[: len(gram)] == row[size - 1 :]) & (letters[: len(gram)] + letters[size - 1 :] != 64)
        counts += np.bincount((row[: len(gram)] + bucket)[whole], minlength=n * BUCKETS)
    roots = np.sqrt(counts.reshape(n, BUCKETS), dtype=np.float32)
    return roots / np.maximum(np.linalg.norm(roots, axis=1, keepdims=True), 1)


def codewords(classes: int, seed: int = 3) -> np.ndarray:
    """Codewords of -1 and 1, one row per class. Up to seven classes get every
    useful bit; beyond, the best of 200 random codes is taken."""
    if classes < 2:
        return np.ones((classes, 1))
    if classes <= 7:
        return np.array([(1, *bits) for bits in product((1, -1), repeat=classes - 1) if -1 in bits], dtype=float).T
    pick, best, widest = np.random.default_rng(seed), None, -1
    for _ in range(200):
        code = pick.choice([-1.0, 1.0], (classes, 15 + 8 * int(np.ceil(np.log2(classes)))))
        distance = (code.shape[1] - code @ code.T) / 2 + np.eye(classes) * code.shape[1]
        if distance.min() > widest and np.abs(code.sum(axis=0)).max() < classes:
            best, widest = code, distance.min()
    return best


def fit_bits(values: np.ndarray, bits: np.ndarray, steps: int = 300, rate: float = 20.0, penalty: float = 1e-5) -> np.ndarray:
    """Weights of one logistic classifier per column of `bits`, the last row
    being the offsets."""
    values = np.column_stack([values, np.ones(len(values), np.float32)]).astype(np.float32)
    weights = np.zeros((values.shape[1], bits.shape[1]), np.float32)
    speed = np.zeros_like(weights)
    bits = bits.astype(np.float32)
    for _ in range(steps):
        loss = bits / (1 + np.exp(np.clip(bits * (values @ weights), -30, 30)))
        speed = 0.9 * speed + values.T @ loss / len(values) - penalty * weights
        weights += rate * 0.1 * speed
    return weights


def decode(values: np.ndarray, weights: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best class of each row, its share of the belief, and whether the lead on
    the second best is less than one sure bit."""
    margin = values @ weights[:-1] + weights[-1]
    loss = np.log1p(np.exp(-np.clip(margin[:, None, :] * code[None], -30, 30))).sum(axis=2)
    belief = np.exp(loss.min(axis=1, keepdims=True) - loss)
    lead = np.diff(np.sort(loss, axis=1)[:, :2], axis=1)[:, 0] if code.shape[0] > 1 else np.full(len(loss), np.inf)
    return loss.argmin(axis=1), belief.max(axis=1) / belief.sum(axis=1), lead < 1


def count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in runs(batch, size=1 << 20, rows=ROWS):
            values = gram_counts(part["text"]).astype(np.float16)
            yield pa.RecordBatch.from_arrays([part["lang"], pa.array([v.tobytes() for v in values], pa.binary())], names=["lang", "grams"])


def predict(names: list[str], weights: np.ndarray, code: np.ndarray):
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(names, pa.string())
        for batch in batches:
            for part in runs(batch, size=1 << 20, rows=ROWS):
                best, belief, unsure = decode(gram_counts(part["text"]), weights, code)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["lettered"], known.take(pa.array(best)), pa.array(belief.astype(float)), pa.array(unsure)],
                    names=["doc_id", "lettered", "lang", "belief", "unsure"])
    return label


def is_lettered() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def sample(docs: DataFrame, max_texts: int = MAX_TEXTS) -> DataFrame:
    """(lang, text): as many texts of each language that is named outside fold 0."""
    place = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)
    labelled = docs.where(~in_fold(F.col("doc_id"), 0) & F.col("lang").isNotNull() & is_lettered()).select("lang", "text", place.alias("place"))
    counts = staged(labelled.groupBy(F.col("lang").alias("of")).agg(F.count("*").alias("texts")), "languages")
    each = max(LEAST_TEXTS, max_texts // max(counts.count(), 1))
    # Sorted are only about three times as many texts as are wanted.
    near = F.col("place") / F.lit(2.0**63) <= F.lit(3.0 * each) / F.col("texts")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
    return (labelled.join(counts, F.col("lang") == F.col("of")).where(near)
            .select("lang", "text", rank.alias("rank")).where(F.col("rank") <= each).select("lang", "text"))


def identify(docs: DataFrame, max_texts: int = MAX_TEXTS) -> DataFrame:
    """The language of each document of (doc_id, text, lang), learned from the
    `lang` of documents outside fold 0.

    Returns doc_id, held_out, lang_pred, score (0 to 1) and ambiguous, one row
    per row. Texts that are null or have no letter are `und` with score 0 and
    ambiguous, and so are all if no document names its language. Other columns
    are ignored.
    """
    lettered = is_lettered()
    taught = staged(sample(docs, max_texts), "language-sample").mapInArrow(count_texts, "lang string, grams binary").toPandas()
    held_out = in_fold(F.col("doc_id"), 0)
    if taught.empty:
        return docs.select("doc_id", held_out.alias("held_out"), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(True).alias("ambiguous"))
    names, own = np.unique(taught["lang"].to_numpy(dtype=str), return_inverse=True)
    code = codewords(len(names))
    values = np.frombuffer(b"".join(taught["grams"]), np.float16).reshape(-1, BUCKETS)
    weights = fit_bits(values, code[own])
    labelled = docs.select("doc_id", "text", lettered.alias("lettered")).mapInArrow(
        predict(names.tolist(), weights, code), "doc_id long, lettered boolean, lang string, belief double, unsure boolean")
    return labelled.select(
        "doc_id", held_out.alias("held_out"), F.when(F.col("lettered"), F.col("lang")).otherwise("und").alias("lang_pred"),
        F.when(F.col("lettered"), F.col("belief")).otherwise(0.0).alias("score"),
        (~F.col("lettered") | F.col("unsure")).alias("ambiguous"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of all documents."""
    return identify(read(spark, base, "documents"))
