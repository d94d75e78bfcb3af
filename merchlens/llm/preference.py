"""Document quality by pairwise ranking.

A Bradley-Terry model gives each document a score so that the better document
of a pair wins with the probability logistic(score difference). It is fitted
to pairs of a good and a bad document by logistic loss on the difference of
their features, and the cut between good and bad is a quantile of the scores.
Every labelled document takes part in both: it meets some documents of the
other kind, and tasks sum up what the pairs say, so that only sums leave them.

The features describe the whole text: the bytes it is made of, and how its
words repeat. They are computed once and stored, some hundred bytes a
document; labels are joined to them, never to the texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlens.llm.corpus import in_fold, read, staged
from merchlens.llm.words import hash_spans, mix, runs, spans, text_bytes

#: Documents of the other kind that each labelled document meets at least.
MEETS = 3
#: Labelled documents that are paired with each other in one group, and how many of the rarer kind a group gets.
GROUP, RARER = 4096, 64

#: Kinds of bytes whose shares are features.
KINDS = {"lower": b"abcdefghijklmnopqrstuvwxyz", "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789",
         "stop": b".,;:?", "loud": b"!", "bar": b"|", "mark": b"#$%&*<>=@^~_\\/+", "quote": b"\"'`()[]{}-", "line": b"\n",
         "other": bytes(range(128, 256))}
_KIND = np.full(256, len(KINDS), np.int64)
for _k, _bytes in enumerate(KINDS.values()):
    _KIND[np.frombuffer(_bytes, np.uint8)] = _k


def features(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row of numbers per text; an empty text has zeros only."""
    data, offsets = text_bytes(column)
    n, kinds = len(offsets) - 1, len(KINDS) + 1
    row = np.repeat(np.arange(n), np.diff(offsets))
    shares = np.bincount(row * kinds + _KIND[data], minlength=n * kinds).reshape(n, kinds)[:, :-1]
    shares = shares / np.maximum(np.diff(offsets), 1)[:, None]
    starts, ends = spans(data, offsets)
    first = np.searchsorted(starts, offsets)
    counts = np.diff(first)
    word = hash_spans(data, starts, ends)
    of = np.repeat(np.arange(n), counts)
    each = np.maximum(counts, 1)
    _, place = np.unique(mix(word + of.astype(np.uint64)), return_index=True)
    different = np.bincount(of[place], minlength=n) / each
    same = np.zeros(len(word), bool)
    same[1:] = (word[1:] == word[:-1]) & (of[1:] == of[:-1])
    repeated = np.bincount(of[same], minlength=n) / each
    length = np.bincount(of, ends - starts, minlength=n) / each
    short = np.bincount(of[ends - starts == 1], minlength=n) / each
    size = np.log1p(counts)
    return np.column_stack([shares, np.sqrt(shares), different * (counts > 0), repeated, length / 10, short, size / 10,
                            (1 - different) * size * (counts > 0)])


def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in runs(batch, size=1 << 21):
            values = features(part["text"])
            ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.ListArray.from_arrays(pa.array(ends), pa.array(values.reshape(-1).astype(np.float32)))],
                names=["doc_id", "features"])


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row of numbers per list; all lists are equally long."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def meet(group: pa.Table) -> pa.Table:
    """Feature differences of pairs of a good and a bad row, in which every row takes part."""
    group = group.sort_by([("place", "ascending"), ("good", "ascending")])
    values, kind = matrix(group["features"]), group["good"].to_numpy()
    good, bad = np.flatnonzero(kind), np.flatnonzero(~kind)
    if not len(good) or not len(bad):
        return pa.table({"difference": pa.array([], pa.list_(pa.float32()))})
    each = np.arange(max(len(good), len(bad)))
    found = np.concatenate([values[good[each % len(good)]] - values[bad[(each + k) % len(bad)]] for k in range(MEETS)])
    ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
    return pa.table({"difference": pa.ListArray.from_arrays(pa.array(ends), pa.array(found.reshape(-1).astype(np.float32)))})


def pairs(labelled: DataFrame, good: int, bad: int) -> DataFrame:
    """Pairs of all rows of (doc_id, features, good), formed in groups by a
    hash of the id. Where one kind is rare, its rows go to several groups."""
    groups = max(1, (good + bad) // GROUP)
    copies = min(groups, math.ceil(RARER * groups / min(good, bad)))
    last = F.when(F.col("good") == F.lit(good <= bad), F.lit(copies - 1)).otherwise(F.lit(0))
    dealt = labelled.select("features", "good", F.xxhash64("doc_id").alias("place"), F.explode(F.sequence(F.lit(0), last)).alias("copy"))
    group = F.pmod(F.pmod("place", F.lit(groups)) + F.col("copy"), F.lit(groups))
    return dealt.select("features", "good", "place", group.alias("group")).groupBy("group").applyInArrow(meet, "difference array<float>")


def fit_scores(met: DataFrame, scale: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Weights of the features divided by `scale`, by Newton steps over all pairs."""
    size = len(scale)
    weights = np.zeros(size)
    for _ in range(25):

        def sums(batches: Iterator[pa.RecordBatch], weights: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            total = np.zeros(1 + size + size * size)
            for batch in batches:
                x = matrix(batch["difference"]) / scale
                wins = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
                total += np.concatenate([[len(x)], x.T @ (1 - wins), ((x * (wins * (1 - wins))[:, None]).T @ x).reshape(-1)])
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], names=["total"])

        total = np.sum([r["total"] for r in met.mapInArrow(sums, "total array<double>").collect()], axis=0)  # a row per task
        slope = total[1 : size + 1] / total[0] - penalty * weights
        curve = total[size + 1 :].reshape(size, size) / total[0] + penalty * np.eye(size)
        step = np.linalg.solve(curve, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def cut_after(scores: DataFrame, place: int, count: int, error: float = 1e-4) -> float:
    """Halfway between the values of `raw` at `place`, counted from 1, and at
    the next one. Only values close to them are sorted."""
    near = [max(0.0, (place - 1) / count - 2 * error), min(1.0, (place + 1) / count + 2 * error)]
    low, high = scores.approxQuantile("raw", near, error)
    before = scores.where(F.col("raw") < low).count()
    rows = scores.where(F.col("raw").between(low, high)).groupBy("raw").count().orderBy("raw").collect()
    ends = before + np.cumsum([r["count"] for r in rows])
    return sum(rows[np.searchsorted(ends, k)]["raw"] for k in (place, place + 1)) / 2


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Scores of all documents of (doc_id, text), learned from all `labels` of
    (doc_id, quality) outside fold 0.

    Returns doc_id, held_out, score and predicted, one row per row. Scores lie
    between 0 and 1 and equal `threshold` at the quantile that the share of
    bad labels names. Null and empty texts have the features of an empty text.
    Null labels are ignored, and repeated ones count once each; if all labels
    agree or none is left, every score is 0.5. Other columns are ignored.
    """
    described = staged(docs.select("doc_id", "text").mapInArrow(describe, "doc_id long, features array<float>"), "features")
    known = labels.where("quality is not null").select(F.col("doc_id").alias("labelled"), (F.col("quality") == 1).alias("good"))
    labelled = staged(described.where(~in_fold(F.col("doc_id"), 0)).join(known, F.col("doc_id") == F.col("labelled"))
                      .select("doc_id", "features", "good"), "labelled")
    counts = {r["good"]: r["count"] for r in labelled.groupBy("good").count().collect()}
    raw, shift = F.lit(0.0), 0.0
    if len(counts) == 2:
        size = len(labelled.first()["features"])
        scale = np.array(labelled.agg(*[F.stddev_pop(F.col("features")[k]) for k in range(size)]).first()) + 1e-3
        weights = fit_scores(staged(pairs(labelled, counts[True], counts[False]), "pairs"), scale)
        # Rounded, as the last digits of sums depend on their order.
        factors = F.array(*[F.lit(float(f"{w:.9g}")) for w in weights / scale])
        raw = F.aggregate(F.zip_with("features", factors, lambda x, w: x * w), F.lit(0.0), lambda total, x: total + x)
        shift = math.log(threshold / (1 - threshold)) - cut_after(labelled.select(raw.alias("raw")), counts[False], sum(counts.values()))
    scored = described.select("doc_id", in_fold(F.col("doc_id"), 0).alias("held_out"), (1 / (1 + F.exp(-(raw + F.lit(shift))))).alias("score"))
    return scored.select("*", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality scores of all documents."""
    return quality_scores(read(spark, base, "documents"), read(spark, base, "labels"))
