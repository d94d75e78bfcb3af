"""Mixing sources to target weights.

Each source gets a budget of words and is read in a random order that a hash
key fixes: whole passes first, then the documents with the smallest keys, and
the first words of the document on which the budget ends.

The cut is found with distributed prefix sums. Keys are dealt into ranges, the
square root of the source's document count of them, so that neither the sums
of a source nor the keys of one range grow large. The range in which the
budget ends is sorted, and no other. What comes out is one row per source:
passes, last key, words of the last document. It is applied to the documents
by source, so no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchlens.llm.corpus import SPACE, read, staged

WORD = r"[^\x20\x09-\x0D]+"


def sizes(docs: DataFrame, seed: int) -> DataFrame:
    """(doc_id, source, size, key) of each document; a null text has size 0."""
    return docs.select("doc_id", "source", *measures(seed))


def measures(seed: int) -> list[Column]:
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    # 63 bits, so that keys sort as they fall into ranges
    return [size.alias("size"), F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1).alias("key")]


def targets(sized: DataFrame, weights: list[float], repeat_limit: float) -> DataFrame:
    """(source, source_size, documents, target): one row per source.

    Sources take the weights in turn, by code point, null last. Together they
    share as many words as there are. A source's target stops at
    `repeat_limit` times its size, and the others share the rest by weight.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    # one row per source from here on
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights))
    limit = F.col("source_size") * F.lit(float(repeat_limit))
    ranked = totals.select("*", weight.alias("weight"), limit.alias("limit"))
    by_need = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    before = F.sum("limit").over(by_need) - F.col("limit")
    open_weight = F.sum("weight").over(everything) - F.sum("weight").over(by_need) + F.col("weight")
    # Words per unit of weight if all sources up to this one stood at their
    # limits. It rises as long as they do, so the highest is the true one.
    share = (F.sum("source_size").over(everything) - before) / open_weight
    return (ranked.select("*", share.alias("share")).select("*", F.max("share").over(everything).alias("level"))
            .select("source", "source_size", "documents", F.least("limit", F.col("level") * F.col("weight")).alias("target")))


def cuts(sized: DataFrame, wanted: DataFrame) -> DataFrame:
    """The reading plan per source: (source, source_size, target, passes,
    last_key, last_words). Rows with equal keys, which are repeated rows,
    share the words that are left for them evenly."""
    budget = F.round("target").cast("long")
    plan = staged(wanted.select(
        "*", F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).alias("passes"))
        .select("*", (budget - F.col("passes") * F.col("source_size")).alias("rest"),
                F.ceil(F.sqrt("documents")).alias("ranges")), "mix-targets")
    need = plan.where("rest > 0").select(F.col("source").alias("of"), "rest", "ranges")
    same = F.col("source").eqNullSafe(F.col("of"))
    place = F.shiftright(F.shiftright("key", 32) * F.col("ranges"), 31)
    ranged = sized.join(need, same).select("source", "key", "size", "rest", place.alias("range"))
    so_far = F.sum("words").over(Window.partitionBy("source").orderBy("range"))
    last = (ranged.groupBy("source", "rest", "range").agg(F.sum("size").alias("words"))
            .select("*", (so_far - F.col("words")).alias("before"))
            .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") >= F.col("rest")))
            .select(F.col("source").alias("of"), F.col("range").alias("last"), (F.col("rest") - F.col("before")).alias("left")))
    keys = (ranged.join(last, same & (F.col("range") == F.col("last")))
            .groupBy("source", "left", "key").agg(F.sum("size").alias("words"), F.count("*").alias("rows")))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("key")) - F.col("words")
    end = (keys.select("*", before.alias("before"))
           .where((F.col("before") < F.col("left")) & (F.col("before") + F.col("words") >= F.col("left")))
           .select(F.col("source").alias("of"), F.col("key").alias("last_key"),
                   F.floor((F.col("left") - F.col("before")) / F.col("rows")).alias("last_words")))
    # Stored, the plan is known to be small, and texts aren't moved to join it.
    return staged(plan.join(end, same, "left").select(
        "source", "source_size", "target", "passes", "last_key", "last_words"), "mix-plan")


def words_of_last_pass() -> Column:
    """Words of a document that the unfinished pass takes."""
    return (F.when(F.col("key") < F.col("last_key"), F.col("size"))
            .when(F.col("key") == F.col("last_key"), F.least("size", "last_words")).otherwise(0))


def mix(docs: DataFrame, weights: list[float], repeat_limit: float = 3.0, seed: int = 17) -> DataFrame:
    """How much of each document of (doc_id, text, source) the mix takes.

    Returns doc_id, size, source_size, target and taken (words, repeats
    counted), one row per row. Empty documents take nothing; an empty table
    gives no row. The same rows give the same mix in any order. Other columns
    are ignored.
    """
    sized = staged(sizes(docs, seed), "mix-sizes")
    plan = cuts(sized, targets(sized, weights, repeat_limit)).withColumnRenamed("source", "of")
    taken = F.col("passes") * F.col("size") + words_of_last_pass()
    return sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, weights: list[float], repeat_limit: float = 3.0, seed: int = 17,
                    whole: bool = False) -> DataFrame:
    """The mix itself: every column of `docs`, one row per pass over a
    document. The last document of a source may end early, with its text cut
    after a word; if `whole`, it is taken whole if half of it or more fits, and
    else left out, and so are repeated rows of it together. Documents without
    words, which no budget counts, are left out.
    """
    sized = staged(sizes(docs, seed), "mix-sizes")
    plan = cuts(sized, targets(sized, weights, repeat_limit)).withColumnRenamed("source", "of")
    rows = docs.select(F.struct("*").alias("doc"), "source", *measures(seed))
    part = words_of_last_pass()
    if whole:
        part = F.when(part * 2 >= F.col("size"), F.col("size")).otherwise(0)
    read_again = F.concat(F.array_repeat("size", F.col("passes").cast("int")),
                          F.when(part > 0, F.array(part.cast("long"))).otherwise(F.array().cast("array<bigint>")))
    first_words = F.array_join(F.slice(F.regexp_extract_all(
        F.col("doc.text"), F.lit(f"{SPACE}*{WORD}"), F.lit(0)), F.lit(1), F.col("take").cast("int")), "")
    text = F.when(F.col("take") < F.col("size"), first_words).otherwise(F.col("doc.text"))
    taken = (rows.join(plan, F.col("source").eqNullSafe(F.col("of"))).where("size > 0")
             .select("doc", "size", F.explode(read_again).alias("take")))
    return taken.select(*[text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """The mix of all documents, with weights 1, 2, 3 in turn."""
    return mix(read(spark, base, "documents"), [1, 2, 3])
