"""From raw documents to sharded training data.

Each stage works on all documents that the one before it kept. Its result is
written to the shared folder and read again, so a stage is repeated at most,
never the whole pipeline.

Documents need doc_id, text and source; n_chars is kept true if there is one.
Rows with a null or empty text fail the quality rules. Rows without an id or a
source are treated like others, and of rows that repeat id and text one stays.
An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlens.llm import decontamination, line_rules, mixing, sharding, similar_texts
from merchlens.llm.corpus import read, staged

WEIGHTS = [1, 2, 3]
SHARDS = 24


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the text rules, without their boilerplate."""
    good = line_rules.good_documents(docs)
    if "n_chars" not in docs.columns:
        return good
    return good.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return similar_texts.one_of_each(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_leaks(docs, read(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Whole documents in the proportions of the source weights, repeats included."""
    return mixing.mixed_documents(docs, WEIGHTS, whole=True)


def shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the shard to which each goes."""
    return sharding.with_shards(docs, SHARDS)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark leaks", benchmark_leaks),
    ("source mix", source_mix),
    ("shards", shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in `sf_dir`."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
