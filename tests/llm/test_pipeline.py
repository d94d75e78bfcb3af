"""The corpus pipeline over the small tables."""

from __future__ import annotations

import os

import corpus_pipeline
from merchlens.llm.corpus import read


def test_stages_in_order(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = read(spark, base, "documents")
    result = corpus_pipeline.run(spark, base)
    assert result.columns == [*docs.columns, "shard"]
    assert 0 < result.select("doc_id").distinct().count() <= docs.count()
    assert result.select("shard").distinct().count() == corpus_pipeline.SHARDS


def test_odd_documents(spark):
    """Made-up rows: nulls in every column, repeats, no count of characters."""
    text = " ".join(f"word{k}" for k in range(60))
    other = " ".join(f"other{k}" for k in range(60))
    rows = [(1, text, "a"), (1, text, "a"), (2, text + " end", "b"), (3, None, "a"), (4, "", None), (None, other, None), (5, "too short", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    good = corpus_pipeline.quality_rules(spark, docs, "")
    assert good.columns == docs.columns
    assert sorted(r["text"] for r in good.collect()) == sorted([text, text, text + " end", other])
    different = corpus_pipeline.near_duplicates(spark, good, "")
    assert {(r["doc_id"], r["text"]) for r in different.collect()} == {(1, text), (None, other)} and different.count() == 2
    assert corpus_pipeline.shards(spark, corpus_pipeline.source_mix(spark, different, ""), "").columns == [*docs.columns, "shard"]
