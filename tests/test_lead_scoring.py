"""Lead scores: held-out accuracy and repeatability."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Observation
from pyspark.sql import functions as F

from merchlens.operators.lead_scoring import CATEGORICAL, CUTOFF, lead_features, score_leads
from merchlens.plans.marketing import lead_conversion_score
from merchlens.sources.tables import Tables
from conftest import sf_dir


def test_holdout_auc(spark):
    base = sf_dir("sf0.1")
    scores = lead_conversion_score(spark, base)
    f = lead_features(Tables(spark, base).marketing_leads).select("id", "label", "created_day")
    hold = scores.join(f, "id").where(F.col("created_day") >= F.lit(CUTOFF)).cache()
    counts = {r.label: r["count"] for r in hold.groupBy("label").count().collect()}
    assert counts.get(1.0, 0) >= 100 and counts.get(0.0, 0) >= 100
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(hold)
    assert auc >= 0.60


def test_one_score_per_live_lead_and_repeatable(spark):
    base = sf_dir("odd")
    a = lead_conversion_score(spark, base)
    live = Tables(spark, base).marketing_leads.where(~F.col("is_deleted")).count()
    rows = sorted(a.collect())
    assert len(rows) == live == len({r.id for r in rows})
    assert all(0.0 <= r.score <= 1.0 for r in rows)
    b = sorted(lead_conversion_score(spark, base).collect())
    assert [(r.id, round(r.score, 9)) for r in rows] == [(r.id, round(r.score, 9)) for r in b]


def test_scores_in_a_session_that_has_observed_metrics(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get == {"rows": 3}
    # Leads made up for the test: those from the web convert.
    leads = spark.range(40).select(
        F.col("id").cast("string"), F.lit(False).alias("is_deleted"),
        F.expr("timestamp_ntz '2025-03-01 00:00:00'").alias("created_date"),
        (F.col("id") % 2 == 0).alias("is_converted"),
        *[F.when(F.col("id") % 2 == 0, "web").otherwise("phone").alias(c) for c in CATEGORICAL],
        *[F.lit(None).cast(t).alias(c) for c, t in (
            ("marketing_qualified_date_time_c", "timestamp_ntz"), ("keyword_c", "string"),
            ("lead_cookie_c", "string"), ("duplicate_entry_c", "boolean"))])
    scores = {int(r.id): r.score for r in score_leads(leads).collect()}
    assert len(scores) == 40
    assert all((score > 0.5) == (i % 2 == 0) for i, score in scores.items())
