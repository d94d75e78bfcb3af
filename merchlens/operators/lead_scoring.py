"""Lead conversion score: a logistic regression over the lead's own
source, channel and tracking fields, trained with Spark ML on past leads.

Only fields known before the outcome are used (not the converted flag,
conversion date, opportunity or status). Categorical fields are hashed into a
vector of fixed width, so the model's size doesn't grow with the number of
campaigns or partners, and a few numeric signals are added.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchlens.functions.columns import blank_to_null
from merchlens.sources.tables import fresh_dir

CATEGORICAL = [
    "lead_source", "last_lead_source_c", "lead_source_c", "lead_source_description_c",
    "channel_c", "record_type_name", "marketo_record_type_c", "search_engine_c",
    "mkto_2_original_search_engine_c", "product_interest_c", "acquisition_program_c",
    "campaign_c", "partner_name_c",
]
#: Places that the values of the categorical fields are hashed into.
WIDTH = 1 << 14
CUTOFF = dt.date(2026, 1, 1)


def lead_features(leads: DataFrame) -> DataFrame:
    """Undeleted leads with label and model inputs."""
    live = leads.filter(~F.col("is_deleted"))
    mql_days = F.datediff(F.to_date("marketing_qualified_date_time_c"), F.to_date("created_date"))
    cols = [F.coalesce(blank_to_null(F.trim(F.col(c))), F.lit("(none)")).alias(c) for c in CATEGORICAL]
    return live.select(
        "id", F.to_date("created_date").alias("created_day"),
        F.col("is_converted").cast("double").alias("label"),
        *cols,
        F.col("marketing_qualified_date_time_c").isNotNull().cast("double").alias("has_mql"),
        F.coalesce(F.least(F.greatest(mql_days, F.lit(0)), F.lit(365)), F.lit(-1)).cast("double")
        .alias("mql_days"),
        F.col("keyword_c").isNotNull().cast("double").alias("has_keyword"),
        F.col("lead_cookie_c").isNotNull().cast("double").alias("has_cookie"),
        F.coalesce(F.col("duplicate_entry_c").cast("double"), F.lit(0.0)).alias("duplicate"),
    )


def conversion_pipeline(reg: float = 0.01) -> Pipeline:
    fields = FeatureHasher(inputCols=CATEGORICAL, outputCol="fields", numFeatures=WIDTH)
    va = VectorAssembler(inputCols=["fields", "has_mql", "mql_days", "has_keyword", "has_cookie", "duplicate"],
                         outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg,
                            elasticNetParam=0.0, maxIter=100, standardization=True)
    return Pipeline(stages=[fields, va, lr])


def score_leads(leads: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """(id, score): probability of conversion for every undeleted lead,
    from a model fitted on leads created before `cutoff`."""
    feats = lead_features(leads)
    train = feats.filter(F.col("created_day") < F.lit(cutoff))
    # A fitted model keeps a training summary that refers to the session, which
    # can't be sent to tasks once a query has observed metrics in it. The stored
    # model has no summary.
    path = fresh_dir(leads.sparkSession, "lead-model")
    conversion_pipeline().fit(train).save(path)
    scored = PipelineModel.load(path).transform(feats)
    return scored.select("id", vector_to_array("probability")[1].alias("score"))
