"""Attribution labels, funnel and sales-lead view."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from merchlens.plans import marketing as M
from conftest import sf_dir

CASES = ["classify_source", "flag_brand_keyword", "product_line", "sales_leads", "classify_channel",
         "attributed_accounts", "attributed_leads", "marketing_funnel",
         "classify_medium", "opportunity_age", "sales_accounts", "sales_opportunities", "won_amount_by_lead_source"]


TRACK = ["lead_source_c", "lead_source_description_c", "lead_cookie_c", "search_engine_c",
         "keyword_c", "campaign_c", "referring_site_cookie_c", "status_2_c"]


def _accounts(spark, rows):
    cols = ", ".join(f"{c} string" for c in TRACK)
    return spark.createDataFrame(rows, cols)


def test_sales_lead_order_is_one_to_n(spark):
    df = M.sales_leads(spark, sf_dir("odd"))
    per = df.filter(F.col("converted_opportunity_id").isNotNull()).groupBy("converted_opportunity_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("order_lead_created_per_opportunity").alias("mx"),
        F.countDistinct("order_lead_created_per_opportunity").alias("d"))
    assert per.filter((F.col("n") != F.col("mx")) | (F.col("n") != F.col("d"))).count() == 0
    assert df.filter(F.col("converted_opportunity_id").isNull()
                     & (F.col("order_lead_created_per_opportunity") != 1)).count() == 0
