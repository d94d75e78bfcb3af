"""Marketing attribution and sales-lead jobs, each a function of
(spark, base) where `base` holds the source tables as `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlens.operators import attribution as at
from merchlens.operators import sales
from merchlens.sources.tables import Tables


def _labelled(spark: SparkSession, base: str, account_label, lead_label, name: str) -> DataFrame:
    t = Tables(spark, base)
    a = t.merchant_accounts.select(F.lit("account").alias("record_kind"), "id",
                                   account_label.alias(name))
    le = t.marketing_leads.select(F.lit("lead").alias("record_kind"), "id", lead_label.alias(name))
    return a.unionByName(le)


def classify_channel(spark: SparkSession, base: str, r: at.Rules = at.DEFAULT_RULES) -> DataFrame:
    """Marketing sub-source of every processor account and lead."""
    return _labelled(spark, base, at.sub_source(r), at.sub_source(r), "sub_lead_source")


def classify_medium(spark: SparkSession, base: str, r: at.Rules = at.DEFAULT_RULES) -> DataFrame:
    """Marketing medium of every processor account and lead."""
    return _labelled(spark, base, at.medium(r), at.medium(r), "utm_medium")


def classify_source(spark: SparkSession, base: str, r: at.Rules = at.DEFAULT_RULES) -> DataFrame:
    """Web source of every processor account."""
    return Tables(spark, base).merchant_accounts.select("id", at.web_source(r).alias("utm_source"))


def flag_brand_keyword(spark: SparkSession, base: str, r: at.Rules = at.DEFAULT_RULES) -> DataFrame:
    """Whether each account's search keyword was a brand search."""
    return Tables(spark, base).merchant_accounts.select("id", at.brand_keyword(r).alias("is_brand"))


def attributed_accounts(spark: SparkSession, base: str, r: at.Rules = at.DEFAULT_RULES) -> DataFrame:
    """Branded-marketing accounts with funnel dates and attribution labels."""
    return at.attributed_accounts(Tables(spark, base).merchant_accounts, r)


def attributed_leads(spark: SparkSession, base: str, r: at.Rules = at.DEFAULT_RULES) -> DataFrame:
    """Reported leads with lead and MQL dates and attribution labels."""
    return at.attributed_leads(Tables(spark, base).marketing_leads, r)


def marketing_funnel(spark: SparkSession, base: str, r: at.Rules = at.DEFAULT_RULES) -> DataFrame:
    """Distinct leads, MQLs, SALs, SQLs and closed-won accounts by date and labels."""
    t = Tables(spark, base)
    return at.marketing_funnel(at.attributed_leads(t.marketing_leads, r),
                               at.attributed_accounts(t.merchant_accounts, r))


def product_line(spark: SparkSession, base: str) -> DataFrame:
    """Product line of each undeleted sales lead."""
    return at.product_lines(Tables(spark, base).marketing_leads)


def sales_leads(spark: SparkSession, base: str) -> DataFrame:
    """Undeleted sales leads with product line and order within their opportunity."""
    return at.sales_leads(Tables(spark, base).marketing_leads)


def sales_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Undeleted sales accounts, one row per opportunity."""
    return sales.sales_accounts(Tables(spark, base).sales_crm_records)


def sales_opportunities(spark: SparkSession, base: str) -> DataFrame:
    """Undeleted opportunities with owner, attribution and age."""
    return sales.sales_opportunities(Tables(spark, base).sales_crm_records)


def opportunity_age(spark: SparkSession, base: str) -> DataFrame:
    """Days from creation to close of each undeleted opportunity, as a range."""
    deals = sales.objects(Tables(spark, base).sales_crm_records, "opportunity").where("NOT is_deleted")
    return at.opportunity_age(deals.select(F.col("id").alias("opportunity_id"), "created_date", "close_date"))


def won_amount_by_lead_source(spark: SparkSession, base: str) -> DataFrame:
    """Won amounts credited to the sources of the leads behind them."""
    t = Tables(spark, base)
    return sales.won_amount_by_lead_source(t.sales_crm_records, t.marketing_leads)


def lead_conversion_score(spark: SparkSession, base: str) -> DataFrame:
    """Conversion probability of every undeleted lead, from a model fitted
    on the leads created before the cutoff."""
    from merchlens.operators.lead_scoring import score_leads

    return score_leads(Tables(spark, base).marketing_leads)
