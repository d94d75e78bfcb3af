"""How long customers stay: merchants by the month of their first settlement,
and revenue against that of a year ago."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AMOUNT = "decimal(28,2)"


def merchant_cohorts(txns: DataFrame, last: dt.date) -> DataFrame:
    """Per month of first settlement and month since: clients that still settle
    and their volume. `txns` holds one version of each transaction.

    Transactions shrink to a row per client and month before anything is joined,
    so a client with very many transactions is no burden.
    """
    month = F.trunc("financial_date", "month")
    months = (txns.where("payment_method = 'CC' AND cc_financial_successful_count > 0 AND client_id IS NOT NULL AND financial_date IS NOT NULL")
              .groupBy("client_id", month.alias("month")).agg(F.sum("cc_financial_volume").alias("volume")))
    first = months.groupBy("client_id").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int")
    active = (months.join(first, "client_id").groupBy("cohort_month", since.alias("months_since"))
              .agg(F.count("*").alias("active_clients"), F.sum("volume").alias("volume")))
    cohorts = first.where(F.col("cohort_month") <= F.lit(last)).groupBy("cohort_month").agg(F.count("*").alias("cohort_clients"))
    grid = cohorts.withColumn("months_since", F.explode(F.sequence(F.lit(0), F.months_between(F.trunc(F.lit(last), "month"), "cohort_month").cast("int"))))
    count = F.coalesce("active_clients", F.lit(0))
    return grid.join(active, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "cohort_clients", count.alias("active_clients"),
        F.coalesce("volume", F.lit(0)).cast(AMOUNT).alias("volume"), (count / F.col("cohort_clients")).alias("retention_rate"))


def revenue_retention(accounts: DataFrame, activity: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per subsidiary and month, what the accounts billed a year earlier bring in:
    net of all they pay now, and gross, where growth doesn't make up for losses."""
    revenue = activity.groupBy("account_revenue_key", "month").agg(F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"))
    base = revenue.where("revenue > 0").select("account_revenue_key", F.add_months("month", 12).alias("month"), F.col("revenue").alias("base"))
    now = F.coalesce("revenue", F.lit(0))
    pairs = (base.where(F.col("month").between(F.lit(first), F.lit(last))).join(revenue, ["account_revenue_key", "month"], "left")
             .join(accounts.select("account_revenue_key", "subsidiary_name"), "account_revenue_key"))
    sums = pairs.groupBy("subsidiary_name", "month").agg(
        F.count("*").alias("accounts_base"), F.sum("base").cast(AMOUNT).alias("revenue_base"), F.sum(now).cast(AMOUNT).alias("revenue_now"),
        F.sum(F.greatest(F.least("base", now), F.lit(0))).cast(AMOUNT).alias("revenue_kept"))
    share = lambda c: F.col(c).cast("double") / F.col("revenue_base").cast("double")
    return sums.select("*", share("revenue_now").alias("net_retention"), share("revenue_kept").alias("gross_retention"))
