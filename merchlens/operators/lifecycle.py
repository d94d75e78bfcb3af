"""The life-cycle of software customers, month by month, and the monthly
customer metrics that follow from it.

Months in which a company used the software are joined into runs of
consecutive months, and only then are the months between first use and today
laid out. A company has at most one row per month by that time, so no window
grows with its traffic.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from merchlens.config import Config
from merchlens.functions.columns import VALUE_TYPE, round_div, safe_make_date
from merchlens.operators.metrics import cohort_accounts, enabled_intervals

#: Months without use after which a customer counts as lost.
CHURN_MONTHS = 3
FIRST_MONTH = dt.date(2019, 1, 1)


def month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def active_months(companies: DataFrame, logins: DataFrame, company_days: DataFrame, payments: DataFrame,
                  first: dt.date, last: dt.date) -> DataFrame:
    """(coid, month number) in which a company logged in, had a job or an invoice,
    or took a payment. Each source shrinks to one row per company and month
    before the three are put together."""
    day = safe_make_date("year", "month", "day")
    uses = [
        logins.select(F.col("ubase_company_id").alias("coid"), F.to_date("login_time").alias("day")),
        company_days.where("job_count > 0 OR invoice_count > 0").select(F.col("ubase_company_id").alias("coid"), day.alias("day")),
        payments.where("transaction_count > 0").select("coid", day.alias("day")),
    ]
    months = [u.where(F.col("day").between(F.lit(first), F.last_day(F.lit(last)))).select("coid", month_number(F.col("day")).alias("month")).distinct()
              for u in uses]
    return reduce(DataFrame.unionByName, months).distinct().join(companies.select("coid"), "coid", "left_semi")


def customer_lifecycle(active: DataFrame, last: dt.date) -> DataFrame:
    """One row per company and month from its first active month to `last`:
    status, and how many months in a row it has been active or inactive."""
    by_month = Window.partitionBy("coid").orderBy("month")
    runs = (active.withColumn("run", F.col("month") - F.row_number().over(by_month))
            .groupBy("coid", "run").agg(F.min("month").alias("start"), F.max("month").alias("end")))
    by_start = Window.partitionBy("coid").orderBy("start")
    after_last = last.year * 12 + last.month
    runs = runs.select("coid", "start", "end", (F.col("start") - F.lag("end").over(by_start) - 1).alias("pause"),
                       (F.coalesce(F.lead("start").over(by_start), F.lit(after_last)) - 1).alias("until"))
    months = runs.withColumn("at", F.explode(F.sequence("start", "until")))
    inactive = F.greatest(F.col("at") - F.col("end"), F.lit(0))
    status = (F.when(inactive >= CHURN_MONTHS, "churned").when(inactive > 0, "lapsed")
              .when(F.col("at") > F.col("start"), "active")
              .when(F.col("pause").isNull(), "new").when(F.col("pause") >= CHURN_MONTHS, "reactivated").otherwise("active"))
    return months.select(
        "coid", F.make_date(F.floor(F.col("at") / 12).cast("int"), F.col("at") % 12 + 1, F.lit(1)).alias("month"), status.alias("status"),
        F.when(inactive == 0, F.col("at") - F.col("start") + 1).otherwise(0).cast("int").alias("months_active"),
        inactive.cast("int").alias("months_inactive"))


def monthly(rows: DataFrame, key: str, solution: Column, day: Column, value: Column) -> DataFrame:
    """A metric per solution and month, from dated rows."""
    period = F.trunc(day, "month")
    return (rows.groupBy(solution.alias("solution"), period.alias("period")).agg(value.cast(VALUE_TYPE).alias("value"))
            .select(F.lit(key).alias("metric_key"), "solution", "period", "value"))


def software_metrics(lifecycle: DataFrame, payments: DataFrame, daily_volume: DataFrame, daily_enabled: DataFrame, cfg: Config) -> DataFrame:
    """The software product's monthly customers, collected volume and shares,
    with a row for every month."""
    spark = lifecycle.sparkSession
    months = spark.range(1).select(F.explode(F.sequence(F.lit(cfg.metric_start), F.lit(cfg.as_of), F.expr("INTERVAL 1 MONTH"))).alias("period"))
    is_, count = F.col("status").isin, F.count_if
    customers = lifecycle.groupBy(F.col("month").alias("period")).agg(
        count(is_("new", "active", "reactivated")).alias("active_customers"),
        count(is_("reactivated")).alias("reactivated_customers"),
        count(is_("churned") & (F.col("months_inactive") == CHURN_MONTHS)).alias("customer_churn"),
        count(~is_("churned")).alias("total_customers"))
    collected = payments.groupBy(safe_make_date("year", "month", F.lit(1)).alias("period")).agg(
        F.sum("tpv").alias("total_collected_volume"), F.sum("transaction_count").alias("total_collected_volume_count"))
    own = F.col("solution") == cfg.software_solution
    volume = daily_volume.where(own).groupBy(F.trunc("period", "month").alias("period")).agg(F.sum("value").alias("volume"))
    enabled = daily_enabled.where(own & (F.col("period") == F.last_day("period"))).select(F.trunc("period", "month").alias("period"), F.col("value").alias("enabled"))
    # Every side has one row per month.
    wide = reduce(lambda a, b: a.join(b, "period", "left"), [customers, collected, volume, enabled], months).na.fill(0)
    whole = ["active_customers", "reactivated_customers", "customer_churn", "total_customers", "total_collected_volume", "total_collected_volume_count"]
    wide = wide.select("period", *[F.col(c).cast(VALUE_TYPE).alias(c) for c in whole],
                       round_div(100 * F.col("volume"), F.col("total_collected_volume"), 2).cast(VALUE_TYPE).alias("wallet_share_collected_volume"),
                       round_div(100 * F.col("enabled"), F.col("total_customers"), 2).cast(VALUE_TYPE).alias("penetration_rate"))
    return (wide.unpivot(["period"], wide.columns[1:], "metric_key", "value")
            .select("metric_key", F.lit(cfg.software_solution).alias("solution"), "period", "value"))


def monthly_customer_metrics(lifecycle: DataFrame, payments: DataFrame, daily_volume: DataFrame, daily_enabled: DataFrame,
                             unified: DataFrame, processor: DataFrame, software: DataFrame, cfg: Config) -> DataFrame:
    """Ten monthly metrics: customers of the software product by life-cycle,
    what it collected and its shares, and per solution the accounts enabled long
    after their purchase and those that left."""
    late = cohort_accounts(unified, processor, cfg, lambda days: days > cfg.cohort_days)
    left = enabled_intervals(processor, software, cfg).where(F.col("exit").between(F.lit(cfg.metric_start), F.lit(cfg.as_of)))
    metrics = [
        software_metrics(lifecycle, payments, daily_volume, daily_enabled, cfg),
        monthly(late.where(F.col("day") <= F.lit(cfg.as_of)), "new_pes_existing_customer_cohort", F.col("solution"), F.col("day"), F.count_distinct("account")),
        monthly(left, "pe_churn", F.col("solution"), F.col("exit"), F.count_distinct("account")),
    ]
    return reduce(DataFrame.unionByName, metrics).select("metric_key", "solution", "period", F.lit("month").alias("period_grain"), "value")
