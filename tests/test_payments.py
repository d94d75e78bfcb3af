"""Payments jobs against their check SQL, on the small tables and on
the odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from merchlens.plans import payments as P
from merchlens.plans import payments_sql as S
from oracle import assert_same, duck
from conftest import sf_dir

CASES = {
    "processor_accounts": S.PROCESSOR_ACCOUNTS_SQL,
    "software_accounts": S.SOFTWARE_ACCOUNTS_SQL,
    "unified_accounts": S.UNIFIED_ACCOUNTS_SQL,
    "processor_activity": S.PROCESSOR_ACTIVITY_SQL,
    "software_activity": S.SOFTWARE_ACTIVITY_SQL,
    "account_transactions": S.ACCOUNT_TRANSACTIONS_SQL,
    "daily_goals": S.DAILY_GOALS_SQL,
    "new_customers_daily": S.NEW_CUSTOMERS_SQL,
    "new_enabled_accounts_daily": S.NEW_ENABLED_ACCOUNTS_SQL,
    "new_enabled_cohort_daily": S.NEW_ENABLED_COHORT_SQL,
    "total_enabled_accounts_daily": S.TOTAL_ENABLED_ACCOUNTS_SQL,
    "inactive_enabled_accounts_daily": S.INACTIVE_ENABLED_ACCOUNTS_SQL,
    "new_processing_merchants_daily": S.NEW_PROCESSING_MERCHANTS_SQL,
    "total_processing_merchants_daily": S.TOTAL_PROCESSING_MERCHANTS_SQL,
    "total_processing_volume_daily": S.TOTAL_PROCESSING_VOLUME_SQL,
    "total_transactions_daily": S.TOTAL_TRANSACTIONS_SQL,
    "total_invoice_count_daily": S.TOTAL_INVOICE_COUNT_SQL,
    "total_invoice_volume_daily": S.TOTAL_INVOICE_VOLUME_SQL,
    "average_ticket_daily": S.AVERAGE_TICKET_SQL,
    "volume_per_merchant_daily": S.VOLUME_PER_MERCHANT_SQL,
    "transactions_per_merchant_daily": S.TRANSACTIONS_PER_MERCHANT_SQL,
    "wallet_share_daily": S.WALLET_SHARE_SQL,
    "activated_rate_daily": S.ACTIVATED_RATE_SQL,
    "activation_rate_daily": S.ACTIVATION_RATE_SQL,
    "attach_rate_daily": S.ATTACH_RATE_SQL,
    "attach_rate_new_daily": S.ATTACH_RATE_NEW_SQL,
    "estimated_revenue_daily": S.ESTIMATED_REVENUE_SQL,
    "processor_monthly_summary": S.PROCESSOR_MONTHLY_SUMMARY_SQL,
    "software_customer_lifecycle": S.SOFTWARE_CUSTOMER_LIFECYCLE_SQL,
    "goal_attainment_monthly": S.GOAL_ATTAINMENT_MONTHLY_SQL,
    "merchant_retention_cohorts": S.MERCHANT_RETENTION_COHORTS_SQL,
    "catalogue_metrics_monthly": S.CATALOGUE_METRICS_MONTHLY_SQL,
}

_CONS = {}


def _con(folder):
    if folder not in _CONS:
        _CONS[folder] = duck(sf_dir(folder))
    return _CONS[folder]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    df = getattr(P, name)(spark, sf_dir(folder))
    assert_same(df, _con(folder), CASES[name])


def test_daily_metrics_is_the_union_of_the_twenty(spark):
    df = P.daily_metrics(spark, sf_dir("sf0.001"))
    assert df.select("metric_key").distinct().count() == 20
    assert_same(df, _con("sf0.001"), S.DAILY_METRICS_SQL)


def test_calendar_covers_ten_years_either_side(spark):
    df = P.calendar_dimension(spark, sf_dir("sf0.001"))
    n = df.count()
    assert 7300 <= n <= 7310
    assert df.select("date_key").distinct().count() == n


def test_metric_catalogue_has_all_thirty_metrics(spark, scratch_dir):
    base = sf_dir("sf0.001")
    daily = P.daily_metrics(spark, base, target=scratch_dir + "/daily")
    monthly = P.catalogue_metrics_monthly(spark, base)
    df = P.metric_catalogue(spark, base, daily=scratch_dir + "/daily").cache()
    assert df.count() == daily.count() + monthly.count()
    assert df.select("metric_key").distinct().count() == 30
    assert df.where("format_string IS NULL OR category IS NULL").count() == 0


def test_monthly_summary_totals_match_sources(spark):
    from pyspark.sql import functions as F

    base = sf_dir("sf0.001")
    df = P.processor_monthly_summary(spark, base)
    keys = df.groupBy("activity_period_date", "solution_org", "processor").count()
    assert keys.where(F.col("count") > 1).count() == 0
    con = _con("sf0.001")
    card = con.execute("""
        WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id
                                        ORDER BY synced_at DESC) rn FROM payment_txns) WHERE rn = 1)
        SELECT count(DISTINCT transaction_id) FROM latest
        WHERE payment_method = 'CC' AND cc_successful_transactions = 1 AND created_on >= '2020-01-01'
          AND account_id IN (SELECT id FROM merchant_accounts)""").fetchone()[0]
    got = df.where((F.col("solution_org") == "LedgerPay") & (F.col("processor") != "ACH")) \
        .agg(F.sum("transaction_sum")).collect()[0][0]
    assert got == card


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_unified_activity_one_row_per_key_and_day(spark, folder):
    from pyspark.sql import functions as F

    base = sf_dir(folder)
    df = P.unified_activity(spark, base).cache()
    dup = df.groupBy("activity_account_key", "transaction_date").count().where(F.col("count") > 1)
    assert dup.count() == 0
    assert df.where(F.col("payments_salesforce_account_id").isNull()
                    & F.col("solution_customer_key").isNull()).count() == 0
    # Every processor panel row with card volume reaches the unified panel
    # with its volume (software matches never add processor volume).
    proc = P.processor_activity(spark, base)
    pv = proc.agg(F.sum("tpv")).collect()[0][0] or 0
    uv_by_acct = (df.where(F.col("payments_salesforce_account_id").isNotNull())
                  .groupBy("payments_salesforce_account_id", "transaction_date")
                  .agg(F.max("tpv").alias("tpv")).agg(F.sum("tpv")).collect()[0][0] or 0)
    assert uv_by_acct == pv


def test_unified_activity_joins_accounts_before_their_days(spark):
    """The panels are laid out after the join, so that no row for each day is shuffled."""
    plan = P.unified_activity(spark, sf_dir("sf0.001"))._jdf.queryExecution().analyzed().toString()
    assert 0 <= plan.index("Generate") < plan.index("Join FullOuter")


def test_monthly_summary_counts_payments_once(spark):
    """Made-up company that reaches one gateway through two facilitators."""
    import dataclasses

    from merchlens.config import DEFAULT
    from merchlens.operators.monthly_summary import gateway_feed

    pay = spark.createDataFrame([(1, 2024, 3, 5, "Halyard", 2, 4), (2, 2024, 3, 6, "HALYARD", 1, 10)],
                                "coid long, year int, month int, day int, gateway string, transaction_count long, tpv int")
    links = spark.createDataFrame([(1, "Halyard", 1), (1, "halyard", 2), (2, "Halyard", None)],
                                  "ubase_company_id long, gateway_name string, payfac_id int")
    rows = gateway_feed(pay, links, dataclasses.replace(DEFAULT)).collect()
    assert [(r.processor, r.transaction_sum, int(r.volume), r.processing_merchants) for r in rows] == [("Halyard", 3, 14, 2)]
