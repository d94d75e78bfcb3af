"""Month-end close of the revenue marts: snapshots, the cancellation and
reactivation ledgers, and the checks that read them.

Ledgers are small relative to the marts (one row per cancelled or
reactivated account) but still grow with the business, so they are joined
by key equality and left to adaptive execution to broadcast when small.
Per-subsidiary figures (last month loaded) are bounded by the fixed
subsidiary map and are broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchlens.functions.columns import date_to_month_key, month_key_to_date

ACCOUNT_COLUMNS = [
    "account_revenue_key", "subsidiary_key", "subsidiary_name", "account_revenue_id",
    "account_revenue_name", "flag_intercompany", "has_no_revenue", "month_account_cancel",
    "month_cancel_software", "month_last_revenue", "count_location_last_month",
]

CANCELLATION_LEDGER_SCHEMA = (
    "subsidiary_key string, account_revenue_id string, account_revenue_name string, "
    "month_account_cancel_orig date, month_cancel_software date, record_type string, "
    "month_added date"
)
REACTIVATION_LEDGER_SCHEMA = (
    "subsidiary_key string, account_revenue_id string, account_revenue_id_orig string, "
    "account_revenue_name string, month_account_cancel_orig date, month_cancel_software date, "
    "month_last_revenue_previous date, month_key_first_revenue_reactivated int, month_added date"
)

QUARTER_END_MONTHS = (3, 6, 9, 12)


def is_quarter_end(month: dt.date) -> bool:
    return month.month in QUARTER_END_MONTHS


def with_snapshot_month(accounts: DataFrame, month: dt.date) -> DataFrame:
    return accounts.select(*ACCOUNT_COLUMNS, F.lit(month).alias("snapshot_month"))


def _not_ps(c: str) -> F.Column:
    return ~F.lower(F.col(c)).endswith("-ps")


def _anti(df: DataFrame, ledger: DataFrame, id_col: str = "account_revenue_id") -> DataFrame:
    keys = ledger.select("subsidiary_key", F.col(id_col).alias("__id")).distinct()
    cond = (df["subsidiary_key"] == keys["subsidiary_key"]) & (df["account_revenue_id"] == keys["__id"])
    return df.join(keys, cond, "left_anti")


def last_loaded_month(loaded_rows: DataFrame) -> DataFrame:
    """Latest month loaded per subsidiary key (a handful of rows)."""
    return (loaded_rows.groupBy("subsidiary_key").agg(
        month_key_to_date(F.max("month_key")).alias("last_load")))


def new_cancellations(accounts: DataFrame, loaded_rows: DataFrame, ledger: DataFrame,
                      excluded_keys: tuple[str, ...]) -> DataFrame:
    """Cancelled accounts not yet in the cancellation ledger, each with the
    month it is added (the month after its subsidiary's last load)."""
    last = last_loaded_month(loaded_rows).withColumn("month_added", F.add_months("last_load", 1))
    a = accounts.join(last, "subsidiary_key")
    cand = a.filter(
        (F.col("has_no_revenue") == 0)
        & _not_ps("account_revenue_id")
        & ~F.col("subsidiary_key").isin(list(excluded_keys))
        & (F.col("month_cancel_software") < F.col("month_added"))
    )
    cand = _anti(cand, ledger)
    late = F.col("month_cancel_software") > F.add_months("month_account_cancel", 1)
    return cand.select(
        "subsidiary_key", "account_revenue_id", "account_revenue_name",
        F.col("month_account_cancel").alias("month_account_cancel_orig"),
        "month_cancel_software",
        F.when(late, F.lit("Canceled - Different Cancel Date Provided"))
         .otherwise(F.lit("Canceled")).alias("record_type"),
        "month_added",
    ).distinct()


def new_reactivations(accounts: DataFrame, cancellations: DataFrame, loaded_rows: DataFrame,
                      ledger: DataFrame, earned: DataFrame) -> DataFrame:
    """Cancelled accounts (in the cancellation ledger) that earn revenue
    again after their software cancel month, not yet in the reactivation
    ledger.

    `earned` holds the months with revenue of each account (subsidiary_key,
    account_revenue_id, month). It gives the first month after the cancel and
    the last one up to it; an account without a later month there takes the
    mart's last revenue month as its first. Each account gets a new id: the
    original id followed by ' - Reactivated MM/YYYY' of that first month.
    """
    keys = ["subsidiary_key", "account_revenue_id"]
    c = cancellations.select(*keys, "account_revenue_name", "month_account_cancel_orig",
                             "month_cancel_software").dropDuplicates(keys)
    mart = accounts.select(*keys, "month_last_revenue")
    back = c.join(mart, keys).filter(F.col("month_last_revenue") > F.col("month_cancel_software"))
    back = _anti(back, ledger, "account_revenue_id_orig")
    after = F.col("month") > F.col("month_cancel_software")
    months = (back.select(*keys, "month_cancel_software").join(earned, keys).groupBy(*keys)
              .agg(F.min(F.when(after, F.col("month"))).alias("__first"),
                   F.max(F.when(~after, F.col("month"))).alias("month_last_revenue_previous")))
    last = last_loaded_month(loaded_rows).withColumn("month_added", F.add_months("last_load", 1))
    out = (back.join(months, keys, "left").join(last, "subsidiary_key", "left")
           .withColumn("month_key_first_revenue_reactivated",
                       date_to_month_key(F.coalesce("__first", "month_last_revenue"))))
    label = F.date_format(month_key_to_date("month_key_first_revenue_reactivated"), "MM/yyyy")
    return out.select(
        "subsidiary_key",
        F.concat(F.col("account_revenue_id"), F.lit(" - Reactivated "), label).alias("account_revenue_id"),
        F.col("account_revenue_id").alias("account_revenue_id_orig"),
        "account_revenue_name", "month_account_cancel_orig", "month_cancel_software",
        "month_last_revenue_previous", "month_key_first_revenue_reactivated", "month_added",
    )


def unregistered_cancellations(accounts: DataFrame, ledger: DataFrame, before: dt.date,
                               excluded_keys: tuple[str, ...]) -> DataFrame:
    a = accounts.filter(
        (F.col("month_cancel_software") < F.lit(before))
        & (F.col("has_no_revenue") == 0)
        & ~F.col("subsidiary_key").isin(list(excluded_keys))
        & _not_ps("account_revenue_id")
    )
    return _anti(a, ledger).select(*ACCOUNT_COLUMNS)


def unregistered_reactivations(accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    a = accounts.filter(F.lower("account_revenue_id").contains("reactivated"))
    return _anti(a, ledger).select(*ACCOUNT_COLUMNS)


def account_lookup(accounts: DataFrame, fragment: str, limit: int = 100) -> DataFrame:
    """Accounts whose id or name contains `fragment` (case ignored), newest
    revenue first. The limit is the report's size; Spark takes the top rows
    per partition and merges them, without sorting the whole table."""
    frag = fragment.lower()
    hit = F.lower("account_revenue_id").contains(frag) | F.lower("account_revenue_name").contains(frag)
    return (accounts.filter(hit)
            .orderBy(F.col("month_last_revenue").desc_nulls_last(), F.col("account_revenue_key").asc())
            .limit(limit).select(*ACCOUNT_COLUMNS))


def _customer_counts(accounts: DataFrame, keys: list[str]) -> DataFrame:
    return (accounts.filter(F.lower("flag_intercompany") == "customer")
            .groupBy(*keys).agg(F.sum("count_location_last_month").alias("count_location")))


def snapshot_diff_accounts(current: DataFrame, last_quarter: DataFrame) -> DataFrame:
    """Accounts whose customer location count differs between the current
    mart and the last-quarter snapshot (missing counts as 0)."""
    keys = ["subsidiary_key", "account_revenue_id"]
    now = _customer_counts(current, keys + ["account_revenue_name"]).withColumnRenamed(
        "count_location", "count_account_current")
    lq = _customer_counts(last_quarter, keys + ["account_revenue_name"]).select(
        *[F.col(k).alias("__" + k) for k in keys], F.col("account_revenue_name").alias("__name"),
        F.col("count_location").alias("count_account_last_quarter"))
    # A NULL subsidiary key (unmapped subsidiary) still matches itself.
    cond = (now["subsidiary_key"].eqNullSafe(lq["__subsidiary_key"])
            & (now["account_revenue_id"] == lq["__account_revenue_id"]))
    j = now.join(lq, cond, "full")
    diff = F.coalesce("count_account_current", F.lit(0)) - F.coalesce("count_account_last_quarter", F.lit(0))
    return j.filter(diff != 0).select(
        F.coalesce("subsidiary_key", "__subsidiary_key").alias("subsidiary_key"),
        F.coalesce("account_revenue_id", "__account_revenue_id").alias("account_revenue_id"),
        F.coalesce("account_revenue_name", "__name").alias("account_revenue_name"),
        "count_account_current", "count_account_last_quarter",
        diff.alias("count_difference"))


def snapshot_diff_summary(current: DataFrame, last_quarter: DataFrame) -> DataFrame:
    """Customer location counts per subsidiary, now and at last quarter."""
    now = _customer_counts(current, ["subsidiary_name"]).withColumnRenamed(
        "count_location", "count_location_current")
    lq = _customer_counts(last_quarter, ["subsidiary_name"]).withColumnRenamed(
        "count_location", "count_location_prior_quarter")
    return now.join(lq, "subsidiary_name").select(
        "subsidiary_name", "count_location_current", "count_location_prior_quarter",
        (F.col("count_location_current") - F.col("count_location_prior_quarter"))
        .alias("count_difference"))
