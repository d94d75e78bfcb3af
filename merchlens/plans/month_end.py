"""Month-end jobs over the revenue account mart, each a function of
(spark, base) where `base` holds the source tables as `<name>.parquet`.

Written tables live under a root folder (by default a new folder in the
session's shared workspace, so each call starts from empty ledgers):

- `revenue_accounts_archive`: one partition per snapshot month; taking a
  month again overwrites only that month's partition.
- `revenue_accounts_snapshot`: the latest archive; `revenue_accounts_snapshot_lq`:
  the copy taken at the last quarter end.
- `cancellation_ledger`, `reactivation_ledger`: append-only ledgers, each
  backed up (`<name>_backup`) before it changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlens.operators import month_end as me
from merchlens.operators import revenue_feed as rf
from merchlens.sources.tables import (
    Tables,
    fresh_dir,
    publish,
    read_published,
    read_published_or_empty,
)

SNAPSHOT_MONTH = dt.date(2026, 12, 1)
# Subsidiaries whose cancellations are tracked outside the ledger.
CANCEL_EXCLUDED = ("riverbend", "lumenoptical")
CHECK_EXCLUDED = ("riverbend", "lumenoptical", "cedarspa")
CHECK_BEFORE = dt.date(2026, 9, 1)

ARCHIVE_SCHEMA = (
    "account_revenue_key string, subsidiary_key string, subsidiary_name string, "
    "account_revenue_id string, account_revenue_name string, flag_intercompany string, "
    "has_no_revenue int, month_account_cancel date, month_cancel_software date, "
    "month_last_revenue date, count_location_last_month bigint, snapshot_month date"
)


def _root(spark: SparkSession, root: str | None) -> str:
    return root or fresh_dir(spark, "month-end")


def _fresh(spark: SparkSession, name: str) -> str:
    return fresh_dir(spark, name)


# ------------------------------------------------------------------ snapshots

def take_snapshot(spark: SparkSession, accounts: DataFrame, month: dt.date, root: str) -> dict:
    """Archive the mart for `month`, refresh the latest copy, and refresh
    the last-quarter copy when `month` ends a quarter. Taking an older month
    again changes its archive, but no copy that already holds a later month."""
    snap = me.with_snapshot_month(accounts, month)
    archive = f"{root}/revenue_accounts_archive"
    (snap.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("snapshot_month").parquet(archive))
    later = [r[0] for r in spark.read.schema(ARCHIVE_SCHEMA).parquet(archive).select("snapshot_month")
             .where(F.col("snapshot_month") > F.lit(month)).distinct().collect()]  # one row per archived month
    dated = read_archive(spark, root, month)
    out = {}
    if not later:
        out["latest"] = publish(dated, f"{root}/revenue_accounts_snapshot")
    if me.is_quarter_end(month) and not any(map(me.is_quarter_end, later)):
        out["last_quarter"] = publish(dated, f"{root}/revenue_accounts_snapshot_lq")
    return out


def read_archive(spark: SparkSession, root: str, month: dt.date) -> DataFrame:
    return (spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{root}/revenue_accounts_archive")
            .filter(F.col("snapshot_month") == F.lit(month)))


def month_end_snapshot(spark: SparkSession, base: str, month: dt.date = SNAPSHOT_MONTH,
                       root: str | None = None) -> DataFrame:
    """Take the month-end snapshots and return the dated archive."""
    root = _root(spark, root)
    take_snapshot(spark, Tables(spark, base).revenue_accounts, month, root)
    return read_archive(spark, root, month).select(*me.ACCOUNT_COLUMNS, "snapshot_month")


# -------------------------------------------------------------------- ledgers

def _backup_and_append(spark: SparkSession, ledger: str, schema: str, new_rows) -> DataFrame:
    """Back the ledger up, append `new_rows(old)` and return the added rows.

    The added rows are computed against the old version, which stays on
    disk, so the returned frame gives the same rows if evaluated again."""
    old = read_published_or_empty(spark, ledger, schema)
    publish(old, f"{ledger}_backup")
    added = new_rows(old)
    publish(old.unionByName(added), ledger)
    return added


def update_cancellation_ledger(spark: SparkSession, t: Tables, ledger: str,
                               p: rf.FeedLoad = rf.FeedLoad(),
                               excluded: tuple[str, ...] = CANCEL_EXCLUDED) -> DataFrame:
    loaded = rf.loadable(t.revenue_feed, t.subsidiary_map, p)
    return _backup_and_append(
        spark, ledger, me.CANCELLATION_LEDGER_SCHEMA,
        lambda old: me.new_cancellations(t.revenue_accounts, loaded, old, excluded))


def update_reactivation_ledger(spark: SparkSession, t: Tables, cancellation_ledger: str,
                               ledger: str, p: rf.FeedLoad = rf.FeedLoad()) -> DataFrame:
    loaded = rf.loadable(t.revenue_feed, t.subsidiary_map, p)
    cancels = read_published_or_empty(spark, cancellation_ledger, me.CANCELLATION_LEDGER_SCHEMA)
    ids = t.revenue_accounts.select("account_revenue_key", "subsidiary_key", "account_revenue_id")
    earned = t.revenue_activity.where("revenue > 0").join(ids, "account_revenue_key").drop("account_revenue_key")
    return _backup_and_append(
        spark, ledger, me.REACTIVATION_LEDGER_SCHEMA,
        lambda old: me.new_reactivations(t.revenue_accounts, cancels, loaded, old, earned))


def cancellation_ledger_update(spark: SparkSession, base: str, ledger: str | None = None) -> DataFrame:
    """Append newly cancelled accounts to the cancellation ledger (a new,
    empty ledger unless one is given) and return the rows added."""
    return update_cancellation_ledger(spark, Tables(spark, base), ledger or _fresh(spark, "cancellations"))


def reactivation_ledger_update(spark: SparkSession, base: str, cancellation_ledger: str | None = None,
                               ledger: str | None = None) -> DataFrame:
    """Append reactivated accounts to the reactivation ledger and return the
    rows added. Without ledgers given, a cancellation ledger is first built
    from the same tables."""
    t = Tables(spark, base)
    if cancellation_ledger is None:
        cancellation_ledger = _fresh(spark, "cancellations")
        update_cancellation_ledger(spark, t, cancellation_ledger)
    return update_reactivation_ledger(spark, t, cancellation_ledger,
                                      ledger or _fresh(spark, "reactivations"))


def month_end_close(spark: SparkSession, base: str, month: dt.date = SNAPSHOT_MONTH,
                    root: str | None = None) -> DataFrame:
    """The month-end close: snapshots, then the cancellation ledger, then the
    reactivation ledger (each backed up first). Returns one row per step
    with the table written and the number of rows it holds or added."""
    root = _root(spark, root)
    t = Tables(spark, base)
    take_snapshot(spark, t.revenue_accounts, month, root)
    cancels = update_cancellation_ledger(spark, t, f"{root}/cancellation_ledger")
    reacts = update_reactivation_ledger(spark, t, f"{root}/cancellation_ledger",
                                        f"{root}/reactivation_ledger")
    steps = [
        ("archive", f"{root}/revenue_accounts_archive", read_archive(spark, root, month).count()),
        ("latest snapshot", f"{root}/revenue_accounts_snapshot",
         read_published(spark, f"{root}/revenue_accounts_snapshot").count()),
        ("cancellations added", f"{root}/cancellation_ledger", cancels.count()),
        ("reactivations added", f"{root}/reactivation_ledger", reacts.count()),
    ]
    lq = read_published(spark, f"{root}/revenue_accounts_snapshot_lq")
    if lq is not None:
        steps.insert(2, ("last-quarter snapshot", f"{root}/revenue_accounts_snapshot_lq", lq.count()))
    return spark.createDataFrame(steps, "step string, target string, row_count bigint")


# --------------------------------------------------------------------- checks

def unregistered_cancellations(spark: SparkSession, base: str, before: dt.date = CHECK_BEFORE,
                               excluded: tuple[str, ...] = CHECK_EXCLUDED,
                               ledger: DataFrame | None = None) -> DataFrame:
    """Cancelled accounts missing from the cancellation ledger."""
    ledger = ledger if ledger is not None else spark.createDataFrame(
        [], "subsidiary_key string, account_revenue_id string")
    return me.unregistered_cancellations(Tables(spark, base).revenue_accounts, ledger, before, excluded)


def unregistered_reactivations(spark: SparkSession, base: str,
                               ledger: DataFrame | None = None) -> DataFrame:
    """Reactivated accounts missing from the reactivation ledger."""
    ledger = ledger if ledger is not None else spark.createDataFrame(
        [], "subsidiary_key string, account_revenue_id string")
    return me.unregistered_reactivations(Tables(spark, base).revenue_accounts, ledger)


def account_lookup(spark: SparkSession, base: str, fragment: str = "co", limit: int = 100) -> DataFrame:
    """Revenue accounts whose id or name contains `fragment`, newest revenue first."""
    return me.account_lookup(Tables(spark, base).revenue_accounts, fragment, limit)


def closed_marts(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """The account mart with the locations of one month, as the latest close
    and the one before it kept them. The month is the last that both hold."""
    t = Tables(spark, base)
    activity = t.revenue_activity.distinct()
    held = activity.groupBy("close_month").agg(F.max("month").alias("last")).orderBy(F.desc("close_month")).limit(2).collect()
    if not held:
        held = [{"close_month": None, "last": None}]
    month = min(r["last"] for r in held)

    def mart(close: dt.date | None) -> DataFrame:
        counts = (activity.where((F.col("close_month") == F.lit(close)) & (F.col("month") == F.lit(month)))
                  .groupBy("account_revenue_key").agg(F.sum("count_location").alias("count_location_last_month")))
        return t.revenue_accounts.drop("count_location_last_month").join(counts, "account_revenue_key")

    return mart(held[0]["close_month"]), mart(held[-1]["close_month"])


def snapshot_diff_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Accounts whose customer location counts differ between the latest
    month-end close and the one before it."""
    return me.snapshot_diff_accounts(*closed_marts(spark, base))


def snapshot_diff_summary(spark: SparkSession, base: str) -> DataFrame:
    """Customer location counts per subsidiary in the last two closes."""
    return me.snapshot_diff_summary(*closed_marts(spark, base))


def restore_table(spark: SparkSession, live: str, backup: str, inside, target: str) -> DataFrame:
    """Restore the slice `inside` of the published table `live` from the
    published table `backup`, writing the result to `target` (never over
    the table being read) and returning it."""
    from merchlens.operators.restore import restore_slice

    if target.rstrip("/") in (live.rstrip("/"), backup.rstrip("/")):
        raise ValueError("write the restored table to a new location")
    restored = restore_slice(read_published(spark, live), read_published(spark, backup), inside)
    publish(restored, target)
    return read_published(spark, target)
