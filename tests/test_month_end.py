"""Month-end snapshots, ledgers and ledger checks."""

from __future__ import annotations

import datetime as dt

import pytest

from merchlens.operators import month_end as me
from merchlens.plans import month_end as M
from merchlens.plans import month_end_sql as S
from merchlens.sources.tables import Tables, read_published
from oracle import assert_same, duck
from conftest import sf_dir

CASES = ["unregistered_cancellations", "unregistered_reactivations", "account_lookup",
         "snapshot_diff_summary", "snapshot_diff_accounts"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_checks_match_sql(spark, name, folder):
    df = getattr(M, name)(spark, sf_dir(folder))
    assert_same(df, duck(sf_dir(folder)), getattr(S, name.upper() + "_SQL"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_snapshot_matches_sql(spark, folder, scratch_dir):
    df = M.month_end_snapshot(spark, sf_dir(folder), root=scratch_dir)
    assert_same(df, duck(sf_dir(folder)), S.MONTH_END_SNAPSHOT_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cancellation_update_matches_sql_and_is_idempotent(spark, folder, scratch_dir):
    ledger = scratch_dir + "/cancellations"
    added = M.cancellation_ledger_update(spark, sf_dir(folder), ledger=ledger)
    assert_same(added, duck(sf_dir(folder)), S.CANCELLATION_LEDGER_UPDATE_SQL)
    n = read_published(spark, ledger).count()
    again = M.cancellation_ledger_update(spark, sf_dir(folder), ledger=ledger)
    assert again.count() == 0
    assert read_published(spark, ledger).count() == n
    assert read_published(spark, ledger + "_backup").count() == n


def test_snapshot_retake_replaces_and_last_quarter_only_at_quarter_end(spark, scratch_dir):
    base = sf_dir("sf0.001")
    accounts = Tables(spark, base).revenue_accounts
    n = accounts.count()
    M.take_snapshot(spark, accounts, dt.date(2026, 9, 1), scratch_dir)
    lq_version = read_published(spark, scratch_dir + "/revenue_accounts_snapshot_lq").inputFiles()
    M.take_snapshot(spark, accounts.limit(5), dt.date(2026, 10, 1), scratch_dir)
    M.take_snapshot(spark, accounts.limit(5), dt.date(2026, 10, 1), scratch_dir)
    assert M.read_archive(spark, scratch_dir, dt.date(2026, 10, 1)).count() == 5
    assert M.read_archive(spark, scratch_dir, dt.date(2026, 9, 1)).count() == n
    assert read_published(spark, scratch_dir + "/revenue_accounts_snapshot").count() == 5
    assert read_published(spark, scratch_dir + "/revenue_accounts_snapshot_lq").inputFiles() == lq_version


def test_an_older_month_changes_only_its_archive(spark, scratch_dir):
    accounts = Tables(spark, sf_dir("sf0.001")).revenue_accounts
    for month, n in ((dt.date(2026, 9, 1), 7), (dt.date(2026, 12, 1), 6), (dt.date(2026, 9, 1), 5), (dt.date(2026, 11, 1), 4)):
        M.take_snapshot(spark, accounts.limit(n), month, scratch_dir)
    copies = [read_published(spark, f"{scratch_dir}/revenue_accounts_snapshot{s}") for s in ("", "_lq")]
    assert [{r.snapshot_month for r in c.collect()} for c in copies] == [{dt.date(2026, 12, 1)}] * 2
    assert [c.count() for c in copies] == [6, 6] and M.read_archive(spark, scratch_dir, dt.date(2026, 9, 1)).count() == 5


def test_reactivation_found_once(spark, scratch_dir):
    base = sf_dir("sf0.01")
    t = Tables(spark, base)
    M.update_cancellation_ledger(spark, t, scratch_dir + "/c")
    first = M.update_reactivation_ledger(spark, t, scratch_dir + "/c", scratch_dir + "/r").collect()
    again = M.update_reactivation_ledger(spark, t, scratch_dir + "/c", scratch_dir + "/r").collect()
    assert again == []
    for r in first:
        assert r["account_revenue_id"].startswith(r["account_revenue_id_orig"] + " - Reactivated ")
        previous, reactivated = r["month_last_revenue_previous"], r["month_key_first_revenue_reactivated"]
        assert previous is None or previous <= r["month_cancel_software"]
        assert reactivated > int(r["month_cancel_software"].strftime("%Y%m%d"))
    assert any(r["month_last_revenue_previous"] for r in first)


def test_snapshot_diff_sees_changed_and_missing_accounts(spark):
    schema = ("account_revenue_key string, subsidiary_key string, subsidiary_name string, "
              "account_revenue_id string, account_revenue_name string, flag_intercompany string, "
              "has_no_revenue int, month_account_cancel date, month_cancel_software date, "
              "month_last_revenue date, count_location_last_month bigint")

    def row(k, sub, i, n, flag="customer"):
        return (f"{sub}|{i}", sub, sub.title() if sub else "Unmapped", i, "Name " + i, flag, 0,
                None, None, None, n)

    now = spark.createDataFrame([row("a", "s1", "A", 5), row("b", "s1", "B", 3),
                                 row("c", None, "C", 2), row("d", "s1", "D", 9, "intercompany")], schema)
    lq = spark.createDataFrame([row("a", "s1", "A", 5), row("b", "s1", "B", 4),
                                row("c", None, "C", 2), row("e", "s1", "E", 1)], schema)
    diff = {(r["account_revenue_id"], r["count_difference"]) for r in me.snapshot_diff_accounts(now, lq).collect()}
    assert diff == {("B", -1), ("E", -1)}
    summary = {r["subsidiary_name"]: (r["count_location_current"], r["count_location_prior_quarter"])
               for r in me.snapshot_diff_summary(now, lq).collect()}
    assert summary == {"S1": (8, 10), "Unmapped": (2, 2)}


def test_restore_slice_replaces_slice_only_and_twice_is_same(spark, scratch_dir):
    from pyspark.sql import functions as F
    from merchlens.operators.restore import restore_slice
    from merchlens.sources.tables import publish

    accounts = Tables(spark, sf_dir("odd")).revenue_accounts
    # Made-up faulty edit: the slice's names were overwritten in the live table.
    inside = F.col("subsidiary_key") == "harborfitness"
    live = accounts.withColumn("account_revenue_name",
                               F.when(inside, F.lit("broken")).otherwise(F.col("account_revenue_name")))
    publish(live, scratch_dir + "/live")
    publish(accounts, scratch_dir + "/backup")
    out = M.restore_table(spark, scratch_dir + "/live", scratch_dir + "/backup", inside, scratch_dir + "/r1")
    assert sorted(out.collect()) == sorted(accounts.collect())
    again = restore_slice(out, accounts, inside)
    assert sorted(again.collect()) == sorted(accounts.collect())
    with pytest.raises(ValueError):
        M.restore_table(spark, scratch_dir + "/live", scratch_dir + "/backup", inside, scratch_dir + "/live")
