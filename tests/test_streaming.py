"""Streaming jobs on small made-up feeds: corrected versions, late
settlements, stops and restarts, and replayed batches."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import pytest
from pyspark.errors import StreamingQueryException

from merchlens.sources.schemas import SCHEMAS
from merchlens.sources.tables import applied_batch, publish, read_published
from merchlens.streaming import jobs


def _txn(tid, acct, fin_day, vol, n, synced, method="CC"):
    d = decimal.Decimal(vol)
    return (tid, acct, 1, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, fin_day) if fin_day else None,
            method, "VISA", 1, n, d, d, d, None, None, synced)


def _land(spark, folder, i, rows, table="payment_txns"):
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.parquet(f"{folder}/slice-{i:03d}")


def test_card_volume_corrections_and_restart(spark, scratch_dir):
    land, state, daily, ck = (scratch_dir + s for s in ("/land", "/state", "/daily", "/ck"))
    t = dt.datetime
    _land(spark, land, 0, [_txn(1, "a", 2, "10.00", 1, t(2024, 1, 2)),
                           _txn(2, "a", 2, "5.00", 1, t(2024, 1, 2)),
                           _txn(2, "a", 2, "5.00", 1, t(2024, 1, 2))])
    jobs.stream_daily_card_volume(spark, land, state, daily, ck)
    # Stop, then a corrected version moves txn 1 to a later day, an older
    # version of txn 2 arrives late, and a non-card row is ignored.
    _land(spark, land, 1, [_txn(1, "a", 5, "12.00", 1, t(2024, 1, 9)),
                           _txn(2, "a", 3, "99.00", 9, t(2024, 1, 1)),
                           _txn(3, "a", 5, "7.00", 1, t(2024, 1, 9), method="ACH")])
    jobs.stream_daily_card_volume(spark, land, state, daily, ck)
    got = sorted((r.account_id, r.transaction_date.day, r.tpv, r.txn)
                 for r in read_published(spark, daily).collect())
    assert got == [("a", 2, decimal.Decimal("5.00"), 1), ("a", 5, decimal.Decimal("12.00"), 1)]
    # Running again with nothing new changes nothing.
    jobs.stream_daily_card_volume(spark, land, state, daily, ck)
    assert read_published(spark, daily).count() == 2


def test_ingest_keeps_latest_version(spark, scratch_dir):
    land, target, ck = scratch_dir + "/land", scratch_dir + "/cur", scratch_dir + "/ck"
    t = dt.datetime
    _land(spark, land, 0, [_txn(1, "a", 2, "10.00", 1, t(2024, 1, 5))])
    _land(spark, land, 1, [_txn(1, "a", 9, "11.00", 1, t(2024, 1, 6)),
                           _txn(1, "a", 1, "1.00", 1, t(2024, 1, 4))])
    jobs.ingest_transactions(spark, land, target, ck)
    rows = read_published(spark, target).collect()
    assert [(r.transaction_id, r.financial_date.day) for r in rows] == [(1, 9)]


def test_landed_files_are_merged_together(spark, scratch_dir):
    """Made-up versions in five files: one batch takes them all, and gives what a batch for each file gives."""
    for i in range(5):
        _land(spark, scratch_dir + "/land", i, [_txn(k, "a", 2 + i, f"{i}.00", 1, dt.datetime(2024, 1, 5 + i)) for k in range(i, 5)])
    tables = {}
    for files in (None, 1):
        root = f"{scratch_dir}/{files}"
        jobs.ingest_transactions(spark, scratch_dir + "/land", root + "/cur", root + "/ck", *([files] if files else []))
        jobs.stream_daily_card_volume(spark, scratch_dir + "/land", root + "/state", root + "/daily", root + "/ck-days", *([files] if files else []))
        for name in ("cur", "daily"):
            assert len(os.listdir(f"{root}/{name}")) == (5 if files else 1)
            tables.setdefault(name, []).append(sorted(map(str, read_published(spark, f"{root}/{name}").collect())))
    assert tables["cur"][0] == tables["cur"][1] and len(tables["cur"][0]) == 5
    assert tables["daily"][0] == tables["daily"][1] and len(tables["daily"][0]) == 5


def test_login_batch_replay_counts_once(spark, scratch_dir):
    land, state, daily, ck = (scratch_dir + s for s in ("/land", "/state", "/daily", "/ck"))
    t = dt.datetime
    rows = [(7, 1, t(2024, 3, 1, 9)), (7, 1, t(2024, 3, 1, 9)), (7, None, t(2024, 3, 1, 10)),
            (7, 2, t(2024, 3, 2, 8))]
    _land(spark, land, 0, rows, "user_logins")
    jobs.stream_login_activity(spark, land, state, daily, ck)
    _land(spark, land, 1, [(7, 3, t(2024, 3, 1, 23))], "user_logins")  # late day
    jobs.stream_login_activity(spark, land, state, daily, ck + "-lost")
    # The second run lost its progress and replays batch 0 and 1 against
    # tables that already hold them: nothing may be counted twice.
    got = sorted((r.login_date.day, r.logins, r.users) for r in read_published(spark, daily).collect())
    assert got == [(1, 4, 2), (2, 1, 1)]


def test_new_checkpoint_with_new_files_loses_nothing(spark, scratch_dir):
    t = dt.datetime
    target, days = scratch_dir + "/cur", scratch_dir + "/days"
    for k in range(3):
        _land(spark, scratch_dir + "/a", k, [_txn(k, "a", 2, "10.00", 1, t(2024, 1, 5))])
        _land(spark, scratch_dir + "/la", k, [(7, k, t(2024, 3, 1, 9))], "user_logins")
    for k in range(2):
        _land(spark, scratch_dir + "/b", k, [_txn(k + 10, "a", 2, "10.00", 1, t(2024, 1, 5))])
        _land(spark, scratch_dir + "/lb", k, [(7, k + 10, t(2024, 3, 1, 9))], "user_logins")
    for part in "ab":
        jobs.ingest_transactions(spark, f"{scratch_dir}/{part}", target, f"{scratch_dir}/ck-{part}")
        jobs.stream_login_activity(spark, f"{scratch_dir}/l{part}", scratch_dir + "/state", days, f"{scratch_dir}/lck-{part}")
    assert read_published(spark, target).count() == 5
    assert [(r.logins, r.users) for r in read_published(spark, days).collect()] == [(5, 5)]


def test_a_new_checkpoint_counts_its_own_folder_anew(spark, scratch_dir):
    """Made-up log-ins in two folders with one target; each folder is read again with a new checkpoint."""
    t = dt.datetime
    _land(spark, scratch_dir + "/a", 0, [(7, 1, t(2024, 3, 1, 9)), (7, 2, t(2024, 3, 1, 9)), (8, 1, t(2024, 3, 2, 9))], "user_logins")
    _land(spark, scratch_dir + "/b", 0, [(7, 1, t(2024, 3, 1, 11)), (9, 5, t(2024, 3, 1, 9))], "user_logins")
    for folder, checkpoint in ("a1", "b1", "b2", "a2", "a2", "b3"):
        jobs.stream_login_activity(spark, f"{scratch_dir}/{folder}", scratch_dir + "/state", scratch_dir + "/days", f"{scratch_dir}/ck-{folder}{checkpoint}")
        days = {(r.ubase_company_id, r.login_date.day): (r.logins, r.users) for r in read_published(spark, scratch_dir + "/days").collect()}
        if (folder, checkpoint) != ("a", "1"):
            assert days == {(7, 1): (3, 2), (8, 2): (1, 1), (9, 1): (1, 1)}


def test_replayed_batch_after_another_folders_batch(spark, scratch_dir, monkeypatch):
    """One folder's batch stops between its two writes, another folder is read, and the batch is replayed."""
    def run(folder):
        jobs.stream_login_activity(spark, f"{scratch_dir}/{folder}", scratch_dir + "/state", scratch_dir + "/days", f"{scratch_dir}/ck-{folder}")

    def stops(df, target, *args, **kwargs):
        if target.endswith("/days"):
            raise OSError("made up: the job is stopped here")
        return publish(df, target, *args, **kwargs)

    for folder in "ab":
        _land(spark, f"{scratch_dir}/{folder}", 0, [(7, 1, dt.datetime(2024, 3, 1, 9))], "user_logins")
    with monkeypatch.context() as patch:
        patch.setattr(jobs, "publish", stops)
        with pytest.raises(StreamingQueryException):
            run("a")
    run("b")
    run("a")
    assert [(r.logins, r.users) for r in read_published(spark, scratch_dir + "/days").collect()] == [(2, 1)]


def test_interrupted_write_keeps_the_old_version(spark, scratch_dir):
    publish(spark.createDataFrame([(1,)], "x int"), scratch_dir + "/p", batch="b.c.41")
    os.makedirs(scratch_dir + "/p/v000000000001-b.c.42-broken")  # made up: a write that never ended
    assert applied_batch(spark, scratch_dir + "/p") == "b.c.41"
    assert [r.x for r in read_published(spark, scratch_dir + "/p").collect()] == [1]
    publish(spark.createDataFrame([(2,)], "x int"), scratch_dir + "/p")
    assert [r.x for r in read_published(spark, scratch_dir + "/p").collect()] == [2]
