"""Location-movement checks and loads on small made-up uploads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from merchlens.operators import movements as mv
from merchlens.plans import movements as pm
from merchlens.sources.tables import publish, read_published
from conftest import sf_dir


def _m(spark, rows):
    return spark.createDataFrame(rows, mv.MOVEMENT_SCHEMA)


def test_violations_flag_each_rule(spark):
    up = _m(spark, [("A", "x", "3/1/2025", "", "5", "-2"),
                    ("A", "x", "3/1/2025", "10", "5", "-2"),
                    ("A", "y", "3/1/2025", "", "5", "3"),
                    (" ", "y", "3/1/2025", None, "5", "0"),
                    ("B", "y", "3/1/2025", None, "5", "n/a")])
    got = sorted((r.sub, r.has_beginning, r.positive_lost, r.blank_sub)
                 for r in mv.movement_violations(up).collect())
    assert got == [(" ", False, False, True), ("A", False, True, False), ("A", True, False, False)]


def test_latest_month_compares_dates(spark):
    up = _m(spark, [("A", "", "9/1/2024", "", "1", "0"), ("A", "", "12/1/2024", "", "1", "0"),
                    ("B", "", "2024-11-01", "", "1", "0")])
    got = {r.sub: r.latest_month for r in mv.latest_month_loaded(up).collect()}
    assert got == {"A": dt.date(2024, 12, 1), "B": dt.date(2024, 11, 1)}


def test_replace_and_append_with_backup(spark, scratch_dir):
    target = scratch_dir + "/mv"
    hist = _m(spark, [("A", "", "1/1/2025", "", "1", "0"), ("B", "", "1/1/2025", "", "2", "0"),
                      (None, "", "1/1/2025", "", "9", "0")])
    publish(hist, target)
    batch = _m(spark, [("A", "", "2/1/2025", "", "3", "-1"), ("C", "", "2/1/2025", "", "4", "0")])
    assert sorted(r.sub for r in mv.overlapping_groups(hist, batch).collect()) == ["A"]
    out = pm.replace_movement_history(spark, batch, target)
    assert sorted((r.sub, r.month) for r in out.collect() if r.sub) == [
        ("A", "2/1/2025"), ("B", "1/1/2025"), ("C", "2/1/2025")]
    assert out.where("sub IS NULL").count() == 1
    assert read_published(spark, target + "_backup").count() == 3
    partial = spark.createDataFrame([("D", "", "3/1/2025", "7")], "sub string, attribute1 string, month string, new string")
    loaded = pm.load_movements(spark, partial, target)
    d = [r for r in loaded.collect() if r.sub == "D"][0]
    assert d.beginning is None and d.lost is None and d.new == "7"


def test_load_replaces_months_and_keeps_bad_rows_apart(spark, scratch_dir):
    target = scratch_dir + "/again"
    publish(_m(spark, [("A", "x", "1/1/2025", "", "1", "0"), ("A", "x", "2/1/2025", "", "1", "0")]), target)
    batch = _m(spark, [("a ", "x", "2025-02-01", "", "7", "-1"), ("B", "x", "soon", "", "1", "0"),
                       ("B", "x", "2/1/2025", "3", "1", "0"), ("B", "x", "2/1/2025", "", "many", "0")])
    once = sorted(pm.load_movements(spark, batch, target).collect())
    assert [(r.sub, r.new) for r in once] == [("A", "1"), ("a ", "7")]
    assert sorted(pm.load_movements(spark, batch, target).collect()) == once
    assert read_published(spark, target + "_rejected").count() == 3


def test_staged_upload(spark):
    base = sf_dir("sf0.001")
    wrong = pm.movement_violations(spark, base)
    assert wrong.count() > 0
    loaded = pm.location_movements_load(spark, base).cache()
    before = pm.loaded_so_far(spark, base)
    months = lambda df: {tuple(r) for r in df.select(mv.group_key(), F.coalesce("attribute1", F.lit("")), mv.month_date()).collect()}
    assert mv.movement_violations(loaded).count() == 0
    # The corrected rows of the upload are loaded, and each of its months counts once.
    mended = wrong.where("NOT blank_sub").where(mv.readable())
    assert months(mended) <= months(loaded)
    assert months(loaded) == months(before) | months(pm.next_upload(spark, base).where(mv.readable() & mv.group_key().isNotNull()))
    upload = months(pm.next_upload(spark, base))
    assert {m for m in months(before) if m not in upload} <= months(loaded)


def test_removed_rows_can_be_restored(spark, scratch_dir):
    target = scratch_dir + "/slice"
    rows = [("A", "x", "1/1/2025", "", "1", "0"), ("A", None, "2/1/2025", "", "1", "0"), ("B", "x", "2/1/2025", "", "1", "0"), (None, "x", "2/1/2025", "", "1", "0")]
    publish(_m(spark, rows), target)
    assert pm.remove_movements(spark, F.col("sub") == "A", target).count() == 2
    for _ in range(2):  # a second restore adds nothing
        assert sorted(map(str, pm.restore_movements(spark, target).collect())) == sorted(map(str, _m(spark, rows).collect()))
