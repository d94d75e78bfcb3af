"""Corrective edits and the truncate-and-reload of outside files."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from merchlens.operators.edits import EDIT_SCHEMA, delete_rows, patch_rows
from merchlens.plans.refresh import refresh_tables
from merchlens.sources.tables import read_published


def test_edits_apply_in_their_order(spark):
    rows = [("a", "1", "x"), ("a", "1", None), ("b", "1", "x"), (None, "3", "z"), ("c", "1", "x")]
    df = spark.createDataFrame(rows, "k string, n string, v string")
    first, second = {"n": "10"}, {"v": "second"}
    edits = [("a", {"n": "1", "v": None}, first, False), ("a", {"n": "10"}, second, False), ("a", {"n": "none"}, {"v": "never"}, False),
             ("b", None, None, True), ("b", None, {"n": "late"}, False)]

    def edited(order):
        table = spark.createDataFrame([(i, *edits[k]) for i, k in enumerate(order)], EDIT_SCHEMA)
        return {tuple(r) for r in patch_rows(df, table, F.col("k")).collect()}

    same = {("a", "1", "x", False), ("b", "1", "x", True), (None, "3", "z", False), ("c", "1", "x", False)}
    assert edited([0, 1, 2, 3, 4]) == same | {("a", "10", "second", False)}
    assert edited([1, 0, 2, 3, 4]) == same | {("a", "10", None, False)}


def test_delete_keeps_null_condition_rows(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    kept, removed = delete_rows(df, F.col("k") == "a")
    assert sorted(r.k or "" for r in kept.collect()) == ["", "b"] and [r.k for r in removed.collect()] == ["a"]


def test_refresh_replaces_whole_table(spark, scratch_dir):
    # Made-up lifetime-value output files.
    schema = StructType.fromDDL("segment string, month string, value string")
    path = scratch_dir + "/LTV.csv"
    with open(path, "w") as fh:
        fh.write("segment,month,value\nA,2024-01,1.5\nB,2024-01,\n")
    root = scratch_dir + "/tables"
    refresh_tables(spark, {"upload_grossmargin": (path, schema)}, root)
    with open(path, "w") as fh:
        fh.write("segment,month,value\nC,2024-02,2\n")
    out = refresh_tables(spark, {"upload_grossmargin": (path, schema)}, root)
    rows = read_published(spark, root + "/upload_grossmargin").collect()
    assert [(r.segment, r.value) for r in rows] == [("C", "2")]
    assert out["upload_grossmargin"]["rejected"] == 0
