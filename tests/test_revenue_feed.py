"""Revenue-file checks and load against check SQL, plus the load's
laws: restating replaces the batch's subsidiaries, re-loading changes
nothing, and control totals match what was written."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import functions as F

from merchlens.operators import revenue_feed as rf
from merchlens.plans import revenue as R
from merchlens.plans import revenue_sql as S
from merchlens.sources.loads import current_rows, rejected_rows, rows_of
from merchlens.sources.schemas import REVENUE_MONTHLY, SCHEMAS
from merchlens.sources.tables import read_staged_text
from oracle import assert_same, duck
from conftest import sf_dir

CASES = ["feed_coverage", "unmapped_subsidiaries", "bad_cancel_dates", "feed_domain_values",
         "billing_term_months", "control_totals", "revenue_feed_load", "revenue_feed_load_fx",
         "revenue_product_fx", "customer_cancel_date", "revenue_movements", "revenue_retention_monthly", "revenue_load_errors",
         "revenue_monthly_from_products", "revenue_product_lines", "revenue_monthly_from_invoices"]
LOADS = (*CASES[-4:], "revenue_feed_load", "revenue_feed_load_fx", "revenue_product_fx")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, name, folder, scratch_dir):
    kwargs = {"target": scratch_dir + "/fact"} if name in LOADS else {}
    df = getattr(R, name)(spark, sf_dir(folder), **kwargs)
    assert_same(df, duck(sf_dir(folder)), getattr(S, name.upper() + "_SQL"))


def _feed(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["revenue_feed"])


def _map(spark):
    return spark.createDataFrame([("acme", "Acme Co"), ("beta", "Beta Inc")],
                                 SCHEMAS["subsidiary_map"])


def test_cleaning_and_rejection(spark, scratch_dir):
    rows = [
        # subsidiary, unique_id, netsuite_id, account_name, attr1, attr2, cancel, revenue, key_date
        ("ACME  co", "u1", "n1", "A", "Core", "Monthly", "1/31/2024", "10.50", "202401"),
        ("Acme Co", "u2", None, "B", " ", "", "NaT", "", "2024-02"),
        ("Acme Co", "u3", None, "C", "Core", None, "2/30/2024", "1", "202402"),
        ("Acme Co", "u4", None, "D", "Core", None, "5/7/24", "1", "202402"),
        ("Acme Co", "u5", None, "E", "Core", None, None, "abc", "202402"),
        ("Acme Co", "u6", None, "F", "Core", None, None, "1.2345", "13/1/2024"),
        ("Gamma", "u7", None, "G", "Core", None, None, "1", "202402"),
        ("Acme Co", "u8", None, "H", "Core", None, "2024-03-05", "-3", "3/1/2024"),
        ("Acme Co", "u9", None, "I", "Core", None, None, "1", "201812"),
    ]
    load = R.load_revenue_feed(_feed(spark, rows), _map(spark), scratch_dir)
    assert (load.read, load.loaded, load.rejected) == (9, 3, 6)
    got = {r["unique_identifier"]: r for r in rows_of(spark, scratch_dir, REVENUE_MONTHLY, load).collect()}
    assert set(got) == {"u1", "u2", "u8"}
    assert got["u1"]["cancel_date"] == dt.date(2024, 1, 31)
    assert got["u1"]["revenue"] == decimal.Decimal("10.500000")
    assert got["u2"]["cancel_date"] is None and got["u2"]["revenue"] is None
    assert got["u2"]["attribute1"] is None and got["u2"]["attribute2"] is None
    assert got["u8"]["month_key"] == 20240301
    bad = rejected_rows(spark, scratch_dir, load).collect()
    assert {r["unique_id"]: r["reason"] for r in bad} == {
        "u3": "bad cancel date", "u4": "bad cancel date", "u5": "bad revenue", "u6": "bad month",
        "u7": "unmapped subsidiary", "u9": "month too early",
    }
    assert {tuple(r)[:9] for r in bad} == {r for r in rows if r[1] in ("u3", "u4", "u5", "u6", "u7", "u9")}


def test_restate_replaces_batch_subsidiaries_and_is_idempotent(spark, scratch_dir):
    target = scratch_dir + "/fact"
    first = _feed(spark, [
        ("Acme Co", "a1", None, "A", None, None, None, "1", "202401"),
        ("Acme Co", "a2", None, "A", None, None, None, "2", "202402"),
        ("Beta Inc", "b1", None, "B", None, None, None, "5", "202401"),
    ])
    R.load_revenue_feed(first, _map(spark), target)
    second = _feed(spark, [("acme co", "a3", None, "A", None, None, None, "7", "202403")])
    for _ in range(2):
        R.load_revenue_feed(second, _map(spark), target)
        assert sorted(r["unique_identifier"] for r in current_rows(spark, target, REVENUE_MONTHLY).collect()) == ["a3", "b1"]


def test_a_load_restates_from_its_month_and_leaves_earlier_files(spark, scratch_dir):
    import dataclasses

    def files():
        return {(d, n, os.path.getmtime(f"{d}/{n}")) for d, _, names in os.walk(scratch_dir + "/rows") for n in names}

    first = _feed(spark, [("Acme Co", f"a{m}", None, "A", None, None, None, "1", f"20240{m}") for m in (1, 2, 3)])
    R.load_revenue_feed(first, _map(spark), scratch_dir)
    before = files()
    late = dataclasses.replace(rf.FeedLoad(), from_month=20240301)
    R.load_revenue_feed(_feed(spark, [("Acme Co", "new", None, "A", None, None, None, "1", "202404")]), _map(spark), scratch_dir, late)
    # Made up: a load that stopped before its record was written.
    current_rows(spark, scratch_dir, REVENUE_MONTHLY).write.parquet(scratch_dir + "/rows/load=00000003-stopped")
    assert sorted(r.unique_identifier for r in current_rows(spark, scratch_dir, REVENUE_MONTHLY).collect()) == ["a1", "a2", "new"]
    assert before <= files()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_loaded_and_rejected_rows_add_up(spark, folder):
    base = sf_dir(folder)
    bad = R.revenue_load_errors(spark, base)
    assert bad.columns == [*SCHEMAS["revenue_feed"].names, "reason"]
    assert bad.count() + R.revenue_feed_load(spark, base).count() == spark.read.parquet(base + "/revenue_feed.parquet").count()


def test_control_totals_equal_written_totals(spark, scratch_dir):
    base = sf_dir("sf0.001")
    written = R.revenue_feed_load(spark, base, target=scratch_dir + "/fact")
    want = sorted(rf.control_totals(written).collect())
    got = sorted(R.control_totals(spark, base).collect())
    assert got == want


def test_domain_counts_sum_to_rows(spark):
    base = sf_dir("odd")
    n = spark.read.parquet(base + "/revenue_feed.parquet").count()
    dv = R.feed_domain_values(spark, base)
    sums = {r[0]: r[1] for r in dv.groupBy("column_name").agg(F.sum("row_count")).collect()}
    assert sums == {"attribute_1": n, "attribute_2": n}


def test_staged_csv_keeps_rejected_lines(spark, scratch_dir):
    path = scratch_dir + "/feed.csv"
    with open(path, "w") as fh:
        fh.write("subsidiary,unique_id,netsuite_id,account_name,attribute_1,attribute_2,"
                 "cancel_date,revenue,key_date\n")
        fh.write("Acme Co,u1,,A,Core,Monthly,,1.00,202401\n")
        fh.write("Acme Co,u2,,B,Core,Monthly,,2.00,202401,extra,fields\n")
    rows, rejected = read_staged_text(spark, path, SCHEMAS["revenue_feed"],
                                      options={"enforceSchema": "false"})
    rows = rows.cache()
    assert rows.count() + rejected.count() == 2
    assert rows.filter(F.col("unique_id") == "u1").count() == 1


def test_text_is_read_by_position_and_names_its_source(spark, scratch_dir):
    """Made-up files: a header that is misspelt, quotes, blanks, and lines with a field too few or too many."""
    files = {"a.txt": ["sub,id,ns,name,a1,a2,cancelled,rev,month", 'Acme Co,u1,,The "A" Shop,Core,,,1.5,202401', "Acme Co,u2"],
             "b.txt": ["h", "Acme Co, u3,,B,,,,2,202402", "Acme Co,u4,,Shop, Ltd,,,,2,202402", "", "Acme Co,u5,,C,,,,x,202402"]}
    os.mkdir(scratch_dir + "/in")
    for name, lines in files.items():
        with open(f"{scratch_dir}/in/{name}", "w") as out:
            out.write("\n".join(lines) + "\n")
    load = R.load_revenue_lines(spark, scratch_dir + "/in", _map(spark), scratch_dir + "/fact")
    assert (load.read, load.loaded, load.rejected) == (6, 2, 4)
    rows = rows_of(spark, scratch_dir + "/fact", REVENUE_MONTHLY, load).collect()
    assert {(r.unique_identifier, r.account_name) for r in rows} == {("u1", 'The "A" Shop'), (" u3", "B")}
    bad = {(os.path.basename(r.source.file), r.bad_line, r.unique_id, r.reason) for r in rejected_rows(spark, scratch_dir + "/fact", load).collect()}
    assert bad == {("a.txt", "Acme Co,u2", None, "bad line"), ("b.txt", "Acme Co,u4,,Shop, Ltd,,,,2,202402", None, "bad line"),
                   ("b.txt", "", None, "bad line"), ("b.txt", None, "u5", "bad revenue")}


def test_customer_cancel_date_all_or_nothing(spark):
    df = R.customer_cancel_date(spark, sf_dir("odd"))
    per = df.groupBy("subsidiary", "unique_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("cancel_date").alias("dated"))
    assert per.where((F.col("dated") != 0) & (F.col("dated") != F.col("n"))).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_revenue_movements_equal_brute_force(spark, folder):
    import collections

    base = sf_dir(folder)
    rows = rf.loadable(spark.read.schema(SCHEMAS["revenue_feed"]).parquet(base + "/revenue_feed.parquet"),
                       spark.read.schema(SCHEMAS["subsidiary_map"]).parquet(base + "/subsidiary_map.parquet"),
                       rf.FeedLoad())
    per = collections.defaultdict(decimal.Decimal)
    for r in rows.collect():
        per[(r.subsidiary_key, r.unique_identifier, r.month_key)] += r.revenue or 0
    billed = {k: v for k, v in per.items() if v > 0}

    def shift(mk, n):
        y, m = divmod((mk // 10000) * 12 + (mk // 100 % 100) - 1 + n, 12)
        return y * 10000 + (m + 1) * 100 + 1

    last = {}
    for (s, _, m) in billed:
        last[s] = max(last.get(s, 0), m)
    want = collections.defaultdict(lambda: [0, decimal.Decimal(0), 0, 0])
    for (s, c, m), v in billed.items():
        w = want[(s, m)]
        w[0] += 1
        w[1] += v
        if (s, c, shift(m, -1)) not in billed:
            w[2] += 1
        if (s, c, shift(m, 1)) not in billed and shift(m, 1) <= last[s]:
            want[(s, shift(m, 1))][3] += 1
    got = {(r.subsidiary_key, r.month.year * 10000 + r.month.month * 100 + 1):
           [r.customers, r.mrr, r.new_customers, r.lost_customers]
           for r in R.revenue_movements(spark, base).collect()}
    assert got == {k: v for k, v in want.items()}
