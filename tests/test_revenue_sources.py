"""Product- and invoice-level revenue feeds on small made-up files, and
opportunity age buckets."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from merchlens.operators import revenue_sources as rs

D = decimal.Decimal


def test_cancel_dates_of_products_and_customers(spark):
    # Made-up product rows: customer c1 has an active product, c2 has a serial number for a date.
    rows = [("Acme", "c1", "Pro", "5/1/2024", "10", "2024-03", "12 "), ("acme", "c1", "Lite", "NaT", "5", "202403", "1"),
            ("Acme", "c2", "Pro", "45444", "7", "2024-04", "3"), ("Acme", None, "Pro", "2024-06-01", "1", "2024-04", "24"),
            ("Acme", None, "Pro", None, "1", "2024-04", None), ("Acme", "c2", "Pro", "soon", "1", "2024-04", None), (" ", "c3", "Pro", "", "1", "2024-04", None)]
    feed = spark.createDataFrame(rows, "subsidiary string, unique_identifier string, product string, cancel_date string, revenue string, "
                                       "month_id string, subscription_term_in_months string")
    feed = feed.select(*[c if c in feed.columns else F.lit(None).cast("string").alias(c) for c in rs.PRODUCT_FILE])
    found = rs.with_customer_cancel(rs.check_products(feed, 20190101))
    got = {(r.unique_identifier, str(r.cancelled), str(r.customer_cancelled), r.reason) for r in found.collect()}
    assert got == {("c1", "2024-05-01", "None", None), ("c1", "None", "None", None), ("c2", "2024-06-01", "2024-06-01", None),
                   (None, "2024-06-01", "2024-06-01", None), (None, "None", "None", None), ("c2", "None", "None", "bad cancel date"),
                   ("c3", "None", "None", "no subsidiary")}


def test_unreadable_invoices_are_rejected(spark):
    rows = [("2024-02", "10.5"), ("3/1/2024", ""), ("soon", "1"), (None, "1"), ("2023-12", "4"), ("202401", "n/a")]
    feed = spark.createDataFrame(rows, "invoice_month string, amount string")
    feed = feed.select(*[c if c in feed.columns else F.lit(None).cast("string").alias(c) for c in rs.INVOICE_FILE])
    got = [(r.month_key, r.amount, r.reason) for r in rs.check_invoices(feed, "inv", 20240101).collect()]
    assert got == [(20240201, D("10.5"), None), (20240301, None, None), (None, D("1"), "bad month"), (None, D("1"), "bad month"),
                   (20231201, D("4"), "month too early"), (20240101, None, "bad revenue")]
