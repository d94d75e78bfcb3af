"""Revenue files with more detail than the monthly one: a product file (a row
per customer, product and month, with a numeric subscription term) and an invoice
file (a row per invoice with its billing period).

Both are staged as text. A check parses a file once and gives each row that
can't be loaded its reason; the product file feeds two facts from that parse.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchlens.functions.columns import blank_to_null, col, is_nat, parse_cancel_date, parse_month_key, parse_serial_date

MONEY = "decimal(18,6)"
PRODUCT_FILE = ["subsidiary", "unique_identifier", "netsuite_id", "account_name", "attribute1", "attribute2", "attribute3", "product",
                "cancel_date", "subscription_term_in_months", "revenue", "month_id"]
INVOICE_FILE = ["unique_identifier", "account_name", "account_status", "billing_period", "invoice_month", "amount"]
# Numeric subscription terms (text) and their billing-frequency labels.
TERM_LABELS = {"12": "annual", "1": "month", "3": "quarter"}
#: File number of these files in the fact.
FILE_NUMBER = 999
# Invoices carry no cancel date; the fact records this fixed one.
INVOICE_CANCEL_DATE = dt.date(2020, 1, 1)


def frequency_label(term: str | Column) -> Column:
    """'annual', 'month' or 'quarter' for a term of 12, 1 or 3; else NULL."""
    t = F.trim(col(term))
    out = F.lit(None).cast("string")
    for text, label in reversed(list(TERM_LABELS.items())):
        out = F.when(t == text, F.lit(label)).otherwise(out)
    return out


def check_products(rows: DataFrame, from_month: int) -> DataFrame:
    """Product rows with key, month, revenue and the product's own cancel date,
    and the reason of those that can't be loaded. Cancel dates may be serial
    numbers of a spreadsheet; a blank one means that the product is active."""
    f = rows.withColumns({c: blank_to_null(c) for c in PRODUCT_FILE})
    cancel = F.when(~is_nat("cancel_date"), F.col("cancel_date"))
    f = f.withColumns({
        "subsidiary_key": F.lower(F.trim("subsidiary")), "month_key": parse_month_key("month_id"), "active": cancel.isNull(),
        "cancelled": F.coalesce(parse_cancel_date(cancel), parse_serial_date(cancel)), "amount": F.expr(f"try_cast(trim(revenue) AS {MONEY})")})
    return f.withColumn("reason", F.when(F.col("subsidiary_key").isNull(), "no subsidiary").when(F.col("month_key").isNull(), "bad month")
                        .when(F.col("month_key") < from_month, "month too early").when(~F.col("active") & F.col("cancelled").isNull(), "bad cancel date")
                        .when(F.col("revenue").isNotNull() & F.col("amount").isNull(), "bad revenue"))


def with_customer_cancel(rows: DataFrame) -> DataFrame:
    """Checked product rows with `customer_cancelled`: the product's cancel date,
    or NULL on all rows of a customer that has an active product. Customers are
    flagged by one grouped aggregation and joined back, so that none is gathered
    in a task; rows without a customer keep their own date."""
    keys = ["subsidiary_key", "unique_identifier"]
    active = rows.where("reason IS NULL AND active").select(*keys).distinct().withColumn("customer_active", F.lit(True))
    return rows.join(active, keys, "left").withColumn("customer_cancelled", F.when(F.col("customer_active").isNull(), F.col("cancelled")))


def monthly_columns(subsidiary: Column, netsuite_id: Column, cancel_date: Column, frequency: Column, month_last_load: dt.date) -> list[str | Column]:
    return ["subsidiary_key", subsidiary.alias("subsidiary"), "unique_identifier", netsuite_id.alias("netsuite_id"), "account_name",
            F.lit("").alias("attribute1"), F.lit("").alias("attribute2"), cancel_date.alias("cancel_date"), F.col("amount").alias("revenue"),
            "month_key", F.lit(FILE_NUMBER).alias("incremental_file_number"), F.lit(month_last_load).alias("month_last_load"),
            frequency.alias("billing_frequency")]


def product_monthly_columns(month_last_load: dt.date) -> list[str | Column]:
    """The monthly revenue fact from product rows: one row each, not summed."""
    return monthly_columns(F.col("subsidiary"), F.col("netsuite_id"), F.col("customer_cancelled"),
                           frequency_label("subscription_term_in_months"), month_last_load)


def product_line_columns() -> list[str | Column]:
    """The product revenue fact: each product with its own cancel date."""
    return ["subsidiary_key", "subsidiary", "unique_identifier", "netsuite_id", "account_name", "attribute1", "attribute2", "attribute3", "product",
            F.col("cancelled").alias("cancel_date"), F.col("amount").alias("revenue"), "month_key",
            frequency_label("subscription_term_in_months").alias("billing_frequency")]


def check_invoices(rows: DataFrame, subsidiary_key: str, from_month: int) -> DataFrame:
    """Invoices with month and amount, and the reason of those that can't be loaded."""
    f = rows.withColumns({c: blank_to_null(c) for c in INVOICE_FILE}).withColumns({
        "staged_amount": blank_to_null("amount"), "subsidiary_key": F.lit(subsidiary_key), "month_key": parse_month_key("invoice_month")})
    f = f.withColumn("amount", F.expr(f"try_cast(trim(staged_amount) AS {MONEY})"))
    return f.withColumn("reason", F.when(F.col("month_key").isNull(), "bad month").when(F.col("month_key") < from_month, "month too early")
                        .when(F.col("staged_amount").isNotNull() & F.col("amount").isNull(), "bad revenue"))


def invoice_monthly_columns(month_last_load: dt.date) -> list[str | Column]:
    """The monthly revenue fact from invoices: the billing period is the frequency."""
    return monthly_columns(F.col("subsidiary_key"), F.lit(None).cast("string"), F.lit(INVOICE_CANCEL_DATE), F.lower("billing_period"), month_last_load)
