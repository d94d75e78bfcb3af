"""The monthly recurring-revenue file: pre-load checks, cleaning and the
restating load into the revenue fact.

The staged file is all text. Cleaning maps each subsidiary name to its key
(case and spaces ignored), parses the month, cancel date and revenue, and
splits the rows into those to load and those to quarantine with a reason.
The subsidiary map is a small fixed table, so it is joined by broadcast;
every other step is a narrow projection or a single grouped aggregation.
"""

from __future__ import annotations

import datetime as dt
import decimal
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchlens.functions.columns import (
    blank_to_null,
    is_nat,
    parse_cancel_date,
    parse_month_key,
    squash_key,
)

REVENUE_TYPE = "decimal(18,6)"

# Billing-term texts (compared whole, lower-cased) and their months; any
# other text, or none, is a one-month term.
TERM_MONTHS = {
    "every-other-month": 2,
    "quarter": 3,
    "quarterly": 3,
    "semi-annual": 6,
    "annual": 12,
    "annually": 12,
    "anually": 12,
    "yearly": 12,
    "3year": 36,
    "3-years": 36,
}

@dataclass(frozen=True)
class FeedLoad:
    """Parameters of one load of the revenue file."""

    as_of: dt.date = dt.date(2026, 12, 31)
    from_month: int = 20190101
    # Subsidiary whose identifier is "name (id)" instead of the bare id.
    name_id_subsidiary: str | None = "Summit Legal"
    # Subsidiary whose rows keep the general-ledger id.
    ledger_subsidiary: str | None = "Northwind Dental"
    # Subsidiary that reports no billing frequency and no term months.
    exempt_subsidiary: str = "Harbor Fitness"
    # Billing frequency is the term text (NULL for the exempt subsidiary),
    # or NULL throughout when False.
    billing_frequency: bool = True
    incremental_file_number: int = 1
    # Subsidiary billed in a foreign currency (matched ignoring case,
    # spaces count) and its rate to dollars.
    fx_subsidiary: str | None = None
    fx_rate: decimal.Decimal | None = None

    def foreign_currency(self, subsidiary: str, rate: str) -> "FeedLoad":
        """The load of a file that holds a foreign-currency subsidiary: no
        name-id, ledger-id or billing-frequency rules."""
        return replace(self, name_id_subsidiary=None, ledger_subsidiary=None,
                       billing_frequency=False, fx_subsidiary=subsidiary,
                       fx_rate=decimal.Decimal(rate))

    @property
    def month_last_load(self) -> dt.date:
        return self.as_of.replace(day=1)


def subsidiary_keys(subsidiary_map: DataFrame) -> DataFrame:
    """Match key (lower case, no spaces) -> subsidiary key, one row per match
    key. The map is a fixed lookup table of a few rows, so the result is
    marked for broadcast."""
    m = subsidiary_map.select(
        squash_key("map_ec_revenue_subsidiary").alias("match_key"), "subsidiary_key")
    return m.groupBy("match_key").agg(F.min("subsidiary_key").alias("subsidiary_key"))


def with_subsidiary_key(feed: DataFrame, subsidiary_map: DataFrame) -> DataFrame:
    keys = subsidiary_keys(subsidiary_map)
    return (feed.withColumn("match_key", squash_key("subsidiary"))
            .join(keys, "match_key", "left").drop("match_key"))


def term_months(c) -> F.Column:
    """Months of a billing term text (whole text, case ignored)."""
    t = F.lower(blank_to_null(c))
    expr = F.lit(1)
    for text, months in reversed(list(TERM_MONTHS.items())):
        expr = F.when(t == text, F.lit(months)).otherwise(expr)
    return expr.cast("int")


def fx_revenue(revenue: F.Column, subsidiary: F.Column, p: "FeedLoad") -> F.Column:
    """Revenue in dollars: for the foreign-currency subsidiary rounded half
    up to cents, then times the rate (exact, six decimals)."""
    if p.fx_subsidiary is None:
        return revenue
    rate = F.lit(p.fx_rate).cast("decimal(12,6)")
    converted = (F.round(revenue, 2) * rate).cast(REVENUE_TYPE)
    return F.when(F.lower(subsidiary) == p.fx_subsidiary.lower(), converted).otherwise(revenue)


def parsed(feed: DataFrame) -> DataFrame:
    """The staged rows with their parsed fields. Blank text is NULL throughout;
    columns beside those of the file stay."""
    text_cols = ["subsidiary", "unique_id", "netsuite_id", "account_name", "attribute_1",
                 "attribute_2", "cancel_date", "revenue", "key_date"]
    f = feed.withColumns({c: blank_to_null(c) for c in text_cols})
    cancel_text = F.when(~is_nat("cancel_date"), F.col("cancel_date"))
    return (f.withColumn("month_key", parse_month_key("key_date"))
            .withColumn("cancel_parsed", parse_cancel_date(cancel_text))
            .withColumn("revenue_parsed", F.expr(f"try_cast(trim(revenue) AS {REVENUE_TYPE})")))


def rejection(from_month: int) -> F.Column:
    """The first reason for which a parsed row can't be loaded; NULL if it can."""
    return (F.when(F.col("subsidiary_key").isNull(), "unmapped subsidiary")
            .when(F.col("month_key").isNull(), "bad month")
            .when(F.col("month_key") < from_month, "month too early")
            .when(F.col("cancel_date").isNotNull() & ~is_nat("cancel_date") & F.col("cancel_parsed").isNull(), "bad cancel date")
            .when(F.col("revenue").isNotNull() & F.col("revenue_parsed").isNull(), "bad revenue"))


def checked(feed: DataFrame, subsidiary_map: DataFrame | None, p: FeedLoad) -> DataFrame:
    """Parsed rows with their reason to be rejected (NULL to load). Without a
    map, every row counts as mapped."""
    f = parsed(feed)
    f = f.withColumn("subsidiary_key", F.lit("")) if subsidiary_map is None else with_subsidiary_key(f, subsidiary_map)
    return (f.withColumn("reason", rejection(p.from_month))
            .withColumn("revenue_parsed", fx_revenue(F.col("revenue_parsed"), F.col("subsidiary"), p)))


def _text_rule(subsidiary: str | None, then: F.Column, otherwise: F.Column) -> F.Column:
    if subsidiary is None:
        return otherwise
    return F.when(F.col("subsidiary") == subsidiary, then).otherwise(otherwise)


def fact_columns(p: FeedLoad) -> list[str | F.Column]:
    """The columns of the revenue fact, from checked rows."""
    null = F.lit(None).cast("string")
    name_id = F.concat(F.col("account_name"), F.lit(" ("), F.col("unique_id"), F.lit(")"))
    freq = (F.when(F.col("subsidiary") != p.exempt_subsidiary, F.col("attribute_2"))
            if p.billing_frequency else null)
    return [
        "subsidiary_key",
        "subsidiary",
        _text_rule(p.name_id_subsidiary, name_id, F.col("unique_id")).alias("unique_identifier"),
        _text_rule(p.ledger_subsidiary, F.col("netsuite_id"), null).alias("netsuite_id"),
        "account_name",
        F.col("attribute_1").alias("attribute1"),
        F.col("attribute_2").alias("attribute2"),
        F.col("cancel_parsed").alias("cancel_date"),
        F.col("revenue_parsed").alias("revenue"),
        "month_key",
        F.lit(p.incremental_file_number).cast("int").alias("incremental_file_number"),
        F.lit(p.month_last_load).alias("month_last_load"),
        freq.alias("billing_frequency"),
    ]


def loadable(feed: DataFrame, subsidiary_map: DataFrame, p: FeedLoad) -> DataFrame:
    """The rows that a load would write, in the fact's shape."""
    return checked(feed, subsidiary_map, p).where("reason IS NULL").select(*fact_columns(p))


# ---------------------------------------------------------------- pre-load checks

def feed_coverage(feed: DataFrame, subsidiary_map: DataFrame) -> DataFrame:
    f = with_subsidiary_key(feed.select("subsidiary", "key_date"), subsidiary_map)
    return f.groupBy("subsidiary", "subsidiary_key").agg(
        F.min(parse_month_key("key_date")).alias("min_month"),
        F.max(parse_month_key("key_date")).alias("max_month"),
        F.count(F.lit(1)).alias("row_count"),
    )


def unmapped_subsidiaries(feed: DataFrame, subsidiary_map: DataFrame) -> DataFrame:
    f = with_subsidiary_key(feed.select("subsidiary"), subsidiary_map)
    return (f.filter(F.col("subsidiary_key").isNull())
             .groupBy("subsidiary").agg(F.count(F.lit(1)).alias("row_count")))


def bad_cancel_dates(feed: DataFrame) -> DataFrame:
    c = blank_to_null("cancel_date")
    f = feed.select("subsidiary", c.alias("c")).filter(F.col("c").isNotNull())
    short = F.when(F.length("c") < 7, F.col("c"))
    bad = F.col("c").isNotNull() & ~is_nat("c") & parse_cancel_date("c").isNull()
    return f.groupBy("subsidiary").agg(
        F.min(short).alias("short_min"),
        F.max(short).alias("short_max"),
        F.count(F.when(bad, F.lit(1))).alias("unparseable"),
    )


def feed_domain_values(feed: DataFrame) -> DataFrame:
    """Distinct values of the two attribute columns with their row counts.
    One pass: each row is expanded to its two (column, value) pairs."""
    pairs = feed.select(F.explode(F.array(
        F.struct(F.lit("attribute_1").alias("column_name"), F.col("attribute_1").alias("value")),
        F.struct(F.lit("attribute_2").alias("column_name"), F.col("attribute_2").alias("value")),
    )).alias("p")).select("p.*")
    return pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))


def billing_term_months(feed: DataFrame, exempt_subsidiary: str = FeedLoad.exempt_subsidiary) -> DataFrame:
    f = feed.filter(F.col("subsidiary").isNull() | (F.col("subsidiary") != exempt_subsidiary))
    f = f.select(blank_to_null("attribute_2").alias("attribute_2")).distinct()
    return f.select(term_months("attribute_2").alias("months_term"), "attribute_2")


def customer_cancel_dates(feed: DataFrame) -> DataFrame:
    """Cancel date cleared on every row of a customer (subsidiary as
    written, unique id) when any of its rows has none (NULL, blank or
    'nat'); otherwise each row keeps its own text.

    Customers are flagged by one grouped aggregation and joined back, so a
    customer with very many rows is never gathered into one task.
    """
    c = blank_to_null("cancel_date")
    none = c.isNull() | is_nat(c)
    keys = ["subsidiary", "unique_id"]
    f = feed.select(*keys, "key_date", "account_name", "cancel_date", none.alias("__none"))
    active = f.groupBy(*keys).agg(F.max("__none").alias("__active"))
    j = f.join(active.select(*[F.col(k).alias("__" + k) for k in keys], "__active"),
               f["subsidiary"].eqNullSafe(F.col("__subsidiary")) & f["unique_id"].eqNullSafe(F.col("__unique_id")))
    return j.select(*keys, "key_date", "account_name",
                    F.when(F.col("__none") | F.col("__active"), F.lit(None).cast("string"))
                     .otherwise(F.col("cancel_date")).alias("cancel_date"))


def control_totals(rows: DataFrame) -> DataFrame:
    """Row count and exact revenue sum per subsidiary key and month."""
    return rows.groupBy("subsidiary_key", "month_key").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("revenue").cast("decimal(28,6)").alias("revenue_sum"),
    )


def fx_product_columns(key: str) -> list[str | F.Column]:
    """The columns of the product fact for the foreign-currency subsidiary, from
    checked rows; the term text is the product."""
    return [
        "subsidiary_key", F.lit(key).alias("subsidiary"),
        F.col("unique_id").alias("unique_identifier"), F.lit(None).cast("string").alias("netsuite_id"),
        "account_name", F.col("attribute_1").alias("attribute1"), F.lit("").alias("attribute2"),
        F.lit("").alias("attribute3"), F.col("attribute_2").alias("product"),
        F.col("cancel_parsed").alias("cancel_date"), F.col("revenue_parsed").alias("revenue"), "month_key",
    ]
