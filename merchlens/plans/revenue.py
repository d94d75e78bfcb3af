"""Jobs over the monthly recurring-revenue file, each a function of
(spark, base) where `base` holds the source tables as `<name>.parquet`.

The checks (`feed_coverage`, `unmapped_subsidiaries`, `bad_cancel_dates`,
`feed_domain_values`, `billing_term_months`) are run before a load and only
read the staged file. `revenue_feed_load` cleans the file, sets aside what
cannot be loaded (`revenue_load_errors`) and restates the file's subsidiaries
in the revenue fact; `control_totals` gives the figures to compare
before and after.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlens.config import DEFAULT, Config
from merchlens.operators import revenue_feed as rf
from merchlens.operators import revenue_sources as rs
from merchlens.operators.retention import revenue_retention
from merchlens.sources.lines import read_lines
from merchlens.sources.loads import Load, load_file, rejected_rows, rows_of
from merchlens.sources.schemas import REVENUE_MONTHLY, REVENUE_PRODUCT, REVENUE_PRODUCT_LINES, SCHEMAS
from merchlens.sources.tables import Tables, fresh_dir

DEFAULT_LOAD = rf.FeedLoad()


def feed_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per subsidiary text: mapped key, first and last month, row count."""
    t = Tables(spark, base)
    return rf.feed_coverage(t.revenue_feed, t.subsidiary_map)


def unmapped_subsidiaries(spark: SparkSession, base: str) -> DataFrame:
    """Subsidiary texts that no map name matches, with row counts."""
    t = Tables(spark, base)
    return rf.unmapped_subsidiaries(t.revenue_feed, t.subsidiary_map)


def bad_cancel_dates(spark: SparkSession, base: str) -> DataFrame:
    """Short and unparseable cancel-date texts per subsidiary."""
    return rf.bad_cancel_dates(Tables(spark, base).revenue_feed)


def feed_domain_values(spark: SparkSession, base: str) -> DataFrame:
    """Distinct attribute values with row counts."""
    return rf.feed_domain_values(Tables(spark, base).revenue_feed)


def billing_term_months(spark: SparkSession, base: str, p: rf.FeedLoad = DEFAULT_LOAD) -> DataFrame:
    """Billing-term texts and the months each maps to."""
    return rf.billing_term_months(Tables(spark, base).revenue_feed, p.exempt_subsidiary)


def control_totals(spark: SparkSession, base: str, p: rf.FeedLoad = DEFAULT_LOAD) -> DataFrame:
    """Row count and revenue per subsidiary key and month of the rows a
    load would write."""
    t = Tables(spark, base)
    return rf.control_totals(rf.loadable(t.revenue_feed, t.subsidiary_map, p))


def load_revenue_feed(feed: DataFrame, subsidiary_map: DataFrame, target: str, p: rf.FeedLoad = DEFAULT_LOAD) -> Load:
    """Load one staged revenue file into the revenue fact at `target`, where it
    restates its subsidiaries from `from_month` on."""
    return load_file(feed, lambda rows: rf.checked(rows, subsidiary_map, p), rf.fact_columns(p), target, p.from_month)


def load_revenue_lines(spark: SparkSession, path: str, subsidiary_map: DataFrame, target: str, delimiter: str = ",",
                       p: rf.FeedLoad = DEFAULT_LOAD) -> Load:
    """Load the revenue file from delimited text. Lines that don't have the file's
    nine fields are rejected whole; every rejected row names its source."""
    def check(rows: DataFrame) -> DataFrame:
        found = rf.checked(rows, subsidiary_map, p)
        return found.withColumn("reason", F.when(F.col("bad_line").isNotNull(), "bad line").otherwise(F.col("reason")))
    return load_file(read_lines(spark, path, SCHEMAS["revenue_feed"].names, delimiter), check, rf.fact_columns(p), target, p.from_month)


def revenue_feed_load(spark: SparkSession, base: str, p: rf.FeedLoad = DEFAULT_LOAD,
                      target: str | None = None) -> DataFrame:
    """Run the monthly load of the staged file into the revenue fact and
    return the rows it wrote."""
    t = Tables(spark, base)
    target = target or f"{fresh_dir(spark, 'revenue-fact')}/revenue_fact"
    return rows_of(spark, target, REVENUE_MONTHLY, load_revenue_feed(t.revenue_feed, t.subsidiary_map, target, p))


def revenue_load_errors(spark: SparkSession, base: str, p: rf.FeedLoad = DEFAULT_LOAD, target: str | None = None) -> DataFrame:
    """Run the monthly load and return the lines it rejected, as staged, each
    with its reason, for correction at the source."""
    t = Tables(spark, base)
    target = target or f"{fresh_dir(spark, 'revenue-fact')}/revenue_fact"
    return rejected_rows(spark, target, load_revenue_feed(t.revenue_feed, t.subsidiary_map, target, p))


def customer_cancel_date(spark: SparkSession, base: str) -> DataFrame:
    """Revenue-file rows with the customer-level cancel date."""
    return rf.customer_cancel_dates(Tables(spark, base).revenue_feed)


# The foreign-currency subsidiary of the file and its rate to dollars.
FX_SUBSIDIARY = "Lumen Optical"
FX_KEY = "lumenoptical"
FX_RATE = "0.6772"
FX_LOAD = DEFAULT_LOAD.foreign_currency(FX_SUBSIDIARY, FX_RATE)


def revenue_feed_load_fx(spark: SparkSession, base: str, p: rf.FeedLoad = FX_LOAD,
                         target: str | None = None) -> DataFrame:
    """The monthly load of a file holding a foreign-currency subsidiary,
    whose revenue is converted to dollars before the standard load."""
    return revenue_feed_load(spark, base, p, target)


def revenue_product_fx(spark: SparkSession, base: str, p: rf.FeedLoad = FX_LOAD,
                       target: str | None = None) -> DataFrame:
    """Write the foreign-currency subsidiary's converted rows to the product
    revenue fact, in place of those from `from_month` on, and return them."""
    target = target or f"{fresh_dir(spark, 'revenue-product')}/revenue_product"
    own = Tables(spark, base).revenue_feed.where(F.lower("subsidiary") == p.fx_subsidiary.lower())
    load = load_file(own, lambda rows: rf.checked(rows, None, p).withColumn("subsidiary_key", F.lit(FX_KEY)),
                     rf.fx_product_columns(FX_KEY), target, p.from_month)
    return rows_of(spark, target, REVENUE_PRODUCT, load)


# The cutoff of the invoice file, and the subsidiary that sends it.
INVOICES_FROM = 20240101
INVOICE_KEY = "invoiced"


def load_products(files: DataFrame, monthly: str, lines: str, p: rf.FeedLoad = DEFAULT_LOAD) -> tuple[Load, Load]:
    """Load the product file into the monthly revenue fact, with the customer's
    cancel date, and into the product fact, with each product's own."""
    feed = files.where("file = 'products'").select(*rs.PRODUCT_FILE)
    check = lambda rows: rs.with_customer_cancel(rs.check_products(rows, p.from_month))
    return (load_file(feed, check, rs.product_monthly_columns(p.month_last_load), monthly, p.from_month),
            load_file(feed, lambda rows: rs.check_products(rows, p.from_month), rs.product_line_columns(), lines, p.from_month))


def revenue_monthly_from_products(spark: SparkSession, base: str, p: rf.FeedLoad = DEFAULT_LOAD, target: str | None = None) -> DataFrame:
    """Load the product file into the monthly revenue fact and return its rows."""
    target = target or fresh_dir(spark, "revenue-from-products")
    load, _ = load_products(Tables(spark, base).staged_files, f"{target}/monthly", f"{target}/lines", p)
    return rows_of(spark, f"{target}/monthly", REVENUE_MONTHLY, load)


def revenue_product_lines(spark: SparkSession, base: str, p: rf.FeedLoad = DEFAULT_LOAD, target: str | None = None) -> DataFrame:
    """Load the product file into the product revenue fact and return its rows."""
    target = target or fresh_dir(spark, "revenue-from-products")
    _, load = load_products(Tables(spark, base).staged_files, f"{target}/monthly", f"{target}/lines", p)
    return rows_of(spark, f"{target}/lines", REVENUE_PRODUCT_LINES, load)


def revenue_monthly_from_invoices(spark: SparkSession, base: str, p: rf.FeedLoad = DEFAULT_LOAD, from_month: int = INVOICES_FROM,
                                  target: str | None = None) -> DataFrame:
    """Load the invoice file into the monthly revenue fact from the cutoff month
    on, and return its rows. Earlier months stay as earlier loads left them."""
    target = target or f"{fresh_dir(spark, 'revenue-from-invoices')}/monthly"
    feed = Tables(spark, base).staged_files.where("file = 'invoices'").select(*rs.INVOICE_FILE)
    load = load_file(feed, lambda rows: rs.check_invoices(rows, INVOICE_KEY, from_month), rs.invoice_monthly_columns(p.month_last_load), target, from_month)
    return rows_of(spark, target, REVENUE_MONTHLY, load)


def billing_frequency_label(spark: SparkSession, base: str, p: rf.FeedLoad = DEFAULT_LOAD) -> DataFrame:
    """Billing-term texts of the revenue file with their months and the
    frequency label of that numeric term (annual, month, quarter or NULL)."""
    terms = rf.billing_term_months(Tables(spark, base).revenue_feed, p.exempt_subsidiary)
    return terms.withColumn("billing_frequency", rs.frequency_label(F.col("months_term").cast("string")))


def revenue_movements(spark: SparkSession, base: str, p: rf.FeedLoad = DEFAULT_LOAD) -> DataFrame:
    """Monthly billed customers, recurring revenue, and new and lost
    customers per subsidiary, from the rows the revenue load writes."""
    from merchlens.operators.revenue_movements import revenue_movements as movements

    t = Tables(spark, base)
    return movements(rf.loadable(t.revenue_feed, t.subsidiary_map, p))


def revenue_retention_monthly(spark: SparkSession, base: str, cfg: Config = DEFAULT) -> DataFrame:
    """Net and gross revenue retention per subsidiary against a year ago, from
    the newest month-end close."""
    t = Tables(spark, base)
    close = cfg.as_of.replace(day=1)
    return revenue_retention(t.revenue_accounts, t.revenue_activity.where(F.col("close_month") == F.lit(close)), cfg.metric_start, cfg.as_of)
