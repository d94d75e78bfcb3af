"""Jobs of the payments reporting model, each a function of (spark, base).

`base` is the folder holding the source tables as `<name>.parquet`. Every
job reads only the tables it needs; `PaymentsModel` shares intermediate
frames (latest transactions, account views, base metrics) between the
metrics of one build so each is planned once.
"""

from __future__ import annotations

import uuid
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlens.config import DEFAULT, Config
from merchlens.operators import accounts as acc
from merchlens.operators import activity as act
from merchlens.operators import dimensions as dim
from merchlens.operators import lifecycle as life
from merchlens.operators import metrics as m
from merchlens.operators.retention import merchant_cohorts
from merchlens.operators.transactions import latest_versions
from merchlens.sources.tables import Tables, publish, read_published, workspace

# Transaction columns the account views and metrics read.
METRIC_TXN_COLUMNS = [
    "account_id", "client_id", "created_on", "financial_date", "payment_method",
    "cc_successful_transactions", "cc_financial_successful_count", "cc_financial_volume",
]


class PaymentsModel:
    """The payments reporting model over the tables under `base`.

    `current_txns`, when given, is the published current-state transaction
    table kept by the upsert or the streaming ingest (latest version per
    transaction); the model then reads it instead of deduplicating the
    replicated versions itself.
    """

    def __init__(self, spark: SparkSession, base: str, cfg: Config = DEFAULT,
                 current_txns: str | None = None):
        self.spark = spark
        self.cfg = cfg
        self.t = Tables(spark, base)
        self.current_txns = current_txns

    @cached_property
    def txns(self) -> DataFrame:
        if self.current_txns is not None:
            current = read_published(self.spark, self.current_txns)
            keep = set(METRIC_TXN_COLUMNS) | {"transaction_id", "synced_at"}
            return current.select(*[c for c in current.columns if c in keep])
        return latest_versions(self.t.payment_txns, METRIC_TXN_COLUMNS)

    @cached_property
    def processor(self) -> DataFrame:
        return acc.processor_accounts(self.t.merchant_accounts, self.txns, self.cfg)

    @cached_property
    def software_full(self) -> DataFrame:
        return acc.software_accounts(self.t.software_companies, self.t.gateway_links, self.cfg)

    @cached_property
    def software(self) -> DataFrame:
        return self.software_full.select(*acc.SOFTWARE_ACCOUNT_COLUMNS)

    @cached_property
    def unified(self) -> DataFrame:
        return acc.unified_accounts(self.processor, self.software_full, self.cfg)

    @cached_property
    def panel_totals(self) -> DataFrame:
        return m.processor_panel_totals(self.txns, self.processor, self.cfg)

    # base metrics
    @cached_property
    def k_new_customers(self):
        return m.new_customers(self.unified, self.cfg)

    @cached_property
    def k_new_enabled(self):
        return m.new_enabled_accounts(self.processor, self.software, self.cfg)

    @cached_property
    def k_cohort(self):
        return m.new_enabled_cohort(self.unified, self.processor, self.cfg)

    @cached_property
    def k_total_enabled(self):
        return m.total_enabled_accounts(self.processor, self.software, self.cfg)

    @cached_property
    def k_inactive(self):
        return m.inactive_enabled_accounts(self.processor, self.txns, self.cfg)

    @cached_property
    def k_new_merchants(self):
        return m.new_processing_merchants(self.txns, self.t.merchant_accounts, self.cfg)

    @cached_property
    def k_merchants(self):
        return m.total_processing_merchants(self.txns, self.t.merchant_accounts,
                                            self.t.software_companies, self.t.company_payments, self.cfg)

    @cached_property
    def k_volume(self):
        return m.total_processing_volume(self.panel_totals, self.t.company_payments, self.cfg)

    @cached_property
    def k_transactions(self):
        return m.total_transactions(self.panel_totals, self.t.company_payments,
                                    self.t.software_companies, self.cfg)

    @cached_property
    def k_invoice_count(self):
        return m.total_invoice_count(self.t.company_days, self.t.software_companies, self.cfg)

    @cached_property
    def k_invoice_volume(self):
        return m.total_invoice_volume(self.t.company_days, self.t.software_companies, self.cfg)

    # ratios
    def k_average_ticket(self):
        return m.average_ticket(self.k_volume, self.k_transactions)

    def k_volume_per_merchant(self):
        return m.volume_per_merchant(self.k_volume, self.k_merchants)

    def k_transactions_per_merchant(self):
        return m.transactions_per_merchant(self.k_transactions, self.k_merchants)

    def k_wallet_share(self):
        return m.wallet_share(self.k_volume, self.k_invoice_volume, self.cfg)

    def k_activated_rate(self):
        return m.activated_rate(self.k_merchants, self.k_total_enabled)

    def k_activation_rate(self):
        return m.activation_rate(self.k_new_merchants, self.k_new_enabled, self.cfg)

    def k_attach_rate(self):
        return m.attach_rate(self.k_new_enabled, self.k_new_customers, self.cfg)

    def k_attach_rate_new(self):
        return m.attach_rate_new(self.k_new_customers, self.k_new_enabled, self.cfg)

    def k_estimated_revenue(self):
        return m.estimated_revenue(self.k_volume, self.t.monthly_goals)

    # monthly
    @cached_property
    def lifecycle(self) -> DataFrame:
        first, last = life.FIRST_MONTH, self.cfg.as_of
        return life.customer_lifecycle(life.active_months(self.t.software_companies, self.t.user_logins, self.t.company_days,
                                                          self.t.company_payments, first, last), last)

    def monthly_metrics(self) -> DataFrame:
        return life.monthly_customer_metrics(self.lifecycle, self.t.company_payments, self.k_volume, self.k_total_enabled,
                                             self.unified, self.processor, self.software, self.cfg)

    def read_metrics(self, published: str) -> None:
        """Take the volume and the enabled accounts from published daily metrics."""
        stored = read_published(self.spark, published)
        self.k_volume = stored.where(F.col("metric_key") == m.TOTAL_VOLUME)
        self.k_total_enabled = stored.where(F.col("metric_key") == m.TOTAL_ENABLED)

    BASE = ("k_new_customers", "k_new_enabled", "k_cohort", "k_total_enabled", "k_inactive",
            "k_new_merchants", "k_merchants", "k_volume", "k_transactions", "k_invoice_count",
            "k_invoice_volume")
    RATIOS = ("k_average_ticket", "k_volume_per_merchant", "k_transactions_per_merchant",
              "k_wallet_share", "k_activated_rate", "k_activation_rate", "k_attach_rate",
              "k_attach_rate_new", "k_estimated_revenue")

    def freeze_base_metrics(self) -> None:
        """Compute the eleven base metrics in one job and read them back
        from a written table, so the ratios and the final union read
        stored rows instead of recomputing the facts, and lineage is cut.

        Writing them together lets Spark reuse the shared exchanges (the
        latest-version shuffle of the transactions feeds six of them)
        within the one plan; a written table in the shared folder, unlike
        a checkpoint of each metric, computes every metric once.
        """
        run = f"{workspace(self.spark)}/stage/daily-build-{uuid.uuid4().hex}"
        # The latest versions of the largest table feed six metrics, each
        # pruned to other columns, so Spark cannot share one shuffle among
        # them. Deduplicate once, write the narrow result, and read it back.
        if self.current_txns is None:
            publish(self.txns, f"{run}/txns")
            self.txns = read_published(self.spark, f"{run}/txns")
        staged = f"{run}/base-metrics"
        frames = [getattr(self, n).withColumn("__base", F.lit(n)) for n in self.BASE]
        publish(reduce(DataFrame.unionByName, frames), staged)
        stored = read_published(self.spark, staged)
        for name in self.BASE:
            setattr(self, name, stored.where(F.col("__base") == name).drop("__base"))

    def all_metrics(self) -> DataFrame:
        frames = [getattr(self, n) for n in self.BASE] + [getattr(self, n)() for n in self.RATIOS]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out


# ------------------------------------------------------------ account views

def processor_accounts(spark: SparkSession, base: str, cfg: Config = DEFAULT) -> DataFrame:
    """Processor account view: CRM accounts with local lifecycle dates and
    first successful card day."""
    return PaymentsModel(spark, base, cfg).processor


def software_accounts(spark: SparkSession, base: str, cfg: Config = DEFAULT) -> DataFrame:
    """Software account view: billing, churn date and enabled gateways."""
    return PaymentsModel(spark, base, cfg).software


def unified_accounts(spark: SparkSession, base: str, cfg: Config = DEFAULT) -> DataFrame:
    """One merchant view across the payments and software products."""
    return PaymentsModel(spark, base, cfg).unified


def account_transactions(spark: SparkSession, base: str, cfg: Config = DEFAULT) -> DataFrame:
    """CRM accounts with their transactions since the activity start."""
    t = Tables(spark, base)
    return acc.account_transactions(t.merchant_accounts, latest_versions(t.payment_txns), cfg)


def processor_activity(spark: SparkSession, base: str, cfg: Config = DEFAULT) -> DataFrame:
    """Dense daily panel of processor card activity."""
    model = PaymentsModel(spark, base, cfg)
    return act.processor_activity(model.txns, model.t.merchant_accounts, cfg).select(
        *act.PROCESSOR_ACTIVITY_COLUMNS)


def software_activity(spark: SparkSession, base: str, cfg: Config = DEFAULT) -> DataFrame:
    """Dense daily panel of software usage per billed company."""
    t = Tables(spark, base)
    return act.software_activity(t.software_companies, t.company_days, t.company_payments,
                                 t.user_logins, cfg)


def unified_activity(spark: SparkSession, base: str, cfg: Config = DEFAULT) -> DataFrame:
    """Daily activity per combined merchant key."""
    model = PaymentsModel(spark, base, cfg)
    t = model.t
    processor = act.processor_entries(model.txns, cfg)
    software = act.software_days(t.software_companies, t.company_days, t.company_payments, t.user_logins, cfg)
    return act.unified_activity(processor, software, model.processor, t.software_companies, cfg).select(
        *act.UNIFIED_ACTIVITY_COLUMNS)


# -------------------------------------------------------------- dimensions

def daily_goals(spark: SparkSession, base: str, cfg: Config = DEFAULT) -> DataFrame:
    """Monthly goals spread evenly over the days of their month."""
    return dim.daily_goals(Tables(spark, base).monthly_goals).select(*dim.GOAL_COLUMNS)


def calendar_dimension(spark: SparkSession, base: str, cfg: Config = DEFAULT) -> DataFrame:
    """Day dimension around the run date. It depends only on `cfg.as_of`."""
    return dim.calendar_dimension(spark, cfg.as_of)


def solution_catalogue(spark: SparkSession, base: str, cfg: Config = DEFAULT) -> DataFrame:
    """Solutions as spelt in the processor CRM, with join keys and groups."""
    return dim.solution_catalogue(Tables(spark, base).merchant_accounts, cfg)


# ------------------------------------------------------------------ metrics

def _metric(attr: str):
    def job(spark: SparkSession, base: str, cfg: Config = DEFAULT) -> DataFrame:
        model = PaymentsModel(spark, base, cfg)
        v = getattr(model, attr)
        return v() if callable(v) else v
    return job


new_customers_daily = _metric("k_new_customers")
new_enabled_accounts_daily = _metric("k_new_enabled")
new_enabled_cohort_daily = _metric("k_cohort")
total_enabled_accounts_daily = _metric("k_total_enabled")
inactive_enabled_accounts_daily = _metric("k_inactive")
new_processing_merchants_daily = _metric("k_new_merchants")
total_processing_merchants_daily = _metric("k_merchants")
total_processing_volume_daily = _metric("k_volume")
total_transactions_daily = _metric("k_transactions")
total_invoice_count_daily = _metric("k_invoice_count")
total_invoice_volume_daily = _metric("k_invoice_volume")
average_ticket_daily = _metric("k_average_ticket")
volume_per_merchant_daily = _metric("k_volume_per_merchant")
transactions_per_merchant_daily = _metric("k_transactions_per_merchant")
wallet_share_daily = _metric("k_wallet_share")
activated_rate_daily = _metric("k_activated_rate")
activation_rate_daily = _metric("k_activation_rate")
attach_rate_daily = _metric("k_attach_rate")
attach_rate_new_daily = _metric("k_attach_rate_new")
estimated_revenue_daily = _metric("k_estimated_revenue")


def daily_metrics(spark: SparkSession, base: str, cfg: Config = DEFAULT,
                  target: str | None = None, current_txns: str | None = None) -> DataFrame:
    """Flagship daily build: all twenty KPIs in one long table, rebuilt in
    full and published (overwriting the previous version) at `target`,
    by default `<workspace>/tables/daily_metrics`. With `current_txns` the
    build reads that current-state transaction table."""
    model = PaymentsModel(spark, base, cfg, current_txns)
    model.freeze_base_metrics()
    target = target or f"{workspace(spark)}/tables/daily_metrics"
    publish(model.all_metrics(), target)
    return read_published(spark, target)


def goal_attainment_monthly(spark: SparkSession, base: str, cfg: Config = DEFAULT) -> DataFrame:
    """Each month's volume, revenue, new customers and new enabled accounts
    against their goals."""
    model = PaymentsModel(spark, base, cfg)
    daily = reduce(DataFrame.unionByName, [model.k_volume, model.k_estimated_revenue(), model.k_new_customers, model.k_new_enabled])
    return m.goal_attainment(daily, model.t.monthly_goals)


def merchant_retention_cohorts(spark: SparkSession, base: str, cfg: Config = DEFAULT) -> DataFrame:
    """Merchants by the month of their first card settlement: how many still
    settle, and how much, in each later month."""
    columns = ["client_id", "financial_date", "payment_method", "cc_financial_successful_count", "cc_financial_volume"]
    return merchant_cohorts(latest_versions(Tables(spark, base).payment_txns, columns), cfg.as_of)


def software_customer_lifecycle(spark: SparkSession, base: str, cfg: Config = DEFAULT) -> DataFrame:
    """Each software company month by month: new, active, lapsed, churned or
    reactivated."""
    return PaymentsModel(spark, base, cfg).lifecycle


def catalogue_metrics_monthly(spark: SparkSession, base: str, cfg: Config = DEFAULT) -> DataFrame:
    """The ten monthly customer metrics of the catalogue."""
    return PaymentsModel(spark, base, cfg).monthly_metrics()


def metric_catalogue(spark: SparkSession, base: str, cfg: Config = DEFAULT, daily: str | None = None) -> DataFrame:
    """All thirty metrics, daily and monthly, each row with its catalogue entry
    (name, category, format, sort order, flags). `daily` is where
    `daily_metrics` was published; without it, the daily metrics are built here."""
    model = PaymentsModel(spark, base, cfg)
    if daily is None:
        model.freeze_base_metrics()
    else:
        model.read_metrics(daily)
    metrics = model.all_metrics() if daily is None else read_published(spark, daily)
    return dim.with_metric_catalogue(metrics.unionByName(model.monthly_metrics()), dim.metric_catalogue(spark))


def processor_monthly_summary(spark: SparkSession, base: str, cfg: Config = DEFAULT) -> DataFrame:
    """Month × product × processor: transactions, volume and merchants."""
    from merchlens.operators.monthly_summary import processor_monthly_summary as summary

    t = Tables(spark, base)
    return summary(t.company_payments, t.gateway_links,
                   latest_versions(t.payment_txns, METRIC_TXN_COLUMNS + [
                       "cc_successful_transactions", "card_brand", "ach_volume_net"]),
                   t.merchant_accounts, cfg)
