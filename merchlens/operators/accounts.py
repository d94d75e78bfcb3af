"""Account views: processor accounts, software accounts and the merchant
view that matches them through their CRM ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchlens.config import Config
from merchlens.functions.columns import to_local

PROCESSOR_ACCOUNT_COLUMNS = [
    "account_id", "external_salesforce_id", "industry", "sub_industry", "city", "state",
    "country", "solution", "ec_vertical", "go_live_date", "software_purchase_date",
    "payments_enable_date", "payments_exit_date", "software_exit_date", "activation_date",
]

SOFTWARE_ACCOUNT_COLUMNS = [
    "coid", "customer_churn", "isactive", "plan_term", "cancellationdate", "nextbilldate",
    "software_purchase_date", "country", "state", "city", "industry", "currency",
    "exit_software_date", "vertical", "solution_org", "implementation_status", "go_live_date",
    "solution_sfdc_id", "gateway", "payment_enable_date",
]

UNIFIED_ACCOUNT_COLUMNS = [
    "activity_account_key", "payments_salesforce_account_id", "solution_customer_key",
    "payments_external_salesforce_id", "solution_salesforce_account_id", "industry",
    "sub_industry", "city", "state", "country", "solution", "vertical",
    "software_purchase_date", "payments_enable_date", "payments_exit_date",
    "software_exit_date", "activation_date",
]

# Billing terms in months, keyed by the plan_term text.
PLAN_TERM_MONTHS = {"Monthly": 1, "Quarterly": 3, "Semi-Annual": 6, "Annually": 12}


def first_activation(txns: DataFrame) -> DataFrame:
    """Per account, the first settlement day of a successful card payment."""
    return (
        txns.where((F.col("payment_method") == "CC") & (F.col("cc_successful_transactions") == 1))
        .groupBy("account_id")
        .agg(F.min(F.to_date("financial_date")).alias("activation_date"))
    )


def processor_accounts(crm: DataFrame, txns: DataFrame, cfg: Config) -> DataFrame:
    """Each CRM merchant account with local-time lifecycle dates and its
    first successful card day. `txns` must hold latest versions only."""
    act = first_activation(txns)
    enable = to_local("full_payment_product_date_time_c", cfg.timezone)
    exit_ = to_local("exit_board_date_c", cfg.timezone)
    return crm.join(act, crm["id"] == act["account_id"], "left").select(
        crm["id"].alias("account_id"),
        F.col("ec_crm_id_c").alias("external_salesforce_id"),
        "industry",
        F.col("sub_industry_c").alias("sub_industry"),
        F.col("billing_city").alias("city"),
        F.col("billing_state").alias("state"),
        F.col("billing_country").alias("country"),
        F.col("finance_bucket").alias("solution"),
        "ec_vertical",
        enable.alias("go_live_date"),
        enable.alias("software_purchase_date"),
        enable.alias("payments_enable_date"),
        exit_.alias("payments_exit_date"),
        exit_.alias("software_exit_date"),
        "activation_date",
    )


def enabled_gateways(links: DataFrame, cfg: Config) -> DataFrame:
    """Company-gateway links that enable payments, with the reported name.

    The in-house gateway counts only for its facilitator, under an alias.
    """
    name = F.col("gateway_name")
    house = name == cfg.house_gateway
    return (
        links.where(name.isNotNull())
        .where(~house | (F.col("payfac_id") == cfg.house_payfac_id))
        .select(
            F.col("ubase_company_id").alias("link_coid"),
            F.when(house, F.lit(cfg.house_gateway_alias)).otherwise(name).alias("gateway"),
            F.to_date("created_at").alias("payment_enable_date"),
        )
    )


def last_access_date(companies: DataFrame) -> "F.Column":
    """The day a cancelled company last has access (`customer_churn`)."""
    cancel, nextbill = F.col("cancellationdate"), F.col("nextbilldate")
    day_before = F.date_sub(nextbill, 1)
    term_rule = None
    for term, months in PLAN_TERM_MONTHS.items():
        branch = F.when(F.add_months(nextbill, months) <= cancel, cancel).otherwise(day_before)
        cond = F.col("plan_term") == term
        term_rule = F.when(cond, branch) if term_rule is None else term_rule.when(cond, branch)
    active = F.col("isactive").isNull() | (F.col("isactive") == "T")
    return (
        F.when(active, F.lit(None).cast("date"))
        .when(cancel.isNull() | (cancel <= nextbill), day_before)
        .otherwise(term_rule)
    )


def software_accounts(companies: DataFrame, links: DataFrame, cfg: Config) -> DataFrame:
    """One row per software company and enabled gateway (one row with NULL
    gateway when it has none). Also carries `crm_purchase_date`, the
    software CRM's purchase timestamp, for the merchant view."""
    gw = enabled_gateways(links, cfg)
    return companies.join(gw, companies["coid"] == gw["link_coid"], "left").select(
        "coid",
        last_access_date(companies).alias("customer_churn"),
        "isactive",
        "plan_term",
        "cancellationdate",
        "nextbilldate",
        F.col("signupdate").alias("software_purchase_date"),
        "country",
        "state",
        "city",
        "industry",
        "currency",
        F.col("cancellationdate").alias("exit_software_date"),
        F.lit(cfg.software_vertical).alias("vertical"),
        F.lit(cfg.software_org_label).alias("solution_org"),
        F.col("implementation_status_c").alias("implementation_status"),
        F.col("graduation_date_c").alias("go_live_date"),
        F.col("sfdc_account_id").alias("solution_sfdc_id"),
        "gateway",
        "payment_enable_date",
        F.col("purchase_date_c").alias("crm_purchase_date"),
    )


def crm_prefix(c) -> "F.Column":
    """CRM ids match on their first 15 characters (18-character ids add a
    checksum)."""
    return F.substring(c, 1, 15)


def account_key(processor_id, software_id) -> "F.Column":
    return F.concat(
        F.lit("Payments CRM:"), F.coalesce(processor_id, F.lit("N/A")),
        F.lit(";Solution Org CRM:"), F.coalesce(software_id, F.lit("N/A")),
    )


def match_key(crm_id, account_id) -> "F.Column":
    """The CRM id by which a processor account finds its company. Accounts
    without one get a key of their own, which matches nothing, so that a full
    join spreads them over all tasks."""
    return F.coalesce(crm_prefix(crm_id), F.concat(F.lit("none:"), account_id))


def unified_accounts(processor: DataFrame, software: DataFrame, cfg: Config) -> DataFrame:
    """One merchant view across both products, one row per combined key.

    A full join on the 15-character CRM id; attributes prefer the processor,
    lifecycle dates take the earliest side. Where one key has several rows
    (a company with two gateways) the latest purchase wins, then the
    earliest enablement, then the smallest company id.
    """
    p = processor.alias("p")
    s = software.where(F.col("solution_sfdc_id").isNotNull()).alias("s")
    joined = p.join(
        s, crm_prefix(F.col("s.solution_sfdc_id")) == match_key(F.col("p.external_salesforce_id"), F.col("p.account_id")),
        "full",
    ).where(F.col("p.account_id").isNotNull() | F.col("s.solution_sfdc_id").isNotNull())
    ts = "timestamp_ntz"
    purchase = (
        F.when(F.col("s.coid").isNotNull(), F.to_date("s.crm_purchase_date").cast(ts))
        .when(F.col("p.solution").isin(*cfg.direct_solution_names), F.col("p.software_purchase_date"))
    )
    out = joined.select(
        account_key(F.col("p.account_id"), F.col("s.solution_sfdc_id")).alias("activity_account_key"),
        F.col("p.account_id").alias("payments_salesforce_account_id"),
        F.col("s.coid").alias("solution_customer_key"),
        F.col("p.external_salesforce_id").alias("payments_external_salesforce_id"),
        F.col("s.solution_sfdc_id").alias("solution_salesforce_account_id"),
        F.coalesce("p.industry", "s.industry").alias("industry"),
        F.col("p.sub_industry").alias("sub_industry"),
        F.coalesce("p.city", "s.city").alias("city"),
        F.coalesce("p.state", "s.state").alias("state"),
        F.coalesce("p.country", "s.country").alias("country"),
        F.coalesce(F.col("p.solution"), F.col("s.solution_org")).alias("solution"),
        F.coalesce(F.col("p.ec_vertical"), F.col("s.vertical")).alias("vertical"),
        purchase.alias("software_purchase_date"),
        F.least(F.col("p.payments_enable_date"), F.col("s.payment_enable_date").cast(ts)).alias("payments_enable_date"),
        F.least(F.col("s.exit_software_date").cast(ts), F.col("p.payments_exit_date")).alias("payments_exit_date"),
        F.least(F.col("s.exit_software_date").cast(ts), F.col("p.software_exit_date")).alias("software_exit_date"),
        F.col("p.activation_date").alias("activation_date"),
        F.col("s.gateway").alias("_gateway"),
    )
    w = Window.partitionBy("activity_account_key").orderBy(
        F.col("software_purchase_date").desc_nulls_last(),
        F.col("payments_enable_date").asc_nulls_last(),
        F.col("solution_customer_key").asc_nulls_last(),
        F.col("_gateway").asc_nulls_last(),
    )
    return (
        out.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select(*UNIFIED_ACCOUNT_COLUMNS)
    )


ACCOUNT_TRANSACTION_COLUMNS = [
    "salesforce_id", "transaction_id", "account_id", "industry", "sub_industry", "city", "state",
    "country", "finance_bucket", "ec_vertical", "full_payment_product_date_time_c", "exit_date",
    "transaction_date", "status_1_c", "payment_method", "cc_successful_count", "card_brand",
    "credit_card_processor", "mcc_code", "cc_volume_net_original_currency", "cc_volume_net",
    "ach_volume_net_original_currency", "ach_volume_net", "cc_financial_volume",
]


def account_transactions(crm: DataFrame, txns: DataFrame, cfg: Config) -> DataFrame:
    """Each CRM account with its transactions created from `activity_start`
    on; an account without any keeps one row with NULL transaction columns.

    Written as an inner join plus the accounts that have no transactions,
    instead of one left join, so the join can split a hot account's
    partition (adaptive skew handling covers inner joins on both sides) and
    the account side can be broadcast when it is small.
    """
    t = txns.where(F.col("created_on") >= F.lit(cfg.activity_start).cast("timestamp_ntz"))
    accounts = crm.select(
        F.col("id").alias("salesforce_id"),
        "industry",
        F.col("sub_industry_c").alias("sub_industry"),
        F.col("billing_city").alias("city"),
        F.col("billing_state").alias("state"),
        F.col("billing_country").alias("country"),
        "finance_bucket",
        "ec_vertical",
        "full_payment_product_date_time_c",
        to_local("exit_board_date_c", cfg.timezone).alias("exit_date"),
        "status_1_c",
        "credit_card_processor",
        "mcc_code",
    )
    tx = t.select(
        "transaction_id", "account_id",
        F.col("created_on").alias("transaction_date"),
        "payment_method",
        F.col("cc_financial_successful_count").alias("cc_successful_count"),
        "card_brand", "cc_volume_net_original_currency", "cc_volume_net",
        "ach_volume_net_original_currency", "ach_volume_net", "cc_financial_volume",
    )
    with_txns = accounts.join(tx, accounts["salesforce_id"] == tx["account_id"], "inner")
    active_ids = tx.select(F.col("account_id").alias("_aid")).distinct()
    without = accounts.join(active_ids, accounts["salesforce_id"] == active_ids["_aid"], "left_anti")
    for c in tx.columns:
        without = without.withColumn(c, F.lit(None).cast(tx.schema[c].dataType))
    return with_txns.select(*ACCOUNT_TRANSACTION_COLUMNS).unionByName(
        without.select(*ACCOUNT_TRANSACTION_COLUMNS)
    )
