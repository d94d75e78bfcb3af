"""Dense daily activity panels.

A panel has one row per account and calendar day, zero-filled. The panel is
far larger than the facts it is built from, so it is never shuffled: facts
are aggregated per account and day, gathered per account (at most one entry
per calendar day, a bound fixed by the calendar), and each account's rows
are generated where its data already sits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from merchlens.config import Config
from merchlens.functions.columns import safe_make_date
from merchlens.operators.accounts import account_key, crm_prefix, match_key

PROCESSOR_ACTIVITY_COLUMNS = ["id", "ec_crm_id_c", "external_id_c", "transaction_date",
                              "account_id", "tpv", "txn"]
SOFTWARE_ACTIVITY_COLUMNS = ["date_key", "date", "coid", "log_in", "job_count", "job_volume",
                             "tic", "tiv", "tcc", "tcv"]
UNIFIED_ACTIVITY_COLUMNS = [
    "activity_account_key", "transaction_date", "payments_salesforce_account_id",
    "payments_external_salesforce_id", "solution_customer_key", "solution_salesforce_account_id",
    "log_in", "job_count", "job_volume", "tic", "tiv", "tcc", "tcv", "tpv", "txn",
]


def _range_days(cfg: Config):
    n = (cfg.panel_end - cfg.activity_start).days + 1
    if n > cfg.max_calendar_days:
        raise ValueError(f"panel of {n} days exceeds the limit of {cfg.max_calendar_days}")
    return F.sequence(F.lit(cfg.activity_start), F.lit(cfg.panel_end))


def _in_panel(day_col, cfg: Config):
    return day_col.between(F.lit(cfg.activity_start), F.lit(cfg.panel_end))


def processor_card_days(txns: DataFrame, cfg: Config) -> DataFrame:
    """Card volume and successful count per account and settlement day
    within the panel range (latest transaction versions)."""
    start = F.lit(cfg.activity_start).cast("timestamp_ntz")
    stop = F.date_add(F.lit(cfg.panel_end), 1).cast("timestamp_ntz")
    return (
        txns.where(
            (F.col("payment_method") == "CC")
            & F.col("account_id").isNotNull()
            & (F.col("financial_date") >= start)
            & (F.col("financial_date") < stop)
        )
        .groupBy("account_id", F.to_date("financial_date").alias("day"))
        .agg(
            F.sum("cc_financial_volume").alias("tpv"),
            F.sum("cc_financial_successful_count").alias("txn"),
        )
    )


def processor_entries(txns: DataFrame, cfg: Config) -> DataFrame:
    """Every account that ever transacted, with an entry (day, tpv, txn) for
    each panel day on which it had card activity."""
    days = processor_card_days(txns, cfg)
    accounts = txns.where(F.col("account_id").isNotNull()).select("account_id").distinct()
    entry = F.struct("day", "tpv", "txn")
    return (
        accounts.select("account_id", F.lit(None).cast(days.select(entry).schema[0].dataType).alias("e"))
        .unionByName(days.select("account_id", entry.alias("e")))
        .groupBy("account_id")
        .agg(F.collect_list("e").alias("entries"))
    )


def processor_activity(txns: DataFrame, crm: DataFrame, cfg: Config) -> DataFrame:
    """Every account that ever transacted × every panel day: card volume
    (`tpv`) and successful count (`txn`) by settlement day, else 0. CRM ids
    are filled only on days with card activity."""
    per_account = processor_entries(txns, cfg)
    crm_ids = crm.select(F.col("id"), "ec_crm_id_c", "external_id_c")
    busy = (
        per_account.select("account_id", F.explode("entries").alias("e"))
        .join(crm_ids, F.col("account_id") == crm_ids["id"], "left")
        .select(
            "id", "ec_crm_id_c", "external_id_c",
            F.col("e.day").alias("transaction_date"),
            "account_id",
            F.coalesce(F.col("e.tpv"), F.lit(0)).cast("decimal(28,2)").alias("tpv"),
            F.coalesce(F.col("e.txn"), F.lit(0)).cast("bigint").alias("txn"),
        )
    )
    quiet = per_account.select(
        F.lit(None).cast("string").alias("id"),
        F.lit(None).cast("string").alias("ec_crm_id_c"),
        F.lit(None).cast("string").alias("external_id_c"),
        F.explode(F.array_except(_range_days(cfg), F.col("entries.day"))).alias("transaction_date"),
        "account_id",
        F.lit(0).cast("decimal(28,2)").alias("tpv"),
        F.lit(0).cast("bigint").alias("txn"),
    )
    return busy.unionByName(quiet)


def software_days(companies: DataFrame, company_days: DataFrame, payments: DataFrame,
                  logins: DataFrame, cfg: Config) -> DataFrame:
    """The panel days on which a software company did anything: log-in flag,
    jobs and invoices (one row per company_days row), and collected payments
    of any gateway or type."""
    comp = companies.select("coid").distinct()
    cd = (
        company_days.select(
            F.col("ubase_company_id").alias("coid"),
            safe_make_date("year", "month", "day").alias("date"),
            "job_count", "job_volume", "invoice_count", "tiv",
        )
        .where(_in_panel(F.col("date"), cfg))
        .join(comp, "coid", "left_semi")
    )
    pay = (
        payments.select("coid", safe_make_date("year", "month", "day").alias("date"),
                        "transaction_count", "tpv")
        .where(_in_panel(F.col("date"), cfg))
        .groupBy("coid", "date")
        .agg(F.sum("transaction_count").alias("tcc"), F.sum("tpv").alias("tcv"))
    )
    log = (
        logins.select(F.col("ubase_company_id").alias("coid"), F.to_date("login_time").alias("date"))
        .where(_in_panel(F.col("date"), cfg))
        .distinct()
        .withColumn("log_in", F.lit(1))
    )
    stats = pay.join(log, ["coid", "date"], "full").join(comp, "coid", "left_semi")
    zero = F.lit(0)
    measures = [
        F.coalesce("log_in", zero).cast("int").alias("log_in"),
        F.coalesce("job_count", zero).cast("bigint").alias("job_count"),
        F.coalesce("job_volume", zero).cast("decimal(18,2)").alias("job_volume"),
        F.coalesce("invoice_count", zero).cast("bigint").alias("tic"),
        F.coalesce("tiv", zero).cast("decimal(18,2)").alias("tiv"),
        F.coalesce("tcc", zero).cast("bigint").alias("tcc"),
        F.coalesce("tcv", zero).cast("decimal(28,2)").alias("tcv"),
    ]
    return cd.join(stats, ["coid", "date"], "full").select("coid", "date", *measures)


def software_activity(companies: DataFrame, company_days: DataFrame, payments: DataFrame,
                      logins: DataFrame, cfg: Config) -> DataFrame:
    """Every software company × panel day: the rows of `software_days`, else a
    single zero row."""
    comp = companies.select("coid").distinct()
    busy = software_days(companies, company_days, payments, logins, cfg)
    busy_days = busy.groupBy("coid").agg(F.collect_set("date").alias("busy"))
    quiet = (
        comp.join(busy_days, "coid", "left")
        .select("coid", F.explode(F.array_except(
            _range_days(cfg), F.coalesce(F.col("busy"), F.array().cast("array<date>")))).alias("date"))
        .select("coid", "date", *[F.lit(0).cast(t).alias(n) for n, t in (
            ("log_in", "int"), ("job_count", "bigint"), ("job_volume", "decimal(18,2)"),
            ("tic", "bigint"), ("tiv", "decimal(18,2)"), ("tcc", "bigint"), ("tcv", "decimal(28,2)"))])
    )
    out = busy.unionByName(quiet)
    return out.select(
        F.date_format("date", "yyyyMMdd").cast("int").alias("date_key"), "date", "coid",
        "log_in", "job_count", "job_volume", "tic", "tiv", "tcc", "tcv",
    )


def every_day(kind: ArrayType, entries: str, cfg: Config) -> "F.Column":
    """The entries of an account, which begin with their day, in order of the
    panel days. On days without one the other fields are NULL."""
    quiet = F.transform(F.array_except(_range_days(cfg), F.col(f"{entries}.day")), lambda day: F.struct(
        day.alias("day"), *[F.lit(None).cast(f.dataType).alias(f.name) for f in kind.elementType.fields[1:]]))
    return F.sort_array(F.concat(entries, quiet))


def unified_activity(processor: DataFrame, software: DataFrame, processor_accounts: DataFrame,
                     companies: DataFrame, cfg: Config) -> DataFrame:
    """Processor and software panels joined through CRM ids and day, one
    row per combined key and day.

    Both panels have every day for each of their accounts. So the accounts are
    joined with their entries (`processor_entries`, `software_days`), and the
    days are laid out afterwards, where the joined accounts are.
    """
    ids = processor_accounts.select(F.col("account_id").alias("_pid"), "external_salesforce_id")
    p = processor.join(ids, F.col("account_id") == F.col("_pid"), "left").drop("_pid")
    # Software rows without a CRM id can never match or be kept. Companies that
    # share one, and rows of one company and day, collapse to one (any of them),
    # which makes the key and day unique after the join.
    measures = ["log_in", "job_count", "job_volume", "tic", "tiv", "tcc", "tcv"]
    daily = software.groupBy("coid", F.col("date").alias("day")).agg(F.min(F.struct(*measures)).alias("m"))
    entries = daily.groupBy("coid").agg(F.collect_list(F.struct("day", *[F.col(f"m.{c}").alias(c) for c in measures])).alias("entries"))
    s = (companies.where(F.col("sfdc_account_id").isNotNull()).groupBy(F.col("sfdc_account_id").alias("solution_sfdc_id"))
         .agg(F.min("coid").alias("coid")).join(entries, "coid", "left"))
    none = F.array().cast(s.schema["entries"].dataType)
    s = s.withColumn("entries", F.coalesce("entries", none))
    j = p.withColumnRenamed("entries", "p_entries").join(
        s.withColumnRenamed("entries", "s_entries"),
        match_key(F.col("external_salesforce_id"), F.col("account_id")) == crm_prefix(F.col("solution_sfdc_id")),
        "full",
    )
    # A missing side has no entries at all, and arrays_zip fills up with NULL.
    sides = [F.coalesce(every_day(j.schema[c].dataType, c, cfg), F.array().cast(j.schema[c].dataType)).alias(c[0]) for c in ("p_entries", "s_entries")]
    j = (j.select("account_id", "external_salesforce_id", "coid", "solution_sfdc_id", *sides)
         .select("*", F.explode(F.arrays_zip("p", "s")).alias("e")))
    zero = F.lit(0)
    return j.select(
        account_key(F.col("account_id"), F.col("solution_sfdc_id")).alias("activity_account_key"),
        F.coalesce(F.col("e.s.day"), F.col("e.p.day")).alias("transaction_date"),
        F.col("account_id").alias("payments_salesforce_account_id"),
        F.col("external_salesforce_id").alias("payments_external_salesforce_id"),
        F.col("coid").alias("solution_customer_key"),
        F.col("solution_sfdc_id").alias("solution_salesforce_account_id"),
        *[F.coalesce(F.col(f"e.{side}.{c}"), zero).cast(kind).alias(c) for side, c, kind in (
            ("s", "log_in", "int"), ("s", "job_count", "bigint"), ("s", "job_volume", "decimal(18,2)"), ("s", "tic", "bigint"),
            ("s", "tiv", "decimal(18,2)"), ("s", "tcc", "bigint"), ("s", "tcv", "decimal(28,2)"),
            ("p", "tpv", "decimal(28,2)"), ("p", "txn", "bigint"))],
    )
