"""The twenty daily payments KPIs.

Every metric returns the long five-column layout
(metric_key, solution, period, period_grain, value). Base metrics aggregate
the facts; ratio metrics combine base metrics, which are small
(solutions × days), so their joins are cheap.

Counts over intervals ("accounts enabled on day d") are computed with a
sweep: each interval becomes a +1 and a -1 event, running sums per account
give its state, state changes are summed per solution and day, and a
running sum over days gives the count. This costs O(events), never
accounts × days.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from merchlens.config import Config
from merchlens.functions.columns import (
    VALUE_TYPE, day_sequence, metric_rows, round_div, safe_make_date,
)
from merchlens.operators.activity import processor_card_days

NEW_CUSTOMERS = "New Customers"
NEW_ENABLED = "New Payment Enabled Accounts"
NEW_COHORT = "New PEs - New Customer Cohort"
TOTAL_ENABLED = "Total Payment Enabled Accounts"
INACTIVE_ENABLED = "Inactive Payments Enabled"
NEW_MERCHANTS = "New Processing Merchants"
TOTAL_MERCHANTS = "Total Processing Merchants"
TOTAL_VOLUME = "Total Processing Volume"
TOTAL_TRANSACTIONS = "Total Transactions"
INVOICE_COUNT = "Total Invoice Count"
INVOICE_VOLUME = "Total Invoice Volume"
AVERAGE_TICKET = "Average Ticket"
VOLUME_PER_MERCHANT = "Volume per Processing Merchant"
TXNS_PER_MERCHANT = "Transactions per Processing Merchant"
WALLET_SHARE = "Wallet Share"
ACTIVATED_RATE = "Activated Rate"
ACTIVATION_RATE = "Activation Rate"
ATTACH_RATE = "Attach Rate (ALL PEs)"
ATTACH_RATE_NEW = "Attach Rate (New PEs)"
ESTIMATED_REVENUE = "Estimated Revenue"


def _ts(d) -> Column:
    return F.lit(d).cast("timestamp_ntz")


def _core(c: Column, cfg: Config) -> Column:
    return c.isin(*cfg.core_solutions)


def _gateway_ok(c: Column, cfg: Config) -> Column:
    return F.lower(c).isin(*cfg.gateways)


def _billed(companies: DataFrame) -> DataFrame:
    """Companies with a billing status (cancelled ones included)."""
    return companies.where(F.col("isactive").isNotNull()).select(F.col("coid").alias("_billed_coid"))


def _semi_billed(df: DataFrame, coid_col: str, companies: DataFrame) -> DataFrame:
    b = _billed(companies)
    return df.join(b, df[coid_col] == b["_billed_coid"], "left_semi")


# ------------------------------------------------------------------ base

def new_customers(unified: DataFrame, cfg: Config) -> DataFrame:
    sol = F.lower("solution")
    day = F.to_date("software_purchase_date")
    agg = (
        unified.where((day >= F.lit(cfg.metric_start)) & _core(sol, cfg))
        .groupBy(sol.alias("solution"), day.alias("period"))
        .agg(F.count_distinct("activity_account_key").alias("value"))
    )
    return metric_rows(agg, NEW_CUSTOMERS, "solution", "period", "value")


def new_enabled_accounts(processor: DataFrame, software: DataFrame, cfg: Config) -> DataFrame:
    p_day = F.to_date("payments_enable_date")
    p = processor.where(
        F.col("payments_enable_date").isNotNull() & (p_day >= F.lit(cfg.metric_start))
        & _core(F.lower("solution"), cfg)
    ).select(F.lower("solution").alias("solution"), p_day.alias("period"))
    s = software.where(
        (F.col("payment_enable_date") >= F.lit(cfg.metric_start)) & _gateway_ok(F.col("gateway"), cfg)
    ).select(F.lit(cfg.software_solution).alias("solution"), F.col("payment_enable_date").alias("period"))
    agg = p.unionByName(s).groupBy("solution", "period").agg(F.count("*").alias("value"))
    return metric_rows(agg, NEW_ENABLED, "solution", "period", "value")


def cohort_accounts(unified: DataFrame, processor: DataFrame, cfg: Config, lag: Callable[[Column], Column]) -> DataFrame:
    """(solution, day, account) of the accounts whose days from purchase to
    enablement satisfy `lag`. Processor-only solutions count processor
    accounts, the others combined merchant accounts."""
    enable, purchase = F.to_date("payments_enable_date"), F.to_date("software_purchase_date")
    sol = F.lower("solution")
    chosen = (enable >= F.lit(cfg.metric_start)) & lag(F.datediff(enable, purchase))

    def accounts(rows: DataFrame, key: str) -> DataFrame:
        return rows.where(chosen).select(sol.alias("solution"), enable.alias("day"), F.col(key).alias("account"))

    direct = sol.isin(*cfg.direct_solutions)
    return accounts(unified.where(~direct), "activity_account_key").unionByName(accounts(processor.where(direct), "account_id"))


def new_enabled_cohort(unified: DataFrame, processor: DataFrame, cfg: Config) -> DataFrame:
    new = cohort_accounts(unified, processor, cfg, lambda days: days.between(0, cfg.cohort_days))
    agg = new.groupBy("solution", F.col("day").alias("period")).agg(F.count_distinct("account").alias("value"))
    return metric_rows(agg, NEW_COHORT, "solution", "period", "value")


def _sweep_counts(events: DataFrame, state: Column, start, end, spark_cfg: Config) -> DataFrame:
    """Distinct accounts per solution and day for which `state` holds.

    `events` has solution, account, day and two deltas `d1`, `d2`; the
    running sums `c1`, `c2` of the deltas per account give the state.
    Events before `start` are moved onto it; events after `end` are dropped.
    Returns (solution, period, value) for days in [start, end] with value > 0.
    """
    ev = (
        events.where(F.col("day") <= F.lit(end))
        .withColumn("day", F.greatest(F.col("day"), F.lit(start)))
        .groupBy("solution", "account", "day")
        .agg(F.sum("d1").alias("d1"), F.sum("d2").alias("d2"))
    )
    w = Window.partitionBy("solution", "account").orderBy("day")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ev = (
        ev.withColumn("c1", F.sum("d1").over(running))
        .withColumn("c2", F.sum("d2").over(running))
        .withColumn("on", state.cast("int"))
        .withColumn("change", F.col("on") - F.coalesce(F.lag("on").over(w), F.lit(0)))
    )
    changes = (
        ev.where(F.col("change") != 0)
        .groupBy("solution", "day")
        .agg(F.sum("change").alias("change"))
    )
    # One row per solution and change day: at most the number of calendar
    # days per solution, so this window stays small.
    ws = Window.partitionBy("solution").orderBy("day")
    seg = (
        changes.withColumn("value", F.sum("change").over(ws.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("next_day", F.lead("day").over(ws))
        .where(F.col("value") > 0)
    )
    return seg.select(
        "solution",
        F.explode(F.sequence(
            F.col("day"), F.coalesce(F.date_sub(F.col("next_day"), 1), F.lit(end)))).alias("period"),
        "value",
    )


def enabled_intervals(processor: DataFrame, software: DataFrame, cfg: Config) -> DataFrame:
    """(solution, account, enable, exit) of all accounts enabled for payments;
    intervals that end before they begin are left out."""
    p_enable = F.to_date("payments_enable_date")
    p = processor.where(p_enable >= F.lit(cfg.metric_start)).select(
        F.lower("solution").alias("solution"),
        F.col("account_id").alias("account"),
        p_enable.alias("enable"),
        F.to_date("payments_exit_date").alias("exit"),
    )
    s = software.where(
        (F.col("payment_enable_date") >= F.lit(cfg.metric_start)) & _gateway_ok(F.col("gateway"), cfg)
    ).select(
        F.lit(cfg.software_solution).alias("solution"),
        F.col("coid").cast("string").alias("account"),
        F.col("payment_enable_date").alias("enable"),
        F.col("exit_software_date").alias("exit"),
    )
    return p.unionByName(s).where(F.col("exit").isNull() | (F.col("exit") > F.col("enable")))


def total_enabled_accounts(processor: DataFrame, software: DataFrame, cfg: Config) -> DataFrame:
    events = enabled_intervals(processor, software, cfg).select(
        "solution", "account",
        F.explode(F.array(
            F.struct(F.col("enable").alias("day"), F.lit(1).alias("d1")),
            F.struct(F.col("exit").alias("day"), F.lit(-1).alias("d1")),
        )).alias("e"),
    ).where(F.col("e.day").isNotNull()).select(
        "solution", "account", F.col("e.day").alias("day"), F.col("e.d1").alias("d1"),
        F.lit(0).alias("d2"),
    )
    counts = _sweep_counts(events, F.col("c1") > 0, cfg.metric_start, cfg.as_of, cfg)
    return metric_rows(counts, TOTAL_ENABLED, "solution", "period", "value")


def inactive_enabled_accounts(processor: DataFrame, txns: DataFrame, cfg: Config) -> DataFrame:
    enabled = processor.where(F.col("payments_enable_date").isNotNull()).select(
        "solution",
        F.col("account_id").alias("account"),
        F.to_date("payments_enable_date").alias("enable"),
        F.to_date("payments_exit_date").alias("exit"),
    )
    life = enabled.select(
        "solution", "account",
        F.explode(F.array(
            F.struct(F.col("enable").alias("day"), F.lit(1).alias("d1")),
            F.struct(F.col("exit").alias("day"), F.lit(-1).alias("d1")),
        )).alias("e"),
    ).where(F.col("e.day").isNotNull()).select(
        "solution", "account", F.col("e.day").alias("day"), F.col("e.d1").alias("d1"),
        F.lit(0).alias("d2"),
    )
    # A transaction on day t keeps the account active on days t+1 .. t+N.
    active_days = (
        txns.where(F.col("account_id").isNotNull())
        .select(F.col("account_id").alias("account"), F.to_date("created_on").alias("t"))
        .distinct()
        .join(enabled.select("account", "solution"), "account")
    )
    cover = active_days.select(
        "solution", "account",
        F.explode(F.array(
            F.struct(F.date_add("t", 1).alias("day"), F.lit(1).alias("d2")),
            F.struct(F.date_add("t", cfg.inactive_days + 1).alias("day"), F.lit(-1).alias("d2")),
        )).alias("e"),
    ).select("solution", "account", F.col("e.day").alias("day"), F.lit(0).alias("d1"),
             F.col("e.d2").alias("d2"))
    events = life.unionByName(cover)
    state = (F.col("c1") > 0) & (F.col("c2") == 0)
    counts = _sweep_counts(events, state, cfg.metric_start, cfg.as_of, cfg)
    return metric_rows(counts, INACTIVE_ENABLED, "solution", "period", "value")


def _core_accounts(crm: DataFrame, cfg: Config) -> DataFrame:
    return crm.select(F.col("id").alias("_acct"), F.lower("finance_bucket").alias("solution")).where(
        _core(F.col("solution"), cfg))


def new_processing_merchants(txns: DataFrame, crm: DataFrame, cfg: Config) -> DataFrame:
    # Narrow the transactions to distinct (account, client, day) before the
    # join, so a hot account reaches the join as a handful of rows.
    days = (
        txns.where((F.col("created_on") >= _ts(cfg.metric_start)) & F.col("client_id").isNotNull()
                   & F.col("account_id").isNotNull())
        .select("account_id", "client_id", F.to_date("created_on").alias("period"))
        .distinct()
    )
    acc = _core_accounts(crm, cfg)
    base = (
        days.join(acc, days["account_id"] == acc["_acct"])
        .select("solution", "client_id", "period")
        .distinct()
    )
    first = base.withColumn("first_day", F.min("period").over(Window.partitionBy("client_id")))
    agg = first.groupBy("solution", "period").agg(
        F.count_distinct(F.when(F.col("period") == F.col("first_day"), F.col("client_id"))).alias("value")
    )
    return metric_rows(agg, NEW_MERCHANTS, "solution", "period", "value")


def processor_merchant_groups(txns: DataFrame, crm: DataFrame, cfg: Config) -> DataFrame:
    """(client_id, solution, period) groups of card settlements whose
    successful count sums above 0, per core solution and day."""
    per_account = (
        txns.where((F.col("payment_method") == "CC") & (F.col("financial_date") >= _ts(cfg.metric_start))
                   & F.col("account_id").isNotNull())
        .groupBy("account_id", "client_id", F.to_date("financial_date").alias("period"))
        .agg(F.sum("cc_financial_successful_count").alias("n"))
    )
    acc = _core_accounts(crm, cfg)
    return (
        per_account.join(acc, per_account["account_id"] == acc["_acct"])
        .groupBy("client_id", "solution", "period")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") > 0)
    )


def _processor_merchants(txns: DataFrame, crm: DataFrame, cfg: Config) -> DataFrame:
    """(solution, period, value): distinct clients with successful card
    settlements per core solution and day."""
    groups = processor_merchant_groups(txns, crm, cfg)
    return groups.groupBy("solution", "period").agg(F.count_distinct("client_id").alias("value"))


def approx_processing_merchants(txns: DataFrame, crm: DataFrame, cfg: Config,
                                rsd: float = 0.01) -> DataFrame:
    """Estimated distinct clients per core solution and day (HyperLogLog++
    sketches merged map-side, so no shuffle of client ids per group)."""
    groups = processor_merchant_groups(txns, crm, cfg)
    return groups.groupBy("solution", "period").agg(
        F.approx_count_distinct("client_id", rsd).cast("double").alias("approx_merchants"))


def total_processing_merchants(txns: DataFrame, crm: DataFrame, companies: DataFrame,
                               payments: DataFrame, cfg: Config) -> DataFrame:
    proc = _processor_merchants(txns, crm, cfg)
    sw = (
        _semi_billed(payments, "coid", companies)
        .where(_gateway_ok(F.col("gateway"), cfg) & (F.col("payment_type") == "CARD")
               & (F.col("year") >= cfg.metric_start.year))
        .select("coid", safe_make_date("year", "month", "day").alias("period"))
        .where(F.col("period").isNotNull())
        .groupBy("period")
        .agg(F.count_distinct("coid").alias("value"))
        .select(F.lit(cfg.software_solution).alias("solution"), "period", "value")
    )
    agg = proc.unionByName(sw).groupBy("solution", "period").agg(F.sum("value").alias("value"))
    return metric_rows(agg, TOTAL_MERCHANTS, "solution", "period", "value")


def processor_panel_totals(txns: DataFrame, processor: DataFrame, cfg: Config) -> DataFrame:
    """Card volume and count of the processor activity panel summed per
    lower-cased solution and day, zero days included.

    Equal to summing the dense panel, without building it: facts are summed
    per solution and day, and only solutions × days is filled with zeros.
    """
    sol = processor.select(F.col("account_id").alias("_acct"), F.lower("solution").alias("solution"))
    card = processor_card_days(txns, cfg)
    sparse = (
        card.join(sol, card["account_id"] == sol["_acct"], "left")
        .groupBy("solution", F.col("day").alias("period"))
        .agg(F.sum("tpv").alias("tpv"), F.sum("txn").alias("txn"))
    )
    accounts = txns.where(F.col("account_id").isNotNull()).select("account_id").distinct()
    solutions = (
        accounts.join(sol, accounts["account_id"] == sol["_acct"], "left").select("solution").distinct()
    )
    grid = solutions.select("solution", day_sequence(cfg.activity_start, cfg.panel_end,
                                                     cfg.max_calendar_days).alias("period"))
    j = grid.alias("g").join(
        sparse.alias("s"),
        F.col("g.solution").eqNullSafe(F.col("s.solution")) & (F.col("g.period") == F.col("s.period")),
        "left",
    )
    return j.select(
        F.col("g.solution").alias("solution"),
        F.col("g.period").alias("period"),
        F.coalesce(F.col("s.tpv"), F.lit(0)).alias("tpv"),
        F.coalesce(F.col("s.txn"), F.lit(0)).alias("txn"),
    )


def total_processing_volume(panel_totals: DataFrame, payments: DataFrame, cfg: Config) -> DataFrame:
    proc = panel_totals.where(
        _core(F.col("solution"), cfg) & (F.col("period") >= F.lit(cfg.metric_start))
    ).select("solution", "period", F.col("tpv").alias("v"))
    sw = (
        payments.where((F.lower("payment_type") == "card") & _gateway_ok(F.col("gateway"), cfg)
                       & (F.col("year") >= cfg.metric_start.year))
        .select(safe_make_date("year", "month", "day").alias("period"), "tpv")
        .where(F.col("period") >= F.lit(cfg.metric_start))
        .groupBy("period").agg(F.sum("tpv").alias("v"))
        .select(F.lit(cfg.software_solution).alias("solution"), "period", "v")
    )
    agg = (
        proc.unionByName(sw).groupBy("solution", "period")
        .agg(F.round(F.sum("v"), 0).alias("value"))
        .where(_core(F.col("solution"), cfg))
    )
    return metric_rows(agg, TOTAL_VOLUME, "solution", "period", "value")


def total_transactions(panel_totals: DataFrame, payments: DataFrame, companies: DataFrame,
                       cfg: Config) -> DataFrame:
    proc = panel_totals.where(
        _core(F.col("solution"), cfg) & (F.col("period") >= F.lit(cfg.metric_start))
    ).select("solution", "period", F.col("txn").alias("v"))
    sw = (
        _semi_billed(payments, "coid", companies)
        .where((F.lower("payment_type") == "card") & _gateway_ok(F.col("gateway"), cfg))
        .select(safe_make_date("year", "month", "day").alias("period"), "transaction_count")
        .where(F.col("period").isNotNull())
        .groupBy("period").agg(F.sum("transaction_count").alias("v"))
        .select(F.lit(cfg.software_solution).alias("solution"), "period", "v")
    )
    agg = proc.unionByName(sw).groupBy("solution", "period").agg(F.sum("v").alias("value"))
    return metric_rows(agg, TOTAL_TRANSACTIONS, "solution", "period", "value")


def _invoice_days(company_days: DataFrame, companies: DataFrame, cfg: Config) -> DataFrame:
    return (
        _semi_billed(company_days.where(F.col("year") >= cfg.metric_start.year), "ubase_company_id", companies)
        .select(safe_make_date("year", "month", "day").alias("period"), "invoice_count", "tiv")
        .where(F.col("period").isNotNull())
    )


def total_invoice_count(company_days: DataFrame, companies: DataFrame, cfg: Config) -> DataFrame:
    agg = _invoice_days(company_days, companies, cfg).groupBy("period").agg(
        F.sum("invoice_count").alias("value"))
    return metric_rows(agg, INVOICE_COUNT, F.lit(cfg.software_solution), "period", "value")


def total_invoice_volume(company_days: DataFrame, companies: DataFrame, cfg: Config) -> DataFrame:
    agg = _invoice_days(company_days, companies, cfg).groupBy("period").agg(
        F.round(F.sum("tiv"), 0).alias("value"))
    return metric_rows(agg, INVOICE_VOLUME, F.lit(cfg.software_solution), "period", "value")


# ----------------------------------------------------------------- ratios

def _pair(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left metric rows with the right metric's value on equal solution and
    period (`l_value`, `r_value`)."""
    l = left.select("solution", "period", F.col("value").alias("l_value"))
    r = right.select(F.col("solution").alias("_rs"), F.col("period").alias("_rp"),
                     F.col("value").alias("r_value"))
    return l.join(r, (l["solution"] == r["_rs"]) & (l["period"] == r["_rp"]), "left")


def _hundred(c: Column) -> Column:
    return c * F.lit(100).cast("decimal(3,0)")


def average_ticket(volume: DataFrame, transactions: DataFrame) -> DataFrame:
    j = _pair(volume, transactions)
    return metric_rows(j, AVERAGE_TICKET, "solution", "period", round_div(F.col("l_value"), F.col("r_value"), 6))


def volume_per_merchant(volume: DataFrame, merchants: DataFrame) -> DataFrame:
    j = _pair(volume, merchants)
    return metric_rows(j, VOLUME_PER_MERCHANT, "solution", "period",
                       round_div(F.col("l_value"), F.col("r_value"), 6))


def transactions_per_merchant(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    j = _pair(transactions, merchants)
    return metric_rows(j, TXNS_PER_MERCHANT, "solution", "period",
                       round_div(F.col("l_value"), F.col("r_value"), 6))


def wallet_share(volume: DataFrame, invoice_volume: DataFrame, cfg: Config) -> DataFrame:
    v = volume.where(~F.col("solution").isin(*cfg.direct_solutions))
    j = _pair(v, invoice_volume)
    return metric_rows(j, WALLET_SHARE, "solution", "period",
                       round_div(_hundred(F.col("l_value")), F.col("r_value"), 2))


def activated_rate(merchants: DataFrame, enabled: DataFrame) -> DataFrame:
    j = _pair(merchants, enabled)
    return metric_rows(j, ACTIVATED_RATE, "solution", "period",
                       round_div(_hundred(F.col("l_value")), F.col("r_value"), 2))


def activation_rate(new_merchants: DataFrame, new_enabled: DataFrame, cfg: Config) -> DataFrame:
    start = F.lit(cfg.metric_start)
    e = new_enabled.where((F.col("period") >= start) & (F.col("value") > 0))
    n = new_merchants.where(F.col("period") >= start)
    j = _pair(e, n)
    return metric_rows(j, ACTIVATION_RATE, "solution", "period",
                       round_div(_hundred(F.coalesce(F.col("r_value"), F.lit(0))), F.col("l_value"), 2))


def attach_rate(new_enabled: DataFrame, new_customers_: DataFrame, cfg: Config) -> DataFrame:
    start = F.lit(cfg.metric_start)
    c = new_customers_.where((F.col("period") >= start) & (F.col("value") > 0))
    e = new_enabled.where(F.col("period") >= start)
    j = _pair(c, e)
    # Solution and period come from the enablement side, so a day without
    # enablements reports NULL keys with a rate of 0.
    return metric_rows(
        j, ATTACH_RATE, F.col("_rs"), F.col("_rp"),
        round_div(_hundred(F.coalesce(F.col("r_value"), F.lit(0))), F.col("l_value"), 2),
    )


def attach_rate_new(new_customers_: DataFrame, new_enabled: DataFrame, cfg: Config) -> DataFrame:
    start = F.lit(cfg.metric_start)
    c = new_customers_.where(F.col("period") >= start).select(
        "solution", "period", F.col("value").alias("c_value"), F.lit(None).cast(VALUE_TYPE).alias("e_value"))
    e = new_enabled.where(F.col("period") >= start).select(
        "solution", "period", F.lit(None).cast(VALUE_TYPE).alias("c_value"), F.col("value").alias("e_value"))
    # Per solution there is at most one row per day and side, so the
    # window partitions are bounded by the calendar.
    w = (Window.partitionBy("solution").orderBy(F.unix_date("period"))
         .rangeBetween(0, cfg.cohort_days))
    s = c.unionByName(e).withColumn("s", F.sum("e_value").over(w)).where(F.col("c_value").isNotNull())
    return metric_rows(s, ATTACH_RATE_NEW, "solution", "period",
                       round_div(_hundred(F.coalesce(F.col("s"), F.lit(0))), F.col("c_value"), 2))


def goal_take_rates(goals: DataFrame) -> DataFrame:
    """Per goal month and trimmed lower-case solution: the revenue goal and
    the volume goal. A day's take rate is their ratio; daily goals divide
    both by the same day count, so the monthly sums give the same ratio."""
    g = goals.select(
        F.trunc("goal_month", "month").alias("month"),
        F.trim(F.lower("finance_bucket")).alias("solution"),
        "type", "goal_raw",
    )
    return g.groupBy("month", "solution").agg(
        F.sum(F.when(F.col("type") == ESTIMATED_REVENUE, F.col("goal_raw"))).alias("revenue_goal"),
        F.sum(F.when(F.col("type") == TOTAL_VOLUME, F.col("goal_raw"))).alias("volume_goal"),
    )


def estimated_revenue(volume: DataFrame, goals: DataFrame) -> DataFrame:
    rates = goal_take_rates(goals)
    v = volume.select(F.trim(F.lower("solution")).alias("solution"), "period", "value")
    j = v.join(
        rates,
        (v["solution"] == rates["solution"]) & (F.trunc(v["period"], "month") == rates["month"]),
        "left",
    )
    num = F.col("value").cast("decimal(20,0)") * F.col("revenue_goal").cast("decimal(20,2)")
    value = F.coalesce(round_div(num, F.col("volume_goal"), 2), F.lit(0).cast(VALUE_TYPE))
    # With a rate (a non-zero volume goal; a missing revenue goal counts as
    # 0) a NULL volume yields NULL: the product is NULL.
    value = F.when(F.col("value").isNull() & F.col("volume_goal").isNotNull()
                   & (F.col("volume_goal") != 0),
                   F.lit(None).cast(VALUE_TYPE)).otherwise(value)
    return metric_rows(j, ESTIMATED_REVENUE, v["solution"], "period", value)


#: The metrics for which goals are set.
GOAL_METRICS = [TOTAL_VOLUME, ESTIMATED_REVENUE, NEW_CUSTOMERS, NEW_ENABLED]


def goal_attainment(daily: DataFrame, goals: DataFrame) -> DataFrame:
    """Per metric, solution and month, the actual value against the goal. Either
    may be missing. Both sides are put under one another and added up, so
    solutions that are NULL on both sides meet as well."""
    key = lambda c: F.trim(F.lower(c)).alias("solution")
    actual = daily.where(F.col("metric_key").isin(GOAL_METRICS)).select(
        "metric_key", key("solution"), F.trunc("period", "month").alias("month"), F.col("value").alias("actual"))
    goal = goals.where(F.col("type").isin(GOAL_METRICS)).select(
        F.col("type").alias("metric_key"), key("finance_bucket"), F.trunc("goal_month", "month").alias("month"), F.col("goal_raw").alias("goal"))
    sums = actual.unionByName(goal, allowMissingColumns=True).groupBy("metric_key", "solution", "month").agg(
        F.sum("actual").cast("decimal(34,6)").alias("actual"), F.sum("goal").cast("decimal(28,2)").alias("goal"))
    share = 100 * F.col("actual").cast("double") / F.col("goal").cast("double")
    return sums.withColumn("attainment_pct", F.when(F.col("goal") != 0, share))
