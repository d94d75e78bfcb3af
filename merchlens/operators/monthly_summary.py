"""Month × product × processor summary of payment activity.

Three feeds: the software product's gateway payments (processor derived
from the gateway and its facilitator, the processor's own gateway left
out, since those payments are in the processor's data), and the
processor's own card and bank-transfer transactions (latest versions of
accounts known to the CRM). Each feed is one grouped aggregation; the
feeds are then stacked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchlens.config import Config
from merchlens.functions.columns import safe_make_date

SUMMARY_COLUMNS = ["activity_period_date", "solution_org", "processor", "transaction_sum", "volume",
                   "processing_merchants"]
PROCESSOR_BRAND = "LedgerPay"


def _shape(df: DataFrame) -> DataFrame:
    return df.select(
        "activity_period_date", "solution_org", "processor",
        F.col("transaction_sum").cast("bigint"), F.col("volume").cast("decimal(28,2)"),
        F.col("processing_merchants").cast("bigint"))


def gateway_feed(payments: DataFrame, links: DataFrame, cfg: Config) -> DataFrame:
    day = safe_make_date("year", "month", "day")
    p = payments.select("coid", "gateway", "transaction_count", "tpv", day.alias("d")) \
        .where(F.col("d") >= F.lit(cfg.metric_start))
    # A company can reach one gateway through several facilitators; its payments count once.
    lk = (links.groupBy(F.col("ubase_company_id").alias("__coid"), F.lower("gateway_name").alias("__gw"))
          .agg(F.max(F.coalesce(F.col("payfac_id") == cfg.house_payfac_id, F.lit(False))).alias("aliased")))
    j = p.join(lk, (p["coid"] == lk["__coid"]) & (F.lower(p["gateway"]) == lk["__gw"]), "left")
    house = F.lower("gateway") == cfg.house_gateway.lower()
    processor = (F.when(house & F.coalesce("aliased", F.lit(False)), F.lit(cfg.house_gateway_alias))
                 .when(house, F.lit(PROCESSOR_BRAND))
                 # Gateway names vary in case; one processor per name.
                 .otherwise(F.initcap(F.lower("gateway"))))
    g = (j.select(F.trunc("d", "month").alias("activity_period_date"), processor.alias("processor"),
                  "coid", "transaction_count", "tpv")
         .where(F.col("processor").isNotNull() & (F.col("processor") != PROCESSOR_BRAND))
         .groupBy("activity_period_date", "processor")
         .agg(F.sum("transaction_count").alias("transaction_sum"), F.sum("tpv").alias("volume"),
              F.count_distinct("coid").alias("processing_merchants")))
    return _shape(g.select("*", F.lit(cfg.software_org_label).alias("solution_org")))


def processor_feeds(txns: DataFrame, accounts: DataFrame, cfg: Config) -> DataFrame:
    known = txns.join(accounts.select(F.col("id").alias("account_id")), "account_id", "left_semi")
    base = known.where(F.col("created_on") >= F.lit(cfg.metric_start)).withColumn(
        "activity_period_date", F.trunc(F.to_date("created_on"), "month"))
    card = (base.where((F.col("payment_method") == "CC") & (F.col("cc_successful_transactions") == 1))
            .groupBy("activity_period_date", F.coalesce("card_brand", F.lit("Unknown")).alias("processor"))
            .agg(F.count_distinct("transaction_id").alias("transaction_sum"),
                 F.sum("cc_financial_volume").alias("volume"),
                 F.count_distinct("account_id").alias("processing_merchants")))
    bank = (base.where(F.col("payment_method") == "ACH")
            .groupBy("activity_period_date")
            .agg(F.count_distinct("transaction_id").alias("transaction_sum"),
                 F.sum("ach_volume_net").alias("volume"),
                 F.count_distinct("account_id").alias("processing_merchants"))
            .withColumn("processor", F.lit("ACH")))
    org = F.lit(PROCESSOR_BRAND).alias("solution_org")
    return _shape(card.select("*", org)).unionByName(_shape(bank.select("*", org)))


def processor_monthly_summary(payments: DataFrame, links: DataFrame, txns: DataFrame,
                              accounts: DataFrame, cfg: Config) -> DataFrame:
    return gateway_feed(payments, links, cfg).unionByName(processor_feeds(txns, accounts, cfg))
