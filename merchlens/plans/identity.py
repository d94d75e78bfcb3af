"""Merchant identity clusters across the processor and software products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from merchlens.operators.identity import identity_clusters
from merchlens.sources.tables import Tables, workspace


def account_identity_clusters(spark: SparkSession, base: str) -> DataFrame:
    """One row per account ('A:' id) and company ('C:' coid) with the
    smallest node name of its cluster."""
    workspace(spark)
    t = Tables(spark, base)
    return identity_clusters(t.merchant_accounts, t.payment_txns.select("account_id", "client_id"),
                             t.software_companies)
