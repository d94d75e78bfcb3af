"""Check SQL (DuckDB dialect) for the replication jobs."""

from __future__ import annotations

TRANSACTIONS_MIRROR_SQL = "SELECT * FROM payment_txns"
CRM_ACCOUNTS_MIRROR_SQL = "SELECT * FROM merchant_accounts"
TRANSACTIONS_UPSERT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY synced_at DESC) AS rn FROM payment_txns)
WHERE rn = 1"""
