"""Check SQL (DuckDB dialect) for the month-end jobs, with empty
ledgers, run by the tests over the same Parquet tables."""

from __future__ import annotations

from merchlens.plans.revenue_sql import _GOOD, _KEYS, _PARSED

_COLS = ("account_revenue_key, subsidiary_key, subsidiary_name, account_revenue_id, "
         "account_revenue_name, flag_intercompany, has_no_revenue, month_account_cancel, "
         "month_cancel_software, month_last_revenue, count_location_last_month")

MONTH_END_SNAPSHOT_SQL = f"SELECT {_COLS}, DATE '2026-12-01' AS snapshot_month FROM revenue_accounts"

UNREGISTERED_CANCELLATIONS_SQL = f"""
SELECT {_COLS} FROM revenue_accounts
WHERE month_cancel_software < DATE '2026-09-01' AND has_no_revenue = 0
  AND subsidiary_key NOT IN ('riverbend', 'lumenoptical', 'cedarspa')
  AND NOT lower(account_revenue_id) LIKE '%-ps'"""

UNREGISTERED_REACTIVATIONS_SQL = f"""
SELECT {_COLS} FROM revenue_accounts WHERE lower(account_revenue_id) LIKE '%reactivated%'"""

ACCOUNT_LOOKUP_SQL = f"""
SELECT {_COLS} FROM revenue_accounts
WHERE contains(lower(account_revenue_id), 'co') OR contains(lower(account_revenue_name), 'co')
ORDER BY month_last_revenue DESC NULLS LAST, account_revenue_key LIMIT 100"""

CANCELLATION_LEDGER_UPDATE_SQL = f"""WITH {_KEYS}, {_PARSED}, {_GOOD},
last AS (SELECT subsidiary_key,
                CAST(strptime(CAST(max(month_key) AS VARCHAR), '%Y%m%d') + INTERVAL 1 MONTH AS DATE) AS month_added
         FROM good GROUP BY 1)
SELECT DISTINCT a.subsidiary_key, a.account_revenue_id, a.account_revenue_name,
       a.month_account_cancel AS month_account_cancel_orig, a.month_cancel_software,
       CASE WHEN a.month_cancel_software > a.month_account_cancel + INTERVAL 1 MONTH
            THEN 'Canceled - Different Cancel Date Provided' ELSE 'Canceled' END AS record_type,
       l.month_added
FROM revenue_accounts a JOIN last l ON l.subsidiary_key = a.subsidiary_key
WHERE a.has_no_revenue = 0 AND NOT lower(a.account_revenue_id) LIKE '%-ps'
  AND a.subsidiary_key NOT IN ('riverbend', 'lumenoptical')
  AND a.month_cancel_software < l.month_added"""

_CLOSES = """
a AS (SELECT DISTINCT * FROM revenue_activity),
m AS (SELECT account_revenue_key AS k, sum(count_location) FILTER (WHERE close_month = DATE '2026-12-01') AS now,
             sum(count_location) FILTER (WHERE close_month = DATE '2026-09-01') AS earlier
      FROM a WHERE month = (SELECT min(m) FROM (SELECT max(month) AS m FROM a GROUP BY close_month)) GROUP BY 1),
c AS (SELECT * FROM m JOIN revenue_accounts ON k = account_revenue_key WHERE lower(flag_intercompany) = 'customer')"""

SNAPSHOT_DIFF_SUMMARY_SQL = f"""
WITH {_CLOSES}
SELECT subsidiary_name, sum(now) AS count_location_current, sum(earlier) AS count_location_prior_quarter,
       sum(now) - sum(earlier) AS count_difference
FROM c GROUP BY 1"""

SNAPSHOT_DIFF_ACCOUNTS_SQL = f"""
WITH {_CLOSES}
SELECT subsidiary_key, account_revenue_id, min(account_revenue_name) AS account_revenue_name, sum(now) AS count_account_current,
       sum(earlier) AS count_account_last_quarter, coalesce(sum(now), 0) - coalesce(sum(earlier), 0) AS count_difference
FROM c GROUP BY 1, 2 HAVING count_difference <> 0"""
