"""Check SQL (DuckDB dialect) for the revenue-file jobs, run by the
tests over the same Parquet tables and compared with the Spark jobs."""

from __future__ import annotations

_BLANK = "CASE WHEN trim({c}) = '' THEN NULL ELSE {c} END"


def _b(c: str) -> str:
    return _BLANK.format(c=c)


_KEYS = """keys AS (
  SELECT lower(regexp_replace(map_ec_revenue_subsidiary, '\\s', '', 'g')) AS mk, min(subsidiary_key) AS subsidiary_key
  FROM subsidiary_map GROUP BY 1)"""

_MONTH = """CAST(strftime(coalesce(
    CASE WHEN regexp_matches(trim({c}), '^\\d{{6}}$') THEN try_strptime(trim({c}), '%Y%m') END,
    CASE WHEN regexp_matches(trim({c}), '^\\d{{4}}-\\d{{1,2}}$') THEN try_strptime(trim({c}) || '-01', '%Y-%m-%d') END,
    CASE WHEN regexp_matches(trim({c}), '^\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}$') THEN try_strptime(trim({c}), '%m/%d/%Y') END
  ), '%Y%m01') AS INTEGER)"""

_CANCEL = """CAST(coalesce(
    CASE WHEN regexp_matches({c}, '^\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}$') THEN try_strptime({c}, '%m/%d/%Y') END,
    CASE WHEN regexp_matches({c}, '^\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}$') THEN try_strptime({c}, '%Y-%m-%d') END
  ) AS DATE)"""

_PARSED = f"""parsed AS (
  SELECT f.*, k.subsidiary_key,
         {_MONTH.format(c='f.key_date')} AS month_key,
         {_CANCEL.format(c="CASE WHEN lower(f.cancel_date) = 'nat' THEN NULL ELSE f.cancel_date END")} AS cancel_parsed,
         TRY_CAST(trim(f.revenue) AS DECIMAL(18,6)) AS revenue_parsed
  FROM (SELECT {', '.join(_b(c) + ' AS ' + c for c in ['subsidiary', 'unique_id', 'netsuite_id', 'account_name', 'attribute_1', 'attribute_2', 'cancel_date', 'revenue', 'key_date'])}, revenue_feed AS staged
        FROM revenue_feed) f
  LEFT JOIN keys k ON k.mk = lower(regexp_replace(f.subsidiary, '\\s', '', 'g')))"""

_GOOD = """good AS (
  SELECT * FROM parsed
  WHERE subsidiary_key IS NOT NULL AND month_key IS NOT NULL AND month_key >= 20190101
    AND NOT (cancel_date IS NOT NULL AND lower(cancel_date) <> 'nat' AND cancel_parsed IS NULL)
    AND NOT (revenue IS NOT NULL AND revenue_parsed IS NULL))"""

REVENUE_FEED_LOAD_SQL = f"""WITH {_KEYS}, {_PARSED}, {_GOOD}
SELECT subsidiary_key, subsidiary,
       CASE WHEN subsidiary = 'Summit Legal' THEN account_name || ' (' || unique_id || ')' ELSE unique_id END AS unique_identifier,
       CASE WHEN subsidiary = 'Northwind Dental' THEN netsuite_id END AS netsuite_id,
       account_name, attribute_1 AS attribute1, attribute_2 AS attribute2, cancel_parsed AS cancel_date,
       revenue_parsed AS revenue, month_key, 1 AS incremental_file_number, DATE '2026-12-01' AS month_last_load,
       CASE WHEN subsidiary <> 'Harbor Fitness' THEN attribute_2 END AS billing_frequency
FROM good"""

CONTROL_TOTALS_SQL = f"""WITH {_KEYS}, {_PARSED}, {_GOOD}
SELECT subsidiary_key, month_key, count(*) AS row_count, sum(revenue_parsed) AS revenue_sum
FROM good GROUP BY ALL"""

FEED_COVERAGE_SQL = f"""WITH {_KEYS}
SELECT f.subsidiary, k.subsidiary_key, min({_MONTH.format(c='f.key_date')}) AS min_month,
       max({_MONTH.format(c='f.key_date')}) AS max_month, count(*) AS row_count
FROM revenue_feed f LEFT JOIN keys k ON k.mk = lower(regexp_replace(f.subsidiary, '\\s', '', 'g'))
GROUP BY ALL"""

UNMAPPED_SUBSIDIARIES_SQL = f"""WITH {_KEYS}
SELECT f.subsidiary, count(*) AS row_count
FROM revenue_feed f LEFT JOIN keys k ON k.mk = lower(regexp_replace(f.subsidiary, '\\s', '', 'g'))
WHERE k.subsidiary_key IS NULL GROUP BY ALL"""

BAD_CANCEL_DATES_SQL = f"""
SELECT subsidiary,
       min(CASE WHEN length(c) < 7 THEN c END) AS short_min,
       max(CASE WHEN length(c) < 7 THEN c END) AS short_max,
       count(*) FILTER (WHERE lower(c) <> 'nat' AND {_CANCEL.format(c='c')} IS NULL) AS unparseable
FROM (SELECT subsidiary, {_b('cancel_date')} AS c FROM revenue_feed)
WHERE c IS NOT NULL GROUP BY ALL"""

FEED_DOMAIN_VALUES_SQL = """
SELECT 'attribute_1' AS column_name, attribute_1 AS value, count(*) AS row_count FROM revenue_feed GROUP BY ALL
UNION ALL
SELECT 'attribute_2', attribute_2, count(*) FROM revenue_feed GROUP BY ALL"""

BILLING_TERM_MONTHS_SQL = f"""
SELECT CASE lower(a)
         WHEN 'every-other-month' THEN 2 WHEN 'quarter' THEN 3 WHEN 'quarterly' THEN 3
         WHEN 'semi-annual' THEN 6 WHEN 'annual' THEN 12 WHEN 'annually' THEN 12
         WHEN 'anually' THEN 12 WHEN 'yearly' THEN 12 WHEN '3year' THEN 36 WHEN '3-years' THEN 36
         ELSE 1 END AS months_term,
       a AS attribute_2
FROM (SELECT DISTINCT {_b('attribute_2')} AS a FROM revenue_feed
      WHERE subsidiary IS DISTINCT FROM 'Harbor Fitness')"""

CUSTOMER_CANCEL_DATE_SQL = """
WITH f AS (SELECT subsidiary, unique_id, key_date, account_name, cancel_date,
                  (cancel_date IS NULL OR trim(cancel_date) = '' OR lower(cancel_date) = 'nat') AS none
           FROM revenue_feed)
SELECT subsidiary, unique_id, key_date, account_name,
       CASE WHEN none OR bool_or(none) OVER (PARTITION BY subsidiary, unique_id) THEN NULL ELSE cancel_date END
         AS cancel_date
FROM f"""

_FX_REV = ("CASE WHEN lower(subsidiary) = 'lumen optical' "
           "THEN CAST(round(revenue_parsed, 2) * 0.6772 AS DECIMAL(18,6)) ELSE revenue_parsed END")

REVENUE_FEED_LOAD_FX_SQL = f"""WITH {_KEYS}, {_PARSED}, {_GOOD}
SELECT subsidiary_key, subsidiary, unique_id AS unique_identifier, CAST(NULL AS VARCHAR) AS netsuite_id,
       account_name, attribute_1 AS attribute1, attribute_2 AS attribute2, cancel_parsed AS cancel_date,
       {_FX_REV} AS revenue, month_key, 1 AS incremental_file_number, DATE '2026-12-01' AS month_last_load,
       CAST(NULL AS VARCHAR) AS billing_frequency
FROM good"""

REVENUE_PRODUCT_FX_SQL = f"""WITH {_KEYS}, {_PARSED}
SELECT 'lumenoptical' AS subsidiary_key, 'lumenoptical' AS subsidiary, unique_id AS unique_identifier,
       CAST(NULL AS VARCHAR) AS netsuite_id, account_name, attribute_1 AS attribute1, '' AS attribute2,
       '' AS attribute3, attribute_2 AS product, cancel_parsed AS cancel_date, {_FX_REV} AS revenue, month_key
FROM parsed
WHERE lower(subsidiary) = 'lumen optical' AND month_key IS NOT NULL AND month_key >= 20190101
  AND NOT (cancel_date IS NOT NULL AND lower(cancel_date) <> 'nat' AND cancel_parsed IS NULL)
  AND NOT (revenue IS NOT NULL AND revenue_parsed IS NULL)"""

REVENUE_MOVEMENTS_SQL = f"""WITH {_KEYS}, {_PARSED}, {_GOOD},
billed AS (
  SELECT subsidiary_key,
         CASE WHEN subsidiary = 'Summit Legal' THEN account_name || ' (' || unique_id || ')' ELSE unique_id END AS cust,
         CAST(strptime(CAST(month_key AS VARCHAR), '%Y%m%d') AS DATE) AS month, sum(revenue_parsed) AS mrr
  FROM good GROUP BY ALL HAVING sum(revenue_parsed) > 0),
runs AS (
  SELECT *, lag(month) OVER (PARTITION BY subsidiary_key, cust ORDER BY month) AS prev,
            lead(month) OVER (PARTITION BY subsidiary_key, cust ORDER BY month) AS nxt
  FROM billed),
last AS (SELECT subsidiary_key, max(month) AS last_month FROM billed GROUP BY 1),
here AS (
  SELECT subsidiary_key, month, count(*) AS customers, sum(mrr) AS mrr,
         count(*) FILTER (WHERE prev IS NULL OR prev <> CAST(month - INTERVAL 1 MONTH AS DATE)) AS new_customers
  FROM runs GROUP BY ALL),
gone AS (
  SELECT r.subsidiary_key, CAST(r.month + INTERVAL 1 MONTH AS DATE) AS month, count(*) AS lost_customers
  FROM runs r JOIN last l USING (subsidiary_key)
  WHERE (r.nxt IS NULL OR r.nxt <> CAST(r.month + INTERVAL 1 MONTH AS DATE))
    AND CAST(r.month + INTERVAL 1 MONTH AS DATE) <= l.last_month
  GROUP BY ALL)
SELECT coalesce(h.subsidiary_key, g.subsidiary_key) AS subsidiary_key, coalesce(h.month, g.month) AS month,
       coalesce(h.customers, 0) AS customers, coalesce(h.mrr, 0) AS mrr,
       coalesce(h.new_customers, 0) AS new_customers, coalesce(g.lost_customers, 0) AS lost_customers
FROM here h FULL JOIN gone g ON h.subsidiary_key = g.subsidiary_key AND h.month = g.month"""

REVENUE_LOAD_ERRORS_SQL = f"""WITH {_KEYS}, {_PARSED}
SELECT staged.*, CASE WHEN subsidiary_key IS NULL THEN 'unmapped subsidiary' WHEN month_key IS NULL THEN 'bad month'
                      WHEN month_key < 20190101 THEN 'month too early'
                      WHEN lower(cancel_date) <> 'nat' AND cancel_parsed IS NULL THEN 'bad cancel date'
                      WHEN revenue IS NOT NULL AND revenue_parsed IS NULL THEN 'bad revenue' END AS reason
FROM parsed WHERE reason IS NOT NULL"""

# Serial numbers count days from 30 December 1899.
_SERIAL = "CASE WHEN regexp_matches({c}, '^\\d{{5}}$') THEN DATE '1899-12-30' + TRY_CAST({c} AS INTEGER) END"

_PRODUCTS = f"""lines AS (
  SELECT *, lower(trim(subsidiary)) AS key, {_MONTH.format(c='month_id')} AS month_key, TRY_CAST(trim(revenue) AS DECIMAL(18,6)) AS amount_read,
         coalesce({_CANCEL.format(c='cancel_date')}, {_SERIAL.format(c='cancel_date')}) AS cancelled,
         (cancel_date IS NULL OR trim(cancel_date) = '' OR lower(cancel_date) = 'nat') AS open
  FROM staged_files WHERE file = 'products'),
products AS (
  SELECT *, CASE trim(subscription_term_in_months) WHEN '12' THEN 'annual' WHEN '1' THEN 'month' WHEN '3' THEN 'quarter' END AS frequency
  FROM lines WHERE trim(subsidiary) <> '' AND month_key >= 20190101 AND (open OR cancelled IS NOT NULL)
    AND (revenue IS NULL OR trim(revenue) = '' OR amount_read IS NOT NULL))"""

_FACT = """'' AS attribute1, '' AS attribute2, {0} AS cancel_date, amount_read AS revenue, month_key, 999 AS incremental_file_number,
       DATE '2026-12-01' AS month_last_load"""

REVENUE_MONTHLY_FROM_PRODUCTS_SQL = f"""WITH {_PRODUCTS}
SELECT key AS subsidiary_key, subsidiary, unique_identifier, netsuite_id, account_name,
       {_FACT.format("CASE WHEN NOT EXISTS (SELECT 1 FROM products o WHERE o.open AND o.key = p.key AND o.unique_identifier = p.unique_identifier) THEN cancelled END")},
       frequency AS billing_frequency
FROM products p"""

REVENUE_PRODUCT_LINES_SQL = f"""WITH {_PRODUCTS}
SELECT key AS subsidiary_key, subsidiary, unique_identifier, netsuite_id, account_name, {', '.join(f"CASE WHEN trim({c}) <> '' THEN {c} END AS {c}" for c in ("attribute1", "attribute2", "attribute3", "product"))},
       cancelled AS cancel_date, amount_read AS revenue, month_key, frequency AS billing_frequency
FROM products"""

REVENUE_MONTHLY_FROM_INVOICES_SQL = f"""WITH invoices AS (
  SELECT *, {_MONTH.format(c='invoice_month')} AS month_key, TRY_CAST(trim(amount) AS DECIMAL(18,6)) AS amount_read
  FROM staged_files WHERE file = 'invoices')
SELECT 'invoiced' AS subsidiary_key, 'invoiced' AS subsidiary, unique_identifier, CAST(NULL AS VARCHAR) AS netsuite_id, account_name,
       {_FACT.format("DATE '2020-01-01'")}, lower(billing_period) AS billing_frequency
FROM invoices WHERE month_key >= 20240101 AND (amount IS NULL OR trim(amount) = '' OR amount_read IS NOT NULL)"""

REVENUE_RETENTION_MONTHLY_SQL = """
WITH r AS (
  SELECT subsidiary_name, account_revenue_key AS key, month, coalesce(sum(revenue), 0) AS revenue
  FROM revenue_activity JOIN revenue_accounts USING (account_revenue_key) WHERE close_month = DATE '2026-12-01' GROUP BY ALL),
pairs AS (
  SELECT b.subsidiary_name, CAST(b.month + INTERVAL 12 MONTH AS DATE) AS month, b.revenue AS base,
         coalesce((SELECT n.revenue FROM r n WHERE n.key = b.key AND n.month = b.month + INTERVAL 12 MONTH), 0) AS now
  FROM r b WHERE b.revenue > 0)
SELECT subsidiary_name, month, count(*) AS accounts_base, sum(base) AS revenue_base, sum(now) AS revenue_now, sum(greatest(least(base, now), 0)) AS revenue_kept,
       CAST(sum(now) AS DOUBLE) / CAST(sum(base) AS DOUBLE) AS net_retention,
       CAST(sum(greatest(least(base, now), 0)) AS DOUBLE) / CAST(sum(base) AS DOUBLE) AS gross_retention
FROM pairs WHERE month BETWEEN DATE '2020-01-01' AND DATE '2026-12-01' GROUP BY ALL"""
