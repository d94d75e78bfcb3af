"""Check SQL (DuckDB dialect) for the payments jobs.

Each constant states what one job returns, in the plain form: range joins
for interval counts, correlated sums for windows, the dense panel for panel
totals. Tests run it over the same Parquet tables, registered as views
under their names, and compare with the Spark jobs.
"""

from __future__ import annotations

CORE = "('direct: ledgerpay', 'integrated partner: third party', 'integrated partner: gym roster', 'field suite')"
DIRECT = "('direct: ledgerpay', 'integrated partner: third party', 'integrated partner: gym roster')"
DIRECT_NAMES = "('Direct: LedgerPay', 'Integrated Partner: Third Party', 'Integrated Partner: Gym Roster')"
GATEWAYS = "('corvid', 'halyard (formerly keel)')"


def local(c: str) -> str:
    return f"((({c}) AT TIME ZONE 'UTC') AT TIME ZONE 'US/Mountain')"


def valid_date(y: str, m: str, d: str) -> str:
    return f"TRY_CAST(printf('%04d-%02d-%02d', {y}, {m}, {d}) AS DATE)"


def round_div(num: str, den: str, digits: int) -> str:
    """Exact num/den rounded half away from zero, as DECIMAL(24,6)."""
    n = f"CAST(({num}) * 100000000 AS HUGEINT)"
    d = f"CAST(({den}) * 100000000 AS HUGEINT)"
    q = f"((2 * abs({n}) * {10 ** digits} + abs({d})) // (2 * abs({d})))"
    signed = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END)"
    return (f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 THEN NULL "
            f"ELSE CAST(CAST({signed} AS DECIMAL(38,0)) * {1 / 10 ** digits:.{digits}f} AS DECIMAL(24,6)) END)")


def metric(key: str, solution: str, period: str, value: str) -> str:
    return (f"'{key}' AS metric_key, CAST({solution} AS VARCHAR) AS solution, "
            f"CAST({period} AS DATE) AS period, 'day' AS period_grain, "
            f"CAST({value} AS DECIMAL(24,6)) AS value")


LATEST = """latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY synced_at DESC) AS rn
    FROM payment_txns) WHERE rn = 1)"""

PA = f"""pa AS (
  SELECT m.id AS account_id, m.ec_crm_id_c AS external_salesforce_id, m.industry,
         m.sub_industry_c AS sub_industry, m.billing_city AS city, m.billing_state AS state,
         m.billing_country AS country, m.finance_bucket AS solution, m.ec_vertical,
         {local('m.full_payment_product_date_time_c')} AS go_live_date,
         {local('m.full_payment_product_date_time_c')} AS software_purchase_date,
         {local('m.full_payment_product_date_time_c')} AS payments_enable_date,
         {local('m.exit_board_date_c')} AS payments_exit_date,
         {local('m.exit_board_date_c')} AS software_exit_date,
         a.activation_date
  FROM merchant_accounts m
  LEFT JOIN (SELECT account_id, min(CAST(financial_date AS DATE)) AS activation_date FROM latest
             WHERE payment_method = 'CC' AND cc_successful_transactions = 1 GROUP BY account_id) a
    ON m.id = a.account_id)"""

SA = """sa AS (
  SELECT c.coid,
    CASE WHEN c.isactive IS NULL OR c.isactive = 'T' THEN NULL
         WHEN c.cancellationdate IS NULL OR c.cancellationdate <= c.nextbilldate THEN c.nextbilldate - 1
         WHEN c.plan_term IN ('Monthly', 'Quarterly', 'Semi-Annual', 'Annually') THEN
           CASE WHEN CAST(c.nextbilldate + to_months(CASE c.plan_term WHEN 'Monthly' THEN 1
                    WHEN 'Quarterly' THEN 3 WHEN 'Semi-Annual' THEN 6 ELSE 12 END) AS DATE)
                     <= c.cancellationdate THEN c.cancellationdate
                ELSE c.nextbilldate - 1 END
         ELSE NULL END AS customer_churn,
    c.isactive, c.plan_term, c.cancellationdate, c.nextbilldate,
    c.signupdate AS software_purchase_date, c.country, c.state, c.city, c.industry, c.currency,
    c.cancellationdate AS exit_software_date, 'Trades' AS vertical, 'FieldSuite' AS solution_org,
    c.implementation_status_c AS implementation_status, c.graduation_date_c AS go_live_date,
    c.sfdc_account_id AS solution_sfdc_id, g.gateway, g.payment_enable_date,
    c.purchase_date_c AS crm_purchase_date
  FROM software_companies c
  LEFT JOIN (SELECT ubase_company_id,
                    CASE WHEN gateway_name = 'HousePay' THEN 'Corvid' ELSE gateway_name END AS gateway,
                    CAST(created_at AS DATE) AS payment_enable_date
             FROM gateway_links
             WHERE gateway_name IS NOT NULL AND (gateway_name <> 'HousePay' OR payfac_id = 1)) g
    ON c.coid = g.ubase_company_id)"""

UA = f"""ua AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY activity_account_key
              ORDER BY software_purchase_date DESC NULLS LAST, payments_enable_date ASC NULLS LAST,
                       solution_customer_key ASC NULLS LAST, gw ASC NULLS LAST) AS rn
    FROM (
      SELECT 'Payments CRM:' || coalesce(pa.account_id, 'N/A') || ';Solution Org CRM:'
               || coalesce(sa.solution_sfdc_id, 'N/A') AS activity_account_key,
             pa.account_id AS payments_salesforce_account_id, sa.coid AS solution_customer_key,
             pa.external_salesforce_id AS payments_external_salesforce_id,
             sa.solution_sfdc_id AS solution_salesforce_account_id,
             coalesce(pa.industry, sa.industry) AS industry, pa.sub_industry,
             coalesce(pa.city, sa.city) AS city, coalesce(pa.state, sa.state) AS state,
             coalesce(pa.country, sa.country) AS country,
             coalesce(pa.solution, sa.solution_org) AS solution,
             coalesce(pa.ec_vertical, sa.vertical) AS vertical,
             CASE WHEN sa.coid IS NOT NULL THEN CAST(CAST(sa.crm_purchase_date AS DATE) AS TIMESTAMP)
                  WHEN pa.solution IN {DIRECT_NAMES} THEN pa.software_purchase_date END
               AS software_purchase_date,
             least(pa.payments_enable_date, CAST(sa.payment_enable_date AS TIMESTAMP)) AS payments_enable_date,
             least(CAST(sa.exit_software_date AS TIMESTAMP), pa.payments_exit_date) AS payments_exit_date,
             least(CAST(sa.exit_software_date AS TIMESTAMP), pa.software_exit_date) AS software_exit_date,
             pa.activation_date, sa.gateway AS gw
      FROM sa FULL JOIN pa ON left(sa.solution_sfdc_id, 15) = left(pa.external_salesforce_id, 15)
      WHERE pa.account_id IS NOT NULL OR sa.solution_sfdc_id IS NOT NULL))
  WHERE rn = 1)"""

PANEL_DAYS = """pdays AS (
  SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2022-01-01', DATE '2026-12-31', INTERVAL 1 DAY) t(d))"""

PACT = f"""{PANEL_DAYS},
pact AS (
  SELECT m.id, m.ec_crm_id_c, m.external_id_c, a.account_id, pdays.day AS transaction_date,
         CAST(coalesce(t.tpv, 0) AS DECIMAL(28,2)) AS tpv, CAST(coalesce(t.txn, 0) AS BIGINT) AS txn
  FROM (SELECT DISTINCT account_id FROM latest WHERE account_id IS NOT NULL) a
  CROSS JOIN pdays
  LEFT JOIN (SELECT account_id, CAST(financial_date AS DATE) AS day,
                    sum(cc_financial_volume) AS tpv, sum(cc_financial_successful_count) AS txn
             FROM latest WHERE payment_method = 'CC' GROUP BY ALL) t
    ON t.account_id = a.account_id AND t.day = pdays.day
  LEFT JOIN merchant_accounts m ON m.id = t.account_id)"""


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(parts) + "\n"


PROCESSOR_ACCOUNTS_SQL = _with(LATEST, PA) + "SELECT * FROM pa"
SOFTWARE_ACCOUNTS_SQL = _with(SA) + "SELECT * EXCLUDE (crm_purchase_date) FROM sa"
UNIFIED_ACCOUNTS_SQL = _with(LATEST, PA, SA, UA) + "SELECT * EXCLUDE (gw) FROM ua"
PROCESSOR_ACTIVITY_SQL = _with(LATEST, PACT) + (
    "SELECT id, ec_crm_id_c, external_id_c, transaction_date, account_id, tpv, txn FROM pact")

SOFTWARE_ACTIVITY_SQL = _with(PANEL_DAYS) + f"""
SELECT CAST(strftime(p.day, '%Y%m%d') AS INTEGER) AS date_key, p.day AS date, c.coid,
       CAST(CASE WHEN l.coid IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS log_in,
       CAST(coalesce(cd.job_count, 0) AS BIGINT) AS job_count,
       CAST(coalesce(cd.job_volume, 0) AS DECIMAL(18,2)) AS job_volume,
       CAST(coalesce(cd.invoice_count, 0) AS BIGINT) AS tic,
       CAST(coalesce(cd.tiv, 0) AS DECIMAL(18,2)) AS tiv,
       CAST(coalesce(pay.tcc, 0) AS BIGINT) AS tcc,
       CAST(coalesce(pay.tcv, 0) AS DECIMAL(28,2)) AS tcv
FROM (SELECT DISTINCT coid FROM software_companies) c
CROSS JOIN pdays p
LEFT JOIN (SELECT ubase_company_id AS coid, {valid_date('year', 'month', 'day')} AS day, job_count,
                  job_volume, invoice_count, tiv FROM company_days) cd
  ON cd.coid = c.coid AND cd.day = p.day
LEFT JOIN (SELECT coid, {valid_date('year', 'month', 'day')} AS day, sum(transaction_count) AS tcc,
                  sum(tpv) AS tcv FROM company_payments GROUP BY ALL) pay
  ON pay.coid = c.coid AND pay.day = p.day
LEFT JOIN (SELECT DISTINCT ubase_company_id AS coid, CAST(login_time AS DATE) AS day FROM user_logins) l
  ON l.coid = c.coid AND l.day = p.day"""

ACCOUNT_TRANSACTIONS_SQL = _with(LATEST) + f"""
SELECT m.id AS salesforce_id, t.transaction_id, t.account_id, m.industry, m.sub_industry_c AS sub_industry,
       m.billing_city AS city, m.billing_state AS state, m.billing_country AS country,
       m.finance_bucket, m.ec_vertical, m.full_payment_product_date_time_c,
       {local('m.exit_board_date_c')} AS exit_date, t.created_on AS transaction_date, m.status_1_c,
       t.payment_method, t.cc_financial_successful_count AS cc_successful_count, t.card_brand,
       m.credit_card_processor, m.mcc_code, t.cc_volume_net_original_currency, t.cc_volume_net,
       t.ach_volume_net_original_currency, t.ach_volume_net, t.cc_financial_volume
FROM merchant_accounts m
LEFT JOIN latest t ON t.account_id = m.id AND CAST(t.created_on AS DATE) >= DATE '2022-01-01'"""

DAILY_GOALS_SQL = """
SELECT CAST(d AS DATE) AS period, unique_id, description, type, lower(finance_bucket) AS finance_bucket,
       CAST(goal_raw AS DOUBLE) / (last_day(goal_month) - goal_month + 1) AS goal_raw,
       CAST(goal_rounded AS DOUBLE) / (last_day(goal_month) - goal_month + 1) AS goal_rounded,
       gateway, reforecast, budget
FROM monthly_goals, generate_series(goal_month, last_day(goal_month), INTERVAL 1 DAY) t(d)"""

# ------------------------------------------------------------------ metrics

K1 = f"""k1 AS (
  SELECT {metric('New Customers', 'lower(solution)', 'CAST(software_purchase_date AS DATE)', 'count(DISTINCT activity_account_key)')}
  FROM ua WHERE CAST(software_purchase_date AS DATE) >= DATE '2020-01-01' AND lower(solution) IN {CORE}
  GROUP BY ALL)"""

K2 = f"""k2 AS (
  SELECT {metric('New Payment Enabled Accounts', 'solution', 'day', 'count(*)')} FROM (
    SELECT lower(solution) AS solution, CAST(payments_enable_date AS DATE) AS day FROM pa
    WHERE payments_enable_date IS NOT NULL AND CAST(payments_enable_date AS DATE) >= DATE '2020-01-01'
      AND lower(solution) IN {CORE}
    UNION ALL
    SELECT 'field suite', payment_enable_date FROM sa
    WHERE payment_enable_date >= DATE '2020-01-01' AND lower(gateway) IN {GATEWAYS})
  GROUP BY ALL)"""

_COHORT = """payments_enable_date IS NOT NULL AND software_purchase_date IS NOT NULL
      AND CAST(payments_enable_date AS DATE) - CAST(software_purchase_date AS DATE) BETWEEN 0 AND 60
      AND CAST(payments_enable_date AS DATE) >= DATE '2020-01-01'"""

K3 = f"""k3 AS (
  SELECT {metric('New PEs - New Customer Cohort', 'lower(solution)', 'CAST(payments_enable_date AS DATE)', 'count(DISTINCT activity_account_key)')}
  FROM ua WHERE {_COHORT} AND lower(solution) IS NOT NULL AND lower(solution) NOT IN {DIRECT} GROUP BY ALL
  UNION ALL
  SELECT {metric('New PEs - New Customer Cohort', 'lower(solution)', 'CAST(payments_enable_date AS DATE)', 'count(DISTINCT account_id)')}
  FROM pa WHERE {_COHORT} AND lower(solution) IN {DIRECT} GROUP BY ALL)"""

KPI_DAYS = """kdays AS (
  SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2020-01-01', DATE '2026-12-31', INTERVAL 1 DAY) t(d))"""

K4 = f"""k4 AS (
  SELECT {metric('Total Payment Enabled Accounts', 'iv.solution', 'kdays.day', 'count(DISTINCT iv.account)')}
  FROM kdays JOIN (
    SELECT lower(solution) AS solution, account_id AS account, CAST(payments_enable_date AS DATE) AS enable,
           CAST(payments_exit_date AS DATE) AS exit FROM pa
    WHERE CAST(payments_enable_date AS DATE) >= DATE '2020-01-01'
    UNION ALL
    SELECT 'field suite', CAST(coid AS VARCHAR), payment_enable_date, exit_software_date FROM sa
    WHERE payment_enable_date >= DATE '2020-01-01' AND lower(gateway) IN {GATEWAYS}) iv
  ON iv.enable <= kdays.day AND (iv.exit IS NULL OR iv.exit > kdays.day)
  GROUP BY ALL)"""

K5 = f"""k5 AS (
  SELECT {metric('Inactive Payments Enabled', 'en.solution', 'kdays.day', 'count(DISTINCT en.account_id)')}
  FROM kdays JOIN (
    SELECT account_id, solution, CAST(payments_enable_date AS DATE) AS enable,
           CAST(payments_exit_date AS DATE) AS exit FROM pa WHERE payments_enable_date IS NOT NULL) en
  ON en.enable <= kdays.day AND (en.exit IS NULL OR en.exit > kdays.day)
  WHERE NOT EXISTS (SELECT 1 FROM (SELECT DISTINCT account_id, CAST(created_on AS DATE) AS t FROM latest) a
                    WHERE a.account_id = en.account_id AND a.t BETWEEN kdays.day - 30 AND kdays.day - 1)
  GROUP BY ALL)"""

K6 = f"""k6 AS (
  SELECT {metric('New Processing Merchants', 'b.solution', 'b.day', 'count(DISTINCT CASE WHEN b.day = f.fd THEN b.client_id END)')}
  FROM (SELECT lower(m.finance_bucket) AS solution, l.client_id, CAST(l.created_on AS DATE) AS day
        FROM latest l JOIN merchant_accounts m ON l.account_id = m.id
        WHERE l.created_on >= TIMESTAMP '2020-01-01' AND l.client_id IS NOT NULL
          AND lower(m.finance_bucket) IN {CORE}) b
  JOIN (SELECT l.client_id, min(CAST(l.created_on AS DATE)) AS fd
        FROM latest l JOIN merchant_accounts m ON l.account_id = m.id
        WHERE l.created_on >= TIMESTAMP '2020-01-01' AND l.client_id IS NOT NULL
          AND lower(m.finance_bucket) IN {CORE} GROUP BY 1) f ON f.client_id = b.client_id
  GROUP BY ALL)"""

K7 = f"""k7 AS (
  SELECT {metric('Total Processing Merchants', 'solution', 'day', 'sum(n)')} FROM (
    SELECT solution, day, count(DISTINCT client_id) AS n FROM (
      SELECT l.client_id, lower(m.finance_bucket) AS solution, CAST(l.financial_date AS DATE) AS day
      FROM latest l JOIN merchant_accounts m ON l.account_id = m.id
      WHERE l.payment_method = 'CC' AND l.financial_date >= TIMESTAMP '2020-01-01'
        AND lower(m.finance_bucket) IN {CORE}
      GROUP BY ALL HAVING sum(l.cc_financial_successful_count) > 0)
    GROUP BY ALL
    UNION ALL
    SELECT 'field suite', day, count(DISTINCT coid) FROM (
      SELECT coid, {valid_date('year', 'month', 'day')} AS day FROM company_payments
      WHERE lower(gateway) IN {GATEWAYS} AND payment_type = 'CARD' AND year >= 2020
        AND coid IN (SELECT coid FROM software_companies WHERE isactive IS NOT NULL))
    WHERE day IS NOT NULL GROUP BY ALL)
  GROUP BY ALL)"""

PROC_PANEL = """proc AS (
  SELECT lower(pa.solution) AS solution, pact.transaction_date AS day, pact.tpv, pact.txn
  FROM pact LEFT JOIN pa ON pa.account_id = pact.account_id)"""

K8 = f"""k8 AS (
  SELECT {metric('Total Processing Volume', 'solution', 'day', 'round(sum(v), 0)')} FROM (
    SELECT solution, day, tpv AS v FROM proc WHERE solution IN {CORE} AND day >= DATE '2020-01-01'
    UNION ALL
    SELECT 'field suite', day, tpv FROM (
      SELECT {valid_date('year', 'month', 'day')} AS day, tpv FROM company_payments
      WHERE lower(payment_type) = 'card' AND lower(gateway) IN {GATEWAYS} AND year >= 2020)
    WHERE day >= DATE '2020-01-01')
  GROUP BY ALL)"""

K9 = f"""k9 AS (
  SELECT {metric('Total Transactions', 'solution', 'day', 'sum(v)')} FROM (
    SELECT solution, day, txn AS v FROM proc WHERE solution IN {CORE} AND day >= DATE '2020-01-01'
    UNION ALL
    SELECT 'field suite', day, transaction_count FROM (
      SELECT {valid_date('year', 'month', 'day')} AS day, transaction_count FROM company_payments
      WHERE lower(payment_type) = 'card' AND lower(gateway) IN {GATEWAYS}
        AND coid IN (SELECT coid FROM software_companies WHERE isactive IS NOT NULL))
    WHERE day IS NOT NULL)
  GROUP BY ALL)"""

_INVOICES = f"""(SELECT {valid_date('year', 'month', 'day')} AS day, invoice_count, tiv FROM company_days
   WHERE year >= 2020 AND ubase_company_id IN (SELECT coid FROM software_companies WHERE isactive IS NOT NULL))"""

K10 = f"""k10 AS (
  SELECT {metric('Total Invoice Count', "'field suite'", 'day', 'sum(invoice_count)')}
  FROM {_INVOICES} WHERE day IS NOT NULL GROUP BY ALL)"""

K11 = f"""k11 AS (
  SELECT {metric('Total Invoice Volume', "'field suite'", 'day', 'round(sum(tiv), 0)')}
  FROM {_INVOICES} WHERE day IS NOT NULL GROUP BY ALL)"""


def _ratio(name: str, key: str, left: str, right: str, expr: str, where: str = "TRUE") -> str:
    return f"""{name} AS (
  SELECT {metric(key, 'l.solution', 'l.period', expr)}
  FROM {left} l LEFT JOIN {right} r ON r.solution = l.solution AND r.period = l.period
  WHERE {where})"""


K12 = _ratio("k12", "Average Ticket", "k8", "k9", round_div("l.value", "r.value", 6))
K13 = _ratio("k13", "Volume per Processing Merchant", "k8", "k7", round_div("l.value", "r.value", 6))
K14 = _ratio("k14", "Transactions per Processing Merchant", "k9", "k7", round_div("l.value", "r.value", 6))
K15 = _ratio("k15", "Wallet Share", "k8", "k11", round_div("100 * l.value", "r.value", 2),
             f"l.solution NOT IN {DIRECT}")
K16 = _ratio("k16", "Activated Rate", "k7", "k4", round_div("100 * l.value", "r.value", 2))

K17 = f"""k17 AS (
  SELECT {metric('Activation Rate', 'e.solution', 'e.period', round_div('100 * coalesce(n.value, 0)', 'e.value', 2))}
  FROM k2 e LEFT JOIN k6 n ON n.solution = e.solution AND n.period = e.period
  WHERE e.period >= DATE '2020-01-01' AND e.value > 0)"""

K18 = f"""k18 AS (
  SELECT {metric('Attach Rate (ALL PEs)', 'e.solution', 'e.period', round_div('100 * coalesce(e.value, 0)', 'c.value', 2))}
  FROM k1 c LEFT JOIN (SELECT * FROM k2 WHERE period >= DATE '2020-01-01') e
    ON e.solution = c.solution AND e.period = c.period
  WHERE c.period >= DATE '2020-01-01' AND c.value > 0)"""

K19 = f"""k19 AS (
  SELECT {metric('Attach Rate (New PEs)', 'c.solution', 'c.period',
                 round_div('100 * coalesce((SELECT sum(e.value) FROM k2 e WHERE e.solution = c.solution AND e.period >= DATE ' + "'2020-01-01'" + ' AND e.period BETWEEN c.period AND c.period + 60), 0)', 'c.value', 2))}
  FROM k1 c WHERE c.period >= DATE '2020-01-01')"""

K20 = f"""k20 AS (
  SELECT {metric('Estimated Revenue', 'trim(lower(v.solution))', 'v.period',
                 'CASE WHEN g.tpv IS NULL OR g.tpv = 0 THEN 0 ELSE '
                 + round_div('v.value * coalesce(g.er, 0)', 'g.tpv', 2) + ' END')}
  FROM k8 v LEFT JOIN (
    SELECT period, trim(finance_bucket) AS solution,
           sum(CASE WHEN type = 'Estimated Revenue' THEN goal_raw END) AS er,
           sum(CASE WHEN type = 'Total Processing Volume' THEN goal_raw END) AS tpv
    FROM (SELECT CAST(d AS DATE) AS period, lower(finance_bucket) AS finance_bucket, type, goal_raw
          FROM monthly_goals, generate_series(goal_month, last_day(goal_month), INTERVAL 1 DAY) t(d))
    GROUP BY ALL) g
  ON g.solution = trim(lower(v.solution)) AND g.period = v.period)"""

_ALL_KPI_CTES = [LATEST, PA, SA, UA, PACT, PROC_PANEL, KPI_DAYS, K1, K2, K3, K4, K5, K6, K7, K8, K9,
                 K10, K11, K12, K13, K14, K15, K16, K17, K18, K19, K20]


def _kpi(name: str) -> str:
    return _with(*_ALL_KPI_CTES) + f"SELECT * FROM {name}"


NEW_CUSTOMERS_SQL = _kpi("k1")
NEW_ENABLED_ACCOUNTS_SQL = _kpi("k2")
NEW_ENABLED_COHORT_SQL = _kpi("k3")
TOTAL_ENABLED_ACCOUNTS_SQL = _kpi("k4")
INACTIVE_ENABLED_ACCOUNTS_SQL = _kpi("k5")
NEW_PROCESSING_MERCHANTS_SQL = _kpi("k6")
TOTAL_PROCESSING_MERCHANTS_SQL = _kpi("k7")
TOTAL_PROCESSING_VOLUME_SQL = _kpi("k8")
TOTAL_TRANSACTIONS_SQL = _kpi("k9")
TOTAL_INVOICE_COUNT_SQL = _kpi("k10")
TOTAL_INVOICE_VOLUME_SQL = _kpi("k11")
AVERAGE_TICKET_SQL = _kpi("k12")
VOLUME_PER_MERCHANT_SQL = _kpi("k13")
TRANSACTIONS_PER_MERCHANT_SQL = _kpi("k14")
WALLET_SHARE_SQL = _kpi("k15")
ACTIVATED_RATE_SQL = _kpi("k16")
ACTIVATION_RATE_SQL = _kpi("k17")
ATTACH_RATE_SQL = _kpi("k18")
ATTACH_RATE_NEW_SQL = _kpi("k19")
ESTIMATED_REVENUE_SQL = _kpi("k20")
DAILY_METRICS_SQL = _with(*_ALL_KPI_CTES) + " UNION ALL ".join(
    f"SELECT * FROM k{i}" for i in range(1, 21))

_TITLE = "array_to_string(list_transform(string_split(lower({g}), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ')"

PROCESSOR_MONTHLY_SUMMARY_SQL = f"""WITH {LATEST},
gw AS (
  SELECT p.*, l.payfac_id FROM
    (SELECT coid, gateway, transaction_count, tpv, {valid_date('year', 'month', 'day')} AS d FROM company_payments) p
  LEFT JOIN (SELECT ubase_company_id, lower(gateway_name) AS g, max(CASE WHEN payfac_id = 1 THEN 1 ELSE 0 END) AS payfac_id
             FROM gateway_links GROUP BY ALL) l
    ON l.ubase_company_id = p.coid AND l.g = lower(p.gateway)
  WHERE p.d >= DATE '2020-01-01'),
gw2 AS (
  SELECT date_trunc('month', d) AS activity_period_date, coid, transaction_count, tpv,
         CASE WHEN lower(gateway) = 'housepay' AND payfac_id = 1 THEN 'Corvid'
              WHEN lower(gateway) = 'housepay' THEN 'LedgerPay'
              ELSE {_TITLE.format(g='gateway')} END AS processor
  FROM gw),
soft AS (
  SELECT CAST(activity_period_date AS DATE) AS activity_period_date, 'FieldSuite' AS solution_org, processor,
         CAST(sum(transaction_count) AS BIGINT) AS transaction_sum, CAST(sum(tpv) AS DECIMAL(28,2)) AS volume,
         count(DISTINCT coid) AS processing_merchants
  FROM gw2 WHERE processor IS NOT NULL AND processor <> 'LedgerPay' GROUP BY ALL),
known AS (
  SELECT *, CAST(date_trunc('month', CAST(created_on AS DATE)) AS DATE) AS activity_period_date FROM latest
  WHERE account_id IN (SELECT id FROM merchant_accounts) AND created_on >= TIMESTAMP '2020-01-01'),
card AS (
  SELECT activity_period_date, 'LedgerPay' AS solution_org, coalesce(card_brand, 'Unknown') AS processor,
         count(DISTINCT transaction_id) AS transaction_sum, CAST(sum(cc_financial_volume) AS DECIMAL(28,2)) AS volume,
         count(DISTINCT account_id) AS processing_merchants
  FROM known WHERE payment_method = 'CC' AND cc_successful_transactions = 1 GROUP BY ALL),
bank AS (
  SELECT activity_period_date, 'LedgerPay' AS solution_org, 'ACH' AS processor,
         count(DISTINCT transaction_id) AS transaction_sum, CAST(sum(ach_volume_net) AS DECIMAL(28,2)) AS volume,
         count(DISTINCT account_id) AS processing_merchants
  FROM known WHERE payment_method = 'ACH' GROUP BY ALL)
SELECT * FROM soft UNION ALL SELECT * FROM card UNION ALL SELECT * FROM bank"""

# ------------------------------------------------------------------ monthly

# Every company and month, looked at one by one.
LIFECYCLE = f"""months AS (SELECT CAST(d AS DATE) AS month FROM generate_series(DATE '2019-01-01', DATE '2026-12-01', INTERVAL 1 MONTH) t(d)),
used AS (
  SELECT DISTINCT coid, CAST(date_trunc('month', day) AS DATE) AS month FROM (
    SELECT ubase_company_id AS coid, CAST(login_time AS DATE) AS day FROM user_logins
    UNION ALL
    SELECT ubase_company_id, {valid_date('year', 'month', 'day')} FROM company_days WHERE job_count > 0 OR invoice_count > 0
    UNION ALL
    SELECT coid, {valid_date('year', 'month', 'day')} FROM company_payments WHERE transaction_count > 0)
  WHERE coid IN (SELECT coid FROM software_companies) AND day BETWEEN DATE '2019-01-01' AND DATE '2026-12-31'),
seen AS (
  SELECT f.coid, m.month, u.month IS NOT NULL AS used,
         (SELECT max(p.month) FROM used p WHERE p.coid = f.coid AND p.month <= m.month) AS last_used,
         (SELECT max(p.month) FROM used p WHERE p.coid = f.coid AND p.month < m.month) AS used_before,
         (SELECT max(g.month) FROM months g WHERE g.month <= m.month AND g.month >= f.first
            AND NOT EXISTS (SELECT 1 FROM used p WHERE p.coid = f.coid AND p.month = g.month)) AS last_idle, f.first
  FROM (SELECT coid, min(month) AS first FROM used GROUP BY coid) f
  JOIN months m ON m.month >= f.first LEFT JOIN used u ON u.coid = f.coid AND u.month = m.month),
lifecycle AS (
  SELECT coid, month,
         CASE WHEN NOT used THEN CASE WHEN date_diff('month', last_used, month) < 3 THEN 'lapsed' ELSE 'churned' END
              WHEN used_before IS NULL THEN 'new'
              WHEN date_diff('month', used_before, month) > 3 THEN 'reactivated' ELSE 'active' END AS status,
         CAST(CASE WHEN used THEN coalesce(date_diff('month', last_idle, month), date_diff('month', first, month) + 1) ELSE 0 END AS INT) AS months_active,
         CAST(date_diff('month', last_used, month) AS INT) AS months_inactive
  FROM seen)"""

SOFTWARE_CUSTOMER_LIFECYCLE_SQL = f"WITH {LIFECYCLE} SELECT * FROM lifecycle"

_CUSTOMERS = "(SELECT count(*) FROM lifecycle l WHERE l.month = m.month AND {0})"
_COLLECTED = "coalesce((SELECT sum({0}) FROM company_payments p WHERE make_date(p.year, p.month, 1) = m.month), 0)"
_LATE = _COHORT.replace("BETWEEN 0 AND 60", "> 60") + " AND CAST(payments_enable_date AS DATE) <= DATE '2026-12-31'"

CATALOGUE_METRICS_MONTHLY_SQL = _with(*_ALL_KPI_CTES).rstrip() + f""", {LIFECYCLE},
product AS (
  SELECT month, {_CUSTOMERS.format("status IN ('new', 'active', 'reactivated')")} AS active_customers,
         {_CUSTOMERS.format("status = 'reactivated'")} AS reactivated_customers,
         {_CUSTOMERS.format("status = 'churned' AND months_inactive = 3")} AS customer_churn,
         {_CUSTOMERS.format("status <> 'churned'")} AS total_customers,
         {_COLLECTED.format("tpv")} AS total_collected_volume, {_COLLECTED.format("transaction_count")} AS total_collected_volume_count,
         coalesce((SELECT sum(value) FROM k8 WHERE solution = 'field suite' AND date_trunc('month', period) = m.month), 0) AS volume,
         coalesce((SELECT sum(value) FROM k4 WHERE solution = 'field suite' AND period = last_day(m.month)), 0) AS enabled
  FROM months m WHERE month >= DATE '2020-01-01'),
wide AS (
  SELECT month AS period, CAST(active_customers AS DECIMAL(24,6)) AS active_customers, CAST(reactivated_customers AS DECIMAL(24,6)) AS reactivated_customers,
         CAST(customer_churn AS DECIMAL(24,6)) AS customer_churn, CAST(total_customers AS DECIMAL(24,6)) AS total_customers,
         CAST(total_collected_volume AS DECIMAL(24,6)) AS total_collected_volume,
         CAST(total_collected_volume_count AS DECIMAL(24,6)) AS total_collected_volume_count,
         CAST({round_div('100 * volume', 'total_collected_volume', 2)} AS DECIMAL(24,6)) AS wallet_share_collected_volume,
         CAST({round_div('100 * enabled', 'total_customers', 2)} AS DECIMAL(24,6)) AS penetration_rate FROM product),
late AS (
  SELECT lower(solution) AS solution, CAST(payments_enable_date AS DATE) AS day, activity_account_key AS account FROM ua
  WHERE {_LATE} AND lower(solution) NOT IN {DIRECT}
  UNION ALL
  SELECT lower(solution), CAST(payments_enable_date AS DATE), account_id FROM pa WHERE {_LATE} AND lower(solution) IN {DIRECT}),
gone AS (
  SELECT lower(solution) AS solution, account_id AS account, CAST(payments_enable_date AS DATE) AS enable, CAST(payments_exit_date AS DATE) AS exit FROM pa
  UNION ALL
  SELECT 'field suite', CAST(coid AS VARCHAR), payment_enable_date, exit_software_date FROM sa WHERE lower(gateway) IN {GATEWAYS})
SELECT metric_key, 'field suite' AS solution, period, 'month' AS period_grain, value
FROM wide UNPIVOT INCLUDE NULLS (value FOR metric_key IN (COLUMNS(* EXCLUDE (period))))
UNION ALL
SELECT 'new_pes_existing_customer_cohort', solution, CAST(date_trunc('month', day) AS DATE), 'month', count(DISTINCT account) FROM late GROUP BY ALL
UNION ALL
SELECT 'pe_churn', solution, CAST(date_trunc('month', exit) AS DATE), 'month', count(DISTINCT account) FROM gone
WHERE enable >= DATE '2020-01-01' AND exit > enable AND exit <= DATE '2026-12-31' GROUP BY ALL"""

GOAL_ATTAINMENT_MONTHLY_SQL = _with(*_ALL_KPI_CTES).rstrip() + """,
actual AS (
  SELECT metric_key, trim(lower(solution)) AS solution, CAST(date_trunc('month', period) AS DATE) AS month, sum(value) AS actual
  FROM (SELECT * FROM k8 UNION ALL SELECT * FROM k20 UNION ALL SELECT * FROM k1 UNION ALL SELECT * FROM k2) GROUP BY ALL),
goal AS (
  SELECT type AS metric_key, trim(lower(finance_bucket)) AS solution, CAST(date_trunc('month', goal_month) AS DATE) AS month, sum(goal_raw) AS goal
  FROM monthly_goals WHERE type IN ('Total Processing Volume', 'Estimated Revenue', 'New Customers', 'New Payment Enabled Accounts') GROUP BY ALL)
SELECT coalesce(a.metric_key, g.metric_key) AS metric_key, coalesce(a.solution, g.solution) AS solution, coalesce(a.month, g.month) AS month, actual, goal,
       CASE WHEN goal <> 0 THEN 100 * CAST(actual AS DOUBLE) / CAST(goal AS DOUBLE) END AS attainment_pct
FROM actual a FULL JOIN goal g ON a.metric_key = g.metric_key AND a.solution IS NOT DISTINCT FROM g.solution AND a.month = g.month"""

MERCHANT_RETENTION_COHORTS_SQL = _with(LATEST).rstrip() + """,
counted AS (
  SELECT client_id, CAST(date_trunc('month', financial_date) AS DATE) AS month, cc_financial_volume AS volume FROM latest
  WHERE payment_method = 'CC' AND cc_financial_successful_count > 0 AND client_id IS NOT NULL AND financial_date IS NOT NULL),
joined AS (SELECT *, min(month) OVER (PARTITION BY client_id) AS cohort_month FROM counted),
grid AS (
  SELECT cohort_month, CAST(n AS INT) AS months_since, (SELECT count(DISTINCT client_id) FROM joined j WHERE j.cohort_month = c.cohort_month) AS cohort_clients
  FROM (SELECT DISTINCT cohort_month FROM joined) c, generate_series(0, 1200) t(n) WHERE n <= date_diff('month', cohort_month, DATE '2026-12-01'))
SELECT *, active_clients / cohort_clients AS retention_rate FROM (
  SELECT g.cohort_month, g.months_since, g.cohort_clients, count(DISTINCT client_id) AS active_clients, coalesce(sum(volume), 0) AS volume
  FROM grid g LEFT JOIN joined j ON j.cohort_month = g.cohort_month AND date_diff('month', j.cohort_month, j.month) = months_since GROUP BY ALL)"""
