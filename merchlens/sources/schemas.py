"""Declared schemas of the stored source tables.

Reading with a declared schema keeps a job's types fixed whatever the files
say, and lets the Parquet reader skip schema inference.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampNTZType,
)

_SIMPLE = {
    "string": StringType(), "bigint": LongType(), "int": IntegerType(), "date": DateType(),
    "timestamp_ntz": TimestampNTZType(), "boolean": BooleanType(), "double": DoubleType(),
}


def _type(t: str):
    m = re.fullmatch(r"decimal\((\d+),(\d+)\)", t)
    return DecimalType(int(m.group(1)), int(m.group(2))) if m else _SIMPLE[t]


def _schema(ddl: str) -> StructType:
    """A flat schema from `name type, ...` text (built without a session, so
    the module imports anywhere)."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", ddl.strip()):
        name, typ = part.split()
        fields.append(StructField(name, _type(typ), True))
    return StructType(fields)


MONEY = "decimal(18,2)"

TRACKING = (
    "lead_source_c string, lead_source_description_c string, lead_cookie_c string, "
    "lead_cookie_mta_1_c string, search_engine_c string, keyword_c string, campaign_c string, "
    "referring_site_cookie_c string, channel_c string, partner_name_c string"
)

SCHEMAS: dict[str, StructType] = {
    "merchant_accounts": _schema(
        "id string, name string, ec_crm_id_c string, external_id_c string, industry string, "
        "sub_industry_c string, billing_city string, billing_state string, billing_country string, "
        "finance_bucket string, ec_vertical string, status_1_c string, credit_card_processor string, "
        "mcc_code string, created_date timestamp_ntz, application_completed_on_c timestamp_ntz, "
        "full_payment_product_date_time_c timestamp_ntz, exit_board_date_c timestamp_ntz, "
        "kpi_channel_c string, kpi_channel_2_0_c string, status_2_c string, "
        "self_serve_full_serve_c string, record_type_name_c string, product_c string, "
        "original_reseller_c string, application_id string, " + TRACKING + ", "
        "referring_site_url_mta_1_c string"
    ),
    "payment_txns": _schema(
        "transaction_id bigint, account_id string, client_id bigint, created_on timestamp_ntz, "
        "financial_date timestamp_ntz, payment_method string, card_brand string, "
        "cc_successful_transactions int, cc_financial_successful_count int, "
        f"cc_financial_volume {MONEY}, cc_volume_net {MONEY}, cc_volume_net_original_currency {MONEY}, "
        f"ach_volume_net {MONEY}, ach_volume_net_original_currency {MONEY}, synced_at timestamp_ntz"
    ),
    "software_companies": _schema(
        "coid bigint, isactive string, plan_term string, cancellationdate date, nextbilldate date, "
        "signupdate date, country string, state string, city string, industry string, "
        "currency string, sfdc_account_id string, implementation_status_c string, "
        "graduation_date_c date, purchase_date_c timestamp_ntz"
    ),
    "gateway_links": _schema(
        "id bigint, ubase_company_id bigint, gateway_name string, payfac_id int, created_at timestamp_ntz"
    ),
    "company_payments": _schema(
        "coid bigint, year int, month int, day int, gateway string, payment_type string, "
        f"transaction_count bigint, tpv {MONEY}"
    ),
    "company_days": _schema(
        "ubase_company_id bigint, year int, month int, day int, job_count bigint, "
        f"job_volume {MONEY}, invoice_count bigint, tiv {MONEY}"
    ),
    "user_logins": _schema("ubase_company_id bigint, user_id bigint, login_time timestamp_ntz"),
    "monthly_goals": _schema(
        "unique_id string, goal_month date, description string, type string, finance_bucket string, "
        f"gateway string, goal_raw {MONEY}, goal_rounded {MONEY}, reforecast {MONEY}, budget {MONEY}"
    ),
    "subsidiary_map": _schema("subsidiary_key string, map_ec_revenue_subsidiary string"),
    "revenue_feed": _schema(
        "subsidiary string, unique_id string, netsuite_id string, account_name string, "
        "attribute_1 string, attribute_2 string, cancel_date string, revenue string, key_date string"
    ),
    "staged_files": _schema(
        "file string, line bigint, sub string, attribute1 string, month string, beginning string, new string, lost string, "
        "subsidiary string, unique_identifier string, netsuite_id string, account_name string, attribute2 string, attribute3 string, "
        "product string, cancel_date string, subscription_term_in_months string, revenue string, month_id string, "
        "account_status string, billing_period string, invoice_month string, amount string"),
    "revenue_activity": _schema(f"account_revenue_key string, month date, revenue {MONEY}, count_location bigint, close_month date"),
    "revenue_accounts": _schema(
        "account_revenue_key string, subsidiary_key string, subsidiary_name string, "
        "account_revenue_id string, account_revenue_name string, flag_intercompany string, "
        "has_no_revenue int, month_account_cancel date, month_cancel_software date, "
        "month_last_revenue date, count_location_last_month bigint"
    ),
    "sales_crm_records": _schema(
        "id string, object string, name string, description string, created_date timestamp_ntz, initial_pay_as_you_go_date_c date, "
        f"subscription_type_c string, is_deleted boolean, overall_account_status_c string, next_billing_amount_c {MONEY}, latest_mrr_c {MONEY}, "
        "acquisition_program_c string, product_interest_c string, product_services_c string, lead_source string, sub_lead_source string, "
        "publisher string, is_brand string, utm_medium string, utm_source string, account_id string, sql_date_c date, close_date date, type string, "
        f"stage_name string, is_won boolean, is_closed boolean, owner_id string, amount {MONEY}, utm_campaign_first_c string, "
        "utm_term_first_c string, campaign_id string, sub_loss_reason_c string, active_partnership_c string"),
    "marketing_leads": _schema(
        "id string, name string, email string, owner_id string, created_date timestamp_ntz, "
        "marketing_qualified_date_time_c timestamp_ntz, record_type_name string, "
        "marketo_record_type_c string, lead_source string, last_lead_source_c string, "
        "mkto_2_original_search_engine_c string, keyword_mta_1_c string, duplicate_entry_c boolean, "
        "is_deleted boolean, status string, is_converted boolean, converted_date date, "
        "converted_opportunity_id string, product_interest_c string, acquisition_program_c string, "
        + TRACKING
    ),
}

# The monthly revenue fact and the product revenue fact written by the loaders.
REVENUE_MONTHLY = _schema(
    "subsidiary_key string, subsidiary string, unique_identifier string, netsuite_id string, "
    "account_name string, attribute1 string, attribute2 string, cancel_date date, "
    "revenue decimal(18,6), month_key int, incremental_file_number int, month_last_load date, "
    "billing_frequency string"
)
REVENUE_PRODUCT = _schema(
    "subsidiary_key string, subsidiary string, unique_identifier string, netsuite_id string, "
    "account_name string, attribute1 string, attribute2 string, attribute3 string, product string, "
    "cancel_date date, revenue decimal(18,6), month_key int"
)
REVENUE_PRODUCT_LINES = StructType([*REVENUE_PRODUCT.fields, StructField("billing_frequency", StringType())])
CANCELLATION_LEDGER = _schema(
    "subsidiary_key string, account_revenue_id string, account_revenue_name string, "
    "month_account_cancel_orig date, month_cancel_software date, record_type string, month_added date"
)
REACTIVATION_LEDGER = _schema(
    "subsidiary_key string, account_revenue_id string, account_revenue_id_orig string, "
    "account_revenue_name string, month_account_cancel_orig date, month_cancel_software date, "
    "month_last_revenue_previous date, month_key_first_revenue_reactivated int, month_added date"
)
METRIC_SERIES = _schema(
    "metric_key string, solution string, period date, period_grain string, value decimal(24,6)"
)
