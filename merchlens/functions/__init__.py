"""Column expressions shared by the operators (all JVM-side built-ins)."""

from merchlens.functions.columns import (
    blank_to_null,
    calendar_days,
    lower_key,
    metric_rows,
    parse_cancel_date,
    parse_month_key,
    round_div,
    safe_make_date,
    squash_key,
    to_local,
)

__all__ = [
    "blank_to_null", "calendar_days", "lower_key", "metric_rows", "parse_cancel_date",
    "parse_month_key", "round_div", "safe_make_date", "squash_key", "to_local",
]
