"""Column-level building blocks.

All helpers return Column expressions made of Spark built-ins, so they stay
inside whole-stage code generation; none of them needs a Python worker.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VALUE_TYPE = "decimal(24,6)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """Empty or all-blank text becomes NULL; other text is kept as written."""
    c = col(c)
    return F.when(F.trim(c) == "", F.lit(None).cast("string")).otherwise(c)


def lower_key(c: str | Column) -> Column:
    """Lower-cased text, spaces kept: the reporting key of a solution."""
    return F.lower(col(c))


def squash_key(c: str | Column) -> Column:
    """Lower-cased text with every space removed: the subsidiary match key."""
    return F.regexp_replace(F.lower(col(c)), r"\s", "")


def to_local(c: str | Column, tz: str) -> Column:
    """A UTC wall-clock timestamp shown as wall time in `tz`."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), col(c))


def safe_make_date(y: str | Column, m: str | Column, d: str | Column) -> Column:
    """Date from year, month and day; NULL when they form no calendar date."""
    y, m, d = col(y), col(m), col(d)
    first = F.make_date(y, m, F.lit(1))
    return F.when(
        y.between(1, 9999) & m.between(1, 12) & d.between(1, 31),
        F.when(d <= F.dayofmonth(F.last_day(first)), F.make_date(y, m, d)),
    )


def round_div(num: Column, den: Column, digits: int, scale: int = 8) -> Column:
    """Exact `num / den` rounded half away from zero to `digits` places.

    Both operands must have at most `scale` decimals. They are turned into
    integers and divided with integer division, so no intermediate rounding
    can move a result across a half. NULL when `den` is NULL or 0.
    """
    factor = F.lit(10**scale).cast("decimal(20,0)")
    n = (num.cast(f"decimal(38,{scale})") * factor).cast("decimal(38,0)")
    d = (den.cast(f"decimal(38,{scale})") * factor).cast("decimal(38,0)")
    two = F.lit(2).cast("decimal(1,0)")
    shift = F.lit(10**digits).cast("decimal(20,0)")
    q = F.call_function("div", two * F.abs(n) * shift + F.abs(d), two * F.abs(d))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    out = signed.cast("decimal(38,0)") / shift
    return F.when(d != 0, out.cast(VALUE_TYPE))


def parse_month_key(c: str | Column) -> Column:
    """Integer YYYYMM01 from `YYYYMM`, `YYYY-MM` or `M/D/YYYY` text; NULL otherwise."""
    t = F.trim(col(c))
    d = F.coalesce(
        F.when(t.rlike(r"^\d{6}$"), F.try_to_date(t, "yyyyMM")),
        F.when(t.rlike(r"^\d{4}-\d{1,2}$"), F.try_to_date(t, "yyyy-M")),
        F.when(t.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_date(t, "M/d/yyyy")),
    )
    return (F.year(d) * 10000 + F.month(d) * 100 + 1).cast("int")


def parse_cancel_date(c: str | Column) -> Column:
    """Date from `M/D/YYYY` or `YYYY-MM-DD` text with a four-digit year."""
    t = col(c)
    return F.coalesce(
        F.when(t.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_date(t, "M/d/yyyy")),
        F.when(t.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$"), F.try_to_date(t, "yyyy-M-d")),
    )


def parse_serial_date(c: str | Column) -> Column:
    """Date from a spreadsheet's serial number of five digits, which counts the
    days from 30 December 1899."""
    t = F.trim(col(c))
    return F.when(t.rlike(r"^\d{5}$"), F.date_add(F.lit(dt.date(1899, 12, 30)), t.try_cast("int")))


def is_nat(c: str | Column) -> Column:
    return F.lower(col(c)) == "nat"


def month_key_to_date(c: str | Column) -> Column:
    k = col(c)
    return F.make_date((k / 10000).cast("int"), ((k / 100) % 100).cast("int"), F.lit(1))


def date_to_month_key(c: str | Column) -> Column:
    d = col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + 1).cast("int")


def calendar_days(spark: SparkSession, start: dt.date, end: dt.date, max_days: int,
                  name: str = "day") -> DataFrame:
    """One row per day from `start` to `end` inclusive, marked for broadcast.

    The row count is known before running (end - start + 1) and is checked
    against `max_days`, so the broadcast never grows with the fact tables.
    """
    n = (end - start).days + 1
    if n > max_days:
        raise ValueError(f"calendar of {n} days exceeds the limit of {max_days}")
    if n <= 0:
        return spark.range(0).select(F.lit(None).cast("date").alias(name)).limit(0)
    days = spark.range(n).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias(name)
    )
    return F.broadcast(days)


def day_sequence(start: dt.date, end: dt.date, max_days: int) -> Column:
    """Array of the days from `start` to `end`, to be exploded per row.

    Its length is known before running and is checked against `max_days`,
    so the rows it adds to each input row are bounded by the calendar.
    """
    n = (end - start).days + 1
    if n > max_days:
        raise ValueError(f"calendar of {n} days exceeds the limit of {max_days}")
    return F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY")))


def metric_rows(df: DataFrame, metric_key: str, solution: str | Column, period: str | Column,
                value: str | Column) -> DataFrame:
    """The five columns of the long metric table."""
    return df.select(
        F.lit(metric_key).alias("metric_key"),
        col(solution).cast("string").alias("solution"),
        col(period).cast("date").alias("period"),
        F.lit("day").alias("period_grain"),
        col(value).cast(VALUE_TYPE).alias("value"),
    )
