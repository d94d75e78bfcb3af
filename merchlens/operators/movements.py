"""Monthly location movements per subsidiary and attribute: checks, the
monthly load, and whole-history replacement by key.

The upload is text as staged: `sub`, `attribute1`, `month` (M/D/YYYY),
`beginning` (must be blank), `new` and `lost` (a count of zero or less).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchlens.functions.columns import blank_to_null, parse_cancel_date

MOVEMENT_SCHEMA = "sub string, attribute1 string, month string, beginning string, new string, lost string"
MOVEMENT_COLUMNS = ["sub", "attribute1", "month", "beginning", "new", "lost"]


def month_date(c: str = "month") -> F.Column:
    """The month text (M/D/YYYY or YYYY-MM-DD) as a date."""
    return parse_cancel_date(F.trim(F.col(c)))


def movement_violations(upload: DataFrame) -> DataFrame:
    """Rows breaking the upload checklist, with one flag per rule."""
    lost = F.expr("try_cast(trim(lost) AS decimal(18,2))")
    flags = upload.select(
        *MOVEMENT_COLUMNS,
        blank_to_null("beginning").isNotNull().alias("has_beginning"),
        F.coalesce(lost > 0, F.lit(False)).alias("positive_lost"),
        blank_to_null("sub").isNull().alias("blank_sub"),
    )
    return flags.filter(F.col("has_beginning") | F.col("positive_lost") | F.col("blank_sub"))


def readable() -> F.Column:
    """Whether the month is a date and each count that is given a number."""
    count = lambda c: blank_to_null(c).isNull() | F.expr(f"try_cast(trim({c}) AS decimal(18,2))").isNotNull()
    return month_date().isNotNull() & count("new") & count("lost")


def split_upload(upload: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of the upload that can be loaded, and the others: those that break
    the checklist, have no month or hold unreadable counts."""
    lost = F.expr("try_cast(trim(lost) AS decimal(18,2))")
    good = F.coalesce(readable() & blank_to_null("beginning").isNull() & blank_to_null("sub").isNotNull()
                      & ~F.coalesce(lost > 0, F.lit(False)), F.lit(False))
    return upload.where(good), upload.where(~good)


def group_key(c: str = "sub") -> F.Column:
    """The key by which rows belong together: case and outer spaces don't count."""
    return blank_to_null(F.lower(F.trim(F.col(c))))


def upload_corrections(upload: DataFrame) -> DataFrame:
    """Edits that mend the two usual mistakes of an upload: a lost count entered
    without its minus sign, and a beginning count, which must stay empty."""
    lost = F.expr("try_cast(trim(lost) AS decimal(18,2))")
    wrong = upload.where(group_key().isNotNull()).select(group_key().alias("key"), F.explode(F.array(
        F.struct(F.lit(1).alias("step"), F.when(lost > 0, "lost").alias("cell"), F.col("lost").alias("found"), F.concat(F.lit("-"), F.trim("lost")).alias("mended")),
        F.struct(F.lit(2).alias("step"), F.when(blank_to_null("beginning").isNotNull(), "beginning").alias("cell"), F.col("beginning").alias("found"),
                 F.lit(None).cast("string").alias("mended")))).alias("edit"))
    return wrong.select("key", "edit.*").where("cell IS NOT NULL").distinct().select(
        "step", "key", F.create_map("cell", "found").alias("matching"), F.create_map("cell", "mended").alias("changes"), F.lit(False).alias("remove"))


def latest_month_loaded(movements: DataFrame) -> DataFrame:
    """Latest month per subsidiary, compared as dates (text order would put
    '9/1/2024' after '12/1/2024')."""
    return (movements.groupBy(group_key().alias("__group"))
            .agg(F.min("sub").alias("sub"), F.max(month_date()).alias("latest_month")).drop("__group"))


def overlapping_groups(target: DataFrame, batch: DataFrame, key: str = "sub") -> DataFrame:
    """Keys present in both the target and the batch, as the target writes them."""
    return (target.groupBy(group_key(key).alias("__group")).agg(F.min(key).alias(key))
            .join(batch.select(group_key(key).alias("__group")).distinct(), "__group", "left_semi").select(key))


def replace_groups(target: DataFrame, batch: DataFrame, key: str = "sub") -> DataFrame:
    """The target with the whole history of every key in the batch replaced by
    the batch's rows. Rows without a key are never replaced."""
    keys = batch.select(group_key(key).alias("__group")).distinct()
    return target.join(keys, group_key(key) == F.col("__group"), "left_anti").unionByName(batch.select(*target.columns))


def replace_months(target: DataFrame, batch: DataFrame) -> DataFrame:
    """The target with the batch's rows in place of those that it holds for the
    same subsidiary, attribute and month, so that loading a batch again
    changes nothing."""
    key = [group_key(), F.coalesce("attribute1", F.lit("")), month_date()]
    names = ["__group", "__attribute", "__month"]
    loaded = batch.select(*[k.alias(n) for k, n in zip(key, names)]).distinct()
    same = (key[0] == F.col(names[0])) & (key[1] == F.col(names[1])) & (key[2] == F.col(names[2]))
    return append_rows(target.join(loaded, same, "left_anti"), batch)


def append_rows(target: DataFrame, rows: DataFrame) -> DataFrame:
    """The target with `rows` appended; columns the rows lack are NULL."""
    return target.unionByName(rows, allowMissingColumns=True).select(*target.columns)
