"""Corrective edits of a table of text columns.

Edits are rows of a table themselves, so that they can be reviewed, stored and
applied again: `step` (their order), `key` (the group of rows they concern),
`matching` (column values that a row must have), `changes` (new values) and
`remove`. Each row of the edited table folds the edits of its group in order, so
a later edit sees what an earlier one has changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDIT_SCHEMA = "step int, key string, matching map<string, string>, changes map<string, string>, remove boolean"


def patch_rows(rows: DataFrame, edits: DataFrame, key: Column) -> DataFrame:
    """`rows` after all edits of their `key`, with a column `removed`.

    A column that `matching` doesn't name may have any value, and a NULL in it
    matches only NULL. An edit without `changes` changes nothing; a removed row
    takes no further edit. The edits of a group are gathered, not its rows, and
    rows of groups without edits pass as they are.
    """
    columns = rows.columns
    steps = edits.groupBy(F.col("key").alias("__key")).agg(F.array_sort(F.collect_list(F.struct(
        "step", F.map_entries("matching").alias("matching"), F.map_entries("changes").alias("changes"),
        F.coalesce("remove", F.lit(False)).alias("remove")))).alias("__edits"))

    def apply(row: Column, edit: Column) -> Column:
        fits = ~row.removed & F.forall(F.coalesce(edit.matching, F.array()), lambda m: F.element_at(row.cells, m.key).eqNullSafe(m.value))
        changed = F.transform_values(row.cells, lambda c, v: F.coalesce(
            F.get(F.filter(edit.changes, lambda new: new.key == c), F.lit(0)), F.struct(c.alias("key"), v.alias("value"))).value)
        return F.when(fits, F.struct(changed.alias("cells"), edit.remove.alias("removed"))).otherwise(row)

    cells = F.create_map(*[x for c in columns for x in (F.lit(c), F.col(c))])
    start = F.struct(cells.alias("cells"), F.lit(False).alias("removed"))
    edited = rows.join(steps, key == F.col("__key"), "left").withColumn("__row", F.when(F.col("__edits").isNotNull(), F.aggregate("__edits", start, apply)))
    untouched = F.col("__row").isNull()
    return edited.select(*[F.when(untouched, F.col(c)).otherwise(F.element_at("__row.cells", F.lit(c))).alias(c) for c in columns],
                         F.coalesce("__row.removed", F.lit(False)).alias("removed"))


def delete_rows(rows: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """The rows that stay and those where `condition` is true, to be kept for a
    restore; rows where it is NULL stay."""
    hit = F.coalesce(condition, F.lit(False))
    return rows.where(~hit), rows.where(hit)
