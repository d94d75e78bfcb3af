"""Location movements (new and lost locations per subsidiary, attribute and
month): the checks of an upload, its load into the published movements table,
and whole-history replacement by subsidiary.

The staged files hold the movements loaded so far and the next upload. Without
a `target`, a load starts from a new table with the movements so far.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlens.operators import movements as mv
from merchlens.operators.edits import EDIT_SCHEMA, delete_rows, patch_rows
from merchlens.sources.tables import Tables, fresh_dir, publish, read_published, read_published_or_empty


def staged_movements(spark: SparkSession, base: str, file: str) -> DataFrame:
    """The movement rows of one staged file."""
    return Tables(spark, base).staged_files.where(F.col("file") == file).select(*mv.MOVEMENT_COLUMNS)


def loaded_so_far(spark: SparkSession, base: str) -> DataFrame:
    return staged_movements(spark, base, "movements")


def next_upload(spark: SparkSession, base: str) -> DataFrame:
    return staged_movements(spark, base, "movements upload")


def load_movements(spark: SparkSession, batch: DataFrame, target: str, edits: DataFrame | None = None) -> DataFrame:
    """Back the movements table up, load the batch, and return the table.

    `edits` correct the batch first. Months that are loaded already are replaced.
    Rows that can't be loaded, or that an edit removes, are kept in
    `<target>_rejected`, to be corrected and uploaded again. A column that the
    batch lacks is NULL."""
    current = read_published_or_empty(spark, target, mv.MOVEMENT_SCHEMA)
    publish(current, f"{target}_backup")
    whole = batch.select(*[F.col(c) if c in batch.columns else F.lit(None).cast("string").alias(c)
                           for c in mv.MOVEMENT_COLUMNS])
    if edits is None:
        edits = spark.createDataFrame([], EDIT_SCHEMA)
    edited = patch_rows(whole, edits, mv.group_key())
    good, bad = mv.split_upload(edited.where("NOT removed").drop("removed"))
    publish(bad.unionByName(edited.where("removed").drop("removed")), f"{target}_rejected")
    publish(mv.replace_months(current, good), target)
    return read_published(spark, target)


def remove_movements(spark: SparkSession, condition: Column, target: str) -> DataFrame:
    """Take the rows where `condition` is true out of the table. They are kept in
    `<target>_removed` until the next removal."""
    kept, removed = delete_rows(read_published(spark, target), condition)
    publish(removed, f"{target}_removed")
    publish(kept, target)
    return read_published(spark, target)


def restore_movements(spark: SparkSession, target: str) -> DataFrame:
    """Put the rows of the last removal back, once."""
    removed = read_published_or_empty(spark, f"{target}_removed", mv.MOVEMENT_SCHEMA)
    publish(mv.append_rows(read_published(spark, target), removed), target)
    publish(removed.limit(0), f"{target}_removed")
    return read_published(spark, target)


def replace_movement_history(spark: SparkSession, batch: DataFrame, target: str) -> DataFrame:
    """Back the table up and replace the whole history of each subsidiary
    in the batch (kept for restatements of past months)."""
    current = read_published_or_empty(spark, target, mv.MOVEMENT_SCHEMA)
    publish(current, f"{target}_backup")
    good, bad = mv.split_upload(batch)
    publish(bad, f"{target}_rejected")
    publish(mv.replace_groups(current, good), target)
    return read_published(spark, target)


def _table(spark: SparkSession, base: str, target: str | None) -> str:
    if target is None:
        target = fresh_dir(spark, "movements") + "/movements"
        publish(loaded_so_far(spark, base), target)
    return target


def location_movements_load(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Load the staged upload, its usual mistakes corrected, and return the
    movements table."""
    upload = next_upload(spark, base)
    return load_movements(spark, upload, _table(spark, base, target), mv.upload_corrections(upload))


def replace_groups(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Replace the history of the upload's subsidiaries and return the table."""
    return replace_movement_history(spark, next_upload(spark, base), _table(spark, base, target))


def movement_violations(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the staged upload that break the checklist."""
    return mv.movement_violations(next_upload(spark, base))


def latest_month_loaded(spark: SparkSession, base: str) -> DataFrame:
    """Latest month loaded so far per subsidiary."""
    return mv.latest_month_loaded(loaded_so_far(spark, base))


def overlapping_groups(spark: SparkSession, base: str) -> DataFrame:
    """Subsidiaries of the staged upload that have rows already."""
    return mv.overlapping_groups(loaded_so_far(spark, base), next_upload(spark, base))
