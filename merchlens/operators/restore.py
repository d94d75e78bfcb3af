"""Restoring a slice of a table from its backup after a faulty edit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def restore_slice(live: DataFrame, backup: DataFrame, inside: Column) -> DataFrame:
    """The live rows outside the slice plus the backup rows inside it.

    `inside` is the slice condition; a row where it is NULL is outside.
    The backup is filtered by it before anything else, so the Parquet scan
    of the backup reads only the slice. Restoring twice gives the same
    table.
    """
    inside = F.coalesce(inside, F.lit(False))
    return live.filter(~inside).unionByName(backup.filter(inside).select(*live.columns))
