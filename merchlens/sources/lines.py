"""Staged files of delimited text without quotes.

Fields are taken by their position in the line, so a quote, a blank or a
renamed header changes nothing. Each row knows where it comes from: the file, the
byte at which the block that was read begins, and its order within the read.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, columns: list[str], delimiter: str = ",", header: bool = True) -> DataFrame:
    """The lines of the files under `path` as text columns.

    A line with more or fewer fields than `columns` keeps its text in `bad_line`,
    and its columns are NULL; for others `bad_line` is NULL. `source` is a struct of
    file, block and row. With `header`, the first line of each file is left out.
    """
    fields = F.split("value", re.escape(delimiter), -1)
    lines = spark.read.text(path).select("value", fields.alias("fields"), F.struct(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row")).alias("source"))
    if header:
        # Only the first row of a file's first block can be its header; there is one such row per file.
        first = lines.where("source.block = 0").groupBy(F.col("source.file").alias("of")).agg(F.min("source.row").alias("first"))
        lines = lines.join(first, (F.col("source.file") == F.col("of")) & (F.col("source.row") == F.col("first")), "left_anti")
    fits = F.size("fields") == len(columns)
    return lines.select(*[F.when(fits, F.col("fields")[k]).alias(c) for k, c in enumerate(columns)], F.when(~fits, F.col("value")).alias("bad_line"), "source")
