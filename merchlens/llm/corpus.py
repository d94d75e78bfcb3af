"""Reading the corpus tables and staging results between the steps of a job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlens.sources.tables import fresh_dir, table_path

#: The six characters that end a word, as a regular-expression class.
SPACE = r"[\x20\x09-\x0D]"


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One corpus table (documents, labels, benchmark, pages) under `base`."""
    return spark.read.parquet(table_path(base, name))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once in the shared folder and read it back, so that several
    steps can use it without computing it again, also after an executor is
    lost."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_fold(doc_id: Column, fold: int, folds: int = 5) -> Column:
    """Whether a document belongs to one of the hash folds of the corpus:
    crc32 of its id, written as text, modulo `folds`. A null id counts as
    the empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == fold
