"""Fact tables that grow by loads.

A load reads its staged file once. Every row either goes to the fact or, with
the reason, to the table of rejected rows beside it, and the counts of both
must add up to the rows read before the load counts.

Loads only append. Each has a number, under which its rows are stored, and a
record that names its subsidiaries and the month from which it restates them. A
row is current while no later load restates its subsidiary from its month or an
earlier one. So a load writes no more than its own rows, files of earlier loads
stay as they are, and a load without a record, because it stopped half-way, is
not seen. Loading the same file again leaves the same rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from merchlens.sources.tables import _fs, fresh_dir

RECORD = "load string, subsidiary_key string, from_month int"


@dataclass(frozen=True)
class Load:
    """What one load did."""

    number: str
    read: int
    loaded: int
    rejected: int


def records(spark: SparkSession, target: str) -> DataFrame:
    """Which loads restated which subsidiaries, and from which month."""
    path = f"{target}/records"
    fs, folder = _fs(spark, path)
    return spark.read.schema(RECORD).parquet(path) if fs.exists(folder) else spark.createDataFrame([], RECORD)


def counted(rows: DataFrame) -> tuple[DataFrame, Observation]:
    count = Observation()
    return rows.observe(count, F.count(F.lit(1)).alias("rows")), count


def load_file(staged: DataFrame, check: Callable[[DataFrame], DataFrame], columns: list[str | Column], target: str, from_month: int) -> Load:
    """Load one staged file into the fact at `target`, restating its
    subsidiaries from `from_month` on.

    `check` adds to the staged rows the parsed values, a `subsidiary_key`, a
    `month_key` and a `reason`, null for rows that load; `columns` is the shape of
    the fact. Rejected rows keep their text as staged.
    """
    spark = staged.sparkSession
    last = records(spark, target).agg(F.max("load")).first()[0]
    number = f"{int(last[:8]) + 1 if last else 1:08d}-{uuid.uuid4().hex[:8]}"
    rows, read = counted(staged.select(F.struct("*").alias("staged"), "*"))
    path = fresh_dir(spark, "checked-file")
    check(rows).write.parquet(path)
    rows = spark.read.parquet(path)

    good, loaded = counted(rows.where("reason IS NULL").select(*columns))
    good.write.parquet(f"{target}/rows/load={number}")
    bad, rejected = counted(rows.where("reason IS NOT NULL").select("staged.*", "reason"))
    bad.write.parquet(f"{target}/rejected/load={number}")
    done = Load(number, *(count.get["rows"] for count in (read, loaded, rejected)))
    if done.read != done.loaded + done.rejected:
        raise RuntimeError(f"{done.read} rows read, but {done.loaded} loaded and {done.rejected} rejected")
    restated = rows.where("reason IS NULL").select(F.lit(number).alias("load"), "subsidiary_key", F.lit(from_month).alias("from_month")).distinct()
    restated.coalesce(1).write.mode("append").parquet(f"{target}/records")  # a row per subsidiary
    return done


def stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of all loads with the number of their load."""
    return spark.read.schema(StructType([*schema.fields, StructField("load", StringType())])).parquet(path)


def current_rows(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The rows of the fact that no later load has restated."""
    later = Window.partitionBy("subsidiary_key").orderBy("load").rowsBetween(1, Window.unboundedFollowing)
    valid = (records(spark, target).withColumn("until", F.min("from_month").over(later))
             .where("until IS NULL OR until > from_month").select("load", F.col("subsidiary_key").alias("of"), "until"))
    # One record per load and subsidiary. The join also spares Spark the files of loads that are wholly restated.
    rows = stored(spark, f"{target}/rows", schema).join(F.broadcast(valid), "load")
    return rows.where((F.col("subsidiary_key") == F.col("of")) & (F.col("until").isNull() | (F.col("month_key") < F.col("until")))).select(*schema.names)


def rows_of(spark: SparkSession, target: str, schema: StructType, load: Load) -> DataFrame:
    """What one load wrote."""
    return spark.read.schema(schema).parquet(f"{target}/rows/load={load.number}")


def rejected_rows(spark: SparkSession, target: str, load: Load) -> DataFrame:
    """What one load rejected: the rows as staged, each with its reason."""
    return spark.read.parquet(f"{target}/rejected/load={load.number}")
