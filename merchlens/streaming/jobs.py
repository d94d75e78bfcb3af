"""Streaming jobs: current-state ingest of transactions, daily card volume
corrected by re-delivered versions, and daily log-in activity.

Each job reads a landing folder of Parquet files as a stream with a
declared schema and applies every micro-batch with `foreachBatch` to
published tables (see `sources.tables.publish`), so a reader never sees half
a batch. Merging transaction versions gives the same table however often a
batch is applied. Where applying it twice would count twice, the tables know
the batch: its landing folder, its checkpoint and its number. A new checkpoint
reads its folder again from the start, so the counts of that folder, and of no
other, are then built anew. Triggers default to
`availableNow`, which consumes what has landed and stops; a long-running
deployment passes a processing-time trigger instead.

A batch writes the whole table anew, so it takes all files that have landed: the
work then grows with the data, not with the number of files times the data.
`files_per_batch` sets a smaller batch.
"""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlens.operators.transactions import latest_versions
from merchlens.sources.schemas import SCHEMAS
from merchlens.sources.tables import applied_batch, publish, read_published

LOGIN_STATE_SCHEMA = "ubase_company_id bigint, login_date date, user_id bigint, logins bigint, folder string, checkpoint string, batch bigint"
DAILY_LOGIN_SCHEMA = "ubase_company_id bigint, login_date date, logins bigint, users bigint"


def landing_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files landing under `folder` (any depth), as a stream."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", "true")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _run(stream: DataFrame, apply, checkpoint: str, trigger: dict | None) -> None:
    q = (stream.writeStream.foreachBatch(apply)
         .option("checkpointLocation", checkpoint)
         .trigger(**(trigger or {"availableNow": True}))
         .start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def batch_name(landing: str, checkpoint: str, number: int) -> str:
    return f"{crc32(landing.encode()):08x}.{crc32(checkpoint.encode()):08x}.{number}"


def _or_empty(spark: SparkSession, target: str, schema) -> DataFrame:
    df = read_published(spark, target)
    return df if df is not None else spark.createDataFrame([], schema)


# ------------------------------------------------------------ transactions

def merge_latest(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Current state after a batch: per transaction the version with the
    greatest synced_at. Applying the same rows again, in any order or
    split, gives the same table."""
    return latest_versions(current.unionByName(batch), current.columns)


def ingest_transactions(spark: SparkSession, landing: str, target: str, checkpoint: str,
                        files_per_batch: int | None = None, trigger: dict | None = None) -> None:
    """Merge landed transaction versions into the current-state table."""
    schema = SCHEMAS["payment_txns"]

    def apply(batch: DataFrame, batch_id: int) -> None:
        current = _or_empty(spark, target, schema)
        publish(merge_latest(current, batch.select(*schema.names)), target)

    _run(landing_stream(spark, landing, "payment_txns", files_per_batch), apply, checkpoint, trigger)


def card_days(state: DataFrame) -> DataFrame:
    """(account_id, transaction_date, tpv, txn) of the current versions."""
    return (state.where((F.col("payment_method") == "CC") & F.col("account_id").isNotNull()
                        & F.col("financial_date").isNotNull())
            .groupBy("account_id", F.to_date("financial_date").alias("transaction_date"))
            .agg(F.sum("cc_financial_volume").cast("decimal(28,2)").alias("tpv"),
                 F.sum("cc_financial_successful_count").cast("bigint").alias("txn")))


def stream_daily_card_volume(spark: SparkSession, landing: str, state_target: str, daily_target: str,
                             checkpoint: str, files_per_batch: int | None = None, trigger: dict | None = None) -> None:
    """Daily card volume per account and settlement day, kept right as
    corrected versions arrive.

    Each batch updates the current-state table, from which the daily rows are
    then summed, so a version that was replaced no longer counts. If a stop
    came between the two writes, the second one is made up for.
    """
    schema = SCHEMAS["payment_txns"]

    def apply(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(landing, checkpoint, batch_id)
        if applied_batch(spark, daily_target) == name:
            return
        if applied_batch(spark, state_target) != name:
            current = _or_empty(spark, state_target, schema)
            publish(merge_latest(current, batch.select(*schema.names)), state_target, batch=name)
        publish(card_days(read_published(spark, state_target)), daily_target, batch=name)

    _run(landing_stream(spark, landing, "payment_txns", files_per_batch), apply, checkpoint, trigger)


# ------------------------------------------------------------------ log-ins

def login_days(state: DataFrame) -> DataFrame:
    """Log-ins and distinct users per company and day."""
    return state.groupBy("ubase_company_id", "login_date").agg(
        F.sum("logins").cast("bigint").alias("logins"), F.count_distinct("user_id").cast("bigint").alias("users"))


def stream_login_activity(spark: SparkSession, landing: str, state_target: str, daily_target: str,
                          checkpoint: str, files_per_batch: int | None = None, trigger: dict | None = None) -> None:
    """Daily log-ins and distinct users per company.

    State is the log-in count per company, day, user (NULL user kept as its own
    row) and landing folder, with the checkpoint and the number of the batch that
    last changed it. Several folders can feed one target. Each batch adds its
    counts once, drops what an earlier checkpoint counted in its own folder, and
    recomputes the daily rows of the company-days that changed.
    """
    keys = ["ubase_company_id", "login_date"]
    here, now = F.col("folder") == landing, F.col("checkpoint") == checkpoint

    def apply(batch: DataFrame, number: int) -> None:
        state = _or_empty(spark, state_target, LOGIN_STATE_SCHEMA)
        applied = state.where(here & now).agg(F.max("batch")).first()[0]
        if applied is not None and applied >= number:
            # A stop came between the two writes, and what the batch replaced is gone: rebuild all days.
            publish(login_days(state), daily_target)
            return
        counts = (batch.groupBy("ubase_company_id", F.to_date("login_time").alias("login_date"), "user_id")
                  .agg(F.count(F.lit(1)).alias("logins"))
                  .select("*", F.lit(landing).alias("folder"), F.lit(checkpoint).alias("checkpoint"), F.lit(number).cast("bigint").alias("batch")))
        merged = (state.where(~here | now).unionByName(counts).groupBy(*keys, "user_id", "folder", "checkpoint")
                  .agg(F.sum("logins").cast("bigint").alias("logins"), F.max("batch").alias("batch")))
        publish(merged, state_target)
        touched = counts.select(*keys).unionByName(state.where(here & ~now).select(*keys)).distinct()
        fresh = login_days(read_published(spark, state_target).join(touched, keys, "left_semi"))
        kept = _or_empty(spark, daily_target, DAILY_LOGIN_SCHEMA).join(touched, keys, "left_anti")
        publish(kept.unionByName(fresh), daily_target)

    _run(landing_stream(spark, landing, "user_logins", files_per_batch), apply, checkpoint, trigger)
