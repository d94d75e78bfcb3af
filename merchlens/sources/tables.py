"""Reading source tables and publishing result tables.

Sources are Parquet files named after the table under one base path. Results
are published as versioned Parquet directories, and readers take the newest
complete one, so they see either the old or the new table, never a half-written
one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from merchlens.sources.schemas import SCHEMAS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One source table under `base`, read with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy access to the source tables under one base path."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)


# ---------------------------------------------------------------- workspace

def workspace(spark: SparkSession) -> str:
    """The shared folder for written tables, checkpoints and stream state.

    It is the cluster's `spark.checkpoint.dir`. A local session without one
    gets a fresh private folder, so tests and single-machine runs work; a
    cluster session without one is refused rather than writing to a
    machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        import tempfile

        root = tempfile.mkdtemp(prefix="merchlens-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root + "/rdd-checkpoints")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new folder in the workspace for one run's tables.

    Jobs that merge into or append to an existing table take that table as
    an argument; called without one, they start from a new, empty table
    here, so a run never picks up what another run (or another dataset)
    left in a shared default location.
    """
    return f"{workspace(spark)}/runs/{name}-{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def current_version(spark: SparkSession, target: str) -> str | None:
    """Name of the newest complete version of a published table. Spark marks a
    folder as complete in one step when the write is committed, so there is no
    moment without a readable version, and an interrupted write is passed over."""
    fs, folder = _fs(spark, target)
    if not fs.exists(folder):
        return None
    names = sorted((s.getPath().getName() for s in fs.listStatus(folder) if s.getPath().getName().startswith("v")), reverse=True)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return next((n for n in names if fs.exists(path(f"{target}/{n}/_SUCCESS"))), None)


def publish(df: DataFrame, target: str, partition_by: list[str] | None = None, batch: str = "") -> str:
    """Write `df` as the next version of the table at `target`.

    Earlier versions stay, so a reader of one finishes its read. A streaming
    batch passes its name, which becomes part of the version's, so that data
    and batch are committed together.
    """
    spark = df.sparkSession
    last = current_version(spark, target)
    number = int(last[1:13]) + 1 if last else 0
    version = f"v{number:012d}-{batch}-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{target}/{version}")
    return version


def applied_batch(spark: SparkSession, target: str) -> str | None:
    """The streaming batch with which the published table was last written."""
    version = current_version(spark, target)
    return version.split("-")[1] if version else None


def read_published(spark: SparkSession, target: str, schema=None) -> DataFrame | None:
    """The current version of a published table, or None if there is none."""
    version = current_version(spark, target)
    if version is None:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{target}/{version}")


def read_published_or_empty(spark: SparkSession, target: str, schema) -> DataFrame:
    df = read_published(spark, target, schema)
    return df if df is not None else spark.createDataFrame([], schema)


def read_staged_text(spark: SparkSession, path: str, schema, fmt: str = "csv",
                     options: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """Read a staged file with an all-text schema.

    Returns (rows, rejected): for delimited text, lines that do not fit the
    schema are kept whole in `rejected` (column `line`) instead of failing
    the load or being dropped silently. Parquet files have no such lines.
    """
    from pyspark.sql import functions as F
    from pyspark.sql.types import StringType, StructField, StructType

    if fmt == "parquet":
        rows = spark.read.schema(schema).parquet(path)
        return rows, spark.createDataFrame([], "line string")
    with_bad = StructType(list(schema.fields) + [StructField("_corrupt", StringType())])
    reader = (spark.read.schema(with_bad).option("header", "true")
              .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt"))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    # Spark refuses a query that reads only the corrupt-record column of a
    # raw file, so the parsed rows are persisted (recomputable from the file
    # if an executor is lost) and both outputs are taken from them.
    from pyspark import StorageLevel

    # The load tag makes each read its own cached plan, so reading a file
    # again after it changed never returns the rows cached for the old one.
    tag = uuid.uuid4().hex
    raw = reader.csv(path).withColumn("_load", F.lit(tag)).persist(StorageLevel.MEMORY_AND_DISK)
    rows = raw.filter(F.col("_corrupt").isNull()).drop("_corrupt", "_load")
    rejected = raw.filter(F.col("_corrupt").isNotNull()).select(F.col("_corrupt").alias("line"))
    return rows, rejected
