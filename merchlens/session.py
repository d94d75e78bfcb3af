"""Session settings the jobs are written for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job expects: UTC wall clock (stored timestamps are UTC
# without zone), adaptive execution for runtime join choice, partition
# coalescing and skew splitting, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ui.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def cluster_conf(executors: int, cores_per_executor: int) -> dict[str, str]:
    """Settings for a cluster run over large inputs.

    Shuffles start at three partitions per core, and adaptive execution
    coalesces them toward 256 MB each, so a stage neither runs a few huge
    tasks nor thousands of tiny ones; skewed partitions (a hot account or
    client) over five times the median and 512 MB are split. Scan splits
    of 256 MB keep Parquet tasks to a size an executor core holds.
    """
    cores = executors * cores_per_executor
    return {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(3 * cores),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
        "spark.sql.files.maxPartitionBytes": "256m",
        # Broadcasts are chosen by size at run time; the fixed-size inputs
        # (maps, calendars, batch keys) are far below this.
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    }


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "merchlens") -> SparkSession:
    """A local session for development and tests."""
    b = (
        SparkSession.builder.master(f"local[{cores}]").appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    return b.getOrCreate()
