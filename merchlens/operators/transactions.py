"""Current state of the replicated transaction log.

The replicated table holds every delivered version of a transaction (and
exact repeats). Reports read the latest version per `transaction_id`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TXN_KEY = "transaction_id"
TXN_VERSION = "synced_at"


def latest_versions(txns: DataFrame, columns: list[str] | None = None,
                    key: str = TXN_KEY, version: str = TXN_VERSION) -> DataFrame:
    """Latest version of each key: the row with the greatest `version`.

    Rows sharing key and version are copies, so any of them will do. Only
    `columns` (plus key and version) are carried through the shuffle on
    `key`; Spark inserts a per-partition top-1 before the exchange, so
    repeated versions are dropped map-side. No key holds more than its own
    versions, so the shuffle is free of skew.
    """
    wanted = list(columns or txns.columns)
    keep = [c for c in wanted if c not in (key, version)]
    # Output keeps the input's column order (key and version included).
    order = [c for c in txns.columns if c in set(keep) | {key, version}]
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return (
        txns.select(*order)
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )
