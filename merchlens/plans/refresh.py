"""Truncate-and-reload of tables produced outside Spark (for example the
gross-margin and acquisition-cost tables of the lifetime-value scripts):
each file is read as comma-separated text with a header line, empty fields
as NULL and malformed lines kept aside, and replaces its table whole."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from merchlens.sources.tables import publish, read_staged_text

def refresh_tables(spark: SparkSession, files: dict[str, tuple[str, StructType]], root: str) -> dict:
    """Replace each table `root/<name>` by the file given for it.

    `files` maps a table name to (path, schema). Returns per table the new
    version and the number of rejected lines (written to `<name>_rejected`).
    """
    out = {}
    for name, (path, schema) in files.items():
        rows, rejected = read_staged_text(spark, path, schema, options={"emptyValue": None,
                                                                          "nullValue": ""})
        version = publish(rows, f"{root}/{name}")
        publish(rejected, f"{root}/{name}_rejected")
        out[name] = {"version": version, "rejected": rejected.count()}
    return out
