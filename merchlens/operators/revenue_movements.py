"""Monthly recurring-revenue movements per subsidiary: billed customers,
revenue, and customers gained and lost from one month to the next.

A customer is billed in a month when its loaded rows for that month sum
to more than 0. It is new in a month it is billed but was not billed the
month before, and lost in the month after its last billed month of a run,
unless that month lies past the subsidiary's last loaded month. The
per-customer window holds only that customer's months, so no group grows
with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchlens.functions.columns import month_key_to_date


def revenue_movements(rows: DataFrame) -> DataFrame:
    """(subsidiary_key, month, customers, mrr, new_customers, lost_customers)
    from loaded revenue rows (subsidiary_key, unique_identifier, month_key, revenue)."""
    billed = (rows.groupBy("subsidiary_key", "unique_identifier", month_key_to_date("month_key").alias("month"))
              .agg(F.sum("revenue").alias("mrr"))
              .where(F.col("mrr") > 0))
    w = Window.partitionBy("subsidiary_key", "unique_identifier").orderBy("month")
    runs = (billed.withColumn("prev", F.lag("month").over(w))
            .withColumn("next", F.lead("month").over(w)))
    new = F.col("prev").isNull() | (F.col("prev") != F.add_months("month", -1))
    ends = F.col("next").isNull() | (F.col("next") != F.add_months("month", 1))
    last = billed.groupBy("subsidiary_key").agg(F.max("month").alias("last_month"))
    here = runs.select("subsidiary_key", "month", F.lit(1).alias("c"), "mrr",
                       new.cast("int").alias("n"), F.lit(0).alias("l"))
    gone = (runs.where(ends).join(last, "subsidiary_key")
            .where(F.add_months("month", 1) <= F.col("last_month"))
            .select("subsidiary_key", F.add_months("month", 1).alias("month"), F.lit(0).alias("c"),
                    F.lit(None).cast(billed.schema["mrr"].dataType).alias("mrr"),
                    F.lit(0).alias("n"), F.lit(1).alias("l")))
    return (here.unionByName(gone).groupBy("subsidiary_key", "month")
            .agg(F.sum("c").cast("bigint").alias("customers"),
                 F.coalesce(F.sum("mrr"), F.lit(0)).cast("decimal(28,6)").alias("mrr"),
                 F.sum("n").cast("bigint").alias("new_customers"),
                 F.sum("l").cast("bigint").alias("lost_customers")))
