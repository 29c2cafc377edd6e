"""Fleet summaries: daily counts, failure rates per model, drive lifetimes.

Distinct-drive counts first aggregate to one row per (group, drive), which
keeps a null model as a key of its own (``count(DISTINCT a, b)`` would skip
it) and lets the second aggregation run over a much smaller table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.functions.keys import drive_window
from fleetwatch.schema import DRIVE_KEY


def _is_failure():
    return F.coalesce(F.col("failure") == 1, F.lit(False)).cast("int")


def daily_fleet_counts(df: DataFrame, keys=DRIVE_KEY) -> DataFrame:
    """Per date: distinct drives reporting and distinct drives with failure = 1."""
    per_drive = df.groupBy("date", *keys).agg(F.max(_is_failure()).alias("f"))
    return per_drive.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_drives"), F.sum("f").cast("bigint").alias("n_failures")
    )


def failures_by_model(df: DataFrame) -> DataFrame:
    """Per model: drives, failed drives, distinct drive-days and the annualized failure rate."""
    per_drive = df.groupBy("model", "serial_number").agg(
        F.count_distinct("date").alias("dd"), F.max(_is_failure()).alias("f")
    )
    g = per_drive.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_drives"),
        F.sum("f").cast("bigint").alias("n_failed_drives"),
        F.sum("dd").cast("bigint").alias("drive_days"),
    )
    return g.withColumn("annualized_failure_rate", F.lit(36500.0) * F.col("n_failed_drives") / F.col("drive_days"))


def drive_lifetimes(df: DataFrame, keys=DRIVE_KEY) -> DataFrame:
    """One summary row per drive: span, records, distinct dates and failure timing.

    The failure date is a window aggregate over the drive, so the following
    group-by reuses the same partitioning and the table is shuffled once.
    """
    fd = F.min(F.when(F.col("failure") == 1, F.col("date"))).over(drive_window(keys))
    x = df.select(*keys, "date", "failure").withColumn("fd", fd)
    return x.groupBy(*keys).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("date").alias("n_dates"),
        F.min("fd").alias("failure_date"),
        F.coalesce(F.sum(F.when(F.col("date") > F.col("fd"), 1).otherwise(0)), F.lit(0)).cast("bigint").alias("records_after_failure"),
        F.max(_is_failure()).cast("int").alias("failed"),
    )
