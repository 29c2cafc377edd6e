"""Drive status, cohorts and cohort membership.

A drive's label is its maximum failure flag. Cohorts are the failed (1) and
good (0) drives; any other label is in neither.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.functions.keys import drive_window, null_safe_on
from fleetwatch.schema import DRIVE_KEY

FAILED, GOOD = 1, 0


def drive_status(df: DataFrame, keys=DRIVE_KEY) -> DataFrame:
    """One row per drive: its keys and ``label``, the maximum failure (nulls as 0)."""
    return df.groupBy(*keys).agg(F.max(F.coalesce(F.col("failure"), F.lit(0))).cast("int").alias("label"))


def cohort(status: DataFrame, label: int, keys=DRIVE_KEY) -> DataFrame:
    """Keys of the drives whose label equals ``label``."""
    return status.filter(F.col("label") == label).select(*keys)


def cohort_keys(df: DataFrame, keys=DRIVE_KEY) -> DataFrame:
    """Keys of every cohort drive with ``cohort`` 'failed' or 'good'."""
    return (
        drive_status(df, keys)
        .filter(F.col("label").isin(FAILED, GOOD))
        .select(*keys, F.when(F.col("label") == FAILED, "failed").otherwise("good").alias("cohort"))
    )


def distinct_drives(df: DataFrame, keys=DRIVE_KEY) -> DataFrame:
    return df.select(*keys).distinct()


def rows_in(df: DataFrame, keys_df: DataFrame, keys=DRIVE_KEY) -> DataFrame:
    """Rows of ``df`` whose drive is in ``keys_df``: a null-safe left semi join.

    No broadcast hint: cohorts grow with the fleet, so AQE chooses between a
    broadcast and a shuffled join from the runtime size.
    """
    return df.join(keys_df, null_safe_on(df, keys_df, keys), "left_semi")


def with_drive_label(df: DataFrame, keys=DRIVE_KEY, col: str = "drive_label") -> DataFrame:
    """Attach each row's drive label as a window aggregate, without a join."""
    return df.withColumn(col, F.max(F.coalesce(F.col("failure"), F.lit(0))).over(drive_window(keys)).cast("int"))


def failed_drive_rows(df: DataFrame, keys=DRIVE_KEY) -> DataFrame:
    """Every record of failed drives, before and after the failure.

    Equivalent to ``rows_in(df, cohort(drive_status(df), 1))``, but the label
    comes from a window over the drive, so the table is shuffled once.
    """
    return with_drive_label(df, keys, "__label").filter(F.col("__label") == FAILED).drop("__label")
