"""Repeatable splits and samples driven by seeded digests (see ``functions.hashing``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.functions.hashing import digest, uniform
from fleetwatch.operators.cohorts import FAILED, GOOD, drive_status
from fleetwatch.schema import DRIVE_KEY

DEFAULT_SEED = 42


def part_of(seed: int = DEFAULT_SEED, train_fraction: float = 0.7, keys=DRIVE_KEY) -> Column:
    """'train' when the drive's draw is below ``train_fraction``, else 'test'.

    A row-level expression of the drive key, so any row can be placed
    without joining to a table of drives.
    """
    return F.when(uniform(seed, *keys) < train_fraction, "train").otherwise("test")


def split_drives(df: DataFrame, train_fraction: float = 0.7, seed: int = DEFAULT_SEED, keys=DRIVE_KEY) -> DataFrame:
    """Cohort drives with ``label`` and ``part``; the split is by drive within each class."""
    return (
        drive_status(df, keys)
        .filter(F.col("label").isin(FAILED, GOOD))
        .select(*keys, "label", part_of(seed, train_fraction, keys).alias("part"))
    )


def sample_rank(seed: int = DEFAULT_SEED, keys=DRIVE_KEY) -> Column:
    """Each row's position in its drive's seeded random order."""
    h = digest(seed, *keys, "date")
    w = Window.partitionBy(*keys).orderBy(h, F.col("date"), F.col("ingested_at"))
    return F.row_number().over(w)


def sample_per_drive(df: DataFrame, k: int = 4, seed: int = DEFAULT_SEED, keys=DRIVE_KEY) -> DataFrame:
    """Up to ``k`` records per drive, uniformly without replacement, repeatably."""
    return df.withColumn("__r", sample_rank(seed, keys)).filter(F.col("__r") <= k).drop("__r")


def sample_fraction(df: DataFrame, fraction: float, seed: int = DEFAULT_SEED, cols=("day", "serial_number", "model", "date")) -> DataFrame:
    """Bernoulli sample: keep a row when its draw over ``cols`` is below ``fraction``."""
    if fraction >= 1.0:
        return df
    return df.filter(uniform(seed, *cols) < fraction)
