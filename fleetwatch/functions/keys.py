"""Drive keys, null-safe matching and the canonical record order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetwatch.schema import DRIVE_KEY, READING_COLUMNS

#: Records that one task sorts at a time, a few hundred bytes each.
PARTITION_ROWS = 500_000


def null_safe_on(left: DataFrame, right: DataFrame, cols) -> Column:
    """Equality on ``cols`` where null matches null.

    Catalyst still plans ``<=>`` as an equi-join key, so hash and sort-merge
    joins stay available.
    """
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def by_drive(df: DataFrame, keys=DRIVE_KEY, rows: int = PARTITION_ROWS) -> DataFrame:
    """``df`` with each drive's records in one partition, of about ``rows`` records.

    What follows by drive sorts whole partitions, so their size must not grow with the
    fleet. A table that the session's shuffle partitions divide finely enough
    stays as it is. Records are counted, so pass a table that is stored.
    """
    wanted = -(-df.count() // rows)
    if wanted <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df
    return df.repartition(wanted, *keys)


def record_order(df: DataFrame, descending: bool = False) -> list[Column]:
    """Order of a drive's records: date, ingested_at, failure, then readings.

    Ascending order puts nulls first; the descending order is its exact
    reverse, so rank 1 descending is the last record ascending.
    """
    cols = ["date", "ingested_at", "failure"] + [c for c in READING_COLUMNS if c in df.columns]
    cols = [c for c in cols if c in df.columns]
    if descending:
        return [F.col(c).desc_nulls_last() for c in cols]
    return [F.col(c).asc_nulls_first() for c in cols]


def drive_window(keys=DRIVE_KEY) -> WindowSpec:
    """Unordered window over all records of a drive."""
    return Window.partitionBy(*keys)


def ordered_drive_window(df: DataFrame, descending: bool = False, keys=DRIVE_KEY) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*record_order(df, descending))
