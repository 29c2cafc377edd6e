"""Calendar, trailing and forward windows, and the labels drawn from them.

The walk-forward study evaluates every day at once: ``day`` is a column, not a
driver loop. A row joins the trailing windows of the ``days`` report dates
after it through a bounded explode (at most ``days`` copies per row) and a semi
join to the calendar, instead of a range join that would plan as a nested loop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.schema import DRIVE_KEY


def _as_date(day):
    if isinstance(day, str):
        return F.to_date(F.lit(day))
    if isinstance(day, dt.date):
        return F.lit(day)
    return day


def calendar(df: DataFrame) -> DataFrame:
    """Distinct report dates as ``day``, ascending."""
    return df.select(F.col("date").alias("day")).distinct().orderBy("day")


def trailing_window(df: DataFrame, day, days: int = 7) -> DataFrame:
    """Rows with ``day - days <= date < day``; the day itself is excluded."""
    d = _as_date(day)
    return df.filter((F.col("date") >= F.date_sub(d, days)) & (F.col("date") < d))


def forward_window(df: DataFrame, day, days: int = 7, keys=DRIVE_KEY) -> DataFrame:
    """Key, date and failure of rows with ``day <= date <= day + days``."""
    d = _as_date(day)
    return df.filter(F.col("date").between(d, F.date_add(d, days))).select(*keys, "date", "failure")


def snapshot(df: DataFrame, day) -> DataFrame:
    """The rows of one date."""
    return df.filter(F.col("date") == _as_date(day))


def eligible_days(df: DataFrame, days: int = 7) -> DataFrame:
    """Report dates with at least one row in the ``days`` dates before them.

    Since dates come from the data, the day itself always has rows, so only
    the trailing window needs a test. The calendar holds one row per date, so
    its unpartitioned window is bounded by the reporting span.
    """
    cal = df.select(F.col("date").alias("day")).distinct()
    prev = F.lag("day").over(Window.orderBy("day"))
    return cal.withColumn("__prev", prev).filter(F.datediff("day", "__prev") <= days).select("day")


def expand_windows(df: DataFrame, days: int = 7, cols=None) -> DataFrame:
    """Pair each report date ``day`` with every row of its trailing window.

    A row dated ``t`` lies in the windows of days ``t+1 .. t+days``; those
    that are report dates are kept. The calendar has one row per date (its
    size is bounded by the reporting span, not the fleet), so it is broadcast.
    """
    cols = cols or list(df.columns)
    cal = F.broadcast(df.select(F.col("date").alias("day")).distinct())
    exploded = df.select(
        F.explode(F.sequence(F.date_add("date", 1), F.date_add("date", days))).alias("day"), *cols
    )
    return exploded.join(cal, "day", "left_semi")


def trailing_labels(windows: DataFrame, keys=DRIVE_KEY) -> DataFrame:
    """Per day and drive in that day's window: the maximum failure in the window.

    A drive failing on or after the day is 0: training labels never look forward.
    """
    return windows.groupBy("day", *keys).agg(
        F.max(F.coalesce(F.col("failure"), F.lit(0))).cast("int").alias("label")
    )


def with_trailing_label(windows: DataFrame, keys=DRIVE_KEY, col: str = "label") -> DataFrame:
    """Each window row with its drive's trailing label, as a window aggregate."""
    w = Window.partitionBy("day", *keys)
    return windows.withColumn(col, F.max(F.coalesce(F.col("failure"), F.lit(0))).over(w).cast("int"))


def horizon_labels(df: DataFrame, days: int = 7, keys=DRIVE_KEY, col: str = "label") -> DataFrame:
    """Label each row by the drive's maximum failure from its date to ``date + days``.

    A range frame over ``unix_date`` keeps this a window over the drive: no
    self join, and it shares the drive partitioning of ``first_differences``.
    """
    w = Window.partitionBy(*keys).orderBy(F.unix_date("date")).rangeBetween(0, days)
    return df.withColumn(col, F.max(F.coalesce(F.col("failure"), F.lit(0))).over(w).cast("int"))


def failing_dates(df: DataFrame, days: int = 7, keys=DRIVE_KEY) -> DataFrame:
    """Each drive's dates from ``days`` before a failure to the failure itself, once each.

    These are the dates whose records :func:`horizon_labels` labels 1. Only failures are
    read for them, so the table is small next to the reports.
    """
    failures = df.filter(F.col("failure") == 1).select(*keys, F.col("date").alias("__failed"))
    return failures.select(*keys, F.explode(F.sequence(F.date_sub("__failed", days), F.col("__failed"))).alias("date")).distinct()


def class_counts(windows: DataFrame, keys=DRIVE_KEY) -> DataFrame:
    """Per day: window rows of drives labelled 1 and of drives labelled 0.

    Aggregates per (day, drive) first, so the second aggregation sees one row
    per drive in the window rather than every row.
    """
    per_drive = windows.groupBy("day", *keys).agg(
        F.max(F.coalesce(F.col("failure"), F.lit(0))).alias("label"), F.count(F.lit(1)).alias("n")
    )
    return per_drive.groupBy("day").agg(
        F.coalesce(F.sum(F.when(F.col("label") == 1, F.col("n"))), F.lit(0)).cast("bigint").alias("n_failed_rows"),
        F.coalesce(F.sum(F.when(F.col("label") == 0, F.col("n"))), F.lit(0)).cast("bigint").alias("n_good_rows"),
    )
