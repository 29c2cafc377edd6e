"""Per-record features: projection, null filling, ordering, changes, top-k.

All operators here are narrow or partition by drive only, so a drive's whole
history (bounded by the reporting span, one row a day) lands in one window
partition and no group grows with the fleet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from fleetwatch.functions.keys import ordered_drive_window
from fleetwatch.schema import CHANGE_PREFIX, DRIVE_KEY, HOLDOUT_FEATURES, ROLLING_ATTRIBUTES, attribute_columns

BASE_COLUMNS = ["date", "serial_number", "model", "failure"]


def select_attributes(df: DataFrame, ids: Sequence[int] | None = None, names: Sequence[str] | None = None) -> DataFrame:
    """Keep the base columns plus readings given as SMART ids or as column names.

    Ids expand to ``smart_<id>_normalized`` then ``smart_<id>_raw``.
    """
    cols = list(names) if names is not None else attribute_columns(ids or ())
    return df.select(*BASE_COLUMNS, *cols)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def fill_missing(df: DataFrame, value: int = 0) -> DataFrame:
    """Replace null (and NaN) in every numeric column; strings, dates and timestamps stay."""
    cols = numeric_columns(df)
    return df.fillna(value, subset=cols) if cols else df


def order_history(df: DataFrame, keys=DRIVE_KEY) -> DataFrame:
    """Add ``seq``, each record's 1-based position in its drive's order."""
    return df.withColumn("seq", F.row_number().over(ordered_drive_window(df, keys=keys)).cast("bigint"))


def first_differences(
    df: DataFrame,
    cols: Sequence[str] = ROLLING_ATTRIBUTES,
    prefix: str = CHANGE_PREFIX,
    keys=DRIVE_KEY,
) -> DataFrame:
    """Add ``<prefix><col>``: value minus the previous record's value, 0 first.

    Changes are per record, not per elapsed day, and are taken over the
    drive's whole history: filter by date only after this step.
    """
    w = ordered_drive_window(df, keys=keys)
    return df.withColumns(
        {prefix + c: F.coalesce(F.col(c).cast("bigint") - F.lag(F.col(c).cast("bigint")).over(w), F.lit(0).cast("bigint")) for c in cols}
    )


def last_records(df: DataFrame, n: int = 10, keys=DRIVE_KEY, rank_col: str = "rank") -> DataFrame:
    """The ``n`` latest records of every drive, ranked 1 for the latest.

    ``row_number() <= n`` plans as a WindowGroupLimit, which trims each
    partition before the full window sort.
    """
    w = ordered_drive_window(df, descending=True, keys=keys)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def latest_record(df: DataFrame, keys=DRIVE_KEY) -> DataFrame:
    """The last record of every drive in record order, columns unchanged."""
    return last_records(df, 1, keys=keys, rank_col="__rank").drop("__rank")


def feature_vector(cols: Sequence[str]):
    """An ordered ``array<double>`` of the given columns."""
    return F.array(*[F.col(c).cast("double") for c in cols])


def labelled_features(
    df: DataFrame,
    features: Sequence[str] = HOLDOUT_FEATURES,
    label: str = "failure",
    keys: Sequence[str] = ("serial_number", "model", "date"),
) -> DataFrame:
    """Key columns, an int label and an unscaled feature vector."""
    return df.select(*keys, F.col(label).cast("int").alias("label"), feature_vector(features).alias("features"))
