"""Telemetry hygiene: merging re-sent reports, duplicates, gaps, lateness, validation.

Every operator is a single aggregation or a single window over the drive, so
each shuffles the table at most once, and aggregations combine map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.schema import DRIVE_KEY, READING_COLUMNS

NORMALIZED = [c for c in READING_COLUMNS if c.endswith("_normalized")]
RAW = [c for c in READING_COLUMNS if c.endswith("_raw")]


def merge_reports(df: DataFrame, keys=DRIVE_KEY, version_col: str = "ingested_at") -> DataFrame:
    """One current row per drive and date: the latest ``ingested_at`` wins.

    Adds ``n_versions``, the input rows for that drive and date. The keys come from the
    grouping, so what follows by drive needs no other shuffle.
    """
    cols = df.columns
    latest = F.max_by(F.struct(*cols), F.col(version_col)).alias("__row")
    merged = df.groupBy(*keys, "date").agg(latest, F.count(F.lit(1)).alias("n_versions"))
    return merged.select(*[F.col(c) if c in (*keys, "date") else F.col("__row")[c].alias(c) for c in cols], "n_versions")


def duplicate_reports(df: DataFrame, keys=DRIVE_KEY) -> DataFrame:
    """Drive-days with more than one row, and whether their contents differ.

    ``changed`` compares the smallest and largest row (ingested_at left out)
    null-safely: all rows are equal exactly when those two are.
    """
    body = F.struct(*[c for c in df.columns if c != "ingested_at"])
    g = df.groupBy(*keys, "date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("ingested_at").alias("n_versions"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
        F.min(body).alias("__lo"),
        F.max(body).alias("__hi"),
    )
    return g.filter(F.col("n_rows") > 1).select(
        *keys,
        "date",
        "n_rows",
        "n_versions",
        "first_ingested",
        "last_ingested",
        (~F.col("__lo").eqNullSafe(F.col("__hi"))).alias("changed"),
    )


def validation_rule(df: DataFrame):
    """The first broken rule of a row, or null when it breaks none."""
    day_after = F.to_timestamp_ntz(F.date_add("date", 1).cast("string"))
    bad_norm = F.lit(False)
    for c in NORMALIZED:
        bad_norm = bad_norm | F.coalesce((F.col(c) < 0) | (F.col(c) > 255), F.lit(False))
    bad_raw = F.lit(False)
    for c in RAW:
        bad_raw = bad_raw | F.coalesce(F.col(c) < 0, F.lit(False))
    return (
        F.when(~F.coalesce(F.col("failure").isin(0, 1), F.lit(False)), "failure")
        .when(F.col("model").isNull(), "model")
        .when(F.col("ingested_at") < day_after, "ingested")
        .when(~F.coalesce(F.col("capacity_bytes") > 0, F.lit(False)), "capacity")
        .when(bad_norm, "normalized")
        .when(bad_raw, "raw")
    )


def validate(df: DataFrame) -> DataFrame:
    """Rows breaking at least one value rule, with the first rule broken."""
    return (
        df.withColumn("rule", validation_rule(df))
        .filter(F.col("rule").isNotNull())
        .select("serial_number", "model", "date", "ingested_at", "rule")
    )


def reporting_gaps(df: DataFrame, keys=DRIVE_KEY) -> DataFrame:
    """Breaks of more than one day between a drive's consecutive report dates.

    Repeated dates give a zero difference and drop out, so one window over
    the raw rows replaces a distinct followed by a second shuffle.
    """
    w = Window.partitionBy(*keys).orderBy("date")
    return (
        df.select(*keys, "date")
        .withColumn("gap_start", F.lag("date").over(w))
        .filter(F.datediff("date", "gap_start") > 1)
        .select(*keys, "gap_start", F.col("date").alias("gap_end"), (F.datediff("date", "gap_start") - 1).alias("missing_days"))
    )


def late_reports(df: DataFrame) -> DataFrame:
    """Per report date: rows, rows loaded after the next day, largest delay in days."""
    delay = F.datediff(F.to_date("ingested_at"), F.col("date")) - 1
    return (
        df.select("date", delay.alias("d"))
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.coalesce(F.sum(F.when(F.col("d") >= 1, 1).otherwise(0)), F.lit(0)).cast("bigint").alias("n_late"),
            F.max("d").cast("int").alias("max_delay_days"),
        )
    )


def attribute_null_rates(df: DataFrame, cols=READING_COLUMNS) -> DataFrame:
    """Per model and reading column: rows, missing readings and their share.

    One aggregation computes every column's null count, then ``stack`` turns
    the wide row per model into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")] + [
        F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("bigint").alias(c) for c in cols
    ]
    wide = df.groupBy("model").agg(*aggs)
    pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
    long = wide.selectExpr("model", "n_rows", f"stack({len(cols)}, {pairs}) as (column_name, n_null)")
    return long.select("model", "column_name", "n_rows", "n_null", (F.col("n_null") / F.col("n_rows")).alias("null_share"))


def unknown_models(df: DataFrame, models: DataFrame) -> DataFrame:
    """Telemetry models with no catalogue row of exactly that text, plus the null model."""
    cat = models.select(F.col("model").alias("__m"))
    missing = df.join(cat, df["model"] == cat["__m"], "left_anti")
    return missing.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("serial_number").alias("n_drives")
    )
