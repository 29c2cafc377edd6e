"""Column names, declared types and feature presets of fleet telemetry.

A *drive* is the pair ``(serial_number, model)``; a serial that appears under
two models is two drives, and a null model is a key value of its own.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DRIVE_KEY = ("serial_number", "model")

# SMART attribute ids carried by the daily reports, in column order.
SMART_IDS = (1, 3, 4, 5, 7, 9, 12, 187, 188, 193, 194, 197, 198, 199, 241, 242)


def attribute_columns(ids) -> list[str]:
    """Expand SMART ids to their normalized then raw reading columns."""
    cols: list[str] = []
    for i in ids:
        cols += [f"smart_{i}_normalized", f"smart_{i}_raw"]
    return cols


READING_COLUMNS = attribute_columns(SMART_IDS)

# Holdout preset: ids 1, 3, 5, 7, 9, 194, 197, normalized before raw (14 features).
HOLDOUT_IDS = (1, 3, 5, 7, 9, 194, 197)
HOLDOUT_FEATURES = attribute_columns(HOLDOUT_IDS)

# Rolling preset: six attributes, followed by their changes since the previous record.
ROLLING_ATTRIBUTES = [
    "smart_1_normalized",
    "smart_5_raw",
    "smart_187_normalized",
    "smart_188_raw",
    "smart_197_normalized",
    "smart_198_raw",
]
CHANGE_PREFIX = "del_"
ROLLING_FEATURES = ROLLING_ATTRIBUTES + [CHANGE_PREFIX + c for c in ROLLING_ATTRIBUTES]

REPORT_COLUMNS = ["date", "serial_number", "model", "capacity_bytes", "failure"] + READING_COLUMNS

DRIVE_DAYS_SCHEMA = StructType(
    [
        StructField("date", DateType()),
        StructField("serial_number", StringType()),
        StructField("model", StringType()),
        StructField("capacity_bytes", LongType()),
        StructField("failure", IntegerType()),
    ]
    + [StructField(c, LongType()) for c in READING_COLUMNS]
    + [StructField("ingested_at", TimestampNTZType())]
)

DRIVE_DAYS_COLUMNS = [f.name for f in DRIVE_DAYS_SCHEMA.fields]

REPORT_LINES_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

SUPPORT_TYPE = ArrayType(
    StructType([StructField("coef", DoubleType()), StructField("vector", ArrayType(DoubleType()))])
)

SVM_CLASSIFIERS_SCHEMA = StructType(
    [
        StructField("classifier_id", LongType()),
        StructField("scope", StringType()),
        StructField("model", StringType()),
        StructField("day", DateType()),
        StructField("features", ArrayType(StringType())),
        StructField("center", ArrayType(DoubleType())),
        StructField("scale", ArrayType(DoubleType())),
        StructField("gamma", DoubleType()),
        StructField("bias", DoubleType()),
        StructField("support", SUPPORT_TYPE),
        StructField("n_train", LongType()),
        StructField("converged", BooleanType()),
    ]
)

DRIVE_MODELS_SCHEMA = StructType(
    [
        StructField("model", StringType()),
        StructField("vendor", StringType()),
        StructField("capacity_bytes", LongType()),
        StructField("interface", StringType()),
        StructField("rotation_rpm", IntegerType()),
        StructField("form_factor", StringType()),
        StructField("released", DateType()),
        StructField("reported_attributes", ArrayType(IntegerType())),
        StructField("notes", StringType()),
    ]
)
