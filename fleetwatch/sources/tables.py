"""Readers for the stored fleet tables.

Each table is read with its declared schema, so column types never depend on
what a particular file happens to contain, and Catalyst can prune columns and
push filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetwatch.schema import (
    DRIVE_DAYS_SCHEMA,
    DRIVE_MODELS_SCHEMA,
    REPORT_LINES_SCHEMA,
    SVM_CLASSIFIERS_SCHEMA,
)

_SCHEMAS = {
    "drive_days": DRIVE_DAYS_SCHEMA,
    "report_lines": REPORT_LINES_SCHEMA,
    "drive_models": DRIVE_MODELS_SCHEMA,
    "svm_classifiers": SVM_CLASSIFIERS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema when known."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def drive_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "drive_days")


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_lines")


def drive_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "drive_models")


def svm_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "svm_classifiers")
