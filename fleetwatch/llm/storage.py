"""Intermediate tables in the shared folder, which survive the loss of executors."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession

from fleetwatch.session import new_run_dir


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back, which cuts its lineage."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished jobs, which it does once the driver's memory has been collected."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()
