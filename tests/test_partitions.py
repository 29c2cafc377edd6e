"""Jobs that sort whole records by drive do it in partitions whose size does not grow with the table."""

import pytest

from fleetwatch import jobs
from fleetwatch.functions import keys


@pytest.fixture
def telemetry(spark, monkeypatch):
    rows = [(f"S{i % 40}", None if i % 3 == 0 else "M", f"2025-01-{1 + i // 40:02d}", int(i == 399), 1, f"2025-02-01 00:00:{i % 60:02d}") for i in range(400)]
    df = spark.createDataFrame(rows, "serial_number string, model string, date string, failure int, capacity_bytes bigint, ingested_at string")
    df = df.selectExpr("cast(date as date) date", "serial_number", "model", "capacity_bytes", "failure", "cast(ingested_at as timestamp_ntz) ingested_at", *[f"cast(1 as bigint) {c}" for c in keys.READING_COLUMNS])
    monkeypatch.setattr(jobs.tables, "drive_days", lambda spark, data_dir: df)
    monkeypatch.setattr(keys.by_drive, "__defaults__", (keys.DRIVE_KEY, 20))


@pytest.mark.parametrize("job", ["daily_feature_table", "drive_lifetimes", "latest_drive_snapshot", "merge_drive_days", "alarm_episodes", "last_records", "order_history", "first_differences"])
def test_partitions_grow_in_number(spark, telemetry, monkeypatch, job):
    plans = []
    real = keys.by_drive
    monkeypatch.setattr(jobs, "by_drive", lambda df: plans.append(real(df)) or plans[-1])
    monkeypatch.setattr(jobs.scoring, "alarm_episodes", lambda reports, classifiers: reports)
    monkeypatch.setattr(jobs.tables, "svm_classifiers", lambda spark, data_dir: None)
    assert getattr(jobs, job)(spark, "").count() > 0
    assert all(df.rdd.getNumPartitions() == 20 for df in plans) and plans


def test_small_tables_stay_as_they_are(spark):
    df = spark.range(100).selectExpr("string(id) serial_number", "'m' model")
    assert keys.by_drive(df) is df
    spread = keys.by_drive(df, rows=5)
    assert spread.rdd.getNumPartitions() == 20 and spread.count() == 100
