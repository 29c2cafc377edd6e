"""Window edges on nine hand-made rows: gaps, a null reading, a serial under two models."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetwatch.operators import features, windows
from fleetwatch.plans import rolling
from fleetwatch.schema import DRIVE_DAYS_SCHEMA, ROLLING_ATTRIBUTES

# Made-up reports for the test: day, serial, model, failure, smart_5_raw.
ROWS = [
    (1, "A", "M1", 0, 5), (2, "A", "M1", 0, None), (5, "A", "M1", 0, 7), (9, "A", "M1", 1, 12),
    (1, "A", "M2", 0, 1), (9, "A", "M2", 0, 1),
    (2, "B", "M1", 0, 3), (10, "B", "M1", 0, 4), (20, "B", "M1", 0, 4),
]


@pytest.fixture(scope="module")
def nine(spark):
    names = [f.name for f in DRIVE_DAYS_SCHEMA.fields]
    data = []
    for day, s, m, f, v in ROWS:
        row = dict.fromkeys(names)
        row.update(date=dt.date(2024, 1, day), serial_number=s, model=m, failure=f, capacity_bytes=1, smart_5_raw=v,
                   ingested_at=dt.datetime(2024, 1, day + 1, 3))
        data.append(tuple(row[n] for n in names))
    return spark.createDataFrame(data, DRIVE_DAYS_SCHEMA)


def test_first_differences(nine):
    out = features.first_differences(features.fill_missing(nine), ROLLING_ATTRIBUTES)
    got = {(r.date.day, r.serial_number, r.model): r.del_smart_5_raw for r in out.collect()}
    assert got == {(1, "A", "M1"): 0, (2, "A", "M1"): -5, (5, "A", "M1"): 7, (9, "A", "M1"): 5,
                   (1, "A", "M2"): 0, (9, "A", "M2"): 0, (2, "B", "M1"): 0, (10, "B", "M1"): 1, (20, "B", "M1"): 0}


def test_horizon_labels(nine):
    got = {(r.date.day, r.serial_number, r.model): r.label for r in windows.horizon_labels(nine, 7).collect()}
    assert [got[(d, "A", "M1")] for d in (1, 2, 5, 9)] == [0, 1, 1, 1]
    assert all(v == 0 for k, v in got.items() if k[1:] != ("A", "M1"))


def test_daily_counts_and_windows(nine):
    counts = {r.day.day: (r.n_failed, r.n_good) for r in rolling.daily_failure_counts(nine).collect()}
    assert counts == {2: (1, 1), 5: (1, 0), 9: (1, 1), 10: (0, 1)}
    w = windows.expand_windows(nine.select("serial_number", "model", "date", "failure"), 7)
    sizes = {r.day.day: r["count"] for r in w.groupBy("day").count().collect()}
    assert sizes == {2: 2, 5: 4, 9: 3, 10: 3}
    labelled = windows.with_trailing_label(w)
    failed = {r.day.day: r["n"] for r in labelled.groupBy("day").agg(F.sum("label").alias("n")).collect()}
    assert failed == {2: 0, 5: 0, 9: 0, 10: 2}


def test_eligible_days(nine):
    assert sorted(r.day.day for r in windows.eligible_days(nine, 7).collect()) == [2, 5, 9, 10]
