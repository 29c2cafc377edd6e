"""Study invariants: exact denominators, bounded counters, one classifier per day."""

import os

import pytest
from pyspark.sql import functions as F

from fleetwatch import jobs
from fleetwatch.plans import holdout


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_holdout_denominators_are_exact(spark, small):
    res = jobs.holdout_experiment(spark, small).collect()[0]
    ex = holdout.holdout_examples(jobs.tables.drive_days(spark, small))
    paired = holdout.pair_train_test(ex, ["model"]).agg(F.sum("n_test_failed"), F.sum("n_test_good")).collect()[0]
    assert (res.n_failed, res.n_good) == (paired[0], paired[1])
    assert 0 <= res.tp <= res.n_failed and 0 <= res.fp <= res.n_good


def test_backtest_matches_daily_counts(spark, small):
    bt = {r.day: r for r in jobs.rolling_backtest(spark, small).collect()}
    counts = {r.day: (r.n_failed, r.n_good) for r in jobs.daily_failure_counts(spark, small).collect()}
    assert set(bt) == {r.day for r in jobs.eligible_days(spark, small).collect()}
    for day, r in bt.items():
        assert (r.n_failed, r.n_good) == counts.get(day, (0, 0))
        assert r.n_good_samples <= r.n_failed_samples
        assert r.tp <= r.n_failed and r.fp <= r.n_good


def test_one_classifier_per_eligible_day(spark, small):
    fits = jobs.fit_svm_by_day(spark, small)
    assert fits.count() == fits.select("day").distinct().count() == jobs.eligible_days(spark, small).count()
    empty = fits.filter(F.size("support") == 0).filter(F.col("n_train") == 0)
    assert empty.filter(F.col("bias") != -1.0).count() == 0


def test_fresh_backtest_replaces_and_restart_keeps(spark, small, tmp_path, monkeypatch):
    source, target = str(tmp_path / "in"), str(tmp_path / "out")
    drives = jobs.tables.drive_days(spark, small)
    drives.filter("date < '2025-01-12'").write.parquet(source)
    first = {r.day: r for r in jobs.run_rolling_backtest(spark, source, target).collect()}
    more = str(tmp_path / "more")
    drives.filter("date < '2025-01-14'").write.parquet(more)
    fitted = []
    fit = jobs.rolling.fit_by_day
    monkeypatch.setattr(jobs.rolling, "fit_by_day", lambda train, days, c: fitted.extend(r.day for r in days.collect()) or fit(train, days, c))
    both = {r.day: r for r in jobs.run_rolling_backtest(spark, more, target, resume=True).collect()}
    assert set(fitted) == set(both) - set(first) and len(fitted) == 2
    assert all(both[day] == first[day] for day in first)
    again = jobs.run_rolling_backtest(spark, more, target)
    assert len(fitted) == 2 + len(both) and again.count() == len(both)


def test_holdout_by_capacity_has_each_class_once(spark, small):
    rows = jobs.holdout_by_capacity(spark, small).collect()
    known = {r[0] for r in jobs.tables.drive_models(spark, small).select("capacity_bytes").collect()}
    assert rows and len({r.capacity_bytes for r in rows}) == len(rows) and {r.capacity_bytes for r in rows} <= known
    assert all(0 <= r.tp <= r.n_failed and 0 <= r.fp <= r.n_good for r in rows)
