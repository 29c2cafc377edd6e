"""Runnable jobs: each reads the fleet tables under ``data_dir`` and returns a DataFrame.

Every function takes ``(spark, data_dir)``; ``data_dir`` holds
``drive_days.parquet`` and the other tables. Jobs that must persist results
(merged tables, feature tables, quarantines, backtest files) write under the
session's shared folder (``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.session import cut_lineage
from fleetwatch import session
from fleetwatch.functions.keys import by_drive
from fleetwatch.operators import cohorts, features, quality, sampling, svm, windows
from fleetwatch.operators.linear_svm import fit_linear_svms
from fleetwatch.operators.separation import separation
from fleetwatch.plans import fleet, holdout, rolling, scoring, selection
from fleetwatch.schema import DRIVE_DAYS_COLUMNS, HOLDOUT_FEATURES, HOLDOUT_IDS, READING_COLUMNS, ROLLING_ATTRIBUTES
from fleetwatch.sources import report_files, tables

# The day the single-day examples look at.
EXAMPLE_DAY = "2025-02-15"
HOLDOUT_GAMMA = 1.0 / len(HOLDOUT_FEATURES)


def _dd(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.drive_days(spark, data_dir)


def _histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The telemetry with each drive's records together, for jobs that sort whole records by drive."""
    return by_drive(_dd(spark, data_dir))


def _filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.fill_missing(_dd(spark, data_dir))


# Projections and records -------------------------------------------------


def select_attributes(spark, data_dir):
    return features.select_attributes(_dd(spark, data_dir), ids=HOLDOUT_IDS)


def fill_missing(spark, data_dir):
    return _filled(spark, data_dir)


def order_history(spark, data_dir):
    df = _histories(spark, data_dir)
    return features.order_history(df).select("serial_number", "model", "date", "ingested_at", "failure", "seq")


def first_differences(spark, data_dir):
    df = features.fill_missing(_histories(spark, data_dir))
    out = features.first_differences(df, ROLLING_ATTRIBUTES)
    return out.select("date", "serial_number", "model", "failure", *ROLLING_ATTRIBUTES, *[f"del_{c}" for c in ROLLING_ATTRIBUTES])


def last_records(spark, data_dir):
    df = _histories(spark, data_dir)
    out = features.last_records(df, 10)
    return out.select("serial_number", "model", "date", "ingested_at", "failure", F.col("rank").cast("int"))


def latest_drive_snapshot(spark, data_dir):
    return features.latest_record(_histories(spark, data_dir)).select(*DRIVE_DAYS_COLUMNS)


def labelled_features(spark, data_dir):
    return features.labelled_features(_filled(spark, data_dir), HOLDOUT_FEATURES)


# Drives and cohorts ------------------------------------------------------


def drive_status(spark, data_dir):
    return cohorts.drive_status(_filled(spark, data_dir))


def cohort_keys(spark, data_dir):
    return cohorts.cohort_keys(_filled(spark, data_dir))


def cohort_rows(spark, data_dir):
    return cohorts.failed_drive_rows(_dd(spark, data_dir)).select(*DRIVE_DAYS_COLUMNS)


def distinct_drives(spark, data_dir):
    return cohorts.distinct_drives(_dd(spark, data_dir))


def drive_lifetimes(spark, data_dir):
    return fleet.drive_lifetimes(_histories(spark, data_dir))


def unknown_models(spark, data_dir):
    return quality.unknown_models(_dd(spark, data_dir), tables.drive_models(spark, data_dir))


# Windows and labels ------------------------------------------------------


def attribute_separation(spark, data_dir):
    """Per model and reading, how well it tells drives about to fail from the rest."""
    labelled = windows.horizon_labels(_filled(spark, data_dir))
    return separation(labelled, READING_COLUMNS)


def calendar(spark, data_dir):
    return windows.calendar(_dd(spark, data_dir))


def trailing_window(spark, data_dir):
    return windows.trailing_window(_dd(spark, data_dir), EXAMPLE_DAY, 7)


def forward_window(spark, data_dir):
    return windows.forward_window(_filled(spark, data_dir), EXAMPLE_DAY, 7)


def day_snapshot(spark, data_dir):
    return windows.snapshot(_dd(spark, data_dir), EXAMPLE_DAY)


def eligible_days(spark, data_dir):
    return windows.eligible_days(_dd(spark, data_dir), 7)


def expand_windows(spark, data_dir):
    df = _filled(spark, data_dir).select("serial_number", "model", "date", "failure")
    return windows.expand_windows(df, 7).select("day", "serial_number", "model", "date", "failure")


def trailing_labels(spark, data_dir):
    df = _filled(spark, data_dir).select("serial_number", "model", "date", "failure")
    return windows.trailing_labels(windows.expand_windows(df, 7))


def horizon_labels(spark, data_dir):
    df = _filled(spark, data_dir).select("serial_number", "model", "date", "failure")
    return windows.horizon_labels(df, 7)


def class_counts(spark, data_dir):
    df = _filled(spark, data_dir).select("serial_number", "model", "date", "failure")
    return windows.class_counts(windows.expand_windows(df, 7))


def daily_failure_counts(spark, data_dir):
    return rolling.daily_failure_counts(_dd(spark, data_dir))


# Fleet summaries and hygiene ---------------------------------------------


def daily_fleet_counts(spark, data_dir):
    return fleet.daily_fleet_counts(_dd(spark, data_dir))


def failures_by_model(spark, data_dir):
    return fleet.failures_by_model(_dd(spark, data_dir))


def duplicate_reports(spark, data_dir):
    return quality.duplicate_reports(_dd(spark, data_dir))


def reporting_gaps(spark, data_dir):
    return quality.reporting_gaps(_dd(spark, data_dir))


def late_reports(spark, data_dir):
    return quality.late_reports(_dd(spark, data_dir))


def attribute_null_rates(spark, data_dir):
    return quality.attribute_null_rates(_dd(spark, data_dir))


def write_merged_drive_days(spark, data_dir: str, output_path: str) -> DataFrame:
    """Merge re-sent reports and overwrite ``output_path`` with the merged table."""
    merged = quality.merge_reports(_histories(spark, data_dir))
    merged.write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def merge_drive_days(spark, data_dir):
    return write_merged_drive_days(spark, data_dir, session.new_run_dir(spark, "merged-drive-days"))


def write_quarantine(spark, data_dir: str, output_path: str) -> DataFrame:
    flagged = quality.validate(_dd(spark, data_dir))
    flagged.write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def validate_drive_days(spark, data_dir):
    return write_quarantine(spark, data_dir, session.new_run_dir(spark, "drive-days-quarantine"))


def write_daily_feature_table(spark, data_dir: str, output_path: str) -> DataFrame:
    """Write the training-ready drive-day table partitioned by date.

    Dynamic partition overwrite: a rerun replaces only the date partitions it
    writes.
    """
    merged = quality.merge_reports(_histories(spark, data_dir)).drop("n_versions")
    table = rolling.daily_feature_table(merged)
    (
        table.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(output_path)
    )
    back = spark.read.parquet(output_path)
    return back.select("date", "serial_number", "model", "failure", "features", "label")


def daily_feature_table(spark, data_dir):
    return write_daily_feature_table(spark, data_dir, session.new_run_dir(spark, "daily-features"))


# Raw report files --------------------------------------------------------


def ingest_reports(spark, data_dir: str, output_dir: str) -> tuple[str, str]:
    """Parse the report files into ``output_dir/telemetry`` and quarantine refused lines.

    Both tables are replaced, so a rerun over the same files gives the same tables.
    """
    telemetry, quarantine = os.path.join(output_dir, "telemetry"), os.path.join(output_dir, "quarantine")
    report_files.ingest_report_lines(tables.report_lines(spark, data_dir), telemetry, quarantine, mode="overwrite")
    return telemetry, quarantine


def parse_report_lines(spark, data_dir):
    telemetry, _ = ingest_reports(spark, data_dir, session.new_run_dir(spark, "report-ingest"))
    return spark.read.parquet(telemetry)


def rejected_report_lines(spark, data_dir):
    _, quarantine = ingest_reports(spark, data_dir, session.new_run_dir(spark, "report-ingest"))
    return spark.read.parquet(quarantine)


def site_alarm_report(spark, data_dir):
    """Ingest the report files, setting refused lines aside, and write the daily report of every site."""
    folder = session.new_run_dir(spark, "site-report")
    telemetry, _ = ingest_reports(spark, data_dir, folder)
    report = scoring.site_alarm_report(spark.read.parquet(telemetry), tables.svm_classifiers(spark, data_dir))
    report.write.parquet(os.path.join(folder, "report"))
    return spark.read.parquet(os.path.join(folder, "report"))


# Splits and samples ------------------------------------------------------


def split_drives(spark, data_dir):
    return sampling.split_drives(_filled(spark, data_dir))


def sample_per_drive(spark, data_dir):
    out = sampling.sample_per_drive(_dd(spark, data_dir), 4)
    return out.select("serial_number", "model", "date", "ingested_at", "failure")


def sample_failed_fraction(spark, data_dir):
    df = _filled(spark, data_dir).select("serial_number", "model", "date", "failure")
    w = windows.with_trailing_label(windows.expand_windows(df, 7))
    rows = rolling.failed_window_rows(w, 0.5)
    return rows.select("day", "serial_number", "model", "date")


# Holdout study -----------------------------------------------------------


def _examples(spark, data_dir):
    return holdout.holdout_examples(_dd(spark, data_dir))


def holdout_train_set(spark, data_dir):
    return holdout.holdout_train_set(_dd(spark, data_dir))


def holdout_test_set(spark, data_dir):
    return holdout.holdout_test_set(_dd(spark, data_dir))


def pair_train_test(spark, data_dir):
    return holdout.pair_train_test(_examples(spark, data_dir), ["model"])


def group_datasets(spark, data_dir):
    return holdout.group_datasets(holdout.holdout_train_set(_dd(spark, data_dir)), ["model"])


def fit_svm_by_model(spark, data_dir):
    train = cut_lineage(holdout.holdout_train_set(_dd(spark, data_dir)).select("model", "label", "features"))
    return svm.fit_svm_by_key(train, ["model"], gamma=HOLDOUT_GAMMA)


def fit_svm_large_group_approx(spark, data_dir):
    """The approximate (Nystroem) fit of the model with the most training examples."""
    train = cut_lineage(holdout.holdout_train_set(_dd(spark, data_dir)).select("model", "label", "features"))
    largest = train.groupBy("model").count().orderBy(F.desc("count"), "model").limit(1).select("model")
    group = train.join(F.broadcast(largest), train["model"].eqNullSafe(largest["model"]), "left_semi")
    fitted = svm.fit_svm_nystroem(group, gamma=HOLDOUT_GAMMA)
    model = largest.first()
    return fitted.select(F.lit(model and model["model"]).cast("string").alias("model"), "*")


def fit_linear_svm(spark, data_dir):
    """One linear classifier for the whole fleet."""
    return fit_linear_svms(holdout.holdout_train_set(_dd(spark, data_dir))).select("weights", "intercept", "n_train")


def fit_linear_svm_exact(spark, data_dir):
    """One linear classifier per drive model, with the objective it reaches."""
    fitted = fit_linear_svms(holdout.holdout_train_set(_dd(spark, data_dir)), ["model"])
    return fitted.select("model", "n_train", "weights", "intercept", "objective")


def holdout_experiment(spark, data_dir):
    out = os.path.join(session.new_run_dir(spark, "holdout-experiment"), "result")
    return holdout.run_holdout_experiment(spark, tables.table_path(data_dir, "drive_days"), out)


def holdout_by_model(spark, data_dir):
    return holdout.holdout_by_key(_examples(spark, data_dir), ["model"], gamma=HOLDOUT_GAMMA)


def holdout_by_vendor(spark, data_dir):
    ex = holdout.with_vendor(_examples(spark, data_dir), tables.drive_models(spark, data_dir))
    return holdout.holdout_by_key(ex, ["vendor"], gamma=HOLDOUT_GAMMA)


def holdout_by_capacity(spark, data_dir):
    """The holdout study with one classifier per capacity class of the model catalogue."""
    capacity = tables.drive_models(spark, data_dir).select("model", F.col("capacity_bytes").alias("class_bytes"))
    ex = _examples(spark, data_dir).join(capacity, "model").drop("capacity_bytes").withColumnRenamed("class_bytes", "capacity_bytes")
    return holdout.holdout_by_key(ex, ["capacity_bytes"], gamma=HOLDOUT_GAMMA)


def holdout_fleet_wide(spark, data_dir):
    return holdout.holdout_fleet_wide(cut_lineage(_examples(spark, data_dir)), gamma=HOLDOUT_GAMMA)


def cross_validate_svm(spark, data_dir):
    """Nine settings of C and gamma, tried out on the training drives alone."""
    return selection.cross_validate(holdout.holdout_train_set(_dd(spark, data_dir)))


def holdout_experiment_standardized(spark, data_dir):
    return holdout.holdout_totals(_examples(spark, data_dir), ["model"], gamma=HOLDOUT_GAMMA, standardize=True)


# Stored classifiers ------------------------------------------------------


def score_by_model(spark, data_dir):
    return scoring.score_by_model(_dd(spark, data_dir), tables.svm_classifiers(spark, data_dir))


def failure_lead_times(spark, data_dir):
    return scoring.failure_lead_times(_dd(spark, data_dir), tables.svm_classifiers(spark, data_dir))


def alarm_episodes(spark, data_dir):
    """Episodes of alarms by the stored classifiers of drive models, to count needless replacements."""
    return scoring.alarm_episodes(by_drive(merge_drive_days(spark, data_dir)), tables.svm_classifiers(spark, data_dir))


def score_by_day(spark, data_dir):
    return scoring.score_by_day(_dd(spark, data_dir), tables.svm_classifiers(spark, data_dir))


def given_classifier_holdout(spark, data_dir):
    test = holdout.holdout_test_set(_dd(spark, data_dir))
    return scoring.given_classifier_holdout(test, tables.svm_classifiers(spark, data_dir))


def given_classifier_holdout_totals(spark, data_dir):
    per_model = given_classifier_holdout(spark, data_dir)
    return rolling.totals_with_rates(per_model)


def given_classifier_backtest(spark, data_dir):
    test = rolling.rolling_test_set(_dd(spark, data_dir))
    return scoring.given_classifier_backtest(test, tables.svm_classifiers(spark, data_dir))


def fleet_risk_ranking(spark, data_dir):
    return scoring.fleet_risk_ranking(_dd(spark, data_dir), tables.svm_classifiers(spark, data_dir))


# Walk-forward study ------------------------------------------------------


def rolling_test_set(spark, data_dir):
    return rolling.rolling_test_set(_dd(spark, data_dir))


def cluster_undersample(spark, data_dir):
    session.shared_dir(spark)
    return rolling.cluster_undersample(rolling.window_rows(_dd(spark, data_dir)))


def rolling_train_set(spark, data_dir):
    session.shared_dir(spark)
    return rolling.rolling_examples(rolling.window_rows(_dd(spark, data_dir)))


def fit_svm_by_day(spark, data_dir):
    session.shared_dir(spark)
    df = _dd(spark, data_dir)
    train = cut_lineage(rolling.rolling_examples(rolling.window_rows(df)))
    return rolling.fit_by_day(train, windows.eligible_days(df, 7))


def run_rolling_backtest(spark, input_path: str, output_dir: str, fraction: float = 1.0, resume: bool = False) -> DataFrame:
    """Run the walk-forward study and write one CSV line per day.

    Days are written under ``output_dir/days``, one partition per day, and the
    headerless CSV ``output_dir/backtest.csv`` (day, tp, n_failed, fp, n_good,
    ascending) is rebuilt from them. A fresh run replaces both. With ``resume``, days
    that an earlier run finished are kept, and only the rest is trained and scored.
    """
    from fleetwatch.schema import DRIVE_DAYS_SCHEMA
    from fleetwatch.sources.report_files import write_backtest_csv

    session.shared_dir(spark)
    df = spark.read.schema(DRIVE_DAYS_SCHEMA).parquet(input_path)
    days_path = os.path.join(output_dir, "days")
    done = None
    if resume:
        try:
            done = cut_lineage(spark.read.parquet(days_path).select("day").distinct())
        except AnalysisException:
            pass
    result = rolling.backtest(df, fraction=fraction, done=done)
    mode = "overwrite" if done is None else "append"
    result.write.mode(mode).option("partitionOverwriteMode", "static").partitionBy("day").parquet(days_path)
    stats = spark.read.parquet(days_path)
    write_backtest_csv(stats, os.path.join(output_dir, "backtest.csv"))
    return stats.select("day", "tp", "n_failed", "fp", "n_good", "n_good_samples", "n_failed_samples")


def rolling_backtest(spark, data_dir):
    out = session.new_run_dir(spark, "rolling-backtest")
    return run_rolling_backtest(spark, tables.table_path(data_dir, "drive_days"), out)


def sampling_fraction_sweep(spark, data_dir):
    session.shared_dir(spark)
    return rolling.fraction_sweep(_dd(spark, data_dir))


def read_telemetry_csv(spark, data_dir):
    """Daily reports written as CSV files with different headers and read back as one table."""
    path = session.new_run_dir(spark, "telemetry-csv")
    report_files.write_telemetry_csv(_dd(spark, data_dir), path)
    return report_files.read_telemetry_csv(spark, path)
