"""The walk-forward study: every evaluable day, train on the past week, test on that day.

All days are evaluated in one set of jobs, with ``day`` as a column:

* features: fill, then changes since each drive's previous record over the
  whole history, and forward labels, both windows over the drive (one shuffle);
* training rows: each row joins the windows of the report dates in the
  ``days`` after it (bounded explode), labelled by failures inside the window;
* balancing: failed-drive rows are kept (optionally sampled), good-drive rows
  are replaced by k-means centroids, k being that day's kept failed rows;
* one classifier per day, then each day's records are scored by it.

Nothing is collected per day, and no day's rows pass through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.session import RunTable, cut_lineage
from fleetwatch.functions.keys import null_safe_on
from fleetwatch.operators.features import feature_vector, fill_missing, first_differences
from fleetwatch.operators.kmeans import cluster_by_group
from fleetwatch.operators.metrics import confusion_counts, detection_rates, total_counts
from fleetwatch.operators.sampling import DEFAULT_SEED, sample_fraction
from fleetwatch.operators.svm import DEFAULT_C, fit_svm_by_key, score
from fleetwatch.operators.windows import eligible_days, expand_windows, failing_dates, horizon_labels, with_trailing_label
from fleetwatch.schema import DRIVE_KEY, ROLLING_ATTRIBUTES, ROLLING_FEATURES

FEATURE_COLUMNS = ROLLING_FEATURES


def rolling_features(df: DataFrame, horizon: int | None = 7, keys=DRIVE_KEY) -> DataFrame:
    """Keys, date, failure, the twelve rolling features and (optionally) the forward label.

    Both windows partition by drive, so Spark shuffles once and sorts twice.
    """
    base = fill_missing(df.select(*keys, "date", "ingested_at", "failure", *ROLLING_ATTRIBUTES))
    x = first_differences(base, ROLLING_ATTRIBUTES, keys=keys)
    if horizon is not None:
        x = horizon_labels(x, horizon, keys)
    cols = [*keys, "date", "failure", feature_vector(FEATURE_COLUMNS).alias("features")]
    if horizon is not None:
        cols.append("label")
    return x.select(*cols)


def _eligible(df: DataFrame, days: int) -> DataFrame:
    """Eligible days, broadcast: one row per date, bounded by the reporting span."""
    return F.broadcast(eligible_days(df, days))


def daily_failure_counts(df: DataFrame, days: int = 7, horizon: int = 7, keys=DRIVE_KEY) -> DataFrame:
    """Per eligible day: that day's records whose drive fails within ``horizon`` days, and the rest.

    All records are counted by date before anything is shuffled; only those on a
    failing drive's last dates are told apart, by a join with these dates.
    """
    rows = df.select(*keys, "date")
    failing = failing_dates(df, horizon, keys)
    n_failed = rows.join(failing, null_safe_on(rows, failing, [*keys, "date"]), "left_semi").groupBy("date").agg(F.count(F.lit(1)).alias("n_failed"))
    counts = rows.groupBy("date").agg(F.count(F.lit(1)).alias("n")).join(n_failed, "date", "left")
    counts = counts.join(_eligible(df, days), F.col("date") == F.col("day"))
    n_failed = F.coalesce("n_failed", F.lit(0))
    return counts.select("day", n_failed.alias("n_failed"), (F.col("n") - n_failed).alias("n_good"))


def rolling_test_set(df: DataFrame, days: int = 7, horizon: int = 7, keys=DRIVE_KEY) -> DataFrame:
    """Per eligible day, that day's records with features and forward labels."""
    feats = rolling_features(df, horizon, keys)
    rows = feats.join(_eligible(df, days), feats["date"] == F.col("day"), "inner")
    return rows.select("day", *keys, "label", "features")


def counted_test_set(df: DataFrame, days: int = 7, horizon: int = 7, keys=DRIVE_KEY) -> DataFrame:
    """The test set with equal records of a day as one row and their number in ``times``.

    Equal records get equal predictions, so each is scored once. Rows lie in the order of
    their days, so a batch needs few classifiers.
    """
    rows = rolling_test_set(df, days, horizon, keys).groupBy("day", "label", "features")
    return rows.agg(F.count(F.lit(1)).alias("times")).sortWithinPartitions("day")


def window_rows(df: DataFrame, days: int = 7, keys=DRIVE_KEY) -> DataFrame:
    """Trailing-window rows with features and their drive's trailing label per day.

    They are written to the shared folder at once, since balancing reads them several times.
    """
    feats = rolling_features(df, None, keys)
    return RunTable(with_trailing_label(expand_windows(feats, days), keys, "label"), "window-rows").read()


def failed_window_rows(windows: DataFrame, fraction: float = 1.0, seed: int = DEFAULT_SEED, keys=DRIVE_KEY) -> DataFrame:
    """Window rows of drives labelled 1, Bernoulli-sampled at ``fraction``."""
    rows = windows.filter(F.col("label") == 1)
    return sample_fraction(rows, fraction, seed, ("day", *keys, "date"))


def rolling_examples(
    windows: DataFrame, fraction: float = 1.0, seed: int = DEFAULT_SEED, keys=DRIVE_KEY, exact_limit: int | None = None
) -> DataFrame:
    """Per day: kept failed-drive rows (label 1) and good-row centroids (label 0)."""
    failed = failed_window_rows(windows, fraction, seed, keys)
    ks = failed.groupBy("day").agg(F.count(F.lit(1)).alias("k"))
    good = windows.filter(F.col("label") == 0).select("day", "features")
    kw = {} if exact_limit is None else {"exact_limit": exact_limit}
    cents = cluster_by_group(good, ks, ["day"], seed, **kw)
    pos = failed.select("day", F.lit(1).alias("label"), "features")
    neg = cents.select("day", F.lit(0).alias("label"), "features")
    return pos.unionByName(neg)


def cluster_undersample(windows: DataFrame, fraction: float = 1.0, seed: int = DEFAULT_SEED, keys=DRIVE_KEY) -> DataFrame:
    """Per day, centroids of the good window rows, k = that day's kept failed rows."""
    failed = failed_window_rows(windows, fraction, seed, keys)
    ks = failed.groupBy("day").agg(F.count(F.lit(1)).alias("k"))
    good = windows.filter(F.col("label") == 0).select("day", "features")
    return cluster_by_group(good, ks, ["day"], seed)


def fit_by_day(train: DataFrame, days_df: DataFrame, c: float = DEFAULT_C, gamma: float | None = None) -> DataFrame:
    """One classifier per eligible day; a day without examples predicts good.

    Days with examples are fitted per group; the others get a constant row,
    so the scoring join keeps them.
    """
    g = gamma if gamma is not None else 1.0 / len(FEATURE_COLUMNS)
    fitted = fit_svm_by_key(train, ["day"], c=c, gamma=g)
    missing = days_df.join(train.select("day").distinct(), "day", "left_anti")
    const = missing.select(
        "day",
        F.lit(g).alias("gamma"),
        F.lit(-1.0).alias("bias"),
        F.array().cast(fitted.schema["support"].dataType).alias("support"),
        F.lit(0).cast("bigint").alias("n_train"),
        F.lit(True).alias("converged"),
    )
    return fitted.unionByName(const)


def backtest(
    df: DataFrame,
    days: int = 7,
    horizon: int = 7,
    fraction: float = 1.0,
    seed: int = DEFAULT_SEED,
    c: float = DEFAULT_C,
    keys=DRIVE_KEY,
    windows: DataFrame | None = None,
    done: DataFrame | None = None,
    test: DataFrame | None = None,
) -> DataFrame:
    """Per eligible day: tp, n_failed, fp, n_good, n_good_samples, n_failed_samples.

    Days in the table ``done`` are left out before anything is trained for them.
    ``windows`` and ``test`` are the ``window_rows`` and the ``counted_test_set`` of ``df``, if they are at hand.
    """
    windows = windows if windows is not None else window_rows(df, days, keys)
    elig = eligible_days(df, days)
    if done is not None:
        elig = elig.join(done, "day", "left_anti")
        windows = windows.join(done, "day", "left_anti")
    elig = cut_lineage(elig)
    train = cut_lineage(rolling_examples(windows, fraction, seed, keys))
    classifiers = cut_lineage(fit_by_day(train, elig, c))
    test = test if test is not None else counted_test_set(df, days, horizon, keys)
    scored = score(test, classifiers, ["day"])
    counts = confusion_counts(scored, ["day"], "times")
    samples = train.groupBy("day").agg(
        F.sum(F.when(F.col("label") == 0, 1).otherwise(0)).cast("bigint").alias("n_good_samples"),
        F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).cast("bigint").alias("n_failed_samples"),
    )
    out = elig.join(counts, "day", "left").join(samples, "day", "left")
    return out.select(
        "day",
        *[F.coalesce(F.col(ccol), F.lit(0)).cast("bigint").alias(ccol) for ccol in ["tp", "n_failed", "fp", "n_good", "n_good_samples", "n_failed_samples"]],
    )


def fraction_sweep(df: DataFrame, fractions: Sequence[float] = (0.25, 0.5, 1.0), seed: int = DEFAULT_SEED, days: int = 7, horizon: int = 7) -> DataFrame:
    """The backtest at several failed-row sampling fractions, summed over days.

    The window rows and the test set are computed and written once, then reused by every
    fraction.
    """
    windows = window_rows(df, days)
    test = RunTable(counted_test_set(df, days, horizon), "test-rows").read()
    spark = df.sparkSession
    parts = []
    for f in fractions:
        bt = backtest(df, days, horizon, f, seed, windows=windows, test=test)
        tot = bt.agg(
            F.sum("n_failed_samples").cast("bigint").alias("n_failed_samples"),
            *[F.coalesce(F.sum(ccol), F.lit(0)).cast("bigint").alias(ccol) for ccol in ["tp", "n_failed", "fp", "n_good"]],
        ).withColumn("fraction", F.lit(float(f)))
        parts.append(cut_lineage(tot))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    del spark
    return detection_rates(out).select(
        "fraction", "n_failed_samples", "tp", "n_failed", "fp", "n_good", "prediction_rate", "false_alarm_rate"
    )


def daily_feature_table(merged: DataFrame, horizon: int = 7, keys=DRIVE_KEY) -> DataFrame:
    """One row per drive-day of merged reports: failure, rolling features, forward label."""
    feats = rolling_features(merged, horizon, keys)
    return feats.select("date", *keys, F.col("failure").cast("int").alias("failure"), "features", "label")


def totals_with_rates(counts: DataFrame) -> DataFrame:
    return detection_rates(total_counts(counts))
