"""The holdout study: split drives, train per group, count detections on test records.

Training examples are up to ``good_k`` random records per good training drive
(label 0) and the last ``failed_n`` records of each failed one (label 1,
records after the failure included). Test examples are every record of good
test drives and the last ``failed_n`` of failed test drives.

All of it comes from one shuffle of the telemetry by drive: the drive label,
its part, its random sample order and its last-records rank are window
columns over the same partitioning, so no table of drives is joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.session import cut_lineage
from fleetwatch.functions.keys import ordered_drive_window
from fleetwatch.operators.cohorts import with_drive_label
from fleetwatch.operators.features import feature_vector, fill_missing
from fleetwatch.operators.metrics import confusion_counts, detection_rates, total_counts
from fleetwatch.operators.partitioned_svm import PartitionedFit, decide, fit_svm_partitioned
from fleetwatch.operators.sampling import DEFAULT_SEED, part_of, sample_rank
from fleetwatch.operators.svm import DEFAULT_C, MOST_EXAMPLES, fit_svm_by_key, score, standardizer
from fleetwatch.schema import DRIVE_KEY, HOLDOUT_FEATURES

EXAMPLE_COLUMNS = ["serial_number", "model", "date", "label", "features"]


def holdout_examples(
    df: DataFrame,
    good_k: int = 4,
    failed_n: int = 10,
    train_fraction: float = 0.7,
    seed: int = DEFAULT_SEED,
    features: Sequence[str] = HOLDOUT_FEATURES,
    keys=DRIVE_KEY,
) -> DataFrame:
    """Training and test examples with ``side`` 'train' or 'test'."""
    base = fill_missing(df.select(*keys, "date", "ingested_at", "failure", *features))
    x = with_drive_label(base, keys, "label")
    x = x.withColumns(
        {
            "part": part_of(seed, train_fraction, keys),
            "__last": F.row_number().over(ordered_drive_window(base, descending=True, keys=keys)),
            "__sample": sample_rank(seed, keys),
        }
    )
    good, failed = F.col("label") == 0, F.col("label") == 1
    last = F.col("__last") <= failed_n
    in_train = (F.col("part") == "train") & ((good & (F.col("__sample") <= good_k)) | (failed & last))
    in_test = (F.col("part") == "test") & (good | (failed & last))
    return x.filter(in_train | in_test).select(
        F.col("part").alias("side"), *keys, "date", "label", feature_vector(features).alias("features")
    )


def holdout_train_set(df: DataFrame, **kw) -> DataFrame:
    return holdout_examples(df, **kw).filter(F.col("side") == "train").select(*EXAMPLE_COLUMNS)


def holdout_test_set(df: DataFrame, **kw) -> DataFrame:
    return holdout_examples(df, **kw).filter(F.col("side") == "test").select(*EXAMPLE_COLUMNS)


def side_counts(examples: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Example counts by side and label (within ``keys``)."""

    def n(side, label):
        return F.coalesce(
            F.sum(F.when((F.col("side") == side) & (F.col("label") == label), 1).otherwise(0)), F.lit(0)
        ).cast("bigint")

    aggs = [
        n("train", 1).alias("n_train_failed"),
        n("train", 0).alias("n_train_good"),
        n("test", 1).alias("n_test_failed"),
        n("test", 0).alias("n_test_good"),
    ]
    return examples.groupBy(*keys).agg(*aggs) if keys else examples.agg(*aggs)


def pair_train_test(examples: DataFrame, keys: Sequence[str] = ("model",)) -> DataFrame:
    """Per key present on both sides: example counts by side and label."""
    c = side_counts(examples, keys)
    return c.filter(
        (F.col("n_train_failed") + F.col("n_train_good") > 0) & (F.col("n_test_failed") + F.col("n_test_good") > 0)
    )


def group_datasets(train: DataFrame, keys: Sequence[str] = ("model",)) -> DataFrame:
    """Per key, all training examples as one sorted array of (label, features).

    This is an export format: its row grows with the key's training set, so
    the fitting path never builds it.
    """
    ex = F.sort_array(F.collect_list(F.struct(F.col("label").cast("int").alias("label"), "features")))
    return train.groupBy(*keys).agg(ex.alias("examples")).select(
        *keys, F.size("examples").cast("bigint").alias("n_examples"), "examples"
    )


def _with_standardized(train: DataFrame, test: DataFrame, keys: Sequence[str]):
    """Replace features by per-key standardized values from training statistics."""
    stats = standardizer(train, keys)

    def apply(ex: DataFrame) -> DataFrame:
        s = stats.select(*[F.col(k).alias(f"__s_{k}") for k in keys], "center", "scale")
        on = None
        for k in keys:
            e = ex[k].eqNullSafe(s[f"__s_{k}"])
            on = e if on is None else on & e
        j = ex.join(s, on, "inner")
        z = F.zip_with(F.zip_with("features", "center", lambda a, b: a - b), "scale", lambda a, b: a / b)
        return j.withColumn("features", z).drop("center", "scale", *[f"__s_{k}" for k in keys])

    return apply(train), apply(test)


def evaluate_by(
    examples: DataFrame,
    keys: Sequence[str] = ("model",),
    c: float = DEFAULT_C,
    gamma: float | None = None,
    standardize: bool = False,
) -> DataFrame:
    """Per key on both sides: fit on training examples, count on test examples.

    Examples and classifiers are checkpointed once computed, so neither is computed
    twice, and both survive the loss of the executors that computed them.
    """
    keys = list(keys)
    examples = cut_lineage(examples.select("side", *keys, "label", "features"))
    train = examples.filter(F.col("side") == "train")
    test = examples.filter(F.col("side") == "test")
    paired = pair_train_test(examples, keys).select(*keys)
    on = None
    for k in keys:
        e = train[k].eqNullSafe(paired[k])
        on = e if on is None else on & e
    train = train.join(paired, on, "left_semi")
    if standardize:
        train, test = _with_standardized(train, test, keys)
        train = cut_lineage(train)
    classifiers = cut_lineage(fit_svm_by_key(train, keys, c=c, gamma=gamma))
    scored = score(test, classifiers, keys)
    return confusion_counts(scored, keys)


def holdout_by_key(examples: DataFrame, keys: Sequence[str] = ("model",), **kw) -> DataFrame:
    return detection_rates(evaluate_by(examples, keys, **kw))


def holdout_totals(examples: DataFrame, keys: Sequence[str] = ("model",), **kw) -> DataFrame:
    """The one-row result: counters summed over keys, with rates."""
    return detection_rates(total_counts(evaluate_by(examples, keys, **kw)))


def fit_fleet(train: DataFrame, c: float = DEFAULT_C, gamma: float | None = None, most_examples: int = MOST_EXAMPLES) -> PartitionedFit:
    """One classifier for all of ``train``.

    Up to ``most_examples`` are solved in one task, like any group of that size, and more in rounds over all partitions.
    """
    train = train.select(F.lit(True).alias("fleet"), "label", "features")
    if not 0 < train.count() <= most_examples:
        return fit_svm_partitioned(train, c=c, gamma=gamma)
    fitted = cut_lineage(fit_svm_by_key(train, ["fleet"], c=c, gamma=gamma, most_examples=most_examples))
    facts = fitted.select("gamma", "bias", "n_train", "converged").first().asDict()
    return PartitionedFit(fitted.select(F.inline("support")), **facts)


def holdout_fleet_wide(examples: DataFrame, c: float = DEFAULT_C, gamma: float | None = None, most_examples: int = MOST_EXAMPLES) -> DataFrame:
    """One row: a single classifier for all drives, fitted on every training example and counted on every test example.

    Beyond ``most_examples`` the examples stay partitioned throughout, so their number has no bound.
    """
    fit = fit_fleet(examples.filter(F.col("side") == "train"), c, gamma, most_examples)
    scored = decide(examples.filter(F.col("side") == "test").select("label", "features"), fit)
    return detection_rates(confusion_counts(scored, []))


def with_vendor(examples: DataFrame, models: DataFrame) -> DataFrame:
    """Examples with their catalogue vendor; models missing from it (and null) drop out.

    No broadcast hint: Spark broadcasts the catalogue when its measured size
    is under the automatic threshold.
    """
    cat = models.select(F.col("model").alias("__m"), "vendor")
    return examples.join(cat, examples["model"] == cat["__m"], "inner").drop("__m")


def run_holdout_experiment(spark, input_path: str, output_path: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Read telemetry with its declared schema, run the study, write the one-row result."""
    from fleetwatch.schema import DRIVE_DAYS_SCHEMA

    df = spark.read.schema(DRIVE_DAYS_SCHEMA).parquet(input_path)
    result = holdout_totals(holdout_examples(df, seed=seed), ["model"], gamma=1.0 / len(HOLDOUT_FEATURES))
    result.coalesce(1).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)
