import os

import numpy as np
import pytest
from fleetwatch.operators.kernel import _shared_parts, kernel_sums
from fleetwatch.plans.holdout import holdout_fleet_wide
from fleetwatch.session import shared_dir

SCHEMA = "label int, features array<double>"


def _table(spark, x, labels, parts=6):
    return spark.createDataFrame([(int(t), v.tolist()) for t, v in zip(labels, x)], SCHEMA).repartition(parts)


def test_skipped_terms_are_zero():
    rng = np.random.default_rng(2)
    x, v = (np.column_stack((rng.integers(0, 200, n), rng.integers(0, 1 << 48, n) // (1 << 40) * 37, rng.normal(size=n))).astype(float) for n in (700, 900))
    coef = rng.normal(size=900)
    want = np.exp(-0.07 * ((x[:, None] - v) ** 2).sum(axis=2)) @ coef
    assert np.allclose(kernel_sums(x, v, coef, 0.07), want, rtol=0, atol=1e-12)


def test_sums_over_parts_that_no_single_feature_tells_apart():
    rng = np.random.default_rng(8)
    x, v = (rng.integers(0, 10, (n, 2)) * 1000.0 + rng.normal(size=(n, 2)) for n in (2000, 3000))
    coef = rng.normal(size=3000)
    assert sum(len(a) * len(b) for a, b in _shared_parts(x, v, 30.0)) < 2000 * 3000 / 50
    want = np.exp(-0.1 * ((x[:, None] - v) ** 2).sum(axis=2)) @ coef
    assert np.allclose(kernel_sums(x, v, coef, 0.1), want, rtol=0, atol=1e-12)


def test_fleet_wide_study_in_one_task_and_over_partitions(spark):
    x = np.random.default_rng(9).normal(size=(300, 2))
    rows = [("train" if i < 200 else "test", int(v.sum() > 0), v.tolist()) for i, v in enumerate(x)]
    examples = spark.createDataFrame(rows, "side string, label int, features array<double>")
    one, spread = (holdout_fleet_wide(examples, gamma=0.5, most_examples=most).first() for most in (200, 199))
    assert one.n_failed + one.n_good == 100 and (one.n_failed, one.n_good) == (spread.n_failed, spread.n_good)
    assert abs(one.tp - spread.tp) <= 1 and abs(one.fp - spread.fp) <= 1
