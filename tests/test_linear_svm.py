import numpy as np
import pytest

from fleetwatch.operators.linear_svm import fit_linear_svms


def least_objective(x, y, c=10.0):
    """Minimum for one feature: for a given weight, the best intercept puts some example on its margin."""
    best, center, width = np.inf, 0.0, 20.0
    for _ in range(12):
        for w in np.linspace(center - width, center + width, 201):
            b = y - w * x
            value = np.maximum(0, 1 - y * (w * x + b[:, None])).mean(axis=1).min() + w * w / (2 * c * len(x))
            if value < best:
                best, at = value, w
        center, width = at, width / 8
    return best


def test_fits_reach_the_minimum_of_every_group(spark):
    rng = np.random.default_rng(5)
    rows, expected = [], {}
    for name, shift in (("apart", 9.0), ("mixed", 1.0), (None, 0.3)):
        y = np.where(rng.random(60) < 0.4, 1.0, -1.0)
        x = rng.normal(size=60) + shift * y
        rows += [(name, int(b > 0), [float(a)]) for a, b in zip(x, y)]
        expected[name] = least_objective(x, y)
    rows += [("good only", 0, [float(i)]) for i in range(4)]
    fitted = {r["model"]: r for r in fit_linear_svms(spark.createDataFrame(rows, "model string, label int, features array<double>"), ["model"]).collect()}
    for name, least in expected.items():
        assert fitted[name]["objective"] == pytest.approx(least, rel=1e-3, abs=1e-6)
        assert fitted[name]["lower_bound"] <= least + 1e-9
    assert (fitted["good only"]["weights"], fitted["good only"]["intercept"], fitted["good only"]["n_train"]) == ([0.0], -1.0, 4)


def test_no_examples_give_no_classifier(spark):
    assert fit_linear_svms(spark.createDataFrame([], "label int, features array<double>")).count() == 0
