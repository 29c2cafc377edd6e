"""A classifier that is sent only to its own rows decides like one sent to all tasks."""

import numpy as np
import pytest

from fleetwatch.operators.svm import score_arrow, score_grouped


def test_classifiers_too_large_for_every_task_score_alike(spark):
    rng = np.random.default_rng(8)
    rows = spark.createDataFrame([(m, i, rng.normal(size=2).tolist()) for i in range(40) for m in ("a", None, "none")], "model string, id int, features array<double>")
    made = [(m, 0.5, b, [(float(w), rng.normal(size=2).tolist()) for w in rng.normal(size=n)]) for m, b, n in (("a", 0.1, 9), (None, -0.2, 5), ("b", 1.0, 0))]
    classifiers = spark.createDataFrame(made, "model string, gamma double, bias double, support array<struct<coef:double,vector:array<double>>>")
    want, got = ({(r.model, r.id): r for r in df.collect()} for df in (score_arrow(rows, classifiers, ["model"]), score_grouped(rows, classifiers, ["model"], 7)))
    assert want.keys() == got.keys() and len(got) == 80
    for k, r in got.items():
        assert r.decision == pytest.approx(want[k].decision) and r.prediction == want[k].prediction
