import numpy as np
import pytest

from fleetwatch import jobs
from fleetwatch.operators.separation import separation


def test_separation_equals_all_pairs(spark):
    rng = np.random.default_rng(0)
    rows = [(m, int(rng.random() < 0.3), int(rng.integers(0, 5)), int(rng.integers(-(1 << 50), 1 << 50)), 7) for m in ["a"] * 300 + [None] * 40 for _ in (0,)]
    rows += [("only good", 0, 1, 2, 7), ("only failed", 1, 1, 2, 7)]
    df = spark.createDataFrame(rows, "model string, label int, few bigint, many bigint, same bigint")
    got = {(r.model, r.attribute): (r.n_failed, r.n_good, r.separation) for r in separation(df.repartition(5), ["few", "many", "same"]).collect()}
    want = {}
    for model in ("a", None):
        for i, name in enumerate(["few", "many", "same"], 2):
            one, zero = (np.array([r[i] for r in rows if r[0] == model and r[1] == v]) for v in (1, 0))
            won = (one[:, None] > zero).sum() + (one[:, None] == zero).sum() / 2
            want[model, name] = (len(one), len(zero), pytest.approx(won / len(one) / len(zero), abs=1e-12))
    assert got == want


def _rows(n, seed):
    rng = np.random.default_rng(seed)
    models = ["a", "b", None]
    return [(f"s{i // 2}", models[min(i // 2 % 5, 2)], int(x[0] + rng.normal() > 0.3), [*x.tolist(), 4.0]) for i, x in enumerate(rng.normal(size=(n, 2)))] + [("x", "single", 1, [0.0] * 3)]


def test_every_setting_sees_the_same_examples(spark, data_root):
    path = f"{data_root}/sf0.001"
    got = jobs.cross_validate_svm(spark, path).collect()
    assert len(got) == 9 and len({(r.n_failed, r.n_good) for r in got}) == 1
