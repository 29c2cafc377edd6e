import numpy as np
from pyspark.sql import functions as F

from fleetwatch import jobs
from fleetwatch.operators.kernel import kernel_sums
from fleetwatch.operators.svm import _sized, fit_svm_by_key


def test_groups_too_large_for_a_task_get_the_same_classifier(spark):
    rng = np.random.default_rng(4)
    rows = [(m, int(x.sum() + rng.normal() > 0), x.tolist()) for m, n in (("a", 90), (None, 70), ("b", 12)) for x in rng.normal(size=(n, 2))]
    df = spark.createDataFrame(rows, "model string, label int, features array<double>")
    together, spread = ({r.model: r for r in fit_svm_by_key(df, most_examples=most).collect()} for most in (1000, 50))
    assert set(together) == set(spread) == {"a", "b", None}
    for model, one in together.items():
        other = spread[model]
        assert (one.n_train, one.gamma, one.converged) == (other.n_train, other.gamma, other.converged)
        x = rng.normal(size=(50, 2))
        a, b = (r.bias + kernel_sums(x, np.array([s.vector for s in r.support]), np.array([s.coef for s in r.support]), r.gamma) for r in (one, other))
        assert np.allclose(a, b, atol=3e-3)


def test_kernel_features_lie_in_even_partitions(spark):
    uneven = spark.range(50_000).repartition(40, F.lit(1))
    sizes = _sized(uneven, 50_000).groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == 3 and max(r["count"] for r in sizes) < 20_000


def test_approximate_fit_of_the_largest_group(spark, data_root):
    (fit,) = jobs.fit_svm_large_group_approx(spark, f"{data_root}/sf0.001").collect()
    assert fit["n_train"] > 0 and len(fit["support"]) <= 500
