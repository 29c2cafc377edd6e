"""Linear SVMs per group, fitted to their optimum by Newton steps over the data.

A group of n examples minimizes the mean hinge loss plus ``||w||^2 / (2 C n)``;
the intercept is not penalized. The hinge is smoothed, ``t log(1 + exp(u / t))``,
and ``t`` falls towards 0. A step needs only sums over the rows, one small matrix
a group, so it is one Spark job for all groups together, whatever their size.
The smoothed optimum also bounds the true minimum from below. A group is
finished when its objective is that close to the bound.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetwatch.session import cut_lineage, ship_package

DEFAULT_C = 10.0
ROWS_PER_PARTITION = 200_000
#: Relative and absolute distance to the lower bound at which a fit is finished.
RELATIVE_GAP, ABSOLUTE_GAP = 5e-4, 5e-7
SMOOTHING_FACTOR = 0.3


def example_sums(x: np.ndarray, y: np.ndarray, v: np.ndarray, t: float) -> np.ndarray:
    """Sums over examples: hinge, smoothed hinge, entropy, gradient and Hessian at ``v``.

    ``x`` ends in a column of ones, whose weight is the intercept.
    """
    u = 1 - y * (x @ v)
    e = np.exp(-np.abs(u) / t)
    soft = np.maximum(u, 0) + t * np.log1p(e)
    p = np.where(u > 0, 1, e) / (1 + e)
    entropy = np.log1p(e) + np.abs(u) / t * e / (1 + e)
    hessian = (x * (e / (1 + e) ** 2 / t)[:, None]).T @ x
    return np.concatenate(([np.maximum(u, 0).sum(), soft.sum(), entropy.sum()], -(p * y) @ x, hessian.ravel()))


class GroupFit:
    """The state of one group's fit, on standardized features."""

    def __init__(self, n: int, mean: np.ndarray, scale: np.ndarray, c: float):
        self.n, self.mean, self.scale = n, mean, np.where(scale > 0, scale, 1.0)
        # The penalty holds for the weights on the original scale.
        self.penalty = np.append(1 / (c * n * self.scale**2), 0.0)
        self.at = self.tried = np.zeros(len(mean) + 1)
        self.value, self.t, self.length = np.inf, 1.0, 1.0
        self.step, self.slope = np.zeros_like(self.at), 0.0
        self.objective, self.bound, self.best = np.inf, 0.0, self.at

    def advance(self, sums: np.ndarray) -> bool:
        """Take the sums at ``tried`` and choose the next point; True when finished."""
        d = len(self.at)
        hinge, soft, entropy = sums[:3] / self.n
        ridge = 0.5 * float(self.penalty @ self.tried**2)
        if hinge + ridge < self.objective:
            self.objective, self.best = hinge + ridge, self.tried
        if soft + ridge > self.value - 1e-4 * self.length * self.slope and self.length > 1e-9:
            self.length /= 4
            self.tried = self.at + self.length * self.step
            return False
        self.at, self.value = self.tried, soft + ridge
        gradient = sums[3 : 3 + d] / self.n + self.penalty * self.at
        hessian = sums[3 + d :].reshape(d, d) / self.n + np.diag(self.penalty)
        hessian += np.eye(d) * (1e-13 * np.trace(hessian) + 1e-300)
        self.step = -np.linalg.lstsq(hessian, gradient, rcond=None)[0]
        self.slope, self.length = max(0.0, float(-gradient @ self.step)), 1.0
        if self.slope <= 0.01 * self.t * entropy + 1e-9:
            self.bound = max(self.bound, self.value - self.slope - self.t * entropy)
            if self.objective - self.bound <= RELATIVE_GAP * self.objective + ABSOLUTE_GAP:
                return True
            self.t *= SMOOTHING_FACTOR
            self.value, self.slope = np.inf, 0.0
            # The same point is tried again: its sums change with the smoothing.
            self.tried = self.at
            return False
        self.tried = self.at + self.step
        return False

    def weights(self) -> tuple[list[float], float]:
        """Weights and intercept for features on their original scale."""
        w = self.best[:-1] / self.scale
        return [float(a) for a in w], float(self.best[-1] - w @ self.mean)


def _sum_batches(fits: dict[int, GroupFit]):
    state = {g: (f.mean, f.scale, f.tried, f.t) for g, f in fits.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            group = batch.column("g").to_numpy()
            y = batch.column("y").to_numpy()
            x = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(len(y), -1)
            for g in np.unique(group).tolist():
                if g in state:
                    mean, scale, v, t = state[g]
                    rows = group == g
                    z = np.column_stack(((x[rows] - mean) / scale, np.ones(int(rows.sum()))))
                    total[g] = total.get(g, 0) + example_sums(z, y[rows], v, t)
        for g, sums in total.items():
            yield pa.RecordBatch.from_pydict({"g": pa.array([g] * len(sums), pa.int32()), "i": pa.array(range(len(sums)), pa.int32()), "v": sums})

    return run


def fit_linear_svms(examples: DataFrame, keys: Sequence[str] = (), c: float = DEFAULT_C, max_steps: int = 500) -> DataFrame:
    """One row per group: keys, ``n_train``, ``weights``, ``intercept``, ``objective`` and ``lower_bound``.

    ``examples`` has ``label`` (1 or 0) and ``features``, all of one length and
    without nulls. A null key is a group. A group of one class has zero weights and
    its class as the intercept. No group's minimum lies below its ``lower_bound``;
    a fit that does not come close to it within ``max_steps`` raises an error.
    The driver holds one small matrix per group, so keys are models or other
    catalogue entries, not drives. No examples give no rows.
    """
    keys = list(keys)
    spark = examples.sparkSession
    ship_package(spark)
    y = (F.col("label") * 2 - 1).cast("double").alias("y")
    data = cut_lineage(examples.select(*keys, y, F.col("features").cast("array<double>").alias("features")))
    width = data.select(F.max(F.size("features"))).first()[0] or 0
    moments = [f(F.col("features")[i]).alias(f"{name}{i}") for name, f in (("mean", F.avg), ("scale", F.stddev_pop)) for i in range(width)]
    groups = data.groupBy(*keys).agg(F.count("*").alias("n"), F.min("y").alias("low"), F.max("y").alias("high"), *moments).where("n > 0").collect()
    fits, results = {}, {}
    for g, r in enumerate(groups):
        if r["low"] == r["high"]:
            results[g] = ([0.0] * width, float(r["low"]), 0.0, 0.0)
        else:
            fits[g] = GroupFit(r["n"], *(np.array([r[f"{name}{i}"] for i in range(width)]) for name in ("mean", "scale")), c)

    named = examples.select(*keys).schema.add("g", T.IntegerType())
    if keys:
        index = spark.createDataFrame([(*[r[k] for k in keys], g) for g, r in enumerate(groups)], named)
        index = index.select(*[F.col(k).alias(f"_{k}") for k in keys], "g")
        same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
        data = data.join(F.broadcast(index), same)
    else:
        data = data.withColumn("g", F.lit(0))
    data = data.select("g", "y", "features").coalesce(1 + sum(r["n"] for r in groups) // ROWS_PER_PARTITION).persist()
    try:
        for _ in range(max_steps):
            if not fits:
                break
            parts = data.mapInArrow(_sum_batches(fits), "g int, i int, v double")
            sums = {g: np.zeros(3 + (width + 1) * (width + 2)) for g in fits}
            for r in parts.groupBy("g", "i").agg(F.sum("v").alias("v")).collect():
                sums[r["g"]][r["i"]] = r["v"]
            for g in [g for g, f in fits.items() if f.advance(sums[g])]:
                f = fits.pop(g)
                results[g] = (*f.weights(), float(f.objective), float(f.bound))
    finally:
        data.unpersist()
    if fits:
        raise RuntimeError(f"{len(fits)} linear SVMs did not reach their optimum in {max_steps} steps")
    schema = examples.select(*keys).schema.add("n_train", T.LongType()).add("weights", T.ArrayType(T.DoubleType()))
    for name in ("intercept", "objective", "lower_bound"):
        schema = schema.add(name, T.DoubleType())
    return spark.createDataFrame([(*[groups[g][k] for k in keys], groups[g]["n"], *results[g]) for g in sorted(results)], schema)
