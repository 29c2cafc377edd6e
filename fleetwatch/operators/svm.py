"""Kernel classifiers as data: fit per group, store as a table, score next to the rows.

A classifier row holds ``gamma``, ``bias`` and ``support`` (coef, vector);
its decision value for features ``z`` is

    bias + sum(coef * exp(-gamma * ||z - vector||^2))

and it predicts failure when that is above 0. Training and scoring are
separate Spark jobs joined by the group key.

Fitting
    ``fit_svm_by_key`` solves every group exactly, one grouped Arrow task per
    group and all groups in parallel (``operators.smo``), or in rounds over all
    partitions if a group is too large for one task (``operators.partitioned_svm``).
    ``fit_svm_nystroem`` is an approximation that callers choose themselves: landmarks chosen by hash, kernel features computed in
    ``mapInPandas`` and a distributed ``LinearSVC``, folded back into one
    coefficient per landmark.

Scoring
    Arrow batches are scored next to the data against the broadcast classifier
    table, so the rows-by-support-vectors product is never shuffled. Beyond a
    measured size each classifier is sent only to the tasks that hold rows of its key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from fleetwatch.functions.hashing import uniform
from fleetwatch.operators.kernel import kernel_sums
from fleetwatch.operators.partitioned_svm import fit_svm_partitioned
from fleetwatch.operators.smo import fit_rbf_svc
from fleetwatch.session import ship_package
from fleetwatch.schema import SUPPORT_TYPE

DEFAULT_C = 10.0
#: Labelled rows that are fitted in one task at most.
MOST_EXAMPLES = 200_000
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
SCORE_SALT_BUCKETS = 64
#: Rows that a task scores at once with a classifier too large to be sent to all.
SCORE_ROWS = 200_000


def classifier_schema(df: DataFrame, keys: Sequence[str]) -> StructType:
    key_fields = [df.schema[k] for k in keys]
    return StructType(
        key_fields
        + [
            StructField("gamma", DoubleType()),
            StructField("bias", DoubleType()),
            StructField("support", SUPPORT_TYPE),
            StructField("n_train", LongType()),
            StructField("converged", BooleanType()),
        ]
    )


def _fit_group(keys: Sequence[str], c: float, gamma: float | None, eps: float):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        feats = np.array([np.asarray(v, dtype=float) for v in pdf["features"]])
        labels = pdf["label"].to_numpy()
        if len(feats):
            # A fixed row order makes the solve independent of arrival order.
            order = np.lexsort(tuple(feats[:, j] for j in range(feats.shape[1] - 1, -1, -1)) + (labels,))
            feats, labels = feats[order], labels[order]
        g = gamma if gamma is not None else (1.0 / feats.shape[1] if len(feats) else 1.0)
        res = fit_rbf_svc(feats, labels, c=c, gamma=g, eps=eps)
        support = [{"coef": float(a), "vector": [float(t) for t in v]} for a, v in zip(res.coef, res.vectors)]
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update(gamma=g, bias=float(res.bias), support=support, n_train=len(labels), converged=bool(res.converged))
        return pd.DataFrame([row])

    return fit


def fit_svm_by_key(
    examples: DataFrame,
    keys: Sequence[str] = ("model",),
    c: float = DEFAULT_C,
    gamma: float | None = None,
    eps: float = 1e-3,
    most_examples: int = MOST_EXAMPLES,
) -> DataFrame:
    """One exact RBF C-SVC per key group.

    A group of up to ``most_examples`` is solved in one grouped Arrow task, all
    such groups in parallel. The examples of a larger one stay partitioned and are solved in
    rounds to the same tolerance. Group sizes are counted first, so pass ``examples`` that are cheap to read.
    """
    keys = list(keys)
    ship_package(examples.sparkSession)
    data = examples.select(*keys, "label", "features")
    schema = classifier_schema(data, keys)
    large = data.groupBy(*keys).count().where(F.col("count") > most_examples).collect()
    of = lambda group: reduce(and_, [F.col(k).eqNullSafe(F.lit(group[k])) for k in keys], F.lit(True))
    small = data.where(~reduce(or_, map(of, large))) if large else data
    fitted = small.groupBy(*keys).applyInPandas(_fit_group(keys, c, gamma, eps), schema)
    for group in large:
        fit = fit_svm_partitioned(data.where(of(group)), c, gamma, eps)
        facts = {**group.asDict(), "gamma": fit.gamma, "bias": fit.bias, "n_train": fit.n_train, "converged": fit.converged}
        row = fit.support.agg(F.collect_list(F.struct("coef", "vector")).alias("support"))
        fitted = fitted.union(row.select(*[F.col(f.name) if f.name == "support" else F.lit(facts[f.name]).cast(f.dataType).alias(f.name) for f in schema]))
    return fitted


def fit_svm_nystroem(
    examples: DataFrame,
    c: float = DEFAULT_C,
    gamma: float | None = None,
    landmarks: int = 500,
    seed: int = 42,
    max_iter: int = 50,
) -> DataFrame:
    """Approximate RBF C-SVC for one large group, as one classifier row.

    Landmarks are the ``landmarks`` examples with the smallest seeded hash of
    their features (a repeatable uniform sample of bounded size). Each example
    maps to ``phi(x) = K(x, L) W^-1/2`` with ``W = K(L, L)``; a distributed
    ``LinearSVC`` with ``regParam = 1/(C n)`` and no feature scaling solves
    the primal, and ``W^-1/2 w`` gives one coefficient per landmark.
    """
    from pyspark.ml.classification import LinearSVC
    from pyspark.ml.functions import array_to_vector

    ship_package(examples.sparkSession)
    data = examples.select("label", "features").persist()
    cand = data.withColumn("__h", uniform(seed, F.to_json(F.col("features")))).orderBy("__h").limit(landmarks)
    land = np.array([np.asarray(r["features"], dtype=float) for r in cand.collect()])
    n_train = data.count()
    labels = {r["label"] for r in data.select("label").distinct().collect()}
    d = land.shape[1] if len(land) else 0
    g = gamma if gamma is not None else (1.0 / d if d else 1.0)
    spark = examples.sparkSession
    schema = classifier_schema(examples, [])
    if len(labels) < 2:
        bias = 1.0 if labels == {1} else -1.0
        return spark.createDataFrame([(g, bias, [], n_train, True)], schema)
    kll = np.exp(-g * ((land[:, None, :] - land[None, :, :]) ** 2).sum(axis=2))
    vals, vecs = np.linalg.eigh(kll)
    keep = vals > 1e-10 * vals.max()
    proj = vecs[:, keep] / np.sqrt(vals[keep])  # W^-1/2 restricted to its range
    bc = spark.sparkContext.broadcast((land, proj, g))

    def to_phi(batches):
        land_, proj_, g_ = bc.value
        for pdf in batches:
            x = np.array([np.asarray(v, dtype=float) for v in pdf["features"]]).reshape(len(pdf), -1)
            k = np.exp(-g_ * ((x[:, None, :] - land_[None, :, :]) ** 2).sum(axis=2))
            phi = k @ proj_
            yield pd.DataFrame({"label": pdf["label"].astype(float), "phi": list(phi)})

    phi = _sized(data, n_train).mapInPandas(to_phi, "label double, phi array<double>").select(
        "label", array_to_vector("phi").alias("phi")
    ).persist()
    svc = LinearSVC(featuresCol="phi", labelCol="label", regParam=1.0 / (c * n_train), standardization=False, maxIter=max_iter, tol=1e-6)
    model = svc.fit(phi)
    phi.unpersist()
    data.unpersist()
    w = np.asarray(model.coefficients.toArray())
    coef = proj @ w
    support = [{"coef": float(a), "vector": [float(t) for t in v]} for a, v in zip(coef, land)]
    return spark.createDataFrame([(g, float(model.intercept), support, n_train, model.summary().totalIterations < max_iter)], schema)


def standardizer(examples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: ``center`` (mean) and ``scale`` (population sd) of each feature.

    A feature with sd = 0 gets an infinite scale, so ``(x - center) / scale``
    maps it to 0 for every row, training or test.
    """
    keys = list(keys)
    el = examples.select(*keys, F.posexplode("features").alias("pos", "v"))
    stats = el.groupBy(*keys, "pos").agg(F.avg("v").alias("m"), F.stddev_pop("v").alias("s"))
    stats = stats.withColumn("s", F.when(F.col("s") > 0, F.col("s")).otherwise(F.lit(float("inf"))))
    return stats.groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "m"))), lambda t: t["m"]).alias("center"),
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "s"))), lambda t: t["s"]).alias("scale"),
    )


def standardize(x: Column, center: Column, scale: Column) -> Column:
    """``(x - center) / scale`` elementwise; ``x`` unchanged when center is null."""
    z = F.zip_with(F.zip_with(x, center, lambda a, b: a - b), scale, lambda a, s: a / s)
    return F.when(center.isNull(), x).otherwise(z)


def decision(z: Column, gamma: Column, bias: Column, support: Column) -> Column:
    """``bias + sum(coef * exp(-gamma * ||z - vector||^2))`` over ``support``."""

    def sq_dist(v):
        return F.aggregate(F.zip_with(v, z, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda p, q: p + q)

    total = F.aggregate(
        support, F.lit(0.0), lambda acc, s: acc + s["coef"] * F.exp(-gamma * sq_dist(s["vector"]))
    )
    return bias + F.coalesce(total, F.lit(0.0))


def prediction_of(dv: Column) -> Column:
    """1 when the decision value is above 0; a null decision predicts good."""
    return F.coalesce(dv > 0, F.lit(False)).cast("int")


def support_bytes(classifiers: DataFrame) -> int:
    """Measured size of the classifiers' support vectors, for the broadcast check."""
    row = classifiers.select(
        F.coalesce(
            F.sum(F.aggregate("support", F.lit(0), lambda acc, s: acc + F.size(s["vector"]) + 1)), F.lit(0)
        ).alias("n")
    ).collect()[0]
    return int(row["n"]) * 8 + classifiers.count() * 256


def attach_classifiers(
    rows: DataFrame,
    classifiers: DataFrame,
    keys: Sequence[str],
    null_safe: bool = True,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
    salt_buckets: int = SCORE_SALT_BUCKETS,
) -> DataFrame:
    """Inner join of rows to their key's classifier.

    Broadcast when the measured classifier size is under ``broadcast_limit``;
    otherwise replicate each classifier over ``salt_buckets`` salts and spread
    each key's rows over them, so a hot key does not land in one task.
    """
    keys = list(keys)
    ren = classifiers.select(*[F.col(k).alias(f"__c_{k}") for k in keys], *[c for c in classifiers.columns if c not in keys])

    def cond(r, c):
        parts = [
            (r[k].eqNullSafe(c[f"__c_{k}"]) if null_safe else r[k] == c[f"__c_{k}"]) for k in keys
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out & p
        return out

    if support_bytes(classifiers) <= broadcast_limit:
        b = F.broadcast(ren)
        joined = rows.join(b, cond(rows, b), "inner")
    else:
        salted = ren.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
        # From the row itself: a repeated task deals its rows as the lost one did.
        r = rows.withColumn("__salt", F.pmod(F.xxhash64(*rows.columns), F.lit(salt_buckets)).cast("int"))
        joined = r.join(salted, cond(r, salted) & (r["__salt"] == salted["__salt"]), "inner").drop("__salt")
    return joined.drop(*[f"__c_{k}" for k in keys])


def score(rows: DataFrame, classifiers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``decision`` and ``prediction`` to rows carrying a ``features`` vector.

    ``classifiers`` may hold ``center`` and ``scale``; then features are
    standardized first. A classifier table under the broadcast limit goes to every
    task; of a larger one, each task gets the classifier of its rows' key.
    """
    if support_bytes(classifiers) <= BROADCAST_LIMIT_BYTES:
        return score_arrow(rows, classifiers, keys)
    return score_grouped(rows, classifiers, keys)


def score_grouped(rows: DataFrame, classifiers: DataFrame, keys: Sequence[str], most_rows: int = SCORE_ROWS) -> DataFrame:
    """Score rows next to their key's classifier, about ``most_rows`` of them at a time.

    Null keys match null keys. Rows are counted by key first, so pass ``rows`` that are cheap to read.
    """
    ship_package(rows.sparkSession)
    # Nulls stay in the text, so each combination of keys has its own.
    keyed = lambda df: df.withColumn("__key", F.to_json(F.struct(*keys), {"ignoreNullFields": "false"}))
    deals = keyed(rows).groupBy("__key").agg(F.ceil(F.count(F.lit(1)) / most_rows).cast("int").alias("__deals"))
    dealt = keyed(rows).join(F.broadcast(deals), "__key").withColumn("__deal", F.pmod(F.xxhash64(*rows.columns), F.col("__deals")).cast("int")).drop("__deals")
    each = deals.select(F.col("__key"), F.explode(F.sequence(F.lit(0), F.col("__deals") - 1)).alias("__deal"))
    copies = keyed(classifiers).join(F.broadcast(each), "__key")
    schema = StructType([*rows.schema.fields, StructField("decision", DoubleType()), StructField("prediction", IntegerType())])
    names = rows.columns

    def run(own: pa.Table, classifier: pa.Table) -> pa.Table:
        own = own.select(names)
        if not len(own) or not len(classifier):
            return own.slice(0, 0).append_column("decision", pa.array([], pa.float64())).append_column("prediction", pa.array([], pa.int32()))
        support = classifier["support"].combine_chunks().flatten()
        listed = {c: classifier[c][0].as_py() if c in classifier.column_names else None for c in ("center", "scale", "gamma", "bias")}
        clf = {k: np.asarray(v, dtype=float) if isinstance(v, list) else v for k, v in listed.items()}
        clf |= {"coef": support.field("coef").to_numpy(zero_copy_only=False), "vectors": _matrix(support.field("vector"))}
        d = decision_batch(_matrix(own["features"].combine_chunks()), clf)
        own = own.append_column("decision", pa.array(d, mask=np.isnan(d)))
        return own.append_column("prediction", pa.array((np.nan_to_num(d) > 0).astype(np.int32)))

    return dealt.groupBy("__key", "__deal").cogroup(copies.groupBy("__key", "__deal")).applyInArrow(run, schema)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 0))


EXAMPLES_PER_PARTITION = 20_000


def _sized(df: DataFrame, n: int) -> DataFrame:
    """About ``EXAMPLES_PER_PARTITION`` rows per partition for iterative fits.

    Each optimizer step is a job over every partition, so small inputs run
    in few tasks. Rows are dealt evenly: with 500 landmarks each has 4 kB of
    kernel features, and a task reads all those of its partition.
    """
    want = n // EXAMPLES_PER_PARTITION + 1
    return df.coalesce(1) if want == 1 else df.repartition(want)


def collect_classifiers(classifiers: DataFrame, keys: Sequence[str], names_col: str | None = None) -> dict:
    """Classifier rows as NumPy arrays keyed by the key tuple, for a broadcast.

    Callers check ``support_bytes`` first; the table is a model or day
    catalogue, far smaller than the rows it scores.
    """
    out = {}
    for r in classifiers.collect():
        d = r.asDict()
        sup = d.get("support") or []
        vecs = np.array([s["vector"] for s in sup], dtype=float) if sup else np.zeros((0, 0))
        out[tuple(d[k] for k in keys)] = {
            "id": d.get("classifier_id"),
            "names": list(d[names_col]) if names_col else None,
            "center": None if d.get("center") is None else np.asarray(d["center"], dtype=float),
            "scale": None if d.get("scale") is None else np.asarray(d["scale"], dtype=float),
            "gamma": float(d["gamma"]),
            "bias": float(d["bias"]),
            "coef": np.array([s["coef"] for s in sup], dtype=float),
            "vectors": vecs,
        }
    return out


def decision_batch(x: np.ndarray, clf: dict) -> np.ndarray:
    """Decision values of rows ``x`` under one collected classifier.

    A classifier with a center but no scale cannot standardize its input;
    its decisions are NaN (null in the output) and predict good.
    """
    if clf["center"] is not None and clf["scale"] is None:
        return np.full(len(x), np.nan)
    z = x if clf["center"] is None else (x - clf["center"]) / clf["scale"]
    return clf["bias"] + kernel_sums(z, clf["vectors"], clf["coef"], clf["gamma"])


def score_arrow(
    rows: DataFrame,
    classifiers: DataFrame,
    keys: Sequence[str],
    input_columns: Sequence[str] | None = None,
    names_col: str | None = None,
    preset: Sequence[str] | None = None,
    with_id: bool = False,
) -> DataFrame:
    """Score rows in Arrow batches against a broadcast classifier table.

    The input vector is either the rows' ``features`` array (positions
    looked up by name in ``preset`` when classifiers list names) or, with
    ``input_columns``, the row columns each classifier lists in
    ``names_col``. Rows whose key has no classifier are dropped, with null
    keys matching null keys.
    """
    from pyspark.sql.types import IntegerType as _Int

    keys = list(keys)
    spark = rows.sparkSession
    ship_package(spark)
    table = collect_classifiers(classifiers, keys, names_col)
    bc = spark.sparkContext.broadcast(table)
    fields = list(rows.schema.fields)
    if with_id:
        fields.append(StructField("classifier_id", LongType()))
    fields += [StructField("decision", DoubleType()), StructField("prediction", _Int())]
    schema = StructType(fields)
    pos = {n: i for i, n in enumerate(preset)} if preset else None
    cols_in = list(input_columns) if input_columns else None

    def run(batches):
        tab = bc.value
        for pdf in batches:
            if pdf.empty:
                continue
            code = pdf.groupby(keys, dropna=False, sort=False).ngroup().to_numpy()
            firsts = pdf[keys].iloc[np.unique(code, return_index=True)[1]].astype(object)
            groups = [tuple(None if pd.isna(v) else v for v in row) for row in firsts.itertuples(index=False)]
            keep = np.array([g in tab for g in groups])[code]
            pdf, code = pdf[keep].reset_index(drop=True), code[keep]
            if pdf.empty:
                continue
            dec = np.zeros(len(pdf))
            ids = np.zeros(len(pdf), dtype=np.int64)
            for g in np.unique(code):
                clf = tab[groups[g]]
                idx = np.flatnonzero(code == g)
                if cols_in is not None:
                    x = pdf.loc[idx, clf["names"]].to_numpy(dtype=float)
                else:
                    x = np.array([np.asarray(v, dtype=float) for v in pdf.loc[idx, "features"]])
                    if clf["names"] is not None and pos is not None:
                        x = x[:, [pos[n] for n in clf["names"]]]
                dec[idx] = decision_batch(x, clf)
                ids[idx] = clf["id"] if clf["id"] is not None else 0
            if with_id:
                pdf["classifier_id"] = ids
            pdf["decision"] = pd.array(np.where(np.isnan(dec), None, dec), dtype="Float64")
            pdf["prediction"] = (np.nan_to_num(dec, nan=0.0) > 0).astype(np.int32)
            yield pdf

    return rows.mapInPandas(run, schema)
