"""Find the signatures that several texts share, however crowded a signature is."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SIGNED = "sig bigint, name bigint, salt int"


def combined(sig: np.ndarray, name: np.ndarray, counted: bool = False) -> Iterator[pa.RecordBatch]:
    """Rows ``(sig, name, salt)`` for the distinct pairs of one batch; if ``counted``, also how often each occurs, ``n``.

    If several names of a batch share a signature, their bucket is known to
    count, and they are spread by a salt. One of them also stands for the bucket with
    salt 0, where all batches meet. So no task gets more than a row a batch of a bucket.
    """
    order = np.lexsort((name, sig))
    sig, name = sig[order], name[order]
    new = np.ones(len(sig), bool)
    new[1:] = (sig[1:] != sig[:-1]) | (name[1:] != name[:-1])
    n = np.diff(np.flatnonzero(new), append=len(new)) if counted else None
    sig, name = sig[new], name[new]
    first = np.ones(len(sig), bool)
    first[1:] = sig[1:] != sig[:-1]
    several = ~first
    several[:-1] |= ~first[1:]
    salt = np.concatenate((np.zeros(int(first.sum()), np.int32), 1 + (name[several] % np.uint64(1 << 20)).astype(np.int32)))
    sig, name = np.concatenate((sig[first], sig[several])), np.concatenate((name[first], name[several]))
    columns = {"sig": sig.view(np.int64), "name": name.view(np.int64), "salt": salt}
    if counted:
        columns["n"] = np.concatenate((n[first], n[several]))
    for i in range(0, len(sig), 1 << 18):
        part = slice(i, i + (1 << 18))
        yield pa.RecordBatch.from_arrays([pa.array(c[part]) for c in columns.values()], list(columns))


def shared_buckets(signed: DataFrame) -> DataFrame:
    """``(sig, name)``, and ``n`` if counted, of all signatures that at least two names have."""
    bucket = Window.partitionBy("sig", "salt")
    several = (F.col("salt") > 0) | (F.min("name").over(bucket) != F.max("name").over(bucket))
    return signed.withColumn("several", several).where("several").drop("several", "salt").distinct()
