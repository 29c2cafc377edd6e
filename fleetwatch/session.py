"""Shared storage for checkpoints and written tables.

Jobs that write tables or cut lineage use the folder named by the cluster's
``spark.checkpoint.dir``, which must be shared storage visible to every
executor. Only a local-mode session without that setting falls back to a fresh
temporary folder, since there the driver and its executor threads share one
disk.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
_FALLBACK_CONF = "fleetwatch.local.workdir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared work folder; also makes it the RDD checkpoint dir."""
    sc = spark.sparkContext
    path = sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(_FALLBACK_CONF, None)
    if not path:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder for jobs that write tables")
        path = tempfile.mkdtemp(prefix="fleetwatch-")
        spark.conf.set(_FALLBACK_CONF, path)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(path, "checkpoints"))
    return path


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder for one run's outputs."""
    return os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


class RunTable:
    """A table in a folder of its own, which is removed when a newer version replaces it.

    Loops that rewrite their state keep only one copy of it this way.
    """

    def __init__(self, df: DataFrame, label: str):
        self.spark, self.schema, self.label = df.sparkSession, df.schema, label
        self.path = new_run_dir(self.spark, label)
        df.write.parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def remove(self) -> None:
        """Delete the folder that this object wrote."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def replaced(self, df: DataFrame) -> RunTable:
        """Write ``df``, which may read this table, and remove this one."""
        new = RunTable(df, self.label)
        self.remove()
        return new


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    Grouped and batched pandas functions run in executor-side Python
    processes; when the package is not installed there, a zipped copy is
    distributed with ``addPyFile``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import zipfile

    pkg = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg)
    target = os.path.join(tempfile.mkdtemp(prefix="fleetwatch-pkg-"), "fleetwatch.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _dirs, files in os.walk(pkg):
            if "__pycache__" in dirpath:
                continue
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, f)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(target)
    _SHIPPED.add(app)


def cut_lineage(df):
    """Checkpoint ``df`` to the shared folder, computing it only once.

    A reliable checkpoint of an unpersisted plan evaluates it twice (once
    for the action, once more to write the files), so it is persisted for
    the duration of the write. The result survives the loss of executors.
    """
    shared_dir(df.sparkSession)
    df = df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
