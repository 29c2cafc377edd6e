"""Repeatable randomness from a seeded digest.

Every random choice (drive split, per-drive sample, Bernoulli sample) uses the
MD5 hex digest of the seed and the row's values joined with ``'|'``. Nulls and
their separators are left out, dates print as YYYY-MM-DD. The result does not
depend on partitioning or on the engine that evaluates it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def digest(seed, *cols) -> Column:
    """MD5 hex digest of ``seed|col1|col2...`` (null values skipped)."""
    parts = [F.lit(str(seed))] + [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in cols]
    return F.md5(F.concat_ws("|", *parts))


def uniform(seed, *cols) -> Column:
    """A value in [0, 1): the digest's first 8 hex digits over 2^32."""
    head = F.substring(digest(seed, *cols), 1, 8)
    return F.conv(head, 16, 10).cast("bigint").cast("double") / F.lit(4294967296.0)
