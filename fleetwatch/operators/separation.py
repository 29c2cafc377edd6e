"""How well single readings tell two classes apart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.session import cut_lineage


def separation(rows: DataFrame, columns: Sequence[str], keys: Sequence[str] = ("model",), label: str = "label") -> DataFrame:
    """Per key and column, the share of (label 1, label 0) row pairs in which the first has the higher value.

    Equal values count half, so 0.5 separates nothing and 0 and 1 separate
    fully (the area under the ROC curve). Returns the keys, ``attribute``, ``n_failed``, ``n_good``
    and ``separation``; a key without rows of both labels is absent. Values must not be null.

    Rows are first counted by value. The counts are then sorted in ranges over all
    tasks; every range adds up its own good rows and gets the number of those below it from
    the other ranges' totals, so no key is sorted in one task.
    """
    keys = list(keys)
    one, zero = (F.sum(F.when(F.col(label) == v, 1).otherwise(0)) for v in (1, 0))
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).alias("value")) for c in columns])).alias("v")
    group = [*keys, "attribute"]
    counts = rows.select(*keys, label, values).select(*keys, label, "v.*").groupBy(*group, "value").agg(one.alias("failed"), zero.alias("good"))
    # Checkpointed, because a range keeps its number only as long as it isn't computed again.
    counts = cut_lineage(counts.repartitionByRange(*group, "value").withColumn("range", F.spark_partition_id()))

    totals = counts.groupBy(*group, "range").agg(F.sum("good").alias("good"))
    below = totals.select(*group, "range", (F.sum("good").over(Window.partitionBy(*group).orderBy("range")) - F.col("good")).alias("below"))
    c, b = counts.alias("c"), below.alias("b")
    same = F.col("c.range") == F.col("b.range")
    for k in group:
        same = same & F.col(f"c.{k}").eqNullSafe(F.col(f"b.{k}"))
    within = F.sum("good").over(Window.partitionBy(*group, "range").orderBy("value")) - F.col("good")
    ranked = c.join(b, same).select("c.*", "below").withColumn("below", F.col("below") + within)
    # Twice the number of pairs won; decimals keep the sums exact.
    won = F.sum(F.col("failed").cast("decimal(19,0)") * (2 * F.col("below") + F.col("good")).cast("decimal(19,0)"))
    out = ranked.groupBy(*group).agg(F.sum("failed").alias("n_failed"), F.sum("good").alias("n_good"), won.alias("won")).where("n_failed > 0 and n_good > 0")
    share = F.col("won").cast("double") / (2 * F.col("n_failed").cast("double") * F.col("n_good"))
    return out.select(*group, "n_failed", "n_good", share.alias("separation"))
