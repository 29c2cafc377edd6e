"""Mix text sources to target weights by hash thresholds.

Every document has a pseudo-random place on a line of 2^60 points, given by a
hash of its id. A source's mix is the documents below a threshold on that line.
The threshold comes from histograms: words are summed by source and hash
bucket, the bucket that crosses the budget is found, and only that bucket is
divided further. No source is sorted or gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.llm.storage import written

WORD = r"[^\x20\x09-\x0D]+"
PLACE_BITS = 60
LEVEL_BITS = 12


def source_targets(sizes: DataFrame, weights=(1, 2, 3), repeats: int = 3) -> DataFrame:
    """Words wanted from each source.

    ``sizes`` has one row per source, ``(source, source_size)``. Sources in
    code point order, null last, weigh ``weights`` in turn and share the sum of all
    sizes. No target exceeds ``repeats`` times its source's size; the excess
    goes to the others by weight. The shares are a water level: sources
    fill up in the order of cap / weight, and the rest stand at one level.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights) + 1)
    t = sizes.select("source", "source_size", weight.alias("weight")).withColumn("cap", F.col("source_size") * repeats)
    everything = Window.partitionBy()
    filled = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    t = t.select(
        "*",
        F.sum("source_size").over(everything).alias("total"),
        F.coalesce(F.sum("cap").over(before), F.lit(0)).alias("cap_before"),
        (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))).alias("weight_left"),
    )
    # Level if this source and all after it stay below their caps; the first source for which that holds sets it.
    t = t.withColumn("level", (F.col("total") - F.col("cap_before")) / F.col("weight_left"))
    t = t.withColumn("open", F.col("level") * F.col("weight") <= F.col("cap"))
    first_open = F.min(F.when(F.col("open"), F.struct((F.col("cap") / F.col("weight")).alias("k"), F.col("cap_before").alias("b"), F.col("level").alias("l")))).over(everything)
    target = F.when(F.col("open"), first_open["l"] * F.col("weight")).otherwise(F.col("cap"))
    return t.select("source", "source_size", target.cast("double").alias("target"))


def _thresholds(places: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source, the place up to which documents fit into the budget.

    Returns ``(source, edge, edge_words, rest)``: all documents placed before
    ``edge`` are taken, and ``rest`` words of the ``edge_words`` at it.
    """
    # One level of the histogram after the other; `prefix` is the boundary bucket found so far.
    bound = budgets.select("source", F.col("budget").alias("rest"), F.lit(0).cast("bigint").alias("prefix"), F.lit(0).cast("bigint").alias("edge_words"))
    rows = places
    for shift in range(PLACE_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        bucket = F.shiftright("place", shift)
        sums = rows.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
        running = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        sums = sums.withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0)))
        b = bound.select(F.col("source").alias("s"), "rest")
        hit = sums.join(b, F.col("source").eqNullSafe(F.col("s"))).where("before <= rest and rest < before + words")
        bound = written(hit.select("source", (F.col("rest") - F.col("before")).alias("rest"), F.col("bucket").alias("prefix"), F.col("words").alias("edge_words")), "mix-bounds")
        if shift:
            b = bound.select(F.col("source").alias("s"), "prefix")
            rows = places.join(b, F.col("source").eqNullSafe(F.col("s")) & (bucket == F.col("prefix"))).select("source", "size", "place")
    return bound.select("source", F.col("prefix").alias("edge"), "edge_words", "rest")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights=(1, 2, 3), repeats: int = 3) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes.

    Returns ``(id, size, source_size, target, taken)`` per row of ``docs``. A
    document is taken whole as often as its source's target holds the source
    (``target // source_size`` times), and once more if its hash lies below the
    source's threshold. The one document at the threshold is taken in part
    (``taken`` counts its words), so that each source meets its target to the
    word; no document exceeds ``repeats`` times its size. The same rows always
    give the same mix.

    A null text has size 0. A null source is a source of its own. Rows that
    share an id share a place; at the threshold they divide the rest in
    proportion to their sizes, rounded down. An empty table gives no rows.
    """
    place = F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit("mix")), 64 - PLACE_BITS)
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("bigint")
    d = written(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"), place.alias("place")), "mix-sizes")
    totals = d.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = written(source_targets(totals, weights, repeats), "mix-targets")
    wanted = F.least(F.round("target").cast("bigint"), F.col("source_size") * repeats)
    plan = targets.withColumn("passes", F.when(F.col("source_size") > 0, F.floor(wanted / F.col("source_size"))).otherwise(0))
    plan = plan.withColumn("budget", wanted - F.col("passes") * F.col("source_size"))
    edges = _thresholds(d.where("size > 0"), plan.select("source", "budget"))
    e = edges.select(F.col("source").alias("es"), "edge", "edge_words", "rest")
    plan = plan.join(e, F.col("source").eqNullSafe(F.col("es")), "left").drop("es").withColumnRenamed("source", "ps")
    once_more: Column = (
        F.when(F.col("place") < F.col("edge"), F.col("size"))
        .when(F.col("place") == F.col("edge"), F.expr("rest * size div edge_words"))
        .otherwise(0)
    )
    taken = F.col("passes") * F.col("size") + once_more
    joined = d.join(plan, F.col("source").eqNullSafe(F.col("ps")))
    return joined.select(F.col("id").alias(id_col), "size", "source_size", "target", taken.cast("bigint").alias("taken"))
