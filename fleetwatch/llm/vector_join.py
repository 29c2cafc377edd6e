"""All pairs of embeddings within a cosine threshold, by a range join over pivots.

On unit vectors a cosine threshold is a distance r. Every vector belongs to the
cell of its nearest pivot. By the triangle inequality, a vector can only have a
partner in another cell if that cell's pivot is at most 2r farther than its own,
and it is copied to those cells. Cells are then joined independently, in tiles of bounded
size, so a crowded cell is shared by many tasks.

How much the inequality saves depends on the data: vectors spread evenly over
many dimensions are about equally far from all pivots and go to most cells.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.components import components
from fleetwatch.llm.storage import written
from fleetwatch.session import ship_package

CELL_ROWS = 8192
MOST_PIVOTS = 1024
_SLACK = 1e-6


def unit_vectors(column: pa.Array) -> np.ndarray:
    """Rows of equal length as unit vectors in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    v = flat.reshape(len(column), -1)
    v = v / np.abs(v).max(axis=1, keepdims=True)
    return v / np.sqrt((v * v).sum(axis=1, keepdims=True))


def _assign(held, reach: float):
    """Arrow function that sends each vector to its own cell and to those its partners may lie in."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots: dict[int, np.ndarray] = held.value
        for batch in batches:
            table = pa.Table.from_batches([batch])
            size = table.column("vec").combine_chunks().value_lengths().to_numpy()
            for n in np.unique(size).tolist():
                part = table.filter(pa.array(size == n)).combine_chunks().to_batches()[0]
                near = pivots[n]
                away = np.sqrt(np.maximum(2 - 2 * unit_vectors(part.column("vec")) @ near.T, 0))
                home = away.argmin(axis=1)
                # Of two cells, the pair is looked for in the one with the lower number.
                sent = away - away.min(axis=1, keepdims=True) <= reach
                sent &= np.arange(len(near)) <= home[:, None]
                row, cell = np.nonzero(sent)
                moved = pa.Table.from_batches([part]).take(pa.array(row))
                yield from moved.append_column("cell", pa.array(cell + (n << 20))).append_column("guest", pa.array(cell != home[row])).to_batches(1 << 13)

    return assign


def _link_tile(threshold: float):
    """Arrow function over one tile: links of each vector, and star edges that join what is linked."""

    def link(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("side", "ascending"), ("id", "ascending")]).combine_chunks()
        side = tile.column("side").to_numpy()
        weight = tile.column("copies").to_numpy()
        v = unit_vectors(tile.column("vec").combine_chunks())
        split = int(np.searchsorted(side, 1))
        a, b = slice(0, split), slice(split, len(v))
        if tile.column("alone")[0].as_py():
            a = b = slice(0, len(v))
        links, label = np.zeros(len(v), np.int64), np.arange(len(v))
        same = a == b  # a block joined with itself
        step = max(1, (4 << 20) // max(1, b.stop - b.start))
        for i in range(a.start, a.stop, step):
            rows = slice(i, min(i + step, a.stop))
            near = v[rows] @ v[b].T >= threshold
            if same:
                near[np.arange(near.shape[0]), np.arange(rows.start, rows.stop)] = False
            else:
                links[b] += weight[rows] @ near
            links[rows] += near @ weight[b]
            for k in np.flatnonzero(near.any(axis=1)).tolist():
                around = np.unique(np.append(label[b][near[k]], label[i + k]))
                if len(around) > 1:
                    label[np.isin(label, around)] = around[0]
        used = np.flatnonzero(links)
        ids = tile.column("id").take(pa.array(used))
        return pa.table({"id": ids, "links": pa.array(links[used]), "head": tile.column("id").take(pa.array(label[used]))})

    return link


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vec_col: str = "embedding", threshold: float = 0.95) -> DataFrame:
    """``(id, n_links, component_id, kept)`` for every row of ``vectors``.

    Two vectors link when their cosine, in double precision, is at least
    ``threshold`` (above 0). ``n_links`` counts the other rows that a row links with and
    ``component_id`` is the smallest id that links lead to, its own included;
    ``kept`` marks the row with that id.

    Vectors that are null, empty or zero, or hold null or non-finite components,
    link with nothing; nor do rows with a null id, whose component is null.
    Vectors of different lengths do not link. Equal vectors are compared once,
    so repeated rows cost little; each counts as a row of its own.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    vec = F.col("vec")
    usable = F.coalesce(F.col("id").isNotNull() & (F.size(vec) > 0) & ~F.exists(vec, bad) & F.exists(vec, lambda x: x != 0), F.lit(False))
    name = F.when(usable, F.unhex(F.sha2(F.array_join(vec.cast("array<string>"), ","), 256)))
    v = vectors.select(F.col(id_col).alias("id"), F.col(vec_col).alias("vec")).withColumn("name", name)
    kind = v.schema["id"].dataType.simpleString()
    classes = written(v.where("name is not null").groupBy("name").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vec").alias("vec")), "vectors")

    # Pivots: a few vectors of each length, drawn by hash; their number is bounded.
    pivots = {}
    for r in classes.groupBy(F.size("vec").alias("n")).count().collect():
        wanted = min(MOST_PIVOTS, math.ceil(r["count"] / CELL_ROWS))
        drawn = classes.where(F.size("vec") == r["n"]).orderBy(F.xxhash64("name"), "name").limit(wanted).select("vec").toArrow()
        pivots[r["n"]] = unit_vectors(drawn.column("vec").combine_chunks())
    held = spark.sparkContext.broadcast(pivots)
    reach = 2 * math.sqrt(2 - 2 * threshold) + _SLACK
    element = v.schema["vec"].dataType.simpleString()
    cells = classes.select("id", "copies", "vec").mapInArrow(_assign(held, reach), f"id {kind}, copies bigint, vec {element}, cell bigint, guest boolean")
    cells = written(cells, "vector-cells")

    # Each side of a cell is dealt into blocks, and every two blocks that may hold partners meet in a tile.
    blocks = cells.groupBy("cell").agg(
        F.ceil(F.count_if(~F.col("guest")) / CELL_ROWS).cast("int").alias("homes"), F.ceil(F.count_if("guest") / CELL_ROWS).cast("int").alias("guests")
    )
    c = cells.join(blocks, "cell").withColumn("block", F.pmod(F.xxhash64("id"), F.when(F.col("guest"), F.col("guests")).otherwise(F.col("homes"))).cast("int"))
    tile = lambda x, y, side, alone=False: F.struct(x.cast("int").alias("x"), y.cast("int").alias("y"), F.lit(side).alias("side"), F.lit(alone).alias("alone"))
    block, zero = F.col("block"), F.lit(0)
    upto = lambda a, b: F.when(b > a, F.sequence(a, b - 1)).otherwise(F.array().cast("array<int>"))
    as_home = F.concat(
        F.array(tile(block, block, 0, True)),
        F.transform(upto(block + 1, F.col("homes")), lambda k: tile(block, k, 0)),
        F.transform(upto(zero, block), lambda k: tile(k, block, 1)),
        F.transform(upto(zero, F.col("guests")), lambda k: tile(block, -1 - k, 0)),
    )
    as_guest = F.transform(upto(zero, F.col("homes")), lambda k: tile(k, -1 - block, 1))
    tiles = c.select("cell", "id", "copies", "vec", F.explode(F.when(F.col("guest"), as_guest).otherwise(as_home)).alias("t"))
    tiles = tiles.select("cell", "t.*", "id", "copies", "vec")
    found = tiles.groupBy("cell", "x", "y").applyInArrow(_link_tile(threshold), f"id {kind}, links bigint, head {kind}")
    found = written(found, "vector-links")

    joined = components(found, "id", "head")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    by_class = classes.select("name", "id", "copies").join(links, "id", "left").join(joined, F.col("id") == F.col("node"), "left")
    by_class = by_class.select("name", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    out = v.select("id", "name").join(by_class, "name", "left")
    component = F.coalesce("component", "id")
    return out.select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(False)).alias("kept")
    )
