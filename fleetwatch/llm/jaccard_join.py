"""Documents whose sets of word shingles are nearly equal, found by PartEnum signatures.

Sets of similar size that reach the wanted Jaccard similarity differ in at most k
shingles. If the shingles are dealt into more than k partitions by their hash,
two such sets agree on a whole partition. So the content of each partition is a
signature, and only sets that share a signature are compared.

Sets that share a signature gather around the bucket's least set. Such a group is
dealt into tiles of bounded size, a tile compares its sets at once through their
common shingles, and it returns no more links than it has sets, enough to hold
together whatever is similar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.buckets import SIGNED, combined, shared_buckets
from fleetwatch.llm.components import components
from fleetwatch.llm.storage import release_shuffles, written
from fleetwatch.llm.tokens import SPACED, mix, windows, words
from fleetwatch.session import ship_package

#: Sets on each side of a tile.
TILE_SETS = 512
#: Bits of the filter on texts, 8 MB whatever the input's size.
FILTER_BITS = 1 << 26
_LOW = np.uint64(16)


def shingle_sets(column: pa.Array, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, sizes, shingles): the distinct shingles of each row, block by block.

    Shingles are the leading 48 bits of their hashes. A text of fewer than
    ``length`` words has all its words as one shingle.
    """
    for w in words(column, SPACED):
        h = windows(w.hash, length)
        row = w.row[: len(h)]
        whole = row == w.row[len(w.row) - len(h) :]
        h, row = h[whole], row[whole]
        count = np.bincount(w.row, minlength=w.rows)
        for r in np.flatnonzero((count > 0) & (count < length)).tolist():
            a = int(np.searchsorted(w.row, r))
            at = int(np.searchsorted(row, r))
            h = np.insert(h, at, windows(w.hash[a : a + count[r]], int(count[r])))
            row = np.insert(row, at, r)
        if w.rows == 1:
            yield w.first, np.array([len(u := np.unique(h))]), u >> _LOW
            continue
        # Row and shingle in one number, so that one sort serves the whole block.
        both = np.unique((row.astype(np.uint64) << np.uint64(48)) | (h >> _LOW))
        sizes = np.bincount((both >> np.uint64(48)).astype(np.int64), minlength=w.rows)
        yield w.first, sizes, both & np.uint64((1 << 48) - 1)


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    total = np.concatenate(([np.uint64(0)], np.cumsum(values, dtype=np.uint64)))
    end = np.cumsum(sizes)
    return total[end] - total[end - sizes]


def set_names(sizes: np.ndarray, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit names of every set; equal sets have equal names."""
    return _sums(mix(shingles), sizes), _sums(mix(shingles ^ np.uint64(0x5DEECE66D1234567)), sizes)


class SizeBands:
    """Size bands and the number of partitions that each needs.

    Sets that reach ``percent`` lie in one band or in neighbouring ones, so a set
    takes part in its own band and in the next. In a band whose largest sets have ``r``
    shingles, two similar sets differ in at most ``k`` of them. Some partitions
    more than ``k + 1`` make it very rare that all those that agree are empty.
    """

    def __init__(self, percent: int, largest: int):
        self.first, self.differ = [], []
        low = 1
        while not self.first or self.first[-1] <= largest or len(self.first) < 3:
            high = low * 100 // percent
            self.first.append(low)
            self.differ.append(2 * high * (100 - percent) // (100 + percent))
            low = high + 1
        self.first = np.array(self.first)
        self.differ = np.array(self.differ)
        self.parts = np.where(self.differ > 0, self.differ + 4 + self.differ // 16, 0)


def signatures(sizes: np.ndarray, shingles: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, signature) of all sets in a block."""
    bands = SizeBands(percent, int(sizes.max(initial=1)) * 2)
    row = np.repeat(np.arange(len(sizes)), sizes)
    band = np.searchsorted(bands.first, sizes, side="right") - 1
    rows, names = [], []
    for step in (0, 1):
        b = np.maximum(band, 0) + step
        parts = np.where(sizes > 0, bands.parts[b], 0)
        base = np.cumsum(parts) - parts
        used = parts[row] > 0
        at = base[row[used]] + (mix(shingles[used]) % np.maximum(parts[row[used]], 1).astype(np.uint64)).astype(np.int64)
        content = np.zeros(int(parts.sum()), np.uint64)
        filled = np.zeros(len(content), bool)
        np.add.at(content, at, mix(shingles[used] + np.uint64(1)))
        filled[at] = True
        owner = np.repeat(np.arange(len(sizes)), parts)
        # Sets may agree on empty partitions alone only if no more than `differ` of their partitions are filled.
        few = np.bincount(owner, filled, minlength=len(sizes)) <= bands.differ[b]
        keep = filled | few[owner]
        index = (np.arange(len(content)) - base[owner]).astype(np.uint64)
        place = (b[owner].astype(np.uint64) << np.uint64(40)) | index
        rows.append(owner[keep])
        names.append(mix(content + mix(place + np.uint64(1)))[keep])
    return np.concatenate(rows), np.concatenate(names)


def _describe(length: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, a, b = [], [], []
            for _, sizes, shingles in shingle_sets(batch.column("text"), length):
                x, y = set_names(sizes, shingles)
                n.append(sizes)
                a.append(x)
                b.append(y)
            if n:
                columns = [np.concatenate(n).astype(np.int64), np.concatenate(a).view(np.int64), np.concatenate(b).view(np.int64)]
                yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, columns)], ["id", "n", "name", "name2"])

    return describe


def _sign(length: int, percent: int):
    """Arrow function from texts to the signatures of their sets."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sigs, names = [], []
            for _, sizes, shingles in shingle_sets(batch.column("text"), length):
                row, sig = signatures(sizes, shingles, percent)
                sigs.append(sig)
                names.append(set_names(sizes, shingles)[0][row])
            if not sigs:
                continue
            yield from combined(np.concatenate(sigs), np.concatenate(names))

    return sign


def _link_tile(length: int, percent: int):
    """Arrow function over one tile: star links that join all sets similar to each other."""

    def link(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("side", "ascending"), ("id", "ascending")]).combine_chunks()
        parts = [(sizes, shingles) for _, sizes, shingles in shingle_sets(tile.column("text").combine_chunks(), length)]
        size = np.concatenate([x for x, _ in parts])
        shingle = np.concatenate([x for _, x in parts])
        end = np.cumsum(size)
        split = int(np.searchsorted(tile.column("side").to_numpy(), 1))
        alone = tile.column("alone")[0].as_py()
        left, first = (len(size), 0) if alone else (split, split)
        # The right side's shingles in order, with their owners.
        start = int(end[first - 1]) if first else 0
        owner = np.repeat(np.arange(first, len(size)), size[first:])
        order = np.argsort(shingle[start:], kind="stable")
        known, owner = shingle[start:][order], owner[order]
        label = np.arange(len(size))
        for i in range(left if len(known) else 0):
            own = shingle[end[i] - size[i] : end[i]]
            low, high = np.searchsorted(known, own), np.searchsorted(known, own, side="right")
            n = high - low
            at = np.repeat(low - np.cumsum(n) + n, n) + np.arange(int(n.sum()))
            common = np.bincount(owner[at], minlength=len(size))
            alike = np.flatnonzero((common > 0) & (100 * common >= percent * (size[i] + size - common)))
            around = np.unique(np.append(label[alike], label[i]))
            if len(around) > 1:
                label[np.isin(label, around)] = around[0]
        moved = np.flatnonzero(label != np.arange(len(size)))
        ids = tile.column("id")
        return pa.table({"a": ids.take(pa.array(moved)), "b": ids.take(pa.array(label[moved]))})

    return link


def _likely_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose id is in ``ids`` and a few others, found without a shuffle of ``rows``.

    One bit for each value of a hash tells whether an id has it. The bits come in
    pieces of 2^15, and all of them together are small enough to broadcast at any size.
    """
    place = F.xxhash64("id").bitwiseAND(F.lit(FILTER_BITS - 1))
    piece, bit = F.shiftright(place, 15), place.bitwiseAND(F.lit((1 << 15) - 1))
    pieces = ids.groupBy(piece.alias("piece")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substr("bits", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = byte.bitwiseAND(F.call_function("shiftleft", F.lit(1), bit.bitwiseAND(F.lit(7)).cast("int"))) != 0
    return rows.join(F.broadcast(pieces), piece == F.col("piece")).where(is_set).select(*rows.columns)


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 5, percent: int = 80) -> DataFrame:
    """``(id, n_shingles, component_id)`` for every row of ``docs``.

    Words are separated by white space, with A-Z lower-cased. A document's set has
    its distinct shingles of ``length`` words, or one of all its words if it has
    fewer. Two documents link when their Jaccard similarity is at least
    ``percent`` / 100. ``component_id`` is the smallest id that links lead to, the
    document's own included. Every link counts, whatever the size of its group.

    A null text, or one without words, has an empty set and links with nothing. A
    row with a null id links with nothing and has a null component. Rows that
    share an id and a text are one document. Shingles are compared by hashes of 48 bits.
    """
    ship_package(docs.sparkSession)
    d = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = d.schema["id"].dataType.simpleString()
    sets = written(d.mapInArrow(_describe(length), f"id {kind}, n bigint, name bigint, name2 bigint"), "shingle-sets")
    classes = written(sets.where("n > 0 and id is not null").groupBy("name", "name2").agg(F.min("id").alias("id"), F.first("n").alias("n")), "set-classes")

    signed = d.where("id is not null").select("text").mapInArrow(_sign(length, percent), SIGNED)
    shared = written(shared_buckets(signed), "set-buckets")
    # The signatures' shuffle is larger than the texts; its files must not lie beside those of the steps below.
    release_shuffles(docs.sparkSession)

    # Every two sets of a bucket meet in the group of the bucket's least set.
    heads = shared.groupBy("sig").agg(F.min("name").alias("head"))
    groups = shared.join(heads, "sig").select("head", "name").distinct().join(classes.select("name", "id"), "name").select("head", "id")
    groups = written(groups, "set-groups")
    blocks = groups.groupBy("head").agg(F.ceil(F.count("*") / TILE_SETS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block")
    placed = groups.join(blocks, "head").select("head", "id", "blocks", block)
    tile = lambda k: F.struct(F.least("block", k).alias("x"), F.greatest("block", k).alias("y"), (F.col("block") > k).cast("int").alias("side"), (F.col("block") == k).alias("alone"))
    placed = placed.select("head", "id", F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), tile)).alias("t"))
    tiles = placed.join(_likely_among(d, groups), "id").select("head", "t.*", "id", "text")
    links = tiles.groupBy("head", "x", "y").applyInArrow(_link_tile(length, percent), f"a {kind}, b {kind}")
    joined = components(links, "a", "b")

    by_class = classes.join(joined, F.col("id") == F.col("node"), "left").select("name", "name2", F.coalesce("component", "id").alias("component"))
    out = sets.join(by_class, ["name", "name2"], "left")
    component = F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id"))
    return out.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("id").isNotNull(), component).alias("component_id"))
