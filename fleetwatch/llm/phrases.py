"""Mine phrases: words that stand together more often than their own frequency explains.

Words are numbered by frequency. In each task a pair of numbers is the address of a cell in a
square tile: tiles with many pairs are counted in a dense array, the
others as sorted coordinates. Spark adds the counts of all tasks. The frequent
pairs are then numbered in the same way and paired with the word that follows,
which counts phrases of three words, and so on.

Only the first ``NUMBERED`` words or pairs have a number. The rest goes by its hash and
is always counted as coordinates, so what is sent to the tasks has a fixed size and
nothing is left out. A bit table of fixed size, too, keeps most pairs away that have an infrequent part;
what passes it by chance is dropped once all counts are added.

Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.llm.storage import written
from fleetwatch.llm.tokens import mix, word_bytes, words
from fleetwatch.session import ship_package

NUMBERED = 1 << 17
TILE = 1 << 10
FILTER_BITS = 26
UNKNOWN = "und"

_BREAKS = b".,;:!?\x0a\x0b\x0c\x0d"
_IS_WORD = word_bytes([0x20, 0x09, *_BREAKS])
_IS_BREAK = np.isin(np.arange(256), list(_BREAKS))


class Known(NamedTuple):
    """What tasks know of the frequent phrases of one length."""

    hashes: np.ndarray  # of the numbered ones, sorted
    numbers: np.ndarray
    bits: np.ndarray  # by hash: may be frequent

    def maybe(self, h: np.ndarray) -> np.ndarray:
        at = h >> np.uint64(64 - FILTER_BITS)
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def number(self, h: np.ndarray) -> np.ndarray:
        """The number, or the hash with its highest bit set."""
        if not len(self.hashes):
            return (h | np.uint64(1 << 63)).view(np.int64)
        at = np.minimum(np.searchsorted(self.hashes, h), len(self.hashes) - 1)
        return np.where(self.hashes[at] == h, self.numbers[at], (h | np.uint64(1 << 63)).view(np.int64))


def _joined(left, right):
    """Hash of a phrase from those of its two parts; the same in NumPy and SQL."""
    if isinstance(left, np.ndarray):
        for step in (13, -7, 17):
            left = left ^ (left << np.uint64(step) if step > 0 else left >> np.uint64(-step))
        return left ^ right
    for step in (13, -7, 17):
        left = left.bitwiseXOR(F.shiftleft(left, step) if step > 0 else F.shiftrightunsigned(left, -step))
    return left.bitwiseXOR(right)


class _Block(NamedTuple):
    """Words of some texts: hashes that differ by language, and whether the next word follows in the same piece."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray
    follows: np.ndarray


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Block, pa.Array]]:
    """Blocks of ``(text, lang, seed)`` rows, each with the languages of its rows."""
    for batch in batches:
        seeds = mix(batch.column(2).to_numpy().view(np.uint64))
        for w in words(batch.column(0), _IS_WORD):
            if len(w.hash):
                piece = np.cumsum(_IS_BREAK[w.data])[w.start]
                follows = np.zeros(len(w.hash), bool)
                follows[:-1] = (w.row[1:] == w.row[:-1]) & (piece[1:] == piece[:-1])
                h = mix(w.hash ^ seeds[w.first + w.row])
                yield _Block(w.data, w.start, w.end, w.row, h, follows), batch.column(1).slice(w.first, w.rows)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b, langs in _blocks(batches):
        hashes, first, n = np.unique(b.hash, return_index=True, return_counts=True)
        start, length = b.start[first], (b.end - b.start)[first]
        ends = np.cumsum(length)
        text = b.data[np.repeat(start - ends + length, length) + np.arange(ends[-1])]
        offsets = np.concatenate(([0], ends)).astype(np.int64)
        found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(text)])
        columns = [hashes.view(np.int64), langs.take(pa.array(b.row[first])), found.cast(pa.binary()), n]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["hash", "lang", "text", "n"])


def _coordinates(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs and how often each occurs, from sorted coordinates."""
    order = np.lexsort((right, left))
    left, right = left[order], right[order]
    new = np.ones(len(left), bool)
    new[1:] = (left[1:] != left[:-1]) | (right[1:] != right[:-1])
    return left[new], right[new], np.diff(np.flatnonzero(new), append=len(new))


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs and how often each occurs, by tiles of numbers; hashes are negative and have no tile."""
    side = NUMBERED // TILE
    numbered = (left >= 0) & (right >= 0)
    found = [_coordinates(left[~numbered], right[~numbered])]
    left, right = left[numbered], right[numbered]
    tile = left // TILE * side + right // TILE
    sizes = np.bincount(tile, minlength=side * side)
    dense = sizes >= TILE * TILE // 16
    for t in np.flatnonzero(dense):
        here = tile == t
        cells = np.bincount(left[here] % TILE * TILE + right[here] % TILE, minlength=TILE * TILE)
        full = np.flatnonzero(cells)
        found.append((full // TILE + t // side * TILE, full % TILE + t % side * TILE, cells[full]))
    codes, n = np.unique((left * NUMBERED + right)[~dense[tile]], return_counts=True)
    found.append((codes // NUMBERED, codes % NUMBERED, n))
    return tuple(np.concatenate(c) for c in zip(*found))


def _count_longer(known):
    """Counts of all phrases one word longer than the last of the ``known`` ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        single, last = known.value[0], known.value[-1]
        for b, _ in _blocks(batches):
            phrase, whole = b.hash, np.ones(len(b.hash), bool)
            for k in range(1, len(known.value)):
                # Phrases of k + 1 words start where k more words follow.
                phrase = _joined(phrase[:-1], b.hash[k:])
                whole = whole[:-1] & b.follows[k - 1 : -1]
            whole &= last.maybe(phrase)
            at = np.flatnonzero(whole[:-1] & whole[1:] & b.follows[len(known.value) - 1 : -1])
            left, right, n = count_pairs(last.number(phrase[at]), single.number(b.hash[at + len(known.value)]))
            yield pa.RecordBatch.from_arrays([pa.array(left), pa.array(right), pa.array(n)], ["left", "right", "n"])

    return count


def _numbered(phrases: DataFrame) -> tuple[Known, DataFrame]:
    """Number the most frequent ``phrases``, and add the number or the marked hash of each as ``id``."""
    top = phrases.orderBy(F.desc("n"), "hash").limit(NUMBERED).select("hash").toArrow()["hash"].to_numpy()
    place = F.shiftrightunsigned("hash", 64 - FILTER_BITS) + 1
    table = phrases.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for r in table.collect():
        bits[(r.bucket - 1) * 4096 : r.bucket * 4096] = np.frombuffer(r.bits, np.uint8)
    order = np.argsort(top.view(np.uint64))
    known = Known(top.view(np.uint64)[order], order.astype(np.int64), bits)
    numbers = phrases.sparkSession.createDataFrame(pa.table({"hash": top, "number": np.arange(len(top))}))
    marked = F.col("hash").bitwiseOR(F.lit(-(1 << 63)))
    return known, phrases.join(F.broadcast(numbers), "hash", "left").select("hash", "lang", "text", F.coalesce("number", marked).alias("id"))


def frequent_phrases(docs: DataFrame, longest: int = 3, least: int = 10, text_col: str = "text", lang_col: str = "lang") -> tuple[DataFrame, list[DataFrame]]:
    """All words, and the frequent phrases of 1 to ``longest`` words, each ``(hash, lang, text, n)``.

    A phrase is frequent if it occurs at least ``least`` times in its language; occurrences may overlap.
    """
    spark = docs.sparkSession
    ship_package(spark)
    lang = F.coalesce(F.col(lang_col), F.lit(UNKNOWN))
    rows = docs.select(F.col(text_col).alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("seed"))
    counts = rows.mapInArrow(_count_words, "hash bigint, lang string, text binary, n bigint").groupBy("hash")
    counts = counts.agg(F.min("lang").alias("lang"), F.min("text").cast("string").alias("text"), F.sum("n").alias("n"))
    all_words = written(counts, "words")
    found, known, single = [all_words.where(F.col("n") >= least)], [], None
    while len(found) < longest:
        facts, named = _numbered(found[-1])
        known.append(facts)
        single = single or named
        pairs = rows.mapInArrow(_count_longer(spark.sparkContext.broadcast(known)), "left bigint, right bigint, n bigint")
        pairs = pairs.groupBy("left", "right").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        a, b = named.alias("a"), single.alias("b")
        longer = pairs.join(a, F.col("left") == F.col("a.id")).join(b, F.col("right") == F.col("b.id"))
        hashed = _joined(F.col("a.hash"), F.col("b.hash"))
        found.append(written(longer.select(hashed.alias("hash"), "a.lang", F.concat_ws(" ", "a.text", "b.text").alias("text"), "n"), "phrases"))
    return all_words, found


def _parts(words: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def score() -> Column:
    """How far a phrase's count ``a`` exceeds what its parts' counts ``l`` and ``r`` explain; decimals keep the products exact."""
    return F.expr("1000000 * cast(a as decimal(16, 0)) * cast(a as decimal(16, 0)) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000, inside: int = 50, **columns) -> DataFrame:
    """The ``top`` phrases of each language: ``(lang, rank, phrase, a, l, r, n, score)``.

    Texts are lower-cased (A-Z) and cut into pieces at ``.,;:!?`` and line
    breaks, and these into words at blanks and tabs. Phrases of 2 to ``longest``
    words that occur ``least`` times or more are candidates. Cut in two, a phrase that occurs ``a`` times has parts that
    occur ``l`` and ``r`` times, and scores ``1000000 * a * a / (l * r)``, rounded
    down; its lowest cut counts, the earliest of equal ones. A candidate goes if a longer one
    that contains it occurs at least ``inside`` percent as often. ``n`` is
    the language's number of words. Equal scores rank by ``a``, then by the phrase's bytes.

    A null text counts as empty and a null language as ``und``. Rows count as
    often as they occur. Without candidates the result is empty.
    """
    all_words, found = frequent_phrases(docs, longest, least, **columns)
    counts = reduce(DataFrame.union, [f.select("lang", "text", "n") for f in found])
    longer = reduce(DataFrame.union, [f.select("lang", "text", "n") for f in found[1:]]).withColumn("words", F.split("text", " "))
    size = F.size("words")

    cuts = longer.select("lang", "text", "n", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "text", F.col("n").alias("a"), "k", _parts(F.col("words"), F.lit(1), F.col("k")).alias("first"), _parts(F.col("words"), F.col("k") + 1, size).alias("rest"))
    cuts = cuts.join(counts.select("lang", F.col("text").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(counts.select("lang", F.col("text").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    scored = cuts.withColumn("score", score()).groupBy("lang", "text", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    starts = lambda length: F.transform(F.sequence(F.lit(1), size - length + 1), lambda i: _parts(F.col("words"), i, length))
    within = F.when(size > 2, F.flatten(F.transform(F.sequence(F.lit(2), F.greatest(size - 1, F.lit(2))), starts)))
    parts = longer.select("lang", "n", F.explode(within).alias("text")).groupBy("lang", "text").agg(F.max("n").alias("longer"))
    scored = scored.join(parts, ["lang", "text"], "left").where(F.coalesce(F.col("longer") * 100 < F.col("a") * inside, F.lit(True)))

    best = scored.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(64)))
    for group in (["lang", "part"], ["lang"]):
        # The best of each part first, so no task ranks all phrases of a language.
        order = Window.partitionBy(*group).orderBy(F.desc("cut.score"), F.desc("a"), "text")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = all_words.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(F.broadcast(totals), "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), F.col("text").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")
