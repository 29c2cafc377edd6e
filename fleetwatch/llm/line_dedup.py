"""Remove lines that nearly repeat an earlier line, by an exact set-similarity join.

A line is the set of its words. Words are put in one order for all lines, the
rarest first. Two sets with a Jaccard similarity of t or more then share a word
among the first few of each (the prefix), so only lines that share a prefix word
are compared, after filters on their lengths and on the word's position.

A pair must also pass a sketch filter: each set has 64 bits, or 128 for a long
line, that hold the parity of its words by hash, and every word that two sets do
not share turns one bit at most. Only lines of pairs that pass are read again and compared.

Texts are cut into word sets on Arrow batches with NumPy; all joins are Spark's.
Rarity comes from a histogram of word hashes of fixed size; any order that is the
same for all lines gives the same result, the rarest first only makes it fast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fleetwatch.llm.storage import release_shuffles, written
from fleetwatch.llm.tokens import SPACED, Words, mix, text_buffers, words
from fleetwatch.session import RunTable, ship_package

BUCKET_BITS = 20
SLOT_BITS = 23
#: Lines of more words have a sketch of 128 bits.
LONG = 80
_PLACE = ["id", "line_no"]
_LINES = "id {id}, line_no int, name bigint, name2 bigint, n int, bits0 bigint, bits1 bigint, prefix array<int>"


def _bucket(h: np.ndarray) -> np.ndarray:
    return (h & np.uint64((1 << BUCKET_BITS) - 1)).astype(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many words of one partition each bucket has."""
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for batch in batches:
        for w in words(batch.column("text"), SPACED):
            counts += np.bincount(_bucket(w.hash), minlength=len(counts))
    used = np.flatnonzero(counts)
    for i in range(0, len(used), 1 << 16):
        part = used[i : i + (1 << 16)]
        yield pa.record_batch({"b": part.astype(np.int32), "n": counts[part]})


def _rarity(text: DataFrame) -> np.ndarray:
    """One byte for each hash bucket, from 1 to 127, that grows with the number of its words."""
    counts = text.select("text").mapInArrow(_count_words, "b int, n bigint").groupBy("b").agg(F.sum("n").alias("n"))
    level = F.least(F.lit(127), 1 + F.floor(4 * F.log2("n"))).cast("int")
    coded = counts.groupBy(F.shiftright("b", 12)).agg(F.concat_ws(",", F.collect_list((F.col("b") * 128 + level).cast("string"))).alias("coded"))
    table = np.ones(1 << BUCKET_BITS, np.uint8)
    for r in coded.collect():
        x = np.array(r["coded"].split(","), dtype=np.int64)
        table[x >> 7] = x & 127
    return table


def _line_sets(w: Words, bounds: np.ndarray, rarity: np.ndarray, percent: int) -> dict[str, np.ndarray | pa.Array]:
    """The word set of every line that has words, with its row, number, names, size, sketch and prefix."""
    breaks = np.concatenate(([0], np.cumsum(w.data == 10)))
    line = breaks[w.start] + w.row
    key = rarity[_bucket(w.hash)].astype(np.uint64) << np.uint64(56) | w.hash >> np.uint64(8)
    order = np.lexsort((key, line))
    key, line = key[order], line[order]
    new_line = np.concatenate(([True], line[1:] != line[:-1]))
    distinct = new_line | np.concatenate(([True], key[1:] != key[:-1]))
    # A line keeps its place in the block when its words are sorted.
    row = w.row[new_line]
    number = breaks[w.start[new_line]] - breaks[bounds[row]]
    key, first = key[distinct], np.flatnonzero(new_line[distinct])
    n = np.diff(np.append(first, len(key)))
    bit, half = np.uint64(1) << (key & np.uint64(63)), (key >> np.uint64(6) & np.uint64(1)).astype(bool)
    bits0, bits1 = (np.bitwise_xor.reduceat(np.where(half == k, bit, np.uint64(0)), first) for k in (False, True))
    bits0, bits1 = np.where(n > LONG, bits0, bits0 ^ bits1), np.where(n > LONG, bits1, np.uint64(0))
    # Two matching sets share a word among so many of the rarest.
    length = n + (-n * percent) // 100 + 1
    within = np.arange(len(key)) - np.repeat(first, n) < np.repeat(length, n)
    prefix = (key[within] & np.uint64((1 << 31) - 1)).astype(np.int32)
    names = (np.add.reduceat(mix(key ^ np.uint64(salt)), first).view(np.int64) for salt in (0, 0x5BD1E9955BD1E995))
    return {
        "row": row + w.first, "line_no": number.astype(np.int32), "name": next(names), "name2": next(names), "n": n.astype(np.int32),
        "bits0": bits0.view(np.int64), "bits1": bits1.view(np.int64),
        "prefix": pa.ListArray.from_arrays(np.append(0, np.cumsum(length)).astype(np.int32), prefix),
    }


def _cut_lines(rarity: Broadcast, percent: int):
    """Function from batches of texts to the word sets of their lines."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, _ = text_buffers(batch.column("text"))
            for w in words(batch.column("text"), SPACED):
                if len(w.hash):
                    sets = _line_sets(w, offsets[w.first : w.first + w.rows] - offsets[w.first], rarity.value, percent)
                    yield pa.record_batch({"id": batch.column("id").take(pa.array(sets.pop("row"))), **sets})

    return cut


def _hashes(line: Column) -> Column:
    """Hashes of a line's distinct words."""
    lower = F.translate(line, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_distinct(F.transform(F.array_remove(F.split(lower, r"[\x20\x09-\x0D]+"), ""), lambda w: F.xxhash64(w)))


def _may_be_in(places: DataFrame) -> Column:
    """False for most places that are not among ``places``, by a table of fixed size."""
    slot = F.shiftrightunsigned(F.xxhash64(*_PLACE), 64 - SLOT_BITS)
    bits = places.select((slot + 1).alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part"))
    table = bytearray(1 << SLOT_BITS - 3)
    for r in bits.agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect():
        table[(r["part"] - 1) * 4096 : r["part"] * 4096] = r["bits"]
    byte = F.conv(F.hex(F.substr(F.lit(bytes(table)), F.shiftright(slot, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.call_function("shiftright", byte, slot.bitwiseAND(F.lit(7)).cast("int")).bitwiseAND(F.lit(1)) == 1


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80, least_words: int = 1) -> DataFrame:
    """``(id, line_no)`` of every line that matches an earlier one.

    Lines end at line feeds and count from 0. Earlier means a smaller id, or the
    same id and a smaller number. Lines match when their word sets have a Jaccard
    similarity of at least ``percent`` / 100. All lines are judged on the input, so a line also
    goes if the earlier match goes itself. Lines of fewer than ``least_words``
    different words are left alone; by default only those without words.

    A null text or id has no lines. Rows may repeat or share an id: equal lines
    at one place count once and stay.
    """
    d = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null and text is not null")
    spark = docs.sparkSession
    ship_package(spark)
    rarity = spark.sparkContext.broadcast(_rarity(d))
    lines = RunTable(d.mapInArrow(_cut_lines(rarity, percent), _LINES.format(id=d.schema["id"].dataType.simpleString())), "lines")
    keyed = lines.read().where(F.col("n") >= least_words)
    first = F.min(F.struct("id", "line_no", "n", "bits0", "bits1", "prefix")).alias("first")
    sets = written(keyed.groupBy("name", "name2").agg(first).select("first.*"), "line-sets")
    names = written(keyed.select("name", "name2", *_PLACE), "line-names")
    lines.remove()
    release_shuffles(spark)

    def candidates(later: DataFrame, earlier: DataFrame) -> DataFrame:
        """Pairs of places that share a prefix word and pass the filters on order, length, position and sketch.

        A later line with a negative position is done and left out. This is part of the last filter,
        so that both sides of a self-join are read through one shuffle.
        """
        x, y = later.alias("x"), earlier.alias("y")
        both = F.col("x.n") + F.col("y.n")
        least, most = F.least("x.n", "y.n"), F.greatest("x.n", "y.n")
        x_pos, y_pos = (F.when(F.col(p) < 0, -1 - F.col(p)).otherwise(F.col(p)) for p in ("x.pos", "y.pos"))
        shared = F.least(x_pos, y_pos) + F.least(F.col("x.n") - x_pos, F.col("y.n") - y_pos)
        other0, other1 = (F.col(f"x.{b}").bitwiseXOR(F.col(f"y.{b}")) for b in ("bits0", "bits1"))
        # Both halves of a long sketch together make a short one.
        unlike = F.when(least > LONG, F.bit_count(other0) + F.bit_count(other1)).otherwise(F.bit_count(other0.bitwiseXOR(other1)))
        before = (F.col("y.id") < F.col("x.id")) | ((F.col("y.id") == F.col("x.id")) & (F.col("y.line_no") < F.col("x.line_no")))
        fits = (least * 100 >= most * percent) & F.when(F.col("x.pos") >= 0, shared * (100 + percent) >= both * percent).otherwise(False) & (unlike * (100 + percent) <= both * (100 - percent))
        pairs = x.join(y, (F.col("x.word") == F.col("y.word")) & before & fits)
        return pairs.select(*[F.col(f"x.{c}").alias(c) for c in _PLACE], *[F.col(f"y.{c}").alias(f"other_{c}") for c in _PLACE]).distinct()

    def matching(pairs: DataFrame) -> DataFrame:
        """Places of the ``pairs`` whose lines are similar enough to the other one."""
        pairs = written(pairs, "line-pairs")
        wanted = pairs.select(*_PLACE).union(pairs.select(*[F.col(f"other_{c}").alias(c) for c in _PLACE])).distinct()
        # Most lines are in no pair and are told apart before anything is shuffled.
        texts = d.select("id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).where(_may_be_in(wanted))
        texts = texts.select(*_PLACE, _hashes(F.col("line")).alias("words")).join(wanted, _PLACE, "left_semi")
        texts = written(texts.distinct(), "line-words")
        other = texts.select(*[F.col(c).alias(f"other_{c}") for c in _PLACE], F.col("words").alias("other_words"))
        compared = pairs.join(texts, _PLACE).join(other, [f"other_{c}" for c in _PLACE])
        common = F.size(F.array_intersect("words", "other_words"))
        alike = common * 100 >= (F.size("words") + F.size("other_words") - common) * percent
        return written(compared.where(alike).select(*_PLACE).distinct(), "line-matches")

    # A shorter line matches none but equal sets, which have the same name.
    searched = sets.where(F.col("n") * 100 >= (F.col("n") + 1) * percent)
    columns = ["id", "line_no", "n", "bits0", "bits1"]
    # Dealt by word once, for the first lines as well as for the join with them.
    buckets = searched.select(*columns, F.posexplode("prefix").alias("pos", "word")).repartition("word")
    # Most lines of a large group match the first line that has one of their words, and are then done.
    heads = buckets.groupBy("word").agg(F.min(F.struct("id", "line_no", "n", "bits0", "bits1", "pos")).alias("head")).select("word", "head.*")
    found = matching(candidates(buckets, heads))
    release_shuffles(spark)
    rest = searched.join(found.withColumn("done", F.lit(True)), _PLACE, "left").select(*columns, "done", F.posexplode("prefix").alias("pos", "word"))
    rest = rest.select(*columns, "word", F.when(F.col("done"), -1 - F.col("pos")).otherwise(F.col("pos")).alias("pos"))
    found = found.union(matching(candidates(rest, rest)))
    release_shuffles(spark)

    matched = found.withColumn("matched", F.lit(True))
    name = ["name", "name2"]
    firsts = names.groupBy(*name).agg(F.min(F.struct(*_PLACE)).alias("first")).select(*name, "first.*").join(matched, _PLACE, "left")
    firsts = firsts.select(*name, F.struct(*_PLACE).alias("first"), "matched")
    gone = names.join(firsts, name).where(F.col("matched") | (F.struct(*_PLACE) > F.col("first")))
    return gone.select(F.col("id").alias(id_col), "line_no").distinct()


@F.pandas_udf(StringType())
def _without(text: pd.Series, gone: pd.Series) -> pd.Series:
    """Each text without the lines whose numbers are ``gone``; null where none are."""

    def left(t, numbers):
        if t is None or numbers is None:
            return None
        numbers = set(numbers)
        return "\n".join(line for i, line in enumerate(t.split("\n")) if i not in numbers)

    return pd.Series([left(*x) for x in zip(text, gone)], dtype=object)


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the lines that :func:`repeated_lines` names, and ``n_lines`` and ``n_removed`` added.

    Every row stays, if need be with an empty text; a null text stays null and has no lines.
    """
    gone = repeated_lines(docs, id_col, text_col, **options).groupBy(F.col(id_col).alias("_id")).agg(F.collect_set("line_no").alias("_gone"))
    joined = docs.join(gone, F.col(id_col) == F.col("_id"), "left")
    n_lines = F.coalesce(F.size(F.split(text_col, "\n")), F.lit(0))
    # Rows that share an id may have fewer lines than another one of them.
    n_removed = F.when(F.col("_gone").isNull() | F.col(text_col).isNull(), 0).otherwise(F.size(F.filter("_gone", lambda i: i < F.col("_n"))))
    joined = joined.withColumn("_n", n_lines).withColumn("_left", _without(text_col, "_gone"))
    text = F.when(F.col("_gone").isNull(), F.col(text_col)).otherwise(F.col("_left"))
    return joined.select(*[text.alias(c) if c == text_col else F.col(c) for c in docs.columns], F.col("_n").alias("n_lines"), n_removed.alias("n_removed"))
