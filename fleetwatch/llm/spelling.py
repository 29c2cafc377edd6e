"""Group the spellings of a word, by composing finite-state machines.

Two words are near if one inserted, deleted or replaced character turns one into
the other. Near words are the pairs that the vocabulary's acceptor, a
transducer that makes exactly one edit, and the acceptor again let through together.

The composition starts in states that a shared part of both words leads to. If an
edit lies in a word's second half, both words share the first half; otherwise they share
the second half, and the same machines read the rest backwards. So Spark sends
the words that share a half to one task, which builds the minimal acceptor of what
is left of them and enumerates the accepted pairs from each shared half's state.
A half that very many words share is split into blocks, and every two blocks meet in a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.storage import written
from fleetwatch.llm.tokens import mix
from fleetwatch.session import ship_package

#: Words that share one half in a task at most, unless two blocks of them meet.
BLOCK_WORDS = 20_000
#: Characters that one acceptor is built from, about.
CHUNK_CELLS = 1 << 18

_PAIRS = "word string, near string, near_n bigint"


def letter_runs(text: Column) -> Column:
    """All runs of Latin letters up to U+00FF in ``text``; only A-Z are lower-cased."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit("[a-z\\u00C0-\\u00FF]+"), F.lit(0))


class Acceptor(NamedTuple):
    """Minimal deterministic acceptor of sorted words.

    State s has the transitions ``first[s]`` to ``first[s + 1]``, sorted by
    symbol. ``skip`` counts the words that the state accepts before those behind a
    transition, so the sum along a path is the number of the word.
    """

    first: np.ndarray
    code: np.ndarray  # state * symbols + symbol
    target: np.ndarray
    skip: np.ndarray
    final: np.ndarray
    symbols: int


class _Nodes(NamedTuple):
    """Distinct beginnings of one length: the first word with each, the parent node and the state."""

    start: np.ndarray
    parent: np.ndarray
    state: np.ndarray


def build_acceptor(words: np.ndarray) -> tuple[Acceptor, list[_Nodes]]:
    """The acceptor of distinct rows of symbols, sorted and padded with 0, and their beginnings by length."""
    n, width = words.shape
    symbols = int(words.max(initial=0)) + 1
    starts, parents = [np.zeros(1, np.int64)], [np.zeros(1, np.int64)]
    new = np.zeros(n, bool)
    new[0] = True
    for d in range(width):
        new[1:] |= words[1:, d] != words[:-1, d]
        starts.append(np.flatnonzero(new & (words[:, d] > 0)))
        parents.append(np.searchsorted(starts[-2], starts[-1], side="right") - 1)

    # States are equal if the same endings follow, which two 64-bit sums tell.
    endings, finals = [None] * (width + 1), [None] * (width + 1)
    for d in range(width, -1, -1):
        finals[d] = words[starts[d], d] == 0 if d < width else np.ones(len(starts[d]), bool)
        endings[d] = np.where(finals[d], np.uint64(1), np.uint64(0))[:, None] * np.array([3, 5], np.uint64)
        if d < width:
            symbol = words[starts[d + 1], d].astype(np.uint64)[:, None]
            below = mix(mix(endings[d + 1] + np.array([7, 11], np.uint64)) + symbol)
            np.add.at(endings[d], parents[d + 1], below)
    both = np.concatenate(endings)
    order = np.lexsort((both[:, 1], both[:, 0]))
    differs = np.ones(len(both), bool)
    differs[1:] = (both[order[1:]] != both[order[:-1]]).any(axis=1)
    state = np.empty(len(both), np.int64)
    state[order] = np.cumsum(differs) - 1
    shown = order[differs]  # one node for each state
    bounds = np.cumsum([0, *map(len, starts)])
    nodes = [_Nodes(s, p, state[a:b]) for s, p, a, b in zip(starts, parents, bounds, bounds[1:])]

    is_shown = np.zeros(len(both), bool)
    is_shown[shown] = True
    codes, targets, skips = [], [], []
    for d in range(width):
        above, here = nodes[d], nodes[d + 1]
        kept = is_shown[bounds[d] : bounds[d + 1]][here.parent]
        parent = here.parent[kept]
        codes.append(above.state[parent] * symbols + words[here.start[kept], d])
        targets.append(here.state[kept])
        skips.append(here.start[kept] - above.start[parent])
    code = np.concatenate([np.empty(0, np.int64), *codes])
    order = np.argsort(code)
    target, skip = (np.concatenate([np.empty(0, np.int64), *c])[order] for c in (targets, skips))
    first = np.searchsorted(code[order], np.arange(len(shown) + 1) * symbols)
    return Acceptor(first, code[order], target, skip, np.concatenate(finals)[shown], symbols), nodes


def _compose(a: Acceptor, left, left_base, right, right_base, barred) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of all word pairs that go on alike from the given pairs of states, but not with the ``barred`` symbol."""
    while len(left):
        done = a.final[left] & a.final[right]
        yield left_base[done], right_base[done]
        degree = a.first[left + 1] - a.first[left]
        pair = np.repeat(np.arange(len(left)), degree)
        step = np.arange(len(pair)) - np.repeat(np.cumsum(degree) - degree - a.first[left], degree)
        symbol = a.code[step] % a.symbols
        wanted = right[pair] * a.symbols + symbol
        other = np.minimum(np.searchsorted(a.code, wanted), max(len(a.code) - 1, 0))
        both = (a.code[other] == wanted) & (symbol != barred[pair])
        pair, step, other = pair[both], step[both], other[both]
        left, left_base = a.target[step], left_base[pair] + a.skip[step]
        right, right_base = a.target[other], right_base[pair] + a.skip[other]
        barred = np.zeros(len(left), np.int64)


def one_edit_pairs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of row numbers whose rows start with the same symbol and differ by one edit behind it.

    Rows are distinct, sorted and padded with 0. Of two rows that differ in length, the shorter comes first.
    """
    a, nodes = build_acceptor(words)
    starts = []
    for d, (above, here) in enumerate(zip(nodes[1:], nodes[2:]), 1):
        # One symbol replaced: two transitions leave the same state.
        siblings = np.searchsorted(here.parent, here.parent, side="right") - np.arange(len(here.parent)) - 1
        i = np.repeat(np.arange(len(here.parent)), siblings)
        j = i + 1 + np.arange(len(i)) - np.repeat(np.cumsum(siblings) - siblings, siblings)
        starts.append((here.state[i], here.start[i], here.state[j], here.start[j], np.zeros(len(i), np.int64)))
        # One symbol inserted: only the second word moves on. In a row of equal symbols it is the last one.
        starts.append((above.state[here.parent], above.start[here.parent], here.state, here.start, words[here.start, d]))
    found = list(_compose(a, *(np.concatenate(c) for c in zip(*starts)))) if starts else []
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.empty(0, np.int64),) * 2


def _symbols(texts: list[str], group: np.ndarray) -> np.ndarray:
    """A row for each text: its group and its code points, each plus 1, padded with 0."""
    length = np.fromiter(map(len, texts), np.int64, len(texts))
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    kinds, coded = np.unique(points, return_inverse=True)
    out = np.zeros((len(texts), 1 + int(length.max(initial=0))), np.int64)
    out[:, 0] = group + 1
    out[np.repeat(np.arange(len(texts)), length), 1 + np.arange(len(points)) - np.repeat(np.cumsum(length) - length, length)] = coded + 1
    return out


def _near_words(rows: pa.Table) -> pa.Table:
    """Pairs of near words, both ways, among words of one side, size and pair of blocks."""
    side, size = rows["side"][0].as_py(), rows["size"][0].as_py()
    group, count = np.unique(rows["shared"].to_numpy(), return_inverse=True, return_counts=True)[1:]
    rows, group = rows.filter(pa.array(count[group] > 1)), group[count[group] > 1]
    if not len(rows):
        return pa.table({"word": pa.array([], pa.string()), "near": pa.array([], pa.string()), "near_n": pa.array([], pa.int64())})
    words = _symbols(rows["rest"].to_pylist(), group)
    order = np.lexsort(words.T[::-1])
    words = np.pad(words[order], ((0, 0), (0, 1)))
    u, v = one_edit_pairs(words)
    half = size // 2 if side else size - size // 2
    length = (words > 0).sum(axis=1) - 1
    keep = length[u] == half
    if side:
        # Words that share the first half as well are found there.
        keep &= (length[v] == half) | (words[u, 1 : half + 1] != words[v, 2 : half + 2]).any(axis=1)
    u, v = order[u[keep]], order[v[keep]]
    if rows["low"][0] != rows["high"][0]:
        block = rows["block"].to_numpy()
        u, v = u[block[u] != block[v]], v[block[u] != block[v]]
    u, v = np.concatenate((u, v)), np.concatenate((v, u))
    return pa.table({"word": rows["word"].take(u), "near": rows["word"].take(v), "near_n": rows["n"].take(v)})


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``(word, near, near_n)`` for all pairs of distinct words one edit apart, both ways, from ``(word, n)``."""
    spark = vocabulary.sparkSession
    ship_package(spark)
    # A pair's size is the length of its shorter word, so a word takes part in two sizes.
    length = F.length("word")
    sized = vocabulary.select("word", "n", F.explode(F.array(length, length - 1)).alias("size"), F.explode(F.array(F.lit(0), F.lit(1))).alias("side"))
    sized = sized.where("size > 0").withColumn("half", F.expr("size div 2").cast("int"))
    ahead = F.substring("word", F.lit(1), F.col("half")), F.expr("substring(word, half + 1)")
    behind = F.expr("right(word, size - half)"), F.reverse(F.expr("left(word, length(word) - size + half)"))
    shared, rest = (F.when(F.col("side") == 0, a).otherwise(b) for a, b in zip(ahead, behind))
    sized = sized.select("word", "n", "side", "size", shared.alias("shared"), rest.alias("rest"))

    key = ["side", "size", "shared"]
    crowded = sized.groupBy(*key).count().where(F.col("count") > BLOCK_WORDS).withColumn("blocks", F.ceil(F.col("count") / BLOCK_WORDS)).drop("count")
    rows = sized.join(crowded, key, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("word"), "blocks")).withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    buckets = F.ceil(F.col("size") * F.lit(vocabulary.count()) / CHUNK_CELLS)
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("shared"), buckets)).withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    task = ["side", "size", "bucket", "low", "high"]
    # The rows are few for the work they make, so their number of partitions is given.
    rows = rows.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *task)
    return rows.groupBy(*task).applyInArrow(_near_words, _PAIRS)


def spelling_variants(words: DataFrame, word_col: str = "word", least_length: int = 6, least: int = 5, ratio: int = 5) -> DataFrame:
    """For every word, the spelling it is probably a variant of: ``(word, form, root, n, n_near, form_n)``.

    ``words`` has a row for each occurrence. Words of at least ``least_length`` characters
    that occur ``least`` times or more count. A word's ``form`` is the most
    frequent of its ``n_near`` near words (of equal ones the first in code-point order), if that occurs at
    least ``ratio`` times as often; else it is null, like its count ``form_n``.
    ``root`` is the last word that the forms lead to, or the word itself.

    A null is no word. An empty table gives an empty result.
    """
    if ratio < 2:
        raise ValueError("forms could lead in a circle unless each is more frequent than the last")
    word = words.select(F.col(word_col).alias("word")).where(F.length("word") >= least_length)
    vocabulary = written(word.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least), "vocabulary")
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    found = vocabulary.join(near, "word", "left").withColumn("best_n", -F.col("best.n"))
    strong = F.col("best_n") >= F.col("n") * ratio
    found = written(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(strong, F.col("best.near")).alias("form"), F.when(strong, F.col("best_n")).alias("form_n")), "forms")

    # Every round doubles the number of steps that lead to ``root``; each step makes a word ``ratio`` times as frequent.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = written(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
