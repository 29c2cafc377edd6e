"""Find and remove benchmark passages in training documents.

The word windows of the benchmark items form a hash set that every task holds.
Tasks scan the windows of their documents against it, compare each hit word by
word, and mark the words inside.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetwatch.llm.storage import written
from fleetwatch.llm.tokens import ALPHANUMERIC, windows, words
from fleetwatch.session import ship_package

_FILTER_BITS = 20


class BenchmarkWindows:
    """Hash set of the word windows of some benchmark items, with the words to verify a hit."""

    def __init__(self, items: list[tuple[str | None, str | None]], length: int):
        self.names = [name for name, _ in items]
        self.text: dict[bytes, set[int]] = {}
        hashes: dict[int, list[np.ndarray]] = {}
        for w in words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC):
            first = np.searchsorted(w.row, np.arange(w.rows + 1))
            for r in range(w.rows):
                a, b = first[r], first[r + 1]
                if a == b:
                    continue
                n = min(length, b - a)
                hashes.setdefault(int(n), []).append(windows(w.hash[a:b], n))
                for i in range(a, b - n + 1):
                    self.text.setdefault(window_text(w, i, n), set()).add(w.first + r)
        #: By window length: sorted hashes, and a bitmap of their leading bits.
        self.sets = {}
        for n, parts in hashes.items():
            h = np.unique(np.concatenate(parts))
            lead = np.zeros(1 << _FILTER_BITS, dtype=bool)
            lead[h >> np.uint64(64 - _FILTER_BITS)] = True
            self.sets[n] = (h, lead)

    def hits(self, w) -> Iterator[tuple[int, int, set[int]]]:
        """(first word, length, items) of every benchmark window in a block of words."""
        for n, (known, lead) in self.sets.items():
            h = windows(w.hash, n)
            if not len(h):
                continue
            near = np.flatnonzero(lead[h >> np.uint64(64 - _FILTER_BITS)])
            near = near[w.row[near] == w.row[near + n - 1]]
            at = np.minimum(np.searchsorted(known, h[near]), len(known) - 1)
            for i in near[known[at] == h[near]].tolist():
                found = self.text.get(window_text(w, i, n))
                if found:
                    yield i, n, found


def window_text(w, i: int, n: int) -> bytes:
    return b" ".join([w.data[s:e].tobytes() for s, e in zip(w.start[i : i + n].tolist(), w.end[i : i + n].tolist())])


_FOUND = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("runs", T.ArrayType(T.ArrayType(T.LongType()))),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)


def _runs(marked: np.ndarray) -> list[list[int]]:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], marked.astype(np.int8), [0]))))
    return edges.reshape(-1, 2).tolist()


def _scan(held, schema: T.StructType, text_col: str):
    """Arrow function that adds hits of the held windows to the runs and items a row already has."""
    from pyspark.sql.pandas.types import to_arrow_schema

    out_schema = to_arrow_schema(schema)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = held.value
        for batch in batches:
            old_runs, old_items = batch.column("runs"), batch.column("items")
            counts, runs, items = [], [], []
            for w in words(batch.column(text_col), ALPHANUMERIC):
                first = np.searchsorted(w.row, np.arange(w.rows + 1)).tolist()
                marks = np.zeros(len(w.hash) + 1, np.int64)
                found: dict[int, set[int]] = {}
                for i, n, names in index.hits(w):
                    marks[i] += 1
                    marks[i + n] -= 1
                    found.setdefault(int(w.row[i]), set()).update(names)
                marked = np.cumsum(marks)[:-1] > 0
                for r in range(w.rows):
                    a, b = first[r], first[r + 1]
                    earlier = old_runs[w.first + r].as_py()
                    counts.append(b - a)
                    if r not in found:
                        runs.append(earlier)
                        items.append(old_items[w.first + r].as_py())
                        continue
                    own = marked[a:b].copy()
                    for s, e in earlier:
                        own[s:e] = True
                    runs.append(_runs(own))
                    names = {index.names[k] for k in found[r]} - {None}
                    items.append(sorted(names.union(old_items[w.first + r].as_py())))
            new = {"n_words": counts, "runs": runs, "items": items}
            yield pa.RecordBatch.from_arrays(
                [pa.array(new[f.name], f.type) if f.name in new else batch.column(f.name).cast(f.type) for f in out_schema], schema=out_schema
            )

    return scan


def find_benchmark_words(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", window: int = 13, keep: list[str] | None = None, block_bytes: int = 64 << 20
) -> DataFrame:
    """Add ``found`` to every row: ``(n_words, runs, items)``.

    Words are runs of ASCII letters and digits and of all characters beyond
    ASCII, with A-Z lower-cased. A window is ``window`` consecutive words of a
    benchmark item, or the whole item if it is shorter. ``runs`` are the
    maximal ranges ``[first, end)`` of document words inside any occurrence of a
    window, and ``items`` the sorted ids of the items with such windows.

    The benchmark is taken in blocks of at most about ``block_bytes`` of text, each
    held by every task during one pass over the documents, so memory is bounded
    for a benchmark of any size. Items may repeat; an item without text or words
    matches nothing, and one without an id marks words but is not listed. A null
    text has no words. Rows may repeat; each is judged by itself. The columns
    ``keep`` of ``docs`` are returned, all of them by default, except one named
    ``found``.
    """
    ship_package(docs.sparkSession)
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("body")).where("body is not null").distinct()
    size = items.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    nothing = F.struct(F.lit(0).cast("bigint").alias("n_words"), F.array().cast("array<array<bigint>>").alias("runs"), F.array().cast("array<string>").alias("items"))
    columns = [c for c in docs.columns if c != "found"]
    keep = columns if keep is None else keep
    # Neutral names inside, so that no column of the documents clashes.
    inner = {c: f"c{i}" for i, c in enumerate(columns)}
    out = docs.select(*[F.col(c).alias(i) for c, i in inner.items()]).select(
        *[inner[c] for c in dict.fromkeys([*keep, text_col])],
        F.lit(0).cast("bigint").alias("n_words"),
        F.array().cast("array<array<bigint>>").alias("runs"),
        F.array().cast("array<string>").alias("items"),
    )
    for k in range(blocks):
        last = k + 1 == blocks
        rows = items.where(F.pmod(F.xxhash64("item", "body"), F.lit(blocks)) == k).collect()
        held = docs.sparkSession.sparkContext.broadcast(BenchmarkWindows([(r["item"], r["body"]) for r in rows], window))
        returned = [f for f in out.schema.fields if f.name not in _FOUND.names and (not last or f.name in [inner[c] for c in keep])]
        schema = T.StructType(returned + _FOUND.fields)
        out = out.mapInArrow(_scan(held, schema, inner[text_col]), schema)
        if not last:
            out = written(out, "benchmark-pass")
            held.unpersist()
    return out.select(*[F.col(inner[c]).alias(c) for c in keep], F.struct("n_words", "runs", "items").alias("found"))


def hit_words() -> Column:
    """Number of words of a row that lie inside benchmark windows."""
    return F.aggregate("found.runs", F.lit(0).cast("bigint"), lambda n, run: n + run[1] - run[0])


def is_contaminated(one_in: int = 20) -> Column:
    """True where benchmark windows cover at least one word in ``one_in`` of a document."""
    return (hit_words() > 0) & (hit_words() * one_in >= F.col("found.n_words"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, one_in: int = 20, **options) -> DataFrame:
    """The documents that :func:`is_contaminated` leaves, with their own columns."""
    found = find_benchmark_words(docs, benchmark, **options)
    return found.where(~is_contaminated(one_in)).drop("found")
