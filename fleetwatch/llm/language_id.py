"""Language identification by prediction by partial matching (PPM).

Every language has a tree of byte contexts up to ``ORDER`` bytes long. A text's
code length under a language is the sum of its bytes' code lengths, each
predicted from the longest context the language has seen, with an escape to
shorter contexts (method C). The statistics are frozen after training, so the
code length of every context and byte is worked out once, and scoring is a
table lookup. The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetwatch.llm.tokens import row_blocks, text_buffers
from fleetwatch.session import ship_package

ORDER = 3
UNDETERMINED = "und"

#: Bytes as the model sees them: A-Z lower-cased, other ASCII but letters as a space.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[:128] = 32
FOLD[97:123] = np.arange(97, 123)
FOLD[65:91] = np.arange(97, 123)


def grams(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each byte, the byte and the ``ORDER`` before it in its text, as one number.

    ``bounds`` are the texts' offsets in ``data``. A text starts after spaces.
    """
    folded = FOLD[data].astype(np.uint32)
    out = folded.copy()
    inside = np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
    for k in range(1, ORDER + 1):
        earlier = np.full(len(data), 32, np.uint32)
        earlier[k:] = folded[:-k] if k < len(data) else folded[:0]
        earlier[inside < k] = 32
        out |= earlier << np.uint32(8 * k)
    return out


class ContextTrees:
    """Code lengths in bits of all seen context-byte pairs, for every language at once.

    ``keys[k]`` are the sorted (k + 1)-byte strings seen in any language and
    ``cost[k]`` the code length of their last byte after the others, one column a
    language. ``escape[k]`` is the cost of leaving the context ``keys[k]`` when the
    next byte was never seen after it.
    """

    def __init__(self, counts: list[tuple[str, int, int]]):
        self.languages = sorted({lang for lang, _, _ in counts})
        column = {lang: i for i, lang in enumerate(self.languages)}
        gram = np.array([g for _, g, _ in counts], np.uint32)
        lang = np.array([column[x] for x, _, _ in counts], np.int64)
        n = np.array([c for _, _, c in counts], np.float64)
        width = len(self.languages)
        self.keys, self.cost, self.escape = [], [], []
        tables = []
        for k in range(ORDER + 1):
            part = gram & np.uint32((1 << 8 * (k + 1)) - 1)
            keys, at = np.unique(part, return_inverse=True)
            table = np.zeros((len(keys), width))
            np.add.at(table, (at, lang), n)
            self.keys.append(keys)
            tables.append(table)
        for k, (keys, table) in enumerate(zip(self.keys, tables)):
            context, at = np.unique(keys >> np.uint32(8), return_inverse=True)
            total, kinds = np.zeros((len(context), width)), np.zeros((len(context), width))
            np.add.at(total, at, table)
            np.add.at(kinds, at, table > 0)
            whole = np.maximum(total + kinds, 1)
            leave = np.where(total > 0, -np.log2(np.maximum(kinds, 1) / whole), 0)
            shorter = self._lookup(keys, k - 1)
            with np.errstate(divide="ignore"):
                seen = -np.log2(table / whole[at])
            self.cost.append(np.where(table > 0, seen, leave[at] + shorter).astype(np.float32))
            if k:
                escape = np.zeros((len(self.keys[k - 1]), width), np.float32)
                place = np.minimum(np.searchsorted(self.keys[k - 1], context), len(escape) - 1)
                match = self.keys[k - 1][place] == context
                escape[place[match]] = leave[match]
                self.escape.append(escape)
            else:
                self.start = leave[0]

    def _lookup(self, gram: np.ndarray, k: int) -> np.ndarray:
        """Code lengths of the last bytes of ``gram`` after the ``k`` bytes before them."""
        if k < 0:
            return np.full((len(gram), len(self.languages)), 8.0, np.float32)
        part = gram & np.uint32((1 << 8 * (k + 1)) - 1)
        at = np.minimum(np.searchsorted(self.keys[k], part), len(self.keys[k]) - 1)
        out = self.cost[k][at]
        missing = np.flatnonzero(self.keys[k][at] != part)
        if len(missing):
            out[missing] = self._lookup(part[missing], k - 1) + self._leave(part[missing] >> np.uint32(8), k)
        return out

    def _leave(self, context: np.ndarray, k: int) -> np.ndarray:
        if k == 0:
            return self.start
        at = np.minimum(np.searchsorted(self.keys[k - 1], context), len(self.keys[k - 1]) - 1)
        return np.where((self.keys[k - 1][at] == context)[:, None], self.escape[k - 1][at], 0)

    def code_lengths(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Bits of every text under every language."""
        out = np.zeros((len(bounds) - 1, len(self.languages)))
        full = np.flatnonzero(np.diff(bounds))
        if len(full):
            out[full] = np.add.reduceat(self._lookup(grams(data, bounds), ORDER), bounds[full], axis=0, dtype=np.float64)
        return out


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(language, gram, count) of a partition's texts, summed by batch."""
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        offsets, data = text_buffers(batch.column("text"))
        for a, b in row_blocks(offsets):
            bounds = offsets[a : b + 1] - offsets[a]
            g = grams(data[offsets[a] : offsets[b]], bounds)
            owner = np.repeat(langs[a:b], np.diff(bounds))
            for lang in set(owner.tolist()):
                keys, n = np.unique(g[owner == lang], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), pa.array(keys.astype(np.int64)), pa.array(n.astype(np.int64))], ["lang", "gram", "n"])


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_docs: int = 2000) -> ContextTrees | None:
    """Context trees from a repeatable sample of about ``sample_docs`` texts of each language.

    The sample bounds the model, whatever the number of labelled documents; each
    sampled text counts whole. Rows without a text or a language teach nothing.
    ``None`` if no row is left.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text <> ''")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample_docs / n))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    counts = rows.where(draw < share[F.col("lang")]).mapInArrow(_count_grams, "lang string, gram bigint, n bigint")
    return ContextTrees([tuple(r) for r in counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow().to_pandas().itertuples(index=False)])


def _predict(held, schema: T.StructType):
    from pyspark.sql.pandas.types import to_arrow_schema

    out_schema = to_arrow_schema(schema)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees: ContextTrees | None = held.value
        for batch in batches:
            text = batch.column("text")
            offsets, data = text_buffers(text)
            langs, scores, bits = [], [], []
            for a, b in row_blocks(offsets):
                block, bounds = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
                letters = np.concatenate(([0], np.cumsum((FOLD[block] != 32) & (block < 128))))
                lengths = trees.code_lengths(block, bounds) if trees else np.zeros((b - a, 1))
                best = lengths.argmin(axis=1)
                least = lengths.min(axis=1)
                share = 1 / np.exp2(np.maximum(least[:, None] - lengths, -1000)).sum(axis=1)
                for r in range(b - a):
                    ascii_letter = letters[bounds[r + 1]] > letters[bounds[r]]
                    if trees and (ascii_letter or any(map(str.isalpha, text[a + r].as_py() or ""))):
                        langs.append(trees.languages[best[r]])
                        scores.append(float(share[r]))
                        bits.append(float(least[r] / (bounds[r + 1] - bounds[r])))
                    else:
                        langs.append(UNDETERMINED)
                        scores.append(0.0)
                        bits.append(None)
            new = {"lang_pred": langs, "score": scores, "bits_per_byte": bits}
            yield pa.RecordBatch.from_arrays([pa.array(new[f.name], f.type) if f.name in new else batch.column(f.name).cast(f.type) for f in out_schema], schema=out_schema)

    return predict


def identify_language(docs: DataFrame, labelled: DataFrame, text_col: str = "text", keep: list[str] | None = None, **training) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte`` to the columns ``keep`` of ``docs`` (all by default).

    ``labelled`` has the columns ``text`` and ``lang`` to learn from (see
    :func:`train`). ``score`` is the winning language's share of the probability,
    all languages being equally likely beforehand. Equal code lengths go to the
    first language in alphabetical order. A text that is null, empty or without
    a letter is ``und`` with score 0, as is every text if nothing can be learnt.
    Rows may repeat; each is judged by itself. Columns of ``docs`` with the
    names of the new ones are replaced.
    """
    spark = docs.sparkSession
    held = spark.sparkContext.broadcast(train(labelled, **training))
    added = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("bits_per_byte", T.DoubleType())]
    keep = [c for c in (docs.columns if keep is None else keep) if c not in [f.name for f in added]]
    inner = docs.select(*[F.col(c).alias(f"c{i}") for i, c in enumerate(keep)], F.col(text_col).alias("text"))
    schema = T.StructType(inner.schema.fields[:-1] + added)
    out = inner.mapInArrow(_predict(held, schema), schema)
    return out.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(keep)], *[f.name for f in added])
