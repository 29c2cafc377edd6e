"""Remove long byte strings that also occur in an earlier document.

A suffix array of the whole corpus would sort every position. Here only places
that can matter are sorted, and only as deep as the wanted length:

1. Every string of ``LENGTH`` bytes is represented by the q-gram of least hash
   inside it, its anchor, so equal strings have equal anchors. Anchors that one
   text alone has are dropped.
2. The places around the anchors that are left start in the bucket of their q-gram.
   A bucket is refined by the bucket identifiers at later offsets, one q-gram
   further each time, up to ``LENGTH``. The same identifiers serve all
   offsets, and places that are alone in a bucket drop out.
3. What stays together at full depth is one string; all but its first document lose it.

All places of an anchor are refined in one task. An anchor with very many places, such as
a common phrase, is split up instead: each string around it goes by its own hash, and
a batch sends a string once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.buckets import SIGNED, combined, shared_buckets
from fleetwatch.llm.storage import written
from fleetwatch.llm.tokens import mix, row_blocks, text_buffers
from fleetwatch.session import ship_package

LENGTH = 50
GRAM = 16
#: Strings of LENGTH bytes that hold a given q-gram, and the bytes they reach on either side.
REACH = LENGTH - GRAM
AROUND = 2 * REACH + GRAM
#: Places that one task refines together.
GROUP_PLACES = 50_000
#: Places up to which an anchor is refined in one task.
CROWDED = 10_000
PLACE = "group bigint, id bigint, at binary, offsets bigint, around binary, string bigint"


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from each position on."""
    if len(data) < GRAM:
        return np.empty(0, np.uint64)
    g = data.astype(np.uint64)
    for k in (1, 2, 4):
        g = g[:-k] | (g[k:] << np.uint64(8 * k))
    return mix(g[:-8] + mix(g[8:] + np.uint64(1)))


def _slide(a: np.ndarray, width: int, least) -> np.ndarray:
    """Minimum or maximum of every ``width`` neighbours."""
    have = 1
    while have < width:
        step = min(have, width - have)
        a = least(a[:-step], a[step:])
        have += step
    return a


def anchors(h: np.ndarray) -> np.ndarray:
    """Positions of a text's anchors, from its gram hashes; ties are all anchors."""
    width = REACH + 1
    if len(h) < width:
        return np.empty(0, np.int64)
    least = _slide(h, width, np.minimum)
    edge = np.zeros(REACH, np.uint64)
    return np.flatnonzero(_slide(np.concatenate((edge, least, edge)), width, np.maximum) == h)


def text_anchors(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(row, bytes, anchor positions, their hashes) of every text."""
    offsets, data = text_buffers(column)
    for a, b in row_blocks(offsets):
        block = data[offsets[a] : offsets[b]]
        h = gram_hashes(block)
        for r in range(a, b):
            start, end = offsets[r] - offsets[a], offsets[r + 1] - offsets[a]
            own = h[start : max(start, end - GRAM + 1)]
            at = anchors(own)
            yield r, block[start:end], at, own[at]


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = batch.column("name").to_numpy().view(np.uint64)
        sigs, owners, seen = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)], set()
        for r, _, _, h in text_anchors(batch.column("text")):
            # Copies of a text would count its places again.
            if names[r] not in seen:
                seen.add(names[r])
                sigs.append(h)
                owners.append(np.full(len(h), names[r]))
        yield from combined(np.concatenate(sigs), np.concatenate(owners), counted=True)


def _among(h: np.ndarray, column: pa.Array, row: int) -> np.ndarray:
    """Which hashes are in a row's list."""
    known = np.sort(column[row].values.to_numpy().view(np.uint64))
    return known[np.minimum(np.searchsorted(known, h), len(known) - 1)] == h if len(known) else np.zeros(len(h), bool)


def _grams_around(text: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from each position on, for equally long rows of bytes."""
    g = text.astype(np.uint64)
    for k in (1, 2, 4):
        g = g[:, :-k] | (g[:, k:] << np.uint64(8 * k))
    return mix(g[:, :-8] + mix(g[:, 8:] + np.uint64(1)))


def _first_ids(name: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Smallest id of each name, names being numbers from 0 on."""
    first = np.full(name.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, name, ids)
    return first


def _parts(chosen: np.ndarray, size: int = 1 << 14) -> Iterator[np.ndarray]:
    """Positions of the chosen places, so many at a time."""
    chosen = np.flatnonzero(chosen)
    for i in range(0, len(chosen), size):
        yield chosen[i : i + size]


def _rows(group: np.ndarray, ids: np.ndarray, at: np.ndarray, offsets: np.ndarray, around=None, string=None, sizes=None) -> pa.RecordBatch:
    """Rows of ``PLACE``; a row has one position of ``at``, or as many as ``sizes`` says."""
    n = len(ids)
    ends = 8 * np.concatenate(([0], np.cumsum(np.ones(n, np.int64) if sizes is None else sizes))).astype(np.int32)
    positions = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(at, np.int64))])
    around = pa.nulls(n, pa.binary()) if around is None else pa.array([t.tobytes() for t in around], pa.binary())
    string = pa.nulls(n, pa.int64()) if string is None else pa.array(string.view(np.int64))
    columns = [pa.array(group.astype(np.int64)), pa.array(ids), positions, pa.array(offsets), around, string]
    return pa.RecordBatch.from_arrays(columns, ["group", "id", "at", "offsets", "around", "string"])


def _strings(ids: np.ndarray, at: np.ndarray, offsets: np.ndarray, text: np.ndarray, groups: np.uint64) -> Iterator[pa.RecordBatch]:
    """Each different string around some places once, for its first document; in others it is known to be repeated."""
    grams = _grams_around(text)
    known = np.zeros(len(ids), np.int64)
    for o in range(REACH + 1):
        rows = np.flatnonzero((offsets >> o) & 1)
        if not len(rows):
            continue
        string = grams[rows, o]
        for step in (*range(GRAM, REACH, GRAM), REACH):
            string = mix(string + mix(grams[rows, o + step]))
        string, name = np.unique(string, return_inverse=True)
        first = _first_ids(name, ids[rows])
        later = ids[rows] > first[name]
        known[rows[later]] |= 1 << o
        own, name = rows[~later], name[~later]
        own = own[np.argsort(name, kind="stable")]
        yield _rows(string % groups, first, at[own], np.full(len(first), 1 << o), string=string, sizes=np.bincount(name))
    rows = np.flatnonzero(known)
    yield _rows(mix((ids[rows] + at[rows]).view(np.uint64)) % groups, ids[rows], at[rows], known[rows])


def _places(groups: int):
    """Arrow function from texts with their shared anchors to the places around these.

    ``offsets`` has a bit for every string around the place that lies in the text.
    Of places in one batch with the same surroundings, only those of the first
    document go on; the strings of the others are known to be repeated. Such
    places have no ``around``. Those of crowded anchors go on as single strings.
    """
    groups = np.uint64(groups)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            docs, spots, inside, sigs, split, around = [], [], [], [], [], []
            for r, data, at, h in text_anchors(batch.column("text")):
                keep = _among(h, batch.column("sigs"), r)
                at, h = at[keep], h[keep]
                padded = np.concatenate((np.zeros(REACH, np.uint8), data, np.zeros(REACH, np.uint8)))
                docs.append(np.full(len(at), ids[r]))
                spots.append(at)
                low, high = np.maximum(REACH - at, 0), np.minimum(len(data) - at + REACH, AROUND)
                inside.append((1 << (high - LENGTH + 1)) - (1 << low))
                sigs.append(h)
                split.append(_among(h, batch.column("crowded"), r))
                if len(at):
                    around.append(np.lib.stride_tricks.sliding_window_view(padded, AROUND)[at])
            if not around:
                continue
            doc, spot, offsets, sig, crowded, text = (np.concatenate(x) for x in (docs, spots, inside, sigs, split, around))
            words = np.ascontiguousarray(np.pad(text, ((0, 0), (0, -AROUND % 8)))).view(np.uint64)
            key = sig + mix(offsets.astype(np.uint64))
            for k in range(words.shape[1]):
                key = mix(key + words[:, k])
            _, same = np.unique(key, return_inverse=True)
            sent = doc == _first_ids(same, doc)[same]
            for p in _parts(~sent):
                yield _rows(mix((doc[p] + spot[p]).view(np.uint64)) % groups, doc[p], spot[p], offsets[p])
            for p in _parts(sent & ~crowded):
                yield _rows(sig[p] % groups, doc[p], spot[p], offsets[p], around=text[p])
            for p in _parts(sent & crowded):
                yield from _strings(doc[p], spot[p], offsets[p], text[p], groups)

    return places


def _refine(table: pa.Table) -> pa.Table:
    """Which strings around each place also start in an earlier document: ``(id, start, runs)`` as a bit mask."""
    table = table.combine_chunks()
    doc, offsets = (table.column(c).to_numpy() for c in ("id", "offsets"))
    offset = np.arange(REACH + 1)
    inside = (offsets[:, None] >> offset) & 1 == 1
    sent = np.flatnonzero(table.column("around").is_valid().to_numpy())
    repeated = inside.copy()
    if len(sent):
        body = table.column("around").take(pa.array(sent)).combine_chunks()
        bucket = _grams_around(np.frombuffer(body.buffers()[2], np.uint8)[: len(sent) * AROUND].reshape(-1, AROUND))
        repeated[sent] = False
        for o in range(REACH + 1):
            rows = np.flatnonzero(inside[sent, o])
            depth, name = GRAM, bucket[rows, o]
            while len(rows):
                _, name, size = np.unique(name, return_inverse=True, return_counts=True)
                several = size[name] > 1
                rows, name = rows[several], name[several]
                if depth == LENGTH:
                    break
                # The next q-gram, or the last one that still lies inside the string.
                step = min(depth, LENGTH - GRAM)
                name = mix(name.astype(np.uint64) + mix(bucket[rows, o + step]))
                depth = min(depth + GRAM, LENGTH)
            if len(rows):
                repeated[sent[rows], o] = doc[sent[rows]] > _first_ids(name, doc[sent[rows]])[name]
    single = np.flatnonzero(table.column("string").is_valid().to_numpy())
    if len(single):
        _, name = np.unique(table.column("string").take(pa.array(single)).to_numpy(), return_inverse=True)
        repeated[single] &= (doc[single] > _first_ids(name, doc[single])[name])[:, None]
    found = np.flatnonzero(repeated.any(axis=1))
    mask = (repeated[found].astype(np.int64) << offset).sum(axis=1)
    at = table.column("at").take(pa.array(found)).combine_chunks()
    sizes = pc.binary_length(at).to_numpy() // 8
    at = np.frombuffer(at.buffers()[2], np.int64)[: sizes.sum()] if len(found) else np.empty(0, np.int64)
    return pa.table({"id": np.repeat(doc[found], sizes), "start": at - REACH, "mask": np.repeat(mask, sizes)})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the marked strings from each text."""
    for batch in batches:
        offsets, data = text_buffers(batch.column("text"))
        copy = batch.column("copy").to_pylist()
        out = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept_sha256": [], "kept": []}
        for r in range(batch.num_rows):
            text = data[offsets[r] : offsets[r + 1]]
            marks = np.zeros(len(text) + 1, np.int64)
            found = batch.column("found")[r].values
            if copy[r] and len(text) >= LENGTH:
                marks[0] = 1
            elif found is not None and len(found):
                start, mask = found.field("start").to_numpy(), found.field("mask").to_numpy()
                row, o = np.nonzero((mask[:, None] >> np.arange(REACH + 1)) & 1)
                np.add.at(marks, start[row] + o, 1)
                np.add.at(marks, start[row] + o + LENGTH, -1)
            gone = np.cumsum(marks)[:-1] > 0
            kept = text[~gone].tobytes()
            out["n_bytes"].append(len(text))
            out["n_removed"].append(int(gone.sum()))
            out["n_spans"].append(int((gone & ~np.concatenate(([False], gone[:-1]))).sum()) if len(text) else 0)
            out["kept_sha256"].append(hashlib.sha256(kept).hexdigest())
            out["kept"].append(kept)
        yield pa.RecordBatch.from_arrays([batch.column("id"), *[pa.array(v) for v in out.values()]], ["id", *out])


def without_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", crowded: int = CROWDED) -> DataFrame:
    """Remove every byte covered by a string of ``LENGTH`` bytes that also starts in a document with a smaller id.

    Returns ``(id, n_bytes, n_removed, n_spans, kept_sha256, kept)`` for every row; ``kept`` holds
    the remaining bytes, which may cut a UTF-8 character. Strings are judged on the input and never cross
    documents. Ids are integers. A null text counts as empty. Rows with a null id lose
    nothing and count for no other row. Rows that share an id are one document:
    equal ones are treated alike. Anchors with more than ``crowded`` places are split up;
    the result does not depend on it.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    d = docs.select(F.col(id_col).cast("bigint").alias("id"), text.alias("text"), F.xxhash64(text, F.length(text)).alias("name"))
    names = written(d.where("id is not null").select("id", "name"), "text-names")
    first = written(names.groupBy("name").agg(F.min("id").alias("id")), "first-texts")
    signed = d.where("id is not null").select("name", "text").mapInArrow(_sign, SIGNED + ", n bigint")
    shared = written(shared_buckets(signed), "string-buckets")
    split = written(shared.groupBy("sig").agg(F.sum("n").alias("places")).where(F.col("places") > crowded), "crowded-strings")
    # A place of a crowded anchor can become a row for every string around it.
    rows = (shared.agg(F.sum("n")).first()[0] or 0) + REACH * (split.agg(F.sum("places")).first()[0] or 0)
    groups = max(1, -(-rows // GROUP_PLACES))
    sigs = [F.collect_list("sig").alias("sigs"), F.collect_list(F.when(F.col("places").isNotNull(), F.col("sig"))).alias("crowded")]
    by_text = shared.join(split, "sig", "left").groupBy("name").agg(*sigs).join(first, "name")
    with_sigs = d.select("id", "text").join(by_text.select("id", "sigs", "crowded"), "id")
    places = with_sigs.mapInArrow(_places(groups), PLACE)
    found = written(places.groupBy("group").applyInArrow(_refine, "id bigint, start bigint, mask bigint"), "repeated-strings")
    by_doc = found.groupBy("id").agg(F.collect_list(F.struct("start", "mask")).alias("found"))
    copies = names.join(first.withColumnRenamed("id", "first"), "name").where("id <> first").select("id").distinct().withColumn("copy", F.lit(True))
    marks = by_doc.join(copies, "id", "full")
    cut = d.select("id", "text").join(marks, "id", "left").mapInArrow(_cut, "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")
    return cut.withColumnRenamed("id", id_col)
