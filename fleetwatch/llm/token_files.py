"""Encode documents as token ids and store them in files that allow random access.

A file is a row of independent Zstandard frames. Each document starts a frame of
its own; a document of more than ``FRAME_IDS`` ids takes several. A frame holds ids as
little-endian unsigned 32-bit integers. Two skippable frames end the file, so
any Zstandard tool can still decompress the whole of it:

* the documents: their keys and numbers of ids, compressed, then the length of that;
* the seek table of the public seekable format: compressed size, size and
  XXH64 checksum of every frame, then the number of frames.

A reader fetches these two tables first and then only the frames of the documents it wants.
"""

from __future__ import annotations

import json
import os
import struct
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetwatch.llm.files import file_system
from fleetwatch.llm.storage import written
from fleetwatch.llm.tokens import row_blocks
from fleetwatch.session import ship_package

FRAME_IDS = 1 << 20
FILE_BYTES = 256 << 20
BLOCK_BYTES = 1 << 22
KNOWN_PIECES = 300_000
READ_AHEAD = 1 << 20
SKIPPABLE = 0x184D2A50
SEEK_TABLE = 0x184D2A5E
SEEKABLE = 0x8F92EAB1
CHECKSUMS = 0x80
#: Where a Latin letter is followed by an ASCII sign other than a letter, an apostrophe or white space.
WORD_END = r"([A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{FF}])([^A-Za-z'\s\x80-\x{10FFFF}])"

FILES = "path string, part int, number int, n_docs bigint, n_ids bigint"
INDEX = "path string, place int, doc_id bigint, start bigint, n_tokens bigint"


class Encoder:
    """A tokenizer that remembers pieces of text it has encoded.

    With ``by_word`` a piece is a word, so that every distinct word is encoded about once;
    otherwise it is a whole text, and none is remembered.
    """

    def __init__(self, model: str, by_word: bool):
        # Spark runs a task on each core; the library's own threads would only compete for them.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.by_word, self.known = Tokenizer.from_str(model), by_word, {}

    def _ids(self, pieces: list[str]) -> list[bytes]:
        if len(self.known) > KNOWN_PIECES:
            self.known = {p: self.known[p] for p in pieces if p in self.known}
        new = [p for p in pieces if p not in self.known]
        for i in range(0, len(new), 4096):
            part = new[i : i + 4096]
            self.known.update(zip(part, (array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False))))
        found = [self.known[p] for p in pieces]
        if not self.by_word:
            self.known.clear()
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, bounds)``: text i has ``ids[bounds[i]:bounds[i + 1]]``."""
        texts = texts.cast(pa.large_string()).fill_null("")
        if self.by_word:
            words = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, WORD_END, r"\1 \2"))
            coded = words.flatten().dictionary_encode()
            pieces, which, bounds = coded.dictionary, coded.indices.to_numpy(), words.offsets.to_numpy()
        else:
            pieces, which, bounds = texts, np.arange(len(texts)), np.arange(len(texts) + 1)
        found = self._ids(pieces.to_pylist())
        n = np.fromiter(map(len, found), np.int64, len(found)) // 4
        flat = np.frombuffer(b"".join(found), np.uint32)
        first = np.cumsum(n) - n
        n = n[which]
        ends = np.concatenate(([0], np.cumsum(n)))
        ids = flat[np.repeat(first[which] - ends[:-1], n) + np.arange(ends[-1])]
        return ids, ends[bounds]


@lru_cache(maxsize=1)
def _encoder(model: str, by_word: bool) -> Encoder:
    """One for all tasks of a worker, since loading a tokenizer takes longer than a small task."""
    return Encoder(model, by_word)


class _Writer:
    """One file in the making."""

    def __init__(self, folder: str):
        # A name of its own for every attempt: a retried task never meets what a lost one left.
        self.path = f"{folder}/{uuid.uuid4().hex}.ids.zst"
        system, local = file_system(self.path)
        system.create_dir(local.rpartition("/")[0], recursive=True)
        self.out = system.open_output_stream(local, compression=None)
        self.zstd = zstandard.ZstdCompressor(level=3)
        self.frames, self.keys, self.counts = [], [], []

    def add(self, key: int | None, ids: np.ndarray) -> None:
        for i in range(0, len(ids), FRAME_IDS):
            data = ids[i : i + FRAME_IDS].astype("<u4", copy=False).tobytes()
            packed = self.zstd.compress(data)
            self.out.write(packed)
            self.frames.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        self.keys.append(key)
        self.counts.append(len(ids))

    def close(self) -> None:
        docs = self.zstd.compress(json.dumps({"keys": self.keys, "counts": self.counts}).encode())
        docs += struct.pack("<I", len(docs))
        table = b"".join(struct.pack("<III", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), CHECKSUMS, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(docs)) + docs + struct.pack("<II", SEEK_TABLE, len(table)) + table)
        self.out.close()


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int | None = None,
    by_word: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Encode every row of ``docs``, write the ids in ascending order of ``id_col``, and return the files.

    ``tokenizer_path`` names a tokenizer file on this machine, which is sent to
    the executors. ``end_id`` is appended to each document.
    Set ``by_word`` for tokenizers that never join characters across white space
    or from a Latin letter to another ASCII sign (but for an apostrophe): then every
    distinct word is encoded about once, with the same result.

    A null text counts as empty. Null ids come first; rows that share an id all stay,
    in an order that depends on their texts alone. An empty table writes no files.
    Only the returned files count: those of failed tasks stay in ``folder`` unread.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as f:
        model = spark.sparkContext.broadcast(f.read())
    arrow = to_arrow_schema(StructType.fromDDL(FILES))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, done, out = _encoder(model.value, by_word), [], None
        for batch in batches:
            lengths = pc.binary_length(batch.column(1)).fill_null(0).to_numpy().astype(np.int64)
            for a, b in row_blocks(np.concatenate(([0], np.cumsum(lengths))), BLOCK_BYTES):
                ids, bounds = encoder.encode(batch.column(1).slice(a, b - a))
                for i, key in enumerate(batch.column(0).slice(a, b - a).to_pylist()):
                    if out is None:
                        out = _Writer(folder)
                        done.append(out)
                    own = ids[bounds[i] : bounds[i + 1]]
                    out.add(key, own if end_id is None else np.append(own, np.uint32(end_id)))
                    if out.out.tell() >= file_bytes:
                        out.close()
                        out = None
        if out is not None:
            out.close()
        part = TaskContext.get().partitionId()
        rows = [{"path": w.path, "part": part, "number": i, "n_docs": len(w.keys), "n_ids": sum(w.counts)} for i, w in enumerate(done)]
        yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    order = [F.col("_id").asc_nulls_first(), F.xxhash64("_text")]
    rows = docs.select(F.col(id_col).cast("bigint").alias("_id"), F.col(text_col).alias("_text"))
    return written(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write, FILES), "token-files")


class TokenFile:
    """Random access to the documents of one file; at first only the tables at its end are read."""

    def __init__(self, path: str):
        system, local = file_system(path)
        self.source = system.open_input_file(local)
        self.start, self.data = 0, b""
        size = self.source.size()
        n, flags, magic = struct.unpack("<IBI", self.source.read_at(9, size - 9))
        if magic != SEEKABLE or flags != CHECKSUMS:
            raise ValueError(f"{path} has no seek table with checksums")
        at = size - 9 - 12 * n
        table = np.frombuffer(self.source.read_at(12 * n, at), "<u4").reshape(n, 3)
        self.packed, self.checksums = table[:, 0].astype(np.int64), table[:, 2]
        self.offsets = np.cumsum(self.packed) - self.packed
        length = struct.unpack("<I", self.source.read_at(4, at - 12))[0]
        docs = json.loads(zstandard.decompress(self.source.read_at(length, at - 12 - length)))
        self.keys, self.counts = docs["keys"], np.array(docs["counts"], np.int64)
        self.frames = np.concatenate(([0], np.cumsum(-(-self.counts // FRAME_IDS))))

    def _bytes(self, at: int, n: int) -> bytes:
        """``n`` bytes from ``at``; reads ahead once the file is read in order."""
        if not self.start <= at <= at + n <= self.start + len(self.data):
            ahead = READ_AHEAD if at == self.start + len(self.data) else 0
            self.start, self.data = at, self.source.read_at(max(n, ahead), at)
        return self.data[at - self.start : at - self.start + n]

    def ids(self, place: int) -> bytes:
        """All ids of the document at ``place``; no other frames are decompressed."""
        parts = []
        for i in range(self.frames[place], self.frames[place + 1]):
            data = zstandard.decompress(self._bytes(int(self.offsets[i]), int(self.packed[i])))
            if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != int(self.checksums[i]):
                raise OSError(f"frame {i} is damaged")
            parts.append(data)
        return b"".join(parts)


def index_tokens(files: DataFrame) -> DataFrame:
    """Where each document is: ``(path, place, doc_id, start, n_tokens)``, read from the tables that end the files.

    ``start`` counts the ids of all documents before it, in the order they were written.
    """
    arrow = to_arrow_schema(StructType.fromDDL(INDEX))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                f = TokenFile(path)
                n = len(f.keys)
                starts = start + np.cumsum(f.counts) - f.counts
                yield pa.RecordBatch.from_arrays([pa.array([path] * n), pa.array(range(n), pa.int32()), pa.array(f.keys, pa.int64()), starts, f.counts], schema=arrow)

    # One row for each file of about FILE_BYTES, so this order is cheap.
    before = F.sum("n_ids").over(Window.orderBy("part", "number")) - F.col("n_ids")
    return files.select("path", before.alias("start")).repartition(max(1, files.count())).mapInArrow(read, INDEX)


def read_tokens(index: DataFrame) -> DataFrame:
    """``index`` rows with their ``ids``, the bytes of little-endian unsigned 32-bit integers.

    Take all rows of :func:`index_tokens`, or filter or join them first: only the
    frames of the documents left are decompressed.
    """
    arrow = to_arrow_schema(StructType.fromDDL(INDEX + ", ids binary"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, f = None, None
        for batch in batches:
            begin, found, held = 0, [], 0
            for i, (p, place) in enumerate(zip(batch.column("path").to_pylist(), batch.column("place").to_pylist())):
                if p != path:
                    path, f = p, TokenFile(p)
                found.append(f.ids(place))
                held += len(found[-1])
                if held > BLOCK_BYTES or i + 1 == batch.num_rows:
                    part = batch.slice(begin, i + 1 - begin)
                    yield pa.RecordBatch.from_arrays([*(part.column(n) for n in arrow.names[:-1]), pa.array(found, pa.binary())], schema=arrow)
                    begin, found, held = i + 1, [], 0

    return index.select("path", "place", "doc_id", "start", "n_tokens").mapInArrow(read, INDEX + ", ids binary")
