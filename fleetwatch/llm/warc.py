"""Write and read WARC archives of web pages.

An archive is a row of gzip members, one for each record. A large archive
is read by many tasks: each scans its byte range for the start of a gzip
member, proves a candidate by decoding a WARC header from it, and owns the records that
start inside its range. Archives are opened through ``pyarrow.fs``, which
knows local and shared folders, HDFS, S3 and GCS by their URIs.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.files import file_system
from fleetwatch.llm.storage import written
from fleetwatch.session import ship_package

MAGIC = b"\x1f\x8b\x08"
CHUNK = 1 << 18
MOST_TASKS = 20_000
RECORD_SCHEMA = "record_id string, record_type string, target_uri string, date string, payload_digest string, refers_to string, payload_bytes bigint, payload binary"


def _record(row: dict) -> bytes:
    """One gzip member. A revisit has no payload, only the digest and size of the one it refers to."""
    payload = b"" if row["refers_to"] is not None else row["payload"]
    head = {
        "WARC-Type": "response" if row["refers_to"] is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{row['record_id']}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": row["target_uri"],
        "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
        "WARC-Refers-To": None if row["refers_to"] is None else f"<urn:page:{row['refers_to']}>",
        "WARC-Profile": None if row["refers_to"] is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "X-Payload-Length": str(row["payload_bytes"]),
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": str(len(payload)),
    }
    lines = [f"{k}: {' '.join(v.split())}" for k, v in head.items() if v is not None]
    z = zlib.compressobj(3, zlib.DEFLATED, 31)
    return z.compress("\r\n".join(["WARC/1.1", *lines, "", ""]).encode()) + z.compress(payload + b"\r\n\r\n") + z.flush()


def _write_archives(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        for batch in batches:
            for i in range(batch.num_rows):
                if out is None:
                    # A name of its own for every attempt: a retried task never meets what a lost one left.
                    path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                    system, local = file_system(path)
                    system.create_dir(local.rpartition("/")[0], recursive=True)
                    out = system.open_output_stream(local, compression=None)
                out.write(_record({name: batch.column(name)[i].as_py() for name in batch.schema.names}))
        if out is not None:
            size = out.tell()
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([size], pa.int64())], ["path", "length"])

    return write


def write_warc(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least_bytes: int = 1000) -> DataFrame:
    """Archive every row of ``pages`` and return the archives written, ``(path, length)``.

    The payload is the HTML in UTF-8; null counts as empty. Of the records with
    equal payloads of at least ``least_bytes``, that with the largest id is the
    response, and the others are revisits that refer to it. Rows may repeat;
    each becomes a record, and of rows that share the largest id each is a
    response. A null id is written as an empty one and never referred to. An
    empty table writes no archive.

    Only the returned archives count: files of failed tasks stay in ``folder`` unread.
    """
    ship_package(pages.sparkSession)
    html = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    p = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), html.alias("payload")).withColumn("digest", F.sha1("payload"))
    large = F.octet_length("payload") >= least_bytes
    first = p.where(large).groupBy(F.col("digest").alias("d")).agg(F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    p = p.join(first, (F.col("digest") == F.col("d")) & large, "left")
    rows = p.select(
        F.coalesce(F.col("id").cast("string"), F.lit("")).alias("record_id"),
        F.col("url").alias("target_uri"),
        F.col("digest").alias("payload_digest"),
        F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first").cast("string")).alias("refers_to"),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        "payload",
    )
    return written(rows.mapInArrow(_write_archives(folder), "path string, length bigint"), "archives")


def list_archives(spark, folder: str) -> DataFrame:
    """``(path, length)`` of all files below ``folder``, listed by Spark."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).select("path", "length")


class _Window:
    """Reads a file at any place through a buffer of ``CHUNK`` bytes."""

    def __init__(self, source):
        self.source, self.size, self.start, self.data = source, source.size(), 0, b""

    def read(self, at: int, n: int) -> bytes:
        """Up to ``n`` bytes, but at least 3 where the file has them."""
        if at < self.start or min(at + 3, self.size) > self.start + len(self.data):
            self.source.seek(at)
            self.start, self.data = at, self.source.read(CHUNK)
        return self.data[at - self.start : at - self.start + n]


class _Member:
    """Decodes one gzip member from a file, piece by piece."""

    def __init__(self, window: _Window, start: int):
        self.window, self.at, self.z, self.ready = window, start, zlib.decompressobj(31), b""

    def fill(self) -> bool:
        """Decode some more; False at the end of the member."""
        if self.z.eof or not (piece := self.window.read(self.at, 1 << 14)):
            return False
        self.ready += self.z.decompress(piece)
        self.at += len(piece) - len(self.z.unused_data)
        return True

    def head(self) -> dict[str, str] | None:
        """The WARC header, or None if none starts here."""
        try:
            while b"\r\n\r\n" not in self.ready:
                if len(self.ready) >= 5 and not self.ready.startswith(b"WARC/"):
                    return None
                if not self.fill():
                    raise EOFError("an archive ends inside a header")
        except (zlib.error, EOFError):
            # Only what starts like a record is one; its header may be of any length.
            if self.ready.startswith(b"WARC/"):
                raise
            return None
        if not self.ready.startswith(b"WARC/"):
            return None
        head, _, self.ready = self.ready.partition(b"\r\n\r\n")
        pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
        return {k.strip().lower(): v.strip() for k, _, v in pairs}

    def body(self, n: int) -> bytes:
        parts = [self.ready]
        have = len(self.ready)
        self.ready = b""
        while self.fill():
            parts.append(self.ready)
            have += len(self.ready)
            self.ready = b""
        if have < n or not self.z.eof:
            raise EOFError("an archive ends inside a record")
        return b"".join(parts)[:n]


def _records_in(path: str, start: int, end: int) -> Iterator[dict]:
    """Records whose gzip member starts in ``[start, end)``."""
    system, local = file_system(path)
    with system.open_input_file(local) as source:
        window, at = _Window(source), start
        while at < end:
            member = _Member(window, at)
            head = member.head() if window.read(at, 3) == MAGIC else None
            if head is None:
                # Not a record: go to the next place that looks like one.
                piece = window.read(at + 1, CHUNK)
                found = piece.find(MAGIC)
                at += 1 + (found if found >= 0 else max(0, len(piece) - 2))
                continue
            payload = member.body(int(head.get("content-length", 0)))
            at = member.at
            name = lambda key: head[key].removeprefix("<urn:page:").removesuffix(">") if key in head else None
            revisit = head.get("warc-type") == "revisit"
            yield {
                "record_id": name("warc-record-id"),
                "record_type": head.get("warc-type"),
                "target_uri": head.get("warc-target-uri"),
                "date": head.get("warc-date"),
                "payload_digest": head.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else hashlib.sha1(payload).hexdigest(),
                "refers_to": name("warc-refers-to"),
                "payload_bytes": int(head.get("x-payload-length", 0)) if revisit else len(payload),
                "payload": payload,
            }


def read_warc(archives: DataFrame, split_bytes: int = 16 << 20, payload: bool = True) -> DataFrame:
    """Records of all archives, read in byte ranges of ``split_bytes``.

    ``archives`` has ``(path, length)``. Digest and size are worked out from the
    payload that was read; for a revisit they are those its header gives.
    Bytes between records are skipped; an archive that ends inside a record
    is an error. Without ``payload`` the contents stay out of the result.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    ship_package(archives.sparkSession)
    schema = StructType.fromDDL(RECORD_SCHEMA)
    if not payload:
        schema = StructType(schema.fields[:-1])
    arrow = to_arrow_schema(schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                rows, held = [], 0
                for r in _records_in(part["path"], part["start"], part["end"]):
                    rows.append({name: r[name] for name in arrow.names})
                    held += len(r["payload"]) if payload else 100
                    if held > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema=arrow)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    splits = archives.where("length > 0").select("path", "length", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("length") - 1, F.lit(split_bytes).cast("bigint"))).alias("start"))
    splits = splits.select("path", "start", F.least(F.col("start") + split_bytes, "length").alias("end"))
    # The rows are few and the work behind them is large, so their number of partitions is given.
    return splits.repartition(max(1, min(splits.count(), MOST_TASKS))).mapInArrow(read, schema)
