"""Web archives (WARC 1.1, gzip): write pages, and read records back whole.

Long records are stored in segments: the first part is the record itself, and
continuation records with the identifier of their origin hold the rest.  Reading
streams each archive line by line, so a file of any size takes the memory of one
record.  Records in one piece are settled where they are read.  Only segments are
shuffled, by origin: they are ordered by number, joined, checked against the
total length, and the chunked transfer framing of the HTTP answer is undone.

Equal payloads are stored once.  The page with the smallest id holds the
response; the others are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.session import checkpoint_dir, new_run_id, ship_package, work_dir
from cinerank.sources.files import write_stage

# Longest part of a record's block in one segment, and longest chunk of the transfer framing.
SEGMENT_BYTES = 64 << 20
CHUNK_BYTES = 1 << 20

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_START = re.compile(rb"WARC/1\.\d\r\n")
_CONTROL = re.compile(r"[\x00-\x20\x7F]")

RECORD_SCHEMA = ("record_id string, record_type string, url string, payload binary, payload_bytes long, "
                 "payload_digest string, refers_to string, problem string")
_PART_SCHEMA = RECORD_SCHEMA + ", segment int, total_bytes long"


def _record(fields: list[tuple[str, object]], block: bytes) -> bytes:
    """A WARC record without its last line feed, which the text writer adds."""
    head = "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None)
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r"


def frame_chunks(payload: bytes, size: int) -> bytes:
    """The payload in chunked transfer framing."""
    chunks = (payload[i:i + size] for i in range(0, len(payload), size))
    return b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in chunks) + b"0\r\n\r\n"


def undo_chunks(body: bytes) -> tuple[bytes, str | None]:
    """The payload in a chunked body, and what is wrong with the framing if anything is."""
    parts, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        try:
            size = int(body[at:line].split(b";")[0], 16) if line >= 0 else -1
        except ValueError:
            size = -1
        if size == 0:
            return b"".join(parts), None
        if size < 0 or body[line + 2 + size:line + 4 + size] != b"\r\n":
            return b"".join(parts), "broken chunk"
        parts.append(body[line + 2:line + 2 + size])
        at = line + 4 + size


def page_records(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None,
                 revisit: bool, date: str, segment_bytes: int, chunk_bytes: int) -> Iterator[bytes]:
    """The records that store one page: a response in one or more segments, or a revisit."""
    name = lambda page, part="": f"<urn:page:{'' if page is None else page}:{digest}{part}>"
    common = [("WARC-Record-ID", name(page_id)), ("WARC-Date", date),
              ("WARC-Target-URI", url and _CONTROL.sub(lambda m: "%%%02X" % ord(m[0]), url)),
              ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http;msgtype=response")]
    if revisit:
        yield _record([("WARC-Type", "revisit"), *common, ("WARC-Profile", REVISIT_PROFILE),
                       ("WARC-Refers-To", name(first)), ("WARC-Payload-Length", len(payload))], b"HTTP/1.1 200 OK\r\n\r\n")
        return
    block = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
             + frame_chunks(payload, chunk_bytes))
    parts = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    yield _record([("WARC-Type", "response"), *common,
                   ("WARC-Segment-Number", 1 if len(parts) > 1 else None)], parts[0])
    for number, part in enumerate(parts[1:], 2):
        yield _record([("WARC-Type", "continuation"), ("WARC-Record-ID", name(page_id, f":{number}")),
                       ("WARC-Date", date), ("WARC-Segment-Origin-ID", name(page_id)), ("WARC-Segment-Number", number),
                       ("WARC-Segment-Total-Length", len(block) if number == len(parts) else None)], part)


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", segment_bytes: int = SEGMENT_BYTES, chunk_bytes: int = CHUNK_BYTES,
                   least_revisit: int = 0) -> None:
    """Store every page as a record in gzipped archives under ``path``.

    Of equal payloads with ``least_revisit`` bytes or more, the page with the
    smallest id is a response and the others revisit it.  A null page has an
    empty payload.  Null ids come last; pages that repeat the id and payload of
    a response are responses too.  Spaces and control characters in a URL are
    percent-encoded.  Other columns are ignored.
    """
    spark = pages.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(F.col(html_col).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("sha", F.unhex(F.sha1("payload")))
    # Stored, so that Spark knows its size and broadcasts it only if it is small.
    repeated = write_stage(
        rows.filter(F.length("payload") >= least_revisit).groupBy("sha")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).filter("copies > 1").drop("copies"),
        "archive-repeats")
    repeated = repeated.withColumn("repeats", F.lit(True))
    stored = rows.join(repeated, "sha", "left").select(
        "page_id", "url", "payload", "sha", "first",
        (F.coalesce("repeats", F.lit(False)) & ~F.col("page_id").eqNullSafe(F.col("first"))).alias("revisit"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                records = [record for page_id, url, payload, sha, first, revisit
                           in zip(*(c.to_pylist() for c in batch.slice(begin, 500).columns))
                           for record in page_records(page_id, url, payload, base64.b32encode(sha).decode(), first,
                                                      revisit, date, segment_bytes, chunk_bytes)]
                yield pa.RecordBatch.from_pydict({"value": pa.array(records, pa.binary())})

    (stored.mapInArrow(write, "value binary").select(F.col("value").cast("string"))
     .write.option("compression", "gzip").text(path))


class Record(NamedTuple):
    """Header fields by lower-case name, the block, and whether the archive ends within it."""

    fields: dict[str, str]
    block: bytes
    cut: bool = False


def split_records(pieces: Iterator[bytes]) -> Iterator[Record]:
    """Records of an archive that arrives in pieces; bytes between records are skipped."""
    held, size, need = [], 0, 1
    fields: dict[str, str] = {}
    for piece in pieces:
        held.append(piece)
        size += len(piece)
        if size < need:
            continue
        data, at = b"".join(held), 0
        while True:
            start = _START.search(data, at)
            head = data.find(b"\r\n\r\n", start.end() - 2) if start else -1
            if head < 0:
                at = start.start() if start else max(at, len(data) - 10)
                need = len(data) - at + 1
                break
            lines = (line.partition(":") for line in data[start.end():head].decode(errors="replace").split("\r\n"))
            fields = {name.strip().lower(): value.strip() for name, _, value in lines}
            length = fields.get("content-length", "")
            if not length.isdecimal():
                at = head
                continue
            end = head + 4 + int(length)
            if end > len(data):
                at = start.start()
                need = end - at
                break
            yield Record(fields, data[head + 4:end])
            at = end
        held, size = [data[at:]], len(data) - at
    rest = b"".join(held)
    if (start := _START.match(rest)) and (head := rest.find(b"\r\n\r\n", start.end() - 2)) > 0:
        yield Record(fields, rest[head + 4:], cut=True)


def _payload(block: bytes, digest: str | None, problem: str | None) -> dict:
    """Payload columns of a response from its whole block."""
    head, _, body = block.partition(b"\r\n\r\n")
    if re.search(rb"(?im)^transfer-encoding:.*\bchunked\b", head):
        body, broken = undo_chunks(body)
        problem = problem or broken
    own = base64.b32encode(hashlib.sha1(body).digest()).decode()
    if digest not in (None, own):
        problem = problem or "digest differs"
    return {"payload": body, "payload_bytes": len(body), "payload_digest": own, "problem": problem}


def _read_part(record: Record) -> dict | None:
    """Row of a record or segment, or None for records that hold no page."""
    fields, kind = record.fields, record.fields.get("warc-type")
    if kind not in ("response", "revisit", "continuation"):
        return None
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    number, total = (int(v) if (v := fields.get(name, "")).isdecimal() else None
                     for name in ("warc-segment-number", "warc-segment-total-length"))
    problem = "cut off" if record.cut else None
    row = {"record_id": fields.get("warc-segment-origin-id" if kind == "continuation" else "warc-record-id"),
           "record_type": kind, "url": fields.get("warc-target-uri"), "payload_digest": digest, "problem": problem}
    if kind == "revisit":
        size = fields.get("warc-payload-length", "")
        return row | {"refers_to": fields.get("warc-refers-to"), "payload_bytes": int(size) if size.isdecimal() else None}
    if kind == "continuation" or number is not None:
        return row | {"payload": record.block, "segment": number or 0, "total_bytes": total}
    return row | _payload(record.block, digest, problem)


def _batches(rows: Iterator[dict], schema: pa.Schema, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Rows in batches of about ``limit`` payload bytes."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row.get("payload") or b"") + 200
        if size >= limit:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, schema)


def _arrow_schema(parts: bool) -> pa.Schema:
    text, number = pa.string(), pa.int64()
    fields = [("record_id", text), ("record_type", text), ("url", text), ("payload", pa.binary()),
              ("payload_bytes", number), ("payload_digest", text), ("refers_to", text), ("problem", text)]
    return pa.schema(fields + [("segment", pa.int32()), ("total_bytes", number)] * parts)


def _read_parts(spark: SparkSession, path: str) -> DataFrame:
    """A row per record or segment in the archives."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def archives() -> Iterator[tuple[int, bytes]]:
            for batch in batches:
                file = batch.column("file").to_numpy()
                cuts = [0, *(i + 1 for i in (file[1:] != file[:-1]).nonzero()[0].tolist()), len(file)]
                for a, b in zip(cuts, cuts[1:]):
                    if a < b:
                        lines = batch.column("line").slice(a, b - a)
                        whole = pa.ListArray.from_arrays(pa.array([0, b - a], pa.int32()), lines)
                        yield file[a], pc.binary_join(whole, b"\n")[0].as_py() + b"\n"

        def pieces() -> Iterator[bytes]:
            """Pieces up to the end of the current file."""
            nonlocal ahead
            file = ahead[0]
            while ahead and ahead[0] == file:
                yield ahead[1]
                ahead = next(stream, None)

        def rows() -> Iterator[dict]:
            while ahead:
                yield from filter(None, map(_read_part, split_records(pieces())))

        stream = archives()
        ahead = next(stream, None)
        yield from _batches(rows(), _arrow_schema(parts=True))

    # Archives end lines with line feeds at least, and gzip files are never split.
    lines = spark.read.option("lineSep", "\n").option("pathGlobFilter", "*.gz").text(path)
    return (lines.select(F.xxhash64("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("line"))
            .mapInArrow(read, _PART_SCHEMA))


def join_segments(parts: Iterator[dict]) -> Iterator[dict]:
    """Whole records from segments that come ordered by record and number.

    A record that was archived several times gives as many rows.
    """
    def whole(first: list[dict], blocks: dict[int, bytes], total: int | None) -> Iterator[dict]:
        block = b"".join(blocks.values())
        complete = list(blocks) == list(range(1, len(blocks) + 1)) and total == len(block)
        for row in first or [{"record_id": name, "record_type": "response"}]:
            yield ({k: row.get(k) for k in ("record_id", "record_type", "url")}
                   | _payload(block, row.get("payload_digest"), None if complete else "segments missing"))

    name, first, blocks, total = None, [], {}, None
    for part in parts:
        if blocks and part["record_id"] != name:
            yield from whole(first, blocks, total)
            first, blocks, total = [], {}, None
        name = part["record_id"]
        if part["record_type"] == "response":
            first.append({k: v for k, v in part.items() if k != "payload"})
        blocks.setdefault(part["segment"], part["payload"])
        total = part["total_bytes"] if total is None else total
    if blocks:
        yield from whole(first, blocks, total)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Pages in the gzipped archives under ``path``: one row per response or revisit.

    Returns ``record_id``, ``record_type``, ``url``, ``payload`` (null for a
    revisit), ``payload_bytes``, ``payload_digest`` (base-32 SHA-1),
    ``refers_to`` (the record that a revisit repeats) and ``problem``: null, or
    what is wrong with a damaged record, whose payload is what could be read.
    Records of other types are skipped.  No archives give no rows.
    """
    ship_package(spark)
    folder = f"{work_dir(spark)}/archive-parts-{new_run_id()}"
    _read_parts(spark, path).withColumn("whole", F.col("segment").isNull()).write.partitionBy("whole").parquet(folder)
    stored = spark.read.schema(_PART_SCHEMA + ", whole boolean").parquet(folder)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(join_segments(row for batch in batches for begin in range(0, batch.num_rows, 100)
                                          for row in batch.slice(begin, 100).to_pylist()), _arrow_schema(parts=False))

    segments = stored.filter("not whole").drop("whole").repartition("record_id")
    joined = segments.sortWithinPartitions("record_id", "segment").mapInArrow(join, RECORD_SCHEMA)
    return stored.filter("whole").select(joined.columns).unionByName(joined)


def archived_pages(records: DataFrame) -> DataFrame:
    """The records of ``write_archives`` by page: ``page_id``, size, digest, type and the page revisited."""
    page = lambda column: F.regexp_extract(column, r"^<urn:page:(-?\d+):", 1).try_cast("long")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"), "problem")
