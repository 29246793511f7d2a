"""Web archives (WARC 1.1): pages written as records, and segmented records put together again.

Long records are stored in segments: the first record and its continuations, which name the first
one as their origin. Readers group the segments by origin, order them by number, check the total
length and undo the chunked transfer framing.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lanecast.session import materialize, shuffles_removed, work_path
from lanecast.sources.tables import read_table

VERSION = b"WARC/1.1\r\n"
SEGMENT_BYTES = 32_768
CHUNK_BYTES = 8_192
#: Characters that stay as they are in a target URI.
URI_SAFE = ":/?#[]@!$&'()*+,;=%~"

RECORD_END = b"\r\n\r\n"

ASSEMBLED = pa.schema({
    "target_uri": pa.string(), "page_id": pa.int64(), "record_type": pa.string(), "refers_to": pa.int64(),
    "payload_digest": pa.string(), "payload_bytes": pa.int64(), "complete": pa.bool_(), "payload": pa.binary()})
PARSED = pa.schema({
    "record_id": pa.string(), "whole": pa.struct(list(ASSEMBLED)),
    "segment": pa.struct({"number": pa.int32(), "total": pa.int64(), "head": pa.binary(), "block": pa.binary()})})


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """Chunked transfer framing. A chunk ends inside each version mark that the payload quotes, since the
    framing could add the line break to it. So version lines occur only at the start of records, and
    archives can be split there."""
    cuts = {*range(0, len(payload), CHUNK_BYTES), len(payload)}
    cuts |= {m.start() + 5 for m in re.finditer(re.escape(VERSION.strip()), payload)}
    cuts = sorted(cuts)
    return b"".join(b"%x\r\n%b\r\n" % (b - a, payload[a:b]) for a, b in zip(cuts, cuts[1:])) + b"0\r\n\r\n"


def dechunked(body: bytes) -> bytes:
    parts, at = [], 0
    while True:
        line_end = body.index(b"\r\n", at)
        size = int(body[at:line_end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[line_end + 2:line_end + 2 + size])
        at = line_end + 4 + size


def _header(**fields: object) -> bytes:
    return b"".join(b"%b: %b\r\n" % (k.replace("_", "-").encode(), str(v).encode())
                    for k, v in fields.items() if v is not None)


def _page_records(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
                  copy: int | None) -> Iterator[bytes]:
    digest = payload_digest(payload)
    record_id = f"<urn:page:{'' if page_id is None else page_id}:{digest}{'' if copy is None else f'.{copy}'}>"
    uri = quote(url or "", safe=URI_SAFE).replace("WARC/1.1", "WARC%2F1.1")  # no version line at its end
    named = {"WARC_Target_URI": uri, "WARC_Payload_Digest": f"sha1:{digest}"}
    if refers_to is not None:
        block = b"HTTP/1.1 200 OK\r\n" + _header(Content_Length=len(payload)) + b"\r\n"
        yield VERSION + _header(WARC_Type="revisit", WARC_Record_ID=record_id, **named,
                                WARC_Refers_To=f"<urn:page:{refers_to}:{digest}>",
                                Content_Length=len(block)) + b"\r\n" + block
        return
    block = b"HTTP/1.1 200 OK\r\n" + _header(Transfer_Encoding="chunked") + b"\r\n" + chunked(payload)
    count = -(-len(block) // SEGMENT_BYTES)
    for number in range(1, count + 1):
        part = block[(number - 1) * SEGMENT_BYTES:number * SEGMENT_BYTES]
        first = number == 1
        yield VERSION + _header(
            WARC_Type="response" if first else "continuation",
            WARC_Record_ID=record_id if first else f"{record_id[:-1]}:{number}>",
            **(named if first else {}),
            WARC_Segment_Number=number if count > 1 else None,
            WARC_Segment_Origin_ID=None if first else record_id,
            WARC_Segment_Total_Length=len(block) if number == count > 1 else None,
            Content_Length=len(part)) + b"\r\n" + part


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "refers_to", "copy"))
        for page_id, url, payload, refers_to, copy in zip(*columns):
            yield pa.record_batch({"record": pa.array(_page_records(page_id, url, payload or b"", refers_to, copy),
                                                      pa.binary())})


def _numbered(pages: DataFrame, revisits: DataFrame) -> DataFrame:
    """``pages`` with ``refers_to`` and with ``copy``, which tells rows of the same id and payload apart.

    ``copy`` is null for the first of them, which revisits refer to. The payloads are shuffled once. Nothing refers
    to a page without an id, so those take any number and are not brought together.
    """
    number = F.row_number().over(Window.partitionBy("page_id", "sha1").orderBy("url")).cast("long")
    named = (pages.where("page_id is not null").join(revisits, ["page_id", "sha1"], "left")
             .withColumn("copy", F.when(number > 1, number)))
    unnamed = pages.where("page_id is null").withColumns(
        {"refers_to": F.lit(None).cast("long"), "copy": F.monotonically_increasing_id()})
    return named.unionByName(unnamed)


def write_archive(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as gzipped WARC files below ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the largest
    id is stored; the others become revisit records that refer to it. A null html is an empty
    payload. A page without an id is always stored, and revisits refer to numbered pages only.
    Each row gets a record of its own, also when rows repeat.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
                         .alias("payload")).withColumn("sha1", F.sha1("payload"))
    ids = materialize(pages.select("page_id", "sha1", F.octet_length("payload").alias("size")), "page-ids")
    long_enough = ids.where(F.col("size") >= min_revisit_bytes)
    stored = long_enough.groupBy("sha1").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least"))
    revisits = (long_enough.join(stored.where("least < refers_to"), "sha1").where("page_id < refers_to")
                .select("page_id", "sha1", "refers_to").distinct())
    records = (_numbered(pages, revisits).select("page_id", "url", "payload", "refers_to", "copy")
               .mapInArrow(_records, "record binary").select(F.col("record").cast("string")))
    with shuffles_removed(pages.sparkSession):
        records.write.option("lineSep", RECORD_END.decode()).option("compression", "gzip").text(path)


def _fields(lines: bytes) -> dict[str, str]:
    return {k.strip().lower().decode(): v.strip().decode()
            for k, _, v in (line.partition(b":") for line in lines.split(b"\r\n"))}


def _page_of(record_id: str | None) -> int | None:
    page = record_id.split(":")[2] if record_id else ""
    return int(page) if page else None


def _result(fields: dict[str, str], block: bytes, total: int, with_payload: bool) -> dict:
    """A response or revisit record, decoded. ``complete``: its length and digest are as announced."""
    head, _, body = block.partition(b"\r\n\r\n")
    http = _fields(head.partition(b"\r\n")[2])
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    row = {"target_uri": unquote(fields["warc-target-uri"]), "page_id": _page_of(fields["warc-record-id"]),
           "record_type": fields["warc-type"], "refers_to": _page_of(fields.get("warc-refers-to"))}
    if row["record_type"] == "revisit":
        return row | {"payload_digest": digest, "payload_bytes": int(http["content-length"]),
                      "complete": len(block) == total}
    if len(block) != total:
        return row | {"payload_digest": digest, "complete": False}
    payload = dechunked(body) if http.get("transfer-encoding") == "chunked" else body
    found = payload_digest(payload)
    return row | {"payload_digest": found, "payload_bytes": len(payload), "complete": found == digest,
                  "payload": payload if with_payload else None}


def _parser(with_payload: bool):
    """Decodes whole records; segments of longer ones are handed on with their headers."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for record in batch.column("value").to_pylist():
                head, _, rest = record.partition(b"\r\n\r\n")
                fields = _fields(head)
                length = int(fields["content-length"])
                number = fields.get("warc-segment-number")
                record_id = fields.get("warc-segment-origin-id", fields["warc-record-id"])
                if number is None:
                    rows.append({"record_id": record_id,
                                 "whole": _result(fields, rest[:length], length, with_payload)})
                else:
                    total = fields.get("warc-segment-total-length")
                    rows.append({"record_id": record_id, "segment": {
                        "number": int(number), "total": total and int(total), "block": rest[:length],
                        "head": head}})
            yield pa.RecordBatch.from_pylist(rows, PARSED)
    return parse


def _assembler(with_payload: bool):
    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for whole, segments in zip(batch.column("whole").to_pylist(), batch.column("segments")):
                if whole is None:
                    segments = segments.as_py()
                    total = next((s["total"] for s in segments if s["total"] is not None), -1)
                    if segments[0]["number"] != 1:  # what the record is went missing with its first segment
                        continue
                    whole = _result(_fields(segments[0]["head"]), b"".join(s["block"] for s in segments), total, with_payload)
                rows.append(whole)
            yield pa.RecordBatch.from_pylist(rows, ASSEMBLED)
    return assemble


def read_archive(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Response and revisit records of the archives below ``path``, one row each.

    Segments are grouped by their origin record and ordered by number; only they are shuffled with
    their content. ``complete`` is false where the total length or the payload digest disagrees
    with the headers, then ``payload`` may be missing. A record stored twice is returned once, and
    continuations without their first segment are dropped.
    """
    lines = spark.read.option("lineSep", VERSION.decode()).text(path).where("value <> ''")
    parsed = lines.select(F.col("value").cast("binary")).mapInArrow(_parser(with_payload), from_arrow_schema(PARSED))
    return (parsed.groupBy("record_id")
            .agg(F.any_value("whole", True).alias("whole"), F.array_sort(F.collect_set("segment")).alias("segments"))
            .mapInArrow(_assembler(with_payload), from_arrow_schema(ASSEMBLED)))


def run_warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive ``pages`` with revisit records for repeated payloads, and list what the archives hold."""
    path = work_path(spark, "warc", unique=True)
    write_archive(read_table(spark, sf_dir, "pages"), path)
    return read_archive(spark, path, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "complete")
