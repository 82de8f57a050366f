"""Convert legacy ARC archives to WARC.

An ARC file opens with a version block that names the fields of its record
headers; each record is a header line, whose last field is the declared length
in bytes, and that many bytes.  A WARC record needs more than ARC holds: its
identifier is derived from the content, its time from the 14-digit date, its
type from what the archive already has, and its digest from the payload.  Of
records with equal payloads of at least 100 bytes, the first becomes a response
and the others revisits that name it and carry no payload.

Archives are read and written by Spark, one archive per row, so any store that
Spark reaches will do and a repeated task leaves no half-written file.  Of a damaged
archive, the records before the damage are converted; ``damaged_archives`` tells
where each one breaks off and why.  An empty file has no records.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.llm.storage import saved

# Names of the header fields that both versions have; version 2 has more between them.
URL, ADDRESS, DATE, TYPE, LENGTH = "URL", "IP-address", "Archive-date", "Content-type", "Archive-length"
LEAST_REVISIT = 100


def _archive(content: pa.Scalar) -> bytes:
    """The archive's bytes; of a damaged gzip file, those before the damage."""
    data = content.as_py()
    if data[:2] != b"\x1f\x8b":
        return data
    parts = []
    try:
        while data[:2] == b"\x1f\x8b":
            member = zlib.decompressobj(wbits=31)
            parts.append(member.decompress(data))
            data = member.unused_data
    except zlib.error:
        pass
    return b"".join(parts)


def arc_records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(offset, header fields, content) of each record of an ARC file, the version block left out."""
    at, fields = 0, []
    while at < len(data):
        if data[at:at + 1] == b"\n":  # the line between records
            at += 1
            continue
        stop = data.find(b"\n", at)
        line = data[at:stop if stop >= 0 else len(data)].decode("utf-8", "replace").strip()
        if not fields and not line.startswith("filedesc:"):
            raise ValueError("an ARC file starts with a filedesc record")
        # A URL may hold blanks; the fields after it do not.
        values = line.rsplit(" ", len(fields) - 1) if fields else line.split(" ")
        start = stop + 1
        end = start + int(values[-1])
        if stop < 0 or end > len(data):
            raise ValueError(f"ARC record at byte {at} is cut short")
        if fields:
            if len(values) != len(fields):
                raise ValueError(f"ARC record at byte {at} has {len(values)} header fields instead of {len(fields)}")
            yield at, dict(zip(fields, values)), data[start:end]
        else:
            fields = data[start:end].decode("utf-8", "replace").splitlines()[1].split(" ")
        at = end


def sound_records(data: bytes, damage: list[tuple[int, str]] | None = None) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """The records of :func:`arc_records` up to the first damage, which is noted in ``damage``."""
    last = 0
    try:
        for last, header, body in arc_records(data):
            yield last, header, body
    except (ValueError, IndexError) as error:
        if damage is not None:
            damage.append((last, str(error)))


def http_parts(content: bytes) -> tuple[bytes, bytes]:
    """An HTTP response's head, with its empty line, and its payload; content without a head is all payload."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    gap = re.search(rb"\r?\n\r?\n", content)
    end = gap.end() if gap else len(content)
    return content[:end], content[end:]


def record_id(*parts: bytes) -> str:
    """An identifier that a repeated conversion gives again."""
    return f"urn:uuid:{uuid.UUID(bytes=hashlib.sha256(b'|'.join(parts)).digest()[:16], version=4)}"


def timestamp(date: str) -> str:
    """ISO 8601 from an ARC date of up to 14 digits; what is missing is filled with the earliest time."""
    digits = "".join(c for c in date if c.isdigit())[:14]
    d = digits + "19700101000000"[len(digits):]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:]}Z"


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """What each record says and what is derived from it, without its payload.

    Columns: file, offset, record_id, uri, date, head (the HTTP head as text),
    payload_bytes and payload_digest (SHA-256 in hexadecimal).
    """
    def run(batches):
        for part in batches:
            for file, content in zip(part.column(0), part.column(1)):
                rows = []
                for offset, header, body in sound_records(_archive(content)):
                    head, payload = http_parts(body)
                    rows.append((offset, record_id(header[URL].encode(), header[DATE].encode(), head, payload), header[URL], timestamp(header[DATE]),
                                 head.decode("utf-8", "replace"), len(payload), hashlib.sha256(payload).hexdigest()))
                columns = list(zip(*rows)) or [()] * 7
                kinds = (pa.int64(), *[pa.string()] * 4, pa.int64(), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array([file.as_py()] * len(rows), pa.string()), *map(pa.array, columns, kinds)],
                                                 ["file", "offset", "record_id", "uri", "date", "head", "payload_bytes", "payload_digest"])

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(
        run, "file string, offset long, record_id string, uri string, date string, head string, payload_bytes long, payload_digest string")


def damaged_archives(spark: SparkSession, path: str) -> DataFrame:
    """(file, after, reason) of the ARC files that cannot be read to their end; ``after`` is the last sound record's offset."""
    def run(batches):
        for part in batches:
            rows = []
            for file, content in zip(part.column(0), part.column(1)):
                damage: list[tuple[int, str]] = []
                for _ in sound_records(_archive(content), damage):
                    pass
                rows += [(file.as_py(), *x) for x in damage]
            columns = list(zip(*rows)) or [()] * 3
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, (pa.string(), pa.int64(), pa.string()))), ["file", "after", "reason"])

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, "file string, after long, reason string")


def _written(kind: str, header: dict[str, str], body: bytes) -> bytes:
    lines = [f"WARC-Type: {kind}", *(f"{k}: {v}" for k, v in header.items()), f"Content-Length: {len(body)}"]
    return b"WARC/1.1\r\n" + "\r\n".join(lines).encode() + b"\r\n\r\n" + body


def convert(spark: SparkSession, arc_path: str, warc_path: str, order: Column | None = None) -> None:
    """Write a gzipped WARC file for every ARC file to the new folder ``warc_path``.

    Among records with equal payloads the one with the smallest ``order``, an
    expression over the columns of ``read_arc`` (default: file and offset), is
    the response; records whose order is null come last.
    """
    order = F.struct("file", "offset") if order is None else order
    records = saved(read_arc(spark, arc_path).withColumn("order", order), "arc-records")
    rank = F.struct(F.col("order").isNull().alias("last"), "order", "record_id", "file", "offset", "uri", "date")
    firsts = (records.where(F.col("payload_bytes") >= LEAST_REVISIT).groupBy("payload_digest")
              .agg(F.min(rank).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    same = (F.col("first.file") == F.col("file")) & (F.col("first.offset") == F.col("offset"))
    revisits = (records.join(firsts, "payload_digest").where(~same)
                .groupBy("file").agg(F.collect_list(F.struct("offset", "first.record_id", "first.uri", "first.date")).alias("revisits")))

    def run(batches):
        for part in batches:
            for content, known in zip(part.column(0), part.column(1)):
                earlier = {x["offset"]: x for x in known.as_py() or []}
                out = [_written("warcinfo", {"WARC-Record-ID": f"<{record_id(content.as_py())}>", "WARC-Date": timestamp(""),
                                             "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n")]
                for offset, header, body in sound_records(_archive(content)):
                    head, payload = http_parts(body)
                    fields = {
                        "WARC-Record-ID": f"<{record_id(header[URL].encode(), header[DATE].encode(), head, payload)}>",
                        "WARC-Target-URI": header[URL], "WARC-Date": timestamp(header[DATE]), "WARC-IP-Address": header[ADDRESS],
                        "Content-Type": "application/http; msgtype=response" if head else header[TYPE],
                        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}", "Payload-Length": str(len(payload))}
                    first = earlier.get(offset)
                    if first:
                        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                                   "WARC-Refers-To": f"<{first['record_id']}>", "WARC-Refers-To-Target-URI": first["uri"], "WARC-Refers-To-Date": first["date"]}
                    kind = "revisit" if first else "response" if head else "resource"
                    out.append(_written(kind, fields, head if first else body))
                yield pa.RecordBatch.from_arrays([pa.array([b"\r\n\r\n".join(out)], pa.binary())], ["value"])

    archives = spark.read.format("binaryFile").load(arc_path).select(F.col("path").alias("file"), "content")
    (archives.join(revisits, "file", "left").select("content", "revisits").mapInArrow(run, "value binary")
     .select(F.col("value").cast("string"))  # the text writer puts down the bytes as they are
     .write.option("maxRecordsPerFile", 1).option("lineSep", "\r\n\r\n").option("compression", "gzip").text(warc_path))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The response, resource and revisit records of WARC files.

    Columns: record_id, record_type, uri, date, head, refers_to (a record_id),
    payload_bytes and payload_digest.  Both describe the full payload: they are
    computed where the record has it and taken from its header where it revisits another.
    """
    def run(batches):
        for part in batches:
            for content in part.column(0):
                data, at, rows = _archive(content), 0, []
                while at < len(data):
                    stop = data.index(b"\r\n\r\n", at)
                    header = dict(line.split(": ", 1) for line in data[at:stop].decode().split("\r\n")[1:])
                    end = stop + 4 + int(header["Content-Length"])
                    if header["WARC-Type"] != "warcinfo":
                        head, payload = http_parts(data[stop + 4:end])
                        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
                        if header["WARC-Type"] == "revisit":
                            size, digest = int(header["Payload-Length"]), header["WARC-Payload-Digest"].removeprefix("sha256:")
                        rows.append((header["WARC-Record-ID"].strip("<>"), header["WARC-Type"], header["WARC-Target-URI"], header["WARC-Date"],
                                     head.decode("utf-8", "replace"), header.get("WARC-Refers-To", "").strip("<>") or None, size, digest))
                    at = end + 4
                columns = list(zip(*rows)) or [()] * 8
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, (*[pa.string()] * 6, pa.int64(), pa.string()))),
                                                 ["record_id", "record_type", "uri", "date", "head", "refers_to", "payload_bytes", "payload_digest"])

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        run, "record_id string, record_type string, uri string, date string, head string, refers_to string, payload_bytes long, payload_digest string")
