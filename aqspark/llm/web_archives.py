"""Conversion of legacy ARC web archives to WARC, and reading WARC back.

An ARC file is a version block followed by records, each a header line, whose
fields depend on the version, and as many bytes as the line declares.  A WARC
file here is a sequence of gzip members, one per record.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aqspark.operators.sizing import bounded_broadcast
from aqspark.session import shared_root

#: Header fields of an ARC record by version of the file.
ARC_FIELDS = {
    "1": ["url", "ip", "date", "type", "length"],
    "2": ["url", "ip", "date", "type", "result", "checksum", "location", "offset", "file", "length"],
}
RECORD_COLUMNS = ("record_id string, url string, ip string, date string, media_type string, "
                  "http_header binary, payload binary, payload_bytes long, payload_digest string")
#: Payloads below this size are always stored in full.
MIN_REVISIT_BYTES = 100
#: Limits of the Arrow batches that tasks return.
BATCH_ROWS, BATCH_BYTES = 512, 4 << 20


def _batched(rows: Iterator[tuple], columns: str) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of at most ``BATCH_ROWS`` rows; a batch also ends
    once it holds ``BATCH_BYTES``."""
    kinds = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in columns.split(", "))])

    def batch():
        return pa.RecordBatch.from_arrays(
            [pa.array(v, kind) for v, kind in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)

    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, bytes))
        if len(held) == BATCH_ROWS or size >= BATCH_BYTES:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def _opened(content: bytes) -> io.BufferedIOBase:
    return gzip.open(io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def _skip_blank(stream, blank: bytes = b"\r\n") -> bytes:
    """The next line that is not blank."""
    line = stream.readline()
    while line and not line.strip(blank):
        line = stream.readline()
    return line


def _arc_date(text: str) -> str:
    return datetime.strptime(text.ljust(14, "0")[:14], "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")


def _arc_header(line: bytes, fields: list[str]) -> dict[str, str] | None:
    """Header fields of a record, or None for a line that is no header."""
    # Only the address may hold spaces.
    values = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(fields) - 1)
    record = dict(zip(fields, values, strict=False))
    length, date = record.get("length", ""), record.get("date", "")
    if len(values) < len(fields) or not (length.isascii() and length.isdigit() and date.isascii() and date.isdigit()):
        return None
    return record


def arc_records(content: bytes) -> Iterator[tuple[dict[str, str] | None, bytes]]:
    """Header fields and body of each record after the version block.

    What cannot be read comes with None instead of fields: a file of an unknown
    version whole, a record with an impossible date, and all that follows a
    malformed header line up to the next well-formed one.  A file that is cut
    short ends with its last whole record.
    """
    stream, aside = _opened(content), []
    try:
        head = _skip_blank(stream)
        if not head:
            return
        length = head.split()[-1]
        about = stream.read(int(length)) if length.isdigit() else b""
        fields = ARC_FIELDS.get(about.split(None, 1)[0].decode("latin-1") if about.strip() else "")
        if not head.startswith(b"filedesc:") or fields is None:
            yield None, head + about + stream.read()
            return
        while line := _skip_blank(stream):
            record = _arc_header(line, fields)
            if record is None:
                aside.append(line)
                continue
            body = stream.read(int(record["length"]))
            if len(body) < int(record["length"]):
                break
            if aside:
                yield None, b"".join(aside)
                aside = []
            try:
                record["date"] = _arc_date(record["date"])
            except ValueError:
                record, body = None, line + body
            yield record, body
    except (EOFError, zlib.error):
        pass
    if aside:
        yield None, b"".join(aside)


def _convert(root: str):
    def run(batches):
        for batch in batches:
            for path, content in zip(*batch.columns, strict=True):
                place = path.as_py().rpartition(root)[2]
                for number, (record, body) in enumerate(arc_records(content.as_py())):
                    if record is None:
                        continue
                    header, blank, payload = body.partition(b"\r\n\r\n")
                    if not blank or not header.startswith(b"HTTP/"):
                        header, payload = b"", body
                    digest = hashlib.sha256(payload).hexdigest()
                    name = "\n".join([place, str(number), record["url"], record["date"], digest])
                    yield (str(uuid.uuid5(uuid.NAMESPACE_URL, name)), record["url"], record["ip"], record["date"],
                           record["type"], header, payload, len(payload), digest)

    return run


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select("path", "content")


def unreadable_parts(spark: SparkSession, path: str) -> DataFrame:
    """What ``read_arc`` leaves out: ``file``, number of ``parts`` and ``bytes``
    of each file that has any."""
    def count(batches):
        for batch in batches:
            for file, content in zip(*batch.columns, strict=True):
                sizes = [len(body) for record, body in arc_records(content.as_py()) if record is None]
                if sizes:
                    yield file.as_py(), len(sizes), sum(sizes)

    columns = "file string, parts long, bytes long"
    return _files(spark, path).mapInArrow(lambda batches: _batched(count(batches), columns), columns)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Records of the ARC files under ``path``, with a synthesised identifier
    (from place, address, time and content, so equal on every run and different
    for repeated records), an ISO timestamp and the payload's SHA-256.

    Unreadable parts are left out; see ``unreadable_parts``.
    """
    convert = _convert(path.rstrip("/").rpartition("/")[2])
    return _files(spark, path).mapInArrow(lambda batches: _batched(convert(batches), RECORD_COLUMNS), RECORD_COLUMNS)


def _warc_member(row: dict) -> bytes:
    """One WARC record as a gzip member."""
    revisit = row["refers_to"] is not None
    header, payload = row["http_header"], b"" if revisit else row["payload"]
    block = header + b"\r\n\r\n" + payload if header else payload
    kind = "revisit" if revisit else "response" if header else "resource"
    digest = "sha256:" + row["payload_digest"]
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{row['record_id']}>",
             f"WARC-Date: {row['date']}", f"WARC-Target-URI: {row['url']}", f"WARC-IP-Address: {row['ip']}",
             f"WARC-Payload-Digest: {digest}",
             "Content-Type: " + ("application/http; msgtype=response" if header else row["media_type"]),
             f"Content-Length: {len(block)}"]
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:uuid:{row['refers_to']}>"]
    record = "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    return gzip.compress(record, 6, mtime=0)


def _members(batches):
    for batch in batches:
        for row in chain.from_iterable(batch.slice(at, BATCH_ROWS).to_pylist()
                                       for at in range(0, batch.num_rows, BATCH_ROWS)):
            member = _warc_member(row)
            # Hold back the last byte, which is 0: the writer's separator
            # stands for it.  It is the top byte of a size below 16 MiB;
            # a larger record ends in an empty member instead.
            member = member if member[-1] == 0 else member + gzip.compress(b"", mtime=0)
            yield (member[:-1],)


def write_warc(records: DataFrame, path: str, order: Column | None = None) -> None:
    """Write records as WARC files under ``path``, a new folder.

    Of records with equal payloads of at least ``MIN_REVISIT_BYTES`` the first
    by ``order`` (and identifier) is stored; the others become revisit records
    that refer to it.
    """
    shared_root(records.sparkSession)
    order = F.lit(0) if order is None else order
    ranked = records.withColumn("_order", F.struct(order.alias("a"), F.col("record_id").alias("id")))
    firsts = (ranked.where(F.col("payload_bytes") >= MIN_REVISIT_BYTES).groupBy("payload_digest")
              .agg(F.min("_order").alias("first"), F.count("*").alias("n")).where("n > 1")
              .select("payload_digest", F.col("first.id").alias("first")))
    linked = (ranked.join(bounded_broadcast(firsts.checkpoint()), "payload_digest", "left")
              .withColumn("refers_to", F.when(F.col("first") != F.col("record_id"), F.col("first")))
              .withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload"))).drop("_order", "first"))
    (linked.mapInArrow(lambda batches: _batched(_members(batches), "member binary"), "member binary").select(F.col("member").cast("string"))
     .write.option("lineSep", "\0").text(path))


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record."""
    stream = _opened(content)
    while line := _skip_blank(stream):
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


WARC_COLUMNS = ("record_id string, record_type string, refers_to string, url string, date string, "
                "http_header binary, payload binary, payload_digest string")


def _parse_warc(batches):
    bare = lambda x: x and x.removeprefix("<urn:uuid:").removesuffix(">")
    for batch in batches:
        for content in batch.column(0):
            for fields, block in warc_records(content.as_py()):
                http = fields["content-type"].startswith("application/http")
                header, _, payload = block.partition(b"\r\n\r\n") if http else (b"", b"", block)
                yield (bare(fields["warc-record-id"]), fields["warc-type"], bare(fields.get("warc-refers-to")),
                       fields["warc-target-uri"], fields["warc-date"], header, payload,
                       fields["warc-payload-digest"].removeprefix("sha256:"))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of the WARC files under ``path``; a revisit has no payload."""
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(lambda batches: _batched(_parse_warc(batches), WARC_COLUMNS), WARC_COLUMNS)


def http_field(header: Column, name: str) -> Column:
    """Value of a field in an HTTP header."""
    return F.nullif(F.regexp_extract(header.cast("string"), rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1), F.lit(""))
