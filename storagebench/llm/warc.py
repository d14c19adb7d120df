"""Web archives: writing pages as WARC records and reading whole payloads back.

A long record is written as segments: the first keeps its record type, the others
are ``continuation`` records that name it in ``WARC-Segment-Origin-ID``, and the
last states the total length. The reader brings the segments of an origin together
in whatever file they lie, orders them by number, verifies the total and decodes the
chunked transfer framing of the HTTP message inside. Payloads that occur before are
written as ``revisit`` records, which the reader resolves by payload digest.

Defined results: a null page has an empty payload; rows with a null ``page_id`` are
written too, and are never what others revisit unless all equal pages have none;
repeated rows of the first page with a payload are all written in full; a record
whose segments are incomplete or do not add up has a null payload.
"""

from __future__ import annotations

import gzip
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storagebench.llm.files import write_file
from storagebench.session import cut_lineage, new_run_dir

DATE = "2024-01-01T00:00:00Z"
FILE_BYTES = 64 << 20
CHUNK = 4096
#: Compressed bytes handed to the decompressor at a time; what it leaves over is copied.
READ_BYTES = 16384


def _record(kind: str, record_id: str, block: bytes, **fields: object) -> bytes:
    """One gzip member; None leaves a field out."""
    named = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Date": DATE, **fields, "Content-Length": len(block)}
    head = "".join(f"{name.replace('_', '-')}: {value}\r\n" for name, value in named.items() if value is not None)
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", 1, mtime=0)


def chunked(payload: bytes) -> bytes:
    """HTTP/1.1 chunked framing of a payload."""
    parts = [payload[i : i + CHUNK] for i in range(0, len(payload), CHUNK)]
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in parts) + b"0\r\n\r\n"


def dechunk(body: bytes) -> bytes | None:
    """The payload inside chunked framing, or None if the framing is broken."""
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        size = re.fullmatch(rb"([0-9A-Fa-f]+)[ \t]*(;.*)?", body[at:end]) if end >= 0 else None
        if not size:
            return None
        length, at = int(size[1], 16), end + 2
        if not length:
            return b"".join(parts)
        if body[at + length : at + length + 2] != b"\r\n":
            return None
        parts.append(body[at : at + length])
        at += length + 2


def _page_records(url: str | None, page_id: object, html: bytes, digest: str, revisit: bool, segment_bytes: int, record_id: str) -> Iterator[bytes]:
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    about = {"WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha256:{digest}", "Page-ID": page_id}
    if revisit:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        yield _record("revisit", record_id, b"HTTP/1.1 200 OK\r\n\r\n", **about, **{"WARC-Profile": profile})
        return
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(html)
    if len(block) <= segment_bytes:
        yield _record("response", record_id, block, **about)
        return
    yield _record("response", record_id, block[:segment_bytes], **about, **{"WARC-Segment-Number": 1})
    for number, at in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        last = at + segment_bytes >= len(block)
        fields = {"WARC-Segment-Origin-ID": record_id, "WARC-Segment-Number": number, "WARC-Segment-Total-Length": len(block) if last else None}
        yield _record("continuation", f"{record_id[:-1]}-{number}>", block[at : at + segment_bytes], **fields)


def write_archive(pages: DataFrame, folder: str, min_revisit_bytes: int = 100, segment_bytes: int = 8192) -> int:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to archives in ``folder``; returns the number of files."""
    html = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    rows = pages.select("page_id", F.col("url").cast("string"), html.alias("html")).withColumn("digest", F.sha2("html", 256))
    # The join is on the page as well, so the copies of a common page do not meet in one task.
    firsts = rows.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest").agg(F.min("page_id").alias("first_id"))
    firsts = firsts.withColumnRenamed("digest", "first_digest")
    same = (F.col("digest") == F.col("first_digest")) & F.col("page_id").eqNullSafe(F.col("first_id"))
    revisit = F.col("first_digest").isNull() & (F.octet_length("html") >= min_revisit_bytes)
    marked = rows.join(firsts, same, "left").select("page_id", "url", "html", "digest", revisit.alias("revisit"))
    marked = marked.sortWithinPartitions("page_id", "digest", "url")  # a repeated task writes the same files

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        records, held, files, row = [], 0, 0, 0

        def flush() -> pa.RecordBatch:
            name = f"pages-{task:06d}-{files:06d}.warc.gz"
            write_file(folder, name, b"".join(records))
            records.clear()
            return pa.record_batch({"file": [name]})

        for batch in batches:
            for page_id, url, html, digest, again in zip(*(column.to_pylist() for column in batch.columns)):
                record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{folder} {task} {row}')}>"
                row += 1
                for record in _page_records(url, page_id, html, digest, again, segment_bytes, record_id):
                    if held + len(record) > FILE_BYTES and records:
                        yield flush()
                        files, held = files + 1, 0
                    records.append(record)
                    held += len(record)
        if records:
            yield flush()

    written = marked.mapInArrow(run, "file string")
    written.write.parquet(f"{folder}/_files")
    return pages.sparkSession.read.schema("file string").parquet(f"{folder}/_files").count()


def _member(data: memoryview, at: int) -> tuple[bytes, int]:
    """The content of the gzip member that begins at ``at``, and where it ends."""
    member, parts = zlib.decompressobj(31), []
    while not member.eof and at < len(data):
        parts.append(member.decompress(data[at : at + READ_BYTES]))
        at += READ_BYTES
    return b"".join(parts), min(at, len(data)) - len(member.unused_data)


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record in a plain or gzipped archive."""
    view, next_part = memoryview(data), 0
    while next_part < len(data):
        if view[next_part : next_part + 2] == b"\x1f\x8b":
            part, next_part = _member(view, next_part)
        else:
            part, next_part = data[next_part:], len(data)
        at = 0
        while (at := part.find(b"WARC/", at)) >= 0:
            end = part.index(b"\r\n\r\n", at)
            lines = part[at:end].decode("utf-8", "replace").split("\r\n")[1:]
            fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
            size = int(fields["content-length"])
            yield fields, part[end + 4 : end + 4 + size]
            at = end + 4 + size


def http_payload(message: bytes) -> bytes | None:
    """The body of an HTTP message, out of its transfer framing."""
    head, found, body = message.partition(b"\r\n\r\n")
    if not found:
        return None
    return dechunk(body) if re.search(rb"(?im)^transfer-encoding:.*\bchunked\b", head) else body


_SEGMENT = "record_id string, number int, total long, type string, uri string, digest string, page_id string, block binary"


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in _SEGMENT.split(", ")]
    kinds = [pa.string(), pa.int32(), pa.int64(), *[pa.string()] * 4, pa.binary()]
    for batch in batches:
        for content in batch.column(0):
            rows: list[tuple] = []
            held = 0
            for fields, block in parse_records(content.as_buffer().to_pybytes()):
                get, kind = fields.get, fields["warc-type"]
                if kind not in ("response", "revisit", "continuation"):
                    continue
                number, total = get("warc-segment-number"), get("warc-segment-total-length")
                origin = get("warc-segment-origin-id", fields["warc-record-id"])
                rows.append((origin, number and int(number), total and int(total), kind, get("warc-target-uri"), get("warc-payload-digest"), get("page-id"), block))
                held += len(block)
                if held > 8 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def _payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [http_payload(b"".join(parts)) if parts is not None else None for parts in batch.column("parts").to_pylist()]
        kept = batch.select(["type", "uri", "digest", "page_id"])
        yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(found, pa.binary())], [*kept.schema.names, "payload"])


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The ``type``, ``uri``, ``digest``, ``page_id`` and ``payload`` of every response and revisit record in ``folder``.

    Only segmented records are shuffled. A revisit has the empty payload of its own record.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc*").load(folder).select("content")
    segments = files.mapInArrow(_segments, _SEGMENT)
    head = ["type", "uri", "digest", "page_id"]
    whole = segments.where("number is null").select(*head, F.array("block").alias("parts"))
    grouped = (
        segments.where("number is not null")
        .groupBy("record_id")
        .agg(
            F.array_sort(F.collect_list(F.struct("number", "block"))).alias("s"),
            F.max("total").alias("total"),
            *(F.max(F.when(F.col("number") == 1, F.col(c))).alias(c) for c in head),
        )
    )
    complete = F.expr("total = aggregate(s, 0L, (n, x) -> n + octet_length(x.block)) and s[size(s) - 1].number = size(s)")
    joined = grouped.where("type is not null").select(*head, F.when(complete, F.col("s.block")).alias("parts"))
    return whole.union(joined).mapInArrow(_payloads, "type string, uri string, digest string, page_id string, payload binary")


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` below the shared folder and describe what the archives hold.

    Returns per page ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-256 of the
    payload read), ``record_type`` and, for revisits, ``refers_to``: the page whose
    record holds the payload.
    """
    spark = pages.sparkSession
    folder = new_run_dir(spark, "warc")
    files = write_archive(pages, folder)
    kind = pages.schema["page_id"].dataType
    if not files:
        return spark.createDataFrame([], f"page_id {kind.simpleString()}, payload_bytes long, payload_digest string, record_type string, refers_to {kind.simpleString()}")
    described = read_archive(spark, folder).select(
        F.col("page_id").cast(kind).alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        F.col("type").alias("record_type"),
        F.substring_index("digest", ":", -1).alias("stated"),
    )
    records = cut_lineage(described)  # three branches below use it; the archives are parsed once
    responses, revisits = records.where("record_type = 'response'"), records.where("record_type = 'revisit'")
    originals = responses.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.max("payload_bytes").alias("payload_bytes"))
    originals = cut_lineage(originals)  # stored, so the join can be split where a payload has many revisits
    resolved = revisits.select("page_id", "record_type", F.col("stated").alias("payload_digest")).join(originals, "payload_digest", "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return responses.withColumn("refers_to", F.lit(None).cast(kind)).select(columns).union(resolved.select(columns))
