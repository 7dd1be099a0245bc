"""Pages as WARC archives: written with segmented and revisit records, and read back whole.

A page's payload goes into an HTTP response with chunked transfer framing. Blocks longer than
``SEGMENT`` bytes are cut into a first record and continuation records. Of pages with equal
payloads one is a response, and the others are revisits of it without a payload.

The reader takes records apart by their stated lengths, groups continuations by the identifier
of their first record, orders them by segment number, checks the total length and removes the
chunked framing. It reads any gzip or plain WARC 1.1 file; each file is read by one task.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of a record's block at most, bytes of a transfer chunk, and pages in a file.
SEGMENT, CHUNK, FILE_RECORDS = 32 * 1024, 8 * 1024, 2000

_ID = "urn:page:"
_DATE = "2026-01-01T00:00:00Z"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int = CHUNK) -> bytes:
    """HTTP/1.1 chunked transfer framing."""
    parts = [b"%x\r\n%b\r\n" % (len(p), p) for p in (payload[i : i + size] for i in range(0, len(payload), size))]
    return b"".join(parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload inside chunked framing; raises ValueError where the framing is broken."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if size == 0:
            return b"".join(parts)
        at = end + 2 + size
        if body[at : at + 2] != b"\r\n":
            raise ValueError("chunk without its end")
        parts.append(body[end + 2 : at])
        at += 2


def _record(kind: str, name: str, block: bytes, extra: dict[str, object]) -> bytes:
    """A record without the two empty lines that end it."""
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<{name}>", "WARC-Date": _DATE, **extra,
              "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block


def page_records(page: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool) -> list[bytes]:
    """The records of one page: a revisit, or a response with its continuations."""
    digest = payload_digest(payload)
    name = f"{_ID}{'' if page is None else page}:{digest}"
    url = "".join((url or "").split()) or None
    shared = {"WARC-Target-URI": url, "WARC-Payload-Digest": f"sha1:{digest}"}
    if revisit:
        head = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload)
        return [_record("revisit", name, head, shared | {"WARC-Refers-To": f"<{_ID}{refers_to}:{digest}>"})]
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    if len(block) <= SEGMENT:
        return [_record("response", name, block, shared)]
    cuts = [block[i : i + SEGMENT] for i in range(0, len(block), SEGMENT)]
    made = [_record("response", name, cuts[0], shared | {"WARC-Segment-Number": 1})]
    for k, cut in enumerate(cuts[1:], 2):
        extra = {"WARC-Target-URI": url, "WARC-Segment-Number": k, "WARC-Segment-Origin-ID": f"<{name}>"}
        if k == len(cuts):
            extra["WARC-Segment-Total-Length"] = len(block)
        made.append(_record("continuation", f"{name}:{k}", cut, extra))
    return made


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Writes ``page_id, url, html`` as gzip WARC files below ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, that with the largest
    ``page_id`` is the response. Null html is an empty payload.
    """
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    keyed = pages.select("page_id", "url", body.alias("payload"), F.sha2(body, 256).alias("key"))
    shared = keyed.where(F.length("payload") >= least_bytes).groupBy("key").agg(
        F.max("page_id").alias("origin"), F.count(F.lit(1)).alias("copies")
    )
    # Only payloads that occur more than once matter, and few do.
    marked = keyed.join(shared.where("copies > 1").drop("copies"), "key", "left").select("page_id", "url", "payload", "origin")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                made: list[bytes] = []
                for row in batch.slice(first, 256).to_pylist():
                    revisit = row["origin"] is not None and row["origin"] != row["page_id"]
                    made += page_records(row["page_id"], row["url"], row["payload"], row["origin"], revisit)
                yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], names=["record"])

    marked.mapInArrow(build, "record binary").select(F.col("record").cast("string").alias("value")).write.option(
        "lineSep", "\r\n\r\n"
    ).option("maxRecordsPerFile", FILE_RECORDS).text(path, compression="gzip")


def archive_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record in a WARC file's bytes."""
    if data[:2] == b"\x1f\x8b":
        parts = []
        while data:
            member = zlib.decompressobj(wbits=31)
            parts.append(member.decompress(data))
            data = member.unused_data
        data = b"".join(parts)
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        at = end + 4 + int(fields["content-length"])
        yield fields, data[end + 4 : at]


_PARSED = ("name string, record_type string, refers_to string, digest string, segment int, total bigint, block binary")


def _parsed(files: DataFrame, segments: bool) -> DataFrame:
    """Records of the archives: those that are segments of a longer one, or all others."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("name", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                            ("digest", pa.string()), ("segment", pa.int32()), ("total", pa.int64()), ("block", pa.binary())])
        for batch in batches:
            for file in batch.column(0):
                rows = []
                for f, block in archive_records(file.as_buffer().to_pybytes()):
                    number = f.get("warc-segment-number")
                    if (number is not None) != segments or f["warc-type"] not in ("response", "revisit", "continuation"):
                        continue
                    total = f.get("warc-segment-total-length")
                    rows.append({
                        "name": f.get("warc-segment-origin-id", f["warc-record-id"]).strip("<>"),
                        "record_type": f["warc-type"], "refers_to": f.get("warc-refers-to", "").strip("<>") or None,
                        "digest": f.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                        "segment": number and int(number), "total": total and int(total), "block": block})
                    if len(rows) == 512:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    return files.select("content").mapInArrow(parse, _PARSED)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every page in the archives below ``path``, put together from its records.

    ``page_id, payload_bytes, payload_digest, record_type, refers_to, payload, intact``. Revisits
    have no payload, but its length and digest. ``intact`` is false where a segment is missing, the
    total length or the digest differs, or the chunked framing is broken; the payload is null then.
    """
    files = spark.read.format("binaryFile").load(path)
    found = F.collect_list(F.struct("segment", "block"))
    # One group holds the segments of one page, so it is as large as that page. A page that was
    # written several times has every segment as often.
    joined = _parsed(files, True).groupBy("name").agg(
        F.max("digest").alias("digest"), F.max("total").alias("total"), found.alias("found")
    ).withColumn("parts", F.array_sort(F.array_distinct("found"))).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.floor(F.size("found") / F.size("parts")).cast("int")))
    ).select(
        "name", F.lit("response").alias("record_type"), F.lit(None).cast("string").alias("refers_to"), "digest",
        F.when(F.col("parts")[F.size("parts") - 1]["segment"] == F.size("parts"), F.size("parts")).alias("segment"),
        F.coalesce("total", F.lit(-1)).cast("bigint").alias("total"),
        F.expr("aggregate(parts, cast('' as binary), (whole, part) -> concat(whole, part.block))").alias("block"),
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, digests, payloads, intact = [], [], [], []
            for row in batch.select(["record_type", "digest", "segment", "total", "block"]).to_pylist():
                head, _, body = row["block"].partition(b"\r\n\r\n")
                fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(b":") for x in head.split(b"\r\n")[1:])}
                whole = row["total"] is None or row["segment"] is not None and row["total"] == len(row["block"])
                payload, digest, length = None, row["digest"], None
                if row["record_type"] == "revisit":
                    length = int(fields.get(b"content-length", b"0"))
                elif whole:
                    try:
                        payload = unchunked(body) if fields.get(b"transfer-encoding") == b"chunked" else body
                        whole = digest in (None, found := payload_digest(payload))
                        length, digest = len(payload), found
                    except ValueError:
                        whole = False
                lengths.append(length)
                digests.append(digest)
                payloads.append(payload if whole else None)
                intact.append(whole)
            yield pa.RecordBatch.from_arrays(
                [batch.column("name"), batch.column("record_type"), batch.column("refers_to"), pa.array(lengths, pa.int64()),
                 pa.array(digests, pa.string()), pa.array(payloads, pa.binary()), pa.array(intact, pa.bool_())],
                names=["name", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload", "intact"])

    found = _parsed(files, False).unionByName(joined).mapInArrow(
        decode, "name string, record_type string, refers_to string, payload_bytes bigint, payload_digest string, "
        "payload binary, intact boolean")
    page = lambda c: F.expr(f"try_cast(substring_index(substring({c}, {len(_ID) + 1}), ':', 1) as bigint)")
    return found.select(page("name").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        page("refers_to").alias("refers_to"), "payload", "intact")
