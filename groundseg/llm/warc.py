"""Web archives (WARC 1.1): pages written as chunked HTTP responses in segments, and put together again.

Of equal payloads one is kept and the others refer to it.  A long record is cut
into segments: the first has the record's type, the others are continuations
that name its id and their number, and the last tells the whole length.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groundseg.llm.rows import staged, with_columns

SEGMENT_BYTES = 8192
CHUNK_BYTES = 4096
#: Records in a file, which a task reads as a whole: at most about 20 MB.
FILE_RECORDS = 2000
#: Payloads under this size are always written in full.
REVISIT_BYTES = 1000
#: Repeated payloads that are sent to every executor at most; with more, the pages are shuffled to them.
BROADCAST_COPIES = 500_000

_END = "\r\n"


def _cut(data: Column, size: int) -> Column:
    """Binary data in consecutive parts."""
    count = F.greatest(F.ceil(F.octet_length(data) / size), F.lit(1)).cast("int")
    return F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.substring(data, i * size + 1, F.lit(size)))


def _joined(parts: Column) -> Column:
    """Binary parts as one, copied once; text columns hold any bytes."""
    return F.array_join(F.transform(parts, lambda p: p.cast("string")), "").cast("binary")


def _bytes(*parts: Column | str) -> Column:
    return F.concat(*((F.lit(p) if isinstance(p, str) else p).cast("binary") for p in parts))


def _chunked(payload: Column) -> Column:
    """Chunked transfer framing: each part after its length in hexadecimal, then an empty one."""
    parts = F.filter(_cut(payload, CHUNK_BYTES), lambda p: F.octet_length(p) > 0)
    framed = F.transform(parts, lambda p: _bytes(F.lower(F.hex(F.octet_length(p))), _END, p, _END))
    return _bytes(_joined(framed), "0" + 2 * _END)


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write a record for each page; a null html is an empty payload, a null id or url an empty field.

    Among payloads that are equal and not small, the one with the largest id is
    written and the others revisit it.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).alias("id"), F.coalesce(F.regexp_replace(url, r"\s+", "%20"), F.lit("")).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload")).withColumn("size", F.octet_length("payload"))
    copies = rows.where(F.col("size") >= REVISIT_BYTES).groupBy("digest").agg(F.max("id").alias("kept"), F.count("*").alias("n")).where("n > 1")
    copies = staged(copies.drop("n"), "page-copies")
    if copies.count() <= BROADCAST_COPIES:
        copies = F.broadcast(copies)
    rows = rows.join(copies, "digest", "left").withColumn("revisit", F.coalesce(F.col("id") != F.col("kept"), F.col("kept").isNotNull()))
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block = F.when(F.col("revisit"), _bytes(http, "Content-Length: ", F.col("size").cast("string"), 2 * _END)).otherwise(_bytes(http, "Transfer-Encoding: chunked", 2 * _END, _chunked(F.col("payload"))))
    rows = rows.withColumn("record", F.expr("uuid()")).withColumn("block", block).withColumn("total", F.octet_length("block"))
    rows = rows.select("record", "id", "url", "digest", "kept", "revisit", "total", F.posexplode(_cut(F.col("block"), SEGMENT_BYTES)).alias("at", "part"))
    first, last = F.col("at") == 0, (F.col("at") + 1) * SEGMENT_BYTES >= F.col("total")

    def line(name: str, value: Column | str, when: Column | None = None) -> Column:
        text = F.concat(F.lit(name + ": "), value if isinstance(value, Column) else F.lit(value), F.lit(_END))
        return text if when is None else F.when(when, text).otherwise("")

    head = F.concat(
        F.lit("WARC/1.1" + _END),
        line("WARC-Type", F.when(~first, "continuation").when(F.col("revisit"), "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), F.when(first, F.col("record")).otherwise(F.concat("record", F.lit("-"), F.col("at") + 1)), F.lit(">"))),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-Page-ID", F.coalesce(F.col("id").cast("string"), F.lit("")), first),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest"), first),
        line("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", first & F.col("revisit")),
        line("WARC-Refers-To-Page-ID", F.col("kept").cast("string"), first & F.col("revisit")),
        line("WARC-Segment-Number", (F.col("at") + 1).cast("string"), ~(first & last)),
        line("WARC-Segment-Origin-ID", F.concat(F.lit("<urn:uuid:"), "record", F.lit(">")), ~first),
        line("WARC-Segment-Total-Length", F.col("total").cast("string"), last & ~first),
        line("Content-Type", "application/http; msgtype=response"),
        line("Content-Length", F.octet_length("part").cast("string")),
        F.lit(_END),
    )
    # A record ends with two line ends, which the text writer puts after each row.
    rows.select(_bytes(head, F.col("part")).cast("string").alias("value")).write.option("lineSep", 2 * _END).option("maxRecordsPerFile", FILE_RECORDS).text(folder)


_RECORD = "record string, origin string, segment long, total long, kind string, id string, refers string, digest string, block binary"


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["warc-record-id", "warc-segment-origin-id", "warc-segment-number", "warc-segment-total-length", "warc-type", "warc-page-id", "warc-refers-to-page-id", "warc-payload-digest"]
    for batch in batches:
        for content in batch.column(0):
            data, at, rows = memoryview(content.as_buffer()), 0, []
            raw = bytes(data)
            while at < len(raw):
                end = raw.index(b"\r\n\r\n", at)
                fields = dict(x.split(": ", 1) for x in raw[at:end].decode("utf-8", "replace").split(_END)[1:])
                fields = {k.lower(): v for k, v in fields.items()}
                begin = end + 4
                at = begin + int(fields["content-length"]) + 4
                rows.append([*(fields.get(n) for n in names), raw[begin : at - 4]])
            columns = list(zip(*rows, strict=True)) or [()] * 9
            number = lambda c: pa.array([None if v is None else int(v) for v in c], pa.int64())
            yield pa.RecordBatch.from_arrays([number(c) if i in (2, 3) else pa.array(c, pa.binary() if i == 8 else pa.string()) for i, c in enumerate(columns)], [x.split()[0] for x in _RECORD.split(", ")])


_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*([0-9]+)")
_CHUNKED = re.compile(rb"(?im)^transfer-encoding:.*chunked")


def unchunked(body: bytes) -> bytes:
    """The payload of a chunked HTTP body; extensions and trailers are dropped."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size


def _payloads(blocks: pa.Array) -> list:
    """Payload, length as stated in the HTTP head, and SHA-1 of the payload for each block."""
    out, lengths = [], []
    for block in blocks.to_pylist():
        head, _, body = (block or b"").partition(b"\r\n\r\n")
        stated = _LENGTH.search(head)
        lengths.append(int(stated[1]) if stated else None)
        chunked = _CHUNKED.search(head)  # overrides a stated length
        out.append(None if block is None else unchunked(body) if chunked else body[: lengths[-1]])
    return [pa.array(out, pa.binary()), pa.array(lengths, pa.int64()), pa.array([None if p is None else hashlib.sha1(p).hexdigest() for p in out], pa.string())]


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Pages of the archives in a folder: ``page_id`` text, ``record_type``, ``refers_to`` text, ``payload``, its size and SHA-1.

    Revisits have no payload; their size and digest are as written.  A record
    whose segments are not whole has neither payload nor size.  Records of other
    types, such as requests, are no pages.
    """
    records = spark.read.format("binaryFile").load(folder).select("content").mapInArrow(_records, _RECORD)
    single = records.where("segment is null").select("kind", "id", "refers", "digest", "block")
    parts = records.where("segment is not null").groupBy(F.coalesce("origin", "record").alias("record")).agg(
        F.array_sort(F.collect_list(F.struct("segment", "block"))).alias("parts"),
        F.max("total").alias("total"),
        *(F.max(F.when(F.col("origin").isNull(), F.col(c))).alias(c) for c in ("kind", "id", "refers", "digest")),
    )
    block = _joined(F.transform("parts", lambda p: p["block"]))
    whole = (F.col("parts")[F.size("parts") - 1]["segment"] == F.size("parts")) & (F.octet_length("joined") == F.col("total"))
    parts = parts.withColumn("joined", block).select("kind", "id", "refers", "digest", F.when(whole, F.col("joined")).alias("block"))
    pages = with_columns(single.union(parts), "payload binary, stated long, found string", _payloads, text="block", keep=["kind", "id", "refers", "digest"])
    pages = pages.where("kind is null or kind in ('response', 'revisit')")
    revisit = F.coalesce(F.col("kind") == "revisit", F.lit(False))
    return pages.select(
        F.col("id").alias("page_id"),
        F.col("kind").alias("record_type"),
        F.col("refers").alias("refers_to"),
        F.when(~revisit, F.col("payload")).alias("payload"),
        F.when(revisit, F.col("stated")).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
        F.coalesce(F.when(~revisit, F.col("found")), F.regexp_replace("digest", "^sha1:", "")).alias("payload_digest"),
    )
