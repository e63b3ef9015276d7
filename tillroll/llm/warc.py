"""Web captures in WARC archives: writing them, reading them back, and assembling transactions.

Each page becomes three records: the request, the response and a metadata
record that holds the page's own id. Request and metadata name the response
as concurrent to them. Of responses with equal payloads one is stored in full;
the others become revisit records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payload bytes an archive file should hold on average, and the most it may hold.
FILE_BYTES, LARGEST_FILE_BYTES = 32 << 20, 1 << 30
#: The digits of numbers to base 32, and the letters that base32 text uses for them.
_DIGITS, _LETTERS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_CAPTURES = ("response", "revisit")


def sha1_base32(payload: Column) -> Column:
    """SHA-1 as 32 upper-case base32 letters, worked out ten hex digits at a time."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 10 * k + 1, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*parts), _DIGITS, _LETTERS)


def _record_id(kind: str, key: Column) -> Column:
    name = F.md5(F.concat(F.lit(f"{kind} "), F.coalesce(key.cast("string"), F.lit("none"))).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _record(kind: Column | str, record_id: Column, headers: list[Column], block: Column) -> Column:
    """One record; a NULL header is left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: "), record_id),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")), *headers,
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    )
    return F.concat(head, F.lit("\r\n\r\n"), block, F.lit("\r\n"))


def write_captures(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", least_bytes: int = 0) -> None:
    """Write a gzip-compressed archive of ``pages`` under the new folder ``path``.

    Of equal payloads of at least ``least_bytes`` bytes, the one with the largest
    id is stored and the others refer to it. A NULL payload is empty, a NULL URL
    is left out of the headers, and line ends in a URL are percent-encoded. Rows
    that repeat an id and payload are stored alike. The files follow the
    session's file system, so any executor can write and read them.
    """
    pages = pages.select(id_col, url_col, payload_col)
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    known = pages.select(F.col(id_col).alias("_id"), F.octet_length(payload).alias("size"), sha1_base32(payload).alias("digest"))
    mean, largest = known.agg(F.avg("size"), F.max("size")).first()
    rows = max(1, int(min(FILE_BYTES / max(1.0, mean or 0), LARGEST_FILE_BYTES / max(1, largest or 0))))

    equal = known.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.max("_id").alias("_stored"), F.count("*").alias("n"))
    revisits = known.where(F.col("size") >= least_bytes).join(equal.where("n > 1"), "digest").where("_id < _stored")
    revisits = revisits.groupBy("_id").agg(F.max("_stored").alias("_stored"))
    table = pages.join(revisits, pages[id_col] == revisits["_id"], "left")

    again = F.col("_stored").isNotNull()
    capture = _record_id("capture", F.col(id_col))
    url = F.regexp_replace(F.regexp_replace(F.col(url_col), "\r", "%0D"), "\n", "%0A")
    target = F.concat(F.lit("WARC-Target-URI: "), url)
    beside = F.concat(F.lit("WARC-Concurrent-To: "), capture)
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length(payload).cast("string"), F.lit("\r\n\r\n"))
    response = _record(
        F.when(again, "revisit").otherwise("response"), capture,
        [
            target, F.lit("Content-Type: application/http; msgtype=response"),
            F.concat(F.lit("WARC-Payload-Digest: sha1:"), sha1_base32(payload)),
            F.when(again, F.concat(F.lit("WARC-Refers-To: "), _record_id("capture", F.col("_stored")))),
            F.when(again, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ],
        F.concat(http, F.when(again, F.lit("")).otherwise(payload)),
    )
    request = _record(
        "request", _record_id("request", F.col(id_col)), [target, beside, F.lit("Content-Type: application/http; msgtype=request")],
        F.concat(F.lit("GET "), F.coalesce(url, F.lit("/")), F.lit(" HTTP/1.1\r\n\r\n")),
    )
    metadata = _record(
        "metadata", _record_id("metadata", F.col(id_col)), [target, beside, F.lit("Content-Type: application/warc-fields")],
        F.concat(F.lit("page-id: "), F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.lit("\r\n")),
    )
    text = F.concat(request, F.lit("\r\n"), response, F.lit("\r\n"), metadata)
    table.select(text.alias("value")).write.option("lineSep", "\r\n").option("maxRecordsPerFile", rows).option("compression", "gzip").text(path)


_RECORD = pa.schema([
    ("record_id", pa.string()), ("type", pa.string()), ("concurrent_to", pa.string()), ("refers_to", pa.string()), ("target_uri", pa.string()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("fields", pa.string()), ("payload", pa.binary()),
])


def _records(data: bytes, payloads: bool) -> Iterator[dict]:
    """The records of one archive file, plain or compressed, read one after another."""
    raw = io.BytesIO(data)
    stream = io.BufferedReader(gzip.GzipFile(fileobj=raw)) if data[:2] == b"\x1f\x8b" else raw
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.partition(b":")
            head[name.strip().lower()] = value.strip().decode("utf-8", "replace")
        block = stream.read(int(head[b"content-length"]))
        row = {
            "record_id": head.get(b"warc-record-id"), "type": head.get(b"warc-type"), "concurrent_to": head.get(b"warc-concurrent-to"),
            "refers_to": head.get(b"warc-refers-to"), "target_uri": head.get(b"warc-target-uri"),
        }
        if row["type"] in _CAPTURES:
            http, _, payload = block.partition(b"\r\n\r\n")
            sizes = [h.partition(b":")[2] for h in http.split(b"\r\n") if h.lower().startswith(b"content-length:")]
            stored = row["type"] == "response"
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode() if stored else head.get(b"warc-payload-digest", "").removeprefix("sha1:")
            row |= {"payload_bytes": len(payload) if stored else int(sizes[0]) if sizes else None, "payload_digest": digest, "payload": payload if payloads and stored else None}
        elif row["type"] == "metadata":
            row["fields"] = block.decode("utf-8", "replace")
        yield row


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archive files under ``path``.

    Payload size and digest are worked out from the stored payload, and taken
    from the headers for revisits. ``payloads=False`` leaves the payloads behind.
    Each file is read by one task, record by record.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                held: list[dict] = []
                for row in _records(data.as_py(), payloads):
                    held.append(row)
                    if len(held) >= (100 if payloads else 5000):
                        yield pa.RecordBatch.from_pylist(held, _RECORD)
                        held = []
                yield pa.RecordBatch.from_pylist(held, _RECORD)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    kinds = {pa.string(): "string", pa.int64(): "bigint", pa.binary(): "binary"}
    return files.mapInArrow(parse, ", ".join(f"{f.name} {kinds[f.type]}" for f in _RECORD))


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``capture`` (response or revisit), its ``request`` and its ``metadata`` records.

    Request and metadata records find their capture by the identifier they are
    concurrent to. Captures without a request have NULL there and those without
    metadata an empty list; records whose capture is missing are left out.
    """
    whole = F.struct(*[F.col(c) for c in records.columns])
    is_capture = F.col("type").isin(*_CAPTURES)
    key = F.when(is_capture, F.col("record_id")).otherwise(F.col("concurrent_to"))
    grouped = records.where(key.isNotNull()).groupBy(key.alias("capture_id")).agg(
        F.first(F.when(is_capture, whole), ignorenulls=True).alias("capture"),
        F.first(F.when(F.col("type") == "request", whole), ignorenulls=True).alias("request"),
        F.collect_list(F.when(F.col("type") == "metadata", whole)).alias("metadata"),
    )
    return grouped.where(F.col("capture").isNotNull())
