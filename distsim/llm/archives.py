"""Write pages as WARC archives and find captures through a two-level index.

Spark's text writer makes the archives: every record is one row, and the blank lines that end a
WARC record are the row separator.  So archives land in any storage that Spark can write.  Of
pages with equal payloads the one with the smallest id is stored; the others become revisit
records that refer to it.

The index sorts all captures by URL key, the host's parts reversed (``com,example)/path``), and
compresses them in blocks of ``BLOCK``.  A sparse directory keeps each block's first key: about 60
bytes for ``BLOCK`` captures.  A lookup searches the directory, opens one block or the few that a
key spans, and reads just the record's bytes from its archive.
"""

from __future__ import annotations

import base64
import hashlib
import json
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from distsim.session import SavedStages

BLOCK = 1000
RECORDS_PER_ARCHIVE = 2000
RECORD_END = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURE = (
    "url_key string, url string, page_id bigint, record_type string, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, archive string, offset bigint, length bigint"
)


def base32_sha1(text: Column) -> Column:
    """Upper-case base32 SHA-1 of the text in UTF-8."""
    digest = F.sha1(text)

    def letter(at: Column) -> Column:
        group = F.conv(F.substr(digest, F.floor(at / 8).cast("int") * 10 + 1, F.lit(10)), 16, 10).cast("bigint")
        five_bits = F.floor(group / F.pow(F.lit(2.0), 35 - 5 * (at % 8))).cast("bigint") % 32
        return F.substr(F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"), five_bits.cast("int") + 1, F.lit(1))

    return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(31)), letter), "")


def write_archives(pages: DataFrame, folder: str, captured_at: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> None:
    """Write a record per row of ``pages`` (page_id, url, html) to ``folder``, which must be new.

    Payloads below ``least_bytes`` are always stored.  Null html is an empty payload, a null url
    names the page by its id, and blanks and line ends in a url are percent-encoded.  Rows that
    repeat the smallest id of their payload are all stored.  Rows without an id are stored unless
    another page with the payload has one.
    """
    stages = SavedStages(pages.sparkSession, "archives")
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.unhex(F.sha1(html)).alias("sha1"))
    repeated = pages.where(F.octet_length("html") >= least_bytes).groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    repeated = stages.save("repeated", repeated.where("n > 1").drop("n"))
    joined = pages.join(repeated, "sha1", "left").withColumn("n_bytes", F.octet_length("html"))
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id")) & (F.col("n_bytes") >= least_bytes)
    url = F.coalesce("url", F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit(""))))
    for sign, code in ((" ", "%20"), ("\r", "%0D"), ("\n", "%0A"), ("\t", "%09")):
        url = F.replace(url, F.lit(sign), F.lit(code))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(f">\r\nWARC-Date: {captured_at}\r\nWARC-Target-URI: "), url,
        F.lit("\r\nWARC-Payload-Digest: sha1:"), base32_sha1(F.col("html")),
        F.lit("\r\nX-Payload-Length: "), F.col("n_bytes").cast("string"),
    )
    stored = F.concat(
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.col("n_bytes") + len(HTTP_HEAD)).cast("string"), F.lit(RECORD_END + HTTP_HEAD), F.col("html"),
    )
    referring = F.concat(
        F.lit(f"\r\nWARC-Profile: {REVISIT_PROFILE}\r\nWARC-Refers-To: <urn:page:"), F.col("first").cast("string"),
        F.lit(f">\r\nContent-Length: 0{RECORD_END}"),
    )
    records = joined.select(F.concat(head, F.when(revisit, referring).otherwise(stored)).alias("value"))
    records.write.option("lineSep", RECORD_END).option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(folder)
    stages.discard("repeated")


def url_key(url: str) -> str:
    """Sort key with the host's parts reversed; what has no host is its own key."""
    try:
        parts = urlsplit(url)
        host = parts.hostname
    except ValueError:
        host = None
    if not host:
        return url
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes, int, int]]:
    """(headers, payload, offset, length) of each record of an archive or a part of one."""
    at = 0
    while at < len(content):
        body = content.index(b"\r\n\r\n", at) + 4
        lines = content[at : body - 4].decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines[1:])
        end = body + int(headers["Content-Length"])
        yield headers, content[min(body + len(HTTP_HEAD), end) : end], at, end + 4 - at
        at = end + 4


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row of ``CAPTURE`` per record.  Stored payloads must match their digests."""
    number = lambda name: int(name.removeprefix("<urn:page:").removesuffix(">") or -1) if name else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                rows = []
                for headers, payload, offset, length in parse_records(content.as_py()):
                    digest, kind = headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"]
                    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"damaged record at {offset} in {path.as_py()}")
                    page_id = headers["WARC-Record-ID"]
                    rows.append({
                        "url_key": url_key(headers["WARC-Target-URI"]), "url": headers["WARC-Target-URI"],
                        "page_id": None if page_id == "<urn:page:>" else number(page_id), "record_type": kind,
                        "refers_to": number(headers.get("WARC-Refers-To")), "payload_digest": digest,
                        "payload_bytes": len(payload) if kind == "response" else int(headers["X-Payload-Length"]),
                        "archive": path.as_py(), "offset": offset, "length": length,
                    })
                yield pa.RecordBatch.from_pylist(rows, _CAPTURE)

    files = spark.read.format("binaryFile").load(folder).select("path", "content").where("length(content) > 0")
    return files.mapInArrow(run, CAPTURE)


_CAPTURE = pa.schema([
    (name, pa.string() if kind == "string" else pa.int64()) for name, kind in (field.split() for field in CAPTURE.split(", "))
])


def write_index(captures: DataFrame, folder: str) -> None:
    """Sort captures by URL key and write them in compressed blocks to ``folder``, which must be new."""

    def pack(rows: list[dict]) -> dict:
        lines = "\n".join(json.dumps(row) for row in rows).encode()
        return {"first_key": rows[0]["url_key"], "last_key": rows[-1]["url_key"], "n": len(rows), "block": zlib.compress(lines)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[dict] = []
        for batch in batches:
            waiting += batch.to_pylist()
            while len(waiting) >= BLOCK:
                yield pa.RecordBatch.from_pylist([pack(waiting[:BLOCK])])
                waiting = waiting[BLOCK:]
        if waiting:
            yield pa.RecordBatch.from_pylist([pack(waiting)])

    order = ["url_key", "page_id", "archive", "offset"]
    blocks = captures.repartitionByRange(*order).sortWithinPartitions(*order)
    blocks.mapInArrow(run, "first_key string, last_key string, n bigint, block binary").write.parquet(folder)


def _unpack(block: bytes) -> list[dict]:
    return [json.loads(line) for line in zlib.decompress(block).decode().split("\n")]


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """All captures of an index, as rows of ``CAPTURE``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column("block"):
                yield pa.RecordBatch.from_pylist(_unpack(block.as_py()), _CAPTURE)

    return spark.read.parquet(folder).select("block").mapInArrow(run, CAPTURE)


class CaptureIndex:
    """Looks up single URLs in an index, and fetches their payloads."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._blocks = spark, spark.read.parquet(folder)
        directory = self._blocks.select("first_key", "last_key").distinct().orderBy("first_key", "last_key").toArrow()
        self._first, self._last = directory["first_key"].to_pylist(), directory["last_key"].to_pylist()

    def find(self, url: str) -> list[dict]:
        """The captures of ``url``, which may be none."""
        key = url_key(url)
        low, high = bisect_left(self._last, key), bisect_right(self._first, key)
        if low >= high:
            return []
        span = F.col("first_key").between(self._first[low], self._first[high - 1]) & (F.col("last_key") >= key)
        found = []
        for block in self._blocks.where(span).select("block").toLocalIterator():
            rows = _unpack(bytes(block[0]))
            start = bisect_left(rows, key, key=lambda row: row["url_key"])
            found += rows[start : bisect_right(rows, key, lo=start, key=lambda row: row["url_key"])]
        return found

    def payload(self, capture: dict) -> bytes:
        """The stored payload of a capture; for a revisit, nothing."""
        jvm = self._spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(capture["archive"])
        stream = path.getFileSystem(self._spark._jsc.hadoopConfiguration()).open(path)
        try:
            stream.seek(capture["offset"])
            record = bytes(jvm.org.apache.commons.io.IOUtils.toByteArray(stream, capture["length"]))
        finally:
            stream.close()
        return next(parse_records(record))[1]
