"""Web archives: write pages as WARC records, read them back and index the captures.

Pages become gzip-compressed WARC files in which equal payloads are stored
once.  Reading yields one capture per record.  Each reading task sorts its
captures, which makes a run; runs are cut into key ranges, and each range's
runs are merged by a loser tree.  The result is one index in the order of URL
key and time, in which the captures of a page stand together as its history.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.session import cut_lineage, work_dir

# Payloads with fewer bytes are stored again rather than referred to.
LEAST_SHARED = 1000
# Records per archive file; a reading task holds one compressed file at a time.
RECORDS_PER_FILE = 1000
# Captures that one task merges.
CAPTURES_PER_RANGE = 500_000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURE = ("url_key string, captured_at string, page_id string, url string, record_type string, refers_to string, "
           "payload_digest string, payload_bytes bigint, archive string, record int")
_ARROW = pa.schema([(c.split()[0], {"bigint": pa.int64(), "int": pa.int32()}.get(c.split()[1], pa.string()))
                    for c in CAPTURE.split(", ")])


def write_archive(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                  captured_at: Column | None = None) -> None:
    """Write a WARC record for each row of ``pages`` to gzip files under ``path``.

    Among records with equal payloads of at least ``LEAST_SHARED`` bytes,
    the one with the largest id is a response, which the others revisit.  A
    null payload is empty and a null URL has no characters.  Record ids are
    ``urn:page:`` with the page's id, so ids should be unique.  Without a
    time of capture, ids count the seconds from the start of 2024.
    """
    time = captured_at if captured_at is not None else F.timestamp_seconds(
        F.lit(1_704_067_200) + F.coalesce(F.col(page_id).cast("bigint"), F.lit(0)))
    rows = pages.select(
        F.coalesce(F.col(page_id).cast("string"), F.lit("")).alias("id"), F.col(page_id).alias("key"),
        F.regexp_replace(F.coalesce(F.col(url).cast("string"), F.lit("")), r"[\r\n]+", "%0A").alias("url"),
        F.coalesce(F.col(html).cast("string"), F.lit("")).alias("body"),
        F.date_format(time, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("time"))
    rows = rows.withColumns({"bytes": F.octet_length("body").cast("bigint"), "digest": F.sha1("body")})
    # Only payloads that occur more than once are worth a look-up.
    shared = rows.where(F.col("bytes") >= LEAST_SHARED).groupBy("digest", "bytes").agg(
        F.max("key").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1 AND kept IS NOT NULL").drop("n")
    rows = rows.join(shared, ["digest", "bytes"], "left")
    revisit = F.coalesce(F.col("key") != F.col("kept"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "bytes",
                    F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "body"))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), "id", F.lit(">\r\nWARC-Date: "), "time",
        F.lit("\r\nWARC-Target-URI: "), "url", F.lit("\r\nWARC-Payload-Digest: sha1:"), "digest",
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {SAME_PAYLOAD}\r\nWARC-Refers-To: <urn:page:"),
                                 F.col("kept").cast("string"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "), F.octet_length("block").cast("string"),
        F.lit("\r\n\r\n"))
    # A record ends with two line breaks, which the text writer puts after each row.
    (rows.withColumn("block", block).select(F.concat(header, "block").alias("value")).write
     .option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def url_key(url: str) -> str:
    """A URL's sort key: host labels from the right, then path and query, without scheme, port, user and fragment."""
    host, rest = re.fullmatch(r"(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?#]*)([^#]*)(?:#.*)?", url, re.DOTALL).groups()
    host = re.sub(r":\d*$", "", host.rpartition("@")[2].lower())
    labels = [x for x in host.split(".") if x]
    return ",".join(reversed(labels[1:] if labels[:1] == ["www"] else labels)) + ")" + (rest or "/")


def records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, by lower-case name, and block of each record of one compressed archive file."""
    with gzip.open(io.BytesIO(content)) as file:
        while line := file.readline():
            if not line.startswith(b"WARC/"):
                raise ValueError(f"not a WARC record: {line[:40]!r}")
            fields = {}
            while (line := file.readline()) not in (b"\r\n", b""):
                name, _, value = line.decode().partition(":")
                fields[name.strip().lower()] = value.strip()
            size = int(fields["content-length"])
            block = file.read(size)
            if len(block) < size or file.read(4) != b"\r\n\r\n":
                raise ValueError(f"record {fields.get('warc-record-id')} is cut short")
            yield fields, block


def _capture(fields: dict[str, str], block: bytes, archive: str, number: int) -> tuple:
    """One row of the index; a stored payload must fit its digest."""
    page = lambda name: fields[name][len("<urn:page:"):-1] if name in fields else None
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"content-length:\s*(\d+)", http, re.IGNORECASE)[1])
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    if fields["warc-type"] == "response" and (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
        raise ValueError(f"record {fields['warc-record-id']} doesn't hold its payload")
    url = fields["warc-target-uri"]
    return (url_key(url), fields["warc-date"], page("warc-record-id"), url, fields["warc-type"], page("warc-refers-to"),
            digest, size, archive, number)


class LoserTree:
    """Merges sorted runs; each next item costs one comparison per level.

    Inner nodes keep the run that lost there, so after the winner moves on,
    only the matches on its own path are played again.
    """

    def __init__(self, runs: list[list[tuple]]):
        self.runs = [iter(r) for r in runs]
        self.size = max(len(runs), 1)
        # An ended run is larger than any item.
        self.heads = [self._next(i) for i in range(len(runs))] or [(True, ())]
        self.losers = [-1] * self.size
        for i in range(self.size):
            self._play(i)

    def _next(self, run: int) -> tuple[bool, tuple]:
        item = next(self.runs[run], None)
        return item is None, item or ()

    def _play(self, run: int) -> None:
        """Take a run up from its leaf; while the tree fills, it waits at the first free node."""
        node = (run + self.size) // 2
        while node:
            other = self.losers[node]
            if other < 0:
                self.losers[node] = run
                return
            if self.heads[other] < self.heads[run]:
                self.losers[node], run = run, other
            node //= 2
        self.losers[0] = run

    def __iter__(self) -> Iterator[tuple]:
        while True:
            winner = self.losers[0]
            ended, item = self.heads[winner]
            if ended:
                return
            yield item
            self.heads[winner] = self._next(winner)
            self._play(winner)


def ascending_runs(rows: list[tuple]) -> list[list[tuple]]:
    """Cut rows where their order breaks."""
    breaks = [0, *(i for i in range(1, len(rows)) if rows[i] < rows[i - 1]), len(rows)]
    return [rows[a:b] for a, b in zip(breaks, breaks[1:]) if b > a]


def _batches(rows: Iterator[tuple], size: int = 10_000) -> Iterator[pa.RecordBatch]:
    part: list[tuple] = []
    for row in rows:
        part.append(row)
        if len(part) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), _ARROW)], schema=_ARROW)
            part = []
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), _ARROW)], schema=_ARROW)


def index_archive(spark: SparkSession, path: str) -> DataFrame:
    """All captures in the archives under ``path``, in the order of URL key, time and page id.

    The rows' order is that of the partitions and of the rows in each.  A
    damaged record, or one whose payload doesn't fit its digest, raises.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [_capture(fields, block, archive.rpartition("/")[2], number)
                 for batch in batches for archive, content in zip(*(c.to_pylist() for c in batch.columns))
                 for number, (fields, block) in enumerate(records(content))]
        yield from _batches(iter(sorted(found, key=_order)))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(_order(row), row) for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))]
        yield from _batches(row for _, row in LoserTree(ascending_runs(rows)))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path", "content")
    runs = cut_lineage(files.mapInArrow(read, CAPTURE))
    ranges = runs.count() // CAPTURES_PER_RANGE + 1
    return runs.repartitionByRange(ranges, "url_key", "captured_at", "page_id").mapInArrow(merge, CAPTURE)


def _order(row: tuple) -> tuple[bytes, bytes, bytes, str, int]:
    """Spark's order of the key columns (by UTF-8 bytes), then the record's place."""
    return row[0].encode(), row[1].encode(), row[2].encode(), row[8], row[9]


def archived_pages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Archive all pages under ``out`` (by default a new shared folder), and list the captures read back."""
    path = out or work_dir(spark, "archive")
    write_archive(spark.read.parquet(f"{folder}/pages.parquet"), path)
    index = index_archive(spark, path)
    return index.select(F.expr("try_cast(page_id AS bigint)").alias("page_id"), "payload_bytes", "payload_digest",
                        "record_type", F.col("refers_to").cast("bigint").alias("refers_to"), "url_key", "captured_at")
