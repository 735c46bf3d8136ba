"""WARC archives in which repeated payloads are stored once and referred to by revisit records.

Only headers are shuffled by payload digest to find each payload's first page.  Archives are
gzip-compressed files of WARC 1.1 records, written and read through Spark's own sources, so
they can be on any file system that Spark reaches.
"""

from __future__ import annotations

import base64
import datetime
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.llm.runtime import prepare

RECORD_END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RESPONSE_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
HEADERS = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
           "refers_to long, intact boolean")


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def payload_digest(text: Column) -> Column:
    """Upper-case base32 SHA-1 of a text in UTF-8."""
    @F.arrow_udf("string")
    def digest(texts: pa.Array) -> pa.Array:
        return pa.array([_digest((text.as_py() or "").encode()) for text in texts])

    return digest(text)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, captured: datetime.datetime | None = None,
                   records_per_file: int = 4000) -> None:
    """Write one record for each row of pages (page_id, url, html) to new files in `folder`.

    Of pages with equal payloads of at least `least_bytes`, the one with the least page_id is
    a response and the others revisit it; rows that repeat its page_id are responses too.
    Shorter payloads are all responses.  A null html is an empty payload; pages without an id
    revisit one with an id, or are responses.  `folder` must not exist.
    """
    prepare(pages.sparkSession)
    date = (captured or datetime.datetime.now(datetime.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), F.coalesce("url", F.lit("")).alias("url"), html.alias("html"))
    rows = rows.withColumn("digest", payload_digest(F.col("html")))
    first = (rows.where(F.octet_length("html") >= least_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = rows.join(first, "digest", "left").withColumn(
        "again", F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first")))
    name = lambda of: F.concat(F.lit("<urn:page:"), F.coalesce(of.cast("string"), F.lit("")), F.lit(">"))
    line = lambda key, value: F.concat(F.lit(f"{key}: "), value, F.lit("\r\n"))
    block = F.when(F.col("again"), F.lit(RESPONSE_HEAD)).otherwise(F.concat(F.lit(RESPONSE_HEAD), "html"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(F.col("again"), "revisit").otherwise("response")),
        line("WARC-Record-ID", name(F.col("page_id"))),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(F.col("again"), F.concat(line("WARC-Refers-To", name(F.col("first"))),
                                        line("WARC-Profile", F.lit(PROFILE)))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n"), "block")
    (rows.withColumn("block", block).select(record.alias("value")).write.mode("errorifexists")
     .option("lineSep", RECORD_END).option("compression", "gzip").option("maxRecordsPerFile", records_per_file)
     .text(folder))


def _records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and content block of each record of one compressed file."""
    with gzip.open(io.BytesIO(archive)) as stream:
        while stream.readline().startswith(b"WARC/"):
            headers = {}
            while (line := stream.readline().rstrip(b"\r\n")):
                key, _, value = line.decode().partition(": ")
                headers[key] = value
            yield headers, stream.read(int(headers["Content-Length"]))
            if stream.read(len(RECORD_END)) != RECORD_END.encode():
                raise ValueError(f"Record {headers.get('WARC-Record-ID')} does not end where it should")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Headers of all records, with the payload length of revisits taken from their response.

    intact tells whether a response's payload has the digest its header states; a revisit
    has its response's.
    """
    prepare(spark)

    def number(name: str | None) -> int | None:
        digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = [("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                  ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                  ("intact", pa.bool_())]
        for batch in batches:
            for archive in batch.column(0):
                rows = []
                for headers, block in _records(archive.as_py()):
                    payload, kind = block.partition(b"\r\n\r\n")[2], headers["WARC-Type"]
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    whole = kind == "response"
                    rows.append((number(headers["WARC-Record-ID"]), headers["WARC-Target-URI"],
                                 len(payload) if whole else None, digest, kind,
                                 number(headers.get("WARC-Refers-To")), _digest(payload) == digest if whole else None))
                columns = zip(*rows) if rows else [[] for _ in fields]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(values), kind) for values, (_, kind) in zip(columns, fields)],
                    names=[name for name, _ in fields])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    records = files.select("content").mapInArrow(read, HEADERS).checkpoint()
    revisits = records.where("record_type = 'revisit'")
    originals = (records.where("record_type = 'response'").join(
        revisits.select(F.col("refers_to").alias("page_id"), "payload_digest").distinct(),
        ["page_id", "payload_digest"], "left_semi").groupBy(F.col("page_id").alias("refers_to"), "payload_digest")
        .agg(F.first("payload_bytes").alias("bytes"), F.first("intact").alias("whole")))
    resolved = revisits.join(originals, ["refers_to", "payload_digest"], "left").select(
        "page_id", "url", F.col("bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to",
        F.col("whole").alias("intact"))
    return records.where("record_type = 'response'").unionByName(resolved)
