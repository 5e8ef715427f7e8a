"""WARC archives in which repeated payloads are stored once.

Headers are shuffled by payload digest: the first record of a digest becomes a
``response`` with the payload, the others become ``revisit`` records that refer to
it.  Archives are written by Spark's text writer as gzip files of a limited number of
records, and read back record by record; revisits get their payload from the response they refer to.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack.session import fresh_folder

CRLF = "\r\n"
RECORD_URI = "urn:record:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Records in one archive file; a task with more of them writes several files, since a
#: reader takes each file whole.
FILE_RECORDS = 10_000
#: Records that the reader passes on at a time.
READ_RECORDS, READ_BYTES = 500, 16 << 20

RECORDS = ("record_id string, record_type string, target_uri string, refers_to string, "
           "payload_digest string, payload binary")


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a binary column in upper-case base32, the usual form of WARC digests."""
    digest = F.sha1(payload)
    # Five hex digits are four base32 digits; conv() has 0-9A-V for the latter.
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def mark_revisits(pages: DataFrame, min_bytes: int = 0, id_col: str = "page_id", url_col: str = "url",
                  payload_col: str = "html") -> DataFrame:
    """``page_id, url, payload, digest, n_bytes, first_id`` of every row.

    ``first_id`` is the smallest id with an equal payload if that is another row's,
    else null.  Payloads under ``min_bytes`` stay as they are; a null payload is
    empty.  Rows with the smallest id, also repeated ones, never refer to another.
    """
    rows = pages.select(
        F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
        F.coalesce(F.col(payload_col), F.lit("")).cast("binary").alias("payload"))
    digest, n_bytes = base32_sha1(F.col("payload")).alias("digest"), F.octet_length("payload").alias("n_bytes")
    headers = rows.select("page_id", digest, n_bytes)
    firsts = (headers.filter(F.col("n_bytes") >= min_bytes).groupBy("digest")
              .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
              .filter("copies > 1 and first_id is not null").select("digest", "first_id"))
    marked = rows.select("*", digest, n_bytes).join(firsts, "digest", "left")
    own = (F.col("n_bytes") < min_bytes) | F.col("page_id").eqNullSafe(F.col("first_id"))
    return marked.withColumn("first_id", F.when(~own, F.col("first_id")))


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, **columns: str) -> None:
    """Write one WARC record per row of ``pages`` to gzip files in ``folder``.

    See :func:`mark_revisits` for the rules and the names of ``columns``.  Record ids
    carry the page's id; a null id gives an empty one.  White space in URLs is
    escaped; without a URL the record has ``about:blank``.
    """
    marked = mark_revisits(pages, min_bytes, **columns)
    uri = lambda c: F.concat(F.lit(f"<{RECORD_URI}"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    revisit = F.col("first_id").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.col("n_bytes").cast("string"), F.lit(CRLF * 2))
    body = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    headers = F.concat_ws(
        CRLF, F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), uri("page_id")),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.coalesce(
            F.regexp_replace("url", r"[\x00-\x20]", "%20"), F.lit("about:blank"))),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), uri("first_id"))),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), (F.octet_length("http") + F.octet_length("body")).cast("string")))
    record = F.concat(headers.cast("binary"), F.lit(CRLF * 2).cast("binary"), F.col("http").cast("binary"), F.col("body"))
    (marked.withColumns({"http": http, "body": body}).select(record.cast("string").alias("value"))
     .write.option("lineSep", CRLF * 2).option("compression", "gzip")
     .option("maxRecordsPerFile", FILE_RECORDS).text(folder))


def parse_archive(stream: io.BufferedIOBase) -> Iterator[tuple]:
    """Records of an uncompressed WARC stream as tuples in the order of ``RECORDS``.

    Lengths come from the headers, so payloads may hold anything.  ``warcinfo`` and
    other kinds of records are passed on like the rest.
    """
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:60]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        if "application/http" in fields.get("content-type", ""):
            block = block.partition(b"\r\n\r\n")[2]
        uri = lambda name: fields[name].strip("<>") if name in fields else None
        yield (uri("warc-record-id"), fields.get("warc-type"), fields.get("warc-target-uri"),
               uri("warc-refers-to"), (fields.get("warc-payload-digest") or "").removeprefix("sha1:") or None,
               None if fields.get("warc-type") == "revisit" else block)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in RECORDS.split(", ")]
    kinds = [pa.binary() if c.endswith("binary") else pa.string() for c in RECORDS.split(", ")]
    pack = lambda rows: pa.RecordBatch.from_arrays(
        [pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)
    for batch in batches:
        for content in batch.column(0):
            raw = io.BytesIO(content.as_py())
            zipped = raw.getbuffer()[:2] == b"\x1f\x8b"
            rows, size = [], 0
            for record in parse_archive(io.BufferedReader(gzip.GzipFile(fileobj=raw)) if zipped else raw):
                rows.append(record)
                size += len(record[-1] or b"")
                if len(rows) >= READ_RECORDS or size >= READ_BYTES:
                    yield pack(rows)
                    rows, size = [], 0
            if rows:
                yield pack(rows)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the WARC files in ``folder``, plain or gzip; revisits have no payload."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "[!_.]*").load(folder)
    return files.select("content").mapInArrow(_read, RECORDS)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """``records`` in which revisits take ``columns`` from the response they refer to.

    A revisit whose response is missing keeps nulls there.
    """
    plain = records.filter("record_type <> 'revisit'")
    # Repeated rows may repeat a response; they are equal in what revisits take.
    originals = (plain.groupBy(F.col("record_id").alias("refers_to"), "payload_digest")
                 .agg(*[F.any_value(c).alias(c) for c in columns]))
    revisits = records.filter("record_type = 'revisit'").drop(*columns).join(
        originals, ["refers_to", "payload_digest"], "left")
    return plain.unionByName(revisits.select(*records.columns))


def warc_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Archive all pages, read the archives back and report every page's record."""
    folder = folder or fresh_folder(spark, "llm/warc")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    records = read_archives(spark, folder).select(
        "record_id", "record_type", "refers_to", "payload_digest",
        F.octet_length("payload").cast("long").alias("payload_bytes"))
    page = lambda c: F.substring(F.col(c), len(RECORD_URI) + 1, 20).try_cast("long")
    return resolve_revisits(records, "payload_bytes").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))
