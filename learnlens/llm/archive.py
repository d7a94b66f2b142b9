"""WARC archives of web pages in which equal payloads are stored once.

Writing compares payload digests: the pages' headers (id, digest, length) meet
by digest, the largest page_id of a group becomes its response record, and the
others become revisit records that refer to it. Every record gets a fresh header.
Reading joins revisits back to their responses.

Archives are plain WARC 1.1 files, compressed with gzip, that Spark's text writer
and reader handle on any file system. Each record names the archive's warcinfo id
in its second line. That id is new for each archive, so a page that quotes a WARC
record cannot be taken for the start of one.

A null payload is an empty one. Payloads under ``least_bytes`` are always stored.
Pages with a null id are responses unless a page with an id has the same payload.
Repeated rows of a group's response are all stored. Null URLs are left out of the
header, and line breaks in URLs are percent-encoded. An empty table gives an
archive without records.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlens.llm.common import join_hot

BREAK = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def classify_records(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """page_id, url and html with ``digest``, ``payload_bytes``, ``record_type`` and ``refers_to``.
    Only headers are grouped; groups of one need no join."""
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", "html").withColumns({"digest": F.sha1(payload.cast("binary")), "payload_bytes": F.octet_length(payload).cast("long")})
    copies = pages.where(F.col("payload_bytes") >= least_bytes).groupBy("digest") \
        .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(F.col("page_id"))
    return join_hot(pages, copies, ["digest"], "left") \
        .withColumn("record_type", F.when(revisit, "revisit").otherwise("response")) \
        .withColumn("refers_to", F.when(revisit, F.col("original"))).drop("original")


def _record_id(page_id, digest):
    h = F.md5(F.concat_ws(":", page_id.cast("string"), digest))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(h, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def write_archive(pages: DataFrame, path: str, least_bytes: int = 1000) -> str:
    """Write a record per page to ``path``; returns the archive's warcinfo id, which ``read_archive`` takes."""
    archive = f"<urn:uuid:{uuid.uuid4()}>"
    records = classify_records(pages, least_bytes)
    url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    revisit = F.col("record_type") == "revisit"
    http = F.concat(F.lit(BREAK.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "Content-Length: "])),
                    F.col("payload_bytes").cast("string"), F.lit(2 * BREAK))
    block = F.when(revisit, http).otherwise(F.concat(http, F.coalesce("html", F.lit(""))))
    header = lambda name, value: F.concat(F.lit(name + ": "), value)
    headers = F.concat_ws(
        BREAK, F.lit("WARC/1.1"), header("WARC-Warcinfo-ID", F.lit(archive)), header("WARC-Type", F.col("record_type")),
        header("WARC-Record-ID", _record_id(F.col("page_id"), F.col("digest"))), header("WARC-Target-URI", url),
        header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.lit("WARC-Profile: " + PROFILE)),
        F.when(revisit, header("WARC-Refers-To", _record_id(F.col("refers_to"), F.col("digest")))),
        header("X-Page-ID", F.col("page_id").cast("string")), header("X-Refers-To-Page-ID", F.col("refers_to").cast("string")),
        F.lit("Content-Type: application/http;msgtype=response"),
        header("Content-Length", F.octet_length(block).cast("string")))
    records.select(F.concat(headers, F.lit(2 * BREAK), block)).write.option("lineSep", 2 * BREAK).option("compression", "gzip").text(path)
    return archive


def read_archive(spark: SparkSession, path: str, archive: str) -> DataFrame:
    """The records of an archive: page_id, url, record_type, record_id, refers_to_id, refers_to,
    and the payload of responses. A record shorter or longer than its header says raises an error."""
    mark = f"WARC/1.1{BREAK}WARC-Warcinfo-ID: {archive}{BREAK}"
    raw = spark.read.option("lineSep", mark).text(path).where("value != ''")
    head = F.substring_index("value", 2 * BREAK, 1)
    block = F.expr("substring(value, length(head) + 5, length(value) - length(head) - 8)")
    field = lambda name: F.when(F.col("head").rlike(f"(^|\n){name}: "), F.regexp_extract("head", f"(?:^|\n){name}: ([^\r\n]*)", 1))
    http = F.substring_index("block", 2 * BREAK, 1)
    parts = raw.withColumn("head", head).withColumn("block", block)
    whole = F.octet_length("block") == field("Content-Length").cast("long")
    return parts.select(
        field("X-Page-ID").cast("long").alias("page_id"), field("WARC-Target-URI").alias("url"), field("WARC-Type").alias("record_type"),
        field("WARC-Record-ID").alias("record_id"), field("WARC-Refers-To").alias("refers_to_id"),
        field("X-Refers-To-Page-ID").cast("long").alias("refers_to"),
        F.when(~whole, F.raise_error(F.concat(F.lit("broken record "), field("WARC-Record-ID"))).cast("string"))
        .when(field("WARC-Type") == "response", F.expr("substring(block, length(substring_index(block, '\r\n\r\n', 1)) + 5)")).alias("payload"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Length and digest of every record's full payload, a revisit's taken from its response."""
    own = records.select("page_id", "url", "record_type", "record_id", "refers_to_id", "refers_to",
                         F.octet_length("payload").cast("long").alias("payload_bytes"),
                         F.when(F.col("payload").isNotNull(), F.sha1(F.col("payload").cast("binary"))).alias("payload_digest"))
    originals = own.where("record_type = 'response'").groupBy("record_id") \
        .agg(F.first("payload_bytes").alias("_bytes"), F.first("payload_digest").alias("_digest")) \
        .withColumnRenamed("record_id", "refers_to_id")
    return join_hot(own, originals, ["refers_to_id"], "left").select(
        "page_id", F.coalesce("payload_bytes", "_bytes").alias("payload_bytes"),
        F.coalesce("payload_digest", "_digest").alias("payload_digest"), "record_type", "refers_to", "url")
