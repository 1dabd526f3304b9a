"""Content-addressed WARC archive: each payload stored once, record headers kept apart.

An archive is a folder with two Parquet tables.  ``payloads`` holds the bytes of each distinct
payload under its SHA-256 digest; ``records`` holds the exact header block of each WARC record
and the digest of its payload.  A join restores the original records byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_URN = "urn:page:"


def _field(name: str, value: Column) -> Column:
    """One header line, or nothing when the value is null; line breaks in a value are percent-encoded."""
    safe = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit("\r\n")), F.lit(""))


def _record_headers(captured_at: str) -> Column:
    """The WARC header block and, for responses, the HTTP header block that precedes the payload."""
    response = F.col("record_type") == "response"
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("payload_bytes").cast("string"),
        F.lit("\r\n\r\n"),
    )
    length = F.when(response, F.octet_length(http) + F.col("payload_bytes")).otherwise(F.lit(0))
    warc = F.concat(
        F.lit("WARC/1.1\r\n"),
        _field("WARC-Type", F.col("record_type")),
        _field("WARC-Record-ID", F.concat(F.lit(f"<{RECORD_URN}"), F.col("page_id").cast("string"), F.lit(">"))),
        _field("WARC-Date", F.lit(captured_at)),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        _field("WARC-Refers-To", F.concat(F.lit(f"<{RECORD_URN}"), F.col("refers_to").cast("string"), F.lit(">"))),
        _field("WARC-Profile", F.when(~response, F.lit(REVISIT_PROFILE))),
        _field("Content-Type", F.when(response, F.lit("application/http; msgtype=response"))),
        _field("Content-Length", length),
        F.lit("\r\n"),
    )
    return F.when(response, F.concat(warc, http)).otherwise(warc)


def write_archive(
    pages: DataFrame, path: str, min_revisit_bytes: int = 100, captured_at: str = "1970-01-01T00:00:00Z"
) -> None:
    """Archive ``pages`` (page_id, url, html) under the new folder ``path``.

    Null html is an empty payload.  Of pages with equal payloads of at least
    ``min_revisit_bytes`` bytes, the one with the smallest page_id is a response and the others
    revisit it; repeated rows of that page are responses too.  Pages without an id are revisits
    of the page that has one, or responses when there is none.  Smaller payloads are always
    responses.  Further columns are not archived.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).select(
        "page_id",
        "url",
        "payload",
        F.sha2("payload", 256).alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
    )
    first = rows.groupBy("payload_digest").agg(F.min("page_id").alias("first_id"))
    # The id in a struct compares equal when it is null, so that one shuffle serves join and deduplication.
    (
        rows.withColumn("page", F.struct("page_id"))
        .join(first.select("payload_digest", F.struct(F.col("first_id").alias("page_id")).alias("page")),
              ["payload_digest", "page"], "left_semi")
        .dropDuplicates(["payload_digest", "page"])
        .select("payload_digest", "payload")
        .write.parquet(f"{path}/payloads")
    )
    revisits = (F.col("payload_bytes") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    (
        rows.drop("payload")
        .join(first, "payload_digest")
        .withColumn("record_type", F.when(revisits, F.lit("revisit")).otherwise(F.lit("response")))
        .withColumn("refers_to", F.when(revisits, F.col("first_id")))
        .select("page_id", "payload_digest", _record_headers(captured_at).cast("binary").alias("headers"))
        .write.parquet(f"{path}/records")
    )


def _header(name: str) -> Column:
    """A header's value as the record states it, or null."""
    value = F.regexp_extract(F.col("headers").cast("string"), f"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(value != "", value)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived record, restored from its headers and its stored payload.

    Columns: page_id, record_type, refers_to, payload_digest and payload_bytes (both measured on
    the restored record, for revisits on the payload joined to it), payload, and record (the WARC
    record as bytes).  A payload whose bytes do not match its digest, or a record without payload,
    stops the job.
    """
    payloads = spark.read.parquet(f"{path}/payloads").withColumnRenamed("payload_digest", "stored_as")
    records = spark.read.parquet(f"{path}/records")
    urn = f"<{RECORD_URN}(-?[0-9]+)>"
    end = F.lit("\r\n\r\n").cast("binary")
    response = F.col("record_type") == "response"
    restored = (
        records.join(payloads, records["payload_digest"] == payloads["stored_as"], "left")
        .withColumn("record_type", _header("WARC-Type"))
        .withColumn("record", F.concat("headers", F.when(response, F.col("payload")).otherwise(F.lit("").cast("binary")), end))
    )
    size = F.octet_length("payload")
    inside = F.substring("record", F.octet_length("record") - 3 - size, size)
    return (
        restored.withColumn("found", F.when(response, inside).otherwise(F.col("payload")))
        .withColumn("measured", F.sha2("found", 256))
        .select(
            "page_id",
            "record_type",
            F.regexp_extract(_header("WARC-Refers-To"), urn, 1).cast("long").alias("refers_to"),
            F.when(F.concat(F.lit("sha256:"), "measured") == _header("WARC-Payload-Digest"), F.col("measured"))
            .otherwise(F.raise_error(F.concat(F.lit("damaged or missing payload "), "payload_digest")))
            .alias("payload_digest"),
            F.octet_length("found").cast("long").alias("payload_bytes"),
            "payload",
            "record",
        )
    )
