"""A web archive that stores each payload once.

An archive is a folder of two Parquet tables: ``payloads`` (digest, payload, holder) holds
each different payload once, under its SHA-256, and ``headers`` (page_id, digest, header)
holds each record's exact WARC header. Joining them on the digest gives the original
records back. Of records with equal payloads of at least ``REVISIT_BYTES``, the one with the
smallest page_id is the response and the others revisit it; shorter payloads are all responses.

Every step is a built-in Spark expression. A null page is an empty payload and a null url
leaves out its header line. Rows that repeat a page_id each keep a record of the same type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT_BYTES = 100
# The pages carry no capture time, and the format requires one.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archive(pages: DataFrame, path: str, captured: str = UNKNOWN_DATE) -> None:
    """Write a record per row of ``pages`` (page_id, url, html) at ``path``, a new folder."""
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    records = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    # Copies are dropped before the shuffle as well as after it.
    once = records.groupBy("digest").agg(F.first("payload").alias("payload"), F.min("page_id").alias("holder"))
    once.write.parquet(f"{path}/payloads")

    holders = spark.read.parquet(f"{path}/payloads").select("digest", "holder")
    sized = records.select("page_id", "url", "digest", F.octet_length("payload").alias("bytes")).join(holders, "digest")
    revisit = (F.col("bytes") >= REVISIT_BYTES) & ~F.col("page_id").eqNullSafe(F.col("holder"))
    lines = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.lit(f"WARC-Date: {captured}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]+", "%0A")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("holder").cast("string"), F.lit(">"))),
        F.when(revisit, F.lit(f"WARC-Profile: {_PROFILE}")),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.col("bytes").cast("string")),
        F.lit("\r\n"),
    )
    sized.select("page_id", "digest", lines.alias("header")).write.parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The original records: page_id, header and payload. Fails on a payload that its digest doesn't fit."""
    payloads = spark.read.parquet(f"{path}/payloads").select(
        "digest",
        F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload"))
        .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "digest")).cast("binary"))
        .alias("payload"),
    )
    return spark.read.parquet(f"{path}/headers").join(payloads, "digest").select("page_id", "header", "payload")


def record_bytes(records: DataFrame) -> DataFrame:
    """page_id and the whole record as it stands in a WARC file."""
    whole = F.concat(F.col("header").cast("binary"), "payload", F.lit("\r\n\r\n").cast("binary"))
    return records.select("page_id", whole.alias("record"))


def record_fields(records: DataFrame) -> DataFrame:
    """What header and payload of each record say: its type, size, digest and what it revisits."""
    refers = F.regexp_extract("header", r"\r\nWARC-Refers-To: <urn:page:(-?\d+)>", 1)
    return records.select(
        "page_id",
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        F.regexp_extract("header", r"\r\nWARC-Type: (\w+)", 1).alias("record_type"),
        F.when(refers != "", refers).cast("bigint").alias("refers_to"),
    )
