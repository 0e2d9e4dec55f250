"""A content-addressed store of WARC records.

Payload bytes are stored once under their SHA-256 digest; record headers are kept
exactly, one row each.  A join brings both together again, and the digest of every
payload is verified on reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from activetext.session import new_run_dir

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
EPOCH = "1970-01-01T00:00:00Z"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CRLF = "\r\n"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base32: twenty bits, five hex digits, give four characters."""
    def four(k: Column) -> Column:
        bits = F.conv(F.substr(F.sha1(payload), k * 5 + 1, F.lit(5)), 16, 10).cast("int")
        return F.concat(*[F.substr(F.lit(BASE32), F.shiftright(bits, s).bitwiseAND(F.lit(31)) + 1, F.lit(1)) for s in (15, 10, 5, 0)])

    return F.array_join(F.array(*[four(F.lit(k)) for k in range(8)]), "")


def warc_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """One WARC record per row of ``pages`` (page_id, url, html): page_id, header, address, length.

    Of the records with equal payloads of at least ``least_bytes`` bytes, the one with the
    largest page_id is a response and the others revisit it; smaller payloads are all
    responses.  A null html is an empty payload and a null url an empty target.  Rows
    without page_id are left out; rows that repeat a page_id are one record.
    """
    body = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    rows = pages.where("page_id is not null").select(
        "page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"),
        F.sha2(body, 256).alias("address"), base32_sha1(body).alias("digest"), F.octet_length(body).alias("length"),
    ).dropDuplicates(["page_id"])
    origins = rows.groupBy("address").agg(F.max("page_id").alias("origin"))
    rows = rows.join(origins, "address")
    revisit = (F.col("length") >= least_bytes) & (F.col("page_id") != F.col("origin"))
    fields = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), "page_id", F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.lit(EPOCH)),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), "origin", F.lit(">"))),
        F.when(revisit, F.lit(f"WARC-Profile: {IDENTICAL}")),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, 0).otherwise(F.col("length"))),
    ]
    header = F.concat(F.array_join(F.array(*fields), CRLF), F.lit(CRLF * 2))
    return rows.select("page_id", header.alias("header"), "address", "length")


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write the records of ``pages`` to a new archive at ``path``: headers and payloads."""
    warc_records(pages, least_bytes).write.parquet(f"{path}/headers")
    body = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    payloads = pages.where("page_id is not null").select(F.sha2(body, 256).alias("address"), body.alias("payload"))
    payloads.groupBy("address").agg(F.max("payload").alias("payload")).write.parquet(f"{path}/payloads")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All records of an archive: page_id, header, payload (in full, for revisits too).

    Fails where a payload is missing or does not have the digest it is stored under.
    """
    headers, payloads = (spark.read.parquet(f"{path}/{t}") for t in ("headers", "payloads"))
    sound = F.sha2("payload", 256) == F.col("address")
    payload = F.when(sound, F.col("payload")).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "address")))
    payloads = payloads.select("address", payload.alias("payload"))
    found = headers.join(payloads, "address", "left")
    missing = F.raise_error(F.concat(F.lit("missing payload "), "address")).cast("binary")
    return found.select("page_id", "header", F.coalesce("payload", missing).alias("payload"))


def export_warc(spark: SparkSession, archive: str, path: str) -> None:
    """Write an archive as plain WARC files at ``path``; a revisit record has no body."""
    body = F.when(F.col("header").contains(f"{CRLF}WARC-Type: revisit{CRLF}"), "").otherwise(F.decode("payload", "utf-8"))
    records = read_archive(spark, archive).select(F.concat("header", body).alias("value"))
    records.write.option("lineSep", CRLF * 2).text(path)


def header_field(name: str) -> Column:
    """The value of a header line, null without one."""
    return F.nullif(F.regexp_extract("header", rf"\r\n{name}: ([^\r\n]*)", 1), F.lit(""))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archive back, and describe each record from what was read."""
    path = new_run_dir(spark, "web-archive")
    write_archive(spark.read.parquet(f"{folder}/pages.parquet"), path)
    page = F.regexp_extract(header_field("WARC-Refers-To"), r"urn:page:(-?\d+)", 1)
    return read_archive(spark, path).select(
        "page_id",
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"),
        page.cast("bigint").alias("refers_to"),
    )
