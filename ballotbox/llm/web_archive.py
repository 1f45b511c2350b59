"""A content-addressed WARC archive.

Payload bytes are stored once, under their SHA-256. The exact header of every
record is stored beside them with the digest it refers to. Joining the two
restores each record byte for byte; reading checks every payload against its
digest first.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotbox.llm.common import written

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
#: Smallest payload for which later copies refer back to the first record.
REVISIT_FROM = 0
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Archive(NamedTuple):
    """The two folders of an archive."""

    headers: str
    payloads: str


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of ``data`` in upper-case base32: every 20 bits (5 hex digits) are 4 characters."""

    def encoded(digits: Column) -> Column:
        def four(i: Column) -> Column:
            bits = F.conv(F.substring(digits, i * 5 + 1, F.lit(5)), 16, 10).cast("int")
            return F.concat(*[F.substring(F.lit(BASE32), F.shiftright(bits, s).bitwiseAND(31) + 1, F.lit(1)) for s in (15, 10, 5, 0)])

        return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(7)), four), "")

    return F.transform(F.array(F.sha1(data)), encoded)[0]  # inside an array the digest is worked out once, not per chunk


def header(kind: Column, page: Column, url: Column, date: str, digest: Column, length: Column, first: Column) -> Column:
    """The header of one record, ending in the empty line. Line breaks in the url are escaped; a null url has no line."""

    def uri(x: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), x.cast("string"), F.lit(">"))

    fields = [
        ("WARC-Type", kind), ("WARC-Record-ID", uri(page)), ("WARC-Date", F.lit(date)),
        ("WARC-Target-URI", F.replace(F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), digest)),
        ("WARC-Profile", F.when(kind == "revisit", PROFILE)), ("WARC-Refers-To", F.when(kind == "revisit", uri(first))),
        ("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.when(kind == "revisit", "0").otherwise(length.cast("string"))),
    ]
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")) for name, value in fields]
    return F.concat(F.lit("WARC/1.1\r\n"), *[F.coalesce(x, F.lit("")) for x in lines], F.lit("\r\n"))


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  date: str = "1970-01-01T00:00:00Z", revisit_from: int = REVISIT_FROM) -> Archive:
    """Write one record per row of ``pages`` under ``folder``.

    Of equal payloads of at least ``revisit_from`` bytes, the row with the
    smallest id is a response and the others revisit it; all smaller ones are
    responses. A null page has an empty payload. Of repeated rows one is the
    response. Payloads are compared by SHA-256, verified by length and SHA-1.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload"))
    digests = written(rows.select(
        "page_id", "url", F.monotonically_increasing_id().alias("row"), F.length("payload").cast("long").alias("length"),
        F.sha2("payload", 256).alias("sha256"), base32_sha1(F.col("payload")).alias("sha1")), "page-digests")
    other = F.raise_error(F.concat(F.lit("different payloads share "), "sha256")).cast("boolean")
    firsts = digests.groupBy("sha256").agg(
        F.min(F.struct("page_id", "row")).alias("first"),
        ((F.min("length") == F.max("length")) & (F.min("sha1") == F.max("sha1"))).alias("same"),
    ).where(F.col("same") | other)
    records = digests.join(written(firsts, "first-pages"), "sha256")
    kind = F.when((F.col("row") == F.col("first.row")) | (F.col("length") < revisit_from), "response").otherwise("revisit")
    archive = Archive(f"{folder}/headers", f"{folder}/payloads")
    records.select(
        "page_id", "sha256",
        header(kind, F.col("page_id"), F.col("url"), date, F.col("sha1"), F.col("length"), F.col("first.page_id")).alias("header"),
    ).write.parquet(archive.headers)
    stored = rows.select(F.sha2("payload", 256).alias("sha256"), "payload").dropDuplicates(["sha256"])
    stored.write.parquet(archive.payloads)
    return archive


def read_payloads(spark: SparkSession, archive: Archive) -> DataFrame:
    """``sha256`` and ``payload`` of everything stored; a payload that doesn't match its digest stops the job."""
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), "sha256")).cast("binary")
    checked = F.when(F.sha2("payload", 256) == F.col("sha256"), F.col("payload")).otherwise(damaged)
    return spark.read.parquet(archive.payloads).select("sha256", checked.alias("payload"))


def read_records(spark: SparkSession, archive: Archive) -> DataFrame:
    """What the archive says about each record, from its header, and its full payload's length and digest.

    Lengths and digests are taken from the payload bytes as stored, once for all
    records that share them; only these small values are joined. A header that
    states another digest or length than its payload has stops the job, and so
    does one whose payload is missing.
    """
    payloads = written(read_payloads(spark, archive).select(
        "sha256", F.length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest")), "payload-digests")
    headers = spark.read.parquet(archive.headers)

    def field(name: str, pattern: str) -> Column:
        return F.regexp_extract("header", rf"\r\n{name}: {pattern}\r\n", 1)

    length = F.when(field("WARC-Type", r"(\w+)") == "revisit", F.lit(0)).otherwise(F.col("payload_bytes"))
    fits = (field("WARC-Payload-Digest", r"sha1:(\w+)") == F.col("payload_digest")) & (field("Content-Length", r"(\d+)") == length.cast("string"))
    wrong = F.raise_error(F.concat(F.lit("header and payload differ: "), F.coalesce("header", F.lit("")))).cast("boolean")
    return headers.join(payloads, "sha256", "left").where(F.coalesce(fits, F.lit(False)) | wrong).select(
        "page_id", "payload_bytes", "payload_digest", field("WARC-Type", r"(\w+)").alias("record_type"),
        F.nullif(field("WARC-Refers-To", r"<urn:page:([^>]*)>"), F.lit("")).cast(headers.schema["page_id"].dataType).alias("refers_to"))


def restore(spark: SparkSession, archive: Archive) -> DataFrame:
    """Every record as the bytes of a WARC file: header, payload (none for a revisit) and two line ends."""
    body = F.when(F.col("header").contains("\r\nWARC-Type: revisit\r\n"), F.lit(b"")).otherwise(F.col("payload"))
    return spark.read.parquet(archive.headers).join(read_payloads(spark, archive), "sha256").select(
        "page_id", F.concat(F.encode("header", "UTF-8"), body, F.lit(b"\r\n\r\n")).alias("record"))
