"""Content-addressed web archive: each payload is stored once, each record keeps its own header.

The archive is a folder with two tables. ``payloads`` has one row per distinct payload, compressed,
under its SHA-256. ``headers`` has the exact header block of every captured record and the digest of its
payload. Of the records that share a payload, the one with the smallest id is a response and the others
revisit it. Original records are rebuilt by joining the two tables.
"""

from __future__ import annotations

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiflow.session import cut_lineage

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RESPONSE, REVISIT = "response", "revisit"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of binary data in upper-case base32, 32 characters, as WARC headers write it."""
    # 160 bits are eight groups of 20; each is five hex digits and four base32 digits.
    digest = F.sha1(data)
    letters = F.split(F.lit(BASE32), "")
    groups = [F.conv(F.substring(digest, 5 * i + 1, 5), 16, 10).cast("int") for i in range(8)]
    return F.concat(*[F.get(letters, F.shiftright(g, shift).bitwiseAND(31)) for g in groups for shift in (15, 10, 5, 0)])


def record_uri(record_id: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), record_id.cast("string"), F.lit(">"))


@F.pandas_udf(T.BinaryType())
def _compressed(payloads: pd.Series) -> pd.Series:
    return payloads.map(zstandard.ZstdCompressor().compress)


@F.pandas_udf(T.BinaryType())
def _restored(payloads: pd.Series) -> pd.Series:
    return payloads.map(zstandard.ZstdDecompressor().decompress)


def write_archive(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", date_col: str | None = None, least_bytes: int = 0
) -> None:
    """Write one WARC record per row of ``pages`` to a new archive at ``path``.

    The payload is the text in UTF-8; NULL is an empty payload. Payloads of fewer than
    ``least_bytes`` bytes are responses of their own, even if equal ones exist; they are stored once too.
    ``date_col`` is the time of capture; without it, and where it is NULL, the time of writing counts.
    Line breaks in a URL become blanks, as a header can't hold them. A NULL URL leaves the field out.
    """
    payload = F.encode(F.coalesce(F.col(payload_col), F.lit("")), "UTF-8")
    captured = F.coalesce(F.col(date_col), F.current_timestamp()) if date_col else F.current_timestamp()
    rows = pages.select(F.col(id_col).alias("record_id"), F.col(url_col).alias("url"), captured.alias("captured"), payload.alias("payload"))
    lines = [
        F.lit("WARC/1.1"),
        F.lit(f"WARC-Type: {RESPONSE}"),
        F.concat(F.lit("WARC-Record-ID: "), record_uri(F.col("record_id"))),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp("captured", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]+", " ")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), base32_sha1(F.col("payload"))),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.octet_length("payload")),
    ]
    headers = cut_lineage(
        rows.select("record_id", F.octet_length("payload").alias("n_bytes"), F.sha2("payload", 256).alias("digest"), F.concat_ws("\r\n", *lines).alias("header"))
    )
    first = headers.where(F.col("n_bytes") >= least_bytes).groupBy("digest").agg(F.min("record_id").alias("first"))
    revisit = (F.col("n_bytes") >= least_bytes) & (F.col("record_id") != F.col("first"))
    placed = headers.join(first, "digest", "left").select("record_id", "digest", "header", F.when(revisit, F.col("first")).alias("refers_to"))
    placed.write.parquet(f"{path}/headers")
    # Equal payloads are reduced to one in each task before they are moved.
    stored = rows.select(F.sha2("payload", 256).alias("digest"), _compressed("payload").alias("payload"))
    stored.dropDuplicates(["digest"]).write.parquet(f"{path}/payloads")


def original_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record as it was captured: ``record_id, header, payload, refers_to``.

    The header is exactly the one that was written, and the payload is whole for revisits too. The
    latter have the id of the response with the same payload in ``refers_to``. Reading fails where a
    payload no longer has its digest.
    """
    stored = spark.read.parquet(f"{path}/payloads")
    rebuilt = spark.read.parquet(f"{path}/headers").join(stored, "digest").withColumn("payload", _restored.asNondeterministic()("payload"))
    wrong = F.raise_error(F.concat(F.lit("payload does not have its digest: "), F.col("digest"))).cast("binary")
    return rebuilt.select("record_id", "header", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(wrong).alias("payload"), "refers_to")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """What the rebuilt records of an archive hold.

    Returns ``record_id, payload_bytes, payload_digest, record_type, refers_to``.
    """
    return original_records(spark, path).select(
        "record_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
        F.when(F.col("refers_to").isNull(), RESPONSE).otherwise(REVISIT).alias("record_type"),
        "refers_to",
    )


def revisit_header(header: Column, refers_to: Column) -> Column:
    """The header of a record that only points to an earlier one with the same payload."""
    as_revisit = F.regexp_replace(header, f"\r\nWARC-Type: {RESPONSE}\r\n", f"\r\nWARC-Type: {REVISIT}\r\n")
    reference = F.concat(F.lit("\r\nWARC-Refers-To: "), record_uri(refers_to), F.lit(f"\r\nWARC-Profile: {PROFILE}\r\nContent-Length: 0"))
    return F.concat(F.regexp_replace(as_revisit, r"\r\nContent-Length: [0-9]+\z", ""), reference)


def write_warc_files(spark: SparkSession, path: str, target: str) -> None:
    """Write the archive as gzipped WARC files, in which revisits have no payload.

    Header and payload each end in two line breaks.
    """
    revisit = F.col("refers_to").isNotNull()
    header = F.when(revisit, revisit_header(F.col("header"), F.col("refers_to"))).otherwise(F.col("header"))
    body = F.when(revisit, "").otherwise(F.decode("payload", "UTF-8"))
    records = original_records(spark, path).select(F.concat(header, F.lit("\r\n\r\n"), body).alias("value"))
    records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(target)
