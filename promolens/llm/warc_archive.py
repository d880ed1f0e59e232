"""A content-addressed archive of web pages as WARC records.

Each payload is stored once, under its SHA-256 digest. The exact header of each
record is stored separately with that digest, and joining both gives the
records back byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _lines(*parts: Column | str) -> Column:
    return F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])


def warc_heads(pages: DataFrame, key: str = "page_id", url: str = "url", body: str = "html",
               least_bytes: int = 1000, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """`key`, `digest` (SHA-256 of the payload), `head` (everything of the WARC
    record before its payload) and `has_payload`, for each page.

    Of equal payloads of at least `least_bytes` bytes, the page of the largest
    key holds the response; the others are revisits of it. `date` goes into
    every record. Null payloads count as empty, null urls as an empty address,
    and line breaks in urls are escaped.
    """
    payload = F.coalesce(F.col(body).cast("binary"), F.lit(b""))
    rows = pages.select(
        F.col(key).alias("key"), F.regexp_replace(F.regexp_replace(F.coalesce(F.col(url), F.lit("")), "\r", "%0D"),
                                                  "\n", "%0A").alias("url"),
        F.sha2(payload, 256).alias("digest"), F.sha1(payload).alias("sha1"), F.octet_length(payload).alias("size"))
    rows = rows.checkpoint()
    holders = rows.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.max("key").alias("holder"))
    rows = rows.join(holders, "digest", "left").withColumn(
        "revisit", F.coalesce(F.col("holder") != F.col("key"), F.lit(False)))
    http = _lines("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: ", F.col("size").cast("string"), END)
    kind = F.when(F.col("revisit"), _lines(
        "revisit\r\nWARC-Profile: " + PROFILE + "\r\nWARC-Refers-To: <urn:page:", F.col("holder").cast("string"), ">")).otherwise("response")
    length = F.octet_length(http) + F.when(F.col("revisit"), 0).otherwise(F.col("size"))
    head = _lines("WARC/1.1\r\nWARC-Type: ", kind, "\r\nWARC-Record-ID: <urn:page:",
                  F.coalesce(F.col("key").cast("string"), F.lit("")), ">\r\nWARC-Date: " + date + "\r\nWARC-Target-URI: ", F.col("url"),
                  "\r\nWARC-Payload-Digest: sha1:", F.col("sha1"), "\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: ",
                  length.cast("string"), END, http)
    return rows.select("key", "digest", head.alias("head"), (~F.col("revisit")).alias("has_payload"))


def write_archive(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", body: str = "html",
                  least_bytes: int = 1000) -> None:
    """Write the archive's two tables, `heads` and `payloads`, under a new folder."""
    warc_heads(pages, key, url, body, least_bytes).write.parquet(f"{path}/heads")
    payload = F.coalesce(F.col(body).cast("binary"), F.lit(b""))
    (pages.select(F.sha2(payload, 256).alias("digest"), payload.alias("payload")).dropDuplicates(["digest"])
     .write.option("compression", "zstd").parquet(f"{path}/payloads"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """`key` and `record`, the bytes of each WARC record. A payload that no
    longer has its digest stops the read with an error."""
    heads, payloads = spark.read.parquet(f"{path}/heads"), spark.read.parquet(f"{path}/payloads")
    sound = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), "digest")).cast("binary"))
    checked = payloads.select(F.col("digest").alias("stored"), sound.alias("payload"))
    full = heads.join(checked, F.col("has_payload") & (F.col("digest") == F.col("stored")), "left")
    return full.select("key", F.concat(F.col("head").cast("binary"), F.coalesce("payload", F.lit(b"")),
                                       F.lit(END.encode())).alias("record"))


def write_warc_files(records: DataFrame, path: str) -> None:
    """Write records as plain .warc content, one file per partition."""
    value = F.expr("substring(record, 1, octet_length(record) - 4)").cast("string")  # the writer adds the end again
    records.select(value.alias("value")).write.option("lineSep", END).text(path)


def describe_records(records: DataFrame, key: str = "page_id") -> DataFrame:
    """What the records say: key, `payload_bytes`, `payload_digest` (SHA-1 of
    the full payload), `record_type` and `refers_to`, the key of the record
    that holds a revisit's payload."""
    head = F.substring_index(F.col("record").cast("string"), END, 2)
    rows = records.select("key", head.alias("head"))
    field = lambda name, value: F.regexp_extract("head", rf"\r\n{name}: {value}\r\n", 1)
    refers = field("WARC-Refers-To", "<urn:page:([^\r]*)>")
    sizes = F.regexp_extract("head", r"(?s)\r\n\r\nHTTP.*\r\nContent-Length: (\d+)", 1)
    return rows.select(F.col("key").alias(key), sizes.cast("long").alias("payload_bytes"),
                       field("WARC-Payload-Digest", "sha1:([^\r]*)").alias("payload_digest"),
                       field("WARC-Type", "([^\r]*)").alias("record_type"),
                       F.when(refers != "", refers).cast(records.schema["key"].dataType).alias("refers_to"))
