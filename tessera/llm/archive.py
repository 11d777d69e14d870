"""A content-addressed web archive.

Payload bytes are stored once per SHA-256 digest; the exact header of every
record is kept in a table of its own.  Joining the two on the digest gives
back the original records.  An archive is a folder with two Parquet tables:

``payloads``  ``digest`` (bare hex) and ``payload``
``headers``   ``record_id``, ``digest`` and ``header``, the bytes up to and with the blank line

The digest is verified whenever payloads are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.common import checkpointed
from tessera.session import new_run_dir

# Shorter payloads are cheaper to repeat than to refer to.
SMALLEST_REVISITED = 100
_ID = "urn:page:"


def page_records(pages: DataFrame, captured_at: str = "1970-01-01T00:00:00Z",
                 smallest_revisited: int = SMALLEST_REVISITED) -> DataFrame:
    """A WARC record per page: ``record_id``, ``digest``, ``header`` and ``payload``.

    ``pages`` has ``page_id``, ``url`` and ``html``; further columns are
    ignored.  The payload is the html in UTF-8, empty for NULL.  Of pages with
    equal payloads of at least ``smallest_revisited`` bytes, the one with the
    smallest id is a ``response``; the others are ``revisit`` records that
    refer to it and have an empty block.  Line breaks in a url are
    percent-encoded, and a NULL url leaves its header line out.
    """
    body = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    body = body.select("*", F.sha2("payload", 256).alias("digest"), F.length("payload").alias("size"))
    # Stored, so that Spark can split the join if very many pages are equal.
    first = checkpointed(body.groupBy("digest").agg(F.min("page_id").alias("first_id")))
    # A left join on a key that is unique there: a reader that wants no header skips it.
    known = body.join(first, "digest", "left")
    size = F.col("size")
    revisit = (size >= smallest_revisited) & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    uri = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    line = lambda name, *value: F.concat(F.lit(name + ": "), *value, F.lit("\r\n"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.lit(f"<{_ID}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        line("WARC-Date", F.lit(captured_at)),
        F.coalesce(line("WARC-Target-URI", uri), F.lit("")),
        line("WARC-Payload-Digest", F.lit("sha256:"), F.col("digest")),
        F.when(revisit, F.concat(
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            line("WARC-Refers-To", F.lit(f"<{_ID}"), F.col("first_id").cast("string"), F.lit(">")))).otherwise(""),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(revisit, F.lit(0)).otherwise(size).cast("string")),
        F.lit("\r\n"))
    return known.select(F.col("page_id").alias("record_id"), "digest", F.encode(header, "UTF-8").alias("header"), "payload")


def write_archive(records: DataFrame, folder: str) -> None:
    """Store ``records`` (record_id, digest, header, payload) in a new archive at ``folder``.

    Equal payloads meet in an aggregate that keeps one of them; it combines
    map-side, so a payload with very many copies is shuffled once per task.
    """
    records.groupBy("digest").agg(F.first("payload").alias("payload")).write.parquet(f"{folder}/payloads")
    records.select("record_id", "digest", "header").write.parquet(f"{folder}/headers")


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """``digest`` and ``payload`` of the archive; a payload that does not match its digest raises an error."""
    stored = spark.read.parquet(f"{folder}/payloads")
    intact = F.sha2("payload", 256) == F.col("digest")
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest")))
    return stored.select("digest", F.when(intact, F.col("payload")).otherwise(damaged).alias("payload"))


def read_headers(spark: SparkSession, folder: str) -> DataFrame:
    """The archive's headers with the fields ``record_type`` and ``refers_to`` taken from them."""
    text = F.decode("header", "UTF-8")
    return spark.read.parquet(f"{folder}/headers").select(
        "*", _field(text, "WARC-Type").alias("record_type"),
        F.regexp_extract(_field(text, "WARC-Refers-To"), f"^<{_ID}(-?\\d+)>$", 1).alias("_ref")
    ).withColumn("refers_to", F.when(F.col("_ref") != "", F.col("_ref").cast("long"))).drop("_ref")


def _field(header: Column, name: str) -> Column:
    return F.regexp_extract(header, f"\r\n{name}: ([^\r\n]*)", 1)


def restore_records(spark: SparkSession, folder: str) -> DataFrame:
    """The original records: ``record_id``, ``record`` (its exact bytes) and ``payload``, also for revisits."""
    block = F.when(F.col("record_type") == "revisit", F.encode(F.lit(""), "UTF-8")).otherwise(F.col("payload"))
    return (read_headers(spark, folder).join(read_payloads(spark, folder), "digest")
            .select("record_id", F.concat("header", block, F.encode(F.lit("\r\n\r\n"), "UTF-8")).alias("record"), "payload"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archive back and list its records with payload size and digest."""
    folder = new_run_dir(spark, "archive")
    write_archive(page_records(spark.read.parquet(f"{tables_dir}/pages.parquet")), folder)
    payloads = read_payloads(spark, folder).select("digest", F.length("payload").cast("long").alias("payload_bytes"))
    return read_headers(spark, folder).join(payloads, "digest").select(
        F.col("record_id").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
        "record_type", "refers_to")
