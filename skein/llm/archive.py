"""A content-addressed web archive.

Two Parquet tables make an archive. ``payloads`` holds every distinct payload once, under its
SHA-256 digest. ``records`` holds the exact WARC header block of every record. Joined on the digest,
they give back each record byte for byte. Reading checks every payload against its digest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.session import run_dir, table

#: Payloads below this size are never replaced by a reference to an equal one.
LEAST_REVISIT_BYTES = 100


#: What a revisit record claims: its payload has the digest of an earlier one.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _header(written: dt.datetime) -> Column:
    """The header block up to and including the empty line after it. A page without an id gets a random record id, one
    without a URL its record id as its target."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    optional = lambda name, value: F.coalesce(line(name, value), F.lit(""))
    urn = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    record_id = F.coalesce(urn(F.col("page_id")), F.concat(F.lit("<urn:uuid:"), F.col("uuid"), F.lit(">")))
    response = F.col("first_id").isNull()
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(response, F.lit("response")).otherwise(F.lit("revisit"))),
        line("WARC-Record-ID", record_id),
        line("WARC-Date", F.lit(written.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))),
        line("WARC-Target-URI", F.coalesce(F.regexp_replace("url", r"[\r\n]", ""), F.btrim(record_id, F.lit("<>")))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        optional("WARC-Profile", F.when(~response, F.lit(REVISIT_PROFILE))),
        optional("WARC-Refers-To", urn(F.col("first_id"))),
        line("Content-Length", F.when(response, F.col("n_bytes")).otherwise(F.lit(0)).cast("string")),
        F.lit("\r\n"),
    )


def write_archive(
    pages: DataFrame, path: str, least_revisit_bytes: int = LEAST_REVISIT_BYTES, written: dt.datetime | None = None
) -> None:
    """Write ``pages`` (``page_id, url, html``) as an archive below the new folder ``path``, dated ``written`` or now.

    Of pages with equal payloads of at least ``least_revisit_bytes``, the one with the smallest id
    is a response and the others revisit it; every smaller payload is a response of its own. The
    first of equal payloads is found from digests and ids alone. Payloads move once, to be stored once by digest;
    copies within a task are dropped before that.

    A null html is an empty payload. Rows with a null id are
    responses that no record refers to. Rows that repeat an id are records of their own, responses
    where that id is the smallest. An empty table gives an empty archive.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    full = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    full = full.withColumns({"digest": F.sha2("payload", 256), "n_bytes": F.octet_length("payload").cast("long")})
    facts = full.drop("payload")
    firsts = facts.groupBy("digest").agg(F.min("page_id").alias("least_id"))

    revisit = (F.col("n_bytes") >= least_revisit_bytes) & (F.col("page_id") > F.col("least_id"))
    linked = facts.join(firsts, "digest").withColumn("first_id", F.when(revisit, F.col("least_id")))
    header = _header(written or dt.datetime.now(dt.timezone.utc))
    linked.withColumn("uuid", F.uuid()).select(header.alias("header"), "digest").write.parquet(f"{path}/records")
    full.select("digest", "payload").dropDuplicates(["digest"]).write.parquet(f"{path}/payloads")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archive at ``path``: ``page_id, record_type, refers_to, payload_digest,
    payload_bytes, payload, record``; ``record`` is the whole WARC record. Digest, size and payload
    are those of the full payload, also for revisits. A payload that is missing or does not have
    its digest is an error.
    """
    field = lambda name: F.nullif(F.regexp_extract("header", rf"(?m)^{name}: ([^\r\n]*)", 1), F.lit(""))
    page = lambda name: F.nullif(F.regexp_extract("header", rf"(?m)^{name}: <urn:page:(-?\d+)>", 1), F.lit("")).cast("long")
    records = spark.read.parquet(f"{path}/records").select(
        "header", "digest", page("WARC-Record-ID").alias("page_id"), field("WARC-Type").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"), field("WARC-Payload-Digest").alias("named"),
    )
    payloads = spark.read.parquet(f"{path}/payloads").select(
        "digest", "payload", F.sha2("payload", 256).alias("found"), F.octet_length("payload").cast("long").alias("payload_bytes")
    )
    sound = F.col("named") == F.concat(F.lit("sha256:"), F.col("found"))
    checked = F.when(sound, F.col("found")).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))))
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return records.join(payloads, "digest", "left").select(
        "page_id", "record_type", "refers_to", checked.alias("payload_digest"), "payload_bytes", "payload",
        F.concat(F.col("header").cast("binary"), body, F.lit(b"\r\n\r\n")).alias("record"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in a fresh folder, read the archive back and describe every record."""
    path = run_dir(spark, "web-archive")
    write_archive(table(spark, data_dir, "pages"), path)
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
