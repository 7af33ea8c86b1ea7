"""A content-addressed archive of web pages as WARC records.

Pages are often captured unchanged, so an archive keeps each payload once, under the SHA-256
digest of its bytes, and the exact header of every record apart from it.  Reading joins the
two again: each payload is hashed anew and must match its address, and every record, also a
revisit, gets the payload that its page had.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.hot_keys import join_spread
from tallyspark.llm.scratch import save

#: Record ids are this and the page's id.
ID_PREFIX = "urn:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LINE = "\r\n"


def base32_sha1(data: str | Column) -> Column:
    """The SHA-1 digest of a binary column in upper-case base 32, as WARC headers have it."""
    digits = F.sha1(data)
    # Five hexadecimal digits are four digits to the base of 32.
    parts = [F.lpad(F.conv(F.substring(digits, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _fields(**values: Column) -> Column:
    """Header lines of all fields that are not null."""
    return F.concat_ws("", *[F.concat(F.lit(name.replace("_", "-") + ": "), value, F.lit(_LINE)) for name, value in values.items()])


def record_header(captured_at: str) -> Column:
    """WARC and HTTP header of a page with columns id, url, n_bytes, sha1 and response_id.

    A page whose ``response_id`` is another page's id is a revisit, and its record has no
    payload.  Control characters in a URL are left out, and so is the field of a null URL.
    """
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_LINE}Content-Type: text/html; charset=utf-8{_LINE}Content-Length: "),
                    F.col("n_bytes").cast("string"), F.lit(2 * _LINE))
    revisit = F.col("id") != F.col("response_id")
    size = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("n_bytes"))
    warc = _fields(
        WARC_Type=F.when(revisit, "revisit").otherwise("response"),
        WARC_Record_ID=F.concat(F.lit(f"<{ID_PREFIX}"), F.col("id").cast("string"), F.lit(">")),
        WARC_Date=F.lit(captured_at),
        WARC_Target_URI=F.regexp_replace("url", r"[\x00-\x1F\x7F]", ""),
        WARC_Payload_Digest=F.concat(F.lit("sha1:"), F.col("sha1")),
        WARC_Refers_To=F.when(revisit, F.concat(F.lit(f"<{ID_PREFIX}"), F.col("response_id").cast("string"), F.lit(">"))),
        WARC_Profile=F.when(revisit, F.lit(_REVISIT_PROFILE)),
        Content_Type=F.lit("application/http; msgtype=response"),
        Content_Length=size.cast("string"))
    return F.concat(F.lit(f"WARC/1.1{_LINE}"), warc, F.lit(_LINE), http)


def archive_pages(pages: DataFrame, archive_dir: str, key: str = "page_id", url: str = "url", html: str = "html",
                  captured_at: str = "1970-01-01T00:00:00Z", revisit_from: int = 0) -> None:
    """Add a record for every page to the archive in a shared folder, which the first call makes.

    Among pages of one call with equal payloads of at least ``revisit_from`` bytes, the one
    with the largest key is the response and the others revisit it.  A payload that the
    archive has already is not stored again.  A null page has an empty payload.  Keys are not
    null; rows with equal keys and payloads are records of the same type.
    """
    spark = pages.sparkSession
    pages = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), F.encode(F.coalesce(html, F.lit("")), "UTF-8").alias("payload"))
    records = save(pages.select("id", "url", F.sha2("payload", 256).alias("digest"), base32_sha1("payload").alias("sha1"),
                                F.octet_length("payload").cast("long").alias("n_bytes")), "page-records")
    newest = records.groupBy("digest").agg(F.max("id").alias("response_id"))
    records = join_spread(records, newest, ["digest"], ["id"])
    records = records.withColumn("response_id", F.when(F.col("n_bytes") >= revisit_from, F.col("response_id")).otherwise(F.col("id")))

    payloads_dir = f"{archive_dir}/payloads"
    spark.createDataFrame([], "digest string, payload binary").write.mode("append").parquet(payloads_dir)
    stored = spark.read.schema("digest string, payload binary").parquet(payloads_dir).select("digest")
    contents = pages.select(F.sha2("payload", 256).alias("digest"), "payload").join(stored, "digest", "left_anti")
    contents.groupBy("digest").agg(F.any_value("payload").alias("payload")).write.mode("append").parquet(payloads_dir)
    records.select("digest", record_header(captured_at).alias("header")).write.mode("append").parquet(f"{archive_dir}/records")


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """All records of an archive: record_id, record_type, refers_to, header, payload, n_bytes, sha1.

    ``header`` is the exact text before the payload, and ``payload`` what the page had when
    it was captured.  Ids are those that were archived, as text.  The job fails if a stored
    payload no longer matches its address.  Payloads are moved only if they are asked for.
    """
    headers = spark.read.parquet(f"{archive_dir}/records")
    payloads = spark.read.parquet(f"{archive_dir}/payloads")
    # Two writers at once may both have stored a payload.
    payloads = payloads.withColumn("payload", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), "digest")).cast("binary")))
    payloads = payloads.select("digest", "payload", F.octet_length("payload").cast("long").alias("n_bytes"), base32_sha1("payload").alias("sha1"))

    def field(name: str, value: str) -> Column:
        found = F.regexp_extract("header", rf"\r\n{name}: {value}\r\n", 1)
        return F.when(found != "", found)

    joined = join_spread(headers, payloads, ["digest"], ["header"])
    return joined.select(field("WARC-Record-ID", f"<{ID_PREFIX}(.*)>").alias("record_id"), field("WARC-Type", "(.*)").alias("record_type"),
                         field("WARC-Refers-To", f"<{ID_PREFIX}(.*)>").alias("refers_to"), "header", "payload", "n_bytes", "sha1")


def write_warc_files(records: DataFrame, path: str) -> None:
    """Write records, as ``read_archive`` has them, as compressed WARC files that other tools read."""
    # Two line ends follow each record, so a record is a line of a text file with this separator.
    whole = F.when(F.col("record_type") == "revisit", F.col("header").cast("binary")).otherwise(F.concat(F.col("header").cast("binary"), "payload"))
    records.select(whole.cast("string").alias("record")).write.option("lineSep", 2 * _LINE).option("compression", "gzip").text(path)
