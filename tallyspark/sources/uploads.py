"""Parsing of uploaded CSV files stored as binary blobs, one file per row.

Each file is decoded as Latin-1 and split into records and fields with
built-in expressions (no Python per row):

* a record ends at LF or CRLF outside quotes; line breaks inside quotes and a
  carriage return on its own stay in the record; blank lines give no record;
* a field starts at the record start or after a comma and is either a quoted
  segment (doubled quotes inside) or a run without commas and quotes;
* quoted fields lose their outer quotes and doubled quotes become one.

The first record is the header.  Header names are trimmed and turned into
snake_case; the position of every known column is looked up once per file,
before the file's records are exploded into rows, so no join is needed to
attach the header to its records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Columns an uploaded order-line file may carry, in snake_case.
UPLOAD_COLUMNS = (
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name",
    "segment", "country", "city", "state", "postal_code", "region", "product_id", "category",
    "sub_category", "product_name", "sales", "quantity", "discount", "profit",
)
REQUIRED_COLUMNS = ("order_date", "sales")

RECORD_PATTERN = r'(?:"[^"]*"|[^"\r\n]++|\r(?!\n))++'
FIELD_PATTERN = r'(?<=^|,)(?:"[^"]*(?:""[^"]*)*"|[^,"]*)'


def split_fields(record: Column) -> Column:
    """The fields of one CSV record, unquoted."""
    raw = F.regexp_extract_all(record, F.lit(FIELD_PATTERN), 0)

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = f.substr(F.lit(2), F.length(f) - F.lit(2))
        return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)

    return F.transform(raw, unquote)


def header_name(name: Column) -> Column:
    """Trimmed header name in snake_case: ``Sub-Category`` becomes ``sub_category``."""
    snake = F.lower(F.regexp_replace(F.trim(name), r"[^A-Za-z0-9]+", "_"))
    return F.regexp_replace(snake, r"^_+|_+$", "")


def upload_files(uploads: DataFrame) -> DataFrame:
    """One row per file: trimmed header fields (``fields``) and their snake_case names
    (``header``), the 1-based position of every known column (0 when absent), the positions of
    all other columns, and the data records as an array of text."""
    text = F.decode("content", "ISO-8859-1")
    first = F.regexp_extract(text, RECORD_PATTERN, 0)
    records = F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0)
    trimmed = F.transform(split_fields(first), lambda name: F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))
    files = uploads.select(
        "upload_id", "file_name",
        F.when(first != "", trimmed).otherwise(F.array().cast("array<string>")).alias("fields"),
        F.slice(records, 2, F.greatest(F.size(records) - 1, F.lit(0))).alias("data"))
    files = files.withColumn("header", F.transform("fields", header_name))
    files = files.withColumns({f"_pos_{c}": F.array_position("header", c).cast("int") for c in UPLOAD_COLUMNS})
    places = F.transform("header", lambda _, i: i + 1)
    return files.withColumn("_pos_others", F.array_except(places, F.array(*[f"_pos_{c}" for c in UPLOAD_COLUMNS])))


def upload_records(files: DataFrame) -> DataFrame:
    """One row per data record with the known columns as raw text (null if absent).

    ``others`` holds the fields of all further columns in header order.
    """
    exploded = files.select("upload_id", *[f"_pos_{c}" for c in UPLOAD_COLUMNS], "_pos_others",
                            F.posexplode("data").alias("record_no", "_record"))
    # File sizes are very uneven: spread the records of every file over the cluster
    # before the field parsing, so one large file is not parsed by a single task.
    exploded = exploded.repartition("upload_id", "record_no")
    fields = exploded.withColumn("_fields", split_fields(F.col("_record")))
    cols = [F.when(F.col(f"_pos_{c}") > 0, F.try_element_at("_fields", F.col(f"_pos_{c}"))).alias(c)
            for c in UPLOAD_COLUMNS]
    others = F.transform("_pos_others", lambda at: F.try_element_at("_fields", at))
    return fields.select("upload_id", "record_no", *cols, others.alias("others"))


def upload_fields(files: DataFrame) -> DataFrame:
    """One row per data record and header field: position, trimmed header text, raw value (null if too short)."""
    exploded = files.select("upload_id", "fields", F.posexplode("data").alias("record_no", "_record"))
    exploded = exploded.repartition("upload_id", "record_no").withColumn("_values", split_fields(F.col("_record")))
    entries = F.transform("fields", lambda name, i: F.struct(
        (i + 1).alias("position"), name.alias("column"), F.try_element_at("_values", i + 1).alias("value")))
    return exploded.select("upload_id", F.explode(entries).alias("e")).select("upload_id", "e.*")
