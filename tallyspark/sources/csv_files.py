"""Reading order-line CSV files with a header, as exported by a point-of-sale system.

Files are read with Spark's CSV source: every column as text (no type
inference, so amounts and dates keep their exact spelling for the cleaning
rules), doubled quotes as the escape inside quoted fields, Latin-1 by default.
Header names are trimmed and turned into snake_case.  Quoted line breaks need
``multiline=True``, which reads the lines twice; large files are split across
tasks all the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.parsing import null_if_missing
from tallyspark.sources.csv_records import csv_records


def snake_case(name: str) -> str:
    """``Sub-Category`` becomes ``sub_category``; surrounding spaces are dropped."""
    out, prev_sep = [], False
    for ch in name.strip():
        if ch.isalnum() and ch.isascii():
            out.append(ch.lower())
            prev_sep = False
        elif not prev_sep:
            out.append("_")
            prev_sep = True
    return "".join(out).strip("_")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its trimmed snake_case form."""
    return df.toDF(*[snake_case(c) for c in df.columns])


def read_sales_csv(spark: SparkSession, path: str, encoding: str = "ISO-8859-1",
                   multiline: bool = False) -> DataFrame:
    """Read headed CSV files as text columns with snake_case names.

    Missing-value tokens become null.  A missing path fails, as reading a file
    that is not there should.  With ``multiline``, quoted fields may hold line breaks,
    and folders are read with all folders in them.
    """
    options = {"escape": '"', "multiLine": multiline, "mode": "PERMISSIVE"}
    raw = spark.read.options(**options, header=True, inferSchema=False, encoding=encoding,
                             recursiveFileLookup=multiline).csv(path)
    if multiline:  # the reader above only finds the column names
        texts = {name: str(value).lower() if isinstance(value, bool) else value for name, value in options.items()}
        fields = F.from_csv("record", ", ".join(f"_{i} string" for i in range(len(raw.columns))), texts)
        records = csv_records(spark, path, encoding).select(fields.alias("fields"))
        raw = records.select("fields.*").toDF(*raw.columns)
    named = normalize_headers(raw)
    return named.select(*[null_if_missing(F.col(f"`{c}`")).alias(c) for c in named.columns])
