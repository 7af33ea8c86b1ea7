"""Cleaning of raw order lines into typed, de-duplicated sales lines.

The steps, in order:

1. text fields equal to a missing-value token become null;
2. order and ship dates are parsed day first (bad dates become null);
3. rows equal in every business field count once (dates compared parsed,
   sales compared as raw text; the extract id and load time are ignored);
4. sales are parsed as ``decimal(18,4)``;
5. rows without sales or order date are dropped;
6. calendar attributes of the order date are added.

Steps 4-5 only depend on columns that are part of the duplicate key, so the
rows they drop are removed before the de-duplication shuffle rather than after
it; the result is the same and the shuffle is smaller.  In ``prepare_lines`` the
de-duplication is a hash aggregate over all business columns with a map-side
partial aggregate, so a group of repeated rows collapses before it is shuffled
however large it is.  The kept table of clean lines and ``current_lines`` deal
the rows first and compare them after, which bounds the memory of a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.calendar import line_calendar_columns
from tallyspark.functions.parsing import (
    null_if_missing,
    parse_amount,
    parse_day_first_date,
)

# Business text columns of an order line, in table order.
TEXT_COLUMNS = (
    "order_id", "ship_mode", "customer_id", "customer_name", "segment",
    "country", "city", "state", "postal_code", "region", "product_id",
    "category", "sub_category", "product_name",
)
DATE_COLUMNS = ("order_date", "ship_date")
LOAD_COLUMNS = ("extract_id", "loaded_at")

# Column order of a clean line.
LINE_COLUMNS = (
    "line_id", "order_id", "order_date", "ship_date", "ship_mode",
    "customer_id", "customer_name", "segment", "country", "city", "state",
    "postal_code", "region", "product_id", "category", "sub_category",
    "product_name", "sales",
)
CALENDAR_COLUMNS = ("year", "month", "quarter", "day", "weekday",
                    "month_name", "day_name")
PREPARED_COLUMNS = LINE_COLUMNS + CALENDAR_COLUMNS

# Text columns of the prepared table (profiled as categorical).
PREPARED_TEXT_COLUMNS = TEXT_COLUMNS + ("month_name", "day_name")

#: Whole order lines that one task compares; they take some 430 MB of its memory.
LINES_PER_TASK = 200_000


def line_partitions(raw: DataFrame) -> int:
    """Into how many partitions to deal whole order lines, so that a task's share stays the same as they grow."""
    usual = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(usual, -(-raw.count() // LINES_PER_TASK))


def normalize_missing(raw: DataFrame, text_columns=TEXT_COLUMNS + ("sales",) + DATE_COLUMNS) -> DataFrame:
    """Replace missing-value tokens by null in the given text columns."""
    present = [c for c in text_columns if c in raw.columns]
    return raw.withColumns({c: null_if_missing(c) for c in present})


def typed_lines(raw: DataFrame) -> DataFrame:
    """Missing tokens nulled and dates parsed; sales kept as raw text.

    The result carries ``sales_text`` (raw text), ``sales`` (parsed) and the
    load columns, one row per delivered row.
    """
    cols = [F.col("line_id")]
    cols += [null_if_missing(c).alias(c) for c in TEXT_COLUMNS]
    cols += [parse_day_first_date(null_if_missing(c)).alias(c) for c in DATE_COLUMNS]
    sales_text = null_if_missing("sales")
    cols += [sales_text.alias("sales_text"), parse_amount(sales_text).alias("sales")]
    cols += [F.col(c) for c in LOAD_COLUMNS if c in raw.columns]
    return raw.select(*cols)


def content_key_columns() -> list[str]:
    """Columns whose equality makes two delivered rows the same line."""
    return ["line_id", *TEXT_COLUMNS, *DATE_COLUMNS, "sales_text"]


def add_line_calendar(df: DataFrame) -> DataFrame:
    return df.withColumns(line_calendar_columns("order_date"))


def parse_dates(df: DataFrame, cols=DATE_COLUMNS, strict: bool = False) -> DataFrame:
    """Parse the given date columns (where present) day first; bad dates become null."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: parse_day_first_date(c, strict=strict) for c in present})


def drop_duplicate_rows(df: DataFrame, ignore=LOAD_COLUMNS) -> DataFrame:
    """Keep one row of every group equal in all columns except ``ignore``.

    A hash aggregate over the remaining columns with a map-side partial step, so
    a large group of repeats collapses before the shuffle.
    """
    return df.drop(*[c for c in ignore if c in df.columns]).distinct()


def coerce_sales(df: DataFrame) -> DataFrame:
    """Sales text to ``decimal(18,4)``; anything but a plain amount becomes null."""
    return df.withColumn("sales", parse_amount("sales"))


def drop_incomplete(df: DataFrame, cols=("sales", "order_date")) -> DataFrame:
    """Drop rows lacking sales or order date; zero and negative sales stay."""
    return df.dropna(subset=list(cols))


def prepare_lines(raw: DataFrame, strict_dates: bool = False) -> DataFrame:
    """Clean raw order lines into the prepared table (25 columns).

    The steps run in the order the rules define.  The completeness filter only
    reads columns of the duplicate key, so Catalyst moves it below the
    de-duplication aggregate and dropped rows never reach the shuffle.
    """
    lines = raw.select(*LINE_COLUMNS)
    cleaned = (lines.transform(normalize_missing)
               .transform(lambda df: parse_dates(df, strict=strict_dates))
               .transform(drop_duplicate_rows)
               .transform(coerce_sales)
               .transform(drop_incomplete))
    return add_line_calendar(cleaned).select(*PREPARED_COLUMNS)


def clean_sales_table(df: DataFrame, strict_dates: bool = False) -> DataFrame:
    """Clean a table of text columns read from a CSV file (snake_case names).

    The same rules as the extract: missing tokens become null, dates are parsed
    day first, rows equal in every column (dates parsed, sales as raw text) count
    once, sales are parsed, rows without sales or order date are dropped and
    calendar attributes are added.  Columns other than the known ones pass
    through and take part in the de-duplication.
    """
    cleaned = (df
               .transform(lambda d: normalize_missing(d, d.columns))
               .transform(lambda d: parse_dates(d, strict=strict_dates))
               .transform(drop_duplicate_rows)
               .transform(coerce_sales)
               .transform(drop_incomplete))
    return add_line_calendar(cleaned)


def current_lines(raw: DataFrame) -> DataFrame:
    """The latest state of every order line, with the time it was loaded.

    Unlike ``prepare_lines``, a line that was sent again with changed values counts only as it
    was sent last.  Rows without sales or order date replace nothing.  Different states of a line
    loaded at the same latest time all stay.
    """
    # All deliveries of a line meet in one task, where the latest are found and repeats dropped without another shuffle.
    lines = typed_lines(raw).where(F.col("sales").isNotNull() & F.col("order_date").isNotNull())
    lines = lines.repartition(line_partitions(raw), "line_id").withColumn(
        "_latest", F.max("loaded_at").over(Window.partitionBy("line_id")))
    current = lines.where(F.col("loaded_at").eqNullSafe(F.col("_latest"))).select(
        *content_key_columns(), "sales", "loaded_at").distinct()
    return add_line_calendar(current).select(*PREPARED_COLUMNS, "loaded_at")
