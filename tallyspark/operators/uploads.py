"""Cleaning and validation of uploaded order-line files.

Uploaded records are cleaned with the same rules as the nightly extract:
missing tokens become null, dates are parsed day first, records equal in every
column (dates parsed, sales as raw text) count once *within a file*, sales are
parsed and records without sales or order date are dropped.  Files whose header
lacks Order Date or Sales are rejected as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.calendar import line_calendar_columns
from tallyspark.functions.parsing import null_if_missing, parse_amount, parse_day_first_date
from tallyspark.operators.ranking import rank_all
from tallyspark.operators.summaries import mean_sales, stack_dimensions, sum_sales
from tallyspark.sources.uploads import (
    REQUIRED_COLUMNS,
    UPLOAD_COLUMNS,
    upload_fields,
    upload_files,
    upload_records,
)

UPLOAD_LINE_COLUMNS = (
    "upload_id", "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
    "customer_name", "segment", "country", "city", "state", "postal_code", "region", "product_id",
    "category", "sub_category", "product_name", "sales", "year", "month", "quarter", "day", "weekday",
    "month_name", "day_name", "quantity", "discount", "profit",
)
_DATES = ("order_date", "ship_date")


def _accepted(files: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for c in REQUIRED_COLUMNS:
        cond = cond & (F.col(f"_pos_{c}") > 0)
    return files.where(cond)


def typed_upload_records(records: DataFrame) -> DataFrame:
    """Missing tokens nulled and dates parsed; sales kept as raw text."""
    cols = [F.col("upload_id")]
    for c in UPLOAD_COLUMNS:
        if c in _DATES:
            cols.append(parse_day_first_date(null_if_missing(c)).alias(c))
        elif c == "sales":
            cols.append(null_if_missing(c).alias("sales_text"))
        else:
            cols.append(null_if_missing(c).alias(c))
    return records.select(*cols, F.transform("others", null_if_missing).alias("others"))


def distinct_upload_records(uploads: DataFrame) -> DataFrame:
    """Distinct typed records of the accepted files, with parsed sales."""
    typed = typed_upload_records(upload_records(_accepted(upload_files(uploads))))
    return typed.distinct().withColumn("sales", parse_amount("sales_text"))


def ingest_uploads(uploads: DataFrame) -> DataFrame:
    """Clean order lines of every accepted uploaded file."""
    kept = distinct_upload_records(uploads).where(
        F.col("sales").isNotNull() & F.col("order_date").isNotNull())
    return kept.withColumns(line_calendar_columns("order_date")).select(*UPLOAD_LINE_COLUMNS)


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Per file: header width, missing required columns, acceptance and record counts."""
    files = upload_files(uploads)
    missing = F.filter(F.array(*[F.lit(c) for c in sorted(REQUIRED_COLUMNS)]),
                       lambda c: ~F.array_contains(F.col("header"), c))
    summary = files.select("upload_id", "file_name", F.size("header").cast("bigint").alias("columns"),
                           missing.alias("missing_required"), F.size("data").cast("bigint").alias("records"))
    per_file = (distinct_upload_records(uploads).groupBy("upload_id")
                .agg(F.count(F.lit(1)).alias("_distinct"),
                     F.count_if(F.col("sales").isNotNull() & F.col("order_date").isNotNull()).alias("_kept")))
    out = summary.join(per_file, "upload_id", "left")
    accepted = F.size("missing_required") == 0
    return out.select(
        "upload_id", "file_name", "columns", "missing_required", accepted.alias("accepted"), "records",
        F.when(accepted, F.col("records") - F.coalesce("_distinct", F.lit(0))).otherwise(F.lit(0))
        .cast("bigint").alias("repeats"),
        F.when(accepted, F.coalesce("_kept", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("kept"))


def upload_missing_columns(uploads: DataFrame) -> DataFrame:
    """Per file, the header fields with missing values, worst first; ties by position.

    Records are taken as they are: repeats count, and a file need not be accepted.  A value is
    missing if it is a missing token or if its record is too short to hold it.
    """
    missing = F.col("value").isNull() | null_if_missing("value").isNull()
    counts = upload_fields(upload_files(uploads)).groupBy("upload_id", "position", "column").agg(
        F.count_if(missing).alias("missing"), F.count(F.lit(1)).alias("_records"))
    counts = counts.where("missing > 0").withColumn("missing_pct", 100.0 * F.col("missing") / F.col("_records"))
    return rank_all(counts, [F.desc("missing"), F.asc("position")], partition_by=["upload_id"]).select(
        "upload_id", "position", "column", "missing", "missing_pct", "rank")


def upload_summaries(uploads: DataFrame) -> DataFrame:
    """Headline figures of every accepted file, also if none of its records is usable.

    Where a file lacks a column, orders are its rows, products its distinct product names,
    customers are null and the best region, category and segment are ``N/A``.
    """
    lines = ingest_uploads(uploads)
    keys = ("order_id", "customer_id", "product_id", "product_name")
    figures = lines.groupBy("upload_id").agg(
        sum_sales().alias("total_sales"), mean_sales().alias("avg_sale"), F.count(F.lit(1)).alias("_rows"),
        *[F.count_distinct(c).alias(f"_n_{c}") for c in keys])
    dims = ("region", "category", "segment")
    totals = stack_dimensions(lines, dims, ("upload_id", "sales")).groupBy("upload_id", "dimension", "value").agg(
        sum_sales().alias("total"))
    order = F.struct((-F.col("total")).alias("k"), F.col("value"))
    leaders = totals.groupBy("upload_id").agg(
        *[F.min_by("value", F.when(F.col("dimension") == d, order)).alias(f"_best_{d}") for d in dims])

    def has(column: str) -> Column:
        return F.col(f"_pos_{column}") > 0

    def number(column: str) -> Column:
        return F.coalesce(column, F.lit(0)).cast("bigint")

    files = _accepted(upload_files(uploads)).select("upload_id", *[f"_pos_{c}" for c in (*keys, *dims)])
    return files.join(figures, "upload_id", "left").join(leaders, "upload_id", "left").select(
        "upload_id", F.coalesce("total_sales", F.lit(0)).cast("decimal(28,4)").alias("total_sales"), "avg_sale",
        F.when(has("order_id"), number("_n_order_id")).otherwise(number("_rows")).alias("orders"),
        F.when(has("customer_id"), number("_n_customer_id")).alias("customers"),
        F.when(has("product_id"), number("_n_product_id"))
        .when(has("product_name"), number("_n_product_name")).alias("products"),
        *[F.when(has(d), F.col(f"_best_{d}")).otherwise("N/A").alias(f"best_{d}") for d in dims])


def upload_charts(uploads: DataFrame, largest: int = 10) -> DataFrame:
    """The figures of six charts for every file: sales by month, year, category, region, product and customer.

    Like a page on which every region, category and segment is ticked, lines that lack one of
    these are left out, unless no line of the file has it.  Products and customers are the
    ``largest`` by sales.  Columns: upload_id, chart, position, label, sales.
    """
    lines = ingest_uploads(uploads)
    widgets = ("region", "category", "segment")
    used = lines.groupBy("upload_id").agg(*[(F.count(c) > 0).alias(f"_uses_{c}") for c in widgets])
    lines = lines.join(used, "upload_id")
    for c in widgets:
        lines = lines.where(F.col(c).isNotNull() | ~F.col(f"_uses_{c}"))
    lines = lines.select("upload_id", "sales", F.date_format("order_date", "yyyy-MM").alias("month"), F.date_format("order_date", "yyyy").alias("year"),
                         "category", "region", F.col("product_name").alias("product"), F.col("customer_name").alias("customer"))
    charts = ("month", "year", "category", "region", "product", "customer")
    sums = stack_dimensions(lines, charts, ("upload_id", "sales")).groupBy(
        "upload_id", F.col("dimension").alias("chart"), F.col("value").alias("label")).agg(sum_sales().alias("sales"))
    by_sales = F.when(~F.col("chart").isin("month", "year"), F.col("sales"))
    ranked = rank_all(sums, [by_sales.desc(), F.asc("label")], "position", ["upload_id", "chart"])
    return ranked.where(~F.col("chart").isin("product", "customer") | (F.col("position") <= largest)).select(
        "upload_id", "chart", "position", "label", "sales")
