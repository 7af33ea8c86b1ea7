"""Profiling jobs: the prepared table, previews, summaries and data-quality checks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.parsing import MISSING_TOKENS
from tallyspark.operators import profiling as P
from tallyspark.operators.cleaning import LINE_COLUMNS, PREPARED_COLUMNS, PREPARED_TEXT_COLUMNS, current_lines
from tallyspark.operators.summaries import daily_sales
from tallyspark.plans.common import (
    CALENDAR_SQL,
    CONTENT_KEY_SQL,
    TYPED_LINES_SQL,
    clean_lines,
    sql_amount,
    with_clean_lines,
)
from tallyspark.session import scratch_path
from tallyspark.sources.tables import read_order_lines

_ALL = ", ".join(PREPARED_COLUMNS)

# The prepared order lines.
PREPARE_ORDER_LINES_SQL = with_clean_lines(f"SELECT {_ALL} FROM clean_lines")


def prepare_order_lines(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Clean the raw extract, write the clean lines as a Parquet table, return the table.

    Without ``output_path`` the table goes to a fresh folder below the session's
    checkpoint folder.  Later jobs can read the written table instead of
    re-cleaning the raw extract.
    """
    path = output_path or scratch_path(spark, "prepared", f"order_lines-{uuid.uuid4().hex}")
    # Partitioned by order year so later jobs that filter on years read only those folders.
    clean_lines(spark, data_dir).write.mode("errorifexists").partitionBy("year").parquet(path)
    return spark.read.parquet(path).select(*PREPARED_COLUMNS)


# The five earliest clean lines.
HEAD_LINES_SQL = with_clean_lines(f"""
SELECT CAST(row_number() OVER (ORDER BY order_date, line_id, sales, ship_mode NULLS FIRST) AS INTEGER) AS position,
       {_ALL}
FROM clean_lines ORDER BY position LIMIT 5""")


def head_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five earliest clean lines with all prepared columns."""
    order = [F.asc("order_date"), F.asc("line_id"), F.asc("sales"), F.asc_nulls_first("ship_mode")]
    return P.preview_rows(clean_lines(spark, data_dir), order, 5)


def sample_lines(spark: SparkSession, data_dir: str, n: int = 5, seed: int = 42) -> DataFrame:
    """A reproducible random sample of n clean lines, drawn without replacement."""
    return P.sample_rows(clean_lines(spark, data_dir), n, seed)


# Size and date span of the clean lines.
DATASET_OVERVIEW_SQL = with_clean_lines(f"""
SELECT count(*) AS rows, {len(PREPARED_COLUMNS)} AS columns, min(order_date) AS first_date,
       max(order_date) AS last_date FROM clean_lines""")


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts and the order-date span of the clean lines."""
    return P.dataset_overview(clean_lines(spark, data_dir))


_TYPES = {"line_id": "bigint", "order_date": "date", "ship_date": "date", "sales": "decimal(18,4)",
          "year": "int", "month": "int", "quarter": "int", "day": "int", "weekday": "int"}


def _family(t: str) -> str:
    return "datetime" if t == "date" else "categorical" if t == "string" else "numeric"


# Type, family and non-null count of every prepared column.
COLUMN_INFO_SQL = with_clean_lines(" UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", '{_TYPES.get(c, 'string')}' AS data_type, "
    f"'{_family(_TYPES.get(c, 'string'))}' AS family, count({c}) AS non_null FROM clean_lines"
    for c in PREPARED_COLUMNS))


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, type family and non-null count of every prepared column."""
    return P.column_info(clean_lines(spark, data_dir))


def _numeric_sql(label: str, src: str) -> str:
    return f"""SELECT '{label}' AS series, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median,
       quantile_cont(v, 0.75) AS q75, max(v) AS max FROM {src}"""


# Summary statistics of line sales and of daily totals.
DESCRIBE_NUMERIC_SQL = with_clean_lines(
    _numeric_sql("line_sales", "(SELECT CAST(sales AS DOUBLE) AS v FROM clean_lines)")
    + " UNION ALL "
    + _numeric_sql("daily_sales", "(SELECT CAST(sum(sales) AS DOUBLE) AS v FROM clean_lines GROUP BY order_date)"))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of line sales and of daily totals."""
    lines = clean_lines(spark, data_dir)
    return P.numeric_summary(lines, "sales", "line_sales").unionByName(
        P.numeric_summary(daily_sales(lines), "sales", "daily_sales"))


# Count, distinct count and most frequent value of every text column.
DESCRIBE_CATEGORICAL_SQL = with_clean_lines(" UNION ALL ".join(
    f"""SELECT '{c}' AS "column", (SELECT count({c}) FROM clean_lines) AS count,
       (SELECT count(DISTINCT {c}) FROM clean_lines) AS unique,
       (SELECT arg_min(v, (-n, v)) FROM (SELECT {c} AS v, count(*) AS n FROM clean_lines WHERE {c} IS NOT NULL GROUP BY 1)) AS top,
       coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM clean_lines WHERE {c} IS NOT NULL GROUP BY {c})), 0) AS freq"""
    for c in PREPARED_TEXT_COLUMNS))


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, distinct count, most frequent value and its count for every text column."""
    return P.describe_categorical(clean_lines(spark, data_dir), PREPARED_TEXT_COLUMNS)


_RAW_COLUMNS = ("line_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name",
                "segment", "country", "city", "state", "postal_code", "region", "product_id", "category",
                "sub_category", "product_name", "sales", "extract_id", "loaded_at")
_TOKENS = ", ".join("'" + t + "'" for t in MISSING_TOKENS)


def _missing_expr(c: str) -> str:
    if c in ("line_id", "loaded_at"):
        return f"count(*) FILTER (WHERE {c} IS NULL)"
    return f"count(*) FILTER (WHERE {c} IS NULL OR {c} IN ({_TOKENS}))"


# Missing values per raw column.
MISSING_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {_missing_expr(c)} AS missing, "
    f"100.0 * {_missing_expr(c)} / count(*) AS missing_pct FROM order_lines" for c in _RAW_COLUMNS)


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count and share of every column of the raw extract."""
    return P.missing_values(read_order_lines(spark, data_dir))


def _nulled(c: str) -> str:
    if c in ("line_id", "loaded_at"):
        return c
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}"


_NULLED = ", ".join(_nulled(c) for c in _RAW_COLUMNS)
_CONTENT = ", ".join(c for c in _RAW_COLUMNS if c not in ("extract_id", "loaded_at"))

# Rows, exact repeats and repeats ignoring the load columns.
DUPLICATE_COUNT_SQL = f"""
WITH n AS (SELECT {_NULLED} FROM order_lines)
SELECT (SELECT count(*) FROM n) AS rows,
       (SELECT count(*) FROM n) - (SELECT count(*) FROM (SELECT DISTINCT * FROM n)) AS exact_repeats,
       (SELECT count(*) FROM n) - (SELECT count(*) FROM (SELECT DISTINCT {_CONTENT} FROM n)) AS content_repeats"""


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the raw extract, exact repeats and repeats ignoring the load columns."""
    return P.duplicate_count(read_order_lines(spark, data_dir))


# Forty equal-width bins of line sales.
SALES_HISTOGRAM_SQL = with_clean_lines("""
SELECT b.bin, r.lo + b.bin * r.w AS lower, r.lo + (b.bin + 1) * r.w AS upper,
       coalesce(c.lines, 0) AS lines
FROM (SELECT CAST(range AS INTEGER) AS bin FROM range(40)) b
CROSS JOIN rng r
LEFT JOIN (SELECT least(CAST(floor((CAST(sales AS DOUBLE) - lo) / w) AS INTEGER), 39) AS bin, count(*) AS lines
           FROM clean_lines, rng GROUP BY 1) c USING (bin)""",
    "rng0 AS (SELECT min(CAST(sales AS DOUBLE)) AS a, max(CAST(sales AS DOUBLE)) AS z FROM clean_lines)",
    "rng AS (SELECT CASE WHEN a = z THEN a - 0.5 ELSE a END AS lo, "
    "((CASE WHEN a = z THEN z + 0.5 ELSE z END) - (CASE WHEN a = z THEN a - 0.5 ELSE a END)) / 40 AS w FROM rng0)")


def sales_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line sales counted in forty equal-width bins."""
    return P.sales_histogram(clean_lines(spark, data_dir))


_FENCES = ("q AS (SELECT quantile_cont(CAST(sales AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(sales AS DOUBLE), 0.5) AS median, "
           "quantile_cont(CAST(sales AS DOUBLE), 0.75) AS q3 FROM clean_lines)",
           "f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)")

# Quartiles, whiskers and outlier count of line sales.
SALES_BOX_STATS_SQL = with_clean_lines("""
SELECT q1, median, q3, iqr,
       (SELECT min(CAST(sales AS DOUBLE)) FROM clean_lines WHERE CAST(sales AS DOUBLE) >= lf) AS lower_whisker,
       (SELECT max(CAST(sales AS DOUBLE)) FROM clean_lines WHERE CAST(sales AS DOUBLE) <= uf) AS upper_whisker,
       (SELECT count(*) FROM clean_lines WHERE CAST(sales AS DOUBLE) < lf OR CAST(sales AS DOUBLE) > uf) AS outliers
FROM f""", *_FENCES)


def sales_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier count of line sales."""
    return P.sales_box_stats(clean_lines(spark, data_dir))


# Lines beyond the box-plot fences.
SALES_OUTLIERS_SQL = with_clean_lines(f"""
SELECT {_ALL}, CASE WHEN CAST(sales AS DOUBLE) < lf THEN 'low' ELSE 'high' END AS side
FROM clean_lines, f WHERE CAST(sales AS DOUBLE) < lf OR CAST(sales AS DOUBLE) > uf""", *_FENCES)


def sales_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean lines beyond the box-plot fences, with the side they fall on."""
    return P.sales_outliers(clean_lines(spark, data_dir))


def approx_sales_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass approximate quartiles of line sales with the exact line count."""
    return P.approx_quartiles(clean_lines(spark, data_dir))


# Order and ship dates in days since 1970, summarised.
_DATE_FIGURES = ", ".join(
    f"DATE '1970-01-01' + CAST(floor({figure}) AS INTEGER) AS {name}" for name, figure in {
        "mean": "avg(day)", "min": "min(day)", "q25": "quantile_cont(day, 0.25)", "median": "quantile_cont(day, 0.5)",
        "q75": "quantile_cont(day, 0.75)", "max": "max(day)"}.items())
DESCRIBE_DATES_SQL = with_clean_lines(f"""
SELECT "column", count(day) AS count, {_DATE_FIGURES}
FROM (SELECT 'order_date' AS "column", date_diff('day', DATE '1970-01-01', order_date) AS day FROM clean_lines
      UNION ALL SELECT 'ship_date', date_diff('day', DATE '1970-01-01', ship_date) FROM clean_lines) dates
GROUP BY "column\"""")


def describe_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, range and quartiles of order and ship dates."""
    return P.describe_dates(clean_lines(spark, data_dir), ("order_date", "ship_date"))


# The states of every line that were loaded last.
CURRENT_ORDER_LINES_SQL = f"""
WITH typed AS ({TYPED_LINES_SQL}),
states AS (
  SELECT {CONTENT_KEY_SQL}, {sql_amount('sales_text')} AS sales, max(loaded_at) AS loaded_at
  FROM typed WHERE order_date IS NOT NULL AND {sql_amount('sales_text')} IS NOT NULL
  GROUP BY {CONTENT_KEY_SQL})
SELECT {', '.join(LINE_COLUMNS)},
       {CALENDAR_SQL}, loaded_at
FROM states
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY line_id)"""


def current_order_lines(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write every order line in its latest state as a Parquet table, and return the table."""
    path = output_path or scratch_path(spark, "current", f"order_lines-{uuid.uuid4().hex}")
    current_lines(read_order_lines(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
