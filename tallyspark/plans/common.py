"""Pieces shared by the named jobs, including the SQL form of the cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.functions.parsing import MISSING_TOKENS
from tallyspark.operators.cleaning import TEXT_COLUMNS
from tallyspark.operators.line_table import kept_clean_lines
from tallyspark.sources.tables import ORDER_LINES, table_path


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared order lines of a data folder, cleaned once for each state of its files."""
    return kept_clean_lines(spark, table_path(data_dir, ORDER_LINES))


def _sql_text_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _sql_null_if_missing(col: str) -> str:
    return f"CASE WHEN {col} IN ({_sql_text_list(MISSING_TOKENS)}) THEN NULL ELSE {col} END"


def _sql_date(col: str) -> str:
    t = f"trim({_sql_null_if_missing(col)})"
    return (f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({t}, '%d/%m/%Y') AS DATE) "
            f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END")


def sql_amount(expr: str) -> str:
    """SQL form of the amount parse: trimmed plain amounts as DECIMAL(18,4), anything else null."""
    return (f"CASE WHEN regexp_full_match(trim({expr}), '-?[0-9]+([.][0-9]{{0,4}})?') "
            f"THEN TRY_CAST(trim({expr}) AS DECIMAL(18,4)) END")


_TYPED_SELECT = ",\n    ".join(
    ["line_id"]
    + [f"{_sql_null_if_missing(c)} AS {c}" for c in TEXT_COLUMNS]
    + [f"{_sql_date(c)} AS {c}" for c in ("order_date", "ship_date")]
    + [f"{_sql_null_if_missing('sales')} AS sales_text",
       "extract_id", "loaded_at"]
)

# Delivered rows with missing tokens nulled and dates parsed (DuckDB dialect).
TYPED_LINES_SQL = f"SELECT\n    {_TYPED_SELECT}\nFROM order_lines"

CONTENT_KEY_SQL = ", ".join(["line_id", *TEXT_COLUMNS, "order_date", "ship_date", "sales_text"])

# The calendar attributes of order_date.
CALENDAR_SQL = """CAST(year(order_date) AS INTEGER) AS year,
       CAST(month(order_date) AS INTEGER) AS month,
       CAST(quarter(order_date) AS INTEGER) AS quarter,
       CAST(day(order_date) AS INTEGER) AS day,
       CAST(isodow(order_date) - 1 AS INTEGER) AS weekday,
       strftime(order_date, '%b') AS month_name,
       strftime(order_date, '%A') AS day_name"""

# The prepared order lines in SQL (DuckDB dialect), used as a common table
# expression named clean_lines by the SQL statements of the jobs' results.
CLEAN_LINES_SQL = f"""
SELECT line_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name,
       segment, country, city, state, postal_code, region, product_id, category,
       sub_category, product_name, sales,
       {CALENDAR_SQL}
FROM (
    SELECT DISTINCT {CONTENT_KEY_SQL}, {sql_amount('sales_text')} AS sales
    FROM ({TYPED_LINES_SQL}) typed
) deduped
WHERE sales IS NOT NULL AND order_date IS NOT NULL
"""


def with_clean_lines(body: str, *ctes: str) -> str:
    """Prefix a query with the clean_lines (and any further) CTEs."""
    parts = [f"clean_lines AS ({CLEAN_LINES_SQL})", *ctes]
    return "WITH " + ",\n".join(parts) + "\n" + body
