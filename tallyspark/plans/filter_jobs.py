"""Dashboard filter jobs: offered choices and answers to stored filter requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import filters as FL
from tallyspark.plans.common import clean_lines, with_clean_lines
from tallyspark.sources.tables import read_filter_requests

_DIMS = ("year", "region", "state", "category", "sub_category", "segment")


def _option_sql(d: str) -> str:
    order = "CAST(value AS INTEGER)" if d == "year" else "value"
    return f"""SELECT '{d}' AS dimension, value,
       CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS position
FROM (SELECT DISTINCT CAST({d} AS VARCHAR) AS value FROM clean_lines WHERE {d} IS NOT NULL)"""


# The choices of every filter widget.
FILTER_OPTIONS_SQL = with_clean_lines(" UNION ALL ".join(_option_sql(d) for d in _DIMS))

_KEPT_CTE = """kept AS (
  SELECT r.request_id, l.*
  FROM filter_requests r JOIN clean_lines l ON
    ((r.years IS NULL AND l.year IS NOT NULL) OR coalesce(list_contains(r.years, l.year), false))
    AND ((r.regions IS NULL AND l.region IS NOT NULL) OR coalesce(list_contains(r.regions, l.region), false))
    AND ((r.categories IS NULL AND l.category IS NOT NULL) OR coalesce(list_contains(r.categories, l.category), false))
    AND ((r.segments IS NULL AND l.segment IS NOT NULL) OR coalesce(list_contains(r.segments, l.segment), false))
    AND (r.states IS NULL OR len(r.states) = 0 OR coalesce(list_contains(r.states, l.state), false))
    AND (r.sub_categories IS NULL OR len(r.sub_categories) = 0
         OR coalesce(list_contains(r.sub_categories, l.sub_category), false)))"""

# Kept line count and sales per filter request.
FILTER_REQUEST_SUMMARIES_SQL = with_clean_lines("""
SELECT r.request_id, coalesce(k.records, 0) AS records,
       CAST(coalesce(k.total_sales, 0) AS DECIMAL(28,4)) AS total_sales, coalesce(k.records, 0) = 0 AS no_match
FROM filter_requests r LEFT JOIN (
  SELECT request_id, count(*) AS records, sum(sales) AS total_sales FROM kept GROUP BY request_id) k
USING (request_id)""", _KEPT_CTE)

# Monthly sales of the lines each request keeps.
FILTER_REQUEST_MONTHLY_SQL = with_clean_lines("""
SELECT request_id, year, month, make_date(year, month, 1) AS month_start,
       CAST(sum(sales) AS DECIMAL(28,4)) AS sales
FROM kept GROUP BY request_id, year, month""", _KEPT_CTE)

# Ten best product names among the lines each request keeps.
FILTER_REQUEST_TOP_PRODUCTS_SQL = with_clean_lines("""
SELECT request_id, rank, product_name, sales FROM (
  SELECT request_id, product_name, CAST(sum(sales) AS DECIMAL(28,4)) AS sales,
         CAST(row_number() OVER (PARTITION BY request_id ORDER BY sum(sales) DESC, product_name) AS INTEGER) AS rank
  FROM kept WHERE product_name IS NOT NULL GROUP BY request_id, product_name)
WHERE rank <= 10""", _KEPT_CTE)


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct values every filter widget offers, numbered in ascending order."""
    return FL.filter_options(clean_lines(spark, data_dir))


def filter_request_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept line count, summed sales and a no-match flag for every stored filter request."""
    return FL.request_summaries(clean_lines(spark, data_dir), read_filter_requests(spark, data_dir))


def filter_request_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales of the lines every stored filter request keeps."""
    return FL.request_monthly(clean_lines(spark, data_dir), read_filter_requests(spark, data_dir))


def filter_request_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best product names among the lines every stored filter request keeps."""
    return FL.request_top_products(clean_lines(spark, data_dir), read_filter_requests(spark, data_dir))


# Yearly sales of the lines each request keeps.
FILTER_REQUEST_YEARLY_SQL = with_clean_lines("""
SELECT request_id, year, CAST(sum(sales) AS DECIMAL(28,4)) AS sales FROM kept GROUP BY request_id, year""",
                                             _KEPT_CTE)

# Sales by category and by region among the lines each request keeps.
FILTER_REQUEST_BREAKDOWN_SQL = with_clean_lines(" UNION ALL ".join(f"""
SELECT request_id, '{d}' AS dimension, {d} AS value, CAST(sum(sales) AS DECIMAL(28,4)) AS sales,
       CAST(row_number() OVER (PARTITION BY request_id ORDER BY sum(sales) DESC, {d}) AS INTEGER) AS rank
FROM kept WHERE {d} IS NOT NULL GROUP BY request_id, {d}""" for d in ("category", "region")), _KEPT_CTE)

# Ten best customer names among the lines each request keeps.
FILTER_REQUEST_TOP_CUSTOMERS_SQL = with_clean_lines("""
SELECT request_id, rank, customer_name, sales FROM (
  SELECT request_id, customer_name, CAST(sum(sales) AS DECIMAL(28,4)) AS sales,
         CAST(row_number() OVER (PARTITION BY request_id ORDER BY sum(sales) DESC, customer_name) AS INTEGER) AS rank
  FROM kept WHERE customer_name IS NOT NULL GROUP BY request_id, customer_name)
WHERE rank <= 10""", _KEPT_CTE)


def filter_request_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly trend of the lines each request keeps, as the analytics page charts it."""
    return FL.request_yearly(clean_lines(spark, data_dir), read_filter_requests(spark, data_dir))


def filter_request_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category and region sales of the lines each request keeps, ranked, as the page's bar charts."""
    return FL.request_breakdown(clean_lines(spark, data_dir), read_filter_requests(spark, data_dir))


def filter_request_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best customer names among the lines each request keeps."""
    return FL.request_top_customers(clean_lines(spark, data_dir), read_filter_requests(spark, data_dir))
