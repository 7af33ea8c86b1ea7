"""Z-score anomaly jobs over company-wide and per-series daily sales."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import anomalies as A
from tallyspark.operators.summaries import daily_sales
from tallyspark.plans.common import clean_lines, with_clean_lines
from tallyspark.session import scratch_path
from tallyspark.sources.reports import read_anomaly_report, write_anomaly_report

_DAILY_CTES = (
    "daily AS (SELECT order_date, CAST(sum(sales) AS DECIMAL(28,4)) AS sales FROM clean_lines GROUP BY order_date)",
    "stats AS (SELECT avg(CAST(sales AS DOUBLE)) AS m, stddev_pop(CAST(sales AS DOUBLE)) AS s FROM daily)",
    "scored AS (SELECT order_date, sales, CASE WHEN s > 0 THEN (CAST(sales AS DOUBLE) - m) / s END AS z_score FROM daily, stats)",
    "flagged AS (SELECT *, coalesce(abs(z_score) > 3, false) AS anomaly, "
    "CASE WHEN z_score > 3 THEN 'high' WHEN z_score < -3 THEN 'low' END AS direction FROM scored)",
)

# Z-score of every day's company-wide sales.
SALES_ZSCORES_SQL = with_clean_lines("SELECT order_date, sales, z_score FROM scored", *_DAILY_CTES)
# Every day with its anomaly flag and direction.
DETECT_ANOMALIES_SQL = with_clean_lines(
    "SELECT order_date, sales, z_score, anomaly, direction FROM flagged", *_DAILY_CTES)
# Days analysed and anomalies found.
ANOMALY_SUMMARY_SQL = with_clean_lines("""
SELECT count(*) AS days, count(*) FILTER (WHERE anomaly) AS anomalies,
       100.0 * count(*) FILTER (WHERE anomaly) / count(*) AS anomaly_pct FROM flagged""", *_DAILY_CTES)
# The twenty anomalous days with the largest sales.
TOP_ANOMALIES_SQL = with_clean_lines("""
SELECT CAST(row_number() OVER (ORDER BY sales DESC, order_date) AS INTEGER) AS rank,
       order_date, sales, z_score
FROM flagged WHERE anomaly ORDER BY rank LIMIT 20""", *_DAILY_CTES)
# The anomalous days as written to the report file.
ANOMALY_REPORT_SQL = with_clean_lines(
    "SELECT order_date, sales, z_score, anomaly FROM flagged WHERE anomaly", *_DAILY_CTES)

# Per region and category series z-scores and flags.
ANOMALIES_BY_REGION_CATEGORY_SQL = with_clean_lines("""
SELECT region, category, order_date, sales, z_score, coalesce(abs(z_score) > 3, false) AS anomaly
FROM (
  SELECT d.region, d.category, d.order_date, d.sales,
         CASE WHEN s.s > 0 THEN (CAST(d.sales AS DOUBLE) - s.m) / s.s END AS z_score
  FROM daily d JOIN stats s USING (region, category))""",
    "daily AS (SELECT region, category, order_date, CAST(sum(sales) AS DECIMAL(28,4)) AS sales "
    "FROM clean_lines WHERE region IS NOT NULL AND category IS NOT NULL GROUP BY region, category, order_date)",
    "stats AS (SELECT region, category, avg(CAST(sales AS DOUBLE)) AS m, "
    "stddev_pop(CAST(sales AS DOUBLE)) AS s FROM daily GROUP BY region, category)")


def _flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.detect_anomalies(daily_sales(clean_lines(spark, data_dir)))


def sales_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order day's company-wide sales with its z-score against all observed days."""
    return A.sales_zscores(daily_sales(clean_lines(spark, data_dir)))


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order day with its z-score, whether it is anomalous (|z| > 3) and on which side."""
    return _flagged(spark, data_dir).select("order_date", "sales", "z_score", "anomaly", "direction")


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days analysed, anomalous days and their share in percent."""
    return A.anomaly_summary(_flagged(spark, data_dir))


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty anomalous days with the largest sales, ranked."""
    return A.top_anomalies(_flagged(spark, data_dir)).select("rank", "order_date", "sales", "z_score")


def anomaly_report(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Write the anomaly report CSV and return its rows as read back from the file.

    Without ``report_path`` the file goes to a fresh folder below the session's
    checkpoint folder.
    """
    path = report_path or scratch_path(spark, "reports", f"anomaly_report-{uuid.uuid4().hex}")
    write_anomaly_report(_flagged(spark, data_dir), path)
    return read_anomaly_report(spark, path)


def anomalies_by_region_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-score anomalies scored separately within every region and category series."""
    keys = ("region", "category")
    daily = daily_sales(clean_lines(spark, data_dir), keys=keys)
    return A.detect_anomalies(daily, keys=keys).select(
        "region", "category", "order_date", "sales", "z_score", "anomaly")
