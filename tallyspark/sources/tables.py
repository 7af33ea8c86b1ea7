"""Readers for the Parquet tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers only declare the scan; column pruning and filter pushdown are left to
Catalyst, so a job that needs three columns reads three columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_LINES = "order_lines"
UPLOADS = "uploads"
FILTER_REQUESTS = "filter_requests"
ADVICE_RULES = "advice_rules"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw order-line extract: every business field as exported text."""
    return read_table(spark, data_dir, ORDER_LINES)


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, UPLOADS)


def read_filter_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FILTER_REQUESTS)


def read_advice_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ADVICE_RULES)
