"""Jobs over the uploaded CSV files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import uploads as U
from tallyspark.session import scratch_path
from tallyspark.sources.tables import read_uploads


def ingest_upload_files(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Parse and clean every uploaded file, write the lines as a Parquet table, return it."""
    path = output_path or scratch_path(spark, "uploads", f"upload_lines-{uuid.uuid4().hex}")
    U.ingest_uploads(read_uploads(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def validate_upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded file: header width, missing required columns, acceptance and record counts."""
    return U.validate_uploads(read_uploads(spark, data_dir))


def upload_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded file, the columns that have missing values, worst first."""
    return U.upload_missing_columns(read_uploads(spark, data_dir))


def upload_executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of every accepted uploaded file."""
    return U.upload_summaries(read_uploads(spark, data_dir))


def upload_sales_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six charts of the analytics page for every accepted uploaded file."""
    return U.upload_charts(read_uploads(spark, data_dir))
