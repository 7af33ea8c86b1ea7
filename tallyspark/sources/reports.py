"""The anomaly report file: a single CSV with a fixed header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REPORT_HEADER = ("Order Date", "Sales", "Z_Score", "Anomaly")
REPORT_SCHEMA = "`Order Date` DATE, `Sales` DECIMAL(28,4), `Z_Score` DOUBLE, `Anomaly` BOOLEAN"


def write_anomaly_report(flagged: DataFrame, path: str) -> None:
    """Write the anomalous days, ascending by date, as one headed CSV file.

    The anomalous days are a small set (at most one row per calendar day), so
    they are gathered into one partition to produce a single file.
    """
    rows = (flagged.where(F.col("anomaly"))
            .select(F.col("order_date").alias(REPORT_HEADER[0]),
                    F.col("sales").alias(REPORT_HEADER[1]),
                    F.col("z_score").alias(REPORT_HEADER[2]),
                    F.col("anomaly").alias(REPORT_HEADER[3])))
    (rows.repartition(1).sortWithinPartitions(REPORT_HEADER[0])
     .write.mode("errorifexists").option("header", True).csv(path))


def read_anomaly_report(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.option("header", True).schema(REPORT_SCHEMA).csv(path)
    return df.select(F.col(REPORT_HEADER[0]).alias("order_date"),
                     F.col(REPORT_HEADER[1]).alias("sales"),
                     F.col(REPORT_HEADER[2]).alias("z_score"),
                     F.col(REPORT_HEADER[3]).alias("anomaly"))
