"""Z-score anomalies of daily sales series.

A series is the daily sales of one key (or of the whole company when no key is
given).  Statistics are a grouped aggregate per series joined back on the key,
so each series is scored independently and in parallel; a keyed run equals
separate runs per series.  The statistics table has one row per series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.ranking import top_n

_ONE = "_series"


def sales_zscores(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``z_score`` = (sales - series mean) / series population std.

    Null when the deviation is 0 (a constant series).
    """
    keys = list(keys)
    join_keys = keys or [_ONE]
    src = daily if keys else daily.withColumn(_ONE, F.lit(0))
    stats = (src.groupBy(*join_keys)
             .agg(F.avg(F.col("sales").cast("double")).alias("_mean"),
                  F.stddev_pop(F.col("sales").cast("double")).alias("_std")))
    scored = src.join(F.broadcast(stats) if not keys else stats, join_keys)
    z = F.when(F.col("_std") > 0,
               (F.col("sales").cast("double") - F.col("_mean")) / F.col("_std"))
    out = scored.withColumn("z_score", z).drop("_mean", "_std")
    return out.drop(_ONE) if not keys else out


def flag_anomalies(scored: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Add ``anomaly`` (|z| > threshold, false when z is null) and ``direction``."""
    z = F.col("z_score")
    return scored.withColumns({
        "anomaly": F.coalesce(F.abs(z) > threshold, F.lit(False)),
        "direction": F.when(z > threshold, F.lit("high")).when(z < -threshold, F.lit("low")),
    })


def detect_anomalies(daily: DataFrame, threshold: float = 3.0, keys: Sequence[str] = ()) -> DataFrame:
    """Every day of the series with its z-score, anomaly flag and direction."""
    return flag_anomalies(sales_zscores(daily, keys), threshold)


def anomaly_summary(flagged: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Days analysed, anomalies and their share in percent, per series."""
    return (flagged.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("days"),
                 F.count_if(F.col("anomaly")).alias("anomalies"))
            .withColumn("anomaly_pct",
                        F.try_divide(F.col("anomalies") * 100.0, F.col("days").cast("double"))))


def top_anomalies(flagged: DataFrame, n: int = 20) -> DataFrame:
    """The n anomalous days with the largest sales (not the largest z)."""
    return top_n(flagged.where(F.col("anomaly")),
                 [F.desc("sales"), F.asc("order_date")], n)
