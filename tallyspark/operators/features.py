"""Time-series features of daily sales series.

A series is the daily sales of one key (``keys``) or of the whole company
(no key).  All windows are ``partitionBy(*keys).orderBy("order_date")`` over the
*daily aggregate*, never over order lines: one series has at most one row per
calendar day, so the rows a window task holds are bounded by the length of the
date range, not by the data volume.  With keys every series is processed in
parallel and windows never cross series.

Lags and rolling means count *rows* of the sparse series (days with sales);
``gap_aware_lags`` counts calendar days over the zero-filled series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.calendar import forecast_calendar_columns

LAGS = (1, 7, 30)
ROLLING_WINDOWS = (7, 30)
# The thirteen predictors of the forecasting table, in order.
PREDICTORS = ("year", "month", "quarter", "week", "day", "day_of_week", "day_of_year", "is_weekend",
              "lag_1", "lag_7", "lag_30", "rolling_7", "rolling_30")
TRAIN_FRACTION = 0.8
MIN_FEATURE_ROWS = 40


def series_window(keys: Sequence[str] = ()) -> Window:
    return Window.partitionBy(*keys).orderBy("order_date") if keys else Window.orderBy("order_date")


def one_task_each(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` dealt over tasks by key, for work that takes long for each key.

    Adaptive execution would put small keys together into one task, as it only sees their size.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def lag_columns(lags: Sequence[int] = LAGS, keys: Sequence[str] = (), suffix: str = "") -> dict:
    w = series_window(keys)
    return {f"lag_{k}{suffix}": F.lag(F.col("sales").cast("double"), k).over(w) for k in lags}


def rolling_columns(windows: Sequence[int] = ROLLING_WINDOWS, include_current: bool = True,
                    keys: Sequence[str] = ()) -> dict:
    """Trailing means over k rows; null until k rows are available."""
    out = {}
    for k in windows:
        frame = series_window(keys).rowsBetween(1 - k, 0) if include_current else \
            series_window(keys).rowsBetween(-k, -1)
        v = F.col("sales").cast("double")
        out[f"rolling_{k}"] = F.when(F.count(v).over(frame) == k, F.avg(v).over(frame))
    return out


def lag_features(daily: DataFrame, lags: Sequence[int] = LAGS, keys: Sequence[str] = ()) -> DataFrame:
    """Sales 1, 7 and 30 rows (observed days) earlier."""
    return daily.withColumns(lag_columns(lags, keys))


def rolling_features(daily: DataFrame, windows: Sequence[int] = ROLLING_WINDOWS,
                     include_current: bool = True, keys: Sequence[str] = ()) -> DataFrame:
    """Trailing row means, with (default) or without the current row."""
    return daily.withColumns(rolling_columns(windows, include_current, keys))


def fill_missing_days(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Every calendar day from each series' first to last sale; gaps get sales 0.

    The calendar is generated per series from its first and last date and
    equi-joined back to the series on (keys, order_date).
    """
    keys = list(keys)
    spans = daily.groupBy(*keys).agg(F.min("order_date").alias("_a"), F.max("order_date").alias("_b"))
    calendar = spans.select(*keys, F.explode(F.sequence("_a", "_b")).alias("order_date"))
    joined = calendar.join(daily.select(*keys, "order_date", F.col("sales").alias("_s")),
                           [*keys, "order_date"], "left")
    return joined.select(*keys, "order_date",
                         F.coalesce("_s", F.lit(0).cast("decimal(28,4)")).cast("decimal(28,4)").alias("sales"),
                         F.col("_s").isNull().alias("filled"))


def gap_aware_lags(dense: DataFrame, lags: Sequence[int] = LAGS, keys: Sequence[str] = ()) -> DataFrame:
    """Sales exactly k calendar days earlier over a zero-filled (dense) series."""
    return dense.withColumns(lag_columns(lags, keys, suffix="_day"))


def forecast_features(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Calendar parts, row lags and rolling means; rows with a null dropped.

    Drops the first 30 rows of every series (the warm-up of lag_30).
    """
    keys = list(keys)
    cols = {**forecast_calendar_columns("order_date"), **lag_columns(LAGS, keys),
            **rolling_columns(ROLLING_WINDOWS, True, keys)}
    out = daily.select(*keys, "order_date", "sales").withColumns(cols)
    return out.dropna(subset=list(PREDICTORS)).select(*keys, "order_date", "sales", *PREDICTORS)


def chronological_split(df: DataFrame, train_fraction: float = TRAIN_FRACTION,
                        keys: Sequence[str] = ()) -> DataFrame:
    """Add ``position`` (1..n by date) and ``split``: the first floor(f*n) rows train."""
    w = series_window(keys)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys)) if keys else F.count(F.lit(1)).over(Window.partitionBy())
    return (df.withColumn("position", F.row_number().over(w).cast("int"))
            .withColumn("_n", n)
            .withColumn("split", F.when(F.col("position") <= F.floor(F.col("_n") * train_fraction),
                                        F.lit("train")).otherwise(F.lit("test")))
            .drop("_n"))


def feature_row_counts(features: DataFrame, series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Feature rows per series (0 for series without any) and the trainable flag."""
    counts = features.groupBy(*keys).agg(F.count(F.lit(1)).alias("feature_rows"))
    return (series.join(counts, list(keys), "left")
            .withColumn("feature_rows", F.coalesce("feature_rows", F.lit(0)).cast("bigint"))
            .withColumn("trainable", F.col("feature_rows") >= MIN_FEATURE_ROWS))


def future_dates(daily: DataFrame, train_fraction: float = TRAIN_FRACTION,
                 keys: Sequence[str] = ()) -> DataFrame:
    """Training dates plus as many following calendar days as there are test rows."""
    keys = list(keys)
    split = chronological_split(daily.select(*keys, "order_date"), train_fraction, keys)
    history = split.where(F.col("split") == "train").select(
        *keys, F.col("order_date").alias("ds"), F.lit(False).alias("is_future"))
    span = split.groupBy(*keys).agg(
        F.max(F.when(F.col("split") == "train", F.col("order_date"))).alias("_last"),
        F.count_if(F.col("split") == "test").alias("_h"))
    future = (span.where((F.col("_h") > 0) & F.col("_last").isNotNull())
              .select(*keys, F.explode(F.sequence(F.date_add("_last", 1),
                                                  F.date_add("_last", F.col("_h").cast("int")))).alias("ds"))
              .withColumn("is_future", F.lit(True)))
    return history.unionByName(future)
