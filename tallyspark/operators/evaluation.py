"""Hold-out evaluation of forecasts.

Predictions are long tables ``(keys..., model, order_date, actual, predicted)``
so any number of models and series are scored by one grouped aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.ranking import rank_all


def predictions_from_columns(df: DataFrame, prediction_cols: Sequence[str], keys: Sequence[str] = (),
                             actual_col: str = "sales") -> DataFrame:
    """Use existing columns as forecasts: one long row per (row, column)."""
    entries = [F.struct(F.lit(c).alias("model"), F.col(c).cast("double").alias("predicted"))
               for c in prediction_cols]
    return df.select(*keys, "order_date", F.col(actual_col).cast("double").alias("actual"),
                     F.explode(F.array(*entries)).alias("e")).select(
        *keys, "e.model", "order_date", "actual", "e.predicted")


def forecast_metrics(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """n_test, date range, MAE, RMSE and R-squared per (series, model).

    R-squared is 1 - SSE / SST with SST around the hold-out mean; when SST is 0
    it is 1 for a perfect forecast and 0 otherwise.
    """
    e = F.col("actual") - F.col("predicted")
    agg = predictions.groupBy(*keys, "model").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.min("order_date").alias("first_date"), F.max("order_date").alias("last_date"),
        F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"),
        F.sum(e * e).alias("_sse"), (F.var_pop("actual") * F.count(F.lit(1))).alias("_sst"))
    r2 = (F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst"))
          .when(F.col("_sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
    return agg.withColumn("r2", r2).drop("_sse", "_sst")


def compare_models(metrics: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Rank models by RMSE (ties by model name) within each series; flag the best."""
    ranked = rank_all(metrics, [F.asc("rmse"), F.asc("model")], partition_by=list(keys) or None)
    return ranked.withColumn("is_best", F.col("rank") == 1)


def pair_by_position(actuals: DataFrame, forecast: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Pair the k-th actual with the k-th forecast day of the same series.

    ``actuals`` has (keys, order_date, actual); ``forecast`` has (keys,
    forecast_date, predicted).  Dates drift apart after a gap in the actuals,
    which is how a day-by-day forecast is scored against observed days only.
    """
    w_a = Window.partitionBy(*keys).orderBy("order_date") if keys else Window.orderBy("order_date")
    w_f = Window.partitionBy(*keys).orderBy("forecast_date") if keys else Window.orderBy("forecast_date")
    a = actuals.withColumn("position", F.row_number().over(w_a).cast("int"))
    f = forecast.withColumn("position", F.row_number().over(w_f).cast("int"))
    return a.join(f, [*keys, "position"]).select(
        *keys, "position", "order_date", "forecast_date", "actual", "predicted")


def pair_by_date(actuals: DataFrame, forecast: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Pair every actual with the forecast for the same day of the same series.

    Takes and returns what ``pair_by_position`` does.  Days that only one side has are left out,
    so gaps in the actuals do not shift the forecast.
    """
    forecast = forecast.withColumn("order_date", F.col("forecast_date"))
    position = Window.partitionBy(*keys).orderBy("order_date")
    return actuals.join(forecast, [*keys, "order_date"]).withColumn("position", F.row_number().over(position).cast("int")).select(
        *keys, "position", "order_date", "forecast_date", "actual", "predicted")
