"""Backtests: models forecast past quarters from the days before them alone.

A forecast for stocking is made without any sale of the quarter ahead, so a hold-out that
shows a model yesterday's sales flatters it.  Here every model is fitted anew for every
quarter, and where a predictor needs sales from within the quarter, the model's own
predictions stand in.  Quarters, models and series are forecast side by side.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.calendar import forecast_calendar_columns
from tallyspark.operators import arima, series_models
from tallyspark.operators import regressors as R
from tallyspark.operators import trees as T
from tallyspark.operators.features import LAGS, PREDICTORS, ROLLING_WINDOWS, one_task_each
from tallyspark.operators.summaries import SALES_SUM_TYPE

# The grouped forecasts run in Python workers; ship this module's code with the functions.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Months of history before the first quarter that is forecast.
HISTORY_MONTHS = 24
CALENDAR = PREDICTORS[:-len(LAGS + ROLLING_WINDOWS)]


def _sales_predictors(sales: np.ndarray, at: int) -> list[float]:
    """Lags and rolling means of a day from the days before it."""
    return [*(sales[at - lag] for lag in LAGS), *(sales[at - days:at].mean() for days in ROLLING_WINDOWS)]


def _regression(fit: Callable[[np.ndarray, np.ndarray], Callable]) -> Callable:
    """A forecaster that goes forward day by day, each prediction being a past sale for the next."""
    def forecast(calendar: np.ndarray, sales: np.ndarray) -> np.ndarray:
        known, warm_up = len(sales), max(*LAGS, *ROLLING_WINDOWS)
        past = np.array([_sales_predictors(sales, at) for at in range(warm_up, known)])
        predict = fit(np.column_stack([calendar[warm_up:known], past]), sales[warm_up:])
        sales = np.r_[sales, np.zeros(len(calendar) - known)]
        for at in range(known, len(sales)):
            sales[at] = predict(np.r_[calendar[at], _sales_predictors(sales, at)][None])[0]
        return sales[known:]
    return forecast


def _forest(x: np.ndarray, y: np.ndarray, trees: int = 300, depth: int = 12, seed: int = 42) -> Callable:
    model = T.fit_forest(x, y, [seed * 1_000_003 + k for k in range(trees)], depth)
    return lambda rows: model.predict(rows) / trees


def _sarima(calendar: np.ndarray, sales: np.ndarray) -> np.ndarray | None:
    return arima.forecast([sales], [len(calendar) - len(sales)])[0]


def _last_week(calendar: np.ndarray, sales: np.ndarray) -> np.ndarray:
    return np.resize(sales[-7:], len(calendar) - len(sales))


#: Each takes the calendar predictors of all days and the sales of the first, and returns the rest.
FORECASTERS = {
    "linear_regression": _regression(R.least_squares),
    "random_forest": _regression(_forest),
    "boosted_trees": _regression(lambda x, y: T.fit_boosted(x, y).predict),
    "sarima": _sarima,
    "last_week": _last_week,
}
ADDITIVE = "additive"
MODELS = (*FORECASTERS, ADDITIVE)


def quarter_histories(dense: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The days up to the end of each quarter to forecast: keys, quarter_start, order_date, sales.

    ``dense`` has every calendar day of a series.  Sales are null within the quarter.  Quarters
    are those that lie whole in the series and begin at least two years after its first day.
    """
    series = Window.partitionBy(*keys)
    first = F.add_months(F.min("order_date").over(series), HISTORY_MONTHS)
    earliest = F.trunc(F.add_months(F.date_sub(first, 1), 3), "quarter")
    latest = F.trunc(F.add_months(F.date_add(F.max("order_date").over(series), 1), -3), "quarter")
    days = dense.select(*keys, "order_date", F.col("sales").cast("double").alias("sales"),
                        F.greatest(earliest, F.trunc("order_date", "quarter")).alias("_from"), latest.alias("_to"))
    days = days.where(F.col("_from") <= F.col("_to")).withColumn(
        "quarter_start", F.explode(F.sequence("_from", "_to", F.expr("INTERVAL 3 MONTH"))))
    return days.select(*keys, "quarter_start", "order_date", F.when(F.col("order_date") < F.col("quarter_start"), F.col("sales")).alias("sales"))


def blind_forecasts(dense: DataFrame, keys: Sequence[str] = (), models: Sequence[str] = MODELS) -> DataFrame:
    """Forecasts of every day of past quarters: keys, quarter_start, model, order_date, predicted."""
    columns = [*keys, "quarter_start", "model", "order_date", "predicted"]
    histories = quarter_histories(dense, keys)

    def forecast(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("order_date", ignore_index=True)
        ahead = rows["sales"].isna()
        predicted = FORECASTERS[rows["model"].iloc[0]](rows[list(CALENDAR)].to_numpy(float), rows["sales"][~ahead].to_numpy(float))
        return rows[ahead].assign(predicted=predicted)[columns]

    group = [*keys, "quarter_start", "model"]
    schema = "".join(f"`{k}` {dense.schema[k].dataType.simpleString()}, " for k in keys) + "quarter_start date, model string, order_date date, predicted double"
    grouped = histories.withColumns(forecast_calendar_columns()).withColumn(
        "model", F.explode(F.array(*[F.lit(m) for m in models if m != ADDITIVE]).cast("array<string>")))
    found = one_task_each(grouped, group).groupBy(*group).applyInPandas(forecast, schema)
    if ADDITIVE not in models:
        return found
    # The additive model is fitted per key, and keys are text there.
    names = [*(f"_{k}" for k in keys), "_quarter"]
    named = histories.withColumns({f"_{k}": F.coalesce(F.concat(F.lit("="), F.col(k).cast("string")), F.lit("")) for k in keys}).withColumn(
        "_quarter", F.col("quarter_start").cast("string"))
    fitted = series_models.fit_additive(named.where("sales is not null"), names)
    ahead = series_models.additive_components(named.where("sales is null").drop("sales"), fitted, names)
    return found.unionByName(ahead.select(*keys, "quarter_start", F.lit(ADDITIVE).alias("model"), "order_date", F.col("yhat").alias("predicted")))


def backtest(dense: DataFrame, keys: Sequence[str] = (), models: Sequence[str] = MODELS) -> DataFrame:
    """Blind forecasts of past quarters against what was then sold, one row per quarter and model.

    ``is_best`` marks the model of each series with the lowest error over the days of all quarters.
    """
    same = [F.col(f"d.{k}").eqNullSafe(F.col(f"p.{k}")) for k in keys]
    days = blind_forecasts(dense, keys, models).alias("p").join(dense.alias("d"), [*same, F.col("d.order_date") == F.col("p.order_date")])
    days = days.select("p.*", F.col("d.sales").alias("sales"), (F.col("p.predicted") - F.col("d.sales").cast("double")).alias("_error"))
    scores = days.groupBy(*keys, "quarter_start", "model").agg(
        F.count(F.lit(1)).alias("n_days"), F.sum("sales").cast(SALES_SUM_TYPE).alias("actual_sales"), F.sum("predicted").alias("predicted_sales"),
        F.avg(F.abs("_error")).alias("mae"), F.sqrt(F.avg(F.pow("_error", F.lit(2)))).alias("rmse"), F.sum(F.pow("_error", F.lit(2))).alias("_squares"))
    whole = Window.partitionBy(*keys, "model")
    scores = scores.withColumn("_overall", F.sum("_squares").over(whole) / F.sum("n_days").over(whole))
    best = F.min(F.struct("_overall", "model")).over(Window.partitionBy(*keys))["model"]
    return scores.withColumn("is_best", F.col("model") == best).drop("_squares", "_overall")
