"""Hold-out evaluation jobs for the simple lag and rolling predictors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.operators import evaluation as E
from tallyspark.operators import features as FT
from tallyspark.operators.summaries import daily_sales
from tallyspark.plans.common import clean_lines, with_clean_lines
from tallyspark.plans.feature_jobs import DAILY_CTE, FEATURES_CTE

BASELINE_PREDICTORS = ("lag_1", "lag_7", "lag_30", "rolling_7")

_BASE_CTES = (
    DAILY_CTE, FEATURES_CTE,
    "split AS (SELECT *, row_number() OVER (ORDER BY order_date) AS pos, count(*) OVER () AS n FROM features)",
    "test AS (SELECT * FROM split WHERE pos > floor(0.8 * n) AND n >= 40)",
    "preds AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS model, order_date, CAST(sales AS DOUBLE) AS actual, {c} AS predicted FROM test"
        for c in BASELINE_PREDICTORS) + ")",
    """metrics AS (SELECT model, count(*) AS n_test, min(order_date) AS first_date, max(order_date) AS last_date,
       avg(abs(actual - predicted)) AS mae, sqrt(avg((actual - predicted) * (actual - predicted))) AS rmse,
       CASE WHEN var_pop(actual) * count(*) > 0
            THEN 1 - sum((actual - predicted) * (actual - predicted)) / (var_pop(actual) * count(*))
            WHEN sum((actual - predicted) * (actual - predicted)) = 0 THEN 1.0 ELSE 0.0 END AS r2
FROM preds GROUP BY model)""",
)

# Hold-out metrics of the lag and rolling predictors.
FORECAST_METRICS_SQL = with_clean_lines(
    "SELECT model, n_test, first_date, last_date, mae, rmse, r2 FROM metrics", *_BASE_CTES)

# The same metrics ranked by RMSE with the best flagged.
COMPARE_BASELINE_FORECASTS_SQL = with_clean_lines("""
SELECT model, n_test, first_date, last_date, mae, rmse, r2,
       CAST(row_number() OVER (ORDER BY rmse, model) AS INTEGER) AS rank,
       row_number() OVER (ORDER BY rmse, model) = 1 AS is_best
FROM metrics""", *_BASE_CTES)


def baseline_predictions(features: DataFrame, keys=()) -> DataFrame:
    """Test rows of the split with each simple predictor as a forecast.

    Series with fewer than the minimum number of feature rows give no rows.
    """
    keys = list(keys)
    split = FT.chronological_split(features, keys=keys)
    rows = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    test = (split.withColumn("_rows", rows)
            .where((F.col("split") == "test") & (F.col("_rows") >= FT.MIN_FEATURE_ROWS)))
    return E.predictions_from_columns(test, BASELINE_PREDICTORS, keys)


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out MAE, RMSE and R-squared of the lag and rolling predictors used as forecasts."""
    features = FT.forecast_features(daily_sales(clean_lines(spark, data_dir)))
    return E.forecast_metrics(baseline_predictions(features))


def compare_baseline_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lag and rolling predictors ranked by hold-out RMSE, best flagged."""
    return E.compare_models(forecast_metrics(spark, data_dir))


# Test days paired by position with a flat forecast from the last training day.
ACTUAL_VS_PREDICTED_SQL = with_clean_lines("""
SELECT CAST(t.k AS INTEGER) AS position, t.order_date, CAST(l.last_date + INTERVAL (t.k) DAY AS DATE) AS forecast_date,
       CAST(t.sales AS DOUBLE) AS actual, CAST(l.last_sales AS DOUBLE) AS predicted
FROM (SELECT order_date, sales, pos - floor(0.8 * n) AS k FROM s WHERE pos > floor(0.8 * n)) t,
     (SELECT order_date AS last_date, sales AS last_sales FROM s WHERE pos = floor(0.8 * n)) l""", DAILY_CTE,
    "s AS (SELECT order_date, sales, row_number() OVER (ORDER BY order_date) AS pos, count(*) OVER () AS n FROM daily)")


def flat_forecast_pairs(daily: DataFrame, keys=()) -> DataFrame:
    """Test days paired by position with a flat forecast from the last training day.

    The k-th test row is paired with the k-th calendar day after the last
    training date, whose forecast is the last training day's sales.  One pass of
    window functions over each series: no self-join.
    """
    keys = list(keys)
    split = FT.chronological_split(daily, keys=keys)
    upto = FT.series_window(keys).rowsBetween(Window.unboundedPreceding, 0)
    is_train = F.col("split") == "train"
    out = split.withColumns({
        "_last_date": F.last(F.when(is_train, F.col("order_date")), ignorenulls=True).over(upto),
        "_last_sales": F.last(F.when(is_train, F.col("sales")), ignorenulls=True).over(upto),
        "_n_train": F.count_if(is_train).over(Window.partitionBy(*keys)),
    })
    test = out.where(~is_train & F.col("_last_date").isNotNull())
    k = (F.col("position") - F.col("_n_train")).cast("int")
    return test.select(*keys, k.alias("position"), "order_date",
                       F.date_add("_last_date", k).alias("forecast_date"),
                       F.col("sales").cast("double").alias("actual"),
                       F.col("_last_sales").cast("double").alias("predicted"))


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test days paired by position with a flat day-by-day forecast from the last training day."""
    return flat_forecast_pairs(daily_sales(clean_lines(spark, data_dir)))
