"""Forecasting jobs: regressors, additive and seasonal ARIMA models, comparison.

The regressors (linear, random forest, boosted trees) are fitted on the company-wide
forecasting table, the trees of a forest in parallel tasks.  The models of single series fit
one series per group in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import backtest as B
from tallyspark.operators import evaluation as E
from tallyspark.operators import features as FT
from tallyspark.operators import regressors as R
from tallyspark.operators import series_models as SM
from tallyspark.operators.summaries import daily_sales
from tallyspark.plans.common import clean_lines
from tallyspark.session import checkpoint_root

SERIES_KEYS = ("region", "category")
PREDICTION_COLUMNS = ("model", "order_date", "actual", "predicted")


def _features(spark, data_dir) -> DataFrame:
    return FT.forecast_features(daily_sales(clean_lines(spark, data_dir)))


def forecast_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares forecast of the test days from the thirteen predictors."""
    return R.linear_per_series(_features(spark, data_dir)).select(*PREDICTION_COLUMNS)


def forecast_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """300-tree random forest forecast of the test days from the thirteen predictors."""
    return R.random_forest(_features(spark, data_dir))


def forecast_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """500-round gradient-boosted trees forecast of the test days from the thirteen predictors."""
    return R.boosted_trees(_features(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictor importances of the forest and the boosted trees (each sums to 1)."""
    return R.tree_importances(_features(spark, data_dir)).select("model", "feature", "importance", "rank")


def additive_predictions(daily: DataFrame, keys=(), model_name: str = "additive") -> DataFrame:
    """Fit on the first 80% of each series' days and predict its remaining days by date."""
    keys = list(keys)
    split = FT.chronological_split(daily.select(*keys, "order_date", "sales"), keys=keys)
    coefs = SM.fit_additive(split.where(F.col("split") == "train"), keys)
    test = split.where(F.col("split") == "test").select(
        *keys, "order_date", F.col("sales").cast("double").alias("actual"))
    scored = SM.additive_components(test, coefs, keys)
    return scored.select(*keys, F.lit(model_name).alias("model"), "order_date", "actual",
                         F.col("yhat").alias("predicted"))


def forecast_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive trend and seasonality forecast of the test days of the sparse daily series."""
    return additive_predictions(daily_sales(clean_lines(spark, data_dir)))


def forecast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend, weekly, yearly and total of the additive model for history and future dates.

    The model is fitted on the training days; the dates are the training days
    plus as many following calendar days as there are test days.
    """
    daily = daily_sales(clean_lines(spark, data_dir))
    split = FT.chronological_split(daily.select("order_date", "sales"))
    coefs = SM.fit_additive(split.where(F.col("split") == "train"))
    dates = FT.future_dates(daily)
    return SM.additive_components(dates, coefs, date_col="ds").select(
        "ds", "is_future", "trend", "weekly", "yearly", "yhat")


def forecast_sarima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal ARIMA forecast of the test days of the zero-filled daily series from one origin."""
    dense = FT.fill_missing_days(daily_sales(clean_lines(spark, data_dir)))
    return SM.sarima_per_series(dense)


def linear_by_region_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares forecasts fitted separately for every region and category series."""
    keyed = daily_sales(clean_lines(spark, data_dir), keys=SERIES_KEYS)
    return R.linear_per_series(FT.forecast_features(keyed, keys=SERIES_KEYS), SERIES_KEYS)


def sarima_by_region_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal ARIMA forecasts fitted separately for every region and category series."""
    keyed = daily_sales(clean_lines(spark, data_dir), keys=SERIES_KEYS)
    return SM.sarima_per_series(FT.fill_missing_days(keyed, keys=SERIES_KEYS), SERIES_KEYS)


def additive_by_region_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive trend and seasonality forecasts fitted separately for every series."""
    keyed = daily_sales(clean_lines(spark, data_dir), keys=SERIES_KEYS)
    return additive_predictions(keyed, SERIES_KEYS)


def forecast_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecasting page in one job: five models scored on their hold-outs and ranked.

    Regressors are scored on the test rows of the forecasting table, the
    additive model on the test days of the sparse series and the seasonal ARIMA
    on the test days of the zero-filled series, so each row also reports its
    own n_test and date range.  No model is trained when the forecasting table
    has fewer than 40 rows.
    """
    checkpoint_root(spark)
    daily = daily_sales(clean_lines(spark, data_dir)).persist()
    features = FT.forecast_features(daily).persist()
    try:
        if features.count() < FT.MIN_FEATURE_ROWS:
            return spark.createDataFrame(
                [], "model string, n_test bigint, first_date date, last_date date, mae double, rmse double, "
                    "r2 double, rank int, is_best boolean")
        preds = [R.linear_per_series(features), R.random_forest(features), R.boosted_trees(features)]
        preds.append(additive_predictions(daily))
        preds.append(SM.sarima_per_series(FT.fill_missing_days(daily)))
        union = preds[0].select(*PREDICTION_COLUMNS)
        for p in preds[1:]:
            union = union.unionByName(p.select(*PREDICTION_COLUMNS))
        # Materialise the hold-out predictions in the shared checkpoint folder so the
        # result no longer depends on the cached inputs released below.
        union = union.checkpoint(eager=True)
    finally:
        features.unpersist()
        daily.unpersist()
    metrics = E.compare_models(E.forecast_metrics(union))
    return metrics.select("model", "n_test", "first_date", "last_date", "mae", "rmse", "r2", "rank", "is_best")


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which model to use in production: all forecast past quarters blind and are scored on what was sold."""
    dense = FT.fill_missing_days(daily_sales(clean_lines(spark, data_dir)))
    return B.backtest(dense).select("quarter_start", "model", "n_days", "actual_sales", "predicted_sales", "mae", "rmse", "is_best")
