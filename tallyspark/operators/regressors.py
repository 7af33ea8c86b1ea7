"""Daily-sales regressors on the thirteen forecasting predictors.

A series has at most one row per calendar day, so a model is fitted within one task, and
Spark runs the series, or the trees of a forest, side by side.  Each is fitted on the
training rows of the chronological split and predicts its test rows.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators import trees as T
from tallyspark.operators.features import MIN_FEATURE_ROWS, PREDICTORS, chronological_split, one_task_each
from tallyspark.operators.ranking import rank_all

# The grouped fits below run in Python workers; ship this module's code with the
# functions so executors need only NumPy and pandas installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(T)

#: Trees of a forest that one task grows.
TREES_PER_TASK = 10

PREDICTION_COLUMNS = ("model", "order_date", "actual", "predicted")


def _split_rows(features: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Predictors as doubles, and whether a row is for training; series with too few rows are left out."""
    split = chronological_split(features, keys=keys)
    # Every series has one row a day, so its number of rows is its last position.
    rows = split.select(*keys, "order_date", F.col("sales").cast("double").alias("sales"), *[F.col(c).cast("double").alias(c) for c in PREDICTORS],
                        (F.col("split") == "train").alias("train"))
    enough = features.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= MIN_FEATURE_ROWS).drop("_n")
    if keys:
        return rows.join(enough, list(keys), "left_semi")
    return rows.join(enough, how="left_semi")


def _matrix(rows: pd.DataFrame, keys: Sequence[str]) -> np.ndarray:
    """The predictors and, with keys, the series as the mean of its training sales.

    In that order of series, some split on a number is the best division of the series.
    """
    x = rows[list(PREDICTORS)].to_numpy(float)
    if not keys:
        return x
    means = rows["sales"].where(rows["train"]).groupby([rows[k] for k in keys]).transform("mean")
    return np.column_stack([x, means.to_numpy(float)])


def _fit_and_apply(fit: Callable, keys: Sequence[str], as_predictor: Sequence[str], importances: bool) -> Callable:
    """A grouped function that fits trees on training rows and returns test predictions or importances."""
    def apply(rows: pd.DataFrame) -> pd.DataFrame:
        part = int(rows["_part"].iloc[0])
        rows = rows.sort_values([*keys, "order_date"], ignore_index=True)
        x, train = _matrix(rows, as_predictor), rows["train"].to_numpy(bool)
        model = fit(x[train], rows["sales"].to_numpy(float)[train], part)
        if importances:
            return pd.DataFrame({"feature": PREDICTORS, "importance": model.gains[:len(PREDICTORS)]})
        test = rows[~train]
        return test[[*keys, "order_date"]].assign(actual=test["sales"], predicted=model.predict(x[~train]))
    return apply


def _schema(features: DataFrame, keys: Sequence[str], importances: bool) -> str:
    if importances:
        return "feature string, importance double"
    return "".join(f"`{k}` {features.schema[k].dataType.simpleString()}, " for k in keys) + "order_date date, actual double, predicted double"


def _forest(features: DataFrame, keys: Sequence[str], trees: int, depth: int, seed: int, importances: bool) -> DataFrame:
    parts = -(-trees // TREES_PER_TASK)

    def fit(x: np.ndarray, y: np.ndarray, part: int) -> T.Trees:
        return T.fit_forest(x, y, [seed * 1_000_003 + k for k in range(part, trees, parts)], depth)

    rows = _split_rows(features, keys).withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return one_task_each(rows, ["_part"]).groupBy("_part").applyInPandas(_fit_and_apply(fit, keys, keys, importances), _schema(features, keys, importances))


def random_forest(features: DataFrame, keys: Sequence[str] = (), trees: int = 300, depth: int = 12, seed: int = 42,
                  model_name: str = "random_forest") -> DataFrame:
    """Random forest forecasts of the test rows: keys, model, order_date, actual, predicted.

    Each tree is grown on a bootstrap sample with every predictor considered at each split.
    With ``keys``, one forest is grown on all series together, with the series as one more
    predictor; each task then holds the days of all series once.  Series with fewer than the
    minimum number of feature rows take no part.
    """
    keys = list(keys)
    parts = _forest(features, keys, trees, depth, seed, importances=False)
    found = parts.groupBy(*keys, "order_date").agg(F.max("actual").alias("actual"), (F.sum("predicted") / trees).alias("predicted"))
    return found.select(*keys, F.lit(model_name).alias("model"), "order_date", "actual", "predicted")


def _boosted(features: DataFrame, keys: Sequence[str], importances: bool, **settings) -> DataFrame:
    def fit(x: np.ndarray, y: np.ndarray, part: int) -> T.Trees:
        return T.fit_boosted(x, y, **settings)

    rows = _split_rows(features, keys).withColumn("_part", F.lit(0))
    by = keys or ["_part"]
    return one_task_each(rows, by).groupBy(*by).applyInPandas(_fit_and_apply(fit, keys, (), importances), _schema(features, keys, importances))


def boosted_trees(features: DataFrame, keys: Sequence[str] = (), model_name: str = "boosted_trees", **settings) -> DataFrame:
    """Boosted-tree forecasts of the test rows: keys, model, order_date, actual, predicted.

    With ``keys``, every series has its own model, fitted side by side.  ``settings`` are
    those of ``trees.fit_boosted``.
    """
    keys = list(keys)
    return _boosted(features, keys, importances=False, **settings).select(*keys, F.lit(model_name).alias("model"), "order_date", "actual", "predicted")


def tree_importances(features: DataFrame, trees: int = 300, depth: int = 12, seed: int = 42, **settings) -> DataFrame:
    """How much of the squared error the splits on each predictor remove: model, feature, importance, rank.

    Both models are those of ``random_forest`` and ``boosted_trees``; a model's importances add up to 1.
    """
    both = _forest(features, (), trees, depth, seed, importances=True).withColumn("model", F.lit("random_forest")).unionByName(
        _boosted(features, (), importances=True, **settings).withColumn("model", F.lit("boosted_trees")))
    summed = both.groupBy("model", "feature").agg(F.sum("importance").alias("gain"))
    totals = summed.groupBy("model").agg(F.sum("gain").alias("total"))
    # Without a single split all predictors matter alike.
    share = F.when(F.col("total") > 0, F.col("gain") / F.col("total")).otherwise(1 / len(PREDICTORS))
    shares = summed.join(totals, "model").select("model", "feature", share.alias("importance"))
    return rank_all(shares, [F.desc("importance"), F.asc("feature")], partition_by=["model"])


def least_squares(x: np.ndarray, y: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """The predictions of a least-squares fit with intercept, of minimum norm if predictors are collinear."""
    # On centred data the intercept stays out of the minimum norm.
    x_mean, y_mean = x.mean(axis=0), y.mean()
    coef, *_ = np.linalg.lstsq(x - x_mean, y - y_mean, rcond=None)
    return lambda rows: y_mean + (rows - x_mean) @ coef


def _lstsq_group(keys: Sequence[str], train_fraction: float, min_rows: int, model_name: str):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("order_date")
        n = len(pdf)
        cols = [*keys, "model", "order_date", "actual", "predicted"]
        if n < min_rows:
            return pd.DataFrame(columns=cols)
        n_train = int(np.floor(n * train_fraction))
        x = pdf[list(PREDICTORS)].to_numpy(dtype=float)
        y = pdf["sales"].to_numpy(dtype=float)
        predict = least_squares(x[:n_train], y[:n_train])
        test = pdf.iloc[n_train:]
        out = pd.DataFrame({k: test[k].to_numpy() for k in keys}, index=range(len(test)))
        out["model"] = model_name
        out["order_date"] = test["order_date"].to_numpy()
        out["actual"] = y[n_train:]
        out["predicted"] = predict(x[n_train:])
        return out[cols]
    return fit


def linear_per_series(features: DataFrame, keys: Sequence[str] = (), train_fraction: float = 0.8,
                      min_rows: int = MIN_FEATURE_ROWS, model_name: str = "linear_regression") -> DataFrame:
    """Least squares with intercept per series, all series in parallel.

    Each series (the whole company when ``keys`` is empty) is one group of at
    most one row per calendar day; its first floor(f*n) rows are solved with
    ``numpy.linalg.lstsq``, which returns the minimum-norm solution when the
    predictors are collinear (for example a year that is constant over the
    training rows).  Series with fewer than ``min_rows`` rows give no rows.
    """
    keys = list(keys)
    src = features.select(*keys, "order_date", F.col("sales").cast("double").alias("sales"),
                          *[F.col(c).cast("double").alias(c) for c in PREDICTORS])
    key_schema = "".join(f"{k} string, " for k in keys)
    schema = f"{key_schema}model string, order_date date, actual double, predicted double"
    fit = _lstsq_group(keys, train_fraction, min_rows, model_name)
    if not keys:
        src = src.withColumn("_series", F.lit(0))
        return src.groupBy("_series").applyInPandas(lambda pdf: fit(pdf.drop(columns=["_series"])), schema)
    return src.groupBy(*keys).applyInPandas(fit, schema)
