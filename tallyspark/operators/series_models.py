"""Per-series forecasting models: additive trend + seasonality, and seasonal ARIMA.

Both models fit one series at a time, so the fits are grouped by series key and
run in parallel with ``applyInPandas``; a group is one series' daily rows (at
most one per calendar day), whatever the size of the order-line data.

*Additive model.*  ``y = trend + yearly + weekly`` with a piecewise-linear trend
(25 possible changepoints spread over the first 80% of the training days, a
Laplace(0, 0.05) prior on the slope changes), yearly Fourier terms of order 10
(period 365.25 days) and weekly terms of order 3, with Normal(0, 10) priors on
the seasonal coefficients.  Time is scaled to [0, 1] over the training span and
sales by their largest magnitude.  The maximum a-posteriori fit is found by
iteratively reweighted ridge regression.  Only the coefficients leave the
Python worker: forecasts and components are computed by Spark expressions from
a join of the coefficient table with the dates to score.

*Seasonal ARIMA (1,1,1)(1,1,1)_7 without constant.*  Fitted by exact likelihood; every test day
is forecast from the end of training with future shocks set to zero.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.operators import arima
from tallyspark.operators.features import one_task_each

# The grouped fits below run in Python workers; ship this module's code with the
# functions so executors need only NumPy and pandas installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(arima)

#: Series whose seasonal ARIMA models one task fits together.
SERIES_PER_TASK = 12
N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
CHANGEPOINT_PRIOR = 0.05
SEASONALITY_PRIOR = 10.0
TREND_PRIOR = 5.0
YEARLY_PERIOD, YEARLY_ORDER = 365.25, 10
WEEKLY_PERIOD, WEEKLY_ORDER = 7.0, 3

# Coefficient columns of a fitted series; prefixed so they never clash with series keys.
COEF_FIELDS = ("coef_t0", "coef_t_span", "coef_y_scale", "coef_slope", "coef_offset", "coef_changepoints",
               "coef_deltas", "coef_beta_yearly", "coef_beta_weekly")


# ---------------------------------------------------------------- additive model

def _fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    cols = []
    for n in range(1, order + 1):
        angle = 2.0 * math.pi * n * days / period
        cols.extend([np.sin(angle), np.cos(angle)])
    return np.column_stack(cols)


def fit_additive_arrays(days: np.ndarray, y: np.ndarray, iterations: int = 60) -> dict | None:
    """MAP fit of the additive model on one series; ``days`` are days since 1970-01-01."""
    n = len(days)
    if n < 2:
        return None
    t0, t1 = float(days.min()), float(days.max())
    span = t1 - t0 if t1 > t0 else 1.0
    t = (days - t0) / span
    scale = float(np.max(np.abs(y))) or 1.0
    ys = y / scale
    hist = int(math.floor(n * CHANGEPOINT_RANGE))
    n_cp = min(N_CHANGEPOINTS, max(hist - 1, 0))
    if n_cp > 0:
        idx = np.linspace(0, hist - 1, n_cp + 1).round().astype(int)[1:]
        cps = np.sort(t)[idx]
    else:
        cps = np.zeros(0)
    hinge = np.maximum(t[:, None] - cps[None, :], 0.0) if n_cp else np.zeros((n, 0))
    x = np.column_stack([t, np.ones(n), hinge, _fourier(days, YEARLY_PERIOD, YEARLY_ORDER),
                         _fourier(days, WEEKLY_PERIOD, WEEKLY_ORDER)])
    p = x.shape[1]
    d_slice = slice(2, 2 + n_cp)
    base = np.full(p, 1.0 / SEASONALITY_PRIOR ** 2)
    base[0] = base[1] = 1.0 / TREND_PRIOR ** 2
    xtx, xty = x.T @ x, x.T @ ys
    theta = np.linalg.lstsq(x.T @ x + 1e-6 * np.eye(p), xty, rcond=None)[0]
    sigma2 = max(float(np.mean((ys - x @ theta) ** 2)), 1e-8)
    for _ in range(iterations):
        w = base.copy()
        w[d_slice] = 1.0 / (CHANGEPOINT_PRIOR * np.maximum(np.abs(theta[d_slice]), 1e-8))
        theta_new = np.linalg.solve(xtx + sigma2 * np.diag(w), xty)
        sigma2 = max(float(np.mean((ys - x @ theta_new) ** 2)), 1e-8)
        if np.max(np.abs(theta_new - theta)) < 1e-9:
            theta = theta_new
            break
        theta = theta_new
    if not np.all(np.isfinite(theta)):
        return None
    y_off = 2 + n_cp
    return {
        "coef_t0": t0, "coef_t_span": span, "coef_y_scale": scale, "coef_slope": float(theta[0]),
        "coef_offset": float(theta[1]), "coef_changepoints": [float(v) for v in cps],
        "coef_deltas": [float(v) for v in theta[2:y_off]],
        "coef_beta_yearly": [float(v) for v in theta[y_off:y_off + 2 * YEARLY_ORDER]],
        "coef_beta_weekly": [float(v) for v in theta[y_off + 2 * YEARLY_ORDER:]],
    }


def additive_coefficient_schema(keys: Sequence[str]) -> str:
    k = "".join(f"{c} string, " for c in keys)
    return (f"{k}coef_t0 double, coef_t_span double, coef_y_scale double, coef_slope double, "
            "coef_offset double, coef_changepoints array<double>, coef_deltas array<double>, "
            "coef_beta_yearly array<double>, coef_beta_weekly array<double>")


def fit_additive(train: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One coefficient row per series from its training rows (keys, order_date, sales)."""
    keys = list(keys)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        days = (pd.to_datetime(pdf["order_date"]) - pd.Timestamp("1970-01-01")).dt.days.to_numpy(dtype=float)
        coef = fit_additive_arrays(days, pdf["sales"].to_numpy(dtype=float))
        if coef is None:
            return pd.DataFrame(columns=[*keys, *COEF_FIELDS])
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update(coef)
        return pd.DataFrame([row])[[*keys, *COEF_FIELDS]]

    src = train.select(*keys, "order_date", F.col("sales").cast("double").alias("sales"))
    if not keys:
        src = src.withColumn("_series", F.lit(0))
        return src.groupBy("_series").applyInPandas(lambda pdf: fit(pdf.drop(columns=["_series"])),
                                                    additive_coefficient_schema(keys))
    return one_task_each(src, keys).groupBy(*keys).applyInPandas(fit, additive_coefficient_schema(keys))


def _fourier_sum(days: Column, betas: Column, period: float, order: int) -> Column:
    total = F.lit(0.0)
    for n in range(1, order + 1):
        angle = days * (2.0 * math.pi * n / period)
        total = total + betas[2 * n - 2] * F.sin(angle) + betas[2 * n - 1] * F.cos(angle)
    return total


def additive_components(dates: DataFrame, coefficients: DataFrame, keys: Sequence[str] = (),
                        date_col: str = "order_date") -> DataFrame:
    """trend, yearly, weekly and yhat for every (series, date) row of ``dates``."""
    keys = list(keys)
    if keys:
        joined = dates.join(coefficients, keys)
    else:
        joined = dates.withColumn("_series", F.lit(0)).join(
            F.broadcast(coefficients.withColumn("_series", F.lit(0))), "_series").drop("_series")
    days = F.unix_date(F.col(date_col)).cast("double")
    t = (days - F.col("coef_t0")) / F.col("coef_t_span")
    hinge = F.aggregate(F.zip_with("coef_changepoints", "coef_deltas",
                                   lambda s, d: d * F.greatest(t - s, F.lit(0.0))),
                        F.lit(0.0), lambda acc, v: acc + v)
    scale = F.col("coef_y_scale")
    out = joined.withColumns({
        "trend": (F.col("coef_slope") * t + F.col("coef_offset") + hinge) * scale,
        "yearly": _fourier_sum(days, F.col("coef_beta_yearly"), YEARLY_PERIOD, YEARLY_ORDER) * scale,
        "weekly": _fourier_sum(days, F.col("coef_beta_weekly"), WEEKLY_PERIOD, WEEKLY_ORDER) * scale,
    }).withColumn("yhat", F.col("trend") + F.col("yearly") + F.col("weekly"))
    return out.drop(*COEF_FIELDS)


# ---------------------------------------------------------------- seasonal ARIMA

def sarima_per_series(dense: DataFrame, keys: Sequence[str] = (), train_fraction: float = 0.8,
                      model_name: str = "sarima") -> DataFrame:
    """Fit on the first floor(f*m) days of each dense series, forecast the rest.

    ``dense`` has (keys, order_date, sales) with every calendar day present.  A series too
    short for a fit gives no rows; the others are unaffected.
    """
    keys = list(keys)
    cols = [*keys, "model", "order_date", "actual", "predicted"]

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values([*keys, "order_date"])
        parts = [part for _, part in rows.groupby(keys or "_part")]
        n_train = [int(math.floor(len(part) * train_fraction)) for part in parts]
        sales = [part["sales"].to_numpy(float) for part in parts]
        forecasts = arima.forecast([y[:n] for y, n in zip(sales, n_train, strict=True)], [len(y) - n for y, n in zip(sales, n_train, strict=True)])
        found = [part.iloc[n:].assign(model=model_name, actual=part["sales"], predicted=values)[cols]
                 for part, n, values in zip(parts, n_train, forecasts, strict=True) if values is not None]
        return pd.concat(found) if found else pd.DataFrame(columns=cols)

    src = dense.select(*keys, "order_date", F.col("sales").cast("double").alias("sales"))
    tasks = -(-src.select(*keys).distinct().count() // SERIES_PER_TASK) if keys else 1
    src = src.withColumn("_part", F.pmod(F.xxhash64(*keys), F.lit(max(tasks, 1))) if keys else F.lit(0))
    key_schema = "".join(f"{k} string, " for k in keys)
    schema = f"{key_schema}model string, order_date date, actual double, predicted double"
    return one_task_each(src, ["_part"]).groupBy("_part").applyInPandas(fit, schema)
