"""Blind forecasts of past quarters."""

import datetime as dt
import math

import numpy as np

from tallyspark.operators.backtest import MODELS, backtest, blind_forecasts
from tests.helpers import daily_frame

FIRST = dt.date(2016, 2, 10)


def series(spark, values, first=FIRST, keys=None):
    return daily_frame(spark, [(first + dt.timedelta(days=i), float(v)) for i, v in enumerate(values)], keys)


def days_until(last: dt.date, first=FIRST) -> int:
    return (last - first).days + 1


def test_sales_within_a_quarter_change_none_of_its_forecasts(spark):
    values = np.random.default_rng(5).integers(1, 900, days_until(dt.date(2018, 6, 30)))
    other = values.copy()
    other[days_until(dt.date(2018, 3, 31)):] = 7
    found, again = ({(r["model"], r["order_date"]): r["predicted"] for r in blind_forecasts(series(spark, v)).collect()} for v in (values, other))
    assert found == again and all(math.isfinite(v) for v in found.values())
    # The first quarter of 2018 begins less than two years after the first day.
    assert set(found) == {(m, dt.date(2018, 4, 1) + dt.timedelta(days=i)) for m in MODELS for i in range(91)}


def test_scores_equal_a_plain_computation(spark):
    values = np.random.default_rng(6).integers(1, 900, days_until(dt.date(2018, 11, 15)))
    found = backtest(series(spark, values), models=["last_week"]).orderBy("quarter_start").collect()
    assert [r["quarter_start"] for r in found] == [dt.date(2018, 4, 1), dt.date(2018, 7, 1)]  # the last is not over
    for r in found:
        at = days_until(r["quarter_start"]) - 1
        sold = values[at:at + r["n_days"]]
        predicted = np.array([values[at - 7 + i % 7] for i in range(r["n_days"])])
        assert r["actual_sales"] == int(sold.sum()) and math.isclose(r["predicted_sales"], predicted.sum()) and r["is_best"]
        assert math.isclose(r["mae"], np.abs(sold - predicted).mean()) and math.isclose(r["rmse"], np.sqrt(((sold - predicted) ** 2).mean()))


def test_a_growing_weekly_pattern_is_found_in_each_series(spark):
    days = days_until(dt.date(2018, 9, 30))
    growing = [100 + i / 2 + [0, 50, 90, 10, 0, 30, 70][i % 7] for i in range(days)]
    steady = [[5, 50, 90, 10, 0, 30, 70][i % 7] for i in range(days)]
    both = series(spark, growing, keys={"region": "North"}).unionByName(series(spark, steady, keys={"region": None}))
    both = both.unionByName(series(spark, growing[:500], keys={"region": "New"}))  # too short for a backtest
    found = backtest(both, ["region"], ["linear_regression", "last_week", "additive"]).collect()
    assert len(found) == 2 * 2 * 3
    best = {r["region"]: r["model"] for r in found if r["is_best"]}
    assert best["North"] != "last_week" and best[None] == "last_week"
    assert all(r["rmse"] < 15 for r in found if r["model"] == "linear_regression")


def test_a_history_of_under_two_years_has_no_backtest(spark):
    assert backtest(series(spark, [1] * 600)).count() == 0
    assert backtest(series(spark, [1]).where("false")).count() == 0
