"""Pairing forecasts with actuals, and the comparison of all models."""

import datetime as dt

from tallyspark.operators.evaluation import pair_by_date, pair_by_position
from tallyspark.plans.forecast_jobs import forecast_comparison


def test_pairs_by_date_and_by_position(spark):
    def day(n):
        return dt.date(2020, 1, n)

    actuals = spark.createDataFrame([("a", day(1), 1.0), ("a", day(3), 3.0), ("a", day(4), 4.0), ("b", day(1), 9.0)], "k string, order_date date, actual double")
    forecast = spark.createDataFrame([("a", day(n), 10.0 * n) for n in (1, 2, 3)], "k string, forecast_date date, predicted double")
    by_date = sorted(map(tuple, pair_by_date(actuals, forecast, ["k"]).collect()))
    assert by_date == [("a", 1, day(1), day(1), 1.0, 10.0), ("a", 2, day(3), day(3), 3.0, 30.0)]
    by_position = sorted(map(tuple, pair_by_position(actuals, forecast, ["k"]).collect()))
    assert by_position == [("a", 1, day(1), day(1), 1.0, 10.0), ("a", 2, day(3), day(2), 3.0, 20.0), ("a", 3, day(4), day(3), 4.0, 30.0)]


def test_all_models_are_compared(spark, sf0001):
    found = forecast_comparison(spark, sf0001).orderBy("rank").collect()
    assert {r["model"] for r in found} == {"linear_regression", "random_forest", "boosted_trees", "additive", "sarima"}
    assert [r["rank"] for r in found] == [1, 2, 3, 4, 5] and [r["is_best"] for r in found] == [True] + [False] * 4
    assert [r["rmse"] for r in found] == sorted(r["rmse"] for r in found)
    for r in found:
        assert r["n_test"] > 0 and 0 <= r["mae"] <= r["rmse"] * (1 + 1e-9) and r["r2"] <= 1
        assert r["first_date"] <= r["last_date"]
