"""Forecasting models on planted signals."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.operators import arima
from tallyspark.operators import features as FT
from tallyspark.operators import regressors as R
from tallyspark.operators import series_models as SM
from tallyspark.operators import trees as T
from tests.helpers import daily_frame


def _noisy_series(n=400, seed=7, start=dt.date(2019, 1, 1)):
    rng = np.random.default_rng(seed)
    days = [start + dt.timedelta(days=i) for i in range(n)]
    y = [200 + 0.5 * i + 40 * math.sin(2 * math.pi * d.weekday() / 7) + rng.normal(0, 5) for i, d in enumerate(days)]
    return days, y


def test_linear_matches_the_pseudoinverse(spark):
    days, y = _noisy_series()
    feats = FT.forecast_features(daily_frame(spark, list(zip(days, y))))
    got = R.linear_per_series(feats).orderBy("order_date").toPandas()
    pdf = feats.orderBy("order_date").toPandas()
    x = pdf[list(FT.PREDICTORS)].to_numpy(float)
    target = pdf["sales"].to_numpy(float)
    n_train = int(math.floor(len(pdf) * 0.8))
    x -= x[:n_train].mean(axis=0)
    expected = target[:n_train].mean() + x[n_train:] @ np.linalg.pinv(x[:n_train], rcond=1e-10) @ target[:n_train]
    assert len(got) == len(pdf) - n_train
    np.testing.assert_allclose(got["predicted"].to_numpy(), expected, rtol=1e-6)


def test_linear_with_a_constant_predictor_in_training(spark):
    """One year in training and the next in testing: the year gets no weight and the intercept no penalty."""
    start, noise = dt.date(2019, 3, 1), np.random.default_rng(4).normal(0, 100, 360)
    rows = [(start + dt.timedelta(days=i), 2000 + 3 * i + float(noise[i])) for i in range(360)]
    feats = FT.forecast_features(daily_frame(spark, rows)).orderBy("order_date")
    pdf = feats.toPandas()
    n_train = int(math.floor(len(pdf) * 0.8))
    x, y = pdf[list(FT.PREDICTORS)].to_numpy(float), pdf["sales"].to_numpy(float)
    assert len(set(pdf["order_date"].map(lambda d: d.year)[:n_train])) == 1
    shifted = x - x[:n_train].mean(axis=0)
    weights = np.linalg.pinv(shifted[:n_train], rcond=1e-10) @ y[:n_train]
    got = R.linear_per_series(feats).orderBy("order_date").toPandas()["predicted"].to_numpy()
    np.testing.assert_allclose(got, y[:n_train].mean() + shifted[n_train:] @ weights, rtol=1e-6)


def test_short_series_have_a_seasonal_forecast():
    found = arima.forecast([np.arange(12.0), np.arange(8.0)], [3, 3])
    assert len(found[0]) == 3 and found[1] is None


def test_no_fit_below_forty_rows(spark):
    feats = FT.forecast_features(daily_frame(spark, [(dt.date(2020, 1, 1) + dt.timedelta(days=i), i) for i in range(69)]))
    assert R.linear_per_series(feats).count() == 0
    for found in (R.random_forest(feats, trees=2), R.boosted_trees(feats, rounds=2), R.tree_importances(feats, trees=2, rounds=2)):
        assert found.count() == 0


def test_linear_per_series_equals_separate_fits(spark):
    frames = []
    for k, seed in (("a", 1), ("b", 2)):
        days, y = _noisy_series(200, seed)
        frames.append(daily_frame(spark, list(zip(days, y)), {"k": k}))
    keyed = frames[0].unionByName(frames[1])
    feats = FT.forecast_features(keyed, keys=("k",))
    got = R.linear_per_series(feats, ("k",)).toPandas()
    for k in ("a", "b"):
        pdf = feats.where(F.col("k") == k).orderBy("order_date").toPandas()
        x = np.column_stack([np.ones(len(pdf)), pdf[list(FT.PREDICTORS)].to_numpy(float)])
        target = pdf["sales"].to_numpy(float)
        n_train = int(math.floor(len(pdf) * 0.8))
        coef = np.linalg.lstsq(x[:n_train], target[:n_train], rcond=None)[0]
        mine = got[got.k == k].sort_values("order_date")["predicted"].to_numpy()
        np.testing.assert_allclose(mine, x[n_train:] @ coef, rtol=1e-6, atol=1e-6)


def test_trees_beat_the_mean_and_rank_the_signal(spark):
    rng = np.random.default_rng(3)
    days = [dt.date(2019, 1, 1) + dt.timedelta(days=i) for i in range(300)]
    # A non-linear weekend effect the trees must pick up.
    y = [100 + (400 if d.weekday() >= 5 else 0) + rng.normal(0, 10) for d in days]
    feats = FT.forecast_features(daily_frame(spark, list(zip(days, y))))
    for found in (R.random_forest(feats, trees=20, depth=5), R.boosted_trees(feats, rounds=60, depth=3, rate=0.1)):
        pdf = found.toPandas()
        rmse = np.sqrt(np.mean((pdf.actual - pdf.predicted) ** 2))
        base = np.sqrt(np.mean((pdf.actual - pdf.actual.mean()) ** 2))
        assert len(pdf) == 54 and rmse < 0.3 * base
        if pdf.model[0] == "random_forest":
            # Forest values are averages of training labels, so they stay within their range.
            assert pdf.predicted.between(min(y) - 1e-6, max(y) + 1e-6).all()
    importances = R.tree_importances(feats, trees=20, rounds=20).toPandas()
    assert len(importances) == 26
    for _, model in importances.groupby("model"):
        assert model.importance.sum() == pytest.approx(1)
        # The weekend effect is carried by the weekday predictors and by the value a week earlier.
        assert model.set_index("rank").feature[1] in ("is_weekend", "day_of_week", "lag_7")


def test_one_forest_over_all_series_tells_them_apart(spark):
    levels = {"a": 100, "b": 900, "c": 400, "d": 5000}
    frames = [daily_frame(spark, [(dt.date(2020, 1, 1) + dt.timedelta(days=i), level + i % 7) for i in range(120)], {"k": k}) for k, level in levels.items()]
    frames.append(daily_frame(spark, [(dt.date(2020, 1, 1) + dt.timedelta(days=i), 1) for i in range(50)], {"k": "short"}))
    keyed = frames[0].unionByName(frames[1]).unionByName(frames[2]).unionByName(frames[3]).unionByName(frames[4])
    found = R.random_forest(FT.forecast_features(keyed, ("k",)), ("k",), trees=20).toPandas()
    assert set(found.k) == set(levels) and len(found) == 4 * 18
    assert (np.abs(found.predicted - found.k.map(levels)) < 20).all()


def best_stump(x, y):
    """The split with the least squared error, by trying all."""
    cuts = [(j, t) for j in range(x.shape[1]) for t in np.unique(x[:, j])[:-1]]
    return min(sum(((part - part.mean()) ** 2).sum() for part in (y[x[:, j] <= t], y[x[:, j] > t])) for j, t in cuts)


def test_a_tree_takes_the_best_splits():
    rng = np.random.default_rng(1)
    x, y = rng.integers(0, 9, (80, 3)).astype(float), rng.normal(size=80)
    order = np.argsort(x, axis=0)
    for depth in (1, 2, 12):
        tree, gains = T.grow_tree(x, order, y, np.ones(80), np.arange(3), depth)
        found = T.Trees(0.0, [tree], gains).predict(x)
        assert ((y - found) ** 2).sum() == pytest.approx(((y - y.mean()) ** 2).sum() - gains.sum())
        if depth == 1:
            assert ((y - found) ** 2).sum() == pytest.approx(best_stump(x, y))
    # Only rows that are equal in all columns share a leaf of a deep tree.
    groups = {tuple(r): y[(x == r).all(axis=1)].mean() for r in x}
    np.testing.assert_allclose(found, [groups[tuple(r)] for r in x])


def test_each_boosted_tree_has_its_share_of_predictors_and_the_learning_rate():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 13))
    y = x.sum(axis=1)
    model = T.fit_boosted(x, y, rounds=30, shrink=0)
    used = [set(column[child > 0]) for column, _, child, _ in model.trees]
    assert all(len(u) <= 10 for u in used) and len(set().union(*used)) == 13
    # The first tree moves the mean by a twentieth of what it would on its own, as all others do.
    whole = T.fit_boosted(x, y, rounds=1, rate=1, shrink=0)
    np.testing.assert_allclose(T.Trees(0.0, model.trees[:1], None).predict(x), 0.05 * (whole.predict(x) - y.mean()))


def test_additive_recovers_trend_and_weekly(spark):
    days = [dt.date(2019, 1, 1) + dt.timedelta(days=i) for i in range(500)]
    y = [1000 + 2.0 * i + 150 * math.cos(2 * math.pi * (d - dt.date(1970, 1, 1)).days / 7) for i, d in enumerate(days)]
    daily = daily_frame(spark, list(zip(days, y)))
    split = FT.chronological_split(daily)
    coefs = SM.fit_additive(split.where(F.col("split") == "train"))
    test = split.where(F.col("split") == "test").select("order_date", F.col("sales").cast("double").alias("actual"))
    out = SM.additive_components(test, coefs).toPandas()
    err = np.abs(out.yhat - out.actual)
    assert err.mean() < 0.02 * out.actual.mean()
    np.testing.assert_allclose(out.trend + out.weekly + out.yearly, out.yhat, rtol=1e-12)


def test_additive_fit_arrays_needs_two_days():
    assert SM.fit_additive_arrays(np.array([1.0]), np.array([3.0])) is None


def test_sarima_forecasts_a_seasonal_series():
    rng = np.random.default_rng(5)
    n = 600
    weekly = np.array([10, 12, 15, 11, 9, 30, 35], dtype=float)
    y = np.array([50 + 0.1 * t + weekly[t % 7] + rng.normal(0, 0.5) for t in range(n)])
    pred = arima.forecast([y[:500]], [100])[0]
    assert pred is not None and np.all(np.isfinite(pred))
    assert np.mean(np.abs(pred - y[500:])) < 3.0


def test_sarima_per_series_skips_failed_series(spark):
    good = [(dt.date(2020, 1, 1) + dt.timedelta(days=i), 10 + (i % 7)) for i in range(120)]
    tiny = [(dt.date(2020, 1, 1) + dt.timedelta(days=i), 1) for i in range(5)]
    dense = daily_frame(spark, good, {"k": "good"}).unionByName(daily_frame(spark, tiny, {"k": "tiny"}))
    out = SM.sarima_per_series(dense, ("k",)).toPandas()
    assert set(out.k) == {"good"} and len(out) == 120 - 96
    assert out.model.eq("sarima").all() and np.isfinite(out.predicted).all()


def simulated(terms, n=1500, seed=8, season=7):
    """A series with the given terms, before it is summed up."""
    one, seasonal, shock, seasonal_shock = terms
    e, w = np.random.default_rng(seed).normal(size=n), np.zeros(n)
    for t in range(season + 1, n):
        w[t] = (one * w[t - 1] + seasonal * w[t - season] - one * seasonal * w[t - season - 1]
                + e[t] + shock * e[t - 1] + seasonal_shock * e[t - season] + shock * seasonal_shock * e[t - season - 1])
    return w[100:]


def test_planted_terms_are_found():
    # Autoregression and shocks that pull the same way, since opposite ones nearly cancel out.
    planted = [(0.6, -0.5, 0.4, -0.4), (-0.4, 0.5, -0.5, 0.3), (0.6, -0.5, 0.4, -0.4)]
    series = [simulated(terms, n) for terms, n in zip(planted, (1500, 1800, 1300), strict=True)]
    found = arima.fit_terms(series, 7)
    np.testing.assert_allclose(found, planted, atol=0.1)
    np.testing.assert_allclose(arima.fit_terms(series[1:2], 7)[0], found[1], atol=1e-3)


def test_likelihood_equals_the_joint_density():
    """The filter agrees with the joint normal distribution, but for what that knows of the first state."""
    terms, w = np.array([[0.3, 0.2, 0.5, -0.4]]), simulated((0.3, 0.2, 0.5, -0.4), n=500)
    weights = np.zeros(4000)
    weights[0] = 1.0
    earlier, shocks = np.array([0.3, 0, 0, 0, 0, 0, 0.2, -0.06]), {0: 1, 1: 0.5, 7: -0.4, 8: -0.2}
    for k in range(4000):
        weights[k] = shocks.get(k, 0) + sum(a * weights[k - j] for j, a in enumerate(earlier, 1) if k >= j)
    covariance = np.array([[weights[:3500] @ weights[abs(i - j):3500 + abs(i - j)] for i in range(len(w))] for j in range(len(w))])
    factor = np.linalg.cholesky(covariance)
    errors, late = np.linalg.solve(factor, w), slice(9, None)
    expected = len(errors[late]) * np.log(np.mean(errors[late] ** 2)) + 2 * np.log(np.diag(factor)[late]).sum()
    assert arima.kalman_filter([w], terms[None], 7)[0][0, 0] == pytest.approx(expected, abs=6)


def test_terms_outside_one_are_allowed_and_forecasts_stay_finite():
    growing = 100 * 1.05 ** np.arange(200) + np.random.default_rng(1).normal(size=200)
    w = np.diff(growing)[7:] - np.diff(growing)[:-7]
    assert arima.fit_terms([w / w.std()], 7)[0, :2].max() > 1
    assert np.isfinite(arima.forecast([growing], [400])[0]).all()
    likelihoods = arima.kalman_filter([simulated((0.2, 0.1, 0.5, 0.3))], np.array([[[0.2, 0.1, 0.5, 0.3], [0.2, 0.1, 2.0, 0.3]]]), 7)[0][0]
    assert np.isfinite(likelihoods).all()
    assert likelihoods[0] == pytest.approx(likelihoods[1], abs=2)  # the same model with larger shocks


def test_keyed_fits_equal_separate_runs(spark):
    from tallyspark.plans.forecast_jobs import additive_predictions
    frames = {}
    for k, seed in (("a", 4), ("b", 9)):
        days, y = _noisy_series(220, seed)
        frames[k] = daily_frame(spark, list(zip(days, y)), {"k": k})
    keyed = frames["a"].unionByName(frames["b"])
    add_keyed = additive_predictions(keyed, ("k",)).toPandas()
    dense_keyed = FT.fill_missing_days(keyed, keys=("k",))
    sar_keyed = SM.sarima_per_series(dense_keyed, ("k",)).toPandas()
    for k, frame in frames.items():
        alone = additive_predictions(frame.drop("k")).toPandas().sort_values("order_date")
        mine = add_keyed[add_keyed.k == k].sort_values("order_date")
        np.testing.assert_allclose(mine.predicted.to_numpy(), alone.predicted.to_numpy(), rtol=1e-9)
        sar_alone = SM.sarima_per_series(FT.fill_missing_days(frame.drop("k"))).toPandas().sort_values("order_date")
        sar_mine = sar_keyed[sar_keyed.k == k].sort_values("order_date")
        np.testing.assert_allclose(sar_mine.predicted.to_numpy(), sar_alone.predicted.to_numpy(), rtol=1e-6)
