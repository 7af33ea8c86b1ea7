"""Edge cases of the operators on small hand-made inputs."""

import datetime as dt
import math
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyspark.functions.calendar import forecast_calendar_columns
from tallyspark.operators import anomalies as A
from tallyspark.operators import demand as D
from tallyspark.operators import evaluation as E
from tallyspark.operators import features as FT
from tallyspark.operators import profiling as P
from tallyspark.operators import summaries as S
from tallyspark.operators.cleaning import current_lines
from tallyspark.operators.filters import filter_lines
from tallyspark.plans.forecast_jobs import forecast_components
from tallyspark.sources.reports import write_anomaly_report
from tests.conftest import data_root
from tests.helpers import T0, daily_frame, ramp, raw_lines


def _sales(spark, values, extra=None):
    extra = extra or {}
    rows = [(Decimal(str(v)), *extra.get(i, ())) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "sales decimal(18,4)")


def test_quartiles_interpolate(spark):
    row = P.numeric_summary(_sales(spark, [1, 2, 4, 10]), "sales", "s").first()
    assert (row.q25, row.median, row.q75) == (1.75, 3.0, 5.5)
    assert row.std == pytest.approx(4.0311, rel=1e-4)


def test_single_value_has_no_std(spark):
    assert P.numeric_summary(_sales(spark, [5]), "sales", "s").first().std is None


def test_box_stats(spark):
    row = P.sales_box_stats(_sales(spark, [1, 2, 3, 4, 100])).first()
    assert (row.q1, row.median, row.q3) == (2.0, 3.0, 4.0)
    assert (row.lower_whisker, row.upper_whisker, row.outliers) == (1.0, 4.0, 1)
    out = P.sales_outliers(_sales(spark, [1, 2, 3, 4, 100])).collect()
    assert [(float(r.sales), r.side) for r in out] == [(100.0, "high")]


def test_histogram_constant_range(spark):
    rows = P.sales_histogram(_sales(spark, [5, 5, 5]), bins=4).orderBy("bin").collect()
    assert [r.lines for r in rows] == [0, 0, 3, 0]
    assert rows[0].lower == 4.5 and rows[-1].upper == 5.5


def test_histogram_last_bin_closed(spark):
    rows = P.sales_histogram(_sales(spark, [0, 1, 2, 3, 4]), bins=4).orderBy("bin").collect()
    assert [r.lines for r in rows] == [1, 1, 1, 2]


def test_calendar_year_boundary(spark):
    df = daily_frame(spark, [(dt.date(2016, 1, 3), 1), (dt.date(2018, 12, 31), 2)])
    rows = df.withColumns(forecast_calendar_columns()).orderBy("order_date").collect()
    assert (rows[0].year, rows[0].week, rows[0].day_of_week, rows[0].is_weekend) == (2016, 53, 6, 1)
    assert (rows[1].year, rows[1].week, rows[1].day_of_week, rows[1].is_weekend) == (2018, 1, 0, 0)


def test_demand_score_weights(spark):
    lines = spark.createDataFrame(
        [("A", "o1", Decimal(100)), ("A", "o1", Decimal(300)), ("B", "o2", Decimal(380)), ("C", None, Decimal(1))],
        "product_name string, order_id string, sales decimal(18,4)")
    rows = {r.product_name: r for r in D.demand_score(lines).collect()}
    assert rows["A"].demand_score == pytest.approx(260.6)
    assert rows["B"].demand_score == pytest.approx(266.3)
    assert rows["B"].rank == 1 and rows["A"].rank == 2
    assert rows["C"].orders == 0


def test_leader_tie_goes_to_smallest(spark):
    lines = spark.createDataFrame([("b", Decimal(1)), ("a", Decimal(1)), (None, Decimal(9))],
                                  "region string, sales decimal(18,4)")
    row = S.dimension_leaders(lines, ("region",)).first()
    assert (row.leader, row.sales) == ("a", Decimal("1.0000"))


def test_gap_lags_and_fill(spark):
    daily = daily_frame(spark, [(dt.date(2020, 1, 1), 10), (dt.date(2020, 1, 2), 20), (dt.date(2020, 1, 5), 50)])
    lagged = {r.order_date: r for r in FT.lag_features(daily, (1,)).collect()}
    assert lagged[dt.date(2020, 1, 5)].lag_1 == 20.0
    dense = FT.fill_missing_days(daily).orderBy("order_date").collect()
    assert [float(r.sales) for r in dense] == [10, 20, 0, 0, 50]
    assert [r.filled for r in dense] == [False, False, True, True, False]
    gap = {r.order_date: r for r in FT.gap_aware_lags(FT.fill_missing_days(daily).drop("filled"), (1, 7)).collect()}
    assert gap[dt.date(2020, 1, 5)].lag_1_day == 0.0 and gap[dt.date(2020, 1, 5)].lag_7_day is None


def test_ramp_features_and_split(spark):
    feats = FT.forecast_features(ramp(spark, 70)).orderBy("order_date").collect()
    assert len(feats) == 40
    first = feats[0]
    assert float(first.sales) == 31
    assert (first.lag_1, first.lag_7, first.lag_30) == (30.0, 24.0, 1.0)
    assert (first.rolling_7, first.rolling_30) == (28.0, 16.5)
    split = FT.chronological_split(FT.forecast_features(ramp(spark, 70))).groupBy("split").count().collect()
    assert dict((r.split, r["count"]) for r in split) == {"train": 32, "test": 8}


def test_rolling_without_current(spark):
    rows = FT.rolling_features(ramp(spark, 10), (3,), include_current=False).orderBy("order_date").collect()
    assert [r.rolling_3 for r in rows[:4]] == [None, None, None, 2.0]


def test_short_ramp_is_not_trainable(spark):
    feats = FT.forecast_features(ramp(spark, 69).withColumn("k", F.lit("x")), keys=("k",))
    series = spark.createDataFrame([("x",), ("y",)], "k string")
    rows = {r.k: r for r in FT.feature_row_counts(feats, series, ["k"]).collect()}
    assert (rows["x"].feature_rows, rows["x"].trainable) == (39, False)
    assert (rows["y"].feature_rows, rows["y"].trainable) == (0, False)


def test_metrics(spark):
    preds = spark.createDataFrame(
        [("m", dt.date(2020, 1, i + 1), float(a), float(p)) for i, (a, p) in enumerate(zip([1, 2, 3, 4], [1, 2, 3, 6]))],
        "model string, order_date date, actual double, predicted double")
    row = E.forecast_metrics(preds).first()
    assert (row.mae, row.rmse, row.r2) == (0.5, 1.0, pytest.approx(0.2))
    assert row.n_test == 4 and row.first_date == dt.date(2020, 1, 1)


def test_metrics_constant_actuals(spark):
    preds = spark.createDataFrame(
        [("perfect", dt.date(2020, 1, 1), 3.0, 3.0), ("off", dt.date(2020, 1, 1), 3.0, 4.0)],
        "model string, order_date date, actual double, predicted double")
    rows = {r.model: r.r2 for r in E.forecast_metrics(preds).collect()}
    assert rows == {"perfect": 1.0, "off": 0.0}


def test_compare_ranks_by_rmse(spark):
    m = spark.createDataFrame([("b", 1.0), ("a", 1.0), ("c", 0.5)], "model string, rmse double")
    rows = {r.model: (r.rank, r.is_best) for r in E.compare_models(m).collect()}
    assert rows == {"c": (1, True), "a": (2, False), "b": (3, False)}


def test_spike_threshold_constant(spark):
    def flags(values):
        daily = daily_frame(spark, [(dt.date(2020, 1, 1) + dt.timedelta(days=i), v) for i, v in enumerate(values)])
        return A.detect_anomalies(daily).orderBy(F.desc("sales")).collect()
    spike = flags([100] * 10 + [1000])
    assert spike[0].z_score == pytest.approx(math.sqrt(10)) and spike[0].anomaly and spike[0].direction == "high"
    edge = flags([100] * 9 + [1000])
    assert edge[0].z_score == pytest.approx(3.0) and not edge[0].anomaly
    const = flags([5] * 6)
    assert all(r.z_score is None and r.anomaly is False for r in const)


def test_keyed_anomalies_equal_separate_runs(spark):
    base = [(dt.date(2020, 1, 1) + dt.timedelta(days=i), v) for i, v in enumerate([1, 2, 3, 50, 2, 1, 2, 3, 2, 1, 2])]
    a = daily_frame(spark, base, {"k": "a"})
    b = daily_frame(spark, [(d, v * 3 + 1) for d, v in base], {"k": "b"})
    keyed = {(r.k, r.order_date): r.z_score for r in A.sales_zscores(a.unionByName(b), keys=("k",)).collect()}
    for frame, k in ((a, "a"), (b, "b")):
        for r in A.sales_zscores(frame.drop("k")).collect():
            assert keyed[(k, r.order_date)] == pytest.approx(r.z_score)


def test_future_dates(spark):
    daily = daily_frame(spark, [(dt.date(2020, 1, i), 1) for i in (1, 2, 3, 5, 9)])
    rows = FT.future_dates(daily).orderBy("ds").collect()
    assert [(str(r.ds), r.is_future) for r in rows] == [
        ("2020-01-01", False), ("2020-01-02", False), ("2020-01-03", False), ("2020-01-05", False),
        ("2020-01-06", True)]


def test_pair_by_position(spark):
    actuals = spark.createDataFrame([(dt.date(2020, 1, 3), 5.0), (dt.date(2020, 1, 7), 6.0)],
                                    "order_date date, actual double")
    forecast = spark.createDataFrame([(dt.date(2020, 1, 3), 1.0), (dt.date(2020, 1, 4), 2.0)],
                                     "forecast_date date, predicted double")
    rows = E.pair_by_position(actuals, forecast).orderBy("position").collect()
    assert [(r.order_date.day, r.forecast_date.day, r.predicted) for r in rows] == [(3, 3, 1.0), (7, 4, 2.0)]


def test_distributed_rank_equals_window_rank(spark):
    import random

    from tallyspark.operators.ranking import rank_all, rank_distributed
    rng = random.Random(11)
    # many ties on the score, a few nulls-free distinct names
    rows = [(f"n{i:04d}", float(rng.choice([1, 2, 2, 3, 5, 8, 8, 8]) * rng.choice([1, 10]))) for i in range(3000)]
    rows += [("x_null", None), ("a_null", None)]
    df = spark.createDataFrame(rows, "name string, score double")
    for desc in (True, False):
        order = [F.desc("score") if desc else F.asc("score"), F.asc("name")]
        want = {r.name: r.rank for r in rank_all(df, order).collect()}
        got = {r.name: r.rank for r in rank_distributed(df, "score", "name", descending=desc, buckets=16).collect()}
        assert got == want
    empty = spark.createDataFrame([], "name string, score double")
    assert rank_distributed(empty, "score", "name").count() == 0


def test_exact_quantiles(spark):
    import numpy as np

    from tallyspark.operators.quantiles import exact_quantiles
    rng = np.random.default_rng(3)
    one_price = np.where(rng.random(20000) < 0.9, 9.99, rng.normal(size=20000))
    for vals in (rng.normal(size=20000), rng.integers(0, 5, size=20000).astype(float), one_price, np.array([3.0])):
        df = spark.createDataFrame([(float(v),) for v in vals], "x double")
        want = np.quantile(vals, [0.1, 0.25, 0.5, 0.75, 0.9])
        got = exact_quantiles(df, "x", [0.1, 0.25, 0.5, 0.75, 0.9])
        assert np.allclose(got, want, rtol=0, atol=1e-12)


def test_request_lists_with_repeated_and_null_elements(spark):
    from tallyspark.operators.filters import request_summaries
    lines = spark.createDataFrame(
        [(2016, "West", "Ohio", "Toys", "Balls", "Retail", Decimal(5)), (2016, None, "Ohio", "Toys", "Balls", "Retail", Decimal(7))],
        "year int, region string, state string, category string, sub_category string, segment string, sales decimal(18,4)")
    schema = ("request_id long, years array<int>, regions array<string>, states array<string>, categories array<string>, "
              "sub_categories array<string>, segments array<string>")
    requests = spark.createDataFrame([(1, None, ["West", "West"], None, None, None, None),
                                      (2, None, ["West", None], None, None, None, None)], schema)
    found = {r.request_id: tuple(r)[1:3] for r in request_summaries(lines, requests).collect()}
    assert found[1] == found[2] and 1 in found[1]


def test_headline_figures_without_some_columns(spark):
    lines = spark.createDataFrame([("Lamp", "West", Decimal("5")), ("Desk", "East", Decimal("7")), ("Lamp", "West", Decimal("3"))],
                                  "product_name string, region string, sales decimal(18,4)")
    assert tuple(S.executive_summary(lines).first()) == (
        Decimal("15.0000"), 5.0, 3, None, 2, "West", "N/A", "N/A")
    bare = S.executive_summary(lines.select("sales")).first()
    assert tuple(bare) == (Decimal("15.0000"), 5.0, 3, None, None, "N/A", "N/A", "N/A")


def test_missing_values_of_affected_columns_only(spark):
    df = spark.createDataFrame([("NA", 1), ("x", 2)], "a string, b int")
    assert [tuple(r) for r in P.missing_values(df, only_missing=True).collect()] == [("a", 1, 50.0)]


def test_dates_are_described_as_whole_days(spark):
    day = dt.date(1969, 12, 30)
    df = spark.createDataFrame([(day + dt.timedelta(days=n), None) for n in (0, 0, 1, 5)], "a date, b date")
    rows = {r.column: tuple(r)[1:] for r in P.describe_dates(df, ("a", "b")).collect()}
    # mean 1.5, quartiles 0, 0.5 and 2 days after the first, cut towards the past
    assert rows["a"] == (4, *[day + dt.timedelta(days=n) for n in (1, 0, 0, 0, 2, 5)])
    assert rows["b"] == (0, None, None, None, None, None, None)


def test_latest_state_of_each_line(spark):
    later = T0 + dt.timedelta(days=1)
    raw = raw_lines(spark, [
        {"line_id": 1, "order_date": "01/01/2020", "sales": "5"},
        {"line_id": 1, "order_date": "01/01/2020", "sales": "6", "loaded_at": later},
        {"line_id": 1, "order_date": "TBD", "sales": "7", "loaded_at": later + dt.timedelta(days=1)},  # replaces nothing
        {"line_id": 2, "order_date": "01/01/2020", "sales": "5"},
        {"line_id": 2, "order_date": "01/01/2020", "sales": "5"},
        {"line_id": 2, "order_date": "01/01/2020", "sales": "8"}])
    got = sorted((r.line_id, r.sales, r.loaded_at) for r in current_lines(raw).collect())
    assert got == [(1, Decimal("6"), later), (2, Decimal("5"), T0), (2, Decimal("8"), T0)]


def test_a_filter_ignores_columns_without_values(spark):
    lines = spark.createDataFrame([(2020, None, "A"), (2021, None, None)], "year int, region string, segment string")
    assert [r.year for r in filter_lines(lines).collect()] == [2020]
    assert filter_lines(lines, segments=[]).count() == 0


def test_report_file_is_plain_text_in_date_order(spark, tmp_path):
    rows = [(dt.date(2020, 1, 2), Decimal("9.5"), 3.5, True), (dt.date(2020, 1, 1), Decimal("8"), 3.25, True),
            (dt.date(2020, 1, 3), Decimal("1"), 0.0, False)]
    flagged = spark.createDataFrame(rows, "order_date date, sales decimal(28,4), z_score double, anomaly boolean")
    write_anomaly_report(flagged, f"{tmp_path}/report")
    (part,) = (tmp_path / "report").glob("part-*.csv")
    assert part.read_text().splitlines() == [
        "Order Date,Sales,Z_Score,Anomaly", "2020-01-01,8.0000,3.25,true", "2020-01-02,9.5000,3.5,true"]


def test_forecast_components_add_up(spark):
    parts = forecast_components(spark, os.path.join(data_root(), "sf0.001")).orderBy("ds").collect()
    assert all(r.yhat == pytest.approx(r.trend + r.weekly + r.yearly) for r in parts)
    future = [r.ds for r in parts if r.is_future]
    last = max(r.ds for r in parts if not r.is_future)
    assert future == [last + dt.timedelta(days=n + 1) for n in range(len(future))] and future
