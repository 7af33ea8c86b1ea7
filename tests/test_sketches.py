"""Quantiles of any period from one sketch for each day."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from tallyspark.operators.quantiles import daily_sketches, sketched_quantiles


def test_ranks_of_any_period_are_within_one_percent(spark):
    rng = np.random.default_rng(6)
    rows = [(dt.date(2020, 1, 1) + dt.timedelta(days=int(d)), float(v)) for d, v in zip(rng.integers(90, size=30_000), rng.lognormal(3, 2, 30_000), strict=True)]
    lines = spark.createDataFrame([*rows, (dt.date(2020, 1, 1), None)], "order_date date, sales double")
    probs = (0.25, 0.5, 0.75)
    found = sketched_quantiles(daily_sketches(lines), probs, [F.month("order_date").alias("month")]).collect()
    assert {r["month"] for r in found} == {1, 2, 3}
    for r in found:
        values = np.array([v for d, v in rows if d.month == r["month"]])
        assert r["count"] == len(values)
        for p, q in zip(probs, r["quantiles"], strict=True):
            assert abs((values <= q).mean() - p) < 0.01


def test_no_lines_have_no_quantiles(spark):
    lines = spark.createDataFrame([], "order_date date, sales double")
    assert sketched_quantiles(daily_sketches(lines), [0.5]).collect() == []
