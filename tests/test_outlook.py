"""Looking ahead, segments and the charts of uploaded files, on planted data."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.operators.segments import with_segments
from tallyspark.operators.uploads import upload_charts
from tallyspark.plans import outlook_jobs as OJ
from tallyspark.sources.tables import read_uploads



def sold(spark, values, region="North"):
    rows = [(dt.date(2016, 1, 1) + dt.timedelta(days=i), region, "Tables", str(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "order_date date, region string, category string, sales string").withColumn(
        "sales", F.col("sales").cast("decimal(18,4)"))


def test_a_weekly_pattern_goes_on(spark):
    pattern = [100, 20, 30, 5, 80, 0, 60]
    lines = sold(spark, pattern * 110).unionByName(sold(spark, [1] * 60, "Short"))
    found = OJ.series_outlook(lines).collect()
    last = dt.date(2016, 1, 1) + dt.timedelta(days=769)
    assert {(r["region"], r["category"]) for r in found} == {(None, None), ("North", "Tables")}
    north = {r["ds"]: r["predicted"] for r in found if r["region"]}
    assert min(north) == last + dt.timedelta(days=1) and max(north) == dt.date(2018, 5, 8) and len(north) == (max(north) - last).days
    for day, value in north.items():
        assert abs(value - pattern[(day - dt.date(2016, 1, 1)).days % 7]) < 5


def test_outlook_scales_with_sales(spark):
    values = np.random.default_rng(2).integers(10, 900, 500)
    one, ten = ({r["ds"]: r["predicted"] for r in OJ.series_outlook(sold(spark, v)).where("region is null").collect()} for v in (values, 10 * values))
    assert all(abs(ten[d] - 10 * one[d]) < 0.05 * 9000 for d in one)


def test_inventory_needs_add_up(spark, sf001):
    found = OJ.inventory_needs(spark, sf001).toPandas()
    assert len(found) and found.change.to_numpy() == pytest.approx((found.expected_sales - found.year_ago_sales.astype(float)).to_numpy())
    sums = found.groupby("region").agg(total=("change", "sum"), rank=("region_rank", "max"), low=("region_rank", "min")).sort_values("rank")
    assert (sums["rank"] == sums["low"]).all() and sums["rank"].tolist() == list(range(1, len(sums) + 1))
    assert sums.total.is_monotonic_decreasing


@pytest.mark.parametrize("different,expected", [(500, 4), (3, 3), (1, 1)])
def test_segments_are_settled(spark, different, expected):
    rng = np.random.default_rng(3)
    kinds = [(float(np.exp(rng.normal(6, 2)) * rng.choice([1, 1, 1, -1])), int(rng.integers(1, 40))) for _ in range(different)]
    rows = [(str(k), *kinds[k % different]) for k in range(1000)]
    found = with_segments(spark.createDataFrame(rows, "name string, total double, orders long"), ["total", "orders"], "total").toPandas()
    x = np.column_stack([np.sign(found[c]) * np.log1p(np.abs(found[c])) for c in ("total", "orders")])
    x = (x - x.mean(axis=0)) / np.where(x.std(axis=0) > 1e-12, x.std(axis=0), 1)
    groups = sorted(set(found.segment))
    assert groups == list(range(1, expected + 1))
    centres = np.array([x[found.segment == g].mean(axis=0) for g in groups])
    distance = np.sqrt(((x[:, None] - centres) ** 2).sum(axis=2))
    assert (distance[range(len(x)), found.segment - 1] <= distance.min(axis=1) + 1e-9).mean() >= 0.99
    assert found.groupby("segment").total.mean().is_monotonic_decreasing
    assert found.groupby(["total", "orders"]).segment.nunique().max() == 1


def test_no_rows_have_no_segments(spark):
    assert with_segments(spark.createDataFrame([], "a double, b double"), ["a", "b"], "a").count() == 0


# Files made up for the test.
FILES = [
    "Order Date,Sales,Region,Category,Product Name,Customer Name\n" + "".join(
        f"0{1 + k % 3}/0{1 + k % 2}/201{5 + k % 2},{k},{'' if k == 5 else 'N'},{'' if k % 4 else 'C'},P{k % 13},Ann\n" for k in range(40)),
    "Order Date,Sales,Region\n01/02/2017,5,\n02/02/2017,7,\n",
]


def test_charts_of_uploaded_files(spark):
    rows = [(k, f"{k}.csv", dt.datetime(2020, 1, 1), bytearray(text.encode("latin-1"))) for k, text in enumerate(FILES)]
    found = defaultdict(list)
    for r in upload_charts(spark.createDataFrame(rows, "upload_id long, file_name string, uploaded_at timestamp, content binary")).orderBy("position").collect():
        found[r["upload_id"], r["chart"]].append((r["position"], r["label"], float(r["sales"])))
    kept = [k for k in range(40) if k != 5 and k % 4 == 0]
    products = defaultdict(int)
    for k in kept:
        products[f"P{k % 13}"] += k
    best = sorted(products.items(), key=lambda p: (-p[1], p[0]))[:10]
    assert found[0, "product"] == [(n, name, total) for n, (name, total) in enumerate(best, 1)]
    assert found[0, "region"] == [(1, "N", sum(kept))] and found[0, "customer"] == [(1, "Ann", sum(kept))]
    assert [label for _, label, _ in found[0, "month"]] == sorted({f"201{5 + k % 2}-0{1 + k % 2}" for k in kept})
    # No line of the second file has a region, so that column filters nothing.
    assert found[1, "month"] == [(1, "2017-02", 12.0)] and found[1, "region"] == []


def test_charts_of_stored_files(spark, odd, sf001):
    import os
    folder = next(f for f in (odd, sf001) if os.path.exists(f"{f}/uploads.parquet"))
    found = upload_charts(read_uploads(spark, folder)).toPandas()
    assert len(found) and not found.duplicated(["upload_id", "chart", "position"]).any()
