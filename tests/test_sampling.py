"""Jobs whose output is not fixed: sampling and approximate statistics."""

import os

from pyspark.sql import functions as F

from tallyspark.operators.cleaning import PREPARED_COLUMNS
from tallyspark.plans import profile_jobs, rollups
from tallyspark.plans.common import clean_lines
from tests.conftest import data_root


def test_sample_is_reproducible_and_drawn_from_the_lines(spark):
    data_dir = os.path.join(data_root(), "odd")
    first = profile_jobs.sample_lines(spark, data_dir).collect()
    again = profile_jobs.sample_lines(spark, data_dir).collect()
    other = profile_jobs.sample_lines(spark, data_dir, seed=7).collect()
    assert len(first) == 5 and tuple(profile_jobs.sample_lines(spark, data_dir).columns) == PREPARED_COLUMNS
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    assert sorted(map(tuple, first)) != sorted(map(tuple, other))
    lines = clean_lines(spark, data_dir)
    counts = {}
    for r in first:
        counts[tuple(r)] = counts.get(tuple(r), 0) + 1
    for row, n in counts.items():
        cond = F.lit(True)
        for c, v in zip(PREPARED_COLUMNS, row):
            cond = cond & F.col(c).eqNullSafe(F.lit(v))
        assert lines.where(cond).count() >= n


def test_sample_of_few_rows_returns_all(spark):
    from tallyspark.operators.profiling import sample_rows
    df = spark.createDataFrame([(1,), (2,), (2,)], "x int")
    assert sorted(r.x for r in sample_rows(df, 5).collect()) == [1, 2, 2]


def test_approx_quartiles_within_rank_error(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    row = profile_jobs.approx_sales_quartiles(spark, data_dir).first()
    values = sorted(float(r.sales) for r in clean_lines(spark, data_dir).select("sales").collect())
    n = len(values)
    assert row["count"] == n
    assert row.q25 <= row.median <= row.q75
    for p, v in ((0.25, row.q25), (0.5, row.median), (0.75, row.q75)):
        assert v in values
        lo = sum(1 for x in values if x < v)
        hi = sum(1 for x in values if x <= v)
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_approx_distinct_within_five_percent(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    approx = rollups.approx_distinct_kpis(spark, data_dir).first()
    exact = rollups.executive_kpis(spark, data_dir).first()
    assert approx.total_sales == exact.total_sales
    for c in ("orders", "customers", "products"):
        e, a = exact[c], approx[c]
        assert a == e if e < 100 else abs(a - e) <= 0.05 * e


def test_approx_distinct_is_exact_for_small_sets(spark):
    from decimal import Decimal

    from tallyspark.operators.summaries import approx_distinct_kpis
    rows = [(f"O{i % 99}", f"C{i % 7}", None, Decimal(1)) for i in range(5000)]
    lines = spark.createDataFrame(rows, "order_id string, customer_id string, product_id string, sales decimal(18,4)")
    row = approx_distinct_kpis(lines).first()
    assert (row.orders, row.customers, row.products, row.total_sales) == (99, 7, 0, Decimal("5000.0000"))
