"""The best names of each filter request, on rows made up for the test."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import filters

LINES = "product_name string, customer_name string, year int, region string, category string, segment string, state string, sub_category string, sales decimal(18,4)"
REQUESTS = "request_id bigint, years array<int>, regions array<string>, categories array<string>, segments array<string>, states array<string>, sub_categories array<string>"


@pytest.fixture
def lines(spark):
    rows = [("a", 2017, "N", "s", "5"), ("a", 2018, "N", "t", "-5"), ("b", 2017, "N", None, "5"), ("c", 2017, None, "s", "9"),
            ("d", 2018, "S", "s", "99999999999999.9999"), ("d", 2018, "S", "t", "99999999999999.9998"), (None, 2017, "N", "s", "7")]
    return spark.createDataFrame([(n, n, y, r, "c", "g", s, "u", Decimal(x)) for n, y, r, s, x in rows], LINES)


@pytest.fixture
def requests(spark):
    return spark.createDataFrame([
        (1, None, None, None, None, None, None), (2, [2017, 2017], None, None, None, [], None), (3, None, ["N"], None, None, ["s", None], None),
        (4, [], None, None, None, None, None), (5, None, None, None, None, [None], None), (6, [2017], None, None, None, [], None)], REQUESTS)


@pytest.mark.parametrize("name", ["product", "customer"])
@pytest.mark.parametrize("per_group", [1, 1000])
def test_best_names(lines, requests, monkeypatch, name, per_group):
    monkeypatch.setattr(filters, "LINES_PER_GROUP", per_group)
    found = getattr(filters, f"request_top_{name}s")(lines, requests, 2).orderBy("request_id", "rank").collect()
    big = Decimal("199999999999999.9997")
    assert [tuple(r) for r in found] == [
        (1, 1, "d", big), (1, 2, "b", 5), (2, 1, "a", 5), (2, 2, "b", 5), (3, 1, "a", 5), (6, 1, "a", 5), (6, 2, "b", 5)]


def test_amounts_beyond_64_bits_are_exact(lines, requests):
    many = lines.where("product_name = 'd'").withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(5000)))).drop("k")
    found = filters.request_top_products(many.union(lines.where("product_name = 'a'")), requests.where("request_id = 1"), 1).first()
    assert found.sales == 5000 * Decimal("199999999999999.9997")


@pytest.mark.parametrize("name", ["product", "customer"])
def test_sales_by_request_and_name_are_not_shuffled(lines, requests, name):
    found = getattr(filters, f"request_top_{name}s")(lines, requests)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not [x for x in plan.splitlines() if "hashpartitioning(request_id" in x and f"{name}_name" in x]
