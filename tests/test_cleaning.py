"""Cleaning rules on small hand-made extracts."""

import datetime as dt
from decimal import Decimal

from tallyspark.operators.cleaning import PREPARED_COLUMNS, prepare_lines
from tests.helpers import T0, raw_lines


def _prepare(spark, rows):
    return prepare_lines(raw_lines(spark, rows))


def test_dirty_rows(spark):
    # Made-up rows with deliberately corrupted dates and amounts.
    base = {"region": "West", "product_name": 'Café 14" lamp, red'}
    rows = [
        {"line_id": 1, "order_id": "O1", "order_date": "08/11/2017", "sales": "100.50", **base},
        {"line_id": 1, "order_id": "O1", "order_date": "08/11/2017", "sales": "100.50", **base,
         "extract_id": "EX20200102-A", "loaded_at": T0 + dt.timedelta(days=1)},
        {"line_id": 2, "order_id": "O2", "order_date": "8/11/2017", "region": "NA", "product_name": "Desk",
         "sales": "20"},
        {"line_id": 3, "order_id": "O3", "order_date": "31/02/2018", "region": "East", "sales": "30"},
        {"line_id": 4, "order_id": "O4", "order_date": "01/02/2018", "region": "East", "sales": "abc"},
        {"line_id": 5, "order_id": "O5", "order_date": "01/02/2018", "region": "East", "sales": None},
        {"line_id": 6, "order_id": "O6", "order_date": " 01/02/2018 ", "region": "East", "sales": " -5.25 "},
    ]
    out = {r.order_id: r for r in _prepare(spark, rows).collect()}
    assert sorted(out) == ["O1", "O2", "O6"]
    assert out["O1"].order_date == dt.date(2017, 11, 8) and out["O1"].sales == Decimal("100.5000")
    assert out["O1"].product_name == 'Café 14" lamp, red'
    assert out["O2"].region is None and out["O2"].sales == Decimal("20.0000")
    assert out["O6"].sales == Decimal("-5.2500") and out["O6"].order_date == dt.date(2018, 2, 1)
    assert out["O6"].weekday == 3 and out["O6"].day_name == "Thursday" and out["O6"].month_name == "Feb"


def test_columns_and_types(spark):
    df = _prepare(spark, [{"order_date": "2018-02-01", "sales": "1"}])
    assert tuple(df.columns) == PREPARED_COLUMNS
    types = dict(df.dtypes)
    assert types["sales"] == "decimal(18,4)" and types["order_date"] == "date" and types["year"] == "int"


def test_repeats_and_resends(spark):
    rows = [
        {"line_id": 7, "order_date": "03/01/2015", "ship_date": "7/1/2015", "sales": "10"},
        # same line, ship date written differently, later extract: counts once
        {"line_id": 7, "order_date": "03/01/2015", "ship_date": "07/01/2015", "sales": "10",
         "extract_id": "EX20200105-B", "loaded_at": T0 + dt.timedelta(days=4)},
        # re-sent with changed sales: both rows stay
        {"line_id": 7, "order_date": "03/01/2015", "ship_date": "07/01/2015", "sales": "11"},
        # sales compared as raw text: 10.0 differs from 10
        {"line_id": 7, "order_date": "03/01/2015", "ship_date": "07/01/2015", "sales": "10.0"},
    ]
    assert _prepare(spark, rows).count() == 3


def test_date_and_amount_shapes(spark):
    dates = ["3/1/2015", "2015-01-03", "003/01/2015", "15-07-2018", "2017/05/06", "TBD", "29/02/2016",
             "29/02/2017", "2018-02-30"]
    amounts = ["1,024.50", "$19.99", "USD 9", "1.23456", "12.", "-0", "5d", "NaN", "inf"]
    rows = [{"order_date": d, "sales": "1"} for d in dates] + [{"order_date": "01/01/2016", "sales": a}
                                                               for a in amounts]
    out = _prepare(spark, rows).collect()
    got_dates = sorted(str(r.order_date) for r in out if r.sales == Decimal(1))
    assert got_dates == ["2015-01-03", "2015-01-03", "2016-02-29"]
    got_amounts = sorted(r.sales for r in out if r.order_date == dt.date(2016, 1, 1) and r.line_id > 9)
    assert got_amounts == [Decimal(0), Decimal(12)]


def test_missing_tokens_only_exact(spark):
    rows = [{"order_date": "01/01/2016", "sales": "1", "region": v} for v in ("NA", " NA", "na", "n/a", "")]
    regions = sorted((r.region is None, r.region or "") for r in _prepare(spark, rows).collect())
    assert regions == [(False, " NA"), (False, "na"), (True, ""), (True, ""), (True, "")]


def test_rewritten_files_give_new_totals(spark, sf0001, tmp_path):
    from tallyspark.plans.rollups import yearly_sales
    raw = spark.read.parquet(f"{sf0001}/order_lines.parquet").limit(500)
    path = str(tmp_path / "order_lines.parquet")
    raw.write.parquet(path)
    lines = {r.year: r.sales for r in yearly_sales(spark, str(tmp_path)).collect()}
    raw.limit(200).write.mode("overwrite").parquet(path)
    assert lines != {r.year: r.sales for r in yearly_sales(spark, str(tmp_path)).collect()}


def test_amounts_and_dates_with_line_breaks_are_no_amounts_and_dates(spark):
    from tallyspark.functions.parsing import parse_amount, parse_day_first_date
    df = spark.createDataFrame([("12.5\n", "01/02/2017\n"), ("\n12.5", "\n2017-02-01"), (" 12.5 ", " 2017-02-01 ")], "a string, d string")
    found = [tuple(r) for r in df.select(parse_amount("a"), parse_day_first_date("d")).collect()]
    assert found[:2] == [(None, None)] * 2 and None not in found[2]


def test_histogram_bins_hold_their_lower_bounds(spark):
    from decimal import Decimal

    from tallyspark.operators.profiling import sales_histogram
    # The middle value is the bound between the first two bins, where a rounded quotient is too small.
    values = [Decimal("9.92"), Decimal("11.01"), Decimal("53.52")]
    found = sales_histogram(spark.createDataFrame([(v,) for v in values], "sales decimal(18,4)")).collect()
    for v in map(float, values[:2]):
        assert [r["lower"] <= v < r["upper"] for r in found if r["lines"]].count(True) == 1
    assert sorted(r["bin"] for r in found if r["lines"]) == [0, 1, 39]
