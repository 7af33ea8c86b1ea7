"""Reading sales CSV files and filtering clean lines by one dashboard selection."""

import csv
import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tallyspark.functions.parsing import parse_day_first_date
from tallyspark.operators.cleaning import clean_sales_table
from tallyspark.operators.filters import filter_lines, filter_summary
from tallyspark.sources.csv_files import read_sales_csv, snake_case

# A made-up export with the usual dirt: padded header names, a quoted comma and quote,
# a repeated row, a missing-value token, an impossible date, junk and empty amounts.
DIRTY_CSV = """Order ID, Order Date ,Region,Product Name,Sales
O1,08/11/2017,West,"Café 14"" lamp, red",100.50
O1,08/11/2017,West,"Café 14"" lamp, red",100.50
O2,8/11/2017,NA,Desk,20
O3,31/02/2018,East,Desk,30
O4,01/02/2018,East,Desk,abc
O5,01/02/2018,East,Chair,
O6,01/02/2018,East,Chair,-5.25
"""


@pytest.fixture(scope="module")
def dirty_path():
    folder = tempfile.mkdtemp(prefix="csv-test-")
    path = os.path.join(folder, "orders.csv")
    with open(path, "wb") as fh:
        fh.write(DIRTY_CSV.encode("latin-1"))
    return path


def test_snake_case():
    assert [snake_case(n) for n in (" Order Date ", "Sub-Category", "Row ID")] == [
        "order_date", "sub_category", "row_id"]


def test_dirty_csv(spark, dirty_path):
    raw = read_sales_csv(spark, dirty_path)
    assert raw.columns == ["order_id", "order_date", "region", "product_name", "sales"]
    assert raw.count() == 7
    rows = {r.order_id: r for r in clean_sales_table(raw).collect()}
    assert sorted(rows) == ["O1", "O2", "O6"]
    assert rows["O1"].product_name == 'Café 14" lamp, red' and rows["O1"].sales == Decimal("100.5000")
    assert rows["O2"].region is None and rows["O2"].order_date == dt.date(2017, 11, 8)
    assert rows["O6"].sales == Decimal("-5.2500") and rows["O6"].year == 2018


def test_missing_file_fails(spark):
    with pytest.raises(PySparkException):
        read_sales_csv(spark, "/nonexistent/folder/orders.csv").count()


def test_strict_dates_raise(spark):
    df = spark.createDataFrame([("01/02/2018",), (None,), ("31/02/2018",)], "d string")
    got = [r.x for r in df.select(parse_day_first_date("d").alias("x")).collect()]
    assert got == [dt.date(2018, 2, 1), None, None]
    with pytest.raises(Exception, match="unparseable date"):
        df.select(parse_day_first_date("d", strict=True).alias("x")).collect()


def test_filter_selection(spark, dirty_path):
    lines = clean_sales_table(read_sales_csv(spark, dirty_path))
    kept = sorted(r.order_id for r in filter_lines(lines).collect())
    assert kept == ["O1", "O6"]
    assert filter_lines(lines, regions=[]).count() == 0
    assert sorted(r.order_id for r in filter_lines(lines, regions=["East"]).collect()) == ["O6"]
    summary = filter_summary(filter_lines(lines, regions=[])).first()
    assert (summary.records, summary.total_sales, summary.no_match) == (0, Decimal("0.0000"), True)
    summary = filter_summary(filter_lines(lines, years=[2017, 2018])).first()
    assert (summary.records, summary.total_sales) == (2, Decimal("95.2500"))


def _made_up_export(folder, name, rows, line_end):
    """A made-up file whose product names hold line breaks, blank lines, commas and quotes."""
    names = ["Desk", 'two\nlines', 'a "quoted"\n\n\nword', "x, y\r\nz", '"', "\n", "", "é\n" * 150]
    with open(os.path.join(folder, name), "w", encoding="latin-1", newline="") as fh:
        writer = csv.writer(fh, lineterminator=line_end)
        writer.writerow(["Order ID", " Product\nName ", "Sales"])
        for i in range(rows):
            writer.writerow([f"{name}-{i}", names[i * i % 11 % len(names)], i])
            if i % 9 == 0:
                fh.write(line_end)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_quoted_line_breaks_in_split_files(spark, line_end):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    for name, rows in (("a.csv", 130), ("b.csv", 1), ("c.csv", 40)):
        _made_up_export(folder, name, rows, line_end)
    expected = []
    for name in os.listdir(folder):
        with open(os.path.join(folder, name), encoding="latin-1", newline="") as fh:
            expected += [tuple(field or None for field in row) for row in list(csv.reader(fh))[1:] if row]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "250")  # splits shorter than some fields
    try:
        assert spark.read.text(folder).rdd.getNumPartitions() > 10
        found = read_sales_csv(spark, folder, multiline=True)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found.columns == ["order_id", "product_name", "sales"]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
    assert len(expected) == 171


def test_unclosed_quote_fails(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    with open(os.path.join(folder, "open.csv"), "w") as fh:
        fh.write('Order ID,Sales\nO1,"5\nO2,6\n')
    with pytest.raises(ValueError, match="open.csv"):
        read_sales_csv(spark, folder, multiline=True)
