"""Uploaded CSV files against a plain Python parse of the same bytes."""

import csv
import datetime as dt
import io
import os
import re
from decimal import Decimal

import pytest

from tallyspark.functions.parsing import MISSING_TOKENS
from tallyspark.operators.uploads import ingest_uploads, upload_missing_columns, upload_summaries, validate_uploads
from tallyspark.sources.uploads import UPLOAD_COLUMNS
from tests.conftest import data_root

DAY_FIRST = re.compile(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$")
ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
AMOUNT = re.compile(r"^-?[0-9]+(\.[0-9]{0,4})?$")


def _date(v):
    if v is None:
        return None
    t = v.strip()
    try:
        if DAY_FIRST.match(t):
            d, m, y = (int(x) for x in t.split("/"))
            return dt.date(y, m, d)
        if ISO.match(t):
            return dt.date.fromisoformat(t)
    except ValueError:
        return None
    return None


def _null(v):
    return None if v is None or v in MISSING_TOKENS else v


def brute_force(content: bytes):
    """(header width, missing required, records, distinct records, kept rows) of one file."""
    text = content.decode("latin-1")
    records = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    if not records:
        return 0, ["order_date", "sales"], 0, 0, []
    names = [re.sub(r"^_+|_+$", "", re.sub(r"[^A-Za-z0-9]+", "_", n.strip()).lower()) for n in records[0]]
    missing = [c for c in ("order_date", "sales") if c not in names]
    data = records[1:]
    if missing:
        return len(names), missing, len(data), len(data), []
    pos = {c: names.index(c) for c in UPLOAD_COLUMNS if c in names}
    typed = set()
    for rec in data:
        row = []
        for c in UPLOAD_COLUMNS:
            v = rec[pos[c]] if c in pos and pos[c] < len(rec) else None
            v = _null(v)
            row.append(_date(v) if c in ("order_date", "ship_date") else v)
        typed.add(tuple(row))
    kept = []
    for row in typed:
        rec = dict(zip(UPLOAD_COLUMNS, row))
        s = rec["sales"]
        if s is not None and AMOUNT.match(s.strip()) and rec["order_date"] is not None:
            kept.append((rec["order_date"], Decimal(s.strip()).quantize(Decimal("0.0001")), rec["product_name"]))
    return len(names), missing, len(data), len(typed), kept


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_uploads_match_plain_parse(spark, folder):
    uploads = spark.read.parquet(os.path.join(data_root(), folder, "uploads.parquet"))
    expected = {r.upload_id: brute_force(bytes(r.content)) for r in uploads.collect()}
    report = {r.upload_id: r for r in validate_uploads(uploads).collect()}
    lines = ingest_uploads(uploads).collect()
    for uid, (width, missing, records, distinct, kept) in expected.items():
        r = report[uid]
        assert (r.columns, r.missing_required, r.records) == (width, missing, records)
        assert r.accepted == (not missing)
        assert r.repeats == (records - distinct if not missing else 0)
        assert r.kept == len(kept)
        got = sorted((x.order_date, x.sales, x.product_name) for x in lines if x.upload_id == uid)
        assert got == sorted(kept, key=lambda t: (t[0], t[1], t[2] or ""))


def test_tricky_file(spark):
    # A made-up upload: stray spaces in the header, a quoted comma, doubled quotes,
    # a quoted line break, CRLF line ends, a blank line and a repeated record.
    text = (' Order Date ,Sales, Product Name ,Sub-Category\r\n'
            '01/02/2018,10.5,"Lamp, ""big""",Lights\r\n'
            '\r\n'
            '02/02/2018,NA,Desk,Desks\r\n'
            '03/02/2018,7,"Two\nlines",\r\n'
            '01/02/2018,10.5,"Lamp, ""big""",Lights')
    missing_sales = "Order Date,Amount\n01/01/2018,5\n"
    uploads = spark.createDataFrame(
        [(1, "a.csv", dt.datetime(2020, 1, 1), bytearray(text.encode("latin-1"))),
         (2, "b.csv", dt.datetime(2020, 1, 1), bytearray(missing_sales.encode("latin-1")))],
        "upload_id bigint, file_name string, uploaded_at timestamp, content binary")
    report = {r.upload_id: r for r in validate_uploads(uploads).collect()}
    assert (report[1].columns, report[1].records, report[1].repeats, report[1].kept) == (4, 4, 1, 2)
    assert (report[2].accepted, report[2].missing_required, report[2].kept) == (False, ["sales"], 0)
    rows = sorted(ingest_uploads(uploads).collect(), key=lambda r: r.order_date)
    assert [(r.product_name, r.sub_category, r.sales) for r in rows] == [
        ('Lamp, "big"', "Lights", Decimal("10.5000")), ("Two\nlines", None, Decimal("7.0000"))]


def _upload(spark, *texts):
    rows = [(i, f"{i}.csv", dt.datetime(2020, 1, 1), bytearray(t.encode("latin-1"))) for i, t in enumerate(texts, 1)]
    return spark.createDataFrame(rows, "upload_id bigint, file_name string, uploaded_at timestamp, content binary")


def test_all_columns_tell_repeats_apart_and_a_lone_carriage_return_stays(spark):
    # A made-up upload: two records differ only in an unknown column, one has a carriage return in a field.
    uploads = _upload(spark, "Order Date,Sales,Notes,Product Name\n"
                             "01/02/2018,5,first,Lamp\n01/02/2018,5,second,Lamp\n01/02/2018,5,second,Lamp\n"
                             "02/02/2018,6,,De\rsk\n")
    report = validate_uploads(uploads).first()
    assert (report.records, report.repeats, report.kept) == (4, 1, 3)
    assert sorted(r.product_name for r in ingest_uploads(uploads).collect()) == ["De\rsk", "Lamp", "Lamp"]


def test_missing_columns_and_summaries_of_uploads(spark):
    # Made-up uploads: few columns and a short record; no sales column; no usable record; an empty file.
    uploads = _upload(spark, " Order Date ,Sales,Region,Region,Product Name\n01/02/2018,5,West,,Lamp\n"
                             "02/02/2018,7,NA,,Desk\n03/02/2018,5,East\n",
                      "Order Date,City\n01/01/2018,null\n",
                      "Order Date,Sales,Order ID,Customer ID,Product ID,Segment\nTBD,1,a,b,c,d\n", "")
    assert sorted(map(tuple, upload_missing_columns(uploads).collect())) == [
        (1, 3, "Region", 1, pytest.approx(100 / 3), 2), (1, 4, "Region", 3, 100.0, 1),
        (1, 5, "Product Name", 1, pytest.approx(100 / 3), 3), (2, 2, "City", 1, 100.0, 1)]
    assert sorted(map(tuple, upload_summaries(uploads).collect())) == [
        (1, Decimal("17.0000"), pytest.approx(17 / 3), 3, None, 2, "East", "N/A", "N/A"),
        (3, Decimal("0.0000"), None, 0, 0, 0, "N/A", "N/A", None)]
