"""Builders for small hand-made inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

RAW_FIELDS = ("line_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name",
              "segment", "country", "city", "state", "postal_code", "region", "product_id", "category",
              "sub_category", "product_name", "sales", "extract_id", "loaded_at")
RAW_SCHEMA = ", ".join(
    f"{f} bigint" if f == "line_id" else f"{f} timestamp" if f == "loaded_at" else f"{f} string"
    for f in RAW_FIELDS)

T0 = dt.datetime(2020, 1, 1, 3, 0, 0)


def raw_lines(spark, rows: list[dict]):
    """A raw order-line table; unspecified fields are null, load columns are filled in."""
    out = []
    for i, r in enumerate(rows):
        rec = {f: None for f in RAW_FIELDS}
        rec["line_id"] = i + 1
        rec["extract_id"] = "EX20200101-A"
        rec["loaded_at"] = T0
        rec.update(r)
        out.append(tuple(rec[f] for f in RAW_FIELDS))
    return spark.createDataFrame(out, RAW_SCHEMA)


def daily_frame(spark, values: list[tuple[dt.date, float]], keys: dict | None = None):
    keys = keys or {}
    rows = [(*keys.values(), d, Decimal(str(v))) for d, v in values]
    schema = "".join(f"{k} string, " for k in keys) + "order_date date, sales decimal(28,4)"
    return spark.createDataFrame(rows, schema)


def ramp(spark, n: int, start=dt.date(2020, 1, 1)):
    return daily_frame(spark, [(start + dt.timedelta(days=i), float(i + 1)) for i in range(n)])
