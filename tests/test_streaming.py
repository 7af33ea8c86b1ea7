"""Streaming jobs across batches, late repeats and a restart."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from tallyspark.operators.cleaning import prepare_lines
from tallyspark.streaming import order_stream as OS
from tests.helpers import RAW_SCHEMA, T0, raw_lines


def _extracts(spark):
    # Two made-up extracts: repeats, a late re-delivery, a re-sent amount and a late line.
    day = dt.timedelta(days=1)
    first = [
        {"line_id": 1, "order_date": "01/01/2020", "sales": "10", "region": "A"},
        {"line_id": 2, "order_date": "01/01/2020", "sales": "5", "region": "A"},
        {"line_id": 2, "order_date": "01/01/2020", "sales": "5", "region": "A"},  # exact repeat
        {"line_id": 3, "order_date": "TBD", "sales": "5"},
        # the copy loaded weeks later is delivered first: the line is on time all the same
        {"line_id": 5, "order_date": "03/01/2020", "sales": "9", "loaded_at": T0 + 30 * day},
    ]
    second = [
        # line 1 delivered again weeks later: counts once, on time (first arrival counts)
        {"line_id": 1, "order_date": "01/01/2020", "sales": "10", "region": "A",
         "extract_id": "EX-B", "loaded_at": T0 + 30 * day},
        {"line_id": 5, "order_date": "03/01/2020", "sales": "9", "loaded_at": T0 + 2 * day},
        # re-sent with a changed amount: a new line
        {"line_id": 2, "order_date": "01/01/2020", "sales": "6", "region": "A", "loaded_at": T0 + 30 * day},
        # arrives long after its order day: late
        {"line_id": 4, "order_date": "02/01/2020", "sales": "7", "region": "B", "loaded_at": T0 + 40 * day},
    ]
    return raw_lines(spark, first), raw_lines(spark, second)


def test_streams_survive_a_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    inbox = os.path.join(root, "inbox")
    first, second = _extracts(spark)
    batch_expected = prepare_lines(first.unionByName(second))
    starts = {
        "prepared": lambda s: OS.start_prepared_lines(s, f"{root}/prepared", f"{root}/ck1"),
        "daily": lambda s: OS.start_daily_sales(s, f"{root}/daily", f"{root}/ck2"),
        "late": lambda s: OS.start_late_lines(s, f"{root}/late", f"{root}/ck3"),
    }
    for extract in (first, second):
        extract.coalesce(1).write.mode("append").parquet(inbox)
        for start in starts.values():
            start(OS.read_order_line_stream(spark, inbox, RAW_SCHEMA, max_files_per_trigger=1)).awaitTermination()

    prepared = spark.read.parquet(f"{root}/prepared")
    assert sorted(map(tuple, prepared.collect())) == sorted(map(tuple, batch_expected.collect()))

    daily = {r.order_date: (r.sales, r.lines) for r in OS.read_daily_sales(spark, f"{root}/daily").collect()}
    assert daily == {dt.date(2020, 1, 1): (Decimal("21.0000"), 3), dt.date(2020, 1, 2): (Decimal("7.0000"), 1),
                     dt.date(2020, 1, 3): (Decimal("9.0000"), 1)}

    late = {r.order_date: tuple(r)[1:] for r in OS.late_line_summary(spark, f"{root}/late").collect()}
    # the re-sent line 2 is a new line whose first arrival is 30 days after its order day
    assert late[dt.date(2020, 1, 1)] == (2, Decimal("15.0000"), 1, Decimal("6.0000"))
    assert late[dt.date(2020, 1, 2)] == (0, Decimal("0.0000"), 1, Decimal("7.0000"))
    assert late[dt.date(2020, 1, 3)] == (1, Decimal("9.0000"), 0, Decimal("0.0000"))
    quarantined = sorted((r.line_id, r.loaded_at) for r in OS.quarantined_lines(spark, f"{root}/late").collect())
    assert quarantined == [(2, T0 + dt.timedelta(days=30)), (4, T0 + dt.timedelta(days=40))]
