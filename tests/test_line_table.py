import shutil
import uuid

from pyspark.sql import functions as F

from tallyspark.operators import cleaning
from tallyspark.operators.cleaning import current_lines, prepare_lines
from tallyspark.operators.line_table import LineTable, kept_clean_lines
from tallyspark.session import scratch_path
from tests.helpers import raw_lines

# Lines made up for the test: repeats within and across extracts, a changed amount, unusable ones, nulls.
FIRST = [
    {"line_id": 1, "order_date": "01/02/2017", "sales": "5", "city": "A"}, {"line_id": 1, "order_date": "1/2/2017", "sales": "5", "city": "A"},
    {"line_id": 2, "order_date": "03/02/2017", "sales": "7.5", "city": None, "state": "B"}, {"line_id": 3, "order_date": "03/02/2017", "sales": "abc"},
]
SECOND = [
    {"line_id": 1, "order_date": "01/02/2017", "sales": "5", "city": "A", "extract_id": "EX2"}, {"line_id": 1, "order_date": "01/02/2017", "sales": "6", "city": "A"},
    {"line_id": 2, "order_date": "03/02/2017", "sales": "7.5", "city": "B", "state": None}, {"line_id": 4, "order_date": "05/02/2017", "sales": "0"},
]


def same(a, b):
    return sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_added_extracts_equal_a_full_clean(spark):
    first, second = raw_lines(spark, FIRST), raw_lines(spark, SECOND)
    table = LineTable(spark)
    table.add(first)
    table.add(second)
    table.add(second)
    assert same(table.lines(), prepare_lines(first.unionByName(second)))


def test_an_added_extract_shuffles_only_its_own_rows(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/order_lines.parquet")
    table = LineTable(spark)
    table.add(raw)
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        plan = table.new_lines(raw_lines(spark, SECOND))._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    kept = plan[plan.index("Join"):].split("FileScan")[1:]
    assert len(kept) == 1 and "Bucketed: true" in kept[0]
    above = plan[:plan.index("Bucketed: true")].rsplit("\n", 1)[0].splitlines()[-2:]
    assert not any("Exchange" in line for line in above)


def test_changed_files_are_noticed(spark):
    path = scratch_path(spark, f"raw-{uuid.uuid4().hex}")
    raw_lines(spark, FIRST).coalesce(1).write.parquet(path)
    assert kept_clean_lines(spark, path).count() == 2
    raw_lines(spark, SECOND).coalesce(1).write.mode("append").parquet(path)
    assert same(kept_clean_lines(spark, path), prepare_lines(spark.read.parquet(path)))
    raw_lines(spark, SECOND[:1]).coalesce(1).write.mode("overwrite").parquet(path)
    assert kept_clean_lines(spark, path).count() == 1


def test_a_removed_table_is_made_again(spark):
    path = scratch_path(spark, f"raw-{uuid.uuid4().hex}")
    raw_lines(spark, FIRST).write.parquet(path)
    found = kept_clean_lines(spark, path)
    for file in found.inputFiles():
        shutil.rmtree(file.removeprefix("file://").rsplit("/", 1)[0], ignore_errors=True)
    assert kept_clean_lines(spark, path).agg(F.sum("sales")).first()[0] == 12.5


def test_whole_lines_are_shuffled_once_before_they_are_compared(spark):
    raw = raw_lines(spark, FIRST + SECOND)
    for lines in (LineTable(spark).new_lines(raw), current_lines(raw)):
        plan = lines._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange ") == 1
        assert "Aggregate" not in plan[plan.index("Exchange "):]


def test_a_task_compares_no_more_lines_when_there_are_more(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "LINES_PER_TASK", 10)
    raw = raw_lines(spark, [{"order_date": "01/02/2017", "sales": "5"}] * 300)
    table = LineTable(spark)
    table.add(raw)
    assert table.buckets == 30
    assert table.lines().count() == 300
    assert current_lines(raw).count() == 300


def test_lines_are_dealt_with_a_short_digest(spark):
    lines = LineTable(spark).new_lines(raw_lines(spark, FIRST))
    assert {len(r.content) for r in lines.collect()} == {16}
