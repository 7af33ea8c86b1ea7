"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyspark.session import scratch_path

#: Rows that go to a Python worker at once; with whole texts, Spark's usual 10,000 take much memory on both sides.
BATCH_ROWS = 1000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside pass at most ``BATCH_ROWS`` rows to Python at once; the session's own setting returns afterwards."""
    usual = spark.conf.get(_BATCH_SETTING)
    if not 0 < int(usual) <= BATCH_ROWS:
        spark.conf.set(_BATCH_SETTING, str(BATCH_ROWS))
    try:
        yield
    finally:
        spark.conf.set(_BATCH_SETTING, usual)


def save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    The result no longer depends on the plan of ``df`` or on any executor, and its file
    size is known to the optimiser, so a small table is broadcast and a large one is not.
    """
    path = scratch_path(df.sparkSession, f"{name}-{uuid.uuid4().hex}")
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
