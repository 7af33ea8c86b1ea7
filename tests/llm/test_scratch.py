"""Intermediate tables: how many rows go to Python at once while they are written."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from tallyspark.llm.scratch import BATCH_ROWS, save

SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def test_saved_rows_reach_python_in_small_batches(spark):
    @F.pandas_udf("long")
    def batch_size(ids: pd.Series) -> pd.Series:
        return pd.Series([len(ids)] * len(ids))

    usual = spark.conf.get(SETTING)
    saved = save(spark.range(0, 2500, 1, 1).select("id", batch_size("id").alias("size")), "batches")
    assert saved.agg(F.count("*"), F.max("size")).first() == (2500, BATCH_ROWS)
    assert spark.conf.get(SETTING) == usual
