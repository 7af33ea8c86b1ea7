"""Running sums within keys, of which one may hold a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.scratch import save


def running_sums(rows: DataFrame, key: str, order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """``rows`` with each of ``values`` replaced by its sum up to the row, within its key and in order.

    The rows are cut into ranges of ascending key and order, and each range is summed apart,
    so a long key is spread over tasks.  A range then adds what its first key has before it.
    The order should tell the rows of a key apart.
    """
    ranges = save(rows.repartitionByRange(key, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    totals = ranges.groupBy(key, "_range").agg(*[F.sum(v).alias(v) for v in values])
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(key, "_range", *[F.sum(v).over(earlier).alias(f"_{v}") for v in values]).where(F.col(f"_{values[0]}").isNotNull())
    # At most one key of a range began in an earlier one.
    ranges = ranges.join(F.broadcast(carried), [key, "_range"], "left")
    within = Window.partitionBy("_range", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = {v: F.sum(v).over(within) + F.coalesce(f"_{v}", F.lit(0)) for v in values}
    return ranges.withColumns(sums).select(*rows.columns)
