"""Exact interpolated quantiles without gathering the values.

The values are counted, and the counts are laid out in ranges of ascending value.  With the
totals of the ranges before it, each range knows which ranks it holds, so only the values at
the wanted ranks leave the tasks, however often one value occurs.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import scratch_path


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float]) -> list[float | None]:
    """Exact interpolated quantiles of a numeric column (nulls ignored).

    The quantile at fraction p sits at 0-based position p*(n-1) of the ascending values,
    interpolating linearly between the two neighbouring ranks.
    """
    spark = df.sparkSession
    counts = df.select(F.col(col).cast("double").alias("v")).dropna().groupBy("v").agg(F.count(F.lit(1)).alias("n"))
    path = scratch_path(spark, f"value-counts-{uuid.uuid4().hex}")
    counts.repartitionByRange("v").withColumn("part", F.spark_partition_id()).write.parquet(path)
    counts = spark.read.schema("v double, n long, part int").parquet(path)
    # One row for each range.
    totals = counts.groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect()
    total = sum(r["n"] for r in totals)
    if not total:
        return [None for _ in probs]
    positions = [p * (total - 1) for p in probs]
    ranks = sorted({r for p in positions for r in (math.floor(p), math.ceil(p))})
    before, found = 0, F.lit(None).cast("long")
    for r in totals:
        if any(before <= rank < before + r["n"] for rank in ranks):
            found = F.when(F.col("part") == r["part"], F.lit(before)).otherwise(found)
        before += r["n"]
    running = F.sum("n").over(Window.partitionBy("part").orderBy("v"))
    placed = counts.withColumn("before", found).where("before is not null").withColumn("last", F.col("before") + running)
    wanted = placed.withColumn("rank", F.explode(F.array(*map(F.lit, ranks)))).where("rank < last and rank >= last - n")
    value = {r["rank"]: r["v"] for r in wanted.select("rank", "v").collect()}
    return [value[math.floor(p)] + (p - math.floor(p)) * (value[math.ceil(p)] - value[math.floor(p)]) for p in positions]


#: Size of a KLL sketch; ranks are then off by less than 1% of the values.
SKETCH_SIZE = 400


def daily_sketches(lines: DataFrame, col: str = "sales", day: str = "order_date") -> DataFrame:
    """A KLL sketch of a column's values for each day: the day, sketch.

    Sketches merge, so a table of them gives the quantiles of any period without its lines.
    """
    value = F.col(col).cast("double")
    return lines.where(value.isNotNull()).groupBy(day).agg(F.kll_sketch_agg_double(value, SKETCH_SIZE).alias("sketch"))


def sketched_quantiles(sketches: DataFrame, probs: Sequence[float], keys: Sequence[str | Column] = ()) -> DataFrame:
    """Count and approximate quantiles over all sketches of each key: keys, count, quantiles."""
    merged = sketches.groupBy(*keys).agg(F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("_all"))
    merged = merged.where(F.kll_sketch_get_n_double("_all") > 0)
    quantiles = F.array(*[F.kll_sketch_get_quantile_double("_all", F.lit(float(p))) for p in probs])
    return merged.select("*", F.kll_sketch_get_n_double("_all").alias("count"), quantiles.alias("quantiles")).drop("_all")
