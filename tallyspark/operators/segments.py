"""Grouping of rows by their measures, settled by k-means over all rows."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.session import scratch_path

#: A grouping is settled when no more than this share of the rows is nearer to another group.
MOST_UNSETTLED = 0.001


def _distance(place: Column, centre: Sequence[float]) -> Column:
    return sum((place[k] - F.lit(float(c))) * (place[k] - F.lit(float(c))) for k, c in enumerate(centre))


def _nearest(place: Column, centres: Sequence[Sequence[float]]) -> Column:
    """Number of the nearest centre; the first of equally near ones."""
    return F.array_min(F.array(*[F.struct(_distance(place, c).alias("d"), F.lit(k).alias("k")) for k, c in enumerate(centres)]))


def with_segments(rows: DataFrame, measures: Sequence[str], order_by: str, groups: int = 4, into: str = "segment") -> DataFrame:
    """``rows`` with a segment from 1 to ``groups``, numbered by the mean of ``order_by``, largest first.

    Each measure is taken as ln(1 + |x|) with the sign of x and standardised.  Rows with equal
    measures share a segment, and there are fewer segments only if fewer different rows exist.
    The first centres are rows that lie far from one another; then rows move to the nearest
    centre until nearly all stay.  Measures are not null.
    """
    spark = rows.sparkSession
    logs = [F.signum(F.col(m).cast("double")) * F.log1p(F.abs(F.col(m).cast("double"))) for m in measures]
    rows = rows.withColumn("_logs", F.array(*logs))
    shape = rows.agg(F.count(F.lit(1)), *[f(F.col("_logs")[k]) for k in range(len(measures)) for f in (F.avg, F.stddev_pop)]).first()
    if not shape[0]:
        return rows.select("*", F.lit(1).alias(into)).drop("_logs")
    place = [(F.col("_logs")[k] - shape[1 + 2 * k]) / shape[2 + 2 * k] if shape[2 + 2 * k] > 1e-12 else F.lit(0.0) for k in range(len(measures))]
    path = scratch_path(spark, f"measures-{uuid.uuid4().hex}")
    rows.withColumn("_place", F.array(*place)).drop("_logs").write.parquet(path)
    rows = spark.read.parquet(path)

    def farthest(centres: list) -> tuple[float, list[float]]:
        apart = _nearest(F.col("_place"), centres)["d"] if centres else _distance(F.col("_place"), [0.0] * len(measures)) + 1
        return tuple(rows.agg(F.max(F.struct(apart.alias("d"), F.col("_place").alias("p"))).alias("far")).first()["far"])

    centres: list[list[float]] = []
    while len(centres) < groups:
        apart, far = farthest(centres)
        if apart <= 0:
            break
        centres.append(far)
    before = None
    while True:
        now = _nearest(F.col("_place"), centres)["k"]
        moved = F.count_if(now != _nearest(F.col("_place"), before)["k"]) if before else F.count(F.lit(1))
        found = rows.groupBy(now.alias("k")).agg(
            moved.alias("moved"), F.avg(F.col(order_by).cast("double")).alias("size"), *[F.avg(F.col("_place")[k]).alias(f"m{k}") for k in range(len(measures))]).collect()
        full = len(found) == len(centres)
        if full and sum(r["moved"] for r in found) <= MOST_UNSETTLED * shape[0]:
            break
        before, centres = centres, [[r[f"m{k}"] for k in range(len(measures))] for r in sorted(found)]
        if not full:  # a group ran empty and starts again at the farthest row
            centres.append(farthest(centres)[1])
            before = None
    numbers = {r["k"]: n for n, r in enumerate(sorted(found, key=lambda r: (-r["size"], r["k"])), 1)}
    number = F.create_map(*[F.lit(x) for pair in numbers.items() for x in pair])
    return rows.withColumn(into, number[_nearest(F.col("_place"), centres)["k"]]).drop("_place")
