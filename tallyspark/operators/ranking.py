"""Ranking helpers for aggregated tables.

Rankings run on aggregated rows (one per dimension value), never on order lines.
``top_n`` plans as a ``TakeOrderedAndProject``: each partition keeps its best n
rows and only those reach the final task.  ``rank_all`` numbers every row of an
aggregate with a global window; it is meant for aggregates whose size is bounded
by a dimension's cardinality (regions, categories, product names).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(by: list[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in by]


def rank_all(df: DataFrame, by: list[Column | str], rank_col: str = "rank",
             partition_by: list[str] | None = None) -> DataFrame:
    """Add a gap-free 1-based rank in the given order (ties must be broken by ``by``)."""
    w = Window.orderBy(*_order(by))
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(*_order(by))
    return df.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_n(df: DataFrame, by: list[Column | str], n: int, rank_col: str = "rank") -> DataFrame:
    """The first n rows in the given order, numbered from 1."""
    limited = df.orderBy(*_order(by)).limit(n)
    return rank_all(limited, by, rank_col)


def top_n_per_group(df: DataFrame, group_cols: list[str], by: list[Column | str], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first n rows of every group, numbered from 1 within the group.

    The filter on a row_number window lets Spark insert a per-partition group
    limit before the shuffle, so at most n rows per group and partition move.
    """
    ranked = rank_all(df, by, rank_col, partition_by=group_cols)
    return ranked.where(F.col(rank_col) <= n)


def rank_distributed(df: DataFrame, score: str, tie_breaker: str, descending: bool = True,
                     rank_col: str = "rank", buckets: int = 64) -> DataFrame:
    """Gap-free rank by ``score`` (ties by ``tie_breaker`` ascending) without a single-task sort.

    Boundaries from an approximate-percentile sketch of the score (one small
    aggregate, read once) split the rows
    into ordered buckets; rows are numbered within their bucket in parallel and
    shifted by the number of rows in the buckets ahead of them (a table with one
    row per bucket).  The bucket of a row is a pure function of its score and
    the boundaries, so the result is exact and deterministic; only rows that
    share a score value share a bucket.
    """
    s = F.col(score).cast("double")
    # The boundaries are a handful of numbers; they are fetched once and inlined.
    found = df.agg(F.percentile_approx(s, [i / buckets for i in range(1, buckets)], 10000)).first()[0]
    bounds = sorted({float(b) for b in (found or [])})
    # The bucket is the number of boundaries ahead of the row's score.
    ahead_of = (lambda b: F.lit(b) > s) if descending else (lambda b: F.lit(b) < s)
    bucket = F.lit(0)
    for b in bounds:
        bucket = bucket + F.when(ahead_of(b), F.lit(1)).otherwise(F.lit(0))
    # Null scores sort last when descending and first when ascending, as Spark sorts them.
    bucket = F.when(s.isNull(), F.lit(len(bounds) + 1 if descending else -1)).otherwise(bucket)
    order = [F.desc(score) if descending else F.asc(score), F.asc(tie_breaker)]
    tagged = df.withColumn("_bucket", bucket.cast("int"))
    local = tagged.withColumn("_local", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order)))
    sizes = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    ahead = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_n").over(ahead), F.lit(0)).alias("_offset"))
    # One row per bucket, so the offsets table is small by construction.
    ranked = local.join(F.broadcast(offsets), "_bucket")
    return ranked.withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("int")).drop(
        "_bucket", "_local", "_offset")
