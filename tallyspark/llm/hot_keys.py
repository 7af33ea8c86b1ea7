"""Joins on keys of which a few may hold a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is split if it has more than this share of the rows, so fewer keys than its inverse are.
HOT_SHARE = 1 / 1000


def join_spread(many: DataFrame, one: DataFrame, keys: Sequence[str], by: Sequence[str], how: str = "inner") -> DataFrame:
    """``many`` joined with ``one``, which has at most one row for each key.

    The rows of a frequent key are dealt over several tasks by the columns ``by``, which should
    tell them apart, and the row of ``one`` is repeated for each of them.  ``many`` is read
    twice, so it should be a narrow or written table.  Only the frequent keys, fewer than
    1 / ``HOT_SHARE``, are broadcast.  ``how`` is inner or left.
    """
    keys = list(keys)
    counts = many.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    share = F.col("_n") / many.agg(F.count(F.lit(1)).alias("_n")).scalar()
    hot = F.broadcast(counts.where(share > HOT_SHARE).select(*keys, F.ceil(share / HOT_SHARE).cast("int").alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1))
    many = many.join(hot, keys, "left").withColumn("_part", F.pmod(F.xxhash64(*by), parts).cast("int")).drop("_parts")
    one = one.join(hot, keys, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts")
    return many.join(one, [*keys, "_part"], how).drop("_part")
