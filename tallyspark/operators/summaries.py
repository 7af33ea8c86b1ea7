"""Sales roll-ups over clean order lines.

Every roll-up is a hash aggregate with a map-side partial step, so the shuffle
carries one row per group and partition however skewed the keys are.  Null keys
are left out, as the dashboard's group-bys do.  Sums of ``decimal(18,4)`` sales
are ``decimal(28,4)``, so totals do not depend on partitioning; means are
doubles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.ranking import rank_all, top_n

SALES_SUM_TYPE = "decimal(28,4)"


def sum_sales(col: str = "sales") -> Column:
    return F.sum(col).cast(SALES_SUM_TYPE)


def mean_sales(col: str = "sales") -> Column:
    """Mean of a decimal column as a double (sum / count)."""
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))


def sales_by(lines: DataFrame, dim: str) -> DataFrame:
    """Summed sales per non-null value of ``dim``, ranked from best (rank 1)."""
    agg = (lines.where(F.col(dim).isNotNull())
           .groupBy(dim).agg(sum_sales().alias("sales")))
    return rank_all(agg, [F.desc("sales"), F.asc(dim)]).select(dim, "sales", "rank")


def top_by_sales(lines: DataFrame, dim: str, n: int) -> DataFrame:
    """The n values of ``dim`` with the largest summed sales, ties by value."""
    agg = (lines.where(F.col(dim).isNotNull())
           .groupBy(dim).agg(sum_sales().alias("sales")))
    return top_n(agg, [F.desc("sales"), F.asc(dim)], n).select("rank", dim, "sales")


def daily_sales(lines: DataFrame, keys: Sequence[str] = (), with_lines: bool = False) -> DataFrame:
    """Summed sales per order day (and series key); days without lines have no row."""
    keys = list(keys)
    src = lines
    for k in keys:
        src = src.where(F.col(k).isNotNull())
    aggs = [sum_sales().alias("sales")]
    if with_lines:
        aggs.append(F.count(F.lit(1)).alias("lines"))
    return src.groupBy(*keys, "order_date").agg(*aggs)


def monthly_sales(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    keys = list(keys)
    src = lines
    for k in keys:
        src = src.where(F.col(k).isNotNull())
    return (src.groupBy(*keys, "year", "month")
            .agg(sum_sales().alias("sales"))
            .select(*keys, "year", "month",
                    F.make_date("year", "month", F.lit(1)).alias("month_start"), "sales"))


def yearly_sales(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    keys = list(keys)
    src = lines
    for k in keys:
        src = src.where(F.col(k).isNotNull())
    return src.groupBy(*keys, "year").agg(sum_sales().alias("sales"))


def executive_kpis(lines: DataFrame) -> DataFrame:
    """Total and mean sales plus exact distinct orders, customers and products.

    Without a column of order ids the lines are counted, without product ids the product
    names; a figure with no column to count is null.
    """
    def distinct(*columns: str) -> Column:
        present = [F.count_distinct(c) for c in columns if c in lines.columns]
        return (present or [F.lit(None).cast("bigint")])[0]

    return lines.agg(
        sum_sales().alias("total_sales"),
        mean_sales().alias("avg_sale"),
        (distinct("order_id") if "order_id" in lines.columns else F.count(F.lit(1))).alias("orders"),
        distinct("customer_id").alias("customers"),
        distinct("product_id", "product_name").alias("products"),
    )


def approx_distinct_kpis(lines: DataFrame, log_size: int = 14) -> DataFrame:
    """Exact total sales with estimated distinct counts of orders, customers and products.

    Each partition ships a HyperLogLog sketch of at most 2**``log_size`` entries, so the key
    values themselves are never shuffled.  Small counts come out exact, large ones within
    about one percent.
    """
    keys = {"orders": "order_id", "customers": "customer_id", "products": "product_id"}
    return lines.agg(sum_sales().alias("total_sales"), *[
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, log_size)), F.lit(0)).alias(name) for name, c in keys.items()])


def stack_dimensions(lines: DataFrame, dims: Sequence[str], measures: Sequence[str] = ("sales",)) -> DataFrame:
    """One row per (line, dimension) with the dimension's value as text.

    Lets several per-dimension roll-ups share one scan: the expansion happens
    inside the map stage and the partial aggregate right after it shrinks the
    rows back before the shuffle.  Null values are dropped.
    """
    entries = [F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
               for d in dims]
    return (lines.select(F.explode(F.array(*entries)).alias("e"), *measures)
            .select("e.dimension", "e.value", *measures)
            .where(F.col("value").isNotNull()))


def dimension_totals(lines: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Summed sales, line count and mean sale per (dimension, value) in one scan."""
    return (stack_dimensions(lines, dims)
            .groupBy("dimension", "value")
            .agg(sum_sales().alias("total_sales"),
                 F.count(F.lit(1)).alias("lines"),
                 mean_sales().alias("avg_sale")))


def leaders_from_totals(totals: DataFrame, total_col: str = "total_sales") -> DataFrame:
    """Per dimension, the value with the largest total; ties to the smallest value."""
    best = F.min_by(F.struct("value", total_col), F.struct((-F.col(total_col)).alias("k"), F.col("value")))
    return (totals.groupBy("dimension").agg(best.alias("b"))
            .select("dimension", F.col("b.value").alias("leader"),
                    F.col(f"b.{total_col}").cast(SALES_SUM_TYPE).alias("sales")))


def dimension_leaders(lines: DataFrame, dims: Sequence[str] = ("region", "category", "segment", "ship_mode", "state")) -> DataFrame:
    """The best value of each dimension by summed sales, all from one scan."""
    dims = [d for d in dims if d in lines.columns]
    totals = (stack_dimensions(lines, dims).groupBy("dimension", "value")
              .agg(sum_sales().alias("total_sales")))
    return leaders_from_totals(totals)


def demand_stats(lines: DataFrame, dims: Sequence[str] = ("category", "region", "segment", "ship_mode"),
                 without_mean: Sequence[str] = ("ship_mode",)) -> DataFrame:
    """Sum, line count and mean sale per value of each dimension, ranked within it."""
    totals = dimension_totals(lines, dims)
    totals = totals.withColumn(
        "avg_sale",
        F.when(F.col("dimension").isin(*without_mean), F.lit(None).cast("double"))
        .otherwise(F.col("avg_sale")) if without_mean else F.col("avg_sale"))
    ranked = rank_all(totals, [F.desc("total_sales"), F.asc("value")], partition_by=["dimension"])
    return ranked.select("dimension", "value", "total_sales", "lines", "avg_sale", "rank")


def executive_summary(lines: DataFrame) -> DataFrame:
    """Headline KPIs plus the best region, category and segment, as one row.

    The best value of a column that the lines do not have is ``N/A``.
    """
    kpis = executive_kpis(lines)
    dims = ("region", "category", "segment")
    present = [d for d in dims if d in lines.columns]
    if present:
        # All leaders come from one aggregate of one row, attached as an uncorrelated scalar subquery.
        best = dimension_leaders(lines, present).agg(
            F.struct(*[F.max(F.when(F.col("dimension") == d, F.col("leader"))).alias(d) for d in present]).alias("best"))
        kpis = kpis.withColumn("_best", best.scalar())
    return kpis.select("*", *[(F.col("_best")[d] if d in present else F.lit("N/A")).alias(f"best_{d}")
                              for d in dims]).drop("_best")
