"""Product demand score and the rule-based advice built on the leaders.

The demand score weighs a product's summed sales, its number of order lines
and its mean sale with fixed weights.  The terms are not rescaled, so summed
sales dominate, exactly as the dashboard defines the score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.ranking import rank_distributed, top_n
from tallyspark.operators.summaries import leaders_from_totals, mean_sales, stack_dimensions, sum_sales

# Weights of total sales, order lines and mean sale in the demand score.
DEMAND_WEIGHTS = (0.6, 0.3, 0.1)


def demand_scores(lines: DataFrame, dim: str = "product_name",
                  weights: Sequence[float] = DEMAND_WEIGHTS) -> DataFrame:
    """Per value of ``dim``: total_sales, orders, avg_sale and demand_score.

    ``orders`` counts lines with an order id (lines, not distinct orders); when
    the input has no order_id column every line counts.
    """
    w_total, w_orders, w_mean = weights
    orders = F.count("order_id") if "order_id" in lines.columns else F.count(F.lit(1))
    agg = (lines.where(F.col(dim).isNotNull()).groupBy(dim)
           .agg(sum_sales().alias("total_sales"), orders.alias("orders"),
                mean_sales().alias("avg_sale")))
    score = (F.lit(w_total) * F.col("total_sales").cast("double")
             + F.lit(w_orders) * F.col("orders").cast("double")
             + F.lit(w_mean) * F.col("avg_sale"))
    return agg.withColumn("demand_score", score)


def demand_score(lines: DataFrame) -> DataFrame:
    """Every product name with its demand score, ranked from the highest.

    Product names are as many as the catalogue has, so the ranking is spread
    over many tasks rather than sorted in one.
    """
    scored = demand_scores(lines)
    return rank_distributed(scored, "demand_score", "product_name").select(
        "product_name", "total_sales", "orders", "avg_sale", "demand_score", "rank")


def top_demand_products(lines: DataFrame, n: int = 20) -> DataFrame:
    return top_n(demand_scores(lines), [F.desc("demand_score"), F.asc("product_name")], n).select(
        "rank", "product_name", "total_sales", "orders", "avg_sale", "demand_score")


def rule_subjects(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """The winner of every advice rule.

    A rule names a column of the clean lines (``dimension``) and a ranking
    (``ranked_by``: ``sales`` or ``demand_score``).  The winner is the non-null
    value with the largest summed sales or demand score; ties go to the smallest
    value.  Rules whose column has no non-null value have no winner.

    The rule table is configuration (a handful of rows); its dimension names are
    read once to decide which columns to roll up, so the lines are scanned for
    exactly the columns the rules need.
    """
    wanted = rules.select("dimension", "ranked_by").distinct().collect()
    by_sales = sorted({r.dimension for r in wanted if r.ranked_by == "sales" and r.dimension in lines.columns})
    by_score = sorted({r.dimension for r in wanted if r.ranked_by == "demand_score" and r.dimension in lines.columns})
    parts = []
    if by_sales:
        totals = (stack_dimensions(lines, by_sales).groupBy("dimension", "value")
                  .agg(sum_sales().alias("total")))
        parts.append(leaders_from_totals(totals, "total")
                     .select("dimension", F.lit("sales").alias("ranked_by"),
                             F.col("leader").alias("subject")))
    for dim in by_score:
        scored = demand_scores(lines, dim).select(
            F.lit(dim).alias("dimension"), F.col(dim).cast("string").alias("value"),
            F.col("demand_score"))
        parts.append(leaders_from_totals(scored, "demand_score")
                     .select("dimension", F.lit("demand_score").alias("ranked_by"),
                             F.col("leader").alias("subject")))
    if not parts:
        return lines.sparkSession.createDataFrame([], "dimension string, ranked_by string, subject string")
    subjects = parts[0]
    for p in parts[1:]:
        subjects = subjects.unionByName(p)
    return subjects


def recommendations(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """One advice row per rule with a winner: the template filled with the winner."""
    subjects = rule_subjects(lines, rules)
    joined = F.broadcast(rules).join(subjects, ["dimension", "ranked_by"])
    return joined.select("rule_id", "area", "subject",
                         F.replace(F.col("advice"), F.lit("{subject}"), F.col("subject")).alias("text"),
                         "action")


def recommendation_report(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """The same winners with each rule's short fixed action."""
    return recommendations(lines, rules).select("rule_id", "area", "subject", "action")
