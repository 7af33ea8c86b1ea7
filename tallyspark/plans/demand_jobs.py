"""Demand score, top-demand products and advice jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import demand as D
from tallyspark.plans.common import clean_lines, with_clean_lines
from tallyspark.sources.tables import read_advice_rules

_SCORES_CTE = """scores AS (
  SELECT product_name, CAST(sum(sales) AS DECIMAL(28,4)) AS total_sales,
         count(order_id) AS orders, CAST(sum(sales) AS DOUBLE) / count(*) AS avg_sale,
         0.6 * CAST(sum(sales) AS DOUBLE) + 0.3 * CAST(count(order_id) AS DOUBLE)
           + 0.1 * (CAST(sum(sales) AS DOUBLE) / count(*)) AS demand_score
  FROM clean_lines WHERE product_name IS NOT NULL GROUP BY product_name)"""

# Demand score of every product name, ranked.
DEMAND_SCORE_SQL = with_clean_lines("""
SELECT product_name, total_sales, orders, avg_sale, demand_score,
       CAST(row_number() OVER (ORDER BY demand_score DESC, product_name) AS INTEGER) AS rank
FROM scores""", _SCORES_CTE)

# The twenty highest demand scores.
TOP_DEMAND_PRODUCTS_SQL = with_clean_lines("""
SELECT CAST(row_number() OVER (ORDER BY demand_score DESC, product_name) AS INTEGER) AS rank,
       product_name, total_sales, orders, avg_sale, demand_score
FROM scores ORDER BY rank LIMIT 20""", _SCORES_CTE)


def _leader_sql(dim: str) -> str:
    return f"""SELECT '{dim}' AS dimension, 'sales' AS ranked_by, arg_min({dim}, (-total, {dim})) AS subject
FROM (SELECT {dim}, sum(sales) AS total FROM clean_lines WHERE {dim} IS NOT NULL GROUP BY {dim})
HAVING count(*) > 0"""


_SUBJECTS_CTE = "subjects AS (" + " UNION ALL ".join(
    [_leader_sql(d) for d in ("category", "region", "segment", "ship_mode", "state", "product_name",
                              "sub_category", "city", "customer_name", "country")]
    + ["SELECT 'product_name', 'demand_score', arg_min(product_name, (-demand_score, product_name)) "
       "FROM scores HAVING count(*) > 0"]) + ")"

# Advice per rule: the rule's winner put into its template.
RECOMMENDATIONS_SQL = with_clean_lines("""
SELECT r.rule_id, r.area, s.subject, replace(r.advice, '{subject}', s.subject) AS text
FROM advice_rules r JOIN subjects s ON r.dimension = s.dimension AND r.ranked_by = s.ranked_by""",
    _SCORES_CTE, _SUBJECTS_CTE)

# Winner and short action per rule.
RECOMMENDATION_REPORT_SQL = with_clean_lines("""
SELECT r.rule_id, r.area, s.subject, r.action
FROM advice_rules r JOIN subjects s ON r.dimension = s.dimension AND r.ranked_by = s.ranked_by""",
    _SCORES_CTE, _SUBJECTS_CTE)


def demand_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product name with its demand score (0.6 sales + 0.3 lines + 0.1 mean sale), ranked."""
    return D.demand_score(clean_lines(spark, data_dir))


def top_demand_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty product names with the highest demand score."""
    return D.top_demand_products(clean_lines(spark, data_dir))


def recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One advice text per rule, naming the rule's leading value."""
    return D.recommendations(clean_lines(spark, data_dir), read_advice_rules(spark, data_dir)).select(
        "rule_id", "area", "subject", "text")


def recommendation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading value of every advice rule with the rule's short action."""
    return D.recommendation_report(clean_lines(spark, data_dir), read_advice_rules(spark, data_dir))
