"""Sales roll-ups, rankings and headline figures over the clean order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import summaries as S
from tallyspark.plans.common import clean_lines, with_clean_lines

RANKED_DIMENSIONS = ("category", "region", "segment", "ship_mode", "state", "sub_category")


def _sales_by_sql(dim: str) -> str:
    return with_clean_lines(f"""
SELECT {dim}, CAST(sum(sales) AS DECIMAL(28,4)) AS sales,
       CAST(row_number() OVER (ORDER BY sum(sales) DESC, {dim}) AS INTEGER) AS rank
FROM clean_lines WHERE {dim} IS NOT NULL GROUP BY {dim}""")


def _top_sql(dim: str, n: int) -> str:
    return with_clean_lines(f"""
SELECT CAST(row_number() OVER (ORDER BY sum(sales) DESC, {dim}) AS INTEGER) AS rank,
       {dim}, CAST(sum(sales) AS DECIMAL(28,4)) AS sales
FROM clean_lines WHERE {dim} IS NOT NULL GROUP BY {dim}
ORDER BY rank LIMIT {n}""")


# Summed sales per value of one dimension, ranked from best.
SALES_BY_CATEGORY_SQL = _sales_by_sql("category")
SALES_BY_REGION_SQL = _sales_by_sql("region")
SALES_BY_SEGMENT_SQL = _sales_by_sql("segment")
SALES_BY_SHIP_MODE_SQL = _sales_by_sql("ship_mode")
SALES_BY_STATE_SQL = _sales_by_sql("state")
SALES_BY_SUB_CATEGORY_SQL = _sales_by_sql("sub_category")

# Best n values of one dimension.
TOP_STATES_SQL = _top_sql("state", 10)
TOP_CITIES_SQL = _top_sql("city", 10)
TOP_PRODUCTS_SQL = _top_sql("product_name", 10)
TOP_CUSTOMERS_SQL = _top_sql("customer_name", 10)
TOP_SUB_CATEGORIES_SQL = _top_sql("sub_category", 15)


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed sales per category, ranked from best."""
    return S.sales_by(clean_lines(spark, data_dir), "category")


def sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed sales per region, ranked from best."""
    return S.sales_by(clean_lines(spark, data_dir), "region")


def sales_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed sales per customer segment, ranked from best."""
    return S.sales_by(clean_lines(spark, data_dir), "segment")


def sales_by_ship_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed sales per ship mode, ranked from best."""
    return S.sales_by(clean_lines(spark, data_dir), "ship_mode")


def sales_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed sales per state, ranked from best."""
    return S.sales_by(clean_lines(spark, data_dir), "state")


def sales_by_sub_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed sales per sub-category, ranked from best."""
    return S.sales_by(clean_lines(spark, data_dir), "sub_category")


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best states by summed sales."""
    return S.top_by_sales(clean_lines(spark, data_dir), "state", 10)


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best cities by name; namesakes in different states count as one city."""
    return S.top_by_sales(clean_lines(spark, data_dir), "city", 10)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best product names (a name may cover several product ids)."""
    return S.top_by_sales(clean_lines(spark, data_dir), "product_name", 10)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best customer names; namesakes merge, as the dashboard shows names."""
    return S.top_by_sales(clean_lines(spark, data_dir), "customer_name", 10)


def top_sub_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen best sub-categories by summed sales."""
    return S.top_by_sales(clean_lines(spark, data_dir), "sub_category", 15)


# Company-wide sales per order day.
DAILY_SALES_SQL = with_clean_lines("""
SELECT order_date, CAST(sum(sales) AS DECIMAL(28,4)) AS sales
FROM clean_lines GROUP BY order_date""")

# Company-wide sales per calendar month.
MONTHLY_SALES_SQL = with_clean_lines("""
SELECT year, month, make_date(year, month, 1) AS month_start,
       CAST(sum(sales) AS DECIMAL(28,4)) AS sales
FROM clean_lines GROUP BY year, month""")

# Company-wide sales per calendar year.
YEARLY_SALES_SQL = with_clean_lines("""
SELECT year, CAST(sum(sales) AS DECIMAL(28,4)) AS sales FROM clean_lines GROUP BY year""")

# Monthly sales per region.
MONTHLY_SALES_BY_REGION_SQL = with_clean_lines("""
SELECT region, year, month, make_date(year, month, 1) AS month_start,
       CAST(sum(sales) AS DECIMAL(28,4)) AS sales
FROM clean_lines WHERE region IS NOT NULL GROUP BY region, year, month""")

# Daily sales and line counts per region and category series.
DAILY_SALES_BY_REGION_CATEGORY_SQL = with_clean_lines("""
SELECT region, category, order_date, CAST(sum(sales) AS DECIMAL(28,4)) AS sales,
       count(*) AS lines
FROM clean_lines WHERE region IS NOT NULL AND category IS NOT NULL
GROUP BY region, category, order_date""")


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company-wide sales per order day; days without lines have no row."""
    return S.daily_sales(clean_lines(spark, data_dir))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company-wide sales per calendar month."""
    return S.monthly_sales(clean_lines(spark, data_dir))


def yearly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company-wide sales per calendar year."""
    return S.yearly_sales(clean_lines(spark, data_dir))


def monthly_sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales of every region."""
    return S.monthly_sales(clean_lines(spark, data_dir), keys=("region",))


def daily_sales_by_region_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales and line counts of every region and category series."""
    return S.daily_sales(clean_lines(spark, data_dir), keys=("region", "category"), with_lines=True)


# Headline totals with exact distinct counts.
EXECUTIVE_KPIS_SQL = with_clean_lines("""
SELECT CAST(sum(sales) AS DECIMAL(28,4)) AS total_sales,
       CAST(sum(sales) AS DOUBLE) / count(*) AS avg_sale,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       count(DISTINCT product_id) AS products
FROM clean_lines""")


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and mean sales with exact distinct orders, customers and products."""
    return S.executive_kpis(clean_lines(spark, data_dir))


def approx_distinct_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales with sketch-based distinct orders, customers and products."""
    return S.approx_distinct_kpis(clean_lines(spark, data_dir))


def _leader_sql(dim: str) -> str:
    return f"""
SELECT '{dim}' AS dimension, arg_min({dim}, (-total, {dim})) AS leader,
       CAST(max(total) AS DECIMAL(28,4)) AS sales
FROM (SELECT {dim}, sum(sales) AS total FROM clean_lines WHERE {dim} IS NOT NULL GROUP BY {dim})
HAVING count(*) > 0"""


# Best value of each of five dimensions by summed sales.
DIMENSION_LEADERS_SQL = with_clean_lines(" UNION ALL ".join(
    _leader_sql(d) for d in ("region", "category", "segment", "ship_mode", "state")))


def dimension_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The value with the largest summed sales for region, category, segment, ship mode and state."""
    return S.dimension_leaders(clean_lines(spark, data_dir))


# Headline totals plus the best region, category and segment.
EXECUTIVE_SUMMARY_SQL = with_clean_lines("""
SELECT CAST(sum(sales) AS DECIMAL(28,4)) AS total_sales,
       CAST(sum(sales) AS DOUBLE) / count(*) AS avg_sale,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       count(DISTINCT product_id) AS products,
       (SELECT leader FROM leaders WHERE dimension = 'region') AS best_region,
       (SELECT leader FROM leaders WHERE dimension = 'category') AS best_category,
       (SELECT leader FROM leaders WHERE dimension = 'segment') AS best_segment
FROM clean_lines""", "leaders AS (" + " UNION ALL ".join(
    _leader_sql(d) for d in ("region", "category", "segment")) + ")")


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline totals, distinct counts and the best region, category and segment in one row."""
    return S.executive_summary(clean_lines(spark, data_dir))


def _demand_stats_sql(dim: str) -> str:
    avg = "NULL::DOUBLE" if dim == "ship_mode" else "CAST(sum(sales) AS DOUBLE) / count(*)"
    return f"""
SELECT '{dim}' AS dimension, {dim} AS value, CAST(sum(sales) AS DECIMAL(28,4)) AS total_sales,
       count(*) AS lines, {avg} AS avg_sale,
       CAST(row_number() OVER (ORDER BY sum(sales) DESC, {dim}) AS INTEGER) AS rank
FROM clean_lines WHERE {dim} IS NOT NULL GROUP BY {dim}"""


# Per-dimension totals, line counts and means for the demand page.
DEMAND_STATS_SQL = with_clean_lines(" UNION ALL ".join(
    _demand_stats_sql(d) for d in ("category", "region", "segment", "ship_mode")))


def demand_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed sales, line count and mean sale per value of category, region, segment and ship mode."""
    return S.demand_stats(clean_lines(spark, data_dir))
