"""Jobs that look ahead and tell what to stock and promote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.operators import customers, demand, features, series_models
from tallyspark.operators.segments import with_segments
from tallyspark.operators.summaries import SALES_SUM_TYPE, daily_sales
from tallyspark.plans.common import clean_lines, with_clean_lines

SERIES_KEYS = ("region", "category")
OUTLOOK_MONTHS = 3


def series_outlook(lines: DataFrame, months: int = OUTLOOK_MONTHS) -> DataFrame:
    """Sales expected each day after the last order, of the company and of each region and category.

    Each series with enough history has its own additive model of trend and seasons, fitted on
    all its days.  The company's rows have no region and category.
    """
    daily = daily_sales(lines, keys=SERIES_KEYS)
    whole = daily_sales(lines).select(*[F.lit(None).cast("string").alias(k) for k in SERIES_KEYS], "order_date", "sales")
    # The warm-up rows of the forecasting table belong to the history as well.
    enough = features.MIN_FEATURE_ROWS + max(features.LAGS)
    series = whole.unionByName(daily).withColumns({f"_{k}": F.coalesce(F.concat(F.lit("="), k), F.lit("")) for k in SERIES_KEYS})
    names = [f"_{k}" for k in SERIES_KEYS]
    trained = series.groupBy(*names, *SERIES_KEYS).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= enough).drop("_n")
    models = series_models.fit_additive(series.join(trained.select(*names), names, "left_semi"), names)
    last = lines.agg(F.max("order_date").alias("last")).scalar()
    days = trained.withColumn("ds", F.explode(F.sequence(F.date_add(last, 1), F.add_months(last, months))))
    return series_models.additive_components(days, models, names, date_col="ds").select(*SERIES_KEYS, "ds", F.col("yhat").alias("predicted"))


def sales_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected daily sales of the three months after the last order, per series."""
    return series_outlook(clean_lines(spark, data_dir))


def inventory_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected sales of the next three months per region and category, against the same season a year ago."""
    lines = clean_lines(spark, data_dir)
    expected = series_outlook(lines).where("region is not null").groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).cast("int").alias("outlook_days"), F.sum("predicted").alias("expected_sales"))
    last = lines.agg(F.max("order_date").alias("last")).scalar()
    # 52 weeks earlier, so that weekdays agree.
    season = F.col("order_date").between(F.date_add(last, 1 - 364), F.date_add(F.add_months(last, OUTLOOK_MONTHS), -364))
    earlier = lines.where(season).groupBy(*SERIES_KEYS).agg(F.sum("sales").cast(SALES_SUM_TYPE).alias("year_ago_sales"))
    needs = expected.join(earlier, list(SERIES_KEYS), "left").fillna(0, ["year_ago_sales"])
    needs = needs.withColumn("year_ago_sales", F.col("year_ago_sales").cast(SALES_SUM_TYPE))
    needs = needs.withColumn("change", F.col("expected_sales") - F.col("year_ago_sales").cast("double"))
    regions = needs.groupBy("region").agg(F.sum("change").alias("_change"))  # a row for each region
    regions = regions.withColumn("region_rank", F.row_number().over(Window.orderBy(F.desc("_change"), "region")).cast("int"))
    return needs.join(regions.drop("_change"), "region").select(
        *SERIES_KEYS, "outlook_days", "expected_sales", "year_ago_sales", "change", "region_rank")


def product_demand_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product names in four segments by total sales, orders and mean sale."""
    scored = demand.demand_scores(clean_lines(spark, data_dir)).select("product_name", "total_sales", "orders", "avg_sale")
    return with_segments(scored, ["total_sales", "orders", "avg_sale"], order_by="total_sales")


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the customers won in each month ordered again in later months."""
    return customers.customer_retention(clean_lines(spark, data_dir))


CUSTOMER_RETENTION_SQL = with_clean_lines("""
SELECT m.cohort AS cohort_month, CAST(date_diff('month', m.cohort, m.month) AS INTEGER) AS months_since, s.customers,
       count(DISTINCT m.customer_id) AS active, count(DISTINCT m.customer_id) / s.customers AS retention,
       CAST(sum(m.sales) AS DECIMAL(28,4)) AS sales
FROM months m JOIN (SELECT cohort, count(DISTINCT customer_id) AS customers FROM months GROUP BY cohort) s USING (cohort)
GROUP BY m.cohort, m.month, s.customers
""", """months AS (
    SELECT customer_id, sales, CAST(date_trunc('month', order_date) AS DATE) AS month,
           CAST(date_trunc('month', min(order_date) OVER (PARTITION BY customer_id)) AS DATE) AS cohort
    FROM clean_lines WHERE customer_id IS NOT NULL)""")


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of product names in the same orders, and how much more often than chance they meet."""
    return customers.products_bought_together(clean_lines(spark, data_dir))


PRODUCTS_BOUGHT_TOGETHER_SQL = with_clean_lines("""
SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS orders_together,
       any_value(x.n) AS orders_a, any_value(y.n) AS orders_b,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM bought) / (any_value(x.n) * any_value(y.n)) AS lift
FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.product_name < b.product_name
JOIN names x ON x.product_name = a.product_name JOIN names y ON y.product_name = b.product_name
GROUP BY a.product_name, b.product_name
""", "bought AS (SELECT DISTINCT order_id, product_name FROM clean_lines WHERE order_id IS NOT NULL AND product_name IS NOT NULL)",
    "names AS (SELECT product_name, count(*) AS n FROM bought GROUP BY product_name)")
