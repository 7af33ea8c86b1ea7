"""Feature jobs over the company-wide and per-series daily sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import features as FT
from tallyspark.operators.summaries import daily_sales
from tallyspark.plans.common import clean_lines, with_clean_lines

SERIES_KEYS = ("region", "category")

DAILY_CTE = "daily AS (SELECT order_date, CAST(sum(sales) AS DECIMAL(28,4)) AS sales FROM clean_lines GROUP BY order_date)"
DENSE_CTE = ("dense AS (SELECT CAST(d AS DATE) AS order_date, coalesce(daily.sales, 0)::DECIMAL(28,4) AS sales, "
          "daily.sales IS NULL AS filled FROM (SELECT unnest(generate_series(min(order_date), max(order_date), "
          "INTERVAL 1 DAY)) AS d FROM daily) g LEFT JOIN daily ON daily.order_date = CAST(g.d AS DATE))")


def _daily(spark, data_dir):
    return daily_sales(clean_lines(spark, data_dir))


# Zero-filled company-wide daily series.
FILL_MISSING_DAYS_SQL = with_clean_lines("SELECT order_date, sales, filled FROM dense", DAILY_CTE, DENSE_CTE)


def fill_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company-wide daily series with every calendar day present; added days carry zero sales."""
    return FT.fill_missing_days(_daily(spark, data_dir))


# Sales 1, 7 and 30 observed days earlier.
LAG_FEATURES_SQL = with_clean_lines("""
SELECT order_date, sales,
       CAST(lag(sales, 1) OVER w AS DOUBLE) AS lag_1, CAST(lag(sales, 7) OVER w AS DOUBLE) AS lag_7,
       CAST(lag(sales, 30) OVER w AS DOUBLE) AS lag_30
FROM daily WINDOW w AS (ORDER BY order_date)""", DAILY_CTE)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales 1, 7 and 30 observed days (rows) earlier for every day of the daily series."""
    return FT.lag_features(_daily(spark, data_dir))


def _roll(k: int, current: bool) -> str:
    frame = f"ROWS BETWEEN {k - 1} PRECEDING AND CURRENT ROW" if current else \
        f"ROWS BETWEEN {k} PRECEDING AND 1 PRECEDING"
    return (f"CASE WHEN count(sales) OVER (ORDER BY order_date {frame}) = {k} "
            f"THEN avg(CAST(sales AS DOUBLE)) OVER (ORDER BY order_date {frame}) END")


# Trailing 7- and 30-row means including the current day.
ROLLING_FEATURES_SQL = with_clean_lines(f"""
SELECT order_date, sales, {_roll(7, True)} AS rolling_7, {_roll(30, True)} AS rolling_30 FROM daily""", DAILY_CTE)
# Trailing 7- and 30-row means of the rows before the current day.
ROLLING_FEATURES_EXCLUDING_CURRENT_SQL = with_clean_lines(f"""
SELECT order_date, sales, {_roll(7, False)} AS rolling_7, {_roll(30, False)} AS rolling_30 FROM daily""", DAILY_CTE)


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 7- and 30-row mean sales, the current day included."""
    return FT.rolling_features(_daily(spark, data_dir))


def rolling_features_excluding_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 7- and 30-row mean sales of the days before the current one."""
    return FT.rolling_features(_daily(spark, data_dir), include_current=False)


# Sales exactly 1, 7 and 30 calendar days earlier over the zero-filled series.
GAP_AWARE_LAG_FEATURES_SQL = with_clean_lines("""
SELECT d.order_date, d.sales, CAST(d1.sales AS DOUBLE) AS lag_1_day, CAST(d7.sales AS DOUBLE) AS lag_7_day,
       CAST(d30.sales AS DOUBLE) AS lag_30_day
FROM dense d
LEFT JOIN dense d1 ON d1.order_date = d.order_date - 1
LEFT JOIN dense d7 ON d7.order_date = d.order_date - 7
LEFT JOIN dense d30 ON d30.order_date = d.order_date - 30""", DAILY_CTE, DENSE_CTE)


def gap_aware_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales exactly 1, 7 and 30 calendar days earlier over the zero-filled series."""
    dense = FT.fill_missing_days(_daily(spark, data_dir)).drop("filled")
    return FT.gap_aware_lags(dense)


def _features_sql(keys: tuple[str, ...], source: str) -> str:
    part = f"PARTITION BY {', '.join(keys)} " if keys else ""
    k = "".join(f"{c}, " for c in keys)

    def roll(n):
        frame = f"ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW"
        return (f"CASE WHEN count(sales) OVER ({part}ORDER BY order_date {frame}) = {n} "
                f"THEN avg(CAST(sales AS DOUBLE)) OVER ({part}ORDER BY order_date {frame}) END")
    return f"""SELECT * FROM (
SELECT {k}order_date, sales, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(quarter(order_date) AS INTEGER) AS quarter, CAST(weekofyear(order_date) AS INTEGER) AS week,
       CAST(day(order_date) AS INTEGER) AS day, CAST(isodow(order_date) - 1 AS INTEGER) AS day_of_week,
       CAST(dayofyear(order_date) AS INTEGER) AS day_of_year,
       CAST(isodow(order_date) >= 6 AS INTEGER) AS is_weekend,
       CAST(lag(sales, 1) OVER ({part}ORDER BY order_date) AS DOUBLE) AS lag_1,
       CAST(lag(sales, 7) OVER ({part}ORDER BY order_date) AS DOUBLE) AS lag_7,
       CAST(lag(sales, 30) OVER ({part}ORDER BY order_date) AS DOUBLE) AS lag_30,
       {roll(7)} AS rolling_7, {roll(30)} AS rolling_30
FROM {source}) WHERE lag_30 IS NOT NULL AND rolling_30 IS NOT NULL AND lag_7 IS NOT NULL
  AND lag_1 IS NOT NULL AND rolling_7 IS NOT NULL"""


FEATURES_CTE = "features AS (" + _features_sql((), "daily") + ")"

# The company-wide forecasting table.
FORECAST_FEATURES_SQL = with_clean_lines("SELECT * FROM features", DAILY_CTE, FEATURES_CTE)


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company-wide forecasting table: calendar parts, lags and rolling means, warm-up dropped."""
    return FT.forecast_features(_daily(spark, data_dir))


KEYED_DAILY_CTE = ("kdaily AS (SELECT region, category, order_date, CAST(sum(sales) AS DECIMAL(28,4)) AS sales "
                "FROM clean_lines WHERE region IS NOT NULL AND category IS NOT NULL "
                "GROUP BY region, category, order_date)")

# The forecasting table per region and category series.
FORECAST_FEATURES_BY_REGION_CATEGORY_SQL = with_clean_lines(
    _features_sql(SERIES_KEYS, "kdaily"), KEYED_DAILY_CTE)


def _keyed_daily(spark, data_dir):
    return daily_sales(clean_lines(spark, data_dir), keys=SERIES_KEYS)


def forecast_features_by_region_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecasting table built within every region and category series."""
    return FT.forecast_features(_keyed_daily(spark, data_dir), keys=SERIES_KEYS)


# Train and test rows of the company-wide forecasting table.
CHRONOLOGICAL_SPLIT_SQL = with_clean_lines("""
SELECT order_date, CAST(row_number() OVER (ORDER BY order_date) AS INTEGER) AS position,
       CASE WHEN row_number() OVER (ORDER BY order_date) <= floor(0.8 * count(*) OVER ()) THEN 'train'
            ELSE 'test' END AS split
FROM features""", DAILY_CTE, FEATURES_CTE)


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position and train/test split (first 80 percent train) of the forecasting table."""
    return FT.chronological_split(forecast_features(spark, data_dir)).select("order_date", "position", "split")


# Feature rows and trainability per series, the company-wide one included.
HISTORY_CHECK_SQL = with_clean_lines("""
SELECT NULL::VARCHAR AS region, NULL::VARCHAR AS category, (SELECT count(*) FROM features) AS feature_rows,
       (SELECT count(*) FROM features) >= 40 AS trainable
UNION ALL
SELECT s.region, s.category, coalesce(c.n, 0) AS feature_rows, coalesce(c.n, 0) >= 40 AS trainable
FROM (SELECT DISTINCT region, category FROM kdaily) s
LEFT JOIN (SELECT region, category, count(*) AS n FROM kfeatures GROUP BY region, category) c
USING (region, category)""", DAILY_CTE, FEATURES_CTE, KEYED_DAILY_CTE,
    "kfeatures AS (" + _features_sql(SERIES_KEYS, "kdaily") + ")")


def history_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows per series and whether the series has enough history to train models."""
    lines = clean_lines(spark, data_dir)
    daily = daily_sales(lines)
    keyed = daily_sales(lines, keys=SERIES_KEYS)
    whole = FT.forecast_features(daily).agg(F.count(F.lit(1)).alias("feature_rows")).select(
        F.lit(None).cast("string").alias("region"), F.lit(None).cast("string").alias("category"),
        "feature_rows", (F.col("feature_rows") >= FT.MIN_FEATURE_ROWS).alias("trainable"))
    per_series = FT.feature_row_counts(FT.forecast_features(keyed, keys=SERIES_KEYS),
                                       keyed.select(*SERIES_KEYS).distinct(), SERIES_KEYS)
    return whole.unionByName(per_series.select("region", "category", "feature_rows", "trainable"))


# Training dates and the following calendar days of a seasonal forecast.
FUTURE_DATES_SQL = with_clean_lines("""
SELECT order_date AS ds, false AS is_future FROM s WHERE pos <= floor(0.8 * n)
UNION ALL
SELECT CAST(last_train + INTERVAL (i) DAY AS DATE) AS ds, true AS is_future
FROM (SELECT max(order_date) FILTER (WHERE pos <= floor(0.8 * n)) AS last_train,
             count(*) FILTER (WHERE pos > floor(0.8 * n)) AS h FROM s) t,
     range(1, 100000) r(i)
WHERE i <= h AND last_train IS NOT NULL""", DAILY_CTE,
    "s AS (SELECT order_date, row_number() OVER (ORDER BY order_date) AS pos, count(*) OVER () AS n FROM daily)")


def future_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training dates plus the following calendar days a seasonal forecast is made for."""
    return FT.future_dates(_daily(spark, data_dir))
