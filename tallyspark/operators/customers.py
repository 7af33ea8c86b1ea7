"""How customers come back, and what they buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.summaries import sum_sales


def customer_retention(lines: DataFrame) -> DataFrame:
    """Per month of first orders and later month: customers won, those active again, and their sales.

    Lines without a customer are left out.  Only months with a line of the cohort have a row.
    """
    month = F.trunc("order_date", "month")
    monthly = lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id", month.alias("month")).agg(sum_sales().alias("sales"))
    # One row for each customer and month, so a customer with very many lines weighs no more than others.
    first = monthly.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("customers"))
    active = monthly.join(first, "customer_id").groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("active"), F.sum("sales").cast("decimal(28,4)").alias("sales"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"), "customers", "active",
        (F.col("active") / F.col("customers")).alias("retention"), "sales")


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Every pair of product names that share an order, with how much more often than chance they do.

    ``lift`` is 1 if two products meet as often as independent ones would.  A name counts once
    in an order; lines without an order or a name are left out.
    """
    orders = lines.where(F.col("order_id").isNotNull() & F.col("product_name").isNotNull()).groupBy("order_id").agg(
        F.array_sort(F.collect_set("product_name")).alias("names"))  # an order has few products
    pairs = orders.select("names", F.posexplode("names").alias("at", "product_a")).select(
        "product_a", F.explode(F.slice("names", F.col("at") + 2, F.size("names"))).alias("product_b"))
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    counts = orders.select(F.explode("names").alias("name")).groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    n = orders.agg(F.count(F.lit(1)).alias("n")).scalar()
    pairs = pairs.join(counts.toDF("product_a", "orders_a"), "product_a").join(counts.toDF("product_b", "orders_b"), "product_b")
    lift = F.col("orders_together").cast("double") * n / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
