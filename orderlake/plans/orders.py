"""Order-level figures: per order number and across all orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderlake import sql_snippets as _sql
from orderlake.plans.lines import exact_total, lines, prepared, total_sales, units
from orderlake.sources import tables


def order_summary(order_lines: DataFrame) -> DataFrame:
    p = prepared(order_lines)
    return p.groupBy("order_id").agg(
        lines().alias("lines"), units().alias("units"), total_sales().alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("product_id").alias("products"),
        F.min("order_day").alias("first_order_day"))


def average_order_value(order_lines: DataFrame) -> DataFrame:
    """Average revenue per distinct order number and per line with revenue."""
    p = prepared(order_lines).filter(F.col("rev").isNotNull())
    agg = p.agg(lines().alias("lines"), F.count_distinct("order_id").alias("orders"),
                exact_total().alias("exact"))
    revenue = F.col("exact").cast("double")
    return agg.select("lines", "orders", revenue.alias("revenue"),
                      F.when(F.col("orders") > 0, revenue / F.col("orders")).alias("average_order_value"),
                      F.when(F.col("lines") > 0, revenue / F.col("lines")).alias("average_line_value"))


def order_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_summary(tables.order_lines(spark, tables_dir))


def average_order_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return average_order_value(tables.order_lines(spark, tables_dir))


# Reference SQL (DuckDB, view order_lines).
ORDER_SUMMARY_SQL = f"""
WITH d AS (SELECT *, {_sql.order_day()} AS order_day, {_sql.REVENUE_KEY} AS rev FROM order_lines)
SELECT order_id, count(*) AS lines, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(rev), 0)::DOUBLE AS revenue, count(DISTINCT customer_id) AS customers,
       count(DISTINCT product_id) AS products, min(order_day) AS first_order_day
FROM d GROUP BY order_id"""

AVERAGE_ORDER_VALUE_SQL = f"""
WITH d AS (SELECT *, {_sql.REVENUE_KEY} AS rev FROM order_lines WHERE {_sql.REVENUE_KEY} IS NOT NULL)
SELECT count(*) AS lines, count(DISTINCT order_id) AS orders, sum(rev)::DOUBLE AS revenue,
       sum(rev)::DOUBLE / count(DISTINCT order_id) AS average_order_value,
       sum(rev)::DOUBLE / count(*) AS average_line_value FROM d"""
