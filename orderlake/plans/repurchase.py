"""How long new customers take to order again.

Most recent customers have not ordered again *yet*, so an average over those who
have would be too short.  The share still to reorder is estimated from the
customers at risk instead: for each number of days, only customers who have been
watched for that long without reordering count (the Kaplan-Meier estimate).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from orderlake import sql_snippets as _sql
from orderlake.functions import order_day
from orderlake.sources import tables


def customer_waits(order_lines: DataFrame) -> DataFrame:
    """``customer_id, days, again``: days from the first to the next order day, or to the last day of all."""
    days = (order_lines.filter(F.col("customer_id").isNotNull())
            .select("customer_id", order_day("order_date").alias("day")).filter(F.col("day").isNotNull()).distinct())
    # a customer has one row per order day here, so the two earliest need no long list
    ranked = days.withColumn("n", F.row_number().over(Window.partitionBy("customer_id").orderBy("day"))).filter("n <= 2")
    both = ranked.groupBy("customer_id").agg(F.min("day").alias("first"), F.max("day").alias("second"))
    last = days.agg(F.max("day").alias("last"))
    again = F.col("second") > F.col("first")
    return both.crossJoin(F.broadcast(last)).select(  # one row
        "customer_id", F.datediff(F.when(again, F.col("second")).otherwise(F.col("last")), "first").alias("days"),
        again.alias("again"))


def time_to_second_order(order_lines: DataFrame) -> DataFrame:
    """Per number of days after which customers reorder: ``days, at_risk, reordered, waiting_share``."""
    counts = customer_waits(order_lines).groupBy("days").agg(
        F.count(F.lit(1)).alias("customers"), F.count(F.when(F.col("again"), 1)).alias("reordered"))
    # one row per number of days, so few that one task orders them
    longest_first = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shortest_first = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = counts.withColumn("at_risk", F.sum("customers").over(longest_first)).filter(F.col("reordered") > 0)
    return at_risk.select("days", "at_risk", "reordered", F.product(
        1 - F.col("reordered") / F.col("at_risk")).over(shortest_first).alias("waiting_share"))


def time_to_second_order_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return time_to_second_order(tables.order_lines(spark, tables_dir))


TIME_TO_SECOND_ORDER_SQL = f"""
WITH days AS (SELECT DISTINCT customer_id, {_sql.order_day()} AS day FROM order_lines
              WHERE customer_id IS NOT NULL AND {_sql.order_day()} IS NOT NULL),
firsts AS (SELECT customer_id, min(day) AS first FROM days GROUP BY customer_id),
waits AS (
  SELECT f.customer_id, min(d.day) IS NOT NULL AS again,
         date_diff('day', f.first, coalesce(min(d.day), (SELECT max(day) FROM days))) AS days
  FROM firsts f LEFT JOIN days d ON d.customer_id = f.customer_id AND d.day > f.first
  GROUP BY f.customer_id, f.first),
risks AS (
  SELECT e.days, count(*) AS at_risk, count(*) FILTER (w.again AND w.days = e.days) AS reordered
  FROM (SELECT DISTINCT days FROM waits WHERE again) e JOIN waits w ON w.days >= e.days GROUP BY e.days)
SELECT a.days::INTEGER AS days, any_value(a.at_risk) AS at_risk, any_value(a.reordered) AS reordered,
       product(1 - b.reordered / b.at_risk) AS waiting_share
FROM risks a JOIN risks b ON b.days <= a.days GROUP BY a.days"""
