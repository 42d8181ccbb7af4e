"""Product sales under the names and categories of the product catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderlake import sql_snippets as _sql
from orderlake.functions.money import EXACT
from orderlake.plans.lines import exact_total, lines, prepared, units
from orderlake.sources import tables


def category_sales(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, units and revenue per product and per category.

    Products that were sold without being in the catalogue have no name or
    category; products of the catalogue that never sold have zeros.  Lines are
    aggregated per product before they meet the catalogue, and both levels
    come from those rows.
    """
    sold = prepared(order_lines).filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        lines().alias("lines"), units().alias("units"), exact_total().alias("exact"))
    named = sold.join(products.select("product_id", "name", "category"), "product_id", "full")
    levels = named.groupingSets([["category", "product_id", "name"], ["category"]],
                                "category", "product_id", "name")
    return levels.agg(
        F.grouping("product_id").alias("rolled_up"), F.count(F.lit(1)).alias("products"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("lines", "units")],
        F.coalesce(F.sum("exact"), F.lit(0).cast(EXACT)).cast("double").alias("revenue"),
    ).select(F.when(F.col("rolled_up") == 1, "category").otherwise("product").alias("level"),
             "category", "product_id", "name", "products", "lines", "units", "revenue")


def category_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_sales(tables.order_lines(spark, tables_dir), tables.products(spark, tables_dir))


# Reference SQL (DuckDB, views order_lines and products).
CATEGORY_SALES_SQL = f"""
WITH ids AS (SELECT product_id FROM order_lines UNION SELECT product_id FROM products),
s AS (SELECT product_id, count(*) AS lines, sum(quantity) AS units, sum({_sql.REVENUE_KEY}) AS rev
      FROM order_lines GROUP BY product_id),
p AS (SELECT i.product_id, c.name, c.category, coalesce(lines, 0) AS lines, coalesce(units, 0) AS units,
             coalesce(rev, 0) AS rev
      FROM ids i LEFT JOIN products c USING (product_id) LEFT JOIN s USING (product_id)
      WHERE i.product_id IS NOT NULL)
SELECT 'product' AS level, category, product_id, name, 1::BIGINT AS products, lines::BIGINT AS lines,
       units::BIGINT AS units, rev::DOUBLE AS revenue FROM p
UNION ALL
SELECT 'category', category, NULL, NULL, count(*), sum(lines)::BIGINT, sum(units)::BIGINT, sum(rev)::DOUBLE
FROM p GROUP BY category"""
