"""Product analytics over order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from orderlake import sql_snippets as _sql
from orderlake.plans.lines import dated, exact_total, lines, prepared, total_sales, units
from orderlake.session import checkpointed
from orderlake.sources import tables

TOP_N = 5
MIN_PAIR_ORDERS = 2
# Products of one order per salt value.
PAIR_SALT_ROWS = 2000
# Pairs that one task makes and counts.
TASK_PAIRS = 500_000


def product_summary(order_lines: DataFrame) -> DataFrame:
    p = prepared(order_lines).filter(F.col("product_id").isNotNull())
    return p.groupBy("product_id").agg(
        lines().alias("lines"), units().alias("units"),
        F.avg("quantity").alias("avg_quantity"), total_sales().alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
        F.min("order_day").alias("first_day"), F.max("order_day").alias("last_day"))


def top_products_per_month(order_lines: DataFrame, n: int = TOP_N) -> DataFrame:
    """The n products with most units in each calendar month.

    ``row_number() <= n`` over a window partitioned by month lets Spark insert
    a group limit before the shuffle, so only n rows per month and map task
    move.
    """
    d = dated(order_lines).filter(F.col("product_id").isNotNull())
    per = d.groupBy("order_year", F.month("order_day").alias("month"), "product_id").agg(
        units().alias("units"))
    w = Window.partitionBy("order_year", "month").orderBy(F.desc("units"), F.asc("product_id"))
    return (per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("order_year", "month", "rank", "product_id", "units"))


def top_customers_per_quarter(order_lines: DataFrame, n: int = TOP_N) -> DataFrame:
    d = dated(order_lines).filter(F.col("customer_id").isNotNull())
    per = d.groupBy("order_year", F.quarter("order_day").alias("quarter"), "customer_id").agg(
        exact_total().alias("exact"))
    w = Window.partitionBy("order_year", "quarter").orderBy(F.desc("exact"), F.asc("customer_id"))
    return (per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("order_year", "quarter", "rank", "customer_id",
                    F.col("exact").cast("double").alias("total_sales")))


def product_pairs(order_lines: DataFrame, min_orders: int = MIN_PAIR_ORDERS) -> DataFrame:
    """Pairs of products found together on at least ``min_orders`` order numbers.

    Each order's distinct products are joined with themselves on the order
    number, keeping a < b.  Products on fewer than ``min_orders`` orders cannot
    be in such a pair and are left out first.  The pairs of an order grow with
    the square of its products, so a large order (a reused number, say) is
    split by its size: one side is spread over salt values by product and the
    other side is repeated once per salt, which divides the order's pairs
    evenly over the salts without dropping any.  There are as many tasks as the
    number of pairs asks for, so each one counts a bounded number.
    """
    baskets = checkpointed(order_lines.filter(F.col("product_id").isNotNull())
                           .select("order_id", "product_id").distinct())
    often = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_orders)
    baskets = baskets.join(often, "product_id", "left_semi")
    sizes = baskets.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    salts = sizes.select("order_id", F.ceil(F.col("n") / PAIR_SALT_ROWS).cast("int").alias("salts"))
    tasks = 1 + int(sizes.agg(F.sum(F.expr("n * (n - 1) div 2"))).first()[0] or 0) // TASK_PAIRS
    baskets = checkpointed(baskets.join(salts.filter("salts > 1"), "order_id", "left")
                           .withColumn("salts", F.coalesce("salts", F.lit(1))))
    a = baskets.select("order_id", F.col("product_id").alias("product_a"),
                       F.pmod(F.xxhash64("product_id"), F.col("salts")).cast("int").alias("salt"))
    b = baskets.select("order_id", F.col("product_id").alias("product_b"),
                       F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"))
    a, b = (side.repartition(tasks, "order_id", "salt") for side in (a, b))
    pairs = a.join(b, ["order_id", "salt"]).filter(F.col("product_a") < F.col("product_b"))
    counted = (pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
               .filter(F.col("orders") >= min_orders))
    all_orders = order_lines.select("order_id").distinct().count()
    return counted.withColumn("support", F.col("orders") / F.lit(float(max(all_orders, 1))))


def _job(fn):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(tables.order_lines(spark, tables_dir))
    run.__name__ = f"{fn.__name__}_job"
    run.__doc__ = f"{fn.__name__} over the landed order lines."
    return run


product_summary_job = _job(product_summary)
top_products_per_month_job = _job(top_products_per_month)
top_customers_per_quarter_job = _job(top_customers_per_quarter)
product_pairs_job = _job(product_pairs)


# Reference SQL (DuckDB, view order_lines).
_PREP = f"""WITH d AS (SELECT *, {_sql.order_day()} AS order_day, {_sql.REVENUE_KEY} AS rev
                FROM order_lines)"""

PRODUCT_SUMMARY_SQL = _PREP + """
SELECT product_id, count(*) AS lines, coalesce(sum(quantity), 0)::BIGINT AS units,
       avg(quantity)::DOUBLE AS avg_quantity, coalesce(sum(rev), 0)::DOUBLE AS revenue,
       count(DISTINCT customer_id) AS customers, min(order_day) AS first_day, max(order_day) AS last_day
FROM d WHERE product_id IS NOT NULL GROUP BY product_id"""

TOP_PRODUCTS_PER_MONTH_SQL = _PREP + """,
u AS (SELECT year(order_day)::INTEGER AS order_year, month(order_day)::INTEGER AS month, product_id,
             coalesce(sum(quantity), 0)::BIGINT AS units
      FROM d WHERE order_day IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, (row_number() OVER (PARTITION BY order_year, month ORDER BY units DESC, product_id))::INTEGER AS rank FROM u)
SELECT order_year, month, rank, product_id, units FROM r WHERE rank <= 5"""

TOP_CUSTOMERS_PER_QUARTER_SQL = _PREP + """,
u AS (SELECT year(order_day)::INTEGER AS order_year, quarter(order_day)::INTEGER AS quarter, customer_id,
             coalesce(sum(rev), 0) AS s
      FROM d WHERE order_day IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, (row_number() OVER (PARTITION BY order_year, quarter ORDER BY s DESC, customer_id))::INTEGER AS rank FROM u)
SELECT order_year, quarter, rank, customer_id, s::DOUBLE AS total_sales FROM r WHERE rank <= 5"""

PRODUCT_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IS NOT NULL)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders,
       count(*) / (SELECT count(DISTINCT order_id) FROM order_lines)::DOUBLE AS support
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING count(*) >= 2"""
