"""Returns, sales channels by month, profile email changes and profile coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from orderlake import sql_snippets as _sql
from orderlake.plans.lines import dated, exact_total, lines, prepared
from orderlake.sources import landed_csv, tables


def returns_by_product(order_lines: DataFrame) -> DataFrame:
    """Per product, lines with a negative quantity (returns): how many, units
    returned (as a positive number) and revenue given back (as a positive
    number, lines without revenue skipped)."""
    r = prepared(order_lines).filter(F.col("product_id").isNotNull() & (F.col("quantity") < 0))
    return r.groupBy("product_id").agg(
        lines().alias("return_lines"),
        (-F.sum("quantity")).alias("returned_units"),
        (-exact_total()).cast("double").alias("refunded"))


def channel_month_sales(csv_lines: DataFrame) -> DataFrame:
    """Revenue and lines per sales channel and calendar month of the landed CSV rows.

    Rows are the parsed CSV rows with a valid order day; a null channel
    (files without the column, or an empty field) is its own group.
    """
    rows = dated(landed_csv.csv_scan(csv_lines))
    return rows.groupBy("channel", "order_year", F.month("order_day").alias("month")).agg(
        lines().alias("lines"), exact_total().cast("double").alias("revenue"))


def email_changes(profiles: DataFrame) -> DataFrame:
    """Profile ids whose email differs from the previous fetched version.

    Versions are the distinct fetch times of an id (the row with the
    greatest email, name, username wins a shared fetch time); one output row
    per version whose email differs from the version before it, nulls
    compared as values.
    """
    flat = profiles.filter(F.col("id").isNotNull())
    best = F.max(F.struct("email", "name", "username")).alias("v")
    versions = flat.groupBy("id", "fetched_at").agg(best).select(
        "id", "fetched_at", F.col("v.email").alias("email"))
    w = Window.partitionBy("id").orderBy("fetched_at")
    with_prev = versions.select(
        "id", F.col("fetched_at").alias("changed_at"),
        F.lag("email").over(w).alias("old_email"), F.col("email").alias("new_email"),
        F.lag("fetched_at").over(w).alias("prev_fetched_at"))
    return with_prev.filter(F.col("prev_fetched_at").isNotNull()
                            & ~F.col("old_email").eqNullSafe(F.col("new_email"))).drop("prev_fetched_at")


def returns_by_product_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return returns_by_product(tables.order_lines(spark, tables_dir))


def channel_month_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return channel_month_sales(tables.csv_lines(spark, tables_dir))


def email_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return email_changes(tables.user_profiles(spark, tables_dir))


# Reference SQL (DuckDB, views order_lines and user_profiles).
RETURNS_BY_PRODUCT_SQL = f"""
SELECT product_id, count(*) AS return_lines, (-sum(quantity))::BIGINT AS returned_units,
       (-coalesce(sum({_sql.REVENUE_KEY}), 0))::DOUBLE AS refunded
FROM order_lines WHERE product_id IS NOT NULL AND quantity < 0 GROUP BY product_id"""

EMAIL_CHANGES_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY id, fetched_at ORDER BY email DESC NULLS LAST,
             name DESC NULLS LAST, username DESC NULLS LAST) AS rn
           FROM user_profiles WHERE id IS NOT NULL),
v AS (SELECT id, fetched_at, email FROM r WHERE rn = 1),
p AS (SELECT id, fetched_at AS changed_at, lag(email) OVER (PARTITION BY id ORDER BY fetched_at) AS old_email,
             email AS new_email, lag(fetched_at) OVER (PARTITION BY id ORDER BY fetched_at) AS prev FROM v)
SELECT id, changed_at, old_email, new_email FROM p
WHERE prev IS NOT NULL AND old_email IS DISTINCT FROM new_email"""


def profile_coverage_by_month(order_lines: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per calendar month of the order day: lines and revenue, and the part of
    them whose customer has at least one profile row (null ids never count).

    Lines are aggregated per customer and month before meeting the profile
    ids, so the join sees one row per customer and month.
    """
    per = (dated(order_lines)
           .groupBy("customer_id", "order_year", F.month("order_day").alias("month"))
           .agg(lines().alias("n"), exact_total().alias("rev")))
    ids = profiles.filter(F.col("id").isNotNull()).select("id").distinct()
    flagged = per.join(ids, per["customer_id"] == ids["id"], "left").select(
        per["*"], ids["id"].isNotNull().alias("profiled"))
    out = flagged.groupBy("order_year", "month").agg(
        F.sum("n").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("profiled"), F.col("n"))), F.lit(0).cast("bigint"))
        .alias("profiled_lines"),
        F.sum("rev").alias("rev"),
        F.coalesce(F.sum(F.when(F.col("profiled"), F.col("rev"))), F.lit(0).cast("decimal(38,6)"))
        .alias("profiled_rev"))
    return out.select(
        "order_year", "month", "lines", "profiled_lines",
        F.col("rev").cast("double").alias("revenue"),
        F.col("profiled_rev").cast("double").alias("profiled_revenue"),
        (F.col("profiled_lines") / F.col("lines")).alias("line_coverage"))


def profile_coverage_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_coverage_by_month(tables.order_lines(spark, tables_dir),
                                     tables.user_profiles(spark, tables_dir))


PROFILE_COVERAGE_BY_MONTH_SQL = f"""
WITH d AS (SELECT *, {_sql.order_day()} AS order_day, {_sql.REVENUE_KEY} AS rev FROM order_lines),
p AS (SELECT DISTINCT id FROM user_profiles WHERE id IS NOT NULL),
f AS (SELECT year(order_day)::INTEGER AS order_year, month(order_day)::INTEGER AS month, rev,
             customer_id IN (SELECT id FROM p) AS profiled
      FROM d WHERE order_day IS NOT NULL)
SELECT order_year, month, count(*) AS lines,
       count(*) FILTER (WHERE coalesce(profiled, false)) AS profiled_lines,
       coalesce(sum(rev), 0)::DOUBLE AS revenue,
       coalesce(sum(rev) FILTER (WHERE coalesce(profiled, false)), 0)::DOUBLE AS profiled_revenue,
       (count(*) FILTER (WHERE coalesce(profiled, false)))::DOUBLE / count(*) AS line_coverage
FROM f GROUP BY order_year, month"""
