"""Data-quality checks on landed order lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderlake import schemas
from orderlake import sql_snippets as _sql
from orderlake.functions import order_day, strip_space
from orderlake.sources import tables

LATE_AFTER_DAYS = 7
PREVIEW_ROWS = 5


def invalid_order_dates(order_lines: DataFrame) -> DataFrame:
    """Lines whose date text is present but names no day in an accepted spelling."""
    text = strip_space("order_date")
    return order_lines.filter((text != "") & order_day("order_date").isNull())


def late_arrivals(order_lines: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Lines that landed more than ``days`` days after midnight of their order day."""
    d = order_lines.withColumn("order_day", order_day("order_date")).filter(
        F.col("order_day").isNotNull())
    limit = (F.col("order_day").cast("timestamp_ntz") + F.make_dt_interval(F.lit(days)))
    return d.filter(F.col("ingested_at") > limit).select(
        "order_id", "customer_id", "source_file", "order_day", "ingested_at",
        F.datediff(F.to_date("ingested_at"), F.col("order_day")).alias("delay_days"))


def duplicate_order_lines(order_lines: DataFrame) -> DataFrame:
    """Distinct lines that occur at least twice, with their number of copies."""
    return (order_lines.groupBy(*schemas.ORDER_LINE_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") >= 2))


def distinct_order_lines(order_lines: DataFrame) -> DataFrame:
    """One copy of every distinct line (nulls and NaN compare equal)."""
    return order_lines.select(*schemas.ORDER_LINE_COLUMNS).distinct()


def order_id_collisions(order_lines: DataFrame) -> DataFrame:
    """Order numbers used for several customers or several order days.

    Customers and days are told apart one after the other, so that a task holds
    each line's order number with one of them at a time.
    """
    text = strip_space("order_date")
    customers = order_lines.groupBy("order_id", "customer_id").agg(F.count(F.lit(1)).alias("lines")).select(
        "order_id", F.col("customer_id").isNotNull().cast("bigint").alias("customers"),
        F.lit(0).cast("bigint").alias("order_dates"), "lines")
    days = order_lines.select("order_id", text.alias("day")).filter(F.col("day") != "").distinct().select(
        "order_id", F.lit(0).cast("bigint").alias("customers"),
        F.lit(1).cast("bigint").alias("order_dates"), F.lit(0).cast("bigint").alias("lines"))
    return customers.unionByName(days).groupBy("order_id").agg(
        *[F.sum(c).alias(c) for c in ("customers", "order_dates", "lines")]
    ).filter((F.col("customers") > 1) | (F.col("order_dates") > 1))


def file_ingest_audit(order_lines: DataFrame) -> DataFrame:
    """Per landed file: rows, repeats, missing customers, bad dates, landing span.

    Identical rows are grouped first (a file's repeats share every column,
    the file name included), then the groups are summed per file.
    """
    groups = order_lines.groupBy(*schemas.ORDER_LINE_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"))
    bad = order_day("order_date").isNull()
    return groups.groupBy("source_file").agg(
        F.sum("copies").alias("rows"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"),
        F.coalesce(F.sum(F.when(F.col("customer_id").isNull(), F.col("copies"))),
                   F.lit(0).cast("bigint")).alias("missing_customer"),
        F.coalesce(F.sum(F.when(bad, F.col("copies"))), F.lit(0).cast("bigint")).alias("bad_dates"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"))


def column_quality(order_lines: DataFrame) -> DataFrame:
    """Nulls, blanks, NaN and distinct values of every order-line column.

    The values of each column are counted on their own, so that a task holds
    those of one column at a time; the measures follow from these counts.
    """
    value, never = F.col("value"), F.lit(False)

    def rows(which: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0).cast("bigint"))

    columns = []
    for field in schemas.ORDER_LINES.fields:
        kind = field.dataType.simpleString()
        counts = order_lines.groupBy(F.col(field.name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        columns.append(counts.agg(
            rows(F.lit(True)).alias("rows"), rows(value.isNull()).alias("null_count"),
            rows(value.rlike(r"^\s*$") if kind == "string" else never).alias("blank_count"),
            rows(F.isnan(value) if kind == "double" else never).alias("nan_count"),
            F.count(value).alias("distinct_count")).select(F.lit(field.name).alias("column_name"), "*"))
    return reduce(DataFrame.unionByName, columns)


def preview_rows(order_lines: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first n lines sorted by every column (nulls first, NaN after numbers)."""
    cols = schemas.ORDER_LINE_COLUMNS
    return order_lines.select(*cols).orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(n)


def _job(fn):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(tables.order_lines(spark, tables_dir))
    run.__name__ = f"{fn.__name__}_job"
    run.__doc__ = f"{fn.__name__} over the landed order lines."
    return run


invalid_order_dates_job = _job(invalid_order_dates)
late_arrivals_job = _job(late_arrivals)
duplicate_order_lines_job = _job(duplicate_order_lines)
distinct_order_lines_job = _job(distinct_order_lines)
order_id_collisions_job = _job(order_id_collisions)
file_ingest_audit_job = _job(file_ingest_audit)
column_quality_job = _job(column_quality)
preview_rows_job = _job(preview_rows)


# Reference SQL (DuckDB, view order_lines).
_ALL = "order_id, customer_id, product_id, quantity, price, order_date, source_file, ingested_at"

INVALID_ORDER_DATES_SQL = f"""
SELECT {_ALL} FROM order_lines WHERE trim(order_date) <> '' AND {_sql.order_day()} IS NULL"""

LATE_ARRIVALS_SQL = f"""
WITH d AS (SELECT *, {_sql.order_day()} AS order_day FROM order_lines)
SELECT order_id, customer_id, source_file, order_day, ingested_at,
       (ingested_at::DATE - order_day)::INTEGER AS delay_days
FROM d WHERE order_day IS NOT NULL AND ingested_at > order_day::TIMESTAMP + INTERVAL 7 DAY"""

DUPLICATE_ORDER_LINES_SQL = f"""
SELECT {_ALL}, count(*) AS copies FROM order_lines GROUP BY ALL HAVING count(*) >= 2"""

DISTINCT_ORDER_LINES_SQL = f"SELECT DISTINCT {_ALL} FROM order_lines"

ORDER_ID_COLLISIONS_SQL = """
SELECT order_id, count(DISTINCT customer_id) AS customers,
       count(DISTINCT CASE WHEN trim(order_date) <> '' THEN trim(order_date) END) AS order_dates,
       count(*) AS lines
FROM order_lines GROUP BY order_id
HAVING count(DISTINCT customer_id) > 1
    OR count(DISTINCT CASE WHEN trim(order_date) <> '' THEN trim(order_date) END) > 1"""

FILE_INGEST_AUDIT_SQL = f"""
WITH g AS (SELECT {_ALL}, count(*) AS copies FROM order_lines GROUP BY ALL)
SELECT source_file, sum(copies)::BIGINT AS rows, (sum(copies) - count(*))::BIGINT AS repeated_rows,
       coalesce(sum(copies) FILTER (WHERE customer_id IS NULL), 0)::BIGINT AS missing_customer,
       coalesce(sum(copies) FILTER (WHERE {_sql.order_day()} IS NULL), 0)::BIGINT AS bad_dates,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM g GROUP BY source_file"""

COLUMN_QUALITY_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS null_count,
       {"count(*) FILTER (WHERE regexp_full_match(" + c + ", '\\s*'))" if t == 'string' else "0::BIGINT"} AS blank_count,
       {"count(*) FILTER (WHERE isnan(price))" if c == 'price' else "0::BIGINT"} AS nan_count,
       count(DISTINCT {c}) AS distinct_count FROM order_lines"""
    for c, t in [(f.name, f.dataType.simpleString()) for f in schemas.ORDER_LINES.fields])

PREVIEW_ROWS_SQL = f"""
SELECT {_ALL} FROM order_lines ORDER BY {", ".join(c + " ASC NULLS FIRST" for c in _ALL.split(", "))} LIMIT 5"""
