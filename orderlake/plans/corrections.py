"""Trace returned units to their purchases, and recover missing order days."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from orderlake import schemas, sql_snippets as _sql
from orderlake.functions import order_day
from orderlake.sources import tables

_TRACED = "customer_id bigint, product_id bigint, returned_day date, bought_day date, units bigint"


def undone(days: list) -> Iterator[tuple]:
    """``(returned day, bought day, units)`` from ``(day, bought, returned)`` in order of day.

    Every returned unit undoes the latest purchase that is still open, of the
    same day too; units without one have no bought day.
    """
    open_ = []  # days with units that are not returned yet, latest last
    for day, bought, returned in days:
        if bought:
            open_.append([day, bought])
        while returned:
            if not open_:
                yield day, None, returned
                break
            units = min(returned, open_[-1][1])
            yield day, open_[-1][0], units
            returned -= units
            open_[-1][1] -= units
            if not open_[-1][1]:
                open_.pop()


def returns_to_purchases(order_lines: DataFrame) -> DataFrame:
    """Returned units per customer, product, day of return and day of purchase.

    Exact repeats count once.  Units are first added up per day, so even a
    customer with a large share of all lines has one short list per product:
    at most a row for each calendar day.
    """
    day = order_day("order_date")
    lines = order_lines.select(*schemas.ORDER_LINE_COLUMNS).distinct().select(
        "customer_id", "product_id", day.alias("day"), "quantity").dropna()
    bought = F.sum(F.greatest(F.col("quantity"), F.lit(0)))
    returned = F.sum(F.greatest(-F.col("quantity"), F.lit(0)))
    daily = lines.groupBy("customer_id", "product_id", "day").agg(bought.alias("bought"), returned.alias("returned"))
    lists = (daily.groupBy("customer_id", "product_id")
             .agg(F.sort_array(F.collect_list(F.struct("day", "bought", "returned"))).alias("days"),
                  F.sum("returned").alias("all")).filter(F.col("all") > 0).drop("all"))

    def trace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(customer, product, *found) for customer, product, days in batch.itertuples(index=False)
                    for found in undone([(d["day"], d["bought"], d["returned"]) for d in days])]
            yield pd.DataFrame(rows, columns=["customer_id", "product_id", "returned_day", "bought_day", "units"])

    return lists.mapInPandas(trace, _TRACED)


def recovered_order_days(order_lines: DataFrame) -> DataFrame:
    """Every order line with ``order_day``, and whether it was ``recovered``.

    A line without a valid day gets the one that all dated lines of the same
    order number and customer agree on.  Only lines without a day are joined.
    """
    lines = order_lines.select(*schemas.ORDER_LINE_COLUMNS, order_day("order_date").alias("order_day"))
    dated = lines.filter(F.col("order_day").isNotNull())
    undated = lines.filter(F.col("order_day").isNull()).drop("order_day")
    known = (dated.groupBy("order_id", "customer_id")
             .agg(F.min("order_day").alias("first"), F.max("order_day").alias("last"))
             .filter("first = last").select("order_id", F.col("customer_id").alias("of"), F.col("first").alias("order_day")))
    found = undated.join(known, (undated["order_id"] == known["order_id"])
                         & undated["customer_id"].eqNullSafe(known["of"]), "left").select(
        *[undated[c] for c in schemas.ORDER_LINE_COLUMNS], known["order_day"])
    return dated.withColumn("recovered", F.lit(False)).unionByName(
        found.withColumn("recovered", F.col("order_day").isNotNull()))


def returns_to_purchases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return returns_to_purchases(tables.order_lines(spark, tables_dir))


def recovered_order_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recovered_order_days(tables.order_lines(spark, tables_dir))


RECOVERED_ORDER_DAYS_SQL = f"""
WITH lines AS (SELECT *, {_sql.order_day()} AS own FROM order_lines),
known AS (SELECT order_id, customer_id, min(own) AS day FROM lines
          GROUP BY order_id, customer_id HAVING count(DISTINCT own) = 1)
SELECT l.order_id, l.customer_id, l.product_id, l.quantity, l.price, l.order_date, l.source_file, l.ingested_at,
       coalesce(l.own, k.day) AS order_day, l.own IS NULL AND k.day IS NOT NULL AS recovered
FROM lines l LEFT JOIN known k ON l.order_id = k.order_id AND l.customer_id IS NOT DISTINCT FROM k.customer_id"""
