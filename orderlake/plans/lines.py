"""Shared preparation of order lines for the order-line analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from orderlake.functions import far_part, line_revenue, order_day, revenue_key


def prepared(order_lines: DataFrame) -> DataFrame:
    """Order lines with ``order_day`` (DATE or null), ``order_year``, ``rev``
    (exact line revenue, null when it has none) and ``far`` (revenue too large
    for exact sums, see :mod:`orderlake.functions.money`)."""
    return (order_lines
            .withColumn("order_day", order_day("order_date"))
            .withColumn("order_year", F.year("order_day"))
            .withColumn("rev", revenue_key())
            .withColumn("far", far_part(line_revenue())))


def dated(order_lines: DataFrame) -> DataFrame:
    """Prepared lines that have a valid order day."""
    return prepared(order_lines).filter(F.col("order_day").isNotNull())


def exact_total(col: str = "rev") -> F.Column:
    """Exact revenue total of a group, 0 when no line has revenue.

    Ranks, running totals and shares are built on it; lines in ``far`` have no
    part in them.
    """
    return F.coalesce(F.sum(col), F.lit(0).cast("decimal(38,6)"))


def total_sales() -> F.Column:
    """Revenue total of a group with all its lines."""
    return exact_total().cast("double") + F.coalesce(F.sum("far"), F.lit(0.0))


def units() -> F.Column:
    return F.coalesce(F.sum("quantity"), F.lit(0).cast("bigint"))


def lines() -> F.Column:
    return F.count(F.lit(1))
