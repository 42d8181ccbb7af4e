"""Estimates and samples: distinct counts, heavy hitters, quantiles, samples."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from orderlake.functions import strip_space
from orderlake.operators.graph import connected_components
from orderlake.operators.joins import skew_aware_left_join
from orderlake.plans.lines import dated, prepared
from orderlake.sources import tables

DISTINCT_RSD = 0.01          # relative standard deviation of the HyperLogLog++ estimate
HEAVY_SHARE = 0.01           # customers placing at least this share of lines
TRACKED_CUSTOMERS = 16_384    # items a frequent-items sketch keeps
QUANTILE_ACCURACY = 1000     # rank error of percentile_approx is 1 / accuracy
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42


def approx_distinct_customers_per_month(order_lines: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of buying customers per calendar month.

    Each task keeps one fixed-size sketch per month and sketches are merged,
    so memory does not grow with the number of customers.
    """
    d = dated(order_lines).filter(F.col("customer_id").isNotNull())
    return (d.groupBy("order_year", F.month("order_day").alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate")))


def approx_heavy_customers(order_lines: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Customers with at least ``share`` of the lines that have a customer.

    One pass with a frequent-items sketch of fixed size per task.  The cut is
    a little below ``share``, so an estimate that falls short loses nobody.
    """
    heavy = order_lines.filter(F.col("customer_id").isNotNull()).agg(
        F.expr(f"approx_top_k(customer_id, {math.ceil(1.1 / share)}, {TRACKED_CUSTOMERS})").alias("top"),
        F.count(F.lit(1)).alias("total"))
    return heavy.select("total", F.explode("top").alias("c")).filter(
        F.col("c.count") >= 0.95 * share * F.col("total")).select(
        F.col("c.item").alias("customer_id"), F.col("c.count").cast("double").alias("lines_estimate"))


def approx_price_quantiles(order_lines: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of unit price per product (Greenwald-Khanna sketch)."""
    p = order_lines.filter(F.col("product_id").isNotNull() & F.col("price").isNotNull()
                           & ~F.isnan("price"))
    q = p.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price", [0.5, 0.9], accuracy).alias("q"))
    return q.select("product_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def sample_by_month(order_lines: DataFrame, fraction: float | dict = SAMPLE_FRACTION,
                    seed: int = SAMPLE_SEED, row_key: Sequence[Column] | None = None) -> DataFrame:
    """Bernoulli sample of lines within each calendar month of the order day.

    ``fraction`` is one rate for every stratum, or a mapping from
    ``(year, month)`` (``None`` for lines without a valid day) to a rate.
    A line is kept by a hash of the seed and ``row_key``, by default all its
    columns, so the same seed and input give the same sample however the input
    is split.  With a key that is unique per row, repeated lines are kept
    independently.
    """
    cols = order_lines.columns
    draw = F.pmod(F.xxhash64(F.lit(seed), *(row_key or cols)), F.lit(10**9)) / 10**9
    p = prepared(order_lines.withColumn("__draw", draw)).withColumn("month", F.month("order_day"))
    if isinstance(fraction, dict):
        default = fraction.get(None, 0.0)
        rate = F.lit(default)
        for key, value in fraction.items():
            if key is not None:
                rate = F.when((F.col("order_year") == key[0]) & (F.col("month") == key[1]),
                              F.lit(value)).otherwise(rate)
    else:
        rate = F.lit(float(fraction))
    return p.filter(F.col("__draw") < rate).select(*cols)


def profile_identity_groups(profiles: DataFrame) -> DataFrame:
    """Group profile ids linked by a shared email or username, transitively.

    Values are compared trimmed and lower-cased.  Each shared value links
    its ids to the smallest of them (a star, not every pair), and connected
    components of those links are the groups.
    """
    p = profiles.filter(F.col("id").isNotNull())
    keys = (p.select("id", F.concat(F.lit("e:"), F.lower(strip_space("email"))).alias("k"),
                     F.lower(strip_space("email")).alias("v"))
            .unionByName(p.select("id", F.concat(F.lit("u:"), F.lower(strip_space("username"))).alias("k"),
                                  F.lower(strip_space("username")).alias("v")))
            .filter(F.col("v").isNotNull() & (F.col("v") != "")).select("id", "k").distinct())
    hubs = keys.groupBy("k").agg(F.min("id").alias("hub"))
    edges = skew_aware_left_join(keys, hubs, "k", "k").select(
        F.col("id").alias("src"), F.col("hub").alias("dst"))
    vertices = p.select("id").distinct()
    comp = connected_components(vertices, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(
        "id", F.col("component").alias("group_id"), "group_size")


def _job(fn):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(tables.order_lines(spark, tables_dir))
    run.__name__ = f"{fn.__name__}_job"
    run.__doc__ = f"{fn.__name__} over the landed order lines."
    return run


approx_distinct_customers_per_month_job = _job(approx_distinct_customers_per_month)
approx_heavy_customers_job = _job(approx_heavy_customers)
approx_price_quantiles_job = _job(approx_price_quantiles)


def sample_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sample of the landed order lines; each is drawn by its file and place there."""
    return sample_by_month(tables.order_lines(spark, tables_dir),
                           row_key=[F.col("_metadata.file_name"), F.col("_metadata.row_index")])


def profile_identity_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_identity_groups(tables.user_profiles(spark, tables_dir))
