"""Which version of a customer's profile counts: by time, and across both profile sources.

Profiles arrive twice: as the decoded profile table and as the profile
service's stored responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderlake import schemas
from orderlake.operators.joins import skew_aware_left_join
from orderlake.plans.profiles import VERSION_FIELDS, flat_versions, newest_versions, versions_by_time
from orderlake.sources import profile_payloads, tables


def response_versions(payloads: DataFrame) -> DataFrame:
    """Profile versions found in the stored responses."""
    return profile_payloads.json_profiles_scan(payloads).select(*VERSION_FIELDS)


def newest_of_both(profiles: DataFrame, payloads: DataFrame) -> DataFrame:
    """One row per id (null is an id too): its latest version in either source."""
    return newest_versions(flat_versions(profiles).unionByName(response_versions(payloads)))


def point_in_time_merge(order_lines: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every order line with the profile version that was known when it landed.

    A version holds from its fetch to the next one of the same id, so at most
    one matches a line, and loading old files again gives the rows of their
    time.  Lines that landed before their customer's first version have none.
    """
    versions = versions_by_time(flat_versions(profiles)).withColumn("profile_fetched_at", F.col("valid_from"))

    def known(line: DataFrame, version: DataFrame) -> F.Column:
        landed = line["ingested_at"]
        return (version["valid_from"] <= landed) & (version["valid_to"].isNull() | (landed < version["valid_to"]))

    return skew_aware_left_join(order_lines, versions, "customer_id", "id", null_safe=True, also=known).select(
        *schemas.ORDER_LINE_COLUMNS, *schemas.PROFILE_JOIN_COLUMNS, "profile_fetched_at")


def profile_source_reconciliation(profiles: DataFrame, payloads: DataFrame) -> DataFrame:
    """Per customer id, when each source last fetched it and which fields differ.

    The comparisons are null when one of the sources lacks the id.
    """
    table, response = (
        newest_versions(v.filter(F.col("id").isNotNull())).select("id", F.struct(*VERSION_FIELDS[1:]).alias(side))
        for v, side in ((flat_versions(profiles), "t"), (response_versions(payloads), "r")))

    def differ(*fields: str) -> F.Column:
        same = F.lit(True)
        for f in fields:
            same = same & F.col(f"t.{f}").eqNullSafe(F.col(f"r.{f}"))
        return F.when(F.col("t").isNotNull() & F.col("r").isNotNull(), ~same)

    return table.join(response, "id", "full").select(
        "id", F.col("t.fetched_at").alias("table_fetched_at"), F.col("r.fetched_at").alias("response_fetched_at"),
        differ("name").alias("name_differs"), differ("username").alias("username_differs"),
        differ("email").alias("email_differs"), differ("lat", "lng").alias("geo_differs"))


def point_in_time_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return point_in_time_merge(tables.order_lines(spark, tables_dir), tables.user_profiles(spark, tables_dir))


def profile_source_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_source_reconciliation(tables.user_profiles(spark, tables_dir),
                                         tables.profile_payloads(spark, tables_dir))


# Reference SQL (DuckDB, views order_lines and user_profiles).
POINT_IN_TIME_MERGE_SQL = """
WITH l AS (SELECT row_number() OVER () AS line, * FROM order_lines),
m AS (SELECT l.*, p.name, p.username, p.email, p.address.geo.lat AS lat, p.address.geo.lng AS lng,
             p.fetched_at AS profile_fetched_at
      FROM l LEFT JOIN user_profiles p
        ON l.customer_id IS NOT DISTINCT FROM p.id AND p.fetched_at <= l.ingested_at),
r AS (SELECT *, row_number() OVER (PARTITION BY line ORDER BY profile_fetched_at DESC NULLS LAST,
             email DESC NULLS LAST, name DESC NULLS LAST, username DESC NULLS LAST, lat DESC NULLS LAST,
             lng DESC NULLS LAST) AS rn FROM m)
SELECT order_id, customer_id, product_id, quantity, price, order_date, source_file, ingested_at,
       name, username, email, lat, lng, profile_fetched_at
FROM r WHERE rn = 1"""
