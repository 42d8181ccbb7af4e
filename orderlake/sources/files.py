"""Readers for sales CSV files and profile JSON files as they land on storage.

``read_sales_csv`` reads comma-separated files with a header line and binds
columns by header name: every field is read as text and the known sales
columns are cast by name, so files that order their columns differently load
the same way and unknown columns pass through as text.

``read_profiles_json`` reads files that each hold one JSON array of profile
objects, with a declared nested schema (nothing is inferred).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderlake.sources.profile_payloads import RECORD

SALES_TYPES = {
    "order_id": "bigint", "customer_id": "bigint", "product_id": "bigint",
    "quantity": "bigint", "price": "double", "order_date": "string",
}


def read_sales_csv(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Sales rows from CSV files under ``path``; known columns typed by name.

    With ``strict`` a value that does not convert fails the job (ANSI cast);
    otherwise it becomes null.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        "value", F.monotonically_increasing_id().alias("row"))
    headers = lines.filter("start = 0").groupBy("file").agg(F.min_by("value", "row").alias("header")).collect()
    if not headers:
        raise ValueError(f"no sales lines under {path}")
    files: dict[str, list[str]] = {}
    for row in sorted(headers):
        files.setdefault(row["header"], []).append(row["file"])
    reader = spark.read.option("header", "true").option("inferSchema", "false").option("mode", "FAILFAST")
    # the reader takes the first file's header for all it is given, so each layout is read by itself
    raw = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                 [reader.csv(paths) for paths in files.values()])
    cols = []
    for c in raw.columns:
        target = SALES_TYPES.get(c)
        if target is None or target == "string":
            cols.append(F.col(c))
        else:
            col = F.trim(F.col(c))
            cols.append((col.cast(target) if strict else col.try_cast(target)).alias(c))
    return raw.select(*cols)


def read_profiles_json(spark: SparkSession, path: str) -> DataFrame:
    """Profile records from files holding a JSON array each; malformed files fail."""
    return (spark.read.schema(RECORD).option("multiLine", "true").option("mode", "FAILFAST")
            .json(path))
