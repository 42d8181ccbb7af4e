"""Global ranks without moving every row into one task.

``rank() OVER (ORDER BY v)`` with no partition puts the whole input in a
single task.  :func:`global_rank` computes the same competition rank
(1 + number of rows strictly better) in a distributed way:

1. count rows per distinct value (partial aggregation, so many rows sharing
   one value collapse early);
2. range-partition the distinct values in rank order and number them within
   each partition;
3. collect one total per partition (bounded by the partition count) and
   turn them into offsets, a table of at most that many rows;
4. join the ranks back to the rows by value, splitting hot values off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from orderlake.operators.joins import skew_aware_left_join
from orderlake.session import checkpointed, shuffle_partitions

_PID = "__pid"


def value_ranks(df: DataFrame, value: str, ascending: bool = False,
                partitions: int | None = None) -> DataFrame:
    """One row per distinct non-null ``value`` with ``better``: rows strictly better."""
    spark = df.sparkSession
    parts = partitions or shuffle_partitions(spark)
    order = F.col(value).asc() if ascending else F.col(value).desc()
    counts = df.filter(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("n"))
    ranged = counts.repartitionByRange(parts, order).withColumn(_PID, F.spark_partition_id())
    ranged = checkpointed(ranged)  # fixes the partition of every value
    w = Window.partitionBy(_PID).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("local_better", F.coalesce(F.sum("n").over(w), F.lit(0)))
    totals = sorted(ranged.groupBy(_PID).agg(F.sum("n").alias("n")).collect())  # <= parts rows
    offsets, running = [], 0
    for pid, n in totals:
        offsets.append((pid, running))
        running += n
    offset_df = spark.createDataFrame(offsets, f"{_PID} int, offset long")
    return (local.join(F.broadcast(offset_df), _PID)
            .select(value, (F.col("local_better") + F.col("offset")).alias("better")))


def global_rank(df: DataFrame, value: str, rank_col: str = "rank",
                ascending: bool = False) -> DataFrame:
    """Add ``rank_col`` = 1 + number of rows with a strictly better ``value``.

    Larger values are better unless ``ascending``.  Rows with a null value
    get a null rank.  Ties share a rank.
    """
    ranks = value_ranks(df, value, ascending)
    joined = skew_aware_left_join(df, ranks, value, value)
    return joined.withColumn(rank_col, (F.col("better") + 1).cast("int")).drop("better")


def better_counts(df: DataFrame, value: str, out: str, ascending: bool = False) -> DataFrame:
    """Add ``out`` = number of rows with a strictly better ``value``."""
    ranks = value_ranks(df, value, ascending).withColumnRenamed("better", out)
    return skew_aware_left_join(df, ranks, value, value)
