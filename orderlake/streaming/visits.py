"""Cut the event stream into visits and see how far each got towards a purchase.

A user's events belong to one visit as long as none follows the one before by
more than ``GAP``.  Events may arrive in any order and however late, so a visit
is never closed for good.  Instead, events are stored by day, and a micro-batch
brings up to date only the days that it has events of:

* Each hour of a user is cut into stretches without a long gap.  A stretch is
  one row, whatever it holds, so a user who causes a large part of all events is
  spread over many small groups.
* A visit is a run of stretches with no long gap between them, over hours and
  days.  What a stretch keeps of its events (a view, a click after a view, ...)
  is enough to tell what the whole visit has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from orderlake import schemas
from orderlake.sources.store import TableStore
from orderlake.streaming.sources import landed_stream

GAP = "30 minutes"
STAGES = ("view", "click", "purchase")
HOUR = ["user_id", "day", "hour"]
_VISITS = "user_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, events bigint, stage int"


def _begins(start: str, before: Column) -> Column:
    """1 for a row that starts after a long gap."""
    return F.when(F.col(start) <= before + F.expr(f"INTERVAL {GAP}"), 0).otherwise(1)


def stretches(events: DataFrame) -> DataFrame:
    """Runs of a user's events within an hour that have no long gap.

    Exact repeats count once.  ``view``, ``click`` and ``purchase`` say whether
    there is one, ``view_click``, ``click_purchase`` and ``all_three`` whether
    they follow each other (at the same time counts too).
    """
    hourly = events.select(*schemas.EVENTS.names).distinct().withColumns({"day": F.to_date("ts"), "hour": F.hour("ts")})
    by_time = Window.partitionBy(*HOUR).orderBy("ts")
    own = [*HOUR, "stretch"]
    so_far = Window.partitionBy(*own).orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    view, click, purchase = (F.coalesce(F.col("event_type") == s, F.lit(False)) for s in STAGES)
    marked = (hourly.withColumn("begins", _begins("ts", F.lag("ts").over(by_time)))
              .withColumn("stretch", F.sum("begins").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumns({"viewed": F.max(view).over(so_far), "clicked": F.max(click).over(so_far)})
              .withColumn("view_click", click & F.col("viewed"))
              .withColumn("both", F.max("view_click").over(so_far)))
    return marked.groupBy(*own).agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.count(F.lit(1)).alias("events"),
        F.max(view).alias("view"), F.max(click).alias("click"), F.max(purchase).alias("purchase"),
        F.max("view_click").alias("view_click"), F.max(purchase & F.col("clicked")).alias("click_purchase"),
        F.max(purchase & F.col("both")).alias("all_three")).drop("hour", "stretch")


def visits(parts: DataFrame) -> DataFrame:
    """Visits from all stretches: ``user_id, started_at, ended_at, events, stage``.

    ``stage`` is 3 with a view, then a click, then a purchase, 2 with a view and
    then a click, 1 with a view, else 0.
    """
    by_time = Window.partitionBy("user_id").orderBy("started_at")
    earlier = Window.partitionBy("user_id", "visit").orderBy("started_at").rowsBetween(Window.unboundedPreceding, -1)
    had = lambda column: F.coalesce(F.max(column).over(earlier), F.lit(False))
    marked = (parts.withColumn("begins", _begins("started_at", F.lag("ended_at").over(by_time)))
              .withColumn("visit", F.sum("begins").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("viewed", had("view"))
              .withColumn("view_click", F.col("view_click") | (F.col("viewed") & F.col("click")))
              .withColumn("both", had("view_click")))
    bought = F.col("all_three") | (F.col("viewed") & F.col("click_purchase")) | (F.col("both") & F.col("purchase"))
    stage = F.when(bought, 3).when(F.col("view_click"), 2).when(F.col("view"), 1).otherwise(0)
    return marked.groupBy("user_id", "visit").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.sum("events").alias("events"), F.max(stage).alias("stage")).drop("visit")


def stream_visits(events: DataFrame, store: TableStore, name: str = "visits") -> DataFrame:
    """Take in all events that the stream has and return every visit so far.

    Events without a user or a time are left out.  The result does not depend on
    the order in which events arrive, on micro-batches or on restarts: a batch
    that is repeated replaces what it had stored.
    """
    stored, parts = f"{name}_events", f"{name}_stretches"

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
                .withColumns({"day": F.to_date("ts"), "batch": F.lit(batch_id)}))
        days = {f"day={r[0]}" for r in rows.select("day").distinct().collect()}  # calendar days
        if days:
            store.replace_partitions(stored, rows, ["day", "batch"])
            of_days = store.read(stored, only=lambda slot: slot.split("/")[0] in days)
            store.replace_partitions(parts, stretches(of_days), ["day"])

    (events.writeStream.foreachBatch(write).option("checkpointLocation", f"{store.root}/_streams/{name}")
     .trigger(availableNow=True).start().awaitTermination())
    return visits(store.read(parts)) if store.exists(parts) else store.spark.createDataFrame([], _VISITS)


def visit_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every visit in the landed events, with the stage that it reached."""
    return stream_visits(landed_stream(spark, tables_dir, "events"), TableStore.for_source(spark, tables_dir))
