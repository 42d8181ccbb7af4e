"""Loads that replace stored tables: all sources at once, what a reload changed, how fresh reports are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderlake import schemas
from orderlake.functions import line_revenue, order_day
from orderlake.operators.joins import skew_aware_left_join
from orderlake.plans import reports
from orderlake.plans.profile_sources import newest_of_both
from orderlake.plans.quality import distinct_order_lines, invalid_order_dates
from orderlake.session import checkpointed
from orderlake.sources import landed_csv, profile_payloads, tables
from orderlake.sources.store import TableStore

CONSOLIDATED_TABLE = "consolidated_sales"
SALE_COLUMNS = ["source_file", "channel", "order_id", "customer_id", "product_id", "quantity", "price"]


def consolidated_sales_load(order_lines: DataFrame, csv_lines: DataFrame, profiles: DataFrame,
                            payloads: DataFrame, store: TableStore, name: str = CONSOLIDATED_TABLE) -> DataFrame:
    """Load typed order lines and landed CSV text into one stored sales table.

    Each sale is there once, with its customer's newest profile from either
    profile source.  CSV lines that do not parse, responses that do not decode
    and sales with an invalid order date go to tables of their own beside it;
    all are written before any is published, the sales last.
    """
    lines = checkpointed(landed_csv.classify_lines(csv_lines))  # parsed once for both uses
    landed = landed_csv.kept_rows(lines).drop("line_no").distinct().withColumnRenamed("file_name", "source_file")
    typed = distinct_order_lines(order_lines).withColumn("channel", F.lit(None).cast("string"))
    columns = [*SALE_COLUMNS, "order_date"]
    sales = checkpointed(typed.select(*columns).unionByName(landed.select(*columns)))
    newest = checkpointed(newest_of_both(profiles, payloads).drop("fetched_at"))  # decoded once for all reads
    rows = skew_aware_left_join(sales, newest, "customer_id", "id", null_safe=True).select(
        *SALE_COLUMNS, order_day("order_date").alias("order_day"), line_revenue().alias("total_sales"),
        *schemas.PROFILE_JOIN_COLUMNS)
    store.publish(store.write(f"{name}_rejected_lines", landed_csv.quarantined_lines(lines)),
                  store.write(f"{name}_payload_errors", profile_payloads.payload_errors(payloads)),
                  store.write(f"{name}_invalid_dates", invalid_order_dates(sales)),
                  store.write(name, rows))
    return store.read(name)


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct rows that two tables do not hold equally often, with their copies in each.

    Rows are dealt out by their values before copies are counted, so a task holds
    a small share of the different rows, however many a stored file has.  Copies
    of a row add no memory.  Nulls are equal, and so are NaNs.
    """
    both = (before.withColumn("copies_before", F.lit(1)).withColumn("copies_after", F.lit(0))
            .unionByName(after.withColumn("copies_before", F.lit(0)).withColumn("copies_after", F.lit(1))))
    return both.repartition(*after.columns).groupBy(*after.columns).agg(
        F.sum("copies_before").alias("copies_before"), F.sum("copies_after").alias("copies_after")
    ).filter("copies_before != copies_after")


def replace_and_compare(rows: DataFrame, store: TableStore, name: str) -> DataFrame:
    """Replace a stored table and return what changed since the version that was replaced."""
    before = store.read(name) if store.exists(name) else rows.limit(0)
    store.replace(name, rows)
    return row_changes(before, store.read(name))


def stored_report_freshness(order_lines: DataFrame, profiles: DataFrame, store: TableStore) -> DataFrame:
    """Store the six standard reports, one table each, and tell how fresh each one is.

    The newest landing time among the lines that a report covers is committed
    with the version it describes, so it changes only when the report is stored
    again, and a run that fails leaves the earlier version with its time.
    """
    def newest(covered: F.Column) -> F.Column:
        return F.max(F.when(covered, F.col("ingested_at")))

    until = order_lines.agg(newest(F.col("customer_id").isNotNull()).alias("customer_id"),
                            newest(F.col("product_id").isNotNull()).alias("product_id"),
                            newest(order_day("order_date").isNotNull()).alias("day")).first()
    base = checkpointed(reports.weighted_base(order_lines, profiles, ["customer_id", "product_id", "month"]))
    written, covers = [], {}
    for report, (make, key, _) in reports.REPORTS.items():
        table = f"report_{report}"
        written.append(store.write(table, make(base)))
        covers[table] = until[key if key in ("customer_id", "product_id") else "day"]
    store.publish(*written, covers_until=covers)
    return report_freshness(store)


def report_freshness(store: TableStore) -> DataFrame:
    """``report, committed_at, newest_ingested_at`` of each stored report's current version."""
    out = None
    for report in reports.REPORTS:
        log = store.commits(f"report_{report}")
        if log is not None:
            current = log.agg(F.max_by(F.struct("committed_at", "covers_until"), "version").alias("c")).select(
                F.lit(report).alias("report"),
                F.concat(F.col("c.committed_at").cast("string"), F.lit("Z")).cast("timestamp").alias("committed_at"),
                F.col("c.covers_until").alias("newest_ingested_at"))
            out = current if out is None else out.unionByName(current)
    if out is None:
        raise FileNotFoundError(f"no report is stored under {store.root}")
    return out


def consolidated_sales_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consolidated_sales_load(
        tables.order_lines(spark, tables_dir), tables.csv_lines(spark, tables_dir),
        tables.user_profiles(spark, tables_dir), tables.profile_payloads(spark, tables_dir),
        TableStore.for_source(spark, tables_dir))


def stored_report_freshness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_report_freshness(tables.order_lines(spark, tables_dir), tables.user_profiles(spark, tables_dir),
                                   TableStore.for_source(spark, tables_dir))
