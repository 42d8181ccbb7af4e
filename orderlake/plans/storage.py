"""Jobs that store tables: the detail table, reports, partitions, batches.

All of them write through :class:`orderlake.sources.store.TableStore`, so a
failed run never leaves a half-written table visible and no run deletes
earlier files.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderlake import schemas
from orderlake import sql_snippets as _sql
from orderlake.functions import order_day, strip_space
from orderlake.plans import reports
from orderlake.plans.enrich import derive_sales_columns
from orderlake.plans.merge import load_and_merge
from orderlake.plans.profiles import flat_versions, history_of_versions, latest_profile_rows
from orderlake.plans.landing import upsert_profiles_from_payloads
from orderlake.sources import profile_payloads as payload_source
from orderlake.session import checkpointed
from orderlake.sources import tables
from orderlake.sources.files import read_profiles_json, read_sales_csv
from orderlake.sources.store import TableStore

log = logging.getLogger(__name__)

DETAIL_TABLE = "sales"
REPORTS_TABLE = "sales_reports"
BUNDLE_TABLE = "report_bundle"
QUARANTINE_TABLE = "sales_invalid_dates"
PARTITIONED_TABLE = "sales_by_month"
INGEST_TABLE = "sales_ingested"
CURRENT_PROFILES = "current_profiles"
PROFILE_HISTORY = "profile_history"
PAYLOAD_ERRORS = "payload_errors"
FILES_PER_BATCH = 20000


def detail_rows(merged: DataFrame) -> DataFrame:
    """Merged rows with revenue and calendar columns appended.

    For order lines these are exactly the detail table's columns.
    """
    return derive_sales_columns(merged)


def invalid_date_rows(merged: DataFrame) -> DataFrame:
    text = strip_space("order_date")
    return merged.filter((text != "") & order_day("order_date").isNull())


def report_rows(base: DataFrame) -> DataFrame:
    """The six standard reports of a report base as one long table."""
    parts = [reports.as_long_rows(name, fn(base), key, value)
             for name, (fn, key, value) in reports.REPORTS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def store_reports(store: TableStore, base: DataFrame, name: str = REPORTS_TABLE) -> DataFrame:
    """Replace the stored reports, one folder per report, and read them back.

    The report base is checkpointed first: the six reports then read it
    instead of each recomputing it from the lines.
    """
    store.replace(name, report_rows(checkpointed(base)), ["report"])
    return store.read(name).select("report", "key", "value")


def analyze_and_store(merged: DataFrame, store: TableStore) -> DataFrame:
    """Enrich merged rows, replace the detail table, write reports and quarantine.

    Returns the stored detail table, read back from storage.  All tables are
    written before any is published, the detail table last: a run that fails
    on the way leaves the stored tables as they were.
    """
    written = store.write(DETAIL_TABLE, detail_rows(merged))
    detail = store.spark.read.parquet(written.path)  # the reports start from the written rows
    rows = report_rows(checkpointed(reports.detail_base(detail)))
    store.publish(store.write(REPORTS_TABLE, rows, ["report"]),
                  store.write(QUARANTINE_TABLE, invalid_date_rows(merged)), written)
    return store.read(DETAIL_TABLE)


def analyze_and_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    merged = load_and_merge(tables.order_lines(spark, tables_dir),
                            tables.user_profiles(spark, tables_dir))
    return analyze_and_store(merged, TableStore.for_source(spark, tables_dir))


def full_run(spark: SparkSession, tables_dir: str, store: TableStore | None = None,
             raise_errors: bool = False) -> DataFrame:
    """Load and merge, enrich, report, store the detail table and read it back.

    Stops at the first failing stage.  A failed run leaves the stored table
    as it was and returns no rows (the error is logged, or raised when
    ``raise_errors``).  Reruns replace the table, never append to it.
    """
    store = store or TableStore.for_source(spark, tables_dir)
    try:
        merged = load_and_merge(tables.order_lines(spark, tables_dir),
                                tables.user_profiles(spark, tables_dir))
        analyze_and_store(merged, store)
        return store.read(DETAIL_TABLE)
    except Exception:
        if raise_errors:
            raise
        log.exception("full run failed; the stored detail table is unchanged")
        return spark.createDataFrame([], schemas.DETAIL)


def full_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return full_run(spark, tables_dir)


def run_from_files(spark: SparkSession, sales_path: str, profiles_path: str,
                   store: TableStore) -> DataFrame:
    """The whole flow from landed files: read sales CSV files (columns bound
    by header name) and profile JSON files, merge, enrich, store the detail
    table, write the six reports, and read the stored table back."""
    sales = read_sales_csv(spark, sales_path)
    profiles = read_profiles_json(spark, profiles_path)
    analyze_and_store(load_and_merge(sales, profiles), store)
    return store.read(DETAIL_TABLE)


def table_round_trip(df: DataFrame, store: TableStore, name: str) -> DataFrame:
    """Replace table ``name`` with ``df`` (rows and schema) and read it back."""
    store.replace(name, df)
    return store.read(name)


def table_round_trip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = TableStore.for_source(spark, tables_dir)
    return table_round_trip(tables.order_lines(spark, tables_dir), store, "order_lines")


PARTITIONED_COLUMNS = [*schemas.DETAIL_COLUMNS[:14], "order_year", "month", "quarter"]


def partitioned_store(merged: DataFrame, store: TableStore,
                      name: str = PARTITIONED_TABLE, whole: bool = False) -> DataFrame:
    """Store detail rows partitioned by order year and month; read the table back.

    Only the months present in ``merged`` are replaced, or with ``whole`` the
    table, so that months that went from the input go too.  Rows without a
    date are a partition of their own.
    """
    detail = detail_rows(merged).withColumn("order_year", F.year("order_date")).select(*PARTITIONED_COLUMNS)
    by = ["order_year", "month"]
    if whole:
        store.replace(name, detail, by)
    else:
        store.replace_partitions(name, detail, by)
    return store.read(name).select(*PARTITIONED_COLUMNS)


def partitioned_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    merged = load_and_merge(tables.order_lines(spark, tables_dir),
                            tables.user_profiles(spark, tables_dir))
    return partitioned_store(merged, TableStore.for_source(spark, tables_dir), whole=True)


def _batch_id(files: list[str]) -> str:
    return hashlib.sha256("\n".join(sorted(files)).encode()).hexdigest()[:24]


def incremental_file_ingest(order_lines: DataFrame, profiles: DataFrame, store: TableStore,
                            name: str = INGEST_TABLE, files_per_batch: int = FILES_PER_BATCH,
                            max_batches: int | None = None) -> DataFrame:
    """Append each landed file's enriched rows once, in landing order.

    Files are ordered by their first landing time.  Each batch takes the next
    ``files_per_batch`` unprocessed files, enriches their rows and appends
    them; the commit entry of the batch lists its files, which is the durable
    record of what is done.  A batch that fails before its commit is simply
    redone on restart, and a rerun with no new files appends nothing.
    """
    # one row per landed file with its first landing time; far smaller than
    # the lines, so it is computed once per call and kept
    files = checkpointed(
        order_lines.groupBy("source_file").agg(F.min("ingested_at").alias("first_at")))
    done = 0
    while max_batches is None or done < max_batches:
        pending = files
        seen = store.committed_files(name)
        if seen is not None:
            pending = pending.join(seen, "source_file", "left_anti")
        batch = [r["source_file"] for r in
                 pending.orderBy("first_at", "source_file").limit(files_per_batch).collect()]
        if not batch:
            break
        batch_files = order_lines.sparkSession.createDataFrame(
            [(f,) for f in batch], "source_file string")
        rows = order_lines.join(F.broadcast(batch_files), "source_file", "left_semi")
        store.append_batch(name, detail_rows(load_and_merge(rows, profiles)),
                           _batch_id(batch), batch)
        done += 1
    if not store.exists(name):
        return order_lines.sparkSession.createDataFrame([], schemas.DETAIL)
    return store.read(name).select(*schemas.DETAIL_COLUMNS)


def incremental_file_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = TableStore.for_source(spark, tables_dir)
    return incremental_file_ingest(tables.order_lines(spark, tables_dir),
                                   tables.user_profiles(spark, tables_dir), store)


def six_report_bundle(order_lines: DataFrame, profiles: DataFrame, store: TableStore,
                      name: str = BUNDLE_TABLE) -> DataFrame:
    """The six reports in one job, each written to its own folder, delivered
    together as one long table.

    All six come from one shared pre-aggregate (per customer, product and
    month, weighted by profile copies), computed and checkpointed once, so
    the order lines are scanned once.
    """
    base = reports.weighted_base(order_lines, profiles, ["customer_id", "product_id", "month"])
    return store_reports(store, base, name)


def six_report_bundle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = TableStore.for_source(spark, tables_dir)
    return six_report_bundle(tables.order_lines(spark, tables_dir),
                             tables.user_profiles(spark, tables_dir), store)


def store_latest_profiles(profiles: DataFrame, store: TableStore,
                          name: str = CURRENT_PROFILES) -> DataFrame:
    """Replace the current-profile table with the latest version of each id."""
    store.replace(name, latest_profile_rows(profiles))
    return store.read(name)


def merge_profile_history(profiles: DataFrame, store: TableStore,
                          name: str = PROFILE_HISTORY) -> DataFrame:
    """Merge new profile rows into the history table, closing prior versions.

    Only ids present in the new rows are recomputed, from their stored
    versions plus the new rows; every other id keeps its stored rows.
    """
    new = flat_versions(profiles)
    if not store.exists(name):
        store.replace(name, history_of_versions(new))
        return store.read(name)
    old = store.read(name)
    touched = new.filter(F.col("id").isNotNull()).select("id").distinct()
    kept = old.join(touched, "id", "left_anti")
    old_versions = old.join(touched, "id", "left_semi").select(
        "id", "name", "username", "email", "lat", "lng", F.col("valid_from").alias("fetched_at"))
    recomputed = history_of_versions(old_versions.unionByName(new))
    store.replace(name, kept.unionByName(recomputed))
    return store.read(name)


PROFILE_FIELDS = ["id", "name", "username", "email", "lat", "lng", "fetched_at", "payload_id"]
_PROFILE_SCHEMA = ("id bigint, name string, username string, email string, lat string, lng string, "
                   "fetched_at timestamp_ntz, payload_id bigint")


def _latest_with_bucket(rows: DataFrame) -> DataFrame:
    best = F.max(F.struct("fetched_at", "payload_id", "name", "username", "email", "lat", "lng"))
    return (rows.groupBy("id", "bucket").agg(best.alias("v"))
            .select("id", "v.name", "v.username", "v.email", "v.lat", "v.lng",
                    "v.fetched_at", "v.payload_id", "bucket"))


def upsert_profiles(payloads: DataFrame, store: TableStore, name: str = CURRENT_PROFILES + "_api",
                    errors: str = PAYLOAD_ERRORS) -> DataFrame:
    """Merge decoded responses into the current-profile table; record failures.

    Merging is by id with the latest fetch winning (ties to the larger
    payload id), so merging the same payloads again, or in another order,
    gives the same table.  Only the hash buckets of the ids in ``payloads``
    are rewritten.
    """
    incoming = upsert_profiles_from_payloads(payloads).select(*PROFILE_FIELDS)
    store.upsert(name, incoming, ["id"], resolve=_latest_with_bucket)
    bad = payload_source.payload_errors(payloads)
    store.upsert(errors, bad, ["payload_id"])
    if not store.exists(name):
        return store.spark.createDataFrame([], _PROFILE_SCHEMA)
    return store.read(name).select(*PROFILE_FIELDS)


def upsert_profiles_from_payloads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = TableStore.for_source(spark, tables_dir)
    return upsert_profiles(tables.profile_payloads(spark, tables_dir), store)


def latest_profile_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = TableStore.for_source(spark, tables_dir)
    return store_latest_profiles(tables.user_profiles(spark, tables_dir), store)


def profile_history_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = TableStore.for_source(spark, tables_dir)
    return merge_profile_history(tables.user_profiles(spark, tables_dir), store)


# Reference SQL (DuckDB, views order_lines and user_profiles) of the stored
# detail rows.
ANALYZE_AND_STORE_SQL = f"""
WITH m AS (
  SELECT l.*, p.name, p.username, p.email, p.address.geo.lat AS lat, p.address.geo.lng AS lng
  FROM order_lines l LEFT JOIN user_profiles p ON l.customer_id IS NOT DISTINCT FROM p.id)
SELECT order_id, customer_id, product_id, quantity, price, {_sql.order_day()}::TIMESTAMP AS order_date,
       source_file, ingested_at, name, username, email, lat, lng, {_sql.LINE_REVENUE} AS total_sales,
       month({_sql.order_day()})::INTEGER AS month, quarter({_sql.order_day()})::INTEGER AS quarter
FROM m"""

FULL_RUN_SQL = ANALYZE_AND_STORE_SQL
INCREMENTAL_FILE_INGEST_SQL = ANALYZE_AND_STORE_SQL

PARTITIONED_STORE_SQL = f"""
SELECT order_id, customer_id, product_id, quantity, price, order_date, source_file, ingested_at,
       name, username, email, lat, lng, total_sales, year(order_date)::INTEGER AS order_year,
       month, quarter
FROM ({ANALYZE_AND_STORE_SQL})"""

TABLE_ROUND_TRIP_SQL = """
SELECT order_id, customer_id, product_id, quantity, price, order_date, source_file, ingested_at
FROM order_lines"""

SIX_REPORT_BUNDLE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report, {key}::BIGINT AS key, {value}::DOUBLE AS value FROM ({sql})"
    for name, key, value, sql in [
        ("sales_per_customer", "customer_id", "total_sales", reports.SALES_PER_CUSTOMER_SQL),
        ("avg_quantity_per_product", "product_id", "quantity", reports.AVG_QUANTITY_PER_PRODUCT_SQL),
        ("top_products", "product_id", "quantity", reports.TOP_PRODUCTS_SQL),
        ("top_customers", "customer_id", "total_sales", reports.TOP_CUSTOMERS_SQL),
        ("monthly_sales", "month", "total_sales", reports.MONTHLY_SALES_SQL),
        ("quarterly_sales", "quarter", "total_sales", reports.QUARTERLY_SALES_SQL),
    ])
