"""Keep the profile fields of stored sales current while sales and profiles stream in.

Sales often land before their customer's profile, and profiles change later.
Both streams are read by one query, so their progress is saved together and
nothing else writes the tables meanwhile.  For every micro-batch

1. profiles that differ from the current ones are found, and the stored lines
   of their customers are rewritten;
2. the current-profile table takes the new versions, never an older one;
3. new lines are stored with the current profile of their customer.

Lines lie in partitions by customer bucket and micro-batch.  An index lists the
partitions that hold lines of each customer, so a profile rewrites only those.

A batch that is repeated after a failure does all steps again with the same
result: profiles are committed after the lines that they change, and stored
partitions replace their earlier attempt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from orderlake import schemas
from orderlake.operators.joins import skew_aware_left_join
from orderlake.session import checkpointed
from orderlake.sources.store import TableStore
from orderlake.streaming.sources import landed_stream

BUCKETS = 16
PARTITION = ["customer_bucket", "batch"]
FIELDS = schemas.PROFILE_JOIN_COLUMNS
# Of two versions of a profile the greater one by these columns is current.
VERSION = ["fetched_at", "email", "name", "username", "lat", "lng"]
SALES = T.StructType([*schemas.ORDER_LINES.fields, *(T.StructField(c, T.StringType()) for c in FIELDS)])
PROFILES = T.StructType([T.StructField("id", T.LongType()), T.StructField("fetched_at", T.TimestampNTZType()),
                         *(T.StructField(c, T.StringType()) for c in VERSION[1:])])


def one_stream(lines: DataFrame, profiles: DataFrame) -> DataFrame:
    """Both streams as ``line`` and ``profile``, one of which is null in every row."""
    versions = profiles.select("id", "fetched_at", "email", "name", "username",
                               F.col("address.geo.lat").alias("lat"), F.col("address.geo.lng").alias("lng"))
    return (lines.select(F.struct(*schemas.ORDER_LINE_COLUMNS).alias("line"), F.lit(None).cast(PROFILES).alias("profile"))
            .unionByName(versions.select(F.lit(None).cast(schemas.ORDER_LINES).alias("line"),
                                         F.struct(*versions.columns).alias("profile"))))


def newest_versions(versions: DataFrame) -> DataFrame:
    """The current version of each id; rows without an id are one profile."""
    return versions.groupBy("id").agg(F.max(F.struct(*VERSION)).alias("v")).select("id", "v.*")


class ProfileBackfill:
    """The stored sales table ``name`` with the tables that keep it current."""

    def __init__(self, store: TableStore, name: str = "sales_backfilled"):
        self.store, self.name = store, name
        self.profiles, self.index = f"{name}_profiles", f"{name}_index"

    def _stored(self, table: str, schema: T.StructType | str) -> DataFrame:
        if self.store.exists(table):
            return self.store.read(table)
        return self.store.spark.createDataFrame([], schema)

    def sales(self) -> DataFrame:
        """Every stored line with its customer's current profile."""
        return self._stored(self.name, SALES).select(*SALES.names)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Bring one micro-batch of :func:`one_stream` into the tables."""
        batch.persist()
        try:
            versions = batch.filter(F.col("profile").isNotNull()).select("profile.*")
            if not versions.isEmpty():
                self._take_profiles(versions)
            lines = batch.filter(F.col("line").isNotNull()).select("line.*")
            if not lines.isEmpty():
                self._add_lines(lines, batch_id)
        finally:
            batch.unpersist()

    def _take_profiles(self, versions: DataFrame) -> None:
        known = self._stored(self.profiles, PROFILES).select(*PROFILES.names)
        ids = versions.select("id").distinct()
        known = known.join(ids, known["id"].eqNullSafe(ids["id"]), "left_semi")
        newest = checkpointed(newest_versions(versions.unionByName(known)))
        same = [newest[c].eqNullSafe(known[c]) for c in ["id", *FIELDS]]
        changed = checkpointed(newest.join(known, same, "left_anti").select("id", *FIELDS))
        self._rewrite_lines(changed)
        self.store.upsert(self.profiles, newest, ["id"])

    def _rewrite_lines(self, changed: DataFrame) -> None:
        if not self.store.exists(self.name):
            return
        index = self.store.read(self.index)
        held = index.join(changed, index["customer_id"].eqNullSafe(changed["id"]), "left_semi")
        touched = {f"{PARTITION[0]}={bucket}/{PARTITION[1]}={batch}"  # at most one per stored partition
                   for bucket, batch in held.select(*PARTITION).distinct().collect()}
        if not touched:
            return
        new = changed.select("id", F.struct(*FIELDS).alias("new"))
        lines = skew_aware_left_join(self.store.read(self.name, only=touched.__contains__), new,
                                     "customer_id", "id", null_safe=True, measure_right=True)
        fields = [F.when(F.col("new").isNotNull(), F.col("new")[c]).otherwise(F.col(c)).alias(c) for c in FIELDS]
        self.store.replace_partitions(
            self.name, lines.select(*schemas.ORDER_LINE_COLUMNS, *fields, *PARTITION), PARTITION)

    def _add_lines(self, lines: DataFrame, batch_id: int) -> None:
        profiles = self._stored(self.profiles, PROFILES).select("id", *FIELDS)
        place = dict(zip(PARTITION, (_bucket(), F.lit(batch_id)), strict=True))
        joined = skew_aware_left_join(lines, profiles, "customer_id", "id", null_safe=True, measure_right=True)
        # a customer is in the index before its lines are there, so no profile can miss them
        self.store.append_batch(self.index, lines.withColumns(place).select("customer_id", *PARTITION).distinct(),
                                f"epoch-{batch_id:012d}")
        self.store.replace_partitions(self.name, joined.withColumns(place), PARTITION)


def _bucket() -> Column:
    return F.pmod(F.xxhash64("customer_id"), F.lit(BUCKETS)).cast("int")


def stream_profile_backfill(lines: DataFrame, profiles: DataFrame, store: TableStore,
                            name: str = "sales_backfilled") -> DataFrame:
    """Bring all that both streams have into the stored sales table and read it back.

    Returns one row per order line with the newest profile of its customer (a
    null customer matches profiles without an id), whichever stream ran ahead.
    """
    backfill = ProfileBackfill(store, name)
    (one_stream(lines, profiles).writeStream.foreachBatch(backfill.apply)
     .option("checkpointLocation", f"{store.root}/_streams/{name}").trigger(availableNow=True)
     .start().awaitTermination())
    return backfill.sales()


def streaming_profile_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored sales with profile fields kept current from both landed streams."""
    return stream_profile_backfill(landed_stream(spark, tables_dir, "order_lines"),
                                   landed_stream(spark, tables_dir, "user_profiles"),
                                   TableStore.for_source(spark, tables_dir))
