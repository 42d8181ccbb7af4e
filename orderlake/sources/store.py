"""Versioned Parquet tables under the shared folder.

Every write goes to a new, never reused folder; only after Spark has
committed the data is a one-row entry appended to the table's commit log.
Readers see committed entries only, so a write that fails half way leaves
the previous contents in place, a rerun never sees partial files, and no
write deletes anything.

A commit names a *slot*:

* ``*``        the whole table (a replace) -- earlier slots are superseded; a
               partitioned table's rows are in slots of their own beside it, so
               that single partitions can be replaced later;
* a partition  such as ``order_year=2023/month=6`` (replace one partition);
* a batch id   (an appended batch; committing the same id again supersedes
               the earlier attempt, which makes appends idempotent).

The current contents are, for each slot committed after the latest ``*``,
the latest version of that slot.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from orderlake.session import shared_root

WHOLE = "*"
BUCKET = "bucket"
UPSERT_BUCKETS = 64
# Bumped when the layout of stored tables changes.
STORE_FORMAT = 2
COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("slot", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("base", T.StringType()),
    T.StructField("files", T.ArrayType(T.StringType())),
    T.StructField("committed_at", T.TimestampNTZType()),  # in UTC
    T.StructField("covers_until", T.TimestampNTZType()),
])


class Written(NamedTuple):
    """A written version of a table; ``partitions`` are its folders, if it has any."""

    name: str
    version: str
    path: str
    partitions: list[str]


def _new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Tables kept under ``<root>/<name>/<version>`` with a commit log."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or f"{shared_root(spark)}/tables").rstrip("/")
        # live commit entries per table, as read from the log or written by
        # this instance (saves re-reading the log after our own commits)
        self._live: dict[str, list[dict]] = {}

    @classmethod
    def for_source(cls, spark: SparkSession, source: str) -> "TableStore":
        """The store holding tables derived from one input folder.

        Tables built from different inputs never mix: each input folder
        gets its own namespace under the shared folder.
        """
        key = hashlib.sha256(f"{STORE_FORMAT}:{source.rstrip('/')}".encode()).hexdigest()[:16]
        return cls(spark, f"{shared_root(spark)}/tables/{key}")

    # -- layout ---------------------------------------------------------
    def _log(self, name: str) -> str:
        return f"{self.root}/_commits/{name}"

    def _commit(self, name: str, rows: Sequence[tuple], covers_until: datetime | None = None) -> None:
        live = self.current_commits(name)
        now = _now()
        data = [(v, s, p, b, files, now, covers_until) for v, s, p, b, files in rows]
        (self.spark.createDataFrame(data, COMMIT_SCHEMA).coalesce(1)
         .write.mode("append").parquet(self._log(name)))
        for v, slot, path, base, _ in rows:
            entry = {"version": v, "slot": slot, "path": path, "base": base}
            if slot == WHOLE:
                live = [entry]
            else:
                live = [e for e in live if e["slot"] != slot] + [entry]
        self._live[name] = live

    def commits(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(self._log(name))
        except Exception as exc:  # no log yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def current_commits(self, name: str) -> list:
        """The live commit entries of a table (bounded by its slot count)."""
        if name in self._live:
            return list(self._live[name])
        log = self.commits(name)
        if log is None:
            self._live[name] = []
            return []
        last_whole = log.filter(F.col("slot") == WHOLE).agg(F.max("version")).first()[0]
        live = log if last_whole is None else log.filter(F.col("version") >= last_whole)
        w = Window.partitionBy("slot").orderBy(F.desc("version"))
        latest = live.withColumn("rn", F.row_number().over(w)).filter("rn = 1")
        rows = latest.select("version", "slot", "path", "base").orderBy("version").collect()
        self._live[name] = [r.asDict() for r in rows]
        return list(self._live[name])

    def exists(self, name: str) -> bool:
        return bool(self.current_commits(name))

    # -- writes ---------------------------------------------------------
    def write(self, name: str, df: DataFrame, by: Sequence[str] = ()) -> Written:
        """Write a new version of a table; nobody sees it until it is published."""
        version = _new_version()
        path = f"{self.root}/{name}/{version}"
        if not by:
            df.write.mode("errorifexists").parquet(path)
            return Written(name, version, path, [])
        # rows of a partition meet in few tasks, so it gets few files
        df.hint("rebalance", *by).write.mode("errorifexists").partitionBy(*by).parquet(path)
        folder = F.regexp_extract(F.col("_metadata.file_path"), f"/{version}/(.*)/[^/]+$", 1)
        found = self.spark.read.schema(df.schema).parquet(path).select(folder).distinct().collect()
        return Written(name, version, path, sorted(r[0] for r in found))  # one per partition written

    def publish(self, *written: Written, covers_until: Mapping[str, datetime | None] | None = None) -> None:
        """Make written versions the current ones, in the given order.

        ``covers_until`` records, by table, the newest landing time of the
        input that a version was made from.
        """
        for name, version, path, partitions in written:
            rows = [(version, WHOLE, None if partitions else path, path, None), *_slots(version, path, partitions)]
            self._commit(name, rows, (covers_until or {}).get(name))

    def replace(self, name: str, df: DataFrame, by: Sequence[str] = ()) -> str:
        """Replace the table's rows and schema atomically."""
        written = self.write(name, df, by)
        self.publish(written)
        return written.version

    def replace_partitions(self, name: str, df: DataFrame, by: Sequence[str]) -> str:
        """Write ``df`` partitioned by ``by``, replacing only the partitions it holds."""
        _, version, path, partitions = self.write(name, df, by)
        if partitions:
            self._commit(name, _slots(version, path, partitions))
        return version

    def append_batch(self, name: str, df: DataFrame, batch_id: str,
                     files: Sequence[str] | None = None) -> str:
        """Append one batch; re-committing the same ``batch_id`` supersedes it."""
        version = _new_version()
        path = f"{self.root}/{name}/{version}"
        df.write.mode("errorifexists").parquet(path)
        self._commit(name, [(version, f"batch:{batch_id}", path, path,
                             list(files) if files is not None else None)])
        return version

    def upsert(self, name: str, updates: DataFrame, keys: Sequence[str],
               buckets: int = UPSERT_BUCKETS, resolve=None) -> None:
        """Insert or replace rows by ``keys``, rewriting only the touched buckets.

        Rows are spread over ``buckets`` partitions by a hash of the keys; a
        merge reads and rewrites just the buckets its updates fall in, so
        its cost follows the size of the update, not of the table.  By
        default an update replaces the stored row of its key; ``resolve``,
        given the stored and new rows together, may pick the survivors
        instead (it must keep the ``bucket`` column).
        """
        bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")
        updates = updates.withColumn(BUCKET, bucket)
        touched = [r[0] for r in updates.select(BUCKET).distinct().collect()]  # <= buckets
        if not touched:
            return
        if self.exists(name):
            current = self.read(name).filter(F.col(BUCKET).isin(touched))
            if resolve is not None:
                updates = resolve(current.unionByName(updates.select(*current.columns)))
            else:
                kept = current.join(updates.select(*keys),
                                    [current[k].eqNullSafe(updates[k]) for k in keys], "left_anti")
                updates = kept.unionByName(updates.select(*kept.columns))
        elif resolve is not None:
            updates = resolve(updates)
        self.replace_partitions(name, updates, [BUCKET])

    # -- reads ----------------------------------------------------------
    def read(self, name: str, schema: T.StructType | None = None, without_batch: str | None = None,
             only: Callable[[str], bool] | None = None) -> DataFrame:
        """The table's current rows, without those of one appended batch if asked.

        ``only`` picks the slots to read, such as single partitions.
        """
        live = [c for c in self.current_commits(name) if c["slot"] != f"batch:{without_batch}"
                and (only is None or only(c["slot"]))]
        if not live:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        by_base: dict[str, list[str]] = {}
        for c in (c for c in live if c["path"]):  # all appended batches are one scan, however many there are
            base = "" if c["slot"].startswith("batch:") else c["base"]
            by_base.setdefault(base, []).append(c["path"])
        frames = []
        for base, paths in by_base.items():
            reader = self.spark.read.option("basePath", base) if base else self.spark.read
            if schema is not None:
                reader = reader.schema(schema)
            frames.append(reader.parquet(*paths))
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def committed_files(self, name: str) -> DataFrame | None:
        """Source files recorded by the live appended batches, as a DataFrame."""
        log = self.commits(name)
        if log is None:
            return None
        live = {c["version"] for c in self.current_commits(name) if c["slot"] != WHOLE}
        if not live:
            return None
        return (log.filter(F.col("version").isin(sorted(live)))
                .select(F.explode("files").alias("source_file")).distinct())


def _slots(version: str, base: str, partitions: Sequence[str]) -> list[tuple]:
    return [(version, p, f"{base}/{p}", base, None) for p in partitions]


def _now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
