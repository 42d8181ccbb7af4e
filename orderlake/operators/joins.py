"""Left joins that stay balanced when one key holds a large share of rows.

A hash-partitioned join sends every row of a key to one task.  Order lines
are dominated by a few accounts (a marketplace account can place a tenth or
more of all lines), so a plain shuffle join would leave one task with a
tenth of the data.  :func:`skew_aware_left_join` therefore

1. counts rows per key on the large side (a partial aggregate, so the count
   itself is balanced) and keeps only keys above a share of all rows -- at
   most ``1 / share`` keys, so the list is bounded whatever the data size;
2. joins the remaining rows with an ordinary join that Catalyst and adaptive
   execution plan as they see fit;
3. joins the rows of hot keys to the matching rows of the other side, which
   is broadcast when its counted size is under a bound, and otherwise
   replicated over salt values while the hot rows are spread over the same
   salts.

The two results are unioned; no row is dropped or duplicated.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from orderlake.session import checkpointed, shuffle_partitions

# Largest other side broadcast for the hot keys: rows, and bytes of its
# values (counted before broadcasting; strings by their UTF-8 length).
HOT_BROADCAST_ROWS = 2_000_000
HOT_BROADCAST_BYTES = 64 * 1024 * 1024
# Target number of large-side rows per salted task.
SALT_TARGET_ROWS = 5_000_000

_RIGHT_KEY = "__right_key"
_SALT = "__salt"


@dataclass(frozen=True)
class HotKeys:
    values: list
    has_null: bool
    max_rows: int

    def flag(self, key: Column) -> Column:
        """True for rows of a hot key; never null."""
        hit = F.coalesce(key.isin(self.values), F.lit(False)) if self.values else F.lit(False)
        if self.has_null:
            hit = hit | key.isNull()
        return hit

    def __bool__(self) -> bool:
        return bool(self.values) or self.has_null


def default_hot_share(spark) -> float:
    """A key is hot when it holds more than half a task's fair share of rows."""
    return 0.5 / max(1, shuffle_partitions(spark))


def find_hot_keys(df: DataFrame, key: str, share: float | None = None) -> HotKeys:
    """Keys holding at least ``share`` of the rows of ``df`` (null included).

    The counts are kept while they are used, so ``df`` is read once for them
    and their total.
    """
    share = share if share is not None else default_hot_share(df.sparkSession)
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).persist()
    try:
        total = counts.agg(F.sum("rows")).first()[0]
        if not total:
            return HotKeys([], False, 0)
        floor = max(2, math.ceil(share * total))
        rows = counts.filter(F.col("rows") >= floor).collect()  # at most 1/share rows
    finally:
        counts.unpersist()
    values = [r[0] for r in rows if r[0] is not None]
    has_null = any(r[0] is None for r in rows)
    return HotKeys(values, has_null, max((r[1] for r in rows), default=0))


def measure(df: DataFrame) -> tuple[int, int]:
    """Rows and approximate value bytes of ``df`` (8 per fixed-width value,
    UTF-8 length for strings, serialized length for nested values)."""
    sizes = []
    for f in df.schema.fields:
        t = f.dataType.simpleString()
        if t == "string":
            sizes.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)))
        elif t.startswith(("struct", "array", "map")):
            sizes.append(F.coalesce(F.octet_length(F.to_json(F.col(f.name))), F.lit(0)))
        else:
            sizes.append(F.lit(8))
    total = sizes[0]
    for s in sizes[1:]:
        total = total + s
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(total.cast("bigint")).alias("b")).first()
    return int(row["n"]), int(row["b"] or 0)


def _fits(df: DataFrame) -> bool:
    """Whether ``df`` is small enough to be broadcast."""
    rows, size = measure(df)
    return rows <= HOT_BROADCAST_ROWS and size <= HOT_BROADCAST_BYTES


def _condition(left: DataFrame, left_key: str, right: DataFrame, null_safe: bool) -> Column:
    lk, rk = left[left_key], right[_RIGHT_KEY]
    return lk.eqNullSafe(rk) if null_safe else lk == rk


def skew_aware_left_join(left: DataFrame, right: DataFrame, left_key: str,
                         right_key: str, null_safe: bool = False,
                         hot: HotKeys | None = None,
                         materialize_left: bool = False,
                         measure_right: bool = False,
                         also: Callable[[DataFrame, DataFrame], Column] | None = None) -> DataFrame:
    """``left LEFT JOIN right ON left_key = right_key`` (or ``<=>``).

    Output: all left columns, then the right columns other than ``right_key``.
    Finding hot keys reads the left side, and with hot keys it is read by
    two branches; when it is costly to compute (not a plain scan),
    ``materialize_left`` checkpoints it first so every reader gets the
    stored rows.  ``also(left, right)`` is a further condition that a match
    must meet.  With ``measure_right`` the right side is measured first, and is
    broadcast whole if it is small: the left side is then read only once.
    """
    small = measure_right and _fits(right)
    if materialize_left and not small:
        left = checkpointed(left)
    right = right.withColumnRenamed(right_key, _RIGHT_KEY)
    right_cols = [c for c in right.columns if c != _RIGHT_KEY]

    def condition(lpart: DataFrame, rpart: DataFrame) -> Column:
        same_key = _condition(lpart, left_key, rpart, null_safe)
        return same_key if also is None else same_key & also(lpart, rpart)

    def plain(lpart: DataFrame, rpart: DataFrame) -> DataFrame:
        cond = condition(lpart, rpart)
        return lpart.join(rpart, cond, "left").select(
            *[lpart[c] for c in left.columns], *[rpart[c] for c in right_cols])

    if small:
        return plain(left, F.broadcast(right))
    if hot is None:
        hot = find_hot_keys(left, left_key)
    if not null_safe:
        hot = HotKeys(hot.values, False, hot.max_rows)  # a null key never matches
    if not hot:
        return plain(left, right)

    left_cold = left.filter(~hot.flag(left[left_key]))
    left_hot = left.filter(hot.flag(left[left_key]))
    right_hot = right.filter(hot.flag(right[_RIGHT_KEY]))

    cold = plain(left_cold, right)
    if _fits(right_hot):
        hot_part = plain(left_hot, F.broadcast(right_hot))
    else:
        salts = int(min(max(2, math.ceil(hot.max_rows / SALT_TARGET_ROWS)),
                        4 * shuffle_partitions(left.sparkSession)))
        lsalted = left_hot.withColumn(
            _SALT, F.pmod(F.xxhash64(*[left_hot[c] for c in left.columns]), F.lit(salts)))
        rsalted = right_hot.withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        cond = condition(lsalted, rsalted) & (lsalted[_SALT] == rsalted[_SALT])
        hot_part = lsalted.join(rsalted, cond, "left").select(
            *[lsalted[c] for c in left.columns], *[rsalted[c] for c in right_cols])
    return cold.unionByName(hot_part)
