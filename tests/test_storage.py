"""Stored tables: atomic replace, partition rewrite, idempotent batches, merges."""

import os

import pytest
from pyspark.sql import functions as F

from orderlake.plans import storage
from orderlake.sources import tables
from orderlake.sources.store import TableStore


def _multiset(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


@pytest.fixture(scope="module")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_replace_swaps_rows_and_schema(spark, fresh_root, small_dir):
    store = TableStore(spark, fresh_root)
    lines = tables.order_lines(spark, small_dir)
    first = storage.table_round_trip(lines, store, "t")
    assert first.columns == lines.columns
    assert _multiset(first) == _multiset(lines)
    fewer = lines.select("order_id", "price").limit(3)
    second = storage.table_round_trip(fewer, store, "t")
    assert second.columns == ["order_id", "price"]
    assert second.count() == 3


def test_failed_run_leaves_table_and_returns_nothing(spark, fresh_root, small_dir):
    store = TableStore(spark, fresh_root)
    good = storage.full_run(spark, small_dir, store)
    before = _multiset(good)
    failed = storage.full_run(spark, os.path.join(fresh_root, "no-such-input"), store)
    assert failed.count() == 0
    assert _multiset(store.read(storage.DETAIL_TABLE)) == before
    again = storage.full_run(spark, small_dir, store)
    assert _multiset(again) == before


def test_profile_upsert_is_idempotent_and_order_free(spark, fresh_root, small_dir):
    payloads = tables.profile_payloads(spark, small_dir)
    ids = sorted(r.payload_id for r in payloads.select("payload_id").collect())
    half = ids[len(ids) // 2]
    once = storage.upsert_profiles(payloads, TableStore(spark, fresh_root + "/a"))
    store = TableStore(spark, fresh_root + "/b")
    storage.upsert_profiles(payloads.filter(F.col("payload_id") >= half), store)
    storage.upsert_profiles(payloads.filter(F.col("payload_id") < half), store)
    twice = storage.upsert_profiles(payloads, store)
    assert _multiset(twice) == _multiset(once)
