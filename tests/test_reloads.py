"""Loads from all sources, changes between table versions, report freshness and profile versions."""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Row

from orderlake import schemas
from orderlake.plans import profile_sources, reloads
from orderlake.sources import tables
from orderlake.sources.store import TableStore

# All rows below are made up for these tests.
MAY, JUNE, JULY = (datetime(2023, m, 1) for m in (5, 6, 7))


def _lines(spark, *rows):
    return spark.createDataFrame(rows, schemas.ORDER_LINES)


def _profile(id, name, at, email=None, lat="1.50"):
    return (id, name, None, email, (None, None, None, None, (lat, "2")), None, None, None, at)


def _payload(id, at, body, status=200):
    return (id, at, "/users", status, body)


def test_point_in_time_takes_the_version_known_at_landing(spark):
    lines = _lines(spark, *[(n, customer, 1, 1, 1.0, "", "f", at) for n, (customer, at) in enumerate(
        [(1, MAY), (1, JUNE), (1, JULY), (None, JULY), (2, JULY)])])
    profiles = spark.createDataFrame([
        _profile(1, "first", JUNE, "a"), _profile(1, "tie", JUNE, "b"), _profile(1, "later", JULY - timedelta(hours=1)),
        _profile(None, "placeholder", MAY)], schemas.USER_PROFILES)
    found = profile_sources.point_in_time_merge(lines, profiles)
    assert {r.order_id: r.name for r in found.collect()} == {
        0: None, 1: "tie", 2: "later", 3: "placeholder", 4: None}


def test_reconciliation_tells_missing_and_different_profiles(spark):
    profiles = spark.createDataFrame(
        [_profile(1, "Ann", JUNE), _profile(1, "old", MAY), _profile(2, "Bo", JUNE), _profile(None, "x", JUNE)],
        schemas.USER_PROFILES)
    payloads = spark.createDataFrame([
        _payload(1, MAY, '[{"id": 1, "name": "Ann ", "address": {"geo": {"lat": 1.50, "lng": "2"}}}, {"id": 3}]'),
        _payload(2, JULY, '[{"id": 1')], schemas.PROFILE_PAYLOADS)
    rows = profile_sources.profile_source_reconciliation(profiles, payloads).collect()
    assert sorted(map(tuple, rows)) == [
        (1, JUNE, MAY, True, False, False, False), (2, JUNE, None, None, None, None, None),
        (3, None, MAY, None, None, None, None)]


def test_replacing_a_table_tells_what_changed(spark, fresh_root):
    store, nan = TableStore(spark, fresh_root), float("nan")
    first = spark.createDataFrame([Row(a=1, b=nan), Row(a=2, b=1.0), Row(a=2, b=1.0), Row(a=None, b=None)],
                                  "a long, b double")
    second = spark.createDataFrame([Row(a=1, b=nan), Row(a=2, b=1.0), Row(a=None, b=None), Row(a=3, b=None)],
                                   "a long, b double")
    assert reloads.replace_and_compare(first, store, "t").count() == 3  # all rows are new
    assert sorted(map(tuple, reloads.replace_and_compare(second, store, "t").collect())) == [
        (2, 1.0, 2, 1), (3, None, 0, 1)]
    assert reloads.replace_and_compare(second, store, "t").count() == 0


def test_consolidated_load_of_landed_tables(spark, data_root, fresh_root):
    folder = os.path.join(data_root, "odd")
    lines = tables.order_lines(spark, folder)
    got = reloads.consolidated_sales_load(lines, tables.csv_lines(spark, folder), tables.user_profiles(spark, folder),
                                          tables.profile_payloads(spark, folder), TableStore(spark, fresh_root))
    assert got.filter("channel is null").count() >= lines.distinct().count()
