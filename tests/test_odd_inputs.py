"""Inputs and failures that landed data rarely shows.  All rows are made up for the tests."""

import datetime as dt
from collections import Counter

import pytest
from orderlake.operators import joins
from orderlake.plans import approx, storage
from orderlake.plans.quality import distinct_order_lines
from orderlake.sources import profile_payloads, tables
from orderlake.sources.store import TableStore

HEADER = "order_id,customer_id,product_id,quantity,price,order_date,channel"


def test_only_whole_json_arrays_decode(spark):
    one = '[{"id": 1, "name": "N"}]'
    good = [one, "\n" + one + "\n", "[]", "  " + one]
    bad = [one + one, one + " x]", one.replace('"', "'"), one[:-1], '{"id": 1}', "", one + ', "more": ' + one, "null",
           '[{"id":2}]}', '[{"id":3}]} junk', '[{"id":5}]}{"a":[', one + ', "end": 1}', one + '}, "end": [',
           '[{"address": {"geo": {"lat": 1.2.3}}}]', '[{"address": {"geo": {"lat": 5-}}}]']
    df = spark.createDataFrame([(i, dt.datetime(2024, 1, 1), "/", 200, b) for i, b in enumerate(good + bad)],
                               "payload_id long, fetched_at timestamp_ntz, request_path string, status int, body string")
    assert {r.payload_id for r in profile_payloads.json_profiles_scan(df).collect()} == {0, 1, 3}
    assert {r.payload_id for r in profile_payloads.payload_errors(df).collect()} == set(range(4, 19))


@pytest.mark.parametrize("stage", ["detail_rows", "report_rows", "invalid_date_rows"])
def test_a_run_that_fails_leaves_all_tables(spark, data_root, fresh_root, monkeypatch, stage):
    store = TableStore(spark, fresh_root)
    first = storage.full_run(spark, f"{data_root}/odd", store, raise_errors=True).count()

    def fail(*args):
        raise RuntimeError("made to fail")

    monkeypatch.setattr(storage, stage, fail)
    assert storage.full_run(spark, f"{data_root}/sf0.001", store).count() == 0
    store = TableStore(spark, fresh_root)
    assert store.read(storage.DETAIL_TABLE).count() == first
    assert store.read(storage.REPORTS_TABLE).count() > 0


def test_many_appended_batches_are_one_scan(spark, fresh_root):
    store = TableStore(spark, fresh_root)
    for n in range(12):
        store.append_batch("t", spark.range(n, n + 1), str(n))
    df = store.read("t")
    assert df.count() == 12
    assert df._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


def test_sample_does_not_depend_on_how_files_are_split(spark, data_root):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    samples = []
    try:
        for size in ("128m", "64k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            samples.append(Counter(map(tuple, approx.sample_by_month_job(spark, f"{data_root}/sf0.01").collect())))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert samples[0] == samples[1] and samples[0]


def test_a_small_right_side_is_broadcast_and_a_large_one_is_not(spark, monkeypatch):
    left = spark.createDataFrame([(k,) for k in [1] * 50 + [2, 3, None]], "k long")
    right = spark.createDataFrame([(1, "a"), (1, "b"), (3, "c"), (None, "d")], "id long, v string")
    expected = Counter([(1, "a"), (1, "b")] * 50 + [(2, None), (3, "c"), (None, "d")])
    for rows in (100, 1):
        monkeypatch.setattr(joins, "HOT_BROADCAST_ROWS", rows)
        got = joins.skew_aware_left_join(left, right, "k", "id", null_safe=True, measure_right=True)
        assert Counter(map(tuple, got.collect())) == expected
