"""Small made-up inputs for each semantic rule of the sales reports."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from orderlake.functions import order_day
from orderlake.operators import joins
from orderlake.operators.ranking import global_rank

LINES = ("order_id bigint, customer_id bigint, product_id bigint, quantity bigint, price double, "
         "order_date string, source_file string, ingested_at timestamp_ntz")
PROFILES = ("id bigint, name string, username string, email string, "
            "address struct<street:string,suite:string,city:string,zipcode:string,"
            "geo:struct<lat:string,lng:string>>, fetched_at timestamp_ntz")
T0 = dt.datetime(2023, 1, 1)


def lines(spark, rows):
    return spark.createDataFrame([(*r, "f", T0) for r in rows], LINES)


def profiles(spark, rows):
    return spark.createDataFrame(
        [(i, n, n, None, None if lat is None else (None, None, None, None, (lat, "1.0")), T0)
         for i, n, lat in rows], PROFILES)


def test_order_date_spellings(spark):
    df = spark.createDataFrame([("3/8/2023",), ("2023-02-01",), ("",), ("2/30/2022",),
                                (" 12/5/2023 ",), ("2/29/2024",), (None,), ("2023/07/04",)], "d string")
    got = [r[0] for r in df.select(order_day("d")).collect()]
    assert got == [dt.date(2023, 3, 8), dt.date(2023, 2, 1), None, None, dt.date(2023, 12, 5),
                   dt.date(2024, 2, 29), None, None]


@pytest.mark.parametrize("broadcast_rows", [joins.HOT_BROADCAST_ROWS, 0])
def test_hot_key_join_equals_plain_join(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "HOT_BROADCAST_ROWS", broadcast_rows)
    big = spark.createDataFrame([(i, 7 if i % 3 else (None if i % 5 == 0 else i)) for i in range(600)],
                                "row bigint, k bigint")
    small = spark.createDataFrame([(7, "x"), (7, "y"), (None, "n"), (3, "z")], "k bigint, v string")
    hot = joins.find_hot_keys(big, "k", 0.05)
    assert 7 in hot.values
    got = joins.skew_aware_left_join(big, small, "k", "k", null_safe=True, hot=hot)
    plain = big.join(small.withColumnRenamed("k", "k2"), big.k.eqNullSafe(F.col("k2")), "left").drop("k2")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, plain.collect()))


def test_global_rank_matches_competition_rank(spark):
    values = [5, 3, 5, 1, None, 3, 3, 9]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v bigint")
    got = {r.id: r.rank for r in global_rank(df, "v", "rank").collect()}
    expected = {i: (None if v is None else 1 + sum(1 for w in values if w is not None and w > v))
                for i, v in enumerate(values)}
    assert got == expected


def test_product_pairs_split_a_hot_order_without_changing_counts(spark, monkeypatch):
    from orderlake.plans import products
    monkeypatch.setattr(products, "PAIR_SALT_ROWS", 3)
    # made-up baskets: order 1 is huge (reused number), orders 2-4 are small
    rows = [(1, 1, p, 1, 1.0, "1/1/2023") for p in range(1, 40)]
    rows += [(2, 2, 1, 1, 1.0, "1/1/2023"), (2, 2, 2, 1, 1.0, "1/1/2023"),
             (3, 3, 1, 1, 1.0, "1/1/2023"), (3, 3, 2, 1, 1.0, "1/1/2023"), (3, 3, 2, 1, 1.0, "1/1/2023"),
             (4, 4, 5, 1, 1.0, "1/1/2023"), (4, 4, None, 1, 1.0, "1/1/2023")]
    df = lines(spark, rows)
    got = {(r.product_a, r.product_b): r.orders for r in products.product_pairs(df).collect()}
    baskets = {}
    for o, _, p, *_ in rows:
        if p is not None:
            baskets.setdefault(o, set()).add(p)
    expected = {}
    for items in baskets.values():
        for a in items:
            for b in items:
                if a < b:
                    expected[(a, b)] = expected.get((a, b), 0) + 1
    assert got == {k: v for k, v in expected.items() if v >= 2}
