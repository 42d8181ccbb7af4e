"""Estimates stay inside their stated error; samples and groups are exact where stated."""

import math
import os
from collections import Counter

import duckdb
import pytest

from orderlake.plans import approx
from orderlake.sql_snippets import order_day


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_distinct_customers_within_five_percent(spark, tables_dir):
    exact = dict(((y, m), n) for y, m, n in duckdb.sql(f"""
        SELECT year(d), month(d), count(DISTINCT customer_id) FROM (
          SELECT customer_id, {order_day()} AS d FROM '{tables_dir}/order_lines.parquet')
        WHERE d IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1, 2""").fetchall())
    got = {(r.order_year, r.month): r.customers_estimate
           for r in approx.approx_distinct_customers_per_month_job(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_heavy_customers_bounds(spark, tables_dir):
    counts = dict(duckdb.sql(f"""SELECT customer_id, count(*) FROM '{tables_dir}/order_lines.parquet'
                                 WHERE customer_id IS NOT NULL GROUP BY 1""").fetchall())
    n = sum(counts.values())
    got = {r.customer_id: r.lines_estimate for r in approx.approx_heavy_customers_job(spark, tables_dir).collect()}
    for c, k in counts.items():
        if k >= 0.01 * n:
            assert c in got
        if k < 0.009 * n:
            assert c not in got
    for c, est in got.items():
        assert abs(est - counts[c]) <= 0.001 * n


def test_price_quantiles_rank_error(spark, tables_dir):
    prices = {}
    for pid, price in duckdb.sql(f"""SELECT product_id, price FROM '{tables_dir}/order_lines.parquet'
                                     WHERE product_id IS NOT NULL AND price IS NOT NULL
                                     AND NOT isnan(price)""").fetchall():
        prices.setdefault(pid, []).append(price)
    got = {r.product_id: r for r in approx.approx_price_quantiles_job(spark, tables_dir).collect()}
    assert set(got) == set(prices)
    for pid, values in prices.items():
        values.sort()
        n = len(values)
        assert got[pid].n == n
        tol = math.ceil(0.01 * n)
        for q, est in ((0.5, got[pid].p50), (0.9, got[pid].p90)):
            exact_rank = next(i for i, v in enumerate(values) if i + 1 >= q * n)
            assert est in values
            ranks = [i for i, v in enumerate(values) if v == est]
            assert min(abs(r - exact_rank) for r in ranks) <= tol


def test_sample_is_repeatable_sub_multiset_within_bounds(spark, tables_dir):
    from orderlake.sources import tables
    lines = tables.order_lines(spark, tables_dir)
    a = [tuple(r) for r in approx.sample_by_month(lines, seed=7).collect()]
    b = [tuple(r) for r in approx.sample_by_month(lines, seed=7).collect()]
    assert sorted(map(repr, a)) == sorted(map(repr, b))
    whole = Counter(map(repr, (tuple(r) for r in lines.collect())))
    picked = Counter(map(repr, a))
    assert all(picked[k] <= whole[k] for k in picked)
    strata = Counter()
    kept = Counter()
    from orderlake.plans.lines import prepared
    from pyspark.sql import functions as F
    for r in prepared(lines).groupBy("order_year", F.month("order_day").alias("m")).count().collect():
        strata[(r.order_year, r.m)] = r["count"]
    sample = approx.sample_by_month(lines, seed=7)
    for r in prepared(sample).groupBy("order_year", F.month("order_day").alias("m")).count().collect():
        kept[(r.order_year, r.m)] = r["count"]
    for k, n in strata.items():
        assert abs(kept[k] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2


def _union_find_groups(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    owner = {}
    for pid, email, username in rows:
        parent.setdefault(pid, pid)
        for kind, v in (("e", email), ("u", username)):
            if v is None or v.strip() == "":
                continue
            key = (kind, v.strip().lower())
            if key in owner:
                union(owner[key], pid)
            else:
                owner[key] = pid
    groups = {p: find(p) for p in parent}
    sizes = Counter(groups.values())
    return {p: (g, sizes[g]) for p, g in groups.items()}


def test_identity_groups_match_union_find(spark, tables_dir):
    rows = duckdb.sql(f"""SELECT id, email, username FROM '{tables_dir}/user_profiles.parquet'
                          WHERE id IS NOT NULL""").fetchall()
    expected = _union_find_groups(rows)
    got = {r.id: (r.group_id, r.group_size) for r in approx.profile_identity_groups_job(spark, tables_dir).collect()}
    assert got == expected


def test_identity_groups_chain_links(spark):
    # made-up profiles: 1-2 share an email, 2-3 share a username, 4 alone
    rows = [(1, "A@x.org ", "a"), (2, "a@x.org", "bee"), (3, "c@x.org", " BEE"), (4, None, "")]
    df = spark.createDataFrame(rows, "id bigint, email string, username string")
    got = {r.id: (r.group_id, r.group_size) for r in approx.profile_identity_groups(df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1)}
