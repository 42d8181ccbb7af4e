"""Physical plans: no Python in the hot path, pruned scans, the intended operators."""

import os

import pytest

from orderlake.plans import  product_sets, products, quality, reloads
from orderlake.sources import tables
from orderlake.sources.store import TableStore


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [quality.column_quality_job, quality.order_id_collisions_job], ids=lambda j: j.__name__)
def test_distinct_counts_do_not_repeat_every_line(spark, tables_dir, job):
    assert "Expand" not in plan_of(job(spark, tables_dir))


def test_changed_rows_are_dealt_out_before_they_are_counted(spark, tables_dir):
    lines = tables.order_lines(spark, tables_dir)
    plan = plan_of(reloads.row_changes(lines.limit(99), lines))
    assert plan.find("HashAggregate") < plan.rfind("HashAggregate") < plan.find("REPARTITION_BY_COL")


def test_pairs_are_made_in_as_many_tasks_as_they_need(spark, tables_dir, monkeypatch):
    once = sorted(products.product_pairs_job(spark, tables_dir).collect())
    monkeypatch.setattr(products, "TASK_PAIRS", 5000)
    split = products.product_pairs_job(spark, tables_dir)
    assert "REPARTITION_BY_NUM" in plan_of(split)
    assert sorted(split.collect()) == once


def test_product_groups_are_spread_though_they_are_small(spark, tables_dir):
    assert "REPARTITION_BY_NUM" in plan_of(product_sets.frequent_product_sets_job(spark, tables_dir))


def test_consolidated_load_decodes_profiles_once(spark, tables_dir, fresh_root, monkeypatch):
    joined, join = [], reloads.skew_aware_left_join
    monkeypatch.setattr(reloads, "skew_aware_left_join", lambda left, right, *a, **k: joined.append(right) or join(left, right, *a, **k))
    read = (tables.order_lines, tables.csv_lines, tables.user_profiles, tables.profile_payloads)
    reloads.consolidated_sales_load(*(r(spark, tables_dir) for r in read), TableStore(spark, fresh_root))
    assert "FileScan" not in plan_of(joined[0])
