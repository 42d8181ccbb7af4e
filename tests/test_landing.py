"""Landed CSV and profile-response jobs against plain-Python statements."""

import os

import duckdb
import pytest
from orderlake.sources import tables
from tests import brute_force


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


def _csv_rows(tables_dir):
    return duckdb.sql(
        f"SELECT file_name, line_no, line FROM '{tables_dir}/csv_lines.parquet'").fetchall()


def test_channel_month_sales_sum_to_channel_sales(spark, tables_dir):
    from orderlake.plans import insights
    expected = brute_force.classify(_csv_rows(tables_dir))
    totals = {}
    for state, parsed in expected.values():
        if state != "kept" or parsed["order_date"] is None:
            continue
        day = brute_force.parse_day(parsed["order_date"])
        if day is None:
            continue
        key = (parsed["channel"], day.year, day.month)
        t = totals.setdefault(key, [0, 0.0])
        t[0] += 1
        if parsed["quantity"] is not None and parsed["price"] is not None:
            t[1] += parsed["quantity"] * parsed["price"]
    got = {(r.channel, r.order_year, r.month): (r.lines, r.revenue)
           for r in insights.channel_month_sales_job(spark, tables_dir).collect()}
    assert set(got) == set(totals)
    for k, (n, rev) in totals.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(rev, rel=1e-9)


def _latest_records(tables_dir):
    rows = duckdb.sql(f"""SELECT payload_id, fetched_at, status, body
                          FROM '{tables_dir}/profile_payloads.parquet'""").fetchall()
    best = {}
    for pid, fetched, status, body in rows:
        for rec in brute_force.decode_payload(status, body) or []:
            if rec["id"] is None:
                continue
            key = (fetched, pid, rec["name"] or "", rec["username"] or "", rec["email"] or "")
            if rec["id"] not in best or key > best[rec["id"]][0]:
                best[rec["id"]] = (key, rec)
    return {i: r for i, (_, r) in best.items()}
