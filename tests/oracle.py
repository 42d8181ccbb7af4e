"""Compare a Spark result with DuckDB running a query's reference SQL."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["order_lines", "user_profiles", "csv_lines", "profile_payloads", "products"]


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def rows_of(table) -> list[tuple]:
    """Rows of an Arrow table as tuples (nulls stay None, NaN becomes "NaN")."""
    cols = table.column_names
    return [tuple(_norm(r[c]) for c in cols) for r in table.to_pylist()]


def _sort_key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def same_value(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "date") and hasattr(b, "date") and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10] if len(str(a)) == 10 or len(str(b)) == 10 else a == b
    return a == b


def assert_same_rows(spark_df, con, sql: str, rel: float = 1e-9) -> None:
    got = spark_df.toArrow()
    exp = con.sql(sql).to_arrow_table()
    assert got.column_names == exp.column_names, (got.column_names, exp.column_names)
    g = sorted(rows_of(got), key=_sort_key)
    e = sorted(rows_of(exp), key=_sort_key)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    bad = [(x, y) for x, y in zip(g, e)
           if not all(same_value(a, b, rel) for a, b in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
