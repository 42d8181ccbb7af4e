"""Each query with reference SQL gives DuckDB's rows on the sample tables.

Every ``<NAME>_SQL`` constant in a plans module is paired with the
``<name>_job`` function of the same module.
"""

import importlib
import os
import pkgutil

import pytest

import orderlake.plans
from tests.oracle import assert_same_rows, duckdb_over


def _cases():
    cases = {}
    for info in pkgutil.iter_modules(orderlake.plans.__path__):
        mod = importlib.import_module(f"orderlake.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                job = getattr(mod, f"{name}_job", None)
                if job is not None:
                    cases[name] = (job, getattr(mod, attr))
    return cases


CASES = _cases()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, tables_dir, name):
    job, sql = CASES[name]
    con = duckdb_over(tables_dir)
    assert_same_rows(job(spark, tables_dir), con, sql)
