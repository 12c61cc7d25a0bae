"""Every query that has reference SQL returns the same rows as that SQL run by DuckDB.

The reference SQL states the rules literally (OR joins, LIKE joins, window
ranks); the Spark plans use the rewritten forms, so each checks the other.
"""

from __future__ import annotations

import importlib

import pytest

from tests.compare import assert_same_rows, duck_rows, spark_rows

MODULES = ["holdings", "frontsheet", "positions", "market_data", "reconciliation", "graph",
           "classification", "proxy", "ratings"]


def _cases():
    out = []
    for name in MODULES:
        mod = importlib.import_module(f"portrecon.plans.{name}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = getattr(mod, attr[:-4].lower() + "_job")
                out.append(pytest.param(job, getattr(mod, attr), id=attr[:-4].lower()))
    return out


@pytest.mark.parametrize("job, sql", _cases())
def test_matches_reference_sql(spark, duck, sf_dir, job, sql):
    df = job(spark, sf_dir)
    assert_same_rows(spark_rows(df), duck_rows(duck, sql, df.columns), job.__name__)
