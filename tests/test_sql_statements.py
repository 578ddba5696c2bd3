"""Every query that has a SQL statement of its result must match it, on the sample tables
and on the tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import importlib

import duckdb
import pytest

from tests.sql_compare import assert_same, duck

MODULES = ["farelens.plans.warehouse", "farelens.plans.booking_reports", "farelens.plans.event_reports", "farelens.plans.booking_series",
           "farelens.plans.geo_reports", "farelens.plans.ingest", "farelens.plans.warehouse_jobs", "farelens.plans.operations"]


def _cases():
    out = []
    for name in MODULES:
        try:
            mod = importlib.import_module(name)
        except ModuleNotFoundError:
            continue
        for attr in dir(mod):
            if attr.endswith("_SQL") and attr.isupper():
                fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, attr), id=f"{name.split('.')[-1]}.{fn.__name__}"))
    return out


@pytest.mark.parametrize("which", ["sf", "odd"])
@pytest.mark.parametrize("query,sql", _cases())
def test_query_matches_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    con = duck(folder)
    try:
        con.execute(sql).fetchall()
    except duckdb.Error:
        # The statement itself rejects this input (for example unreadable text that must
        # stop the job), so the query must fail too.
        with pytest.raises(Exception):
            query(spark, folder).collect()
        return
    assert_same(query(spark, folder), con, sql)
