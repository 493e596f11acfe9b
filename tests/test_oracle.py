"""Each job with a reference statement gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import importlib
import os
from decimal import Decimal

import duckdb
import pytest

from paystar import jobs

SQL_MODULES = ["paystar.plans.reports", "paystar.plans.monthly", "paystar.plans.people",
               "paystar.plans.rollups", "paystar.plans.staging",
               "paystar.operators.load", "paystar.operators.people",
               "paystar.operators.corrections", "paystar.plans.spend_change",
               "paystar.streaming.jobs", "paystar.sources.flatfiles"]
TABLES = ["payments", "municipalities", "beneficiaries", "payment_staging", "removal_requests",
          "municipality_recodes"]


def _statements() -> dict[str, str]:
    found = {}
    for name in SQL_MODULES:
        module = importlib.import_module(name)
        for attr in dir(module):
            query = attr[:-4].lower()
            if attr.endswith("_SQL") and isinstance(getattr(module, attr), str) and hasattr(jobs, query):
                found[query] = getattr(module, attr)
    return found


STATEMENTS = _statements()


def _norm(row) -> tuple:
    out = []
    for x in row:
        if isinstance(x, (float, Decimal)):
            x = round(float(x), 4)
        elif isinstance(x, dt.datetime):
            x = x.replace(tzinfo=None)
        out.append(x)
    return tuple(out)


def _compare(spark, folder: str, query: str) -> None:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    expected = sorted(map(_norm, con.sql(STATEMENTS[query]).fetchall()), key=repr)
    got = sorted(map(_norm, getattr(jobs, query)(spark, folder).collect()), key=repr)
    assert got == expected


@pytest.mark.parametrize("query", sorted(STATEMENTS))
def test_matches_reference_at_sf001(spark, data_root, query):
    _compare(spark, f"{data_root}/sf0.01", query)


@pytest.mark.parametrize("query", sorted(STATEMENTS))
def test_matches_reference_on_odd_rows(spark, data_root, query):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows copy beside the scale folders")
    _compare(spark, folder, query)
