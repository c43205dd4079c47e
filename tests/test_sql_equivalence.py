"""Every job with a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import os

import pytest

from pedalflow.plans import loads, stations, streams, trips, warehouse
from tests.compare import SQL_DIR, assert_same, duck, rows_of_duck, rows_of_spark
from tests.conftest import data_root

MODULES = [trips, stations, warehouse, loads, streams]

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def job(name: str):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


def folders():
    root = data_root()
    out = [os.path.join(root, "sf0.01")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, name, folder):
    con = duck(folder)
    expected = rows_of_duck(con, (SQL_DIR / f"{name}.sql").read_text())
    got = rows_of_spark(job(name)(spark, folder))
    assert_same(got, expected, name)
