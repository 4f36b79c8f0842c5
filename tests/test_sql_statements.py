"""Every report that has a plain-SQL statement equals that statement run by DuckDB.

Both run over the same Parquet tables: the smallest generated folder, and a
small folder of awkward rows (nulls, repeated reports, repeated keys).
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from roadwatch.operators.sql_text import sql_names, sql_text
from roadwatch.plans import reports

from tests.conftest import data_dir

TABLES = ["vehicle_reports", "report_lines", "vehicles", "speed_zones", "events"]
FOLDERS = ["sf0.001", "odd"]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _multiset(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _duckdb_rows(folder: str, sql: str, cols: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.select(*[duckdb.ColumnExpression(c) for c in cols]).fetchall()


@pytest.mark.parametrize("folder_name", FOLDERS)
@pytest.mark.parametrize("name", sql_names())
def test_report_equals_its_sql(spark, name, folder_name):
    folder = os.path.join(data_dir(), folder_name)
    got = getattr(reports, name)(spark, folder)
    cols = got.columns
    expected = _duckdb_rows(folder, sql_text(name), cols)
    assert _multiset(got.collect()) == _multiset(expected)
