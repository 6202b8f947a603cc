"""Jobs compared with the SQL that states their result, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import os
import re

import duckdb
import pytest

from binsift.plans import jobs

TABLES = ["binaries", "import_entries", "ordinal_names", "result_files", "report_files", "detector_reports",
          "digests", "signature_rules", "signature_patterns"]
STATED = jobs.stated_sql()


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _duck(folder: str, sql: str) -> list:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return sorted((tuple(_norm(x) for x in row) for row in rel.fetchall()), key=repr)


def _spark(spark, folder: str, name: str) -> list:
    rows = getattr(jobs, name)(spark, folder).collect()
    return sorted((tuple(_norm(x) for x in row) for row in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", sorted(STATED))
def test_job_equals_stated_sql(spark, folder, name):
    sql = re.sub(r"--[^\n]*", "", STATED[name])
    assert _spark(spark, folder, name) == _duck(folder, sql)
