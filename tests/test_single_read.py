"""Plans that must read the corpus content, or the import entries, once, whatever the scan's partitioning."""

from __future__ import annotations

import contextlib
import io

import pytest

from binsift.operators.imports import resolve_ordinals
from binsift.plans import triage as T
from binsift.sources.tables import read_table


def _scans(df, columns: str) -> int:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return sum(1 for line in buf.getvalue().splitlines()
               if line.startswith("ReadSchema") and columns in line)


def _content_scans(df) -> int:
    return _scans(df, "content:binary")


def _inputs(spark, small):
    # The raw table, without the round-robin spread of a small scan: the plan a
    # large corpus with many partitions gets, where no exchange could be shared.
    inputs = T.TriageInputs.from_folder(spark, small)
    return inputs.with_binaries(read_table(spark, small, "binaries"))


def test_corpus_analysis_reads_content_once(spark, small):
    assert _content_scans(T.analyze_corpus(_inputs(spark, small))) == 1


def test_signature_scan_reads_content_once(spark, small):
    assert _content_scans(T.signature_scan(_inputs(spark, small))) == 1


def test_family_profile_reads_content_once(spark, small):
    assert _content_scans(T.family_toolchain_profile(_inputs(spark, small))) == 1


def test_import_entries_are_read_once(spark, small):
    entries, names = read_table(spark, small, "import_entries"), read_table(spark, small, "ordinal_names")
    assert _scans(resolve_ordinals(entries, names), "path:string,dll_pos:int") == 1
    assert _scans(T.signature_scan(_inputs(spark, small)), "path:string,dll:string") == 1


@pytest.mark.parametrize("broadcast_bytes", ["10485760", "-1"])
def test_ordinal_names_of_odd_entries(spark, broadcast_bytes):
    rows = [("a", "WS.dll", None, 1), ("a", "WS.dll", None, 1), (None, "ws.dll", None, 1), ("a", "ws.dll", "f", 1), ("ws.dll", "b.dll", "g", 1),
            ("a", "ws.dll", None, 2), ("a", None, None, 1), ("a", "ws.dll", None, None), ("a", "ws.dll", None, 3)]
    entries = spark.createDataFrame([(r[0], 0, i, *r[1:]) for i, r in enumerate(rows)],
                                    "path string, dll_pos int, func_pos int, dll string, func string, ordinal int")
    names = spark.createDataFrame([("ws.DLL", 1, "bind"), ("ws.dll", 1, "bind"), ("ws.dll", 3, None), (None, 1, "x"), ("ws.dll", None, "y")],
                                  "dll string, ordinal int, func string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    try:
        found = sorted((r.func_pos, r.name, r.ordinal) for r in resolve_ordinals(entries, names, keep_ordinal=True).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert found == [(0, "bind", 1), (1, "bind", 1), (2, "bind", 1), (3, "f", 1), (4, "g", 1), (5, "ord2", 2), (6, "ord1", 1), (7, None, None), (8, "ord3", 3)]
