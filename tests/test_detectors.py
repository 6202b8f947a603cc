"""Detector report ingestion, newest-report upsert and attachment, on made-up reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from binsift.operators import detectors as D

A = "a" * 64
B = "b" * 64
GOOD = '{"detects":[{"filetype":"PE32","values":[{"type":"Packer","name":"UPX","version":"-","options":"x","string":"s"}]}]}'
NEWER = '{"detects":[{"filetype":"PE32","values":[{"type":"Compiler","name":"MSVC","version":"19","options":"-","string":"s"}]}]}'
SCHEMA = "sha256 string, report string, scanned_at timestamp"


def _t(day):
    return dt.datetime(2026, 1, day)


def _reports(spark):
    # Made-up detector output for the test, including unusable texts.
    rows = [
        (A.upper(), GOOD, _t(1)),
        (A, NEWER, _t(3)),
        (A, GOOD, _t(2)),
        (A, NEWER, _t(3)),
        (B, None, _t(1)),
        (B, "", _t(1)),
        (B, '{"detects":[', _t(1)),
        (B, '{"other":1}', _t(1)),
        (B, '{"detects":[]}', _t(1)),
        (B, '{"detects":[{"filetype":"a"},{"filetype":"b"}]}', _t(1)),
        ("c" * 64, '{"detects":[{"filetype":"ELF64"}]}', _t(5)),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_ingest_reasons(spark):
    rows = D.ingest_detector_reports(_reports(spark)).collect()
    assert [r.error for r in rows] == [None, None, None, None, "null", "null", "malformed", "no_detects",
                                       "detects_count", "detects_count", None]
    first = rows[0]
    assert first.sha256 == A and first.filetype == "PE32"
    assert [tuple(v) for v in first["values"]] == [("Packer", "UPX", None, "x")]
    assert rows[-1]["values"] is None


def test_latest_keeps_newest_and_any_batch_split_agrees(spark):
    reports = _reports(spark)
    latest = {r.sha256: r for r in D.latest_detector_reports(reports).collect()}
    assert set(latest) == {A, "c" * 64}
    assert latest[A].scanned_at == _t(3) and latest[A]["values"][0].name == "MSVC"
    # Merge in two batches, the late row arriving last: same table.
    first = reports.filter(F.col("scanned_at") >= _t(3))
    second = reports.filter(F.col("scanned_at") < _t(3))
    target = D.newest_reports(D.ingest_detector_reports(first))
    merged = D.merge_latest(target, second).select("sha256", "scanned_at", "filetype", "values")
    assert sorted(map(tuple, merged.collect()), key=repr) == sorted(
        map(tuple, D.latest_detector_reports(reports).collect()), key=repr
    )


def test_attach_matches_identity_ignoring_case(spark):
    samples = spark.createDataFrame([("x/1", A.upper()), ("x/2", A), ("x/3", B)], "path string, sha256 string")
    got = {r.path: r.die for r in D.attach_detector_reports(samples, _reports(spark)).collect()}
    assert got["x/1"] == got["x/2"] and got["x/1"].filetype == "PE32"
    assert got["x/3"] is None


def test_upsert_in_batches_writes_versions(spark, scratch):
    reports = _reports(spark)
    target = f"{scratch}/latest"
    D.upsert_latest(spark, target, reports.filter(F.col("scanned_at") < _t(3)))
    last = D.upsert_latest(spark, target, reports.filter(F.col("scanned_at") >= _t(3)))
    assert last.endswith("v=1")
    got = spark.read.parquet(last).select("sha256", "scanned_at", "filetype", "values").collect()
    want = D.latest_detector_reports(reports).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, want), key=repr)
    assert len({r.sha256 for r in got}) == len(got)
