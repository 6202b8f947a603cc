"""Match records and their per-sample lists, checked against the scan rows and the rule metadata."""

from __future__ import annotations

import re

from binsift.plans import jobs

TEXT_KEYS = ["name", "version", "extra", "language", "strength", "comment", "author"]


def _int_or_none(text):
    if text is None or not re.fullmatch(r"\s*[+-]?\d+\s*", text):
        return None
    v = int(text)
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def _record(kind, rule, meta):
    rec = {"type": kind, "rule": rule}
    rec.update({k: meta.get(k) for k in TEXT_KEYS})
    rec["bytecode"] = {"true": True, "false": False}.get(meta.get("bytecode"))
    rec["start"] = _int_or_none(meta.get("start"))
    rec["absoluteStart"] = _int_or_none(meta.get("absoluteStart"))
    return rec


def test_records_follow_scan_rows_and_rule_meta(spark, small):
    metas = {}
    for r in spark.read.parquet(f"{small}/signature_rules.parquet").collect():
        metas.setdefault((r.format, r.arch, r.kind, r.rule), set()).add(tuple(sorted((r.meta or {}).items())))
    scan = jobs.signature_scan(spark, small).collect()
    got = [r.asDict() for r in jobs.project_match_meta(spark, small).collect()]
    assert len(got) == len(scan) > 0
    want = []
    for s in scan:
        options = metas[(s.format, s.arch, s.kind, s.rule)]
        assert len(options) == 1
        want.append({"path": s.path, **_record(s.kind, s.rule, dict(next(iter(options))))})
    key = lambda d: (d["path"], d["type"], d["rule"])
    assert sorted(got, key=key) == sorted(want, key=key)
    for rec in got:
        assert not {"pattern", "tool", "source"} & set(rec)


def test_lists_are_sorted_and_null_when_empty(spark, small):
    records = {}
    for r in jobs.project_match_meta(spark, small).collect():
        d = r.asDict()
        records.setdefault(d.pop("path"), []).append(d)
    lists = {r.path: r.yara for r in jobs.collect_matches(spark, small).collect()}
    accepted = {r.path for r in jobs.drop_unclassified(spark, small).collect()}
    assert set(lists) == accepted
    for path, yara in lists.items():
        if path not in records:
            assert yara is None
            continue
        want = sorted(records[path], key=lambda d: (d["type"], d["rule"]))
        assert [y.asDict() for y in yara] == want
