"""Anchored, ranged and first matches derived in Python from all occurrences and the header tables."""

from __future__ import annotations

import os

import pytest

from binsift.plans import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    occ = {}
    for job in (jobs.match_hex_pattern, jobs.match_text):
        for r in job(spark, folder).collect():
            occ.setdefault((r.path, r.kind, r.rule, r.pattern_id), set()).add(r.start)
    entry = {r.path: r.entry_offset for r in jobs.entry_points(spark, folder).collect()}
    overlay = {r.path: (r.overlay_offset, r.overlay_size) for r in jobs.overlay_table(spark, folder).collect()}
    sections = {}
    for r in jobs.section_table(spark, folder).collect():
        sections.setdefault(r.path, {})[r["index"]] = r.raw_offset
    kinds = {r.path: (r.format, r.arch) for r in jobs.drop_unclassified(spark, folder).collect()}
    pats = spark.read.parquet(f"{folder}/signature_patterns.parquet").dropDuplicates(
        ["format", "arch", "kind", "rule", "pattern_id"]).collect()
    return folder, occ, entry, overlay, sections, kinds, pats


def _base(anchor, path, entry, overlay, sections):
    if anchor == "entry":
        return entry.get(path)
    if anchor == "file":
        return 0
    if anchor == "overlay":
        off, size = overlay.get(path, (None, 0))
        return off if size and size > 0 else None
    if anchor.startswith("section:"):
        return sections.get(path, {}).get(int(anchor.split(":")[1]))
    return None


def test_anchored_matches(spark, tables):
    folder, occ, entry, overlay, sections, kinds, pats = tables
    want = {"entry": set(), "offset": set(), "range": set(), "anywhere": set()}
    for p in pats:
        for path, group in kinds.items():
            if group != (p.format, p.arch):
                continue
            starts = occ.get((path, p.kind, p.rule, p.pattern_id))
            if not starts:
                continue
            key = (path, p.kind, p.rule, p.pattern_id)
            if p.anchor is None:
                want["anywhere"].add(key + (min(starts),))
                continue
            if p.lo is None or p.hi is None or p.lo > p.hi:
                continue
            base = _base(p.anchor, path, entry, overlay, sections)
            if base is None:
                continue
            inside = [s for s in starts if base + p.lo <= s <= base + p.hi]
            if not inside:
                continue
            row = key + (min(inside),)
            if p.anchor == "entry":
                want["entry"].add(row)
            elif p.lo == p.hi:
                want["offset"].add(row)
            if p.lo < p.hi:
                want["range"].add(row)
    assert {tuple(r) for r in jobs.match_at_entry(spark, folder).collect()} == want["entry"]
    assert {tuple(r) for r in jobs.match_at_offset(spark, folder).collect()} == want["offset"]
    assert {tuple(r) for r in jobs.match_in_range(spark, folder).collect()} == want["range"]
    assert {tuple(r) for r in jobs.match_anywhere(spark, folder).collect()} == want["anywhere"]
    firsts = {k + (min(v),) for k, v in occ.items()}
    assert {tuple(r) for r in jobs.match_first_offset(spark, folder).collect()} == firsts
