"""Links between families, precision of rules and proposed signatures, against plain Python."""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict
from dataclasses import replace
from itertools import combinations

import pytest

from binsift.plans import jobs
from binsift.plans import mining as G
from binsift.plans import triage as T

from .test_term_rules import PATTERNS, RULES

RULE_COLUMNS, PATTERN_COLUMNS = ([c.split()[0] for c in schema.replace("map<string,string>", "map").split(", ")] for schema in (RULES, PATTERNS))


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_family_links(spark, folder):
    accepted = {r.path for r in jobs.drop_unclassified(spark, folder).collect()}
    files = spark.read.parquet(f"{folder}/binaries.parquet").select("path", "content").collect()
    shared, hashes = defaultdict(set), defaultdict(set)
    for r in files:
        if r.path in accepted and "/" in r.path:
            shared[hashlib.sha256(r.content).hexdigest()].add(r.path.split("/")[0])
    for r in jobs.import_hash(spark, folder).collect():
        if r.imphash and "/" in r.path:
            hashes[r.imphash].add(r.path.split("/")[0])
    want = defaultdict(lambda: [0, 0, 0])
    for values, at in ((shared, 0), (hashes, 1)):
        for families in values.values():
            for pair in combinations(sorted(families), 2):
                want[pair][at] += 1
                want[pair][2] += at == 1 and len(families) == 2
    got = {(r[0], r[1]): list(r[2:]) for r in jobs.family_links(spark, folder).collect()}
    assert got == dict(want) and got


def test_rule_precision(spark, folder):
    rows = jobs.rule_precision(spark, folder).collect()
    hits = defaultdict(int)
    for r in jobs.signature_scan(spark, folder).collect():
        hits[tuple(r[1:])] += 1
    assert rows and len({tuple(r[:4]) for r in rows}) == len(rows)
    for r in rows:
        assert r.matched == hits[tuple(r[:4])] >= r.judged >= r.confirmed >= 0
        assert r.precision == (r.confirmed / r.judged if r.judged else None)
    assert any(r.confirmed for r in rows)


def test_proposed_signatures_cover_what_they_came_from(spark, folder):
    inputs = T.TriageInputs.from_folder(spark, folder)
    hit = {r.path for r in jobs.signature_scan(spark, folder).collect()}
    at = {r.path: r.entry_offset for r in jobs.entry_points(spark, folder).collect() if r.entry_offset is not None}
    types = {r.path: (r.format, r.arch) for r in jobs.drop_unclassified(spark, folder).collect()}
    contents = {r.path: bytes(r.content) for r in inputs.binaries.select("path", "content").collect()}
    matched = {contents[p] for p in hit}
    holders = defaultdict(lambda: defaultdict(set))
    for path, offset in at.items():
        stub = contents[path][offset:offset + 32]
        if len(stub) == 32:
            holders[(*types[path], stub.hex(" ").upper())][contents[path]] |= {path.split("/")[0]} if "/" in path else set()
    want = {k: (len(v), sorted(set().union(*v.values()))) for k, v in holders.items() if len(v) > 1 and not matched & set(v)}
    proposed = G.mine_entry_signatures(inputs).collect()
    assert {tuple(r[:3]): (r.contents, r.families) for r in proposed} == want and want

    rules = [(r.format, r.arch, "packer", f"mined_{i}", False, None, {}) for i, r in enumerate(proposed)]
    patterns = [(*rules[i][:4], "$1", r.hex, None, [], "entry", 0, 0) for i, r in enumerate(proposed)]
    more = replace(
        inputs, rules=inputs.rules.select(*RULE_COLUMNS).union(spark.createDataFrame(rules, RULES)),
        patterns=inputs.patterns.select(*PATTERN_COLUMNS).union(spark.createDataFrame(patterns, PATTERNS)),
    )
    assert G.mine_entry_signatures(more).isEmpty()
