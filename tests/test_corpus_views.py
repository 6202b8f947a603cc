"""Corpus-level views recomputed in Python from the per-sample results they summarise."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from binsift.plans import jobs, triage as T

REACHABLE = {("pe", "x86"), ("pe", "x64"), ("elf", "x86"), ("elf", "x64")}


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def scan(spark, folder):
    return [tuple(r) for r in jobs.signature_scan(spark, folder).collect()]


def test_rule_hits_and_coverage(spark, folder, scan):
    family = {r.path: r.family for r in spark.read.parquet(f"{folder}/binaries.parquet").select("path", "family").collect()}
    ident = {r.path: r.sha256.lower() for r in jobs.sample_identity(spark, folder).collect()}
    files, samples = defaultdict(int), defaultdict(set)
    per_rule = defaultdict(int)
    for path, fmt, arch, kind, rule in scan:
        key = (family[path], kind, rule)
        files[key] += 1
        samples[key].add(ident[path])
        per_rule[(fmt, arch, kind, rule)] += 1
    got = {(r.family, r.kind, r.rule): (r.files, r.distinct_samples) for r in jobs.rule_hit_counts(spark, folder).collect()}
    assert got == {k: (files[k], len(samples[k])) for k in files}
    rules = spark.read.parquet(f"{folder}/signature_rules.parquet").dropDuplicates(["format", "arch", "kind", "rule"]).collect()
    cov = {(r.format, r.arch, r.kind, r.rule): (r.reachable, r.matched_files) for r in jobs.catalog_coverage(spark, folder).collect()}
    want = {}
    for r in rules:
        key = (r.format, r.arch, r.kind, r.rule)
        reach = (r.format, r.arch) in REACHABLE
        want[key] = (reach, 0 if (r.private or not reach) else per_rule.get(key, 0))
    assert cov == want


def test_approx_family_counts_within_bound(spark, folder):
    ident = {r.path: r.sha256.lower() for r in jobs.sample_identity(spark, folder).collect()}
    family = {r.path: r.family for r in spark.read.parquet(f"{folder}/binaries.parquet").select("path", "family").collect()}
    exact = defaultdict(set)
    count = defaultdict(int)
    for path, sha in ident.items():
        exact[family[path]].add(sha)
        count[family[path]] += 1
    got = {r.family: (r.files, r.approx_distinct) for r in jobs.approx_family_counts(spark, folder).collect()}
    assert set(got) == set(exact)
    for fam, (files, approx) in got.items():
        assert files == count[fam]
        assert abs(approx - len(exact[fam])) <= 0.05 * len(exact[fam])


def test_unmatched_samples(spark, folder):
    inputs = T.TriageInputs.from_folder(spark, folder)
    cells = ["LINKER", "LIBRARY", "COMPILER", "PACKER_PROTECTOR", "INSTALLER", "SFX_ARCHIVE", "OVERLAY", "OTHER"]
    report = T.triage_report(inputs, keep=("path",)).collect()
    empty = {r.path for r in report if all(r[c] == "" for c in cells)}
    die = {r.path: r.die for r in jobs.attach_detector_reports(spark, folder).collect()}
    got = {r.path: r.has_report for r in jobs.unmatched_samples(spark, folder).collect()}
    assert got == {p: die[p] is not None for p in empty}
