"""Family runs against the per-directory report: merged rows, per-family outputs, resume and profile."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from binsift.plans import jobs, triage as T

CELLS = ["SHA256", "FILE_FORMAT", "ARCH", "LINKER", "LIBRARY", "COMPILER", "PACKER_PROTECTOR", "INSTALLER",
         "SFX_ARCHIVE", "OVERLAY", "SSDEEP", "SDHASH", "TLSH", "IMPHASH", "IMPFUZZY", "OTHER"]
MERGED = ["SHA256", "FAMILY", "FILE_FORMAT", "ARCH", "ENDIANESS", "COMPILER", "LINKER", "LIBRARY", "PACKER_PROTECTOR",
          "INSTALLER", "SFX_ARCHIVE", "OVERLAY", "SSDEEP", "SDHASH", "TLSH", "IMPHASH", "IMPFUZZY", "OTHER"]


@pytest.fixture(scope="module")
def expected(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    inputs = T.TriageInputs.from_folder(spark, folder)
    report = T.triage_report(inputs, keep=("path",)).collect()
    rows = []
    for r in report:
        if "/" not in r.path:
            continue
        d = r.asDict()
        d["FAMILY"] = r.path.split("/", 1)[0]
        d["ENDIANESS"] = ""
        rows.append(d)
    return folder, inputs, rows


def test_triage_families_and_write_by_family(spark, expected):
    folder, _, rows = expected
    want = Counter(tuple(d[c] for c in MERGED) for d in rows)
    assert Counter(tuple(r) for r in jobs.triage_families(spark, folder).collect()) == want
    got = Counter(tuple(r) for r in jobs.write_by_family(spark, folder).collect())
    assert got == Counter((d["FAMILY"],) + tuple(d[c] for c in CELLS) for d in rows)


def test_family_toolchain_profile(spark, expected):
    folder, _, rows = expected
    per_family = Counter(d["FAMILY"] for d in rows)
    counts = defaultdict(int)
    for d in rows:
        for col in ["LINKER", "LIBRARY", "COMPILER", "PACKER_PROTECTOR", "INSTALLER", "SFX_ARCHIVE", "OVERLAY", "OTHER"]:
            if d[col]:
                name = col.replace("_", "/") if col in ("PACKER_PROTECTOR", "SFX_ARCHIVE") else col
                for label in d[col].split(";"):
                    counts[(d["FAMILY"], name, label)] += 1
    got = {(r.family, r.category, r.label): (r.samples, r.share) for r in jobs.family_toolchain_profile(spark, folder).collect()}
    assert set(got) == set(counts)
    for k, n in counts.items():
        assert got[k][0] == n and abs(got[k][1] - n / per_family[k[0]]) < 1e-12
