"""Monthly label counts against counts taken from the per-sample report in Python."""

from __future__ import annotations

import os
from collections import Counter

from binsift.plans import jobs, triage as T

LABELS = ["LINKER", "LIBRARY", "COMPILER", "PACKER_PROTECTOR", "INSTALLER", "SFX_ARCHIVE", "OVERLAY", "OTHER"]


def test_toolchain_trend_counts(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    inputs = T.TriageInputs.from_folder(spark, folder)
    report = {r.path: r for r in T.triage_report(inputs, keep=("path",)).collect()}
    months = {r.path: (r.modified_at.strftime("%Y-%m") if r.modified_at else None)
              for r in spark.read.parquet(f"{folder}/binaries.parquet").select("path", "modified_at").collect()}
    want = Counter()
    for path, row in report.items():
        for col in LABELS:
            cell = row[col]
            if cell:
                for label in cell.split(";"):
                    want[(months[path], col.replace("_", "/") if col in ("PACKER_PROTECTOR", "SFX_ARCHIVE") else col, label)] += 1
    got = {(r.month, r.category, r.label): r.samples for r in jobs.toolchain_trend(spark, folder).collect()}
    assert got == dict(want)
