"""Folders of loose files: triage picked up after a stop, and stored results merged."""

from __future__ import annotations

import csv
import io
import json
import os

import pytest

from binsift.plans import jobs
from binsift.plans.triage import TriageInputs
from binsift.sources.tables import read_table


@pytest.fixture()
def corpus(spark, small, scratch):
    rows = {r.path: bytes(r.content) for r in read_table(spark, small, "binaries").limit(24).collect()}
    some = next(c for c in rows.values() if c.startswith(b"MZ"))
    rows |= {"a b/_x%20+é.bin": some, ".hidden/deep/er": some, "empty": b"", "_top": b"x"}
    for path, content in rows.items():
        os.makedirs(os.path.dirname(f"{scratch}/in/{path}"), exist_ok=True)
        with open(f"{scratch}/in/{path}", "wb") as f:
            f.write(content)
    return f"{scratch}/in", rows


def test_results_become_reports_and_one_merged_report(spark, scratch):
    # Made-up result files: edge white space, quotes, line breaks, an empty array, a broken file, a name without .json.
    record = {"sha256": "a" * 64, "format": "pe", "arch": "x86", "die": {"filetype": "PE32", "values": [{"type": "Linker", "name": 'li"nk, er\nx'}]}, "yara": None}
    files = {"sub/Mud.lark-1.json": [record, record], "ü b.json": [], "plain": [record | {"sha256": None}]}
    os.makedirs(f"{scratch}/in/sub")
    for name, body in files.items():
        with open(f"{scratch}/in/{name}", "w", encoding="utf-8") as f:
            json.dump(body, f)
    with open(f"{scratch}/in/cut.json", "w") as f:
        f.write('[{"sha256": "x"')
    with open(f"{scratch}/in/sub/old.csv", "w") as f:
        f.write("SHA256,COMPILER\r\nold,gcc\r\n")
    merge = lambda: sorted((r.FAMILY, r.SHA256, r.LINKER, r.COMPILER, r.ENDIANESS) for r in jobs.merge_result_folder(spark, f"{scratch}/in", f"{scratch}/out").collect())
    label = 'li"nk, er\nx'
    want = [("Mud.lark-1", "a" * 64, label, "", "")] * 2 + [("old", "old", "", "gcc", ""), ("plain", "", label, "", "")]
    assert merge() == want
    with open(f"{scratch}/in/sub/Mud.lark-1.csv", newline="") as f:
        text = f.read()
    assert [row[3] for row in csv.reader(io.StringIO(text))] == ["LINKER", label, label]
    with open(f"{scratch}/in/ü b.csv", newline="") as f:
        assert f.read().startswith("SHA256,FILE_FORMAT") and not os.path.exists(f"{scratch}/in/cut.csv")
    assert spark.read.json(f"{scratch}/out/quarantine").collect()[0].file_name == "cut.json"
    at = os.stat(f"{scratch}/in/sub/Mud.lark-1.csv").st_mtime_ns
    assert merge() == want and os.stat(f"{scratch}/in/sub/Mud.lark-1.csv").st_mtime_ns == at
