"""CSV reports read by header name, checked against Python's csv module on files the test writes."""

from __future__ import annotations

import csv
import io
import random

from binsift.functions.labels import safe_name
from binsift.operators import report as R

MERGED = ["SHA256", "FAMILY", "FILE_FORMAT", "ARCH", "ENDIANESS", "COMPILER", "LINKER", "LIBRARY", "PACKER/PROTECTOR",
          "INSTALLER", "SFX/ARCHIVE", "OVERLAY", "SSDEEP", "SDHASH", "TLSH", "IMPHASH", "IMPFUZZY", "OTHER"]

# Made-up cell values that exercise quoting: commas, quotes, line breaks, spaces kept, non-ASCII text.
AWKWARD = ["", " padded ", 'say "hi"', "a,b", "line1\nline2", "crlf\r\ninside", "ünïcode ✓", '""', ",", "x" * 5000]


def _csv(rows, terminator):
    out = io.StringIO()
    csv.writer(out, lineterminator=terminator).writerows(rows)
    return out.getvalue()


def _files():
    rnd = random.Random(9)
    files = []
    for i, term in enumerate(["\r\n", "\n", "\r\n", "\n"]):
        header = list(MERGED)
        rnd.shuffle(header)
        if i == 1:
            header = header[:10] + ["NOTES"]
        rows = [header]
        for _ in range(6):
            rows.append([rnd.choice(AWKWARD) for _ in header])
        rows.append(header[:3])  # a short record: later cells read as ''
        files.append((f"reports/fam.{i}-x.csv", _csv(rows, term)))
    files.append(("reports/nested/skip.csv", _csv([MERGED, ["s"] * len(MERGED)], "\n")))
    files.append(("reports/notes.csv.bak", _csv([MERGED, ["s"] * len(MERGED)], "\n")))
    return files


def _expected(files):
    long, merged = {}, {}
    for name, body in files:
        if "/" in name[len("reports/"):] or not name.endswith(".csv"):
            continue
        records = list(csv.reader(io.StringIO(body, newline="")))
        header, data = records[0], records[1:]
        for n, rec in enumerate(data, start=1):
            cells = dict(zip(header, rec + [""] * (len(header) - len(rec))))
            for col in header:
                long[(name, n, col)] = cells[col]
            merged[(name, n)] = tuple(cells.get(c, "") for c in MERGED)
    return long, merged


def test_read_and_union_reports_equal_the_csv_module(spark):
    files = _files()
    df = spark.createDataFrame(files, "file_name string, body string")
    long, merged = _expected(files)
    got_long = {(r.file_name, r.record, r.column): r.value for r in R.read_reports(df).collect()}
    assert got_long == long
    got = {(r.file_name, r.record): tuple(r[safe_name(c)] for c in MERGED) for r in R.union_reports(df).collect()}
    assert got == merged


def test_tag_family_takes_the_file_name(spark):
    files = _files()
    df = spark.createDataFrame(files, "file_name string, body string")
    _, merged = _expected(files)
    got = {(r.file_name, r.record): r.family for r in R.tag_family(df).collect()}
    assert set(got) == set(merged)
    for (name, _), family in got.items():
        base = name.rsplit("/", 1)[-1]
        assert family == base.rsplit(".", 1)[0]
