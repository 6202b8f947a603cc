"""Result records to the label report, and CSV reports merged by header name."""

from __future__ import annotations

import json

from binsift.operators import report as R

# Made-up result records in the shape the analysis writes.
RECORDS = [
    {"sha256": "A" * 64, "magic": "PE32+", "format": "pe", "arch": "x64",
     "die": {"filetype": "PE64", "values": [
         {"type": "linker", "name": "LLD(17.0)", "version": "17.0", "options": None},
         {"type": "protection", "name": "Enigma(5.2)", "version": None, "options": "anti-dump"},
         {"type": "Compiler", "name": "Microsoft Visual C#(4)", "version": None, "options": None}]},
     "yara": [{"type": "packer", "rule": "enigma_5", "name": "enigma", "version": None}]},
    {"sha256": "b" * 64, "magic": "PE32", "format": "pe", "arch": "x86",
     "die": {"filetype": "PE32", "values": [
         {"type": "installer", "name": "Inno Setup Module(6.1)", "version": None, "options": None},
         {"type": "compiler", "name": "Delphi(11)", "version": None, "options": None},
         {"type": "archive", "name": "Microsoft Cabinet File", "version": None, "options": None},
         {"type": "overlay", "name": "Inno archive", "version": None, "options": None},
         {"type": "library", "name": "Unknown", "version": None, "options": None},
         {"type": "emulator", "name": "DosBox", "version": None, "options": None}]},
     "yara": [{"type": "compiler", "rule": "tcc", "name": "TinyC", "version": None}],
     "hashes": {"ssdeep": "3:abc", "tlsh": None, "sdhash": "x", "imphash": "f" * 32, "impfuzzy": None}},
    {"sha256": "c" * 64, "magic": "ELF", "format": "elf", "arch": "x64", "die": None, "yara": None},
]


def test_report_cells_of_valid_files(spark):
    files = spark.createDataFrame(
        [("results/f-1.json", json.dumps(RECORDS)), ("results/f-2.json", '[{"sha256": "cut'), ("results/f-3.json", "[]"),
         ("results/f-4.json", '[{"sha256": "early"}]] x'), ("results/f-5.json", '[{"sha256": "early"}],0] x')],
        "file_name string, body string",
    )
    rows = {r.SHA256: r.asDict() for r in R.build_report(files).collect()}
    assert len(rows) == 3
    a = rows["A" * 64]
    assert (a["COMPILER"], a["LINKER"], a["PACKER_PROTECTOR"], a["INSTALLER"], a["OTHER"]) == (
        "msvc", "lld", "enigma", "", "")
    assert a["SSDEEP"] == "" and a["FILE_FORMAT"] == "pe"
    b = rows["b" * 64]
    assert (b["COMPILER"], b["INSTALLER"], b["SFX_ARCHIVE"], b["OVERLAY"], b["LIBRARY"], b["OTHER"]) == (
        "delphi;tinyc", "inno", "microsoft cabinet", "inno installer data", "", "dosbox")
    assert (b["SSDEEP"], b["TLSH"], b["IMPHASH"]) == ("3:abc", "", "f" * 32)
    assert all(rows["c" * 64][c] == "" for c in ("COMPILER", "OTHER", "SSDEEP"))


def test_csv_reports_bind_by_header_name(spark):
    # Made-up report files with reordered, missing and extra columns.
    body1 = 'SHA256,COMPILER,PACKER/PROTECTOR,NOTES\r\naa,"msvc;gcc","upx, old",x\r\nbb,"multi\r\nline",,y\r\n'
    body2 = "COMPILER,SHA256,FAMILY,ENDIANESS\r\nclang,cc,stale,LE\r\n"
    files = spark.createDataFrame(
        [("reports/one-1.csv", body1), ("reports/a.b-2.csv", body2), ("reports/sub/x.csv", body1),
         ("reports/up.CSV", body1), ("reports/empty.csv", "")],
        "file_name string, body string",
    )
    rows = {r.SHA256: r.asDict() for r in R.merge_families(files).collect()}
    assert set(rows) == {"aa", "bb", "cc"}
    assert rows["aa"]["COMPILER"] == "msvc;gcc" and rows["aa"]["PACKER_PROTECTOR"] == "upx, old"
    assert rows["bb"]["COMPILER"] == "multi\r\nline" and rows["aa"]["FAMILY"] == "one-1"
    assert rows["cc"]["FAMILY"] == "a.b-2" and rows["cc"]["ENDIANESS"] == "LE" and rows["aa"]["ENDIANESS"] == ""
