"""Label rules: category mapping, version stripping and the per-category clean-ups."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from binsift.functions.labels import label_cell, map_category, normalize_label, strip_version

# (type, name, expected category, expected label); None label means the detection is dropped.
VECTORS = [
    ("packer", "UPX(3.96)[NRV]", "PACKER/PROTECTOR", "upx"),
    ("Protection", "Guard", "PACKER/PROTECTOR", "guard"),
    ("joiner", "Binder", "OTHER", "binder"),
    ("installer", "Nullsoft Install System", "INSTALLER", "nullsoft"),
    ("installer", "Inno Setup", "INSTALLER", "inno"),
    ("installer", "7-Zip SFX", "SFX/ARCHIVE", "7-zip"),
    ("installer", "Zip SFX", "SFX/ARCHIVE", "zip"),
    ("installer", "WinZip SFX", "INSTALLER", "winzip sfx"),
    ("installer", "PyInstaller", "INSTALLER", "py"),
    ("installer", "Wise Installer", "INSTALLER", "wise"),
    ("installer", "Installer", "INSTALLER", ""),
    ("archive", "Microsoft Cabinet File(1.03)", "SFX/ARCHIVE", "microsoft cabinet"),
    ("sfx", "WinRAR", "SFX/ARCHIVE", "rar"),
    ("sfx", "WinRAR (5)", "SFX/ARCHIVE", "winrar"),
    ("overlay", "Inno Setup Installer data", "OVERLAY", "inno installer data"),
    ("compiler", "Microsoft Visual C/C++(2019)", "COMPILER", "msvc"),
    ("Compiler", "Microsoft Visual C#", "COMPILER", "msvc"),
    ("linker", "Microsoft Linker", "LINKER", "microsoft linker"),
    ("Sign tool", "Windows Authenticode", "SIGN TOOL", "windows authenticode"),
    ("library", "Unknown", "LIBRARY", None),
    ("library", "Unknown (2.25)", "LIBRARY", "unknown"),
    ("emulator", "  Wine\t", "OTHER", "wine"),
]


@pytest.fixture(scope="module")
def labelled(spark):
    df = spark.createDataFrame([(t, n) for t, n, _, _ in VECTORS], "type string, name string")
    return df.select("type", "name", normalize_label(F.col("type"), F.col("name")).alias("l")).collect()


def test_label_vectors(labelled):
    got = {(r.type, r.name): (r.l.category, r.l.label, r.l.dropped) for r in labelled}
    for t, n, cat, label in VECTORS:
        category, lab, dropped = got[(t, n)]
        assert category == cat, (t, n)
        if label is None:
            assert dropped, (t, n)
        else:
            assert not dropped and lab == label, (t, n, lab)


def test_strip_version_keeps_white_space(spark):
    row = spark.createDataFrame([("WinRAR (5)",), ("ÄBC(1)",), ("plain",)], "n string").select(
        F.collect_list(strip_version(F.col("n"))).alias("s")
    ).first()
    assert row.s == ["winrar ", "äbc", "plain"]


def test_map_category_ignores_case(spark):
    rows = spark.createDataFrame([("PaCkEr",), ("player",), ("weird type",)], "t string").select(
        map_category(F.col("t")).alias("c")
    ).collect()
    assert [r.c for r in rows] == ["PACKER/PROTECTOR", "OTHER", "WEIRD TYPE"]


def test_label_cell_sorts_by_code_point(spark):
    df = spark.createDataFrame([(["msvc", "aut2exe", "msvc", "Zeta"],), ([],), (["", "a"],)], "l array<string>")
    assert [r.c for r in df.select(label_cell(F.col("l")).alias("c")).collect()] == ["Zeta;aut2exe;msvc", "", ";a"]
