"""Header parsing on built samples: classification, sections, entry points, overlay and imports."""

from __future__ import annotations

import struct

from binsift.operators import classify as C
from binsift.operators import pe_directories as P
from binsift.operators import structure as X

from .pe_builder import elf64, pe32


def _df(spark, rows):
    return spark.createDataFrame([(p, len(c), c) for p, c in rows], "path string, length bigint, content binary")


def _with_imports() -> bytes:
    body = {}
    d = 0x400  # file offset of rva 0x2000 (.data)

    def at(rva, data):
        body[d + rva - 0x2000] = data

    at(0x2000, struct.pack("<IIIII", 0x2040, 0, 0, 0x2080, 0x2040) + struct.pack("<IIIII", 0x2060, 0, 0, 0x2090, 0x2060))
    at(0x2040, struct.pack("<III", 0x20A0, 0x80000010, 0))
    at(0x2060, struct.pack("<II", 0x20B0, 0))
    at(0x2080, b"KERNEL32.dll\0")
    at(0x2090, b"user32.dll\0")
    at(0x20A0, b"\0\0ExitProcess\0")
    at(0x20B0, b"\0\0MessageBoxA\0")
    base = pe32(body=body)
    buf = bytearray(base)
    struct.pack_into("<II", buf, 0x80 + 24 + 96 + 8, 0x2000, 40)
    return bytes(buf)


def test_classification_and_odd_headers(spark):
    rows = [
        ("pe32", pe32()),
        ("pe64", pe32(opt_magic=0x20B, machine=0x8664)),
        ("arm64", pe32(opt_magic=0x999, machine=0xAA64)),
        ("mips?", pe32(opt_magic=0x999, machine=0x166)),
        ("elf", elf64()),
        ("mz-text", b"MZ is just text here"),
        ("cut", pe32()[:0x90]),
        ("macho", bytes.fromhex("FEEDFACE07000000")),
        ("empty", b""),
    ]
    got = {r.path: (r.format, r.arch) for r in C.classify_samples(_df(spark, rows)).collect()}
    assert got == {
        "pe32": ("pe", "x86"), "pe64": ("pe", "x64"), "arm64": ("pe", "x64"), "mips?": ("pe", None),
        "elf": ("elf", "x64"), "mz-text": (None, None), "cut": (None, None), "macho": (None, None),
    }
    accepted = {r.path for r in C.accepted_samples(_df(spark, rows)).collect()}
    assert accepted == {"pe32", "pe64", "arm64", "elf"}


def test_sections_entry_and_overlay(spark):
    rows = [("a", pe32(overlay=b"OVERLAY!")), ("b", elf64()), ("c", pe32(entry_rva=0x9000))]
    samples = C.accepted_samples(_df(spark, rows))
    secs = sorted((r.path, r["index"], r.name, r.raw_offset, r.section_count) for r in X.section_table(samples).collect())
    assert secs[:2] == [("a", 0, ".text", 0x200, 2), ("a", 1, ".data", 0x400, 2)]
    entries = {r.path: r.entry_offset for r in X.entry_points(samples).collect()}
    assert entries == {"a": 0x210, "b": 0x80, "c": None}
    over = {r.path: (r.overlay_offset, r.overlay_size) for r in X.overlay_table(samples).collect()}
    assert over["a"] == (0x600, 8) and over["c"] == (0, 0)


def test_import_table_from_bytes(spark):
    samples = C.accepted_samples(_df(spark, [("imp", _with_imports()), ("none", pe32())]))
    rows = sorted(tuple(r) for r in P.import_table(samples).collect())
    assert rows == [
        ("imp", 0, 0, "KERNEL32.dll", "ExitProcess", None),
        ("imp", 0, 1, "KERNEL32.dll", None, 16),
        ("imp", 1, 0, "user32.dll", "MessageBoxA", None),
    ]


def test_truncated_and_random_bytes_never_raise(spark):
    import random

    rnd = random.Random(7)
    rows = [(f"r{i}", b"MZ" + bytes(rnd.randrange(256) for _ in range(rnd.randrange(0, 600)))) for i in range(20)]
    rows += [(f"t{i}", _with_imports()[: 0x80 + 40 * i]) for i in range(12)]
    samples = C.accepted_samples(_df(spark, rows))
    X.section_table(samples).collect()
    X.entry_points(samples).collect()
    P.import_table(samples).collect()
    P.resource_table(samples).collect()
    P.version_strings(samples).collect()


def test_resources_and_version_strings(spark):
    from .pe_builder import pe32_with_resources

    samples = C.accepted_samples(_df(spark, [("r", pe32_with_resources()), ("plain", pe32())]))
    res = [(r.path, r["index"], r.type, r.name, r.language) for r in P.resource_table(samples).orderBy("index").collect()]
    assert res == [("r", 0, "MYTYPE", "1", "1033"), ("r", 1, "16", "1", "1033")]
    ver = {r.path: r.strings for r in P.version_strings(samples).collect()}
    assert ver == {"r": {"CompanyName": "Acme Corp", "ProductName": "Widget"}}
