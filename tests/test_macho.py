"""Entry points of Mach-O files built command by command, and the rules that scans for every CPU find."""

from __future__ import annotations

from struct import pack

import pytest
from binsift.plans import jobs

from .pe_builder import elf64, pe32
from .test_term_rules import PATTERNS, RULES

CODE = bytes.fromhex("DEADBEEF")


def macho(commands, order="<", wide=True, cpu=0x01000007, code_at=0x300, count=None) -> bytes:
    magic = 0xFEEDFACF if wide else 0xFEEDFACE
    body = b"".join(pack(order + "II", kind, 8 + len(data)) + data for kind, data in commands)
    head = pack(order + "7I", magic, cpu, 3, 2, len(commands) if count is None else count, len(body), 0) + b"\0" * 4 * wide
    return (head + body).ljust(code_at, b"\0") + CODE + b"\0" * 60


def segment(order, wide, address, size, offset):
    return (0x19 if wide else 1, b"__TEXT".ljust(16, b"\0") + pack(order + ("4Q" if wide else "4I"), address, size, offset, size) + b"\0" * 16)


def thread(order, place, form, counter):
    return (5, pack(order + "II", 4, 0) + b"\xff" * place + pack(order + form, counter) + b"\xff" * 8)


MAIN = (0x80000028, pack("<QQ", 0x300, 0))
OTHER = (0x1B, b"u" * 17)  # an odd length moves all later commands
X64 = macho([OTHER, segment("<", True, 0x1000, 0x100, 0), MAIN])
X86 = macho([segment("<", False, 0, 0x1000, 0), segment("<", False, 0x1000, 0x500, 0x200), thread("<", 40, "I", 0x1100)], wide=False, cpu=7)
PPC = macho([thread(">", 0, "I", 0x2300), segment(">", False, 0x2000, 0x400, 0)], order=">", wide=False, cpu=18)
FAT = pack(">7I", 0xCAFEBABE, 1, 0x01000007, 3, 0x40, len(X64), 0).ljust(0x40, b"\0") + X64


def test_each_sample_meets_the_rules_of_its_cpu(spark, tmp_path):
    arm = bytearray(elf64(body={0x80: CODE}))
    arm[18:20] = pack("<H", 0xB7)
    samples = {
        "x64": X64, "x86": X86, "ppc": PPC, "fat": FAT, "cut": X64[:0x300], "elf": bytes(arm), "unknown": macho([MAIN], cpu=99),
        "pe": pe32(body={0x210: CODE}, machine=0x1C0), "text": b"no executable",
    }
    rows = [(k, len(v), v) for k, v in samples.items()]
    spark.createDataFrame(rows, "path string, length bigint, content binary").write.parquet(f"{tmp_path}/executables.parquet")
    groups = [("macho", "x64"), ("macho", "x86"), ("macho", "ppc"), ("elf", "arm64"), ("elf", "x64"), ("pe", "arm"), ("pe", "x86")]
    rules = [(f, a, "packer", n, False, None if n == "stub" else "is_32bit or section_count > 0", {}) for f, a in groups for n in ("stub", "terms")]
    spark.createDataFrame(rules, RULES).write.parquet(f"{tmp_path}/term_rules.parquet")
    patterns = [(*r[:4], "$1", "DE AD BE EF", None, [], "entry", 0, 0) for r in rules]
    spark.createDataFrame(patterns, PATTERNS).write.parquet(f"{tmp_path}/term_patterns.parquet")
    got = {(r.path, r.format, r.arch, r.rule) for r in jobs.scan_extended(spark, str(tmp_path)).collect()}
    assert got == {
        ("x64", "macho", "x64", "stub"), ("x86", "macho", "x86", "stub"), ("ppc", "macho", "ppc", "stub"), ("fat", "macho", "x64", "stub"),
        ("elf", "elf", "arm64", "stub"), ("pe", "pe", "arm", "stub"), ("pe", "pe", "arm", "terms"),
    }
