"""Wider routing (PE, ELF, Mach-O, fat) against a plain-Python reading of the same headers."""

from __future__ import annotations

import struct

from binsift.operators import classify as C
from .pe_builder import pe32

# CPU names by machine field, as the routing documents them.
PE_MACHINES = {0x14C: "x86", 0x8664: "x64", 0x1C0: "arm", 0x1C4: "arm", 0xAA64: "arm64"}
ELF_MACHINES = {3: "x86", 0x3E: "x64", 0x28: "arm", 0xB7: "arm64", 8: "mips", 0x14: "ppc", 0x15: "ppc64"}
MACHO_CPUS = {7: "x86", 0x01000007: "x64", 12: "arm", 0x0100000C: "arm64", 18: "ppc", 0x01000012: "ppc64"}


def _u(b, off, n, big):
    if off + n > len(b):
        return None
    return int.from_bytes(b[off:off + n], "big" if big else "little")


def _expected(b: bytes):
    if b[:2] == b"MZ":
        e = _u(b, 0x3C, 4, False)
        if e is not None and b[e:e + 4] == b"PE\0\0":
            return "pe", PE_MACHINES.get(_u(b, e + 4, 2, False))
    if b[:4] == b"\x7fELF":
        machine, cls = _u(b, 18, 2, _u(b, 5, 1, False) == 2), _u(b, 4, 1, False)
        return "elf", "mips64" if machine == 8 and cls == 2 else ELF_MACHINES.get(machine)
    head = b[:4].hex().upper()
    if head in ("FEEDFACE", "FEEDFACF"):
        return "macho", MACHO_CPUS.get(_u(b, 4, 4, True))
    if head in ("CEFAEDFE", "CFFAEDFE"):
        return "macho", MACHO_CPUS.get(_u(b, 4, 4, False))
    if head == "CAFEBABE":
        return "macho", MACHO_CPUS.get(_u(b, 8, 4, True))
    return None


def _elf(machine, cls=2, big=False):
    head = b"\x7fELF" + bytes([cls, 2 if big else 1, 1]) + bytes(9)
    return head + struct.pack(">HH" if big else "<HH", 2, machine) + bytes(44)


def _samples():
    rows = {}
    for m in list(PE_MACHINES) + [0x200, 0]:
        rows[f"pe_{m:x}"] = pe32(machine=m)
    for m in list(ELF_MACHINES) + [0x99]:
        rows[f"elf_{m:x}"] = _elf(m)
        rows[f"elf32_{m:x}"] = _elf(m, cls=1)
        rows[f"elfbe_{m:x}"] = _elf(m, big=True)
    for cpu in list(MACHO_CPUS) + [0x99]:
        rows[f"macho_be_{cpu:x}"] = bytes.fromhex("FEEDFACF") + struct.pack(">I", cpu) + bytes(24)
        rows[f"macho32_be_{cpu:x}"] = bytes.fromhex("FEEDFACE") + struct.pack(">I", cpu) + bytes(24)
        rows[f"macho_le_{cpu:x}"] = bytes.fromhex("CFFAEDFE") + struct.pack("<I", cpu) + bytes(24)
        rows[f"macho32_le_{cpu:x}"] = bytes.fromhex("CEFAEDFE") + struct.pack("<I", cpu) + bytes(24)
        rows[f"fat_{cpu:x}"] = bytes.fromhex("CAFEBABE") + struct.pack(">II", 2, cpu) + bytes(40)
    # Truncated headers: the format is known, the CPU field is not there.
    rows["elf_short"] = b"\x7fELF\x02\x01"
    rows["macho_short"] = bytes.fromhex("FEEDFACF")
    rows["fat_short"] = bytes.fromhex("CAFEBABE") + bytes(4)
    # Not routed: MZ without a PE header, text, empty content.
    rows["mz_only"] = b"MZ" + bytes(100)
    rows["text"] = b"plain text file"
    rows["empty"] = b""
    return rows


def test_extended_routing_equals_header_reading(spark):
    rows = _samples()
    df = spark.createDataFrame(list(rows.items()), "path string, content binary")
    got = {r.path: (r.format, r.arch) for r in C.classify_extended(df).select("path", "format", "arch").collect()}
    want = {p: _expected(b) for p, b in rows.items() if _expected(b) is not None}
    assert got == want
    assert got["elf_8"] == ("elf", "mips64") and got["elf32_8"] == ("elf", "mips")
    assert got["fat_1000007"] == ("macho", "x64") and got["macho_le_c"] == ("macho", "arm")
    assert got["elf_short"] == ("elf", None) and "mz_only" not in got
