"""Builds small, inert PE32 / ELF byte strings with known header fields for tests."""

from __future__ import annotations

import struct


def pe32(sections=((".text", 0x1000, 0x200, 0x200), (".data", 0x2000, 0x200, 0x400)), entry_rva=0x1010,
         opt_magic=0x10B, machine=0x14C, characteristics=0x0102, overlay=b"", body=None) -> bytes:
    """A PE file: MZ stub, PE header at 0x80, sections given as (name, rva, raw_size, raw_offset)."""
    e = 0x80
    size = max([off + raw for _, _, raw, off in sections] + [0x400])
    buf = bytearray(size)
    buf[0:2] = b"MZ"
    struct.pack_into("<I", buf, 0x3C, e)
    buf[e:e + 4] = b"PE\0\0"
    opt_size = 0xE0
    struct.pack_into("<HHIIIHH", buf, e + 4, machine, len(sections), 0, 0, 0, opt_size, characteristics)
    struct.pack_into("<H", buf, e + 24, opt_magic)
    struct.pack_into("<I", buf, e + 40, entry_rva)
    t = e + 24 + opt_size
    for i, (name, rva, raw, off) in enumerate(sections):
        base = t + 40 * i
        buf[base:base + 8] = name.encode("latin-1").ljust(8, b"\0")
        struct.pack_into("<IIII", buf, base + 8, raw, rva, raw, off)
    if body:
        for off, data in body.items():
            buf[off:off + len(data)] = data
    return bytes(buf) + overlay


def elf64(entry=0x400080, load_vaddr=0x400000, load_offset=0, filesz=0x200, body=None) -> bytes:
    """A little-endian 64-bit ELF with one PT_LOAD program header at 64."""
    buf = bytearray(0x200)
    buf[0:4] = b"\x7fELF"
    buf[4], buf[5], buf[6] = 2, 1, 1
    struct.pack_into("<HHIQQQIHHH", buf, 16, 2, 0x3E, 1, entry, 64, 0, 0, 64, 56, 1)
    struct.pack_into("<IIQQQQQQ", buf, 64, 1, 5, load_offset, load_vaddr, load_vaddr, filesz, filesz, 0x1000)
    if body:
        for off, data in body.items():
            buf[off:off + len(data)] = data
    return bytes(buf)


def _version_blob(strings: dict) -> bytes:
    """A version resource holding one string table with ``strings``."""

    def entry(key: str, value: bytes, wtype: int, children: bytes = b"") -> bytes:
        body = key.encode("utf-16le") + b"\0\0"
        if (6 + len(body)) % 4:
            body += b"\0\0"
        body += value
        if len(body) % 4 != 2 and value:
            body += b"\0\0"
        out = struct.pack("<HHH", 6 + len(body) + len(children), len(value) // 2, wtype) + body
        if len(out) % 4:
            out += b"\0\0"
        return out + children

    table = b"".join(entry(k, v.encode("utf-16le") + b"\0\0", 1) for k, v in strings.items())
    return entry("VS_VERSION_INFO", b"", 0, entry("StringFileInfo", b"", 1, entry("040904b0", b"", 1, table)))


def pe32_with_resources(type_name="MYTYPE", strings=None) -> bytes:
    """A PE32 with a .rsrc section: one named resource type and one version resource."""
    strings = strings or {"CompanyName": "Acme Corp", "ProductName": "Widget"}
    sections = ((".text", 0x1000, 0x200, 0x200), (".data", 0x2000, 0x200, 0x400), (".rsrc", 0x3000, 0x400, 0x600))
    r = bytearray(0x400)

    def directory(at, entries, named=0):
        struct.pack_into("<IIHHHH", r, at, 0, 0, 0, 0, named, len(entries) - named)
        for k, (ident, target) in enumerate(entries):
            struct.pack_into("<II", r, at + 16 + 8 * k, ident, target)

    directory(0x00, [(0x80000000 | 0x100, 0x80000000 | 0x30), (16, 0x80000000 | 0x60)], named=1)
    directory(0x30, [(1, 0x80000000 | 0x48)])
    directory(0x48, [(0x409, 0xC0)])
    directory(0x60, [(1, 0x80000000 | 0x78)])
    directory(0x78, [(0x409, 0xD0)])
    blob = _version_blob(strings)
    struct.pack_into("<II", r, 0xC0, 0x3000 + 0x180, 4)
    struct.pack_into("<II", r, 0xD0, 0x3000 + 0x200, len(blob))
    name = type_name.encode("utf-16le")
    struct.pack_into("<H", r, 0x100, len(type_name))
    r[0x102:0x102 + len(name)] = name
    r[0x200:0x200 + len(blob)] = blob
    buf = bytearray(pe32(sections=sections))
    buf[0x600:0xA00] = r
    struct.pack_into("<II", buf, 0x80 + 24 + 96 + 16, 0x3000, 0x400)
    return bytes(buf)
