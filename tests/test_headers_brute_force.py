"""Classification and header tables on the stored corpus against a plain Python header reader."""

from __future__ import annotations

import hashlib
import os
import re
import struct

import pytest

from binsift.plans import jobs


def _u(b: bytes, off: int, n: int, big: bool = False):
    if off < 0 or off + n > len(b):
        return None
    return int.from_bytes(b[off:off + n], "big" if big else "little")


def _classify(b: bytes):
    if b[:2] == b"MZ":
        e = _u(b, 0x3C, 4)
        if e is None or e + 4 > len(b) or b[e:e + 4] != b"PE\0\0":
            return None, None
        magic = _u(b, e + 24, 2)
        if magic == 0x10B:
            return "pe", "x86"
        if magic == 0x20B:
            return "pe", "x64"
        machine = _u(b, e + 4, 2)
        if machine is None:
            return "pe", None
        return "pe", "x86" if machine == 0x14C else "x64" if machine & 0xFF == 0x64 else None
    if b[:4] == b"\x7fELF":
        cls = _u(b, 4, 1)
        return "elf", {1: "x86", 2: "x64"}.get(cls)
    return None, None


def _sections(b: bytes):
    e = _u(b, 0x3C, 4)
    n, opt = _u(b, e + 6, 2), _u(b, e + 20, 2)
    if n is None or opt is None:
        return None, []
    t = e + 24 + opt
    out = []
    for i in range(n):
        base = t + 40 * i
        if base + 40 > len(b):
            break
        name = b[base:base + 8].split(b"\0", 1)[0].decode("latin-1")
        vs, rva, raw, off = struct.unpack_from("<IIII", b, base + 8)
        out.append((i, name, vs, rva, raw, off))
    return n, out


def _entry(b: bytes, fmt: str):
    if fmt == "pe":
        e = _u(b, 0x3C, 4)
        ep = _u(b, e + 40, 4)
        if ep is None:
            return None
        for _, _, vs, rva, raw, off in _sections(b)[1]:
            if rva <= ep < rva + max(vs, raw):
                x = off + ep - rva
                return x if 0 <= x < len(b) else None
        return None
    wide, big = b[4] == 2, b[5] == 2
    w = 8 if wide else 4
    ep = _u(b, 24, w, big)
    phoff = _u(b, 32 if wide else 28, w, big)
    size, num = _u(b, 54 if wide else 42, 2, big), _u(b, 56 if wide else 44, 2, big)
    if None in (ep, phoff, size, num) or size == 0:
        return None
    for i in range(num):
        h = phoff + i * size
        if h + size > len(b) or h + (56 if wide else 32) > len(b):
            break
        ptype = _u(b, h, 4, big)
        off = _u(b, h + (8 if wide else 4), w, big)
        vaddr = _u(b, h + (16 if wide else 8), w, big)
        filesz = _u(b, h + (32 if wide else 16), w, big)
        if ptype == 1 and vaddr <= ep < vaddr + filesz:
            x = off + ep - vaddr
            return x if 0 <= x < len(b) else None
    return None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def corpus(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    rows = spark.read.parquet(f"{folder}/binaries.parquet").select("path", "content").collect()
    return folder, {r.path: bytes(r.content) for r in rows}


def _accepted(files):
    out = {}
    for path, b in files.items():
        fmt, arch = _classify(b)
        if fmt and arch:
            out[path] = (fmt, arch)
    return out


def test_classification_and_identity(spark, corpus):
    folder, files = corpus
    gated = {p for p, b in files.items() if b[:2] == b"MZ" or b[:4] == b"\x7fELF" or b[:3] == b"\xfe\xed\xfa"}
    got = {r.path: (r.format, r.arch) for r in jobs.classify_samples(spark, folder).collect()}
    assert got == {p: _classify(files[p]) for p in gated}
    accepted = _accepted(files)
    ids = {r.path: (r.sha256, r.from_name) for r in jobs.sample_identity(spark, folder).collect()}
    want = {}
    for p in accepted:
        base = p.rsplit("/", 1)[-1]
        named = re.fullmatch(r"[0-9a-fA-F]{64}", base) is not None
        want[p] = (base if named else hashlib.sha256(files[p]).hexdigest(), named)
    assert ids == want


def test_sections_entries_and_overlay(spark, corpus):
    folder, files = corpus
    accepted = _accepted(files)
    want_secs, want_over, want_entry = set(), {}, {}
    for p, (fmt, arch) in accepted.items():
        b = files[p]
        want_entry[p] = _entry(b, fmt)
        if fmt != "pe":
            continue
        n, secs = _sections(b)
        e = _u(b, 0x3C, 4)
        dll = (_u(b, e + 22, 2) or 0) & 0x2000 != 0
        for i, name, vs, rva, raw, off in secs:
            want_secs.add((p, i, name, vs, rva, raw, off, n, dll, arch == "x64"))
        end = max((off + raw for _, _, _, _, raw, off in secs), default=0)
        want_over[p] = (end, len(b) - end) if end < len(b) else (0, 0)
    assert {tuple(r) for r in jobs.section_table(spark, folder).collect()} == want_secs
    assert {r.path: r.entry_offset for r in jobs.entry_points(spark, folder).collect()} == want_entry
    assert {r.path: (r.overlay_offset, r.overlay_size) for r in jobs.overlay_table(spark, folder).collect()} == want_over


def test_import_hash_and_digests(spark, corpus):
    folder, files = corpus
    accepted = _accepted(files)
    strings = {r.path: r.imports for r in jobs.import_string(spark, folder).collect()}
    want_hash = {p: hashlib.md5(strings[p].encode()).hexdigest() if p in strings else ""
                 for p, (fmt, _) in accepted.items() if fmt == "pe"}
    assert {r.path: r.imphash for r in jobs.import_hash(spark, folder).collect()} == want_hash
    ids = {r.path: r.sha256.lower() for r in jobs.sample_identity(spark, folder).collect()}
    digests = {}
    for r in {tuple(x) for x in spark.read.parquet(f"{folder}/digests.parquet").collect()}:
        cur = digests.setdefault(r[0].lower(), [None] * 4)
        for k, v in enumerate(r[1:5]):
            if v is not None and (cur[k] is None or v < cur[k]):
                cur[k] = v
    cols = spark.read.parquet(f"{folder}/digests.parquet").columns[1:5]
    got = {r.path: r.asDict() for r in jobs.attach_digests(spark, folder).collect()}
    for p, (fmt, _) in accepted.items():
        d = dict(zip(cols, digests.get(ids[p], [None] * 4)))
        assert got[p]["ssdeep"] == d["ssdeep"] and got[p]["tlsh"] == d["tlsh"] and got[p]["sdhash"] == d["sdhash"]
        assert got[p]["impfuzzy"] == (d["impfuzzy"] if fmt == "pe" else None)
        assert got[p]["imphash"] == want_hash.get(p)
