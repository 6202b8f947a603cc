"""Pattern occurrences on the stored corpus against a brute-force byte matcher written in Python."""

from __future__ import annotations

import os
import re

import pytest

from binsift.plans import jobs


def _hex_regex(hex_pattern: str) -> bytes:
    out = []
    for tok in hex_pattern.split():
        if tok == "??":
            out.append(b"[\\x00-\\xff]")
        elif tok.startswith("["):
            out.append(b"[\\x00-\\xff]{%d}" % int(tok[1:-1]))
        elif tok.startswith("("):
            out.append(b"(?:" + b"|".join(re.escape(bytes.fromhex(a)) for a in tok[1:-1].split("|")) + b")")
        elif tok[0] == "?":
            out.append(b"[" + b"".join(re.escape(bytes([h * 16 + int(tok[1], 16)])) for h in range(16)) + b"]")
        elif tok[1] == "?":
            hi = int(tok[0], 16)
            out.append(b"[" + re.escape(bytes([hi * 16])) + b"-" + re.escape(bytes([hi * 16 + 15])) + b"]")
        else:
            out.append(re.escape(bytes.fromhex(tok)))
    return b"".join(out)


def _word_char(content: bytes, at: int, step: int) -> bool:
    """True when the character at ``at`` (one byte, or a byte and a zero for wide text) is a letter or digit."""
    if at < 0 or at + step > len(content):
        return False
    ch = content[at:at + 1]
    return ch.isascii() and ch.isalnum() and (step == 1 or content[at + 1] == 0)


def _text_starts(content: bytes, text: str, mods) -> set:
    forms = []
    wide = "wide" in mods
    if ("ascii" in mods or not wide) and all(ord(c) < 256 for c in text):
        forms.append((text.encode("latin-1"), 1))
    if wide:
        forms.append((text.encode("utf-16-le"), 2))
    starts = set()
    for form, step in forms:
        hay = content.lower() if "nocase" in mods else content
        needle = form.lower() if "nocase" in mods else form
        i = hay.find(needle)
        while i >= 0:
            ok = True
            if "fullword" in mods:
                ok = not _word_char(content, i - step, step) and not _word_char(content, i + len(form), step)
            if ok:
                starts.add(i)
            i = hay.find(needle, i + 1)
    return starts


@pytest.fixture(scope="module")
def corpus(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    kinds = {(r.path): (r.format, r.arch) for r in jobs.drop_unclassified(spark, folder).collect()}
    content = {r.path: bytes(r.content) for r in spark.read.parquet(f"{folder}/binaries.parquet").collect()}
    pats = spark.read.parquet(f"{folder}/signature_patterns.parquet").dropDuplicates(
        ["format", "arch", "kind", "rule", "pattern_id"]).collect()
    return folder, kinds, content, pats


def test_hex_occurrences(spark, corpus):
    folder, kinds, content, pats = corpus
    want = set()
    well_formed = re.compile(r"^([0-9A-Fa-f]{2}|\?\?|[0-9A-Fa-f]\?|\?[0-9A-Fa-f]|\[0*[1-9][0-9]*\]|\([0-9A-Fa-f]{2}(\|[0-9A-Fa-f]{2})+\))$")
    for p in pats:
        if p.hex is None or p.text is not None or not all(well_formed.match(t) for t in p.hex.split()):
            continue
        rx = re.compile(b"(?=" + _hex_regex(p.hex.upper()) + b")", re.S)
        for path, (fmt, arch) in kinds.items():
            if (fmt, arch) != (p.format, p.arch):
                continue
            for m in rx.finditer(content[path]):
                want.add((path, p.kind, p.rule, p.pattern_id, m.start()))
    got = {tuple(r) for r in jobs.match_hex_pattern(spark, folder).collect()}
    assert got == want
    assert want


def test_text_occurrences(spark, corpus):
    folder, kinds, content, pats = corpus
    want = set()
    for p in pats:
        if p.text is None or p.hex is not None or p.text == "":
            continue
        for path, (fmt, arch) in kinds.items():
            if (fmt, arch) == (p.format, p.arch):
                want |= {(path, p.kind, p.rule, p.pattern_id, s) for s in _text_starts(content[path], p.text, p.modifiers)}
    got = {tuple(r) for r in jobs.match_text(spark, folder).collect()}
    assert got == want
