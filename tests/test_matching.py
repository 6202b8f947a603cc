"""Signature matching on built samples: planted patterns match, changed bytes do not."""

from __future__ import annotations

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from binsift.operators import catalog as K
from binsift.operators import matching as M
from binsift.operators.classify import accepted_samples
from binsift.plans import triage as T

from .pe_builder import elf64, pe32
from .test_pattern_brute_force import _text_starts

RULES = "format string, arch string, kind string, rule string, private boolean, condition string, meta map<string,string>"
PATTERNS = (
    "format string, arch string, kind string, rule string, pattern_id string, hex string, text string, "
    "modifiers array<string>, anchor string, lo bigint, hi bigint"
)
ENTRY_CODE = bytes.fromhex("558BEC6AFF68")


def _meta(name):
    return {"tool": "x", "name": name, "pattern": "p", "source": "s", "version": "1.0", "start": "12"}


@pytest.fixture(scope="module")
def catalog(spark):
    rules = spark.createDataFrame(
        [
            ("pe", "x86", "compiler", "entry_rule", False, None, _meta("Entry")),
            ("pe", "x86", "packer", "text_rule", False, "$t and section_count == 2", _meta("Text")),
            ("pe", "x86", "installer", "range_rule", False, "$r and helper", _meta("Range")),
            ("pe", "x86", "installer", "helper", True, None, _meta("Helper")),
            ("pe", "x64", "compiler", "entry_rule", False, None, _meta("Wrong arch")),
            ("elf", "x64", "packer", "elf_rule", False, "all of them", _meta("Elf")),
        ],
        RULES,
    )
    patterns = spark.createDataFrame(
        [
            ("pe", "x86", "compiler", "entry_rule", "$a", "55 8B ?C 6A [1] 68", None, [], "entry", 0, 0),
            ("pe", "x86", "packer", "text_rule", "$t", None, "hello", ["nocase", "fullword", "wide", "ascii"], None, None, None),
            ("pe", "x86", "installer", "range_rule", "$r", "(AA|BB) 01 02", None, [], "file", 0x300, 0x320),
            ("pe", "x86", "installer", "helper", "$h", "?? 4D 5A", None, [], None, None, None),
            ("pe", "x64", "compiler", "entry_rule", "$a", "55 8B EC", None, [], "entry", 0, 0),
            ("elf", "x64", "packer", "elf_rule", "$e", "DE AD", None, [], "entry", 0, 4),
            ("elf", "x64", "packer", "elf_rule", "$f", "7F 45 4C 46", None, [], "file", 0, 0),
        ],
        PATTERNS,
    )
    return rules, patterns


def _samples(spark):
    good = pe32(body={0x210: ENTRY_CODE, 0x250: "xx HeLLo xx".encode(), 0x260: "h\0e\0l\0l\0o\0".encode(),
                      0x30A: b"\xbb\x01\x02", 0x350: b"\x00MZ"})
    near = pe32(body={0x210: bytes.fromhex("558BEC6AFF69"), 0x250: b"xhellox", 0x30A: b"\xcc\x01\x02"})
    elf = elf64(body={0x82: b"\xde\xad"})
    rows = [("fam/good.exe", good), ("fam/near.exe", near), ("elf/a", elf)]
    return spark.createDataFrame([(p, len(c), c) for p, c in rows], "path string, length bigint, content binary")


@pytest.fixture(scope="module")
def compiled(catalog):
    rules, patterns = catalog
    return K.compile_catalog(K.load_signature_catalog(rules, patterns), patterns)


def test_anchored_and_anywhere_matches(spark, compiled):
    samples = M.prepare_samples(accepted_samples(_samples(spark)))
    got = {(r.path, r.rule, r.pattern_id): r.start for r in M.match_rows(samples, compiled).collect()}
    assert got[("fam/good.exe", "entry_rule", "$a")] == 0x210
    assert got[("fam/good.exe", "range_rule", "$r")] == 0x30A
    assert got[("fam/good.exe", "text_rule", "$t")] == 0x253
    assert got[("elf/a", "elf_rule", "$e")] == 0x82
    assert got[("elf/a", "elf_rule", "$f")] == 0
    assert ("fam/near.exe", "entry_rule", "$a") not in got
    assert ("fam/near.exe", "range_rule", "$r") not in got
    # 'xhellox' is not a full word
    assert ("fam/near.exe", "text_rule", "$t") not in got


def test_all_occurrences_of_text(spark, compiled):
    samples = accepted_samples(_samples(spark))
    pats = [p for p in compiled.patterns if not p.is_hex]
    got = sorted((r.path, r.start) for r in M.all_occurrences(samples, compiled, pats).collect())
    assert got == [("fam/good.exe", 0x253), ("fam/good.exe", 0x260)]


def test_texts_beside_letters_and_at_the_ends(spark):
    """Every set of modifiers, anywhere and under an anchor, against a plain search; the search begins with the text."""
    modifiers = [list(m) for n in range(5) for m in combinations(["ascii", "wide", "nocase", "fullword"], n)]
    wide = lambda t: t.encode("utf-16le")
    body = {0x204: b"xhello hello9 HELLO.hello", 0x230: wide("xhello hello9 HELLO.") + wide("hello") + b"x", 0x280: wide("hello")}
    contents = {"end.exe": pe32(body=body, overlay=b"-hello"), "joined.exe": pe32(body={0x204: b"xhello hellox"}, overlay=b"\0" + wide("hello"))}
    samples = spark.createDataFrame([(k, len(v), v) for k, v in contents.items()], "path string, length bigint, content binary")
    places = {"any": (None, None, None), "range": ("file", 0x20B, 0x290), "spot": ("file", 0x20B, 0x20B)}
    rules = spark.createDataFrame([("pe", "x86", "packer", f"r{i}", False, None, {}) for i in range(len(modifiers))], RULES)
    patterns = spark.createDataFrame(
        [("pe", "x86", "packer", f"r{i}", f"${name}", None, "hello", m, *at) for i, m in enumerate(modifiers) for name, at in places.items()], PATTERNS)
    compiled = K.compile_catalog(K.load_signature_catalog(rules, patterns), patterns)
    rows = M.match_rows(M.prepare_samples(accepted_samples(samples)), compiled).collect()
    want = set()
    for i, m in enumerate(modifiers):
        for name, (anchor, lo, hi) in places.items():
            for path, content in contents.items():
                starts = [s for s in _text_starts(content, "hello", m) if anchor is None or lo <= s <= hi]
                want |= {(path, f"r{i}", f"${name}", min(starts))} if starts else set()
    assert {(r.path, r.rule, r.pattern_id, r.start) for r in rows} == want
    plain = [M._search_regex(p, "anchored") for p in compiled.patterns if p.anchor is None and "nocase" not in modifiers[int(p.rule[1:])]]
    assert len(plain) == 8 and all(regex.startswith("(?s)\\x68") for regex in plain)


def test_signature_scan_reports_public_rules_once(spark, catalog):
    rules, patterns = catalog
    empty = spark.createDataFrame([], "path string, dll_pos int, func_pos int, dll string, func string, ordinal int")
    ords = spark.createDataFrame([], "dll string, ordinal int, func string")
    inputs = T.TriageInputs(_samples(spark), rules, patterns, None, None, empty, ords)
    rows = sorted((r.path, r.kind, r.rule) for r in T.signature_scan(inputs).collect())
    assert rows == [
        ("elf/a", "packer", "elf_rule"),
        ("fam/good.exe", "compiler", "entry_rule"),
        ("fam/good.exe", "installer", "range_rule"),
        ("fam/good.exe", "packer", "text_rule"),
    ]
    yara = {r.path: r.yara for r in M.with_yara(T.features(inputs, T.compiled_catalog(inputs)), T.compiled_catalog(inputs)).collect()}
    assert yara["fam/near.exe"] is None
    assert [(y.type, y.rule, y.name, y.start) for y in yara["fam/good.exe"]] == [
        ("compiler", "entry_rule", "Entry", 12), ("installer", "range_rule", "Range", 12), ("packer", "text_rule", "Text", 12)
    ]


def test_literal_run():
    assert K.literal_run("?? 4D 5A [2] 90 90 90") == ("\x90\x90\x90", 5)
    assert K.literal_run("?? ??") == (None, 0)


def test_resource_and_version_terms(spark):
    from .pe_builder import pe32_with_resources

    rules = spark.createDataFrame(
        [
            ("pe", "x86", "installer", "res_rule", False,
             'resource_count == 2 and resource_type(0) == "MYTYPE" and any_resource_name("^1$")', _meta("R")),
            ("pe", "x86", "compiler", "ver_rule", False, 'version_info("CompanyName") contains "Acme" and $m', _meta("V")),
            ("pe", "x86", "packer", "missing_rule", False, 'version_info("Nope") == "x" or resource_type(5) == "1"', _meta("M")),
        ],
        RULES,
    )
    patterns = spark.createDataFrame(
        [("pe", "x86", kind, rule, "$m", "4D 5A", None, [], "file", 0, 0)
         for kind, rule in (("installer", "res_rule"), ("compiler", "ver_rule"), ("packer", "missing_rule"))],
        PATTERNS,
    )
    empty = spark.createDataFrame([], "path string, dll_pos int, func_pos int, dll string, func string, ordinal int")
    ords = spark.createDataFrame([], "dll string, ordinal int, func string")
    b = pe32_with_resources()
    samples = spark.createDataFrame([("r", len(b), b), ("p", 1024, pe32())], "path string, length bigint, content binary")
    inputs = T.TriageInputs(samples, rules, patterns, None, None, empty, ords)
    compiled = T.compiled_catalog(inputs)
    feats = T.features(inputs, compiled)
    res_terms = sorted((r.path, r.rule, r.term, r.holds) for r in M.term_rows(feats, compiled, "resources", False).collect())
    assert [t for t in res_terms if t[0] == "r" and t[1] == "res_rule"] == [
        ("r", "res_rule", 0, True), ("r", "res_rule", 1, True), ("r", "res_rule", 2, True)]
    assert all(not t[3] for t in res_terms if t[0] == "p")
    ver_terms = sorted((r.path, r.rule, r.holds) for r in M.term_rows(feats, compiled, "version", False).collect())
    assert ("r", "ver_rule", True) in ver_terms and ("p", "ver_rule", False) in ver_terms
    scan = sorted((r.path, r.rule) for r in T.signature_scan(inputs, compiled).collect())
    assert scan == [("r", "res_rule"), ("r", "ver_rule")]
