"""Rules with computed reads, sections by name, resources and version strings, against a plain reader of the files."""

from __future__ import annotations

import os
from struct import pack

import pytest

from binsift.operators import classify as C
from binsift.operators import pe_directories as P
from binsift.plans import jobs

from .pe_builder import pe32, pe32_with_resources

RULES = "format string, arch string, kind string, rule string, private boolean, condition string, meta map<string,string>"
PATTERNS = "format string, arch string, kind string, rule string, pattern_id string, hex string, text string, modifiers array<string>, anchor string, lo bigint, hi bigint"

#: Made-up conditions, and the samples of `folder` that satisfy them.
CONDITIONS = {
    "uint32(overlay_offset + overlay_size - 4) == 0x44434241": {"tail"},
    "uint32(overlay_offset) == 0x5A4D0000 or uint32(filesize - 3) == 1": set(),  # outside the content: no value
    "overlay_offset == filesize - uint32(overlay_offset + overlay_size - 8) - 4": {"tail"},
    "uint32(uint32(overlay_offset + 4) - 2147483648) == 0x00905A4D": set(),
    "overlay_size == 0 and overlay_offset == 0": {"res", "plain", "wide"},
    'section_index(".data") == 1 and is_32bit': {"tail", "res", "plain"},
    'section_index(".none") == 0 or is_64bit': {"wide"},
    '@$a > section_offset(section_index(".text"))': {"tail", "plain"},
    'for 1 of them : (@ > section_offset(1) and @ < section_offset(1) + section_size(section_index(".data")))': {"plain"},
    "for all of them : (@ >= 512)": set(),
    'resource_name(0) == "1"': set(),  # a number is no name
    "resource_type(resource_count - 1) == 16 and resource_type(0) == 3 or resource_count == 2": {"res"},
    "any resource_name matches /^1$/ or any resource_name matches /A\\/B/": set(),
    'version_info("Firma") == "Süßholz \\"& Co\\""': {"res"},
    'version_info("0409abcd") contains "eight" and version_info("Empty") == ""': {"res"},
    'version_info("None") == "" or version_info("Empty") contains "x"': set(),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("terms"))
    strings = {"Firma": 'Süßholz "& Co"', "0409abcd": "eight digits", "Empty": ""}
    samples = {
        "tail": pe32(overlay=pack("<II", 8, 8) + b"ABCD", body={0x210: b"\xde\xad"}), "res": pe32_with_resources(strings=strings),
        "plain": pe32(body={0x410: b"\xde\xad"}), "wide": pe32(opt_magic=0x20B, machine=0x8664),
    }
    spark.createDataFrame([(k, len(v), v) for k, v in samples.items()], "path string, length bigint, content binary").write.parquet(f"{out}/executables.parquet")
    rules = [("pe", arch, "packer", f"r{i}", False, c, {}) for i, c in enumerate(CONDITIONS) for arch in ("x86", "x64")]
    spark.createDataFrame(rules, RULES).write.parquet(f"{out}/term_rules.parquet")
    patterns = [(*r[:4], pid, hexes, None, [], None, None, None) for r in rules for pid, hexes in (("$a", "DE AD"), ("$b", "FA CE FA CE"))]
    spark.createDataFrame(patterns, PATTERNS).write.parquet(f"{out}/term_patterns.parquet")
    return out


def test_each_condition_holds_for_the_right_samples(spark, folder):
    got = {c: set() for c in CONDITIONS}
    for r in jobs.scan_term_rules(spark, folder).collect():
        got[list(CONDITIONS)[int(r.rule[1:])]].add(r.path)
    assert got == CONDITIONS


def test_terms_in_order_with_their_values(spark, folder):
    number = {c: f"r{i}" for i, c in enumerate(CONDITIONS)}
    rows = {(r.path, r.rule, r.term): (r.value, r.holds) for r in jobs.match_version_info_terms(spark, folder).collect()}
    rule = number['version_info("0409abcd") contains "eight" and version_info("Empty") == ""']
    assert (rows["res", rule, 0], rows["res", rule, 1]) == (("eight digits", True), ("", True)) and rows["plain", rule, 0] == (None, False)
    resources = {(r.path, r.rule, r.term): r.holds for r in jobs.match_resources_terms(spark, folder).collect()}
    rule = number["resource_type(resource_count - 1) == 16 and resource_type(0) == 3 or resource_count == 2"]
    assert [resources["res", rule, t] for t in range(3)] == [True, False, True] and ("res", rule, 3) not in resources


def test_hostile_version_data_ends():
    for data in (b"", b"\0" * 40, pack("<HHH", 6, 65535, 1) * 20, b"\xff" * 5000, pack("<HHH", 65535, 1, 1) + b"a\0" * 100):
        assert isinstance(P.version_entries(data), list)


def test_stored_executables_have_version_strings(spark, data_root):
    samples = C.accepted_samples(spark.read.parquet(os.path.join(data_root, "sf0.001", "executables.parquet")))
    found = [r.strings for r in P.version_strings(samples).collect()]
    assert any(s.get("CompanyName") for s in found) and any(len(k) > 64 for s in found for k in s)
    assert len({r.rule for r in jobs.scan_term_rules(spark, os.path.join(data_root, "sf0.001")).collect()}) > 10
