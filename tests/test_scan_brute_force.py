"""Rule conditions evaluated in plain Python over verified per-sample facts, against signature_scan."""

from __future__ import annotations

import math
import os
import re

import pytest

from binsift.plans import jobs

from .test_headers_brute_force import _sections, _u

NAN = float("nan")
TOKEN = re.compile(r'\s+|("(?:[^"\\]|\\.)*")|(@\$\w*)|(\$\w*\*?)|(0x[0-9A-Fa-f]+)|(\d+)|([A-Za-z_]\w*)|(==|!=|<=|>=|<|>|\(|\)|,|\+|-|\*)')


def _tokens(text):
    out, pos = [], 0
    while pos < len(text):
        m = TOKEN.match(text, pos)
        pos = m.end()
        if m.lastindex:
            out.append((m.lastindex, m.group(m.lastindex)))
    return out


class Sample:
    def __init__(self, path, content, facts):
        self.path, self.content, self.f = path, content, facts

    def expr(self, rule, rules_by_name, stack=()):
        toks = _tokens(rule.condition) if rule.condition else [(6, "any"), (6, "of"), (6, "them")]
        pids = self.f["pids"][(rule.kind, rule.rule)]
        out, i = [], 0
        while i < len(toks):
            kind, t = toks[i]
            nxt = toks[i + 1][1] if i + 1 < len(toks) else None
            if (kind == 5 or t in ("all", "any")) and nxt == "of":
                if toks[i + 2][1] == "them":
                    ids, i = list(pids), i + 3
                else:
                    ids, j = [], i + 3
                    while toks[j][1] != ")":
                        if toks[j][1] != ",":
                            name = toks[j][1]
                            ids += [p for p in pids if p.startswith(name[:-1])] if name.endswith("*") else [name]
                        j += 1
                    ids, i = sorted(set(ids)), j + 1
                need = {"all": len(ids), "any": 1}.get(t) or int(t)
                hit = sum(1 for p in ids if (rule.kind, rule.rule, p) in self.f["hits"])
                out.append(str(hit >= need))
                continue
            if kind == 6 and t in ("uint32", "section_offset", "section_name", "imports") and nxt == "(":
                j, args = i + 2, []
                while toks[j][1] != ")":
                    if toks[j][1] != ",":
                        a = toks[j][1]
                        args.append(a[1:-1] if a.startswith('"') else int(a, 0))
                    j += 1
                i = j + 1
                if t == "uint32":
                    v = _u(self.content, args[0], 4)
                    out.append(repr(NAN if v is None else v).replace("nan", "NAN"))
                elif t == "section_offset":
                    v = self.f["sec_off"].get(args[0])
                    out.append("NAN" if v is None else str(v))
                elif t == "section_name":
                    v = self.f["sec_name"].get(args[0])
                    out.append("NAN" if v is None else repr(v))
                else:
                    dll, fn = args[0].lower(), args[1]
                    key = (dll, fn.lower()) if isinstance(fn, str) else (dll, fn)
                    out.append(str(key in self.f["imports"]))
                continue
            i += 1
            if kind == 3:
                out.append(str((rule.kind, rule.rule, t) in self.f["hits"]))
            elif kind == 2:
                v = self.f["first"].get((rule.kind, rule.rule, t[1:]))
                out.append("NAN" if v is None else str(v))
            elif kind in (4, 5):
                out.append(str(int(t, 0)))
            elif kind == 1:
                out.append(t)
            elif kind == 7:
                out.append(t)
            elif t in ("and", "or"):
                out.append(t)
            elif t == "filesize":
                out.append(str(len(self.content)))
            elif t == "overlay_size":
                v = self.f["overlay"]
                out.append("NAN" if v is None else str(v))
            elif t == "section_count":
                v = self.f["nsec"]
                out.append("NAN" if v is None else str(v))
            elif t == "is_dll":
                out.append(str(bool(self.f["dll"])))
            elif t == "entry_point":
                v = self.f["entry"]
                out.append("NAN" if v is None else str(v))
            else:
                target = rules_by_name.get((rule.format, rule.arch, t))
                if target is None or target.rule in stack:
                    raise ValueError(t)
                out.append("(" + self.expr(target, rules_by_name, stack + (rule.rule,)) + ")")
        return " ".join(out)

    def holds(self, rule, rules_by_name):
        try:
            return bool(eval(self.expr(rule, rules_by_name), {"NAN": NAN, "math": math}))
        except (ValueError, SyntaxError, IndexError):
            return None


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_signature_scan_against_python_conditions(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    kinds = {r.path: (r.format, r.arch) for r in jobs.drop_unclassified(spark, folder).collect()}
    content = {r.path: bytes(r.content) for r in spark.read.parquet(f"{folder}/binaries.parquet").collect()}
    hits = set()
    for job in (jobs.match_at_entry, jobs.match_at_offset, jobs.match_in_range, jobs.match_anywhere):
        hits |= {(r.path, r.kind, r.rule, r.pattern_id) for r in job(spark, folder).collect()}
    first = {(r.path, r.kind, r.rule, r.pattern_id): r.first_offset for r in jobs.match_first_offset(spark, folder).collect()}
    secs = {}
    for r in jobs.section_table(spark, folder).collect():
        secs.setdefault(r.path, []).append(r)
    overlay = {r.path: r.overlay_size for r in jobs.overlay_table(spark, folder).collect()}
    entry = {r.path: r.entry_offset for r in jobs.entry_points(spark, folder).collect()}
    imports = {}
    for r in jobs.resolve_ordinals(spark, folder).collect():
        imports.setdefault(r.path, set()).add((r.dll.lower(), (r.name or "").lower()))
    for r in spark.read.parquet(f"{folder}/import_entries.parquet").collect():
        if r.ordinal is not None:
            imports.setdefault(r.path, set()).add((r.dll.lower(), r.ordinal))
    catalog = {tuple(r[k] for k in ("format", "arch", "kind", "rule")): r.valid
               for r in jobs.load_signature_catalog(spark, folder).collect()}
    rules = spark.read.parquet(f"{folder}/signature_rules.parquet").dropDuplicates(["format", "arch", "kind", "rule"]).collect()
    pats = spark.read.parquet(f"{folder}/signature_patterns.parquet").dropDuplicates(
        ["format", "arch", "kind", "rule", "pattern_id"]).collect()
    pids = {}
    for p in pats:
        pids.setdefault((p.format, p.arch, p.kind, p.rule), []).append(p.pattern_id)
    by_name = {}
    for r in sorted(rules, key=lambda r: (r.format, r.arch, r.kind, r.rule)):
        by_name.setdefault((r.format, r.arch, r.rule), r)
    want = set()
    for path, (fmt, arch) in kinds.items():
        b = content[path]
        nsec = None
        dll = False
        if fmt == "pe":
            nsec = _sections(b)[0]
            e = _u(b, 0x3C, 4)
            dll = ((_u(b, e + 22, 2) or 0) & 0x2000) != 0
        rows = sorted(secs.get(path, []), key=lambda r: r["index"])
        facts = {
            "hits": {k[1:] for k in hits if k[0] == path},
            "first": {k[1:]: v for k, v in first.items() if k[0] == path},
            "sec_off": {r["index"]: r.raw_offset for r in rows}, "sec_name": {r["index"]: r.name for r in rows},
            "nsec": nsec, "dll": dll, "overlay": overlay.get(path), "entry": entry.get(path),
            "imports": imports.get(path, set()),
            "pids": {(k[2], k[3]): v for k, v in pids.items() if k[:2] == (fmt, arch)},
        }
        s = Sample(path, b, facts)
        for r in rules:
            if (r.format, r.arch) != (fmt, arch) or r.private or not catalog.get((r.format, r.arch, r.kind, r.rule)):
                continue
            if (r.kind, r.rule) not in facts["pids"]:
                continue
            if s.holds(r, by_name):
                want.add((path, fmt, arch, r.kind, r.rule))
    got = {tuple(r) for r in jobs.signature_scan(spark, folder).collect()}
    assert got == want
    assert want
