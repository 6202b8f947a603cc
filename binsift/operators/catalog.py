"""The signature catalog: validation and compilation of rules and patterns.

Rules and patterns are table rows. Validation and the translation of every
byte pattern into a Java regular expression over one-character-per-byte text
run as Spark jobs over the catalog tables. The validated catalog is then
compiled into column expressions, the way a signature engine compiles its
rule files once per scan: each rule condition becomes a Spark SQL predicate
(Spark parses it) over per-sample feature columns.

Condition language (NULL condition: any of the rule's patterns):
``$a`` (pattern matches under its anchor), ``@$a`` (first offset anywhere),
``all of them``, ``any of them``, ``N of them`` or of a list ``($a, $b*)``,
``filesize``, ``uint32(off)``, ``entry_point``, ``section_count``,
``section_offset(i)``, ``section_size(i)``, ``section_name(i)``,
``section_index("name")``, ``is_dll``, ``is_32bit``, ``is_64bit``,
``overlay_offset``, ``overlay_size``,
``imports("dll", "func" or ordinal)``, ``resource_count``,
``resource_type(i)``, ``resource_name(i)``, ``any_resource_name("regex")``,
``any resource_name matches /regex/``, ``for N of them : (..)`` with ``@`` for
the first offset of the pattern at hand,
``version_info("Key")``, ``x contains "text"``, comparisons, arithmetic,
``and``, ``or``, parentheses, and the names of other rules of the same format
and arch (private helper rules are evaluated, never reported).
"""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOG = logging.getLogger("binsift")

RULE_KEY = ["format", "arch", "kind", "rule"]

# Valid hex tokens: a byte, a full wildcard, a nibble wildcard, a jump [n>0], byte alternatives.
HEX_TOKEN = r"^([0-9A-Fa-f]{2}|\?\?|[0-9A-Fa-f]\?|\?[0-9A-Fa-f]|\[0*[1-9][0-9]*\]|\([0-9A-Fa-f]{2}(\|[0-9A-Fa-f]{2})+\))$"

# Words of the condition language that are not rule names.
CONDITION_WORDS = [
    "and", "or", "not", "of", "them", "all", "any", "true", "false", "filesize", "overlay_size",
    "section_count", "section_offset", "section_name", "is_dll", "uint32", "imports", "entry_point",
    "resource_count", "resource_type", "resource_name", "any_resource_name", "version_info", "contains", "matches", "for",
    "section_index", "section_size", "is_32bit", "is_64bit", "overlay_offset",
]

# Features that exist before any pattern is searched, so offsets of reads may be computed from them.
OFFSET_KINDS = {"integer", "section", "overlay", "entry"}

# One byte of content as a regex over ISO-8859-1 text. It never matches the padding
# character (U+0100) that the scans put before a window.
ANY_BYTE = "[\\x00-\\xFF]"


def _token_regex(t):
    up = F.upper(t)
    nib_hi = F.substring(up, 1, 1)
    nib_lo = F.substring(up, 2, 1)
    any_hi = F.concat(
        F.lit("["),
        F.array_join(F.transform(F.sequence(F.lit(0), F.lit(15)), lambda i: F.concat(F.lit("\\x"), F.hex(i), nib_lo)), ""),
        F.lit("]"),
    )
    alts = F.concat(
        F.lit("["),
        F.array_join(
            F.transform(F.split(F.regexp_replace(up, r"[()]", ""), r"\|"), lambda a: F.concat(F.lit("\\x"), a)), ""
        ),
        F.lit("]"),
    )
    jump = F.regexp_extract(t, r"\[0*([0-9]+)\]", 1)
    return (
        F.when(t.rlike(r"^[0-9A-Fa-f]{2}$"), F.concat(F.lit("\\x"), up))
        .when(t == "??", F.lit(ANY_BYTE))
        .when(t.rlike(r"^[0-9A-Fa-f]\?$"), F.concat(F.lit("[\\x"), nib_hi, F.lit("0-\\x"), nib_hi, F.lit("F]")))
        .when(t.rlike(r"^\?[0-9A-Fa-f]$"), any_hi)
        .when(t.rlike(r"^\[[0-9]+\]$"), F.concat(F.lit(ANY_BYTE + "{"), jump, F.lit("}")))
        .when(t.startswith("("), alts)
    )


def _token_width(t):
    return F.when(t.rlike(r"^\[[0-9]+\]$"), F.regexp_extract(t, r"\[0*([0-9]+)\]", 1).cast("long")).otherwise(1)


def _text_forms(text, modifiers):
    """Regex and byte width of a text pattern with its ascii / wide / nocase / fullword modifiers."""
    # one byte per character; a character beyond ISO-8859-1 has a wide form only
    hexed = F.hex(F.encode(F.when(text.rlike(r"^[\x00-\xFF]*$"), text), "ISO-8859-1"))
    ascii_body = F.regexp_replace(hexed, "(..)", r"\\x$1")
    wide_body = F.regexp_replace(F.hex(F.encode(text, "UTF-16LE")), "(..)", r"\\x$1")
    nocase = F.array_contains(modifiers, "nocase")
    full = F.array_contains(modifiers, "fullword")
    wide = F.array_contains(modifiers, "wide")
    ascii_ = F.array_contains(modifiers, "ascii") | ~wide
    n = F.length(F.encode(text, "UTF-16LE")) / 2

    # The text comes first, so that a search skips most places by it alone and looks around it only where it occurs.
    def wrap(body, neighbour, size):
        body = F.when(nocase, F.concat(F.lit("(?i:"), body, F.lit(")"))).otherwise(body)
        before = F.concat(F.lit(f"(?<!{neighbour}{ANY_BYTE}{{"), size.cast("int").cast("string"), F.lit("})"))
        return F.when(full, F.concat(body, before, F.lit(f"(?!{neighbour})"))).otherwise(body)

    ascii_re = wrap(ascii_body, "[0-9A-Za-z]", n)
    wide_re = wrap(wide_body, "[0-9A-Za-z]\\x00", 2 * n)
    forms = F.concat_ws("|", F.when(ascii_, ascii_re), F.when(wide, wide_re))
    width = F.when(wide, 2 * n).otherwise(n).cast("long")
    # without any form the pattern occurs nowhere
    return F.when(forms == "", F.lit("(?!)")).otherwise(forms), width


def compile_patterns(patterns: DataFrame) -> DataFrame:
    """Add ``regex`` (Java regex over ISO-8859-1 text, no capture groups), ``width``, ``searchable`` and ``pattern_ok``.

    A pattern whose bytes are well formed can be searched for. It is only ok,
    and has a place at its anchor, if its bounds are well formed too.
    """
    tokens = F.split(F.trim(F.col("hex")), r"\s+")
    hex_ok = F.forall(tokens, lambda t: t.rlike(HEX_TOKEN))
    hex_regex = F.array_join(F.transform(tokens, _token_regex), "")
    hex_width = F.aggregate(F.transform(tokens, _token_width), F.lit(0).cast("long"), lambda a, b: a + b)
    text_regex, text_width = _text_forms(F.col("text"), F.coalesce(F.col("modifiers"), F.array().cast("array<string>")))
    one_source = F.col("hex").isNotNull() != F.col("text").isNotNull()
    bounds_ok = F.col("anchor").isNull() | (
        F.col("lo").isNotNull() & F.col("hi").isNotNull() & (F.col("lo") <= F.col("hi"))
    )
    anchor_ok = F.col("anchor").isNull() | F.col("anchor").rlike(r"^(entry|file|overlay|section:[0-9]+)$")
    text_ok = F.col("text").isNull() | (F.length("text") > 0)
    bytes_ok = one_source & text_ok & F.coalesce(F.when(F.col("hex").isNotNull(), hex_ok), F.lit(True))
    return (
        patterns.withColumn("searchable", F.coalesce(bytes_ok, F.lit(False)))
        .withColumn("pattern_ok", F.coalesce(F.col("searchable") & bounds_ok & anchor_ok, F.lit(False)))
        .withColumn("regex", F.when(F.col("searchable"), F.when(F.col("hex").isNotNull(), hex_regex).otherwise(text_regex)))
        .withColumn("width", F.when(F.col("searchable"), F.when(F.col("hex").isNotNull(), hex_width).otherwise(text_width)))
    )


def load_signature_catalog(rules: DataFrame, patterns: DataFrame) -> DataFrame:
    """One row per rule with its pattern count and validity.

    A rule is valid when it has patterns, all of them are well formed, and its
    condition names only its own pattern ids and rules of the same format and arch.
    """
    rules = rules.dropDuplicates(RULE_KEY)
    pats = compile_patterns(patterns.dropDuplicates(RULE_KEY + ["pattern_id"]))
    per_rule = pats.groupBy(*RULE_KEY).agg(
        F.count(F.lit(1)).alias("n_patterns"),
        F.bool_and("pattern_ok").alias("patterns_ok"),
        F.collect_set("pattern_id").alias("pattern_ids"),
    )
    cond = F.coalesce(F.col("condition"), F.lit(""))
    no_strings = F.regexp_replace(cond, r'"(?:[^"\\]|\\.)*"|(?<=matches )\s*/(?:[^/\\]|\\.)*/', " ")
    refs = F.regexp_extract_all(no_strings, F.lit(r"(\$\w*\*?)"), 1)
    words = F.regexp_extract_all(
        F.regexp_replace(no_strings, r"\$\w*\*?|0x[0-9A-Fa-f]+", " "), F.lit(r"\b([A-Za-z_]\w*)\b"), 1
    )
    names = F.array_except(words, F.array(*[F.lit(w) for w in CONDITION_WORDS]))
    base = rules.join(per_rule, RULE_KEY, "left").withColumn("refs", refs).withColumn("names", names)
    known = rules.select("format", "arch", F.col("rule").alias("_name")).distinct()
    missing_names = (
        base.select(*RULE_KEY, F.explode("names").alias("_name"))
        .join(known, ["format", "arch", "_name"], "left_anti")
        .select(*RULE_KEY)
        .distinct()
        .withColumn("_bad_name", F.lit(True))
    )
    ref_ok = F.forall(
        "refs",
        lambda r: F.when(
            r.endswith("*"),
            F.exists(F.coalesce("pattern_ids", F.array().cast("array<string>")), lambda p: p.startswith(F.regexp_replace(r, r"\*$", ""))),
        ).otherwise(
            (r == "$") | F.array_contains(F.coalesce("pattern_ids", F.array().cast("array<string>")), r)
        ),
    )
    valid = (
        F.coalesce(F.col("n_patterns"), F.lit(0)) > 0
    ) & F.coalesce(F.col("patterns_ok"), F.lit(False)) & ref_ok & F.col("_bad_name").isNull()
    return base.join(missing_names, RULE_KEY, "left").select(
        *RULE_KEY,
        "private",
        F.coalesce(F.col("n_patterns"), F.lit(0)).cast("long").alias("n_patterns"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
        "condition",
        "meta",
    )


# ---------------------------------------------------------------------------
# Compilation of the validated catalog into column expressions.

_TOKEN = re.compile(
    r"""\s+|(?P<str>"(?:[^"\\]|\\.)*")|(?P<re>/(?:[^/\\]|\\.)*/)|(?P<at>@\$\w*)|(?P<here>@)|(?P<pid>\$\w*\*?)|(?P<hex>0x[0-9A-Fa-f]+)|(?P<num>\d+)
    |(?P<id>[A-Za-z_]\w*)|(?P<op>==|!=|<=|>=|<|>|\(|\)|,|\+|-|\*|\\|%|:)""",
    re.X,
)


# The version string that a term compares, inside the term's SQL.
VERSION_VALUE = re.compile(r"try_element_at\(version, '(?:[^'\\]|\\.)*'\)")


class ConditionError(ValueError):
    """A rule condition that cannot be compiled."""


@dataclass
class Pattern:
    idx: int
    format: str
    arch: str
    kind: str
    rule: str
    pattern_id: str
    is_hex: bool
    regex: str
    width: int
    anchor: str | None
    lo: int | None
    hi: int | None
    lit: str | None = None
    lit_off: int = 0
    placed: bool = True


@dataclass
class Term:
    """One comparison or boolean atom of a condition, in order of appearance."""

    sql: str
    kinds: set
    value_sql: str | None = None


@dataclass
class Rule:
    idx: int
    format: str
    arch: str
    kind: str
    rule: str
    private: bool
    condition: str | None
    meta: dict
    patterns: list = field(default_factory=list)
    sql: str = "false"
    terms: list = field(default_factory=list)
    quantified: bool = False
    count_needed: str | None = None
    valid: bool = True


@dataclass
class CompiledCatalog:
    rules: list
    patterns: list
    u32_reads: dict = field(default_factory=dict)  # SQL of an offset -> feature column of the read there
    sample_columns: set = field(default_factory=set)
    first_patterns: set = field(default_factory=set)
    uses_imports: bool = False
    uses_resources: bool = False
    uses_version: bool = False

    def groups(self):
        """(format, arch) pairs present in the catalog."""
        return sorted({(r.format, r.arch) for r in self.rules})


def _sql_str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _literal(tok) -> object:
    kind, text = tok
    if kind == "str":
        return text[1:-1].encode("latin-1", "backslashreplace").decode("unicode_escape")
    if kind == "hex":
        return int(text, 16)
    if kind == "num":
        return int(text)
    raise ConditionError(f"literal expected, got {text!r}")


class _Translator:
    def __init__(self, catalog: CompiledCatalog, by_name: dict):
        self.catalog = catalog
        self.by_name = by_name
        self.stack: list = []

    def tokens(self, text: str):
        out, pos = [], 0
        while pos < len(text):
            m = _TOKEN.match(text, pos)
            if not m or m.end() == pos:
                raise ConditionError(f"cannot read condition at {text[pos:]!r}")
            pos = m.end()
            if m.lastgroup:
                out.append((m.lastgroup, m.group(m.lastgroup)))
        return out

    def pattern_set(self, rule: Rule, toks, i):
        """Pattern indexes named by 'them' or '($a, $b*)' starting at toks[i]; returns (ids, next i)."""
        kind, text = toks[i]
        if kind == "id" and text == "them":
            return [p.idx for p in rule.patterns], i + 1
        if text != "(":
            raise ConditionError("pattern set expected")
        ids, i = [], i + 1
        while toks[i][1] != ")":
            k, t = toks[i]
            if k == "pid":
                if t.endswith("*"):
                    ids += [p.idx for p in rule.patterns if p.pattern_id.startswith(t[:-1])]
                else:
                    ids.append(self.pid(rule, t))
            elif t != ",":
                raise ConditionError(f"bad pattern set item {t!r}")
            i += 1
        return sorted(set(ids)), i + 1

    def pid(self, rule: Rule, text: str) -> int:
        for p in rule.patterns:
            if p.pattern_id == text:
                return p.idx
        raise ConditionError(f"unknown pattern {text}")

    def argument(self, rule: Rule, toks, i):
        """The SQL between the parenthesis at toks[i] and its partner, the kinds of features in it, and the next i."""
        depth, j = 1, i + 1
        while depth:
            depth += {"(": 1, ")": -1}.get(toks[j][1], 0) if toks[j][0] == "op" else 0
            j += 1
        inner = self.units(rule, toks[i + 1 : j - 1])
        return " ".join(u[0] for u in inner), set().union(*[u[1] for u in inner]), j

    def read(self, offset: str, kinds: set) -> str:
        """The feature column of a 32-bit read at an offset given as SQL."""
        if not kinds <= OFFSET_KINDS:
            raise ConditionError(f"a read cannot depend on {', '.join(sorted(kinds - OFFSET_KINDS))}")
        return self.catalog.u32_reads.setdefault(offset, f"u32_{len(self.catalog.u32_reads)}")

    def for_patterns(self, rule: Rule, toks, i):
        """``for N of them : (..)`` from toks[i] on: at least N patterns satisfy the part in parentheses."""
        ids, j = self.pattern_set(rule, toks, i + 3)
        if toks[i + 2][1] != "of" or toks[j][1] != ":":
            raise ConditionError("'for N of them : (..)' expected")
        self.catalog.first_patterns.update(ids)
        sql, kinds, j = self.argument(rule, toks, j + 1)
        need = {"all": len(ids), "any": 1}.get(toks[i + 1][1]) or int(toks[i + 1][1])
        arr = f"array({','.join(map(str, ids))})"
        return (f"(size(filter({arr}, pattern -> coalesce({sql}, false))) >= {need})", kinds | {"first"}, False, False), j

    def units(self, rule: Rule, toks):
        """Group tokens into units: (sql, kinds, is_value, is_connective)."""
        units, i = [], 0
        while i < len(toks):
            kind, text = toks[i]
            nxt = toks[i + 1][1] if i + 1 < len(toks) else None
            if kind == "id" and text == "for":
                unit, i = self.for_patterns(rule, toks, i)
                units.append(unit)
                continue
            if text == "any" and nxt == "resource_name":
                self.catalog.uses_resources = True
                if toks[i + 2][1] != "matches" or toks[i + 3][0] != "re":
                    raise ConditionError("'any resource_name matches /regex/' expected")
                regex = toks[i + 3][1][1:-1].replace("\\/", "/")
                units.append((f"coalesce(exists(resources, r -> r.text rlike {_sql_str(regex)}), false)", {"resources"}, False, False))
                i += 4
                continue
            if (kind == "num" or text in ("all", "any")) and nxt == "of":
                ids, i = self.pattern_set(rule, toks, i + 2)
                arr = "array(" + ",".join(str(x) for x in ids) + ")" if ids else "array()"
                hit = f"size(array_intersect(hit_ids, {arr}))"
                need = {"all": str(len(ids)), "any": "1"}.get(text, text)
                units.append((f"({hit} >= {need})", {"patterns"}, False, False))
                rule.quantified = True
                rule.count_needed = need
                continue
            if kind == "id" and text == "contains" and units:
                prev = units.pop()
                needle = _sql_str(str(_literal(toks[i + 1])))
                units.append((f"(instr({prev[0]}, {needle}) > 0)", prev[1], False, False))
                i += 2
                continue
            if kind == "id" and text in ("resource_type", "resource_name") and nxt == "(":
                self.catalog.uses_resources = True
                index, _, i = self.argument(rule, toks, i + 1)
                numeric = i + 1 < len(toks) and toks[i][0] == "op" and toks[i + 1][0] in ("num", "hex")
                name = "text" if text == "resource_name" else "id" if numeric else "type"
                units.append((f"get(resources, try_cast({index} AS INT)).{name}", {"resources"}, True, False))
                continue
            if kind == "id" and text in ("section_offset", "section_size", "section_name") and nxt == "(":
                index, kinds, i = self.argument(rule, toks, i + 1)
                self.catalog.sample_columns.add(f"{text}s")
                units.append((f"get({text}s, try_cast({index} AS INT))", kinds | {"section"}, True, False))
                continue
            if kind == "id" and text == "uint32" and nxt == "(":
                offset, kinds, i = self.argument(rule, toks, i + 1)
                units.append((self.read(offset, kinds), {"integer"}, True, False))
                continue
            if kind == "id" and text in ("any_resource_name", "version_info") and nxt == "(":
                arg = _literal(toks[i + 2])
                i += 4
                if text == "version_info":
                    self.catalog.uses_version = True
                    units.append((f"try_element_at(version, {_sql_str(str(arg))})", {"version"}, True, False))
                    continue
                self.catalog.uses_resources = True
                units.append((f"coalesce(exists(resources, r -> r.name rlike {_sql_str(str(arg))}), false)", {"resources"}, False, False))
                continue
            if kind == "id" and text == "section_index" and nxt == "(":
                name = _sql_str(str(_literal(toks[i + 2])))
                units.append((f"(nullif(array_position(section_names, {name}), 0) - 1)", {"section"}, True, False))
                i += 4
                continue
            if kind == "id" and text == "imports" and nxt == "(":
                j, args = i + 2, []
                while toks[j][1] != ")":
                    if toks[j][1] != ",":
                        args.append(_literal(toks[j]))
                    j += 1
                i = j + 1
                dll, fn = str(args[0]).lower(), args[1]
                if isinstance(fn, int):
                    sql = f"coalesce(array_contains(imp_ords, {_sql_str(dll + '#' + str(fn))}), false)"
                else:
                    sql = f"coalesce(array_contains(imp_names, {_sql_str(dll + '|' + fn.lower())}), false)"
                self.catalog.uses_imports = True
                units.append((sql, {"imports"}, False, False))
                continue
            i += 1
            if kind == "pid":
                units.append((f"array_contains(hit_ids, {self.pid(rule, text)})", {"patterns"}, False, False))
            elif kind == "at":
                idx = self.pid(rule, text[1:])
                self.catalog.first_patterns.add(idx)
                units.append((f"try_element_at(first_map, {idx})", {"first"}, True, False))
            elif kind == "here":
                units.append(("try_element_at(first_map, pattern)", {"first"}, True, False))
            elif kind in ("hex", "num"):
                units.append((str(_literal((kind, text))), set(), True, False))
            elif kind == "str":
                units.append((_sql_str(_literal((kind, text))), set(), True, False))
            elif kind == "op":
                sql = {"==": "=", "!=": "<>", "\\": "div"}.get(text, text)
                units.append((sql, set(), False, text in ("(", ")")))
            elif text in ("and", "or", "not"):
                units.append((text.upper(), set(), False, True))
            elif text in ("true", "false"):
                units.append((text, set(), False, False))
            elif text == "filesize":
                units.append(("length", {"integer"}, True, False))
            elif text in ("overlay_size", "overlay_offset"):
                units.append((text, {"overlay"}, True, False))
            elif text in ("is_32bit", "is_64bit"):
                self.catalog.sample_columns.add("optional_magic")
                units.append((f"(optional_magic = {0x10B if text == 'is_32bit' else 0x20B})", {"section"}, False, False))
            elif text == "section_count":
                units.append(("section_count", {"section"}, True, False))
            elif text == "is_dll":
                units.append(("is_dll", {"section"}, False, False))
            elif text == "resource_count":
                self.catalog.uses_resources = True
                units.append(("CASE WHEN format = 'pe' THEN coalesce(size(resources), 0) END", {"resources"}, True, False))
            elif text == "entry_point":
                units.append(("entry_offset", {"entry"}, True, False))
            else:
                units.append((f"({self.rule_sql(rule, text)})", {"rule"}, False, False))
        return units

    def rule_sql(self, rule: Rule, name: str) -> str:
        target = self.by_name.get((rule.format, rule.arch, name))
        if target is None:
            raise ConditionError(f"unknown rule {name}")
        if target.idx in self.stack:
            raise ConditionError(f"rule {name} refers to itself")
        self.stack.append(target.idx)
        try:
            sql, _ = self.translate(target)
        finally:
            self.stack.pop()
        return sql

    def translate(self, rule: Rule):
        if rule.condition is None or not rule.condition.strip():
            ids = ",".join(str(p.idx) for p in rule.patterns)
            rule.quantified = True
            rule.count_needed = "1"
            return f"(size(array_intersect(hit_ids, array({ids}))) >= 1)", []
        units = self.units(rule, self.tokens(rule.condition))
        terms, current = [], []

        def close():
            if current:
                sql = " ".join(u[0] for u in current)
                kinds = set().union(*[u[1] for u in current])
                read = VERSION_VALUE.search(sql)
                value = next((u[0] for u in current if u[2] and u[1] & {"integer", "overlay"}), read and read[0])
                terms.append(Term(sql, kinds, value))
                current.clear()

        for u in units:
            if u[3]:
                close()
            else:
                current.append(u)
        close()
        sql = " ".join(u[0] for u in units)
        return sql, terms


def literal_run(hex_pattern: str | None) -> tuple[str | None, int]:
    """Longest run of literal bytes of a hex pattern, as ISO-8859-1 text, and its byte offset.

    Every occurrence of the pattern contains this run at that offset, so a
    cheap substring test can rule a window out before the regex runs.
    """
    if not hex_pattern:
        return None, 0
    best, best_off, run, run_off, off = "", 0, "", 0, 0
    for tok in hex_pattern.split():
        if re.fullmatch(r"[0-9A-Fa-f]{2}", tok):
            if not run:
                run_off = off
            run += chr(int(tok, 16))
            if len(run) > len(best):
                best, best_off = run, run_off
            off += 1
            continue
        run = ""
        m = re.fullmatch(r"\[0*([0-9]+)\]", tok)
        off += int(m.group(1)) if m else 1
    return (best or None), best_off


def compile_catalog(catalog: DataFrame, patterns: DataFrame) -> CompiledCatalog:
    """Compile the catalog of :func:`load_signature_catalog`.

    Every well-formed pattern gets an integer id; the conditions of valid rules
    become Spark SQL predicates over the per-sample features. Invalid rules,
    and those whose condition cannot be translated, stay and never hold. The
    catalog is code, not data: it is read once on the Spark driver, the way a
    signature engine loads its rule files.
    """
    pats = compile_patterns(patterns.dropDuplicates(RULE_KEY + ["pattern_id"])).filter("searchable")
    pat_rows = pats.select(*RULE_KEY, "pattern_id", "hex", "regex", "width", "anchor", "lo", "hi", "pattern_ok").orderBy(
        *RULE_KEY, "pattern_id"
    ).collect()
    rule_rows = catalog.orderBy(*RULE_KEY).collect()
    compiled = CompiledCatalog(rules=[], patterns=[])
    by_key = {}
    for i, r in enumerate(rule_rows):
        rule = Rule(i, r.format, r.arch, r.kind, r.rule, bool(r.private), r.condition, dict(r.meta or {}), valid=r.valid)
        compiled.rules.append(rule)
        by_key[(r.format, r.arch, r.kind, r.rule)] = rule
    for i, p in enumerate(pat_rows):
        lit, lit_off = literal_run(p.hex)
        pat = Pattern(i, p.format, p.arch, p.kind, p.rule, p.pattern_id, p.hex is not None, p.regex, int(p.width),
                      p.anchor, p.lo, p.hi, lit, lit_off, p.pattern_ok)
        compiled.patterns.append(pat)
        owner = by_key.get((p.format, p.arch, p.kind, p.rule))
        if owner is not None:
            owner.patterns.append(pat)
    by_name = {}
    for rule in compiled.rules:
        if rule.valid:
            by_name.setdefault((rule.format, rule.arch, rule.rule), rule)
    translator = _Translator(compiled, by_name)
    for rule in filter(lambda r: r.valid, compiled.rules):
        try:
            rule.sql, rule.terms = translator.translate(rule)
        except (ConditionError, IndexError, ValueError) as error:
            rule.valid = False
            LOG.warning("rule %s/%s/%s/%s never holds: %s", rule.format, rule.arch, rule.kind, rule.rule, error)
    return compiled
