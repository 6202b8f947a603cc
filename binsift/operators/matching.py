"""Signature matching: patterns and rule conditions evaluated as joins.

The compiled catalog is data. Its anchored patterns form a small table that
is broadcast (after a size check) and joined to *probes* of the samples: one
probe per anchor that the sample's (format, arch) uses, holding only a short
window of bytes around the anchor. Patterns that may occur anywhere are
gathered per (format, arch) into one broadcast array, run by a higher-order
function over the sample's single text. Every regex is guarded by a cheap
test for the pattern's longest literal byte run, so most pairs never reach
the regex engine. Content never enters a shuffle: probes are cut in the scan
stage, and only narrow match rows are aggregated by path.

Rule conditions are Spark SQL predicates over per-sample features (pattern
hits, first offsets, header fields, imports). Samples are joined to the
broadcast rule table on (format, arch), and one CASE over the rule id picks the
condition of each row, so the plan grows with the number of rules, not with
the number of rules times the number of samples.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql import types as T

from ..functions.binary import clamped_slice, latin1, u16le, u32le
from .catalog import CompiledCatalog, Pattern, Rule

# Padding put before a window; the hex and text regexes never match it.
PAD = "Ā"
# Bytes of context kept on each side of a window, for fullword tests of wide text.
CONTEXT = 2
# Upper bound on the bytes of catalog tables sent to every task.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024

META_FIELDS = [
    ("name", "string"), ("version", "string"), ("extra", "string"), ("language", "string"),
    ("bytecode", "boolean"), ("start", "bigint"), ("absoluteStart", "bigint"), ("strength", "string"),
    ("comment", "string"), ("author", "string"),
]
RECORD_TYPE = (
    "struct<type:string,rule:string,name:string,version:string,extra:string,language:string,"
    "bytecode:boolean,start:bigint,absoluteStart:bigint,strength:string,comment:string,author:string>"
)
YARA_TYPE = f"array<{RECORD_TYPE}>"

PATTERN_SCHEMA = (
    "pidx int, format string, arch string, kind string, rule string, pattern_id string, is_hex boolean, "
    "anchor string, lo bigint, hi bigint, width bigint, lit string, lit_off int, probe string, mode string, sre string"
)


# ---------------------------------------------------------------------------
# Catalog tables


def _broadcast_if_small(df: DataFrame, approx_bytes: int) -> DataFrame:
    """A hint to send the table to every task; above the bound Spark chooses the join."""
    return F.broadcast(df) if approx_bytes <= MAX_BROADCAST_BYTES else df


def _search_regex(p: Pattern, mode: str) -> str:
    """The regex that finds the pattern; outside a group, Java skips ahead in search of a plain text."""
    if mode == "anchored" and p.anchor is not None:
        span = int(p.hi) - int(p.lo)
        return f"(?s)^(.{{{CONTEXT}}}.{{0,{span}}}?)(?:{p.regex})"
    if mode == "all":
        return f"(?s)(?=(?:{p.regex}))"
    return f"(?s){p.regex}"


def pattern_frame(spark: SparkSession, compiled: CompiledCatalog, modes=("anchored",), patterns=None) -> DataFrame:
    """The compiled patterns as a broadcast table, one row per pattern and search mode.

    modes: "anchored" (smallest start under the pattern's own anchor; NULL
    anchor means anywhere), "first" (first occurrence anywhere, for ``@$x``
    terms), "all" (every occurrence anywhere).
    """
    rows, size = [], 0
    pats = compiled.patterns if patterns is None else patterns
    for mode in modes:
        for p in pats:
            if mode == "anchored" and not p.placed:
                continue
            if mode == "first" and patterns is None and p.idx not in compiled.first_patterns:
                continue
            probe = p.anchor if mode == "anchored" else None
            sre = _search_regex(p, mode)
            size += len(sre) + 200
            rows.append((p.idx, p.format, p.arch, p.kind, p.rule, p.pattern_id, p.is_hex, p.anchor, p.lo, p.hi,
                         p.width, p.lit, p.lit_off, probe, mode, sre))
    df = spark.createDataFrame(rows, PATTERN_SCHEMA)
    return _broadcast_if_small(df, size)


def _anchor_bounds(patterns, modes) -> dict:
    """(format, arch) -> {probe anchor: (min lo, max end)}; probe None is the whole content."""
    out: dict = {}
    for mode in modes:
        for p in patterns:
            if mode == "anchored" and not p.placed:
                continue
            probe = p.anchor if mode == "anchored" else None
            group = out.setdefault((p.format, p.arch), {})
            if probe is None:
                group[None] = None
                continue
            lo, end = int(p.lo), int(p.hi) + int(p.width)
            cur = group.get(probe)
            group[probe] = (lo, end) if cur is None else (min(cur[0], lo), max(cur[1], end))
    return out


def anchor_base(anchor: str) -> Column:
    """File offset of an anchor for the sample; NULL when it is undefined."""
    if anchor == "entry":
        return F.col("entry_offset")
    if anchor == "file":
        return F.lit(0).cast("long")
    if anchor == "overlay":
        return F.when(F.col("overlay_size") > 0, F.col("overlay_offset"))
    if anchor.startswith("section:"):
        return F.get(F.col("section_offsets"), int(anchor.split(":", 1)[1])).cast("long")
    return F.lit(None).cast("long")


PROBE_TYPE = "array<struct<probe:string,base:bigint,wstart:bigint,wtext:string>>"


def _probe(anchor: str | None, bounds) -> Column:
    content, length = F.col("content"), F.col("length")
    if anchor is None:
        return F.struct(
            F.lit(None).cast("string").alias("probe"), F.lit(0).cast("long").alias("base"),
            F.lit(0).cast("long").alias("wstart"), latin1(content).alias("wtext"),
        )
    lo, end = bounds
    base = anchor_base(anchor)
    wstart = F.greatest(base + lo - CONTEXT, F.lit(0).cast("long"))
    wend = base + end + CONTEXT
    ok = base.isNotNull() & (base + lo <= length)
    wtext = F.when(ok, F.decode(clamped_slice(content, wstart, F.least(wend - wstart, F.lit(2**31 - 1)), length), "ISO-8859-1"))
    return F.struct(F.lit(anchor).alias("probe"), base.alias("base"), wstart.alias("wstart"), wtext.alias("wtext"))


def probes_column(patterns, modes, whole_text: bool = True) -> Column:
    """Per sample: the probes its (format, arch) needs, as an array (one CASE branch per group).

    ``whole_text=False`` leaves out the probe holding the whole content.
    """
    expr = None
    for (fmt, arch), group in sorted(_anchor_bounds(patterns, modes).items()):
        items = [(a, b) for a, b in group.items() if whole_text or a is not None]
        if not items:
            continue
        arr = F.array(*[_probe(a, b) for a, b in sorted(items, key=lambda kv: (kv[0] is not None, kv[0] or ""))])
        cond = (F.col("format") == fmt) & (F.col("arch") == arch)
        expr = F.when(cond, arr) if expr is None else expr.when(cond, arr)
    empty = F.array().cast(PROBE_TYPE)
    return empty if expr is None else expr.otherwise(empty)


# ---------------------------------------------------------------------------
# Samples, probes and pattern matches


SECTION_ARRAYS = {"section_offsets": "raw_offset", "section_names": "name", "section_sizes": "raw_size"}


def prepare_samples(samples: DataFrame) -> DataFrame:
    """Structure columns (sections, entry point, overlay) and section arrays used by conditions."""
    from .structure import with_structure

    df = with_structure(samples)
    columns = {name: F.col(f"sections.{field}") for name, field in SECTION_ARRAYS.items()}
    magic = F.when(F.col("format") == "pe", u16le(F.col("content"), F.col("pe_e") + 24, F.col("length")))
    return df.withColumns(columns | {"optional_magic": magic})


PATTERN_FIELDS = ["pidx", "kind", "rule", "pattern_id", "is_hex", "anchor", "lo", "hi", "width", "lit", "lit_off",
                  "probe", "mode", "sre"]


def text_pattern_sets(frame: DataFrame) -> DataFrame:
    """Per (format, arch): the patterns searched in the whole content, as one array (broadcast).

    A sample meets its group's set once, and a higher-order function runs
    each pattern over the one copy of its text, so the content is not copied
    once per pattern as a row-per-pair join would do.
    """
    sets = frame.filter(F.col("probe").isNull()).groupBy("format", "arch").agg(
        F.collect_list(F.struct(*PATTERN_FIELDS)).alias("pats")
    )
    return F.broadcast(sets)


def _text_start(p: Column) -> Column:
    text = F.col("_text")
    found = p["lit"].isNull() | (F.call_function("instr", text, p["lit"]) > 0)
    pos = F.call_function("regexp_instr", text, p["sre"], F.lit(0))
    return F.when(found & (pos > 0), (pos - 1).cast("long"))


def probe_rows(samples: DataFrame, compiled: CompiledCatalog, modes=("anchored",), patterns=None,
               keep: list | None = None) -> DataFrame:
    """One row per sample and catalog pattern of its (format, arch) with ``s``, the match start or NULL.

    ``samples`` are prepared samples (see :func:`prepare_samples`); ``keep``
    lists sample columns carried to every row (content is never carried).
    Anchored patterns are joined to their anchor windows; patterns searched
    in the whole content run as one array over the sample's text. Both come
    from one projection of each sample and one generator, so the content is
    read once however the scan is partitioned.
    """
    spark = samples.sparkSession
    pats = compiled.patterns if patterns is None else patterns
    keep = keep or []
    frame = pattern_frame(spark, compiled, modes, patterns)
    base_cols = ["path", "format", "arch", "length"] + [k for k in keep if k not in ("path", "format", "arch", "length")]
    out_cols = base_cols + PATTERN_FIELDS + ["s"]
    # The window probes and the text are computed below the join to the text
    # pattern sets, so the text is decoded once per sample, not once per pattern.
    staged = samples.select(
        *base_cols, probes_column(pats, modes, whole_text=False).alias("_pr"), latin1(F.col("content")).alias("_text")
    ).join(text_pattern_sets(frame), ["format", "arch"], "left")
    probe_type = staged.schema["_pr"].dataType.elementType
    whole_type = T.StructType(staged.schema["pats"].dataType.elementType.fields + [T.StructField("s", T.LongType())])
    from_windows = F.transform(
        "_pr", lambda pr: F.struct(*[pr[f.name].alias(f.name) for f in probe_type.fields], F.lit(None).cast(whole_type).alias("w"))
    )
    from_text = F.transform(
        F.coalesce(F.col("pats"), F.array().cast(T.ArrayType(staged.schema["pats"].dataType.elementType))),
        lambda p: F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in probe_type.fields],
                           p.withField("s", _text_start(p)).alias("w")),
    )
    units = staged.select(*base_cols, F.explode_outer(F.concat(from_windows, from_text)).alias("u")).select(
        *base_cols, "u.probe", "u.base", "u.wstart", "u.wtext", "u.w"
    )
    anchored = frame.filter(F.col("probe").isNotNull()).withColumnRenamed("format", "_f").withColumnRenamed(
        "arch", "_a").withColumnRenamed("probe", "_probe")
    joined = units.join(
        anchored,
        (F.col("format") == F.col("_f")) & (F.col("arch") == F.col("_a")) & (F.col("probe") == F.col("_probe")),
        "left",
    ).withColumn("s", _match_start()).drop("probe").withColumnRenamed("_probe", "probe")
    in_text = F.col("w").isNotNull()
    return joined.select(
        *base_cols,
        *[F.when(in_text, F.col("w")[f]).otherwise(F.col(f)).alias(f) for f in PATTERN_FIELDS],
        F.when(in_text, F.col("w")["s"]).otherwise(F.col("s")).alias("s"),
    ).select(*out_cols)


def _match_start() -> Column:
    wtext, lit = F.col("wtext"), F.col("lit")
    span = F.col("hi") - F.col("lo")
    rel = F.col("base") + F.col("lo") - F.col("wstart")
    c = F.least(rel, F.lit(CONTEXT))
    piece = F.concat(
        F.repeat(F.lit(PAD), (F.lit(CONTEXT) - c).cast("int")),
        F.substring(wtext, (rel - c + 1).cast("int"), (c + span + F.col("width") + CONTEXT).cast("int")),
    )
    fixed = span == 0
    lit_in_piece = lit.isNull() | F.when(
        fixed, F.substring(piece, (F.col("lit_off") + CONTEXT + 1).cast("int"), F.length(lit)) == lit
    ).otherwise(F.instr(piece, lit) > 0)
    prefix = F.call_function("regexp_extract", piece, F.col("sre"), F.lit(1))
    anchored = F.when(
        F.col("probe").isNotNull() & wtext.isNotNull() & (rel >= 0) & lit_in_piece & (F.length(prefix) >= CONTEXT),
        F.col("base") + F.col("lo") + F.length(prefix) - CONTEXT,
    )
    return F.when(F.col("pidx").isNotNull(), anchored.cast("long"))


def match_rows(samples: DataFrame, compiled: CompiledCatalog, mode: str = "anchored", patterns=None) -> DataFrame:
    """Matching (sample, pattern) pairs: path, kind, rule, pattern_id, anchor, lo, hi, is_hex, start."""
    rows = probe_rows(samples, compiled, (mode,), patterns)
    return rows.filter(F.col("s").isNotNull()).select(
        "path", "kind", "rule", "pattern_id", "anchor", "lo", "hi", "is_hex", F.col("s").alias("start")
    )


def all_occurrences(samples: DataFrame, compiled: CompiledCatalog, patterns) -> DataFrame:
    """Every start of every pattern in ``patterns``: path, kind, rule, pattern_id, start.

    The text is split before each (overlapping) occurrence with a zero-width
    lookahead; the piece lengths are summed in order to give the starts. All
    patterns of a sample's group run as one array over its single text.
    """
    spark = samples.sparkSession
    frame = pattern_frame(spark, compiled, ("all",), patterns)
    text = samples.select("path", "format", "arch", F.concat(F.lit(PAD), latin1(F.col("content"))).alias("_text")).join(
        text_pattern_sets(frame), ["format", "arch"]
    )

    def pieces(p: Column) -> Column:
        found = p["lit"].isNull() | (F.call_function("instr", F.col("_text"), p["lit"]) > 0)
        parts = F.when(found, F.call_function("split", F.col("_text"), p["sre"], F.lit(-1)))
        return F.struct(
            p["kind"].alias("kind"), p["rule"].alias("rule"), p["pattern_id"].alias("pattern_id"),
            F.transform(parts, lambda x: F.length(x).cast("long")).alias("lens"),
        )

    keys = ["path", "kind", "rule", "pattern_id"]
    split = text.select("path", F.inline(F.transform("pats", pieces))).filter(F.size("lens") > 1)
    rows = split.select(*keys, F.size("lens").alias("n"), F.posexplode("lens").alias("i", "piece"))
    w = Window.partitionBy(*keys).orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.withColumn("start", F.sum("piece").over(w) - 1)
        .filter(F.col("i") < F.col("n") - 1)
        .select(*keys, "start")
    )


# ---------------------------------------------------------------------------
# Per-sample features and rule evaluation


def imports_features(import_entries: DataFrame, ordinal_names: DataFrame) -> DataFrame:
    """Per path: lower-case ``dll|name`` and ``dll#ordinal`` sets used by import conditions."""
    from .imports import resolve_ordinals

    resolved = resolve_ordinals(import_entries, ordinal_names, keep_ordinal=True)
    dll = F.lower("dll")
    return resolved.groupBy("path").agg(
        F.collect_set(F.when(F.col("name").isNotNull(), F.concat(dll, F.lit("|"), F.lower("name")))).alias("imp_names"),
        F.collect_set(F.when(F.col("ordinal").isNotNull(), F.concat(dll, F.lit("#"), F.col("ordinal").cast("string")))).alias(
            "imp_ords"
        ),
    )


# type and name as text, the numeric type, and the name if it is a text.
RESOURCE_FIELDS = {"type": "string", "name": "string", "id": "bigint", "text": "string"}


def directory_features(samples: DataFrame, compiled: CompiledCatalog) -> DataFrame:
    """Per PE path: ``resources`` (RESOURCE_FIELDS in directory order) and ``version`` (version strings).

    Read from the bytes only when the catalog's conditions use them.
    """
    from .pe_directories import resource_details, version_strings

    pe = samples.filter(F.col("format") == "pe")
    out = pe.select("path")
    if compiled.uses_resources:
        res = resource_details(pe).groupBy("path").agg(
            F.array_sort(F.collect_list(F.struct("index", *RESOURCE_FIELDS))).alias("_r")
        )
        res = res.select("path", F.transform("_r", lambda r: F.struct(*(r[f].alias(f) for f in RESOURCE_FIELDS))).alias("resources"))
        out = out.join(res, "path", "left")
    if compiled.uses_version:
        out = out.join(version_strings(pe).withColumnRenamed("strings", "version"), "path", "left")
    return out


FEATURE_COLUMNS = ["format", "arch", "length", "section_count", "section_offsets", "section_names", "is_dll",
                   "overlay_offset", "overlay_size", "entry_offset"]


def sample_features(
    samples: DataFrame,
    compiled: CompiledCatalog,
    import_entries: DataFrame | None = None,
    ordinal_names: DataFrame | None = None,
    keep: tuple = (),
    computed: dict | None = None,
    patterns: list | None = None,
) -> DataFrame:
    """Every feature a rule condition reads, one row per accepted sample, content dropped.

    Columns: path, format, arch, length, hit_ids (patterns that match under
    their anchor), first_map (pattern id -> first offset, for ``@$x``),
    the 32-bit reads, section fields, overlay, entry_offset, imp_names, imp_ords and
    ``keep``. One shuffle of one narrow row per sample (the probe rows of a
    sample are combined map-side). ``computed`` names further columns, computed
    from the content and structure of each sample while they are at hand.
    ``patterns`` are those to search for (all by default).
    """
    df = prepare_samples(samples).withColumns(computed or {})
    keep = tuple(keep) + tuple(computed or ())
    for offset, name in compiled.u32_reads.items():  # an offset may name the reads before it
        df = df.withColumn(name, u32le(F.col("content"), F.expr(f"CAST({offset} AS BIGINT)"), F.col("length")))
    carried = FEATURE_COLUMNS + sorted(compiled.sample_columns - set(FEATURE_COLUMNS)) + list(compiled.u32_reads.values())
    carried += [k for k in keep if k not in carried and k != "path"]
    modes = ("anchored", "first") if compiled.first_patterns else ("anchored",)
    rows = probe_rows(df, compiled, modes, patterns, keep=carried)
    hit = F.when((F.col("mode") == "anchored") & F.col("s").isNotNull(), F.col("pidx"))
    first = F.when((F.col("mode") == "first") & F.col("s").isNotNull(), F.struct(F.col("pidx").alias("k"), F.col("s").alias("v")))
    feats = rows.groupBy("path").agg(
        *[F.first(c).alias(c) for c in carried],
        F.collect_set(hit).alias("hit_ids"),
        F.map_from_entries(F.collect_list(first)).alias("first_map"),
    )
    if compiled.uses_resources or compiled.uses_version:
        feats = feats.join(directory_features(df, compiled), "path", "left")
    for name, typ in (("resources", f"array<struct<{','.join(f'{n}:{t}' for n, t in RESOURCE_FIELDS.items())}>>"), ("version", "map<string,string>")):
        if name not in feats.columns:
            feats = feats.withColumn(name, F.lit(None).cast(typ))
    if compiled.uses_imports and import_entries is not None:
        feats = feats.join(imports_features(import_entries, ordinal_names), "path", "left")
    else:
        feats = feats.withColumn("imp_names", F.lit(None).cast("array<string>")).withColumn(
            "imp_ords", F.lit(None).cast("array<string>")
        )
    return feats


def _meta_value(rule: Rule, key: str, typ: str):
    raw = rule.meta.get(key)
    if raw is None:
        return None
    if typ == "boolean":
        return {"true": True, "false": False}.get(raw)
    if typ == "bigint":
        return int(raw) if re.fullmatch(r"[+-]?\d+", raw.strip()) else None
    return raw


QUANTIFIED = re.compile(r"^\s*(all|any|\d+)\s+of\s+them\s*$")

RULE_SCHEMA = (
    f"ridx int, format string, arch string, kind string, rule string, private boolean, pids array<int>, "
    f"quantified boolean, need int, record {RECORD_TYPE}"
)


def rule_frame(spark: SparkSession, compiled: CompiledCatalog) -> DataFrame:
    """The compiled rules as a broadcast table: id, key, pattern ids, quantifier and match record."""
    rows, size = [], 0
    for r in compiled.rules:
        m = QUANTIFIED.match(r.condition) if r.condition else None
        quantified = r.condition is None or m is not None
        need = None
        if quantified:
            word = m.group(1) if m else "any"
            need = len(r.patterns) if word == "all" else 1 if word == "any" else int(word)
        if not r.valid:
            need = None
        record = (r.kind, r.rule, *[_meta_value(r, k, t) for k, t in META_FIELDS])
        size += 300 + sum(len(str(v)) for v in record if v is not None)
        rows.append((r.idx, r.format, r.arch, r.kind, r.rule, r.private, [p.idx for p in r.patterns], quantified, need, record))
    return _broadcast_if_small(spark.createDataFrame(rows, RULE_SCHEMA), size)


def _case(key: str, branches: list[tuple[int, str]], default: str = "NULL") -> Column:
    if not branches:
        return F.expr(default)
    body = " ".join(f"WHEN {i} THEN ({sql})" for i, sql in branches)
    return F.expr(f"CASE {key} {body} ELSE {default} END")


def holds_column(compiled: CompiledCatalog) -> Column:
    """The truth of the row's rule condition (``ridx`` selects it); undefined operands give false."""
    return F.coalesce(_case("ridx", [(r.idx, r.sql) for r in compiled.rules]), F.lit(False))


def rule_rows(features: DataFrame, compiled: CompiledCatalog) -> DataFrame:
    """One row per sample and rule of its (format, arch): features plus rule columns and ``holds``."""
    rules = rule_frame(features.sparkSession, compiled)
    joined = features.join(rules, ["format", "arch"])
    return joined.withColumn("holds", holds_column(compiled))


def with_yara(features: DataFrame, compiled: CompiledCatalog, keep=()) -> DataFrame:
    """Per sample: ``yara``, the match records of its non-private rules that hold, sorted; NULL when none.

    The rule join is a broadcast (left) join, so it keeps the path
    partitioning of the features and the regrouping by path needs no further
    shuffle; samples without rules of their (format, arch) keep one row.
    """
    rules = rule_frame(features.sparkSession, compiled)
    rows = features.join(rules, ["format", "arch"], "left").withColumn("holds", holds_column(compiled))
    rec = F.when(F.col("holds") & ~F.col("private"), F.col("record"))
    cols = [c for c in features.columns if c != "path"]
    out = rows.groupBy("path").agg(*[F.first(c).alias(c) for c in cols], F.array_sort(F.collect_list(rec)).alias("_yara"))
    return out.withColumn("yara", F.when(F.size("_yara") > 0, F.col("_yara")).cast(YARA_TYPE)).drop("_yara")


TERM_SCHEMA = "tidx int, format string, arch string, kind string, rule string, term_kind string, term int"


def term_patterns(compiled: CompiledCatalog, kind: str) -> list | None:
    """The patterns whose matches the terms of ``kind`` read: none, or all (None) if a term names matches at all."""
    terms = [t for rule in compiled.rules for t in rule.terms if kind in t.kinds]
    reads = any(name in f"{t.sql} {t.value_sql}" for t in terms for name in ("hit_ids", "first_map"))
    return None if reads else []


def term_rows(features: DataFrame, compiled: CompiledCatalog, kind: str, with_value: bool, value_type: str = "long") -> DataFrame:
    """One row per sample, rule and condition term of ``kind`` (integer, section, overlay, imports)."""
    rows, holds, values = [], [], []
    for rule in compiled.rules:
        n = 0
        for term in rule.terms:
            if kind in term.kinds:
                t = len(rows)
                rows.append((t, rule.format, rule.arch, rule.kind, rule.rule, kind, n))
                holds.append((t, term.sql))
                values.append((t, term.value_sql or "NULL"))
                n += 1
    spark = features.sparkSession
    frame = _broadcast_if_small(spark.createDataFrame(rows, TERM_SCHEMA), 200 * len(rows))
    out = features.join(frame, ["format", "arch"])
    out = out.withColumn("value", _case("tidx", values).cast(value_type)).withColumn(
        "holds", F.coalesce(_case("tidx", holds), F.lit(False))
    )
    cols = ["path", "kind", "rule", "term"] + (["value"] if with_value else []) + ["holds"]
    return out.select(*cols)


def quantified_rows(features: DataFrame, compiled: CompiledCatalog) -> DataFrame:
    """Rules whose condition counts their patterns: matched count and whether the count holds."""
    rules = rule_frame(features.sparkSession, compiled).filter("quantified")
    out = features.join(rules, ["format", "arch"])
    matched = F.size(F.array_intersect(F.col("hit_ids"), F.col("pids")))
    return out.select("path", "kind", "rule", matched.alias("matched"), F.coalesce(matched >= F.col("need"), F.lit(False)).alias("holds"))
