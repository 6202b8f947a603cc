"""End-to-end triage jobs over a corpus and its side tables.

``TriageInputs`` names the tables of one deployment. Every job is a lazy plan
from those tables; the signature catalog is compiled once per job. The only
exchanges in the corpus path are joins and aggregations of narrow rows
(imports by path, detector reports and digests by identity); content stays in
the scan stage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import LABEL_COLUMNS, MERGED_COLUMNS, REPORT_COLUMNS, report_category, safe_name
from ..operators import catalog as K
from ..operators import classify as C
from ..operators import detectors as D
from ..operators import imports as I
from ..operators import matching as M
from ..operators import report as R
from ..sources.tables import binaries as binaries_table
from ..sources.tables import read_table

REACHABLE = [("pe", "x86"), ("pe", "x64"), ("elf", "x86"), ("elf", "x64")]
RESULT_TYPE = (
    "struct<path:string,sha256:string,magic:string,format:string,arch:string,"
    f"die:{D.DIE_TYPE},yara:{M.YARA_TYPE},"
    "hashes:struct<ssdeep:string,tlsh:string,sdhash:string,imphash:string,impfuzzy:string>>"
)


@dataclass
class TriageInputs:
    binaries: DataFrame
    rules: DataFrame
    patterns: DataFrame
    detector_reports: DataFrame
    digests: DataFrame
    import_entries: DataFrame
    ordinal_names: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "TriageInputs":
        t = lambda name: read_table(spark, folder, name)
        return cls(
            binaries_table(spark, folder), t("signature_rules"), t("signature_patterns"), t("detector_reports"), t("digests"),
            t("import_entries"), t("ordinal_names"),
        )

    def with_binaries(self, binaries: DataFrame) -> "TriageInputs":
        return TriageInputs(binaries, self.rules, self.patterns, self.detector_reports, self.digests,
                            self.import_entries, self.ordinal_names)


_COMPILED: dict = {}


def compiled_catalog(inputs: TriageInputs) -> K.CompiledCatalog:
    """The compiled catalog of the inputs, compiled once per session and catalog plan.

    The key is the plan of the catalog tables (their paths), not their bytes:
    a long-running session reloads a catalog rewritten in place only after a
    restart.
    """
    spark = inputs.rules.sparkSession
    key = (spark.sparkContext.applicationId, inputs.rules.semanticHash(), inputs.patterns.semanticHash())
    if key not in _COMPILED:
        _COMPILED[key] = K.compile_catalog(K.load_signature_catalog(inputs.rules, inputs.patterns), inputs.patterns)
    return _COMPILED[key]


def accepted(inputs: TriageInputs) -> DataFrame:
    """Accepted samples with their identity."""
    return C.with_identity(C.accepted_samples(inputs.binaries))


def features(inputs: TriageInputs, compiled: K.CompiledCatalog, keep=("sha256", "magic", "family"), computed=None, patterns=None) -> DataFrame:
    samples = accepted(inputs)
    keep = tuple(k for k in keep if k in samples.columns)
    return M.sample_features(samples, compiled, inputs.import_entries, inputs.ordinal_names, keep=keep, computed=computed, patterns=patterns)


def scan_rows(inputs: TriageInputs, compiled: K.CompiledCatalog, keep=()) -> DataFrame:
    """One row per accepted sample and rule of its format and arch: (path, kind, rule, private, holds)."""
    f = M.rule_rows(features(inputs, compiled, keep=("family", "sha256") + tuple(keep)), compiled)
    cols = ["path", "format", "arch"] + [c for c in ("family", "sha256") + tuple(keep) if c in f.columns]
    return f.select(*cols, "kind", "rule", "private", "holds")


def signature_scan(inputs: TriageInputs, compiled: K.CompiledCatalog | None = None) -> DataFrame:
    compiled = compiled or compiled_catalog(inputs)
    rows = scan_rows(inputs, compiled)
    return rows.filter(F.col("holds") & ~F.col("private")).select("path", "format", "arch", "kind", "rule")


def imphash_table(inputs: TriageInputs, samples: DataFrame) -> DataFrame:
    pe = samples.filter(F.col("format") == "pe").select("path")
    return I.import_hash(pe, inputs.import_entries, inputs.ordinal_names)


def analyze_corpus(inputs: TriageInputs, with_digests: bool = True, compiled: K.CompiledCatalog | None = None) -> DataFrame:
    """One nested result record per accepted sample."""
    compiled = compiled or compiled_catalog(inputs)
    f = M.with_yara(features(inputs, compiled), compiled)
    f = f.select("path", "sha256", "magic", "format", "arch", "yara", *[c for c in ("family",) if c in f.columns])
    f = D.attach_detector_reports(f, inputs.detector_reports)
    if with_digests:
        f = D.attach_digests(f, inputs.digests, I.import_hashes(inputs.import_entries, inputs.ordinal_names))
        hashes = F.struct("ssdeep", "tlsh", "sdhash", "imphash", "impfuzzy")
    else:
        hashes = F.lit(None)
    extra = [c for c in ("family",) if c in f.columns]
    out = f.select("path", "sha256", "magic", "format", "arch", "die", "yara", hashes.alias("hashes"), *extra)
    return out.withColumn("hashes", F.col("hashes").cast("struct<ssdeep:string,tlsh:string,sdhash:string,imphash:string,impfuzzy:string>"))


def results_report(results: DataFrame, keep=()) -> DataFrame:
    """The 16-column report of nested result records."""
    return R.report_rows(results, F.col("die.values"), F.col("yara"), F.col("hashes"), keep=keep)


def run_counts(binaries: DataFrame, result_files: DataFrame, report_files: DataFrame) -> DataFrame:
    """files_found, files_gated, files_valid, records_read, files_merged as one row."""
    cls = C.classify_columns(binaries.select("path", "content", "length"))
    gated = C.gate(F.col("content"))
    b = cls.select(
        F.lit(1).alias("found"), gated.cast("int").alias("gated"),
        (gated & F.col("format").isNotNull() & F.col("arch").isNotNull()).cast("int").alias("valid"),
        F.lit(0).alias("records"), F.lit(0).alias("merged"),
    )
    r = R.parse_result_files(result_files).select(
        F.lit(0).alias("found"), F.lit(0).alias("gated"), F.lit(0).alias("valid"),
        F.coalesce(F.size("records"), F.lit(0)).alias("records"), F.lit(0).alias("merged"),
    ).filter(F.col("records") > 0)
    m = R.select_report_files(report_files).select(
        F.lit(0).alias("found"), F.lit(0).alias("gated"), F.lit(0).alias("valid"), F.lit(0).alias("records"),
        F.lit(1).alias("merged"),
    )
    u = b.unionByName(r).unionByName(m)
    return u.agg(
        F.sum("found").cast("long").alias("files_found"), F.sum("gated").cast("long").alias("files_gated"),
        F.sum("valid").cast("long").alias("files_valid"), F.sum("records").cast("long").alias("records_read"),
        F.sum("merged").cast("long").alias("files_merged"),
    ).na.fill(0)


def rule_hit_counts(inputs: TriageInputs) -> DataFrame:
    compiled = compiled_catalog(inputs)
    rows = scan_rows(inputs, compiled).filter(F.col("holds") & ~F.col("private"))
    return rows.groupBy("family", "kind", "rule").agg(
        F.count(F.lit(1)).alias("files"), F.countDistinct(F.lower("sha256")).alias("distinct_samples")
    )


def catalog_coverage(inputs: TriageInputs) -> DataFrame:
    compiled = compiled_catalog(inputs)
    hits = signature_scan(inputs, compiled).groupBy("format", "arch", "kind", "rule").agg(
        F.count(F.lit(1)).alias("matched_files")
    )
    rules = inputs.rules.dropDuplicates(K.RULE_KEY)
    reach = F.lit(False)
    for fmt, arch in REACHABLE:
        reach = reach | ((F.col("format") == fmt) & (F.col("arch") == arch))
    return rules.join(hits, K.RULE_KEY, "left").select(
        *K.RULE_KEY, reach.alias("reachable"),
        F.when(F.col("private") | ~reach, F.lit(0)).otherwise(F.coalesce("matched_files", F.lit(0))).cast("long").alias("matched_files"),
    )


def triage_report(inputs: TriageInputs, with_digests: bool = False, keep=("path",)) -> DataFrame:
    """In-memory 16-column report of the corpus (the analyse-directory flow without writes)."""
    res = analyze_corpus(inputs, with_digests=with_digests)
    return results_report(res, keep=[k for k in keep if k in res.columns])


def family_report(inputs: TriageInputs, with_digests: bool = False) -> DataFrame:
    """18-column merged rows of the accepted samples inside family folders."""
    fam = inputs.binaries.filter(F.col("path").contains("/")).withColumn(
        "family", F.regexp_extract("path", r"^([^/]*)/", 1)
    )
    rows = triage_report(inputs.with_binaries(fam), with_digests, keep=("family",))
    return merged_rows(rows)


def merged_rows(rows: DataFrame) -> DataFrame:
    cols = []
    for name in MERGED_COLUMNS:
        if name == "FAMILY":
            cols.append(F.col("family").alias("FAMILY"))
        elif name == "ENDIANESS":
            cols.append(F.lit("").alias("ENDIANESS"))
        else:
            cols.append(F.col(safe_name(name)))
    return rows.select(*cols)


def family_toolchain_profile(inputs: TriageInputs) -> DataFrame:
    """Per family, category and label: samples carrying the label and their share of the family.

    Every report row adds one marker row (NULL category) next to its labels,
    so a single aggregation, combined map-side, counts both the labels and
    the family's samples; the report is computed once. The share is then
    taken over the aggregated rows, whose number per family is bounded by the
    labels the catalog and detector can name, not by the family's size.
    """
    from pyspark.sql import Window

    rows = family_report(inputs)
    stacked = F.array(
        *[F.struct(F.lit(c).alias("category"), F.col(safe_name(c)).alias("cell")) for c in LABEL_COLUMNS],
        F.struct(F.lit(None).cast("string").alias("category"), F.lit(None).cast("string").alias("cell")),
    )
    long = rows.select(F.col("FAMILY").alias("family"), F.inline(stacked)).filter(
        F.col("category").isNull() | (F.col("cell") != "")
    )
    labels = F.when(F.col("category").isNull(), F.array(F.lit(None).cast("string"))).otherwise(F.split("cell", ";"))
    long = long.select("family", "category", F.explode(labels).alias("label"))
    counts = long.groupBy("family", "category", "label").agg(F.count(F.lit(1)).alias("samples"))
    family_size = F.max(F.when(F.col("category").isNull(), F.col("samples"))).over(Window.partitionBy("family"))
    return counts.withColumn("_n", family_size).filter(F.col("category").isNotNull()).select(
        "family", "category", "label", "samples", (F.col("samples") / F.col("_n")).alias("share")
    )


def label_trend(rows: DataFrame) -> DataFrame:
    """Report rows with a ``month`` column to (month, category, label, samples)."""
    stacked = F.array(*[F.struct(F.lit(c).alias("category"), F.col(safe_name(c)).alias("cell")) for c in LABEL_COLUMNS])
    long = rows.select("month", F.inline(stacked)).filter(F.col("cell") != "")
    long = long.select("month", "category", F.explode(F.split("cell", ";")).alias("label"))
    return long.groupBy("month", "category", "label").agg(F.count(F.lit(1)).alias("samples"))


def unmatched_samples(inputs: TriageInputs) -> DataFrame:
    res = analyze_corpus(inputs, with_digests=False)
    res = res.select("*", F.col("sha256").alias("_id"), F.col("format").alias("_fmt"), F.col("arch").alias("_arch"),
                     F.col("die").isNotNull().alias("_has_report"))
    rows = results_report(res, keep=["path", "_id", "_fmt", "_arch", "_has_report"])
    empty = F.lit(True)
    for c in LABEL_COLUMNS:
        empty = empty & (F.col(safe_name(c)) == "")
    return rows.filter(empty).select(
        "path", F.col("_id").alias("sha256"), F.col("_fmt").alias("format"), F.col("_arch").alias("arch"),
        F.col("_has_report").alias("has_report"),
    )


def detector_agreement(inputs: TriageInputs) -> DataFrame:
    """Per sample and category: labels found by both the rule scan and the detector, or by one alone.

    The two label arrays, then their per-category parts, are each computed in
    a projection of their own, so every row evaluates the label rules once per
    side instead of once per category and set operation.
    """
    res = analyze_corpus(inputs, with_digests=False)
    labels = res.select(
        "path",
        R.record_labels(F.lit(None).cast(D.VALUES_TYPE), F.col("yara")).alias("_rules"),
        R.record_labels(F.col("die.values"), F.lit(None).cast(M.YARA_TYPE)).alias("_detector"),
    )

    def per_category(side, cat):
        folded = F.filter(side, lambda x: report_category(x["category"]) == cat)
        return F.array_sort(F.array_distinct(F.transform(folded, lambda x: x["label"])))

    by_category = labels.select(
        "path",
        *[per_category(F.col(side), cat).alias(f"{side}_{i}") for side in ("_rules", "_detector")
          for i, cat in enumerate(LABEL_COLUMNS)],
    )
    entries = []
    for i, cat in enumerate(LABEL_COLUMNS):
        r, d = F.col(f"_rules_{i}"), F.col(f"_detector_{i}")
        entries.append(
            F.struct(
                F.lit(cat).alias("category"), F.array_sort(F.array_intersect(r, d)).alias("both"),
                F.array_sort(F.array_except(r, d)).alias("rules_only"), F.array_sort(F.array_except(d, r)).alias("detector_only"),
            )
        )
    arr = F.filter(F.array(*entries), lambda x: (F.size(x["both"]) + F.size(x["rules_only"]) + F.size(x["detector_only"])) > 0)
    return by_category.select("path", F.inline(arr))
