"""Named jobs: each takes (spark, folder) and returns the DataFrame it computes.

``folder`` holds the deployment's Parquet tables (binaries, signature_rules,
signature_patterns, detector_reports, digests, import_entries, ordinal_names,
result_files, report_files). Jobs that write outputs place them in a new
folder below the session's checkpoint folder.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog as K
from ..operators import classify as C
from ..operators import detectors as D
from ..operators import imports as I
from ..operators import macho as A
from ..operators import matching as M
from ..operators import report as R
from ..operators import structure as X
from ..session import scratch_folder
from ..sources import files as S
from ..sources.tables import binaries as S_binaries
from ..sources.tables import read_table
from . import folders as L
from . import mining as G
from . import outputs as O
from . import triage as T


LOG = logging.getLogger("binsift")


def _t(spark, folder, name):
    return read_table(spark, folder, name)


def _inputs(spark, folder) -> T.TriageInputs:
    return T.TriageInputs.from_folder(spark, folder)


# --- samples -----------------------------------------------------------------

def scan_families(spark: SparkSession, folder: str) -> DataFrame:
    return S.scan_families(_t(spark, folder, "binaries").drop("family")).select("path", "family")


def filter_executables(spark, folder):
    return C.filter_executables(_t(spark, folder, "binaries")).select("path", "length")


def classify_samples(spark, folder):
    return C.classify_samples(_t(spark, folder, "binaries")).select("path", "format", "arch", "magic")


def classify_pe_fallback(spark, folder):
    return C.classify_pe_fallback(_t(spark, folder, "binaries"))


def drop_unclassified(spark, folder):
    return C.accepted_samples(_t(spark, folder, "binaries")).select("path", "format", "arch")


def classify_extended(spark, folder):
    return C.classify_extended(_t(spark, folder, "binaries")).select("path", "format", "arch")


def sample_identity(spark, folder):
    return C.sample_identity(_t(spark, folder, "binaries"))


def section_table(spark, folder):
    return X.section_table(C.accepted_samples(_t(spark, folder, "binaries")))


def entry_points(spark, folder):
    return X.entry_points(C.accepted_samples(_t(spark, folder, "binaries")))


def overlay_table(spark, folder):
    return X.overlay_table(C.accepted_samples(_t(spark, folder, "binaries")))


def import_table(spark, folder):
    from ..operators import pe_directories as P

    return P.import_table(C.accepted_samples(_t(spark, folder, "binaries")))


def resource_table(spark, folder):
    from ..operators import pe_directories as P

    return P.resource_table(C.accepted_samples(_t(spark, folder, "binaries")))


def version_strings(spark, folder):
    from ..operators import pe_directories as P

    return P.version_strings(C.accepted_samples(_t(spark, folder, "binaries")))


def run_counts(spark, folder):
    return T.run_counts(_t(spark, folder, "binaries"), _t(spark, folder, "result_files"), _t(spark, folder, "report_files"))


# --- catalog and matching ------------------------------------------------------

def load_signature_catalog(spark, folder):
    """The validated catalog, written for scans; invalid rules are written to a quarantine table."""
    cat = K.load_signature_catalog(_t(spark, folder, "signature_rules"), _t(spark, folder, "signature_patterns"))
    out = scratch_folder(spark, "catalog")
    cat.write.parquet(f"{out}/rules")
    stored = spark.read.parquet(f"{out}/rules")
    stored.filter(~F.col("valid")).write.parquet(f"{out}/quarantine")
    return stored.select(*K.RULE_KEY, "private", "n_patterns", "valid")


def _prepared(spark, folder):
    inputs = _inputs(spark, folder)
    compiled = T.compiled_catalog(inputs)
    samples = M.prepare_samples(T.accepted(inputs))
    return inputs, compiled, samples


def _anchored(spark, folder):
    _, compiled, samples = _prepared(spark, folder)
    return M.match_rows(samples, compiled, "anchored")


def match_at_entry(spark, folder):
    return _anchored(spark, folder).filter(F.col("anchor") == "entry").select("path", "kind", "rule", "pattern_id", "start")


def match_at_offset(spark, folder):
    df = _anchored(spark, folder)
    cond = F.col("anchor").rlike(r"^(file|overlay|section:\d+)$") & (F.col("lo") == F.col("hi"))
    return df.filter(cond).select("path", "kind", "rule", "pattern_id", "start")


def match_in_range(spark, folder):
    df = _anchored(spark, folder)
    return df.filter(F.col("anchor").isNotNull() & (F.col("lo") < F.col("hi"))).select("path", "kind", "rule", "pattern_id", "start")


def match_anywhere(spark, folder):
    return _anchored(spark, folder).filter(F.col("anchor").isNull()).select("path", "kind", "rule", "pattern_id", "start")


def match_first_offset(spark, folder):
    _, compiled, samples = _prepared(spark, folder)
    rows = M.match_rows(samples, compiled, "first", patterns=compiled.patterns)
    return rows.select("path", "kind", "rule", "pattern_id", F.col("start").alias("first_offset"))


def _all_occurrences(spark, folder, hex_patterns: bool):
    _, compiled, samples = _prepared(spark, folder)
    pats = [p for p in compiled.patterns if p.is_hex == hex_patterns]
    return M.all_occurrences(samples, compiled, pats)


def match_hex_pattern(spark, folder):
    return _all_occurrences(spark, folder, True)


def match_text(spark, folder):
    return _all_occurrences(spark, folder, False)


def _features(spark, folder, pe_only=False, terms=None):
    """Features of the samples; for one kind of ``terms``, only patterns that these read are searched for."""
    inputs = _inputs(spark, folder)
    compiled = T.compiled_catalog(inputs)
    f = T.features(inputs, compiled, patterns=M.term_patterns(compiled, terms) if terms else None)
    return (f.filter(F.col("format") == "pe") if pe_only else f), compiled


def match_quantified(spark, folder):
    f, compiled = _features(spark, folder)
    return M.quantified_rows(f, compiled)


def match_integer_field(spark, folder):
    f, compiled = _features(spark, folder)
    return M.term_rows(f, compiled, "integer", with_value=True)


def match_sections(spark, folder):
    f, compiled = _features(spark, folder, pe_only=True)
    return M.term_rows(f, compiled, "section", with_value=False)


def match_overlay(spark, folder):
    f, compiled = _features(spark, folder, pe_only=True, terms="overlay")
    return M.term_rows(f, compiled, "overlay", with_value=True)


def match_imports(spark, folder):
    f, compiled = _features(spark, folder, pe_only=True, terms="imports")
    return M.term_rows(f, compiled, "imports", with_value=False)


def match_resources(spark, folder):
    f, compiled = _features(spark, folder, pe_only=True)
    return M.term_rows(f, compiled, "resources", with_value=False)


def match_version_info(spark, folder):
    f, compiled = _features(spark, folder, pe_only=True)
    return M.term_rows(f, compiled, "version", with_value=False)


def match_composite(spark, folder):
    inputs = _inputs(spark, folder)
    return T.scan_rows(inputs, T.compiled_catalog(inputs)).select("path", "kind", "rule", "private", "holds")


def signature_scan(spark, folder):
    return T.signature_scan(_inputs(spark, folder))


def _term_rules(spark, folder, samples=C.accepted_samples, terms=None):
    """Executables with the features that the term catalog reads, and the compiled catalog.

    For one kind of ``terms``, only patterns that these read are searched for.
    """
    rules, patterns = _t(spark, folder, "term_rules"), _t(spark, folder, "term_patterns")
    compiled = K.compile_catalog(K.load_signature_catalog(rules, patterns), patterns)
    patterns = M.term_patterns(compiled, terms) if terms else None
    return M.sample_features(samples(_t(spark, folder, "executables")), compiled, patterns=patterns), compiled


def _holding(features, compiled):
    rows = M.rule_rows(features, compiled).filter(F.col("holds") & ~F.col("private"))
    return rows.select("path", "format", "arch", "kind", "rule")


def scan_term_rules(spark, folder):
    """The rules of the term catalog that hold for each executable."""
    return _holding(*_term_rules(spark, folder))


def scan_extended(spark, folder):
    """The same for executables of every CPU, Mach-O files included, each by the rules for its own CPU."""
    return _holding(*_term_rules(spark, folder, lambda df: A.with_macho_entry(C.classify_extended(df).filter("arch IS NOT NULL"))))


def match_resources_terms(spark, folder):
    """Each resource term of the term catalog's conditions on each PE executable."""
    f, compiled = _term_rules(spark, folder)
    return M.term_rows(f.filter(F.col("format") == "pe"), compiled, "resources", with_value=False)


def match_version_info_terms(spark, folder):
    """Each version-string term of the term catalog's conditions on each PE executable, with the string found."""
    f, compiled = _term_rules(spark, folder, terms="version")
    return M.term_rows(f.filter(F.col("format") == "pe"), compiled, "version", with_value=True, value_type="string")


def _yara(spark, folder):
    inputs = _inputs(spark, folder)
    compiled = T.compiled_catalog(inputs)
    return M.with_yara(T.features(inputs, compiled), compiled)


def project_match_meta(spark, folder):
    return _yara(spark, folder).select("path", F.explode("yara").alias("y")).select("path", "y.*")


def collect_matches(spark, folder):
    return _yara(spark, folder).select("path", "yara")


def rule_hit_counts(spark, folder):
    return T.rule_hit_counts(_inputs(spark, folder))


def catalog_coverage(spark, folder):
    return T.catalog_coverage(_inputs(spark, folder))


# --- detector reports and digests ---------------------------------------------

def ingest_detector_reports(spark, folder):
    """Parsed detector reports, written as a table; unusable reports also go to a quarantine table."""
    out = scratch_folder(spark, "detector-reports")
    parsed = D.ingest_detector_reports(_t(spark, folder, "detector_reports"))
    parsed.write.parquet(f"{out}/parsed")
    stored = spark.read.parquet(f"{out}/parsed")
    stored.filter(F.col("error").isNotNull()).write.parquet(f"{out}/quarantine")
    return stored.select("sha256", "scanned_at", "filetype", "values", "error")


def latest_detector_reports(spark, folder):
    """The detector runs upserted into a latest-report table (one row per sample, newest usable report)."""
    target = scratch_folder(spark, "latest-reports")
    version = D.upsert_latest(spark, target, _t(spark, folder, "detector_reports"))
    return spark.read.parquet(version).select("sha256", "scanned_at", "filetype", "values")


def clean_detector_values(spark, folder):
    return D.clean_detector_values(_t(spark, folder, "detector_reports"))


def attach_detector_reports(spark, folder):
    inputs = _inputs(spark, folder)
    samples = T.accepted(inputs).select("path", "sha256")
    return D.attach_detector_reports(samples, inputs.detector_reports).select("path", "sha256", "die")


def attach_digests(spark, folder):
    inputs = _inputs(spark, folder)
    samples = T.accepted(inputs).select("path", "sha256", "format")
    out = D.attach_digests(samples, inputs.digests, I.import_hashes(inputs.import_entries, inputs.ordinal_names))
    return out.select("path", "ssdeep", "tlsh", "sdhash", "imphash", "impfuzzy")


# --- imports ------------------------------------------------------------------

def resolve_ordinals(spark, folder):
    return I.resolve_ordinals(_t(spark, folder, "import_entries"), _t(spark, folder, "ordinal_names"))


def normalize_import(spark, folder):
    return I.normalize_import(_t(spark, folder, "import_entries"), _t(spark, folder, "ordinal_names"))


def import_string(spark, folder):
    return I.import_string(_t(spark, folder, "import_entries"), _t(spark, folder, "ordinal_names"))


def import_hash(spark, folder):
    inputs = _inputs(spark, folder)
    return T.imphash_table(inputs, C.accepted_samples(inputs.binaries))


def import_fingerprints(spark, folder):
    return I.import_fingerprints(_t(spark, folder, "import_entries"), _t(spark, folder, "ordinal_names"))


def import_similarity(spark, folder):
    return I.import_similarity(_t(spark, folder, "import_entries"), _t(spark, folder, "ordinal_names"))


def similarity_clusters(spark, folder):
    return I.similarity_clusters(_t(spark, folder, "import_entries"), _t(spark, folder, "ordinal_names"))


# --- stored results and reports -----------------------------------------------

def _results(spark, folder):
    return R.read_results(_t(spark, folder, "result_files"))


def read_results(spark, folder):
    return _results(spark, folder)


def explode_detections(spark, folder):
    return R.explode_detections(_results(spark, folder))


def union_detections(spark, folder):
    return R.union_detections(_results(spark, folder))


def strip_version(spark, folder):
    return R.strip_versions(_results(spark, folder))


def map_category(spark, folder):
    return R.map_categories(_results(spark, folder))


def normalize_label(spark, folder):
    return R.normalized_labels(_results(spark, folder))


def drop_unknown_labels(spark, folder):
    return R.dropped_unknown_labels(_results(spark, folder))


def distinct_labels(spark, folder):
    return R.distinct_labels(_results(spark, folder))


def pivot_report(spark, folder):
    return R.pivot_report(_results(spark, folder))


def sorted_label_cell(spark, folder):
    return R.sorted_label_cells(_results(spark, folder))


def build_report(spark, folder):
    """The 16-column report of stored result files, written as CSV; unreadable files are quarantined.

    The number of records read is observed while the report is written.
    """
    from pyspark.sql import Observation

    files = _t(spark, folder, "result_files")
    out = scratch_folder(spark, "report")
    R.quarantined_result_files(files).write.parquet(f"{out}/quarantine")
    counted = Observation("records_read")
    report = R.build_report(files).observe(counted, F.count(F.lit(1)).alias("records_read"))
    S.write_report(O.slashed_report(report), f"{out}/report")
    LOG.info("build_report: %s records read into %s", counted.get.get("records_read"), out)
    return R.build_report(files)


def label_frequency(spark, folder):
    return R.label_frequency(_t(spark, folder, "result_files"))


def read_reports(spark, folder):
    return R.read_reports(_t(spark, folder, "report_files"))


def union_reports(spark, folder):
    return R.union_reports(_t(spark, folder, "report_files"))


def tag_family(spark, folder):
    return R.tag_family(_t(spark, folder, "report_files"))


def merge_families(spark, folder):
    """The merged 18-column report, written as CSV (replacing earlier output) and read back.

    The number of report files merged is observed while they are read.
    """
    from pyspark.sql import Observation

    files = _t(spark, folder, "report_files")
    merged_files = Observation("files_merged")
    R.select_report_files(files).observe(merged_files, F.count(F.lit(1)).alias("files_merged")).write.format(
        "noop"
    ).mode("overwrite").save()
    LOG.info("merge_families: %s report files merged", merged_files.get.get("files_merged"))
    out = scratch_folder(spark, "merged-report")
    O.write_merged_report(R.merge_families(files), out)
    return R.merge_families(files)


# --- pipelines ----------------------------------------------------------------

def analyze_corpus(spark, folder):
    """Nested results of the corpus, written as JSON Lines (nulls kept) and read back.

    The files found and gated are observed while the corpus is read, and the
    valid samples while the records are written, so counting adds no pass.
    """
    from pyspark.sql import Observation

    inputs = _inputs(spark, folder)
    seen = Observation("files")
    observed = inputs.binaries.observe(
        seen, F.count(F.lit(1)).alias("files_found"), F.count_if(C.gate(F.col("content"))).alias("files_gated")
    )
    out = scratch_folder(spark, "results")
    written = Observation("written")
    results = T.analyze_corpus(inputs.with_binaries(observed)).select(*O.RESULT_COLUMNS)
    S.write_results(results.observe(written, F.count(F.lit(1)).alias("files_valid")), out)
    counts = {**seen.get, **written.get}
    LOG.info("analyze_corpus: %s files found, %s gated, %s valid", counts.get("files_found"), counts.get("files_gated"),
             counts.get("files_valid"))
    return S.read_results_folder(spark, out, O.RESULT_DDL)


def triage_directory(spark, folder):
    return O.triage_directory(_inputs(spark, folder), scratch_folder(spark, "triage"))


def triage_families(spark, folder):
    return O.triage_families(_inputs(spark, folder), scratch_folder(spark, "triage-families"))


def resume_triage(spark, folder, into=None, done=()):
    """The family run below ``into`` (a new folder by default), without the families done there or named in ``done``."""
    return O.resume_triage(_inputs(spark, folder), into or scratch_folder(spark, "triage-resume"), done)


def triage_folder(spark, folder, files, into=None, digests=False):
    """The label report of the loose files below ``files``; ``folder`` holds the catalog and the side tables."""
    return L.triage_folder(_inputs(spark, folder), files, into or scratch_folder(spark, "triage-folder"), digests)


def merge_result_folder(spark, folder, into=None):
    """The merged report of the JSON result files below ``folder``."""
    return L.merge_result_folder(spark, folder, into or scratch_folder(spark, "merged-results"))


def write_by_family(spark, folder):
    return O.write_by_family(_inputs(spark, folder), scratch_folder(spark, "by-family"))


def family_toolchain_profile(spark, folder):
    return T.family_toolchain_profile(_inputs(spark, folder))


def unmatched_samples(spark, folder):
    return T.unmatched_samples(_inputs(spark, folder))


def detector_agreement(spark, folder):
    return T.detector_agreement(_inputs(spark, folder))


def family_links(spark, folder):
    return G.family_links(O.family_inputs(_inputs(spark, folder)))


def rule_precision(spark, folder):
    return G.rule_precision(_inputs(spark, folder))


def mine_entry_signatures(spark, folder):
    return G.mine_entry_signatures(_inputs(spark, folder))


# --- fingerprints -------------------------------------------------------------

def duplicate_samples(spark, folder):
    from ..operators import fingerprints as H

    return H.duplicate_samples(_t(spark, folder, "binaries"))


def approx_family_counts(spark, folder):
    from ..operators import fingerprints as H

    return H.approx_family_counts(C.with_identity(C.accepted_samples(_t(spark, folder, "binaries"))))


def chunk_fingerprints(spark, folder):
    from ..operators import fingerprints as H

    return H.chunk_fingerprints(C.accepted_samples(S_binaries(spark, folder)))


def histogram_fingerprints(spark, folder):
    from ..operators import fingerprints as H

    return H.histogram_fingerprints(C.accepted_samples(S_binaries(spark, folder)))


def feature_fingerprints(spark, folder):
    from ..operators import fingerprints as H

    return H.feature_fingerprints(C.accepted_samples(S_binaries(spark, folder)))


def similar_samples(spark, folder):
    from ..operators import fingerprints as H

    return H.similar_samples(C.accepted_samples(S_binaries(spark, folder)))


def close_byte_profiles(spark, folder):
    from ..operators import profiles as B

    return B.close_byte_profiles(C.accepted_samples(S_binaries(spark, folder)))


# --- SQL statements of job results --------------------------------------------

def stated_sql() -> dict[str, str]:
    """DuckDB SQL that states the result of a job over its tables (as views named after them).

    Kept beside the jobs as ``<job>.sql`` for the jobs whose whole result SQL
    can state; the tests compare each job with its statement.
    """
    from pathlib import Path

    return {p.stem: p.read_text() for p in sorted(Path(__file__).parent.glob("*.sql"))}


# --- trends -------------------------------------------------------------------

def toolchain_trend(spark, folder):
    """Per month of last change, report category and label: the accepted samples carrying the label.

    Shows when toolchains, packers and installers appear or fade in a corpus.
    Samples without a change time fall in a NULL month.
    """
    inputs = _inputs(spark, folder)
    rows = T.triage_report(inputs, keep=("path",))
    months = inputs.binaries.select("path", F.date_format("modified_at", "yyyy-MM").alias("month"))
    return T.label_trend(rows.join(months, "path"))
