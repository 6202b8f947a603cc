"""What a triaged corpus tells about its families and its rules, and which rules it lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.binary import byte_slice
from ..functions.labels import normalize_label
from ..operators import catalog as K
from ..operators import classify as C
from ..operators import detectors as D
from ..operators import matching as M
from ..operators import report as R
from . import triage as T


def family_links(inputs: T.TriageInputs) -> DataFrame:
    """Pairs of families (family_a < family_b) with identical files or import hashes in common.

    ``inputs.binaries`` has a ``family`` column. Contents and hashes are first
    reduced to the set of families that have them, and equal sets are counted
    together, so a file with many copies costs no more than one with two.
    """
    samples = C.accepted_samples(inputs.binaries)
    contents = samples.select("family", F.lit(False).alias("imports"), F.sha2("content", 256).alias("value"))
    hashes = T.imphash_table(inputs, samples).filter("imphash <> ''").join(samples.select("path", "family"), "path")
    values = contents.unionByName(hashes.select("family", F.lit(True).alias("imports"), F.col("imphash").alias("value")))
    holders = values.groupBy("imports", "value").agg(F.array_sort(F.collect_set("family")).alias("families"))
    sets = holders.filter(F.size("families") > 1).groupBy("imports", "families").agg(F.count(F.lit(1)).alias("n"))
    pairs = F.flatten(F.transform("families", lambda a, i: F.transform(
        F.slice("families", i + 2, F.size("families")), lambda b: F.struct(a.alias("family_a"), b.alias("family_b"))
    )))
    rows = sets.select("imports", "n", (F.size("families") == 2).alias("alone"), F.inline(pairs))
    total = lambda which: F.sum(F.when(which, F.col("n")).otherwise(0))
    return rows.groupBy("family_a", "family_b").agg(
        total(~F.col("imports")).alias("shared_contents"), total(F.col("imports")).alias("shared_imphashes"),
        total(F.col("imports") & F.col("alone")).alias("exclusive_imphashes"),
    )


def rule_precision(inputs: T.TriageInputs) -> DataFrame:
    """How often the outside detector confirms the label of each public rule that yields one.

    A match is judged if the sample's newest report names a label of the same
    category, and confirmed if one of these labels is the rule's.
    """
    named = inputs.rules.dropDuplicates(K.RULE_KEY).filter(~F.col("private") & F.col("meta")["name"].isNotNull())
    named = named.withColumn("n", normalize_label(F.col("kind"), F.col("meta")["name"])).filter(~F.col("n.dropped"))
    named = named.select(*K.RULE_KEY, "n.category", "n.label")
    reports = D.latest_detector_reports(inputs.detector_reports).select(
        F.col("sha256").alias("_sha"), R.record_labels(F.col("values"), F.lit(None).cast(M.YARA_TYPE)).alias("found")
    )
    hits = T.scan_rows(inputs, T.compiled_catalog(inputs)).filter(F.col("holds") & ~F.col("private"))
    hits = hits.join(named, K.RULE_KEY).join(reports, F.lower("sha256") == F.col("_sha"), "left")
    same = F.exists("found", lambda x: x["category"] == F.col("category"))
    equal = F.exists("found", lambda x: (x["category"] == F.col("category")) & (x["label"] == F.col("label")))
    counts = hits.groupBy(*K.RULE_KEY).agg(
        F.count(F.lit(1)).alias("matched"), F.count_if(same).alias("judged"), F.count_if(equal).alias("confirmed")
    )
    out = named.join(counts, K.RULE_KEY, "left").na.fill(0, ["matched", "judged", "confirmed"])
    return out.withColumn("precision", F.when(F.col("judged") > 0, F.col("confirmed") / F.col("judged")))


def mine_entry_signatures(inputs: T.TriageInputs, length: int = 32, min_contents: int = 2) -> DataFrame:
    """Proposed entry-point patterns: code that unmatched samples share and no matched one has.

    A stub is the ``length`` bytes at a sample's entry point. Copies of a file
    count as one content, which is matched if a public rule holds for any of
    its paths. Each stub that at least ``min_contents`` unmatched contents of
    its format and arch have gives a row, with the families that hold them.
    Once its patterns are in the catalog, the same corpus proposes none.
    """
    stub = F.hex(byte_slice(F.col("content"), F.col("entry_offset"), length, F.col("length")))
    compiled = T.compiled_catalog(inputs)
    found = T.features(inputs, compiled, keep=(), computed={"stub": stub, "content_sha": F.sha2("content", 256)})
    samples = M.with_yara(found, compiled).filter(F.col("stub").isNotNull())
    family = F.when(F.contains("path", F.lit("/")), F.substring_index("path", "/", 1))
    contents = samples.groupBy("format", "arch", "stub", "content_sha").agg(
        F.max(F.col("yara").isNotNull()).alias("matched"), F.collect_set(family).alias("families")
    )
    stubs = contents.groupBy("format", "arch", "stub").agg(
        F.max("matched").alias("matched"), F.count(F.lit(1)).alias("contents"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("families")))).alias("families"),
    )
    spaced = F.rtrim(F.regexp_replace("stub", "(..)", "$1 "))
    return stubs.filter(~F.col("matched") & (F.col("contents") >= min_contents)).select(
        "format", "arch", spaced.alias("hex"), "contents", "families"
    )
