"""Result records to label reports, and CSV reports to one merged report.

A stored result file is a JSON array of records; a stored report is CSV text.
Both are parsed from text columns with native functions (``from_json``,
regular expressions), so a folder of files and a table of file bodies take
the same path. The per-record report is one shuffle-free projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.labels import (
    IDENTITY_COLUMNS, LABEL_COLUMNS, MERGED_COLUMNS, REPORT_COLUMNS, label_cell, normalize_label,
    report_category, safe_name, strip_version, map_category,
)

RECORD_SCHEMA = (
    "array<struct<sha256:string,magic:string,format:string,arch:string,"
    "die:struct<filetype:string,values:array<struct<type:string,name:string,version:string,options:string>>>,"
    "yara:array<struct<type:string,rule:string,name:string,version:string>>,"
    "hashes:struct<ssdeep:string,tlsh:string,sdhash:string,imphash:string,impfuzzy:string>>>"
)
DIGEST_FIELDS = [("SSDEEP", "ssdeep"), ("SDHASH", "sdhash"), ("TLSH", "tlsh"), ("IMPHASH", "imphash"), ("IMPFUZZY", "impfuzzy")]


# ---------------------------------------------------------------------------
# Stored result files

def is_one_json_value(text: Column) -> Column:
    """Whether a text is exactly one valid JSON value, with nothing after it."""
    # The text's own checksum follows it in the list: a text that closes the list early hides it, and no text holds it.
    end = F.md5(text)
    inside = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), end, F.lit('"]')), "array<string>", {"mode": "PERMISSIVE"})
    return F.coalesce((F.size(inside) == 2) & F.get(inside, 0).isNotNull() & (F.get(inside, 1) == end), F.lit(False))


def parse_result_files(files: DataFrame) -> DataFrame:
    """Add ``records``: the parsed JSON array of ``body``, NULL when it is not a valid array and nothing else."""
    parsed = F.from_json(F.col("body"), RECORD_SCHEMA, {"mode": "PERMISSIVE"})
    valid = F.trim(F.col("body")).startswith("[") & is_one_json_value(F.col("body"))
    return files.withColumn("records", F.when(valid, parsed))


def quarantined_result_files(files: DataFrame) -> DataFrame:
    """Result files whose body is not a JSON array (kept aside, never read as records)."""
    return parse_result_files(files).filter(F.col("records").isNull()).drop("records")


def read_results(files: DataFrame) -> DataFrame:
    """One row per record of every valid result array; ``record`` is its 0-based position."""
    df = parse_result_files(files).filter(F.col("records").isNotNull())
    return df.select("file_name", F.posexplode("records").alias("record", "r")).select(
        "file_name", F.col("record").cast("int"), "r.sha256", "r.magic", "r.format", "r.arch", "r.die", "r.yara", "r.hashes"
    )


def detections(die_values: Column, yara: Column) -> Column:
    """(source, pos, type, name) of die entries in order, then of yara entries; NULL lists add none."""
    die = F.transform(
        F.coalesce(die_values, F.array().cast("array<struct<type:string,name:string,version:string,options:string>>")),
        lambda v, i: F.struct(F.lit("die").alias("source"), i.alias("pos"), v["type"].alias("type"), v["name"].alias("name")),
    )
    yar = F.transform(
        F.coalesce(
            F.transform(yara, lambda v: F.struct(v["type"].alias("type"), v["name"].alias("name"))),
            F.array().cast("array<struct<type:string,name:string>>"),
        ),
        lambda v, i: F.struct(F.lit("yara").alias("source"), i.alias("pos"), v["type"].alias("type"), v["name"].alias("name")),
    )
    return F.concat(die, yar)


def explode_detections(results: DataFrame) -> DataFrame:
    """One row per detection of the stored records: (file_name, record, source, pos, type, name)."""
    df = results.select("file_name", "record", F.explode(detections(F.col("die.values"), F.col("yara"))).alias("d"))
    return df.select("file_name", "record", "d.source", F.col("d.pos").cast("int").alias("pos"), "d.type", "d.name")


def union_detections(results: DataFrame) -> DataFrame:
    """Per record, the (type, name) pairs of both detectors in order."""
    dets = detections(F.col("die.values"), F.col("yara"))
    return results.select(
        "file_name", "record", F.transform(dets, lambda d: F.struct(d["type"].alias("type"), d["name"].alias("name"))).alias("detections")
    )


def strip_versions(results: DataFrame) -> DataFrame:
    return explode_detections(results).filter(F.col("name").isNotNull()).select(
        "file_name", "record", "source", "pos", "name", strip_version(F.col("name")).alias("stripped")
    )


def map_categories(results: DataFrame) -> DataFrame:
    return explode_detections(results).select(
        "file_name", "record", "source", "pos", "type", map_category(F.col("type")).alias("category")
    )


def normalized_labels(results: DataFrame) -> DataFrame:
    """Detections that keep a label: (category as mapped, label)."""
    d = explode_detections(results).filter(F.col("name").isNotNull())
    d = d.withColumn("n", normalize_label(F.col("type"), F.col("name")))
    return d.filter(~F.col("n.dropped")).select("file_name", "record", "source", "pos", "n.category", "n.label")


def dropped_unknown_labels(results: DataFrame) -> DataFrame:
    d = explode_detections(results).filter(F.col("name").isNotNull())
    d = d.withColumn("n", normalize_label(F.col("type"), F.col("name")))
    return d.filter(F.col("n.dropped")).select("file_name", "record", "source", "pos", "name")


def record_labels(die_values: Column, yara: Column) -> Column:
    """Array of (category, label) kept by the label rules, for one record."""
    dets = F.filter(detections(die_values, yara), lambda d: d["name"].isNotNull())
    normalized = F.transform(dets, lambda d: normalize_label(d["type"], d["name"]))
    return F.filter(normalized, lambda x: ~x["dropped"])


def _labels_of(labels: Column, categories: list) -> Column:
    return F.transform(F.filter(labels, lambda x: x["category"].isin(*categories)), lambda x: x["label"])


def distinct_labels(results: DataFrame) -> DataFrame:
    """Per record and category (as mapped): the distinct labels sorted by code point."""
    return (
        normalized_labels(results)
        .groupBy("file_name", "record", "category")
        .agg(F.array_sort(F.collect_set("label")).alias("labels"))
    )


def with_label_cells(df: DataFrame, labels: Column, as_text: bool) -> DataFrame:
    """Add the eight label columns from an array of (category, label)."""
    df = df.withColumn("_labels", labels)
    folded = F.transform("_labels", lambda x: F.struct(report_category(x["category"]).alias("category"), x["label"].alias("label")))
    df = df.withColumn("_labels", folded)
    for col in LABEL_COLUMNS:
        arr = _labels_of(F.col("_labels"), [col])
        cell = label_cell(arr) if as_text else F.array_sort(F.array_distinct(arr))
        df = df.withColumn(safe_name(col), cell)
    return df.drop("_labels")


def pivot_report(results: DataFrame) -> DataFrame:
    """Per record: the eight label columns as sorted distinct arrays."""
    df = with_label_cells(results, record_labels(F.col("die.values"), F.col("yara")), as_text=False)
    return df.select("file_name", "record", *[safe_name(c) for c in LABEL_COLUMNS])


def sorted_label_cells(results: DataFrame) -> DataFrame:
    """One row per record and label column with its ';'-joined cell."""
    df = pivot_report(results)
    stacked = F.array(*[F.struct(F.lit(c).alias("column"), label_cell(F.col(safe_name(c))).alias("cell")) for c in LABEL_COLUMNS])
    return df.select("file_name", "record", F.inline(stacked))


def report_rows(records: DataFrame, die_values: Column, yara: Column, hashes: Column | None, keep=()) -> DataFrame:
    """The 16 report columns (all strings, '' for none) of each record, plus ``keep`` columns."""
    df = with_label_cells(records, record_labels(die_values, yara), as_text=True)
    digests = dict(DIGEST_FIELDS)
    cols = []
    for name in REPORT_COLUMNS:
        if name == "SHA256":
            value = F.col("sha256")
        elif name == "FILE_FORMAT":
            value = F.col("format")
        elif name == "ARCH":
            value = F.col("arch")
        elif name in LABEL_COLUMNS:
            value = F.col(safe_name(name))
        else:
            value = F.lit(None) if hashes is None else hashes[digests[name]]
        cols.append(F.coalesce(value.cast("string"), F.lit("")).alias(safe_name(name)))
    return df.select(*keep, *cols)


def build_report(result_files: DataFrame) -> DataFrame:
    """Stored result files to the 16-column per-sample label report."""
    results = read_results(result_files)
    rows = report_rows(results, F.col("die.values"), F.col("yara"), F.col("hashes"))
    return rows.select(*[safe_name(c) for c in REPORT_COLUMNS])


def label_frequency(result_files: DataFrame) -> DataFrame:
    """How many records carry each (category, label), unknown categories folded into OTHER."""
    results = read_results(result_files)
    df = results.select("file_name", "record", F.explode(record_labels(F.col("die.values"), F.col("yara"))).alias("l"))
    df = df.select("file_name", "record", report_category(F.col("l.category")).alias("category"), F.col("l.label").alias("label"))
    df = df.filter(F.col("category").isNotNull()).distinct()
    return df.groupBy("category", "label").agg(F.count(F.lit(1)).alias("records"))


# ---------------------------------------------------------------------------
# CSV reports (Python csv dialect: ',' separator, '"' quotes doubled, CRLF or LF)

_CELL = r'"(?:[^"]++|"")*+"[^,\r\n]*+|(?!")[^,\r\n]*+'
_RECORD = f"(?:{_CELL})(?:,(?:{_CELL}))*+"


def _unquote(c: Column) -> Column:
    """A quote opens a quoted cell at the cell's start only; text after the closing quote belongs to the cell."""
    quoted = r'(?s)^"((?:[^"]++|"")*+)"(.*)$'
    inner = F.replace(F.regexp_extract(c, quoted, 1), F.lit('""'), F.lit('"'))
    return F.when(c.startswith('"'), F.concat(inner, F.regexp_extract(c, quoted, 2))).otherwise(c)


def parse_csv(body: Column) -> Column:
    """Records of a CSV text as arrays of cells (quotes removed, doubled quotes undone)."""
    recs = F.filter(F.regexp_extract_all(body, F.lit(f"({_RECORD})(?:\r\n|\n|\r|$)"), 1), lambda r: r != "")
    return F.transform(
        recs, lambda r: F.transform(F.regexp_extract_all(F.concat(F.lit(","), r), F.lit(f",({_CELL})"), 1), _unquote)
    )


def select_report_files(files: DataFrame) -> DataFrame:
    """Report files directly in reports/ whose name ends exactly in '.csv'."""
    return files.filter(F.col("file_name").rlike(r"^reports/[^/]*\.csv$"))


def report_records(files: DataFrame) -> DataFrame:
    """One row per data record: file_name, record (1-based), header and cells."""
    df = files.withColumn("_recs", parse_csv(F.col("body")))
    df = df.withColumn("header", F.get(F.col("_recs"), 0))
    data = F.slice(F.col("_recs"), 2, F.greatest(F.size("_recs") - 1, F.lit(0)))
    return df.select("file_name", "header", F.posexplode(data).alias("record", "cells")).withColumn(
        "record", (F.col("record") + 1).cast("long")
    )


def _cell(name: str) -> Column:
    idx = F.array_position(F.col("header"), name)
    return F.when(idx > 0, F.coalesce(F.get(F.col("cells"), (idx - 1).cast("int")), F.lit("")))


def read_reports(files: DataFrame) -> DataFrame:
    """Long form of the selected CSV reports: (file_name, record, column, value), by header name."""
    recs = report_records(select_report_files(files))
    pairs = F.transform(
        F.col("header"), lambda h, i: F.struct(h.alias("column"), F.coalesce(F.get(F.col("cells"), i), F.lit("")).alias("value"))
    )
    return recs.select("file_name", "record", F.inline(pairs))


def union_reports(files: DataFrame) -> DataFrame:
    """Records of all selected reports in the 18 merged columns, bound by header name ('' if absent)."""
    recs = report_records(select_report_files(files))
    cols = [F.coalesce(_cell(c), F.lit("")).alias(safe_name(c)) for c in MERGED_COLUMNS]
    return recs.select("file_name", "record", *cols)


def family_of_file(file_name: Column) -> Column:
    """Base name without its last extension ('reports/a.b-01.csv' -> 'a.b-01')."""
    base = F.regexp_extract(file_name, r"([^/]*)$", 1)
    return F.when(base.contains("."), F.regexp_extract(base, r"^(.*)\.[^.]*$", 1)).otherwise(base)


def tag_family(files: DataFrame) -> DataFrame:
    recs = report_records(select_report_files(files))
    return recs.select("file_name", "record", family_of_file(F.col("file_name")).alias("family"))


def merge_families(files: DataFrame) -> DataFrame:
    """The 18-column merged report, FAMILY taken from each file name."""
    df = union_reports(files).withColumn("FAMILY", family_of_file(F.col("file_name")))
    return df.select(*[safe_name(c) for c in MERGED_COLUMNS])
