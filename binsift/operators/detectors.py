"""Reports of the outside detector: parse, clean, keep the newest, attach.

The detector runs elsewhere and leaves one JSON text per run. Parsing uses
``from_json`` with a declared schema and a corrupt-record column, so a bad
report is kept with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .report import is_one_json_value

RAW_SCHEMA = (
    "detects array<struct<filetype:string,"
    "values:array<struct<type:string,name:string,version:string,options:string,string:string>>>>, "
    "_corrupt string"
)
VALUES_TYPE = "array<struct<type:string,name:string,version:string,options:string>>"
DIE_TYPE = f"struct<filetype:string,values:{VALUES_TYPE}>"


def _dash_null(c):
    return F.when(c != "-", c)


def ingest_detector_reports(reports: DataFrame) -> DataFrame:
    """One cleaned report per detector run, with ``error`` naming why a report is unusable.

    error: 'null' (NULL or empty), 'malformed' (invalid JSON), 'no_detects',
    'detects_count' (not exactly one element), NULL when usable.
    """
    raw = F.col("report")
    parsed = F.from_json(raw, RAW_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
    df = reports.withColumn("_p", parsed)
    empty = raw.isNull() | (raw == "")
    is_object = F.trim(raw).startswith("{")
    malformed = ~is_one_json_value(raw) | (is_object & (F.col("_p").isNull() | F.col("_p._corrupt").isNotNull()))
    detects = F.when(is_object, F.col("_p.detects"))
    error = (
        F.when(empty, F.lit("null"))
        .when(malformed, F.lit("malformed"))
        .when(detects.isNull(), F.lit("no_detects"))
        .when(F.size(detects) != 1, F.lit("detects_count"))
    )
    df = df.withColumn("error", error)
    first = F.get(detects, 0)
    values = F.transform(
        first["values"],
        lambda v: F.struct(
            v["type"].alias("type"), v["name"].alias("name"),
            _dash_null(v["version"]).alias("version"), _dash_null(v["options"]).alias("options"),
        ),
    )
    ok = F.col("error").isNull()
    return df.select(
        F.lower("sha256").alias("sha256"),
        "scanned_at",
        F.when(ok, first["filetype"]).alias("filetype"),
        F.when(ok, values).cast(VALUES_TYPE).alias("values"),
        "error",
        "report",
    )


def clean_detector_values(reports: DataFrame) -> DataFrame:
    """One row per value entry of each usable report (pos 0-based), dashes turned NULL."""
    ing = ingest_detector_reports(reports).filter(F.col("error").isNull() & F.col("values").isNotNull())
    return ing.select("sha256", "scanned_at", F.posexplode("values").alias("pos", "v")).select(
        "sha256", "scanned_at", F.col("pos").cast("int"), "v.type", "v.name", "v.version", "v.options"
    )


def newest_reports(ingested: DataFrame) -> DataFrame:
    """Reduce usable reports to the newest per sha256; ties go to the smaller raw text.

    The reduction is associative and commutative, so merging batches in any
    split and order gives the same table (see :func:`merge_latest`).
    """
    usable = ingested.filter(F.col("error").isNull())
    key = F.struct(
        (-F.unix_micros("scanned_at")).alias("neg_ts"), F.col("report").alias("report"),
        F.col("scanned_at").alias("scanned_at"), F.col("filetype").alias("filetype"), F.col("values").alias("values"),
    )
    best = usable.groupBy("sha256").agg(F.min(key).alias("b"))
    return best.select("sha256", "b.scanned_at", "b.filetype", "b.values", "b.report")


def merge_latest(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of raw detector runs into a latest-report table (sha256 unique)."""
    incoming = ingest_detector_reports(batch)
    existing = target.select("sha256", "scanned_at", "filetype", "values", F.lit(None).cast("string").alias("error"), "report")
    return newest_reports(existing.unionByName(incoming))


def upsert_latest(spark, target_root: str, batch: DataFrame) -> str:
    """Merge a batch of raw detector runs into the latest-report table below ``target_root``.

    Each merge writes a new version folder (``v=<n>``) from the previous
    version and the batch, keyed by sha256, so a reader never sees a half
    written table and a failed merge leaves the previous version intact.
    Returns the path of the new version.
    """
    from ..sources.files import list_subfolders

    versions = sorted(int(v[2:]) for v in list_subfolders(spark, target_root) if v.startswith("v=") and v[2:].isdigit())
    if versions:
        previous = spark.read.parquet(f"{target_root}/v={versions[-1]}")
        merged = merge_latest(previous, batch)
    else:
        merged = newest_reports(ingest_detector_reports(batch))
    path = f"{target_root}/v={(versions[-1] + 1) if versions else 0}"
    merged.write.parquet(path)
    return path


def latest_detector_reports(reports: DataFrame) -> DataFrame:
    """The newest usable report of each sample (lower-cased sha256)."""
    return newest_reports(ingest_detector_reports(reports)).select("sha256", "scanned_at", "filetype", "values")


def attach_detector_reports(samples: DataFrame, reports: DataFrame) -> DataFrame:
    """Samples with ``die`` = newest usable report (filetype, values) matched on lower-cased identity."""
    latest = latest_detector_reports(reports).select(
        F.col("sha256").alias("_sha"), F.struct("filetype", "values").cast(DIE_TYPE).alias("die")
    )
    return samples.join(latest, F.lower(samples["sha256"]) == latest["_sha"], "left").drop("_sha")


def digest_table(digests: DataFrame) -> DataFrame:
    """One row per lower-cased identity: each digest the smallest non-NULL value by code point.

    Exact repeats cannot change a minimum, so they need no separate removal
    (and the wide rows no extra shuffle); the minimum is combined map-side.
    """
    return digests.groupBy(F.lower("sha256").alias("_sha")).agg(
        F.min("ssdeep").alias("ssdeep"), F.min("tlsh").alias("tlsh"), F.min("sdhash").alias("sdhash"),
        F.min("impfuzzy").alias("impfuzzy"),
    )


def attach_digests(samples: DataFrame, digests: DataFrame, imphash: DataFrame) -> DataFrame:
    """Samples with the five digests: imphash computed (PE only), the others from the digest table.

    ``imphash`` holds (path, imphash) for paths with import rows; a PE sample
    without import rows gets ''.
    """
    table = digest_table(digests)
    df = samples.join(table, F.lower(samples["sha256"]) == table["_sha"], "left").drop("_sha")
    df = df.join(imphash.withColumnRenamed("imphash", "_imphash"), "path", "left")
    is_pe = F.col("format") == "pe"
    return df.withColumn("imphash", F.when(is_pe, F.coalesce(F.col("_imphash"), F.lit("")))).withColumn(
        "impfuzzy", F.when(is_pe, F.col("impfuzzy"))
    ).drop("_imphash")
