"""Readers for the stored tables of a triage deployment (Parquet folders)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the session has cores.

    Parsing and matching cost CPU per byte of content, so a corpus stored as
    one large file (one row group) would otherwise run in one task. A scan
    that already has at least one partition per core is returned unchanged,
    so on a large corpus the content is never shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def binaries(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus: one row per file (path, family, length, content, modified_at)."""
    return spread(read_table(spark, folder, "binaries"))
