"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import scratch_folder


#: Whether Spark removes the shuffle files of a query when it ends, instead of when the driver next collects garbage.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table below spark.checkpoint.dir and read it back.

    Later steps read the files instead of repeating the work, and a lost
    executor costs only the tasks it ran. The shuffle files behind the table
    are of no more use and go at once.
    """
    spark = df.sparkSession
    path, before = scratch_folder(spark, name), spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(CLEANUP)
        else:
            spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
