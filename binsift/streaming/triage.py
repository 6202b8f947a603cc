"""Continuous triage: samples read as a stream, reports appended per micro-batch.

The corpus folder is read with Structured Streaming's file source; the
catalog, detector reports and digests are static tables looked up by every
micro-batch. Each micro-batch writes its report rows to ``batch=<id>`` below
the output folder with overwrite semantics, so a batch replayed after a
restart replaces its own rows: the checkpointed progress plus idempotent
batch output gives no loss and no repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans import triage as T

BINARIES_DDL = "path string, family string, length bigint, content binary, modified_at timestamp"


def start_stream_triage(
    spark: SparkSession, inputs: T.TriageInputs, source: str, out_dir: str, checkpoint: str,
    files_per_batch: int | None = None,
):
    """Start the streaming triage query; returns the StreamingQuery (trigger: all available data).

    ``files_per_batch`` bounds the files of one micro-batch (unset: all new files).
    """
    compiled = T.compiled_catalog(inputs)
    reader = spark.readStream.schema(BINARIES_DDL)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        res = T.analyze_corpus(inputs.with_binaries(batch), with_digests=False, compiled=compiled)
        rows = T.results_report(res)
        rows.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    return (
        stream.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_triage(spark: SparkSession, inputs: T.TriageInputs, source: str, out_dir: str, checkpoint: str) -> DataFrame:
    """Run the stream over all available files and return the accumulated report rows."""
    query = start_stream_triage(spark, inputs, source, out_dir, checkpoint)
    query.awaitTermination()
    return spark.read.parquet(out_dir).drop("batch")
