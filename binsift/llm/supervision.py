"""Labelled rows for learning, apart from rows held out for evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold 0 .. folds-1 of a document, by its id alone; NULL ids count as an empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, learn: Column, rows: int) -> DataFrame:
    """`text` and `label` (0 or 1) of at most `rows` labelled documents for which `learn` holds.

    The rows are picked by a hash of their id, so reruns learn from the same
    ones, and only their ids travel: the documents are not shuffled. NULL
    labels are left out; of several labels of one document the largest counts.
    """
    usable = labels.filter(learn & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    usable = usable.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    picked = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label")
