"""The corpus operations applied to the tables of a folder: each job takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import decontamination, language, lexical_search, manifest, mixing, near_duplicates, neighbour_quality, quality_rules, repeated_passages, sharding, supervision, toxicity, url_rules
from .words import LOWER, UPPER

SHARDS = 40
#: Score from which a document is marked.
MARKED = 0.3
#: Which sites may be crawled: the longest fitting rule decides.
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by the rules for its address or for its aliases."""
    judged = url_rules.judge_pages(read_table(spark, folder, "pages"), url_rules.rule_table(spark, URL_RULES))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Junk counts of each document, its distance from its language, and whether it is kept."""
    return quality_rules.quality_verdicts(read_table(spark, folder, "documents"))


def _scores(scored: DataFrame, held_out: Column) -> DataFrame:
    marked = (F.col("score") >= MARKED).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", marked)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic; every fourth one by id is held out from learning."""
    held_out = supervision.fold(F.col("doc_id"), 4) == 2
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return _scores(toxicity.score_toxicity(documents, labels, ~held_out), held_out)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality; every fifth one by id is held out from learning."""
    held_out = supervision.fold(F.col("doc_id"), 5) == 0
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return _scores(neighbour_quality.score_quality(documents, labels, ~held_out), held_out)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of equal and nearly equal texts that each document belongs to."""
    return near_duplicates.duplicate_classes(read_table(spark, folder, "documents")).select("doc_id", "class_id")


def repeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold passages of 50 words or more which other documents hold too."""
    return repeated_passages.repeated_passages(read_table(spark, folder, "documents"))


def decontaminate(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark passages, with a checksum of the items found."""
    report = decontamination.contamination_report(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    checksum = F.sha2(F.array_join("items", ","), 256)
    return report.select("doc_id", "n_words", "n_hit", "n_items", checksum.alias("items_sha256"), "contaminated")


def shard(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document after a seeded shuffle into 40 shards of equal row counts."""
    documents = read_table(spark, folder, "documents")
    sized = documents.select(
        "doc_id", "text", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    placed = sharding.shard_rows(sized, SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, with the size and target of its source."""
    mixed = mixing.mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def prove_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's proof in the dataset's manifest; texts of every third document lose their capitals first, which the proof must show."""
    fields = lambda text: [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")] + [text]
    tampered = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.lit(False))
    original, changed = manifest.row_digest(*fields(F.col("text"))), manifest.row_digest(*fields(F.translate("text", UPPER, LOWER)))
    return manifest.prove_rows(read_table(spark, folder, "documents"), original, F.when(tampered, changed).otherwise(original))


def predict_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; every fourth one by id is held out from learning."""
    held_out = supervision.fold(F.col("doc_id"), 4) == 2
    found = language.predict_language(read_table(spark, folder, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def rank_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that fit each benchmark item best by their terms."""
    return lexical_search.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
