"""Find and remove benchmark passages in training documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored
from .words import covered, plain_words

WINDOW = 13
#: Most windows that are sent to every executor (about 200 bytes each).
BROADCAST_WINDOWS = 1_000_000


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each distinct run of `window` words of the items, with the items that hold it.

    An item with fewer words is one run of all its words; one without words
    gives none. Columns: key (hash of the words), gram (the words), items.
    """
    words = benchmark.select(F.col("item_id").cast("string").alias("item"), plain_words(F.col("text")).alias("words")).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - window + 1))
    grams = words.select("item", "words", F.explode(starts).alias("at")).select("item", F.slice("words", F.col("at"), F.lit(window)).alias("gram"))
    return grams.groupBy("gram").agg(F.collect_set("item").alias("items")).select(F.xxhash64("gram").alias("key"), "gram", "items")


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """For each document its word count, the word spans equal to benchmark windows, and their items.

    Columns: doc_id, digest (MD5 of the text), n_words, spans (array of start
    and end, 0-based, end exclusive), items. Every start of every text is
    looked up by the hash of its window in the set of benchmark windows, and a
    hit is verified word by word. The set goes to all executors while it has
    at most BROADCAST_WINDOWS entries; a larger one is joined by a shuffle.
    NULL and empty texts have no words; repeated rows give repeated results.
    """
    grams = stored(benchmark_windows(benchmark, window), "benchmark-windows")
    lengths = sorted({r[0] for r in grams.select(F.size("gram")).distinct().collect()} or {window})
    # one row without a window keeps each document in the result
    itself = F.lit(0).cast("long")
    marker = grams.sparkSession.range(1).select(itself.alias("key"), F.lit(None).cast("array<string>").alias("gram"), F.lit(None).cast("array<string>").alias("items"))
    known = grams.unionByName(marker)
    if grams.count() <= BROADCAST_WINDOWS:
        known = F.broadcast(known)
    docs = documents.select("doc_id", F.md5("text").alias("digest"), plain_words(F.col("text")).alias("words"))
    docs = docs.select("*", F.size("words").cast("long").alias("n_words"), F.explode(F.array(*map(F.lit, lengths))).alias("length"))
    first = F.when(F.col("length") == lengths[0], 0).otherwise(1)
    starts = docs.select("*", F.explode(F.sequence(first, F.greatest(first, F.size("words") - F.col("length") + 1))).alias("at"))
    here = F.slice("words", F.greatest(F.col("at"), F.lit(1)), F.col("length"))
    probes = starts.select(
        "doc_id", "digest", "n_words", "at", "length", here.alias("here"), F.when(F.col("at") == 0, itself).otherwise(F.xxhash64(here)).alias("key")
    ).filter((F.col("at") == 0) | (F.size("here") == F.col("length")))  # a text shorter than the window has no such window
    found = probes.join(known, "key").filter(F.when(F.col("at") == 0, F.col("gram").isNull()).otherwise(F.col("gram") == F.col("here")))
    span = F.struct((F.col("at") - 1).alias("start"), (F.col("at") - 1 + F.col("length")).alias("end"))
    per_text = found.groupBy("doc_id", "digest", "n_words").agg(
        F.count(F.when(F.col("at") == 0, 1)).alias("rows"),
        F.collect_set(F.when(F.col("at") > 0, span)).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    return per_text.select("doc_id", "digest", "n_words", "spans", "items", F.explode(F.expr("array_repeat(0, int(rows))")).alias("row")).drop("row")


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """Whether benchmark passages make up at least a twentieth of the words."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: words, words inside benchmark windows, items found, verdict."""
    found = benchmark_overlap(documents, benchmark).withColumn("n_hit", covered(F.col("spans")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), "items",
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their own columns."""
    found = benchmark_overlap(documents, benchmark)
    bad = found.filter(is_contaminated(covered(F.col("spans")), F.col("n_words"))).select(F.col("digest").alias("__digest")).distinct()
    return documents.join(bad, F.md5(documents["text"]) == F.col("__digest"), "left_anti")


def cut_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All documents, with the words of benchmark passages cut out of the text.

    A word goes with the separators that follow it; texts without a hit stay as they are.
    """
    found = benchmark_overlap(documents, benchmark).filter(F.size("spans") > 0)
    found = found.groupBy(F.col("digest").alias("__digest")).agg(F.first("spans").alias("__spans"))
    joined = documents.join(found, F.md5(documents["text"]) == F.col("__digest"), "left")
    parts = F.regexp_extract_all("text", F.lit(r"([^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*)"))
    kept = F.filter(parts, lambda _, i: ~F.exists("__spans", lambda s: (s["start"] <= i) & (i < s["end"])))
    text = F.when(F.col("__spans").isNull(), F.col("text")).otherwise(F.array_join(kept, ""))
    return joined.withColumn("text", text).select(documents.columns)
