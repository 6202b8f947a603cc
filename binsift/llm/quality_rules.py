"""Rule-based text quality: counts of junk signs, and how far a text strays from its language."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored
from .words import covered, let, spaced_words

SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED = 0.3
#: Texts with fewer words have too few common words to compare with a language.
LEAST_COMPARED = 80
#: Largest Jensen-Shannon distances (0 to 1) from the language's own histograms.
MOST_CLASS_DISTANCE = 0.27
MOST_WORD_DISTANCE = 0.25

#: Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "with", "was",
    "der", "die", "und", "das", "den", "mit", "von", "ein", "zu", "ist",
    "le", "la", "les", "de", "des", "et", "un", "en", "que", "est", "pour",
    "el", "los", "las", "una", "y", "del", "por", "se", "no",
)
CLASSES = ("letters", "upper", "digits", "symbols", "marks", "spaces")


def _with_window_keys(df: DataFrame) -> DataFrame:
    """Add `keys`: a hash of each window of REPEAT_WINDOW (8) words of `words`, built from pairs, fours and eights."""
    df = df.withColumn("keys", F.transform("words", lambda w: F.xxhash64(w)))
    for step in (1, 2, 4):
        shifted = F.slice("keys", F.lit(step + 1), F.size("keys"))
        df = df.withColumn("keys", F.zip_with("keys", shifted, lambda x, y: F.xxhash64(x, y)))
    return df.withColumn("keys", F.slice("keys", F.lit(1), F.greatest(F.lit(0), F.size("keys") - REPEAT_WINDOW + 1)))


def _repeated_words(keys: Column) -> Column:
    """Words inside windows whose key occurs twice or more."""
    ordered = F.array_sort(F.transform(keys, lambda k, i: F.struct(k.alias("key"), i.alias("start"))))
    spans = let(ordered, lambda o: F.transform(
        F.filter(o, lambda x, i: (F.get(o, i - 1)["key"] == x["key"]) | (F.get(o, i + 1)["key"] == x["key"])),
        lambda x: F.struct(x["start"].alias("start"), (x["start"] + REPEAT_WINDOW).alias("end")),
    ))
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.lit(0).cast("long")).otherwise(covered(spans))


def text_counts(documents: DataFrame, *keep: str) -> DataFrame:
    """Counts over each whole text, in the columns `keep` of the document and these.

    n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines
    equal to an earlier line that has a word), n_repeat_words (words in
    repeated windows), classes and common (histograms). NULL counts as empty.
    Each select names a step, so no step is computed twice.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\r\x0b\x0c"))) > 0)
    df = documents.select(*keep, F.coalesce("text", F.lit("")).alias("text"))
    df = df.select(*keep, "text", spaced_words(F.col("text")).alias("words"), lines.alias("lines"))
    df = df.select(
        *keep, "words", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), F.length("text").alias("all"),
        # what is left without small letters is short, and quick to search again
        F.regexp_replace("text", "[a-z ]+", "").alias("rest"),
        F.filter("words", lambda w: F.lower(w).isin(*COMMON_WORDS)).alias("found"),
    )
    count = lambda pattern: F.length("rest") - F.length(F.regexp_replace("rest", pattern, ""))
    spaced = F.concat(F.lit(" "), F.lower(F.array_join("found", "  ")), F.lit(" "))
    df = _with_window_keys(df).select(
        *keep, "n_words", "word_chars", "n_dup_lines", "all", F.size("found").alias("n_found"), spaced.alias("found"), "keys",
        count(SYMBOLS + "+").cast("long").alias("n_symbols"), count(r"\p{Lu}+").alias("upper"), count("[0-9]+").alias("digits"),
        count(r"[^\p{L}\p{N}\s]+").alias("marks"),
    )
    times = [(F.length("found") - F.length(F.replace("found", F.lit(f" {w} "), F.lit("")))) / (len(w) + 2) for w in COMMON_WORDS]
    spaces = F.col("all") - F.col("word_chars")
    letters = F.col("word_chars") - F.col("upper") - F.col("digits") - F.col("marks")
    return df.select(
        *keep, "n_words", "word_chars", "n_symbols", "n_dup_lines", _repeated_words(F.col("keys")).alias("n_repeat_words"),
        F.array(letters, "upper", "digits", "n_symbols", F.col("marks") - F.col("n_symbols"), spaces).cast("array<long>").alias("classes"),
        F.array(*times, F.col("n_words") - F.col("n_found")).cast("array<long>").alias("common"),
    )


def divergence(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (base 2) of two histograms of equal length; 0 if one of them is empty."""
    total = lambda h: F.aggregate(h, F.lit(0.0), lambda a, x: a + x)
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    terms = let(F.struct(total(counts).alias("p"), total(reference).alias("q")), lambda n: F.zip_with(
        counts, reference, lambda x, y: let(F.struct(F.try_divide(x, n["p"]).alias("p"), F.try_divide(y, n["q"]).alias("q")), lambda s: (
            part(s["p"], (s["p"] + s["q"]) / 2) + part(s["q"], (s["p"] + s["q"]) / 2)) / 2),
    ))
    return F.coalesce(F.sqrt(F.greatest(F.lit(0.0), total(terms))), F.lit(0.0))


def quality_verdicts(documents: DataFrame) -> DataFrame:
    """Judge each document: its counts, base_failed, both distances, and kept.

    The reference of a language is the sum of the histograms of all its
    documents; NULL is a language of its own. base_failed means under
    LEAST_WORDS words or more than MOST_REPEATED of them repeated. kept needs
    the base rules and both distances within bounds; the common words count
    from LEAST_COMPARED words on. Repeated rows are judged alike; an empty
    table gives an empty result.
    """
    counts = stored(text_counts(documents, "doc_id", "lang"), "text-counts")
    sums = [F.sum(F.col("classes")[i]).alias(f"c{i}") for i in range(len(CLASSES))]
    sums += [F.sum(F.col("common")[i]).alias(f"w{i}") for i in range(len(COMMON_WORDS) + 1)]
    languages = counts.groupBy(F.col("lang").alias("language")).agg(*sums)
    languages = languages.select(
        "language", F.array(*(f"c{i}" for i in range(len(CLASSES)))).alias("of_classes"),
        F.array(*(f"w{i}" for i in range(len(COMMON_WORDS) + 1))).alias("of_words"),
    )
    judged = counts.join(languages, F.col("lang").eqNullSafe(F.col("language")), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        divergence(F.col("classes"), F.col("of_classes")).alias("class_distance"),
        divergence(F.col("common"), F.col("of_words")).alias("word_distance"),
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > int(100 * MOST_REPEATED) * F.col("n_words"))
    strange = (F.col("class_distance") > MOST_CLASS_DISTANCE) | ((F.col("n_words") >= LEAST_COMPARED) & (F.col("word_distance") > MOST_WORD_DISTANCE))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & ~strange)
