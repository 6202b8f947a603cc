"""Language of a text, from filters that tell for a letter n-gram all languages that use it."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .near_duplicates import mixed
from .storage import stored

#: Characters of an n-gram; a gap between words counts as one.
GRAM = 4
#: Texts learned from for each language, and the n-grams kept of each: those in most texts.
LEARN_TEXTS, LEARN_GRAMS = 4_000, 30_000
#: An n-gram belongs to a language if it is in one of so many of its texts, so stray foreign words teach nothing.
ONE_TEXT_IN = 200
#: Slots of the Bloom filters, and slots that an n-gram sets. 30,000 n-grams fill 16% of them, so 0.4% of others seem known.
SLOT_BITS, PROBES = 19, 3
#: Characters handled at a time, which bounds the memory of a task.
BLOCK_CHARS = 1_000_000

UNKNOWN = "und"


@cache
def _in_words() -> np.ndarray:
    """Which code points belong to words: letters and the marks on them."""
    return np.array([unicodedata.category(chr(c))[0] in "LM" for c in range(sys.maxunicode + 1)])


def text_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of some texts, and the number of the text each one comes from.

    Capitals count as small letters, and whatever stands between words as one gap.
    """
    joined = [f" {t} ".lower() for t in texts]
    codes = np.frombuffer("".join(joined).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    text = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in joined])
    word = _in_words()[codes]
    kept = word | np.r_[True, word[:-1]]
    kept[1:] |= text[1:] != text[:-1]
    codes, text = np.where(word, codes, 0)[kept].astype(np.uint64), text[kept]
    n = max(0, len(codes) - GRAM + 1)
    grams = codes[:n].copy()
    for i in range(1, GRAM):
        grams *= np.uint64(0x9E3779B97F4A7C15)
        grams += codes[i : i + n]
    inside = text[:n] == text[GRAM - 1 :]
    return mixed(grams[inside], 1), text[:n][inside]


def slots(grams: np.ndarray) -> list[np.ndarray]:
    """The PROBES slots of each n-gram: separate bits of its hash."""
    return [(grams >> np.uint64(i * SLOT_BITS) & np.uint64(2**SLOT_BITS - 1)).astype(np.int64) for i in range(PROBES)]


def _pieces(texts: pd.Series) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Texts in blocks of about BLOCK_CHARS characters, with the number of each; longer texts come in parts that share GRAM - 1 characters."""
    numbers, block, size = [], [], 0
    for i, text in enumerate(texts):
        for start in range(0, max(1, len(text)), BLOCK_CHARS):
            part = text[start : start + BLOCK_CHARS + GRAM - 1]
            numbers.append(i)
            block.append(part)
            size += len(part)
            if size >= BLOCK_CHARS:
                yield np.array(numbers), block
                numbers, block, size = [], [], 0
    if block:
        yield np.array(numbers), block


def language_grams(usable: DataFrame, languages: DataFrame) -> DataFrame:
    """The n-grams that tell a language: lang, gram, from about LEARN_TEXTS texts of each language at most.

    `languages` has the number of texts `n` of each `lang`. The texts are picked
    by a hash of their ids, so reruns learn the same.
    """
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    texts = usable.select("doc_id", "lang", "text").join(languages, "lang").filter(part * F.col("n") < 1_000_000 * LEARN_TEXTS)

    def in_texts(batches):
        for batch in batches:
            for numbers, block in _pieces(batch["text"]):
                grams, text = text_grams(block)
                once = pd.DataFrame({"text": numbers[text], "gram": grams.view(np.int64)}).drop_duplicates()
                once["lang"] = batch["lang"].to_numpy()[once["text"]]
                yield once.groupby(["lang", "gram"], as_index=False).agg(texts=("text", "size"))

    of_language = texts.groupBy("lang").agg(F.count(F.lit(1)).alias("all"))
    grams = texts.select("lang", "text").mapInPandas(in_texts, "lang string, gram long, texts long")
    grams = grams.groupBy("lang", "gram").agg(F.sum("texts").alias("texts")).join(of_language, "lang").filter(F.col("texts") * ONE_TEXT_IN >= F.col("all"))
    by_texts = Window.partitionBy("lang").orderBy(F.desc("texts"), "gram")
    return grams.withColumn("__row", F.row_number().over(by_texts)).filter(F.col("__row") <= LEARN_GRAMS).select("lang", "gram")


def bitmask_filters(grams: DataFrame, languages: list[str]) -> np.ndarray:
    """For each slot a row of bytes with one bit for each of the languages.

    One look at an n-gram's slots thus tells all languages that have it. The
    result holds 2**SLOT_BITS bits for each language, whatever was learned from.
    """
    filters = np.zeros((2**SLOT_BITS, -(-max(1, len(languages)) // 8)), dtype=np.uint8)

    @F.pandas_udf("array<long>")
    def places(gram: pd.Series) -> pd.Series:
        return pd.Series(list(np.stack(slots(gram.to_numpy().view(np.uint64)), axis=1)))

    number = F.array_position(F.array(*map(F.lit, languages)).cast("array<string>"), F.col("lang")) - 1
    bits = grams.select(F.explode(places("gram")).alias("slot"), number.alias("number")).groupBy("slot", F.floor(F.col("number") / 8).alias("byte"))
    masks = bits.agg(F.bit_or(F.call_function("shiftleft", F.lit(1), (F.col("number") % 8).cast("int"))).alias("mask")).toPandas()
    filters[masks["slot"].to_numpy(dtype=np.int64), masks["byte"].to_numpy(dtype=np.int64)] = masks["mask"].to_numpy(dtype=np.uint8)
    return filters


def shares(texts: pd.Series, filters: np.ndarray, languages: int) -> np.ndarray:
    """For each text and language, the share of the text's n-grams that the language has, less those that only seem to be there."""
    seeming = np.array([(filters[:, i // 8] >> (i % 8) & 1).mean() for i in range(languages)]) ** PROBES
    hits, total = np.zeros((len(texts), languages)), np.zeros(len(texts))
    for numbers, block in _pieces(texts):
        grams, text = text_grams(block)
        first, *others = slots(grams)
        counts = np.bincount(text, minlength=len(block))
        np.add.at(total, numbers, counts)
        for byte in range(filters.shape[1]):
            column = np.ascontiguousarray(filters[:, byte])
            mask = column[first]
            for other in others:
                mask &= column[other]
            # all n-grams of a text with one mask count at once
            masks = np.bincount(text * 256 + mask, minlength=256 * len(block)).reshape(len(block), 256)
            known = masks @ (np.arange(256)[:, None] >> np.arange(8) & 1)
            np.add.at(hits, (numbers[:, None], np.arange(8 * byte, min(languages, 8 * byte + 8))), known[:, : languages - 8 * byte])
    found = hits / np.maximum(total, 1)[:, None]
    return np.clip((found - seeming) / (1 - seeming), 0, 1)


def predict_language(documents: DataFrame, learn: Column) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of each document, learned from the `lang` of the rows with `learn` true.

    The language with the largest share of the text's n-grams wins; the score
    is that share. Among equals the language with most texts to learn from
    wins, also if no n-gram is known. NULL texts, texts without a letter, and all texts if nothing could
    be learned, are `und` with score 0. Repeated rows are judged alike; an
    empty table gives an empty result.
    """
    usable = documents.filter(learn & F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = stored(usable.groupBy("lang").agg(F.count(F.lit(1)).alias("n")), "languages")
    languages = [r["lang"] for r in counts.orderBy(F.desc("n"), "lang").collect()]
    filters = bitmask_filters(stored(language_grams(usable, counts), "language-grams"), languages)

    @F.pandas_udf("lang_pred string, score double")
    def judged(texts: pd.Series) -> pd.DataFrame:
        texts = texts.fillna("")
        lettered = texts.map(lambda t: any(map(str.isalpha, t))).to_numpy(dtype=bool)
        if not languages or not lettered.any():
            return pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0})
        found = shares(texts, filters, len(languages))
        best = np.array(languages, dtype=object)[found.argmax(axis=1)]
        return pd.DataFrame({"lang_pred": np.where(lettered, best, UNKNOWN), "score": np.where(lettered, found.max(axis=1), 0.0)})

    return documents.select("doc_id", judged("text").alias("j")).select("doc_id", "j.lang_pred", "j.score")
