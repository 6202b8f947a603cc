"""Language filters on made-up languages of random syllables."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from binsift.llm import language

SYLLABLES = {"xa": "ka to mi re", "xb": "ka to shu vel", "xc": "δα ρι νο κε", "rare": "zub wim kro"}


def sentence(lang: str, seed: int, words: int) -> str:
    r = random.Random(f"{lang}{seed}")
    return " ".join("".join(r.choice(SYLLABLES[lang].split()) for _ in range(r.randint(2, 3))) for _ in range(words)).capitalize() + "."


def test_held_out_texts_and_odd_rows(spark):
    rows = [(i, lang, sentence(lang, i, 5 + i % 40), "x", 1) for i, lang in enumerate(["xa"] * 80 + ["xb"] * 40 + ["xc"] * 40 + ["rare"] * 4)]
    odd = [(900, None, sentence("xc", 1, 9)), (901, "xa", None), (902, "xa", ""), (903, "xb", "12 ... 7"), (904, "xa", "q"), (905, "xb", sentence("xb", 1, 400_000)), (None, None, None)]
    docs = spark.createDataFrame([*rows, *((*r, None, None) for r in odd), rows[0]], "doc_id long, lang string, text string, score string, gram int")
    got = language.predict_language(docs, F.coalesce(F.col("doc_id") % 4 != 2, F.lit(False))).collect()
    assert len(got) == len(rows) + len(odd) + 1 and all(0 <= r["score"] <= 1 for r in got)
    found = {r["doc_id"]: r["lang_pred"] for r in got}
    assert all(found[i] == lang for i, lang, *_ in rows if i % 4 == 2)
    assert [found[i] for i in (900, 901, 902, 903, 904, 905, None)] == ["xc", "und", "und", "und", "xa", "xb", "und"]


def test_nothing_learned_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None, "a word")], "doc_id long, lang string, text string")
    assert [tuple(r) for r in language.predict_language(docs, F.lit(True)).collect()] == [(1, "und", 0.0)]
    assert language.predict_language(docs.limit(0), F.lit(True)).collect() == []


def test_filters_hold_every_gram_of_many_languages(spark):
    names = [f"l{i}" for i in range(19)]
    sets = {n: np.random.default_rng(i).integers(-(2**62), 2**62, 500) for i, n in enumerate(names)}
    shared = int(sets["l0"][0])
    rows = [(n, int(g)) for n, grams in sets.items() for g in grams] + [("l17", shared)]
    filters = language.bitmask_filters(spark.createDataFrame(rows, "lang string, gram long"), names)
    first, *others = language.slots(np.array([g for _, g in rows]).view(np.uint64))
    masks = filters[first]
    for other in others:
        masks = masks & filters[other]
    known = np.unpackbits(masks, axis=1, bitorder="little")[:, : len(names)]
    assert all(known[i, names.index(n)] for i, (n, _) in enumerate(rows)) and known[0, 17]
    assert known.sum() < len(rows) * 1.1


def test_long_texts_in_parts_count_as_whole_ones(monkeypatch):
    text = pd.Series([sentence("xa", 3, 3000), sentence("xc", 3, 2), ""])
    filters = np.random.default_rng(0).integers(0, 256, (2**language.SLOT_BITS, 1), dtype=np.uint8)
    whole = language.shares(text, filters, 8)
    monkeypatch.setattr(language, "BLOCK_CHARS", 1000)
    assert np.allclose(whole, language.shares(text, filters, 8), atol=0.01)
