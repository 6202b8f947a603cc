"""Ranked search against a plain scoring of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from binsift.llm import lexical_search


def words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain_ranking(docs, items, k):
    """Scores of all documents for all items, from the definition."""
    counts = [(i, Counter(words(t)), len(words(t))) for i, t in docs]
    n, total = sum(m > 0 for *_, m in counts), sum(m for *_, m in counts)
    holders = Counter(t for _, c, _ in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc_id, c, length in counts:
            m = 100 - 50 + 50 * length * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(words(text)) if c[t])
            scores += [(-score, doc_id is None, doc_id or 0, doc_id)] if score > 0 else []
        out += [(item, r + 1, s[3], -s[0]) for r, s in enumerate(sorted(scores)[:k])]
    return out


@pytest.mark.parametrize(("blocks", "most_terms"), [(8192, 1_000_000), (7, 3)])
def test_ranking_equals_plain_scores(spark, monkeypatch, blocks, most_terms):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", blocks)
    monkeypatch.setattr(lexical_search, "MOST_TERMS", most_terms)
    monkeypatch.setattr(lexical_search, "MOST_QUERIES", 4)
    monkeypatch.setattr(lexical_search, "AT_ONCE", 8)
    r = random.Random(3)
    vocabulary = [f"{a}{b}" for a in ("Da", "é", "x1", "Öl", "no") for b in range(12)]
    text = lambda n: r.choice(" -\n").join(r.choices(vocabulary, weights=range(1, 61), k=n))
    docs = [(i, text(r.choice((1, 5, 40, 300)))) for i in range(150)]
    docs += [(500, docs[7][1]), docs[7], (None, docs[7][1]), (501, None), (502, " -\0"), (503, "DA3 " * 50_000)]
    items = [(i, text(6)) for i in range(9)] + [(9, None), (10, "unheard"), (3, "Da3 da3"), (11, "É1 ÖL3")]
    merged = {}
    for i, t in items:
        merged[i] = f"{merged.get(i, '')} {t or ''}"
    docs_df = spark.createDataFrame([(*d, 1, "x", 2.0) for d in docs], "doc_id long, text string, term int, terms string, score double")
    got = lexical_search.rank_documents(docs_df, spark.createDataFrame(items, "item_id long, text string"), 20)
    key = lambda row: (row[0], row[1])
    assert sorted(map(tuple, got.collect()), key=key) == sorted(plain_ranking(docs, merged.items(), 20), key=key)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([("q", "b")], "item_id string, text string")
    assert [r["doc_id"] for r in lexical_search.rank_documents(docs, items).collect()] == [1]
    assert lexical_search.rank_documents(docs.limit(0), items).collect() == [] == lexical_search.rank_documents(docs, items.limit(0)).collect()


def test_treap_finds_the_best_columns():
    r = np.random.default_rng(5)
    grid = np.where(r.random((40, 64)) < 0.2, r.integers(1, 1000, (40, 64)), 0)
    row, place = np.nonzero(grid)
    masks, maxima = lexical_search.build_treap(row.astype(np.int32), place.astype(np.int32), grid[row, place].astype(np.int32), 6)
    treap, rows, weights = lexical_search.Treap(6, masks.tobytes(), maxima.tobytes()), np.array([1, 8, 30]), np.array([5, 1, 9])
    scores = weights @ grid[rows]
    places, found = treap.best(rows, weights, 10, 1)
    least = np.sort(scores)[-10]
    assert dict(zip(places.tolist(), found.tolist(), strict=True)) == {i: s for i, s in enumerate(scores.tolist()) if s >= max(1, least)}
