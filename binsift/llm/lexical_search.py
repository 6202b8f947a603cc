"""Ranked search by terms: exact best documents of each query from treaps over the grid of terms and documents."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored
from .words import plain_words

#: Documents and postings after which a new block of the grid begins.
BLOCK_DOCUMENTS, BLOCK_POSTINGS = 8_192, 4_000_000
#: Up to so many terms the index covers only the terms that are asked for; beyond, every term.
MOST_TERMS = 1_000_000
#: Queries that go to all tasks at once; more are answered in several passes.
MOST_QUERIES = 10_000
#: Ranges of documents looked into at a time, best first.
AT_ONCE = 256
#: Stands for NULL ids, so that they come last among equal scores.
NO_ID = 2**63 - 1

#: Capitals A-Z become small, and all other ASCII characters but digits and letters separate terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))

GRID = "doc_ids array<long>, lengths array<long>, terms array<string>, holders array<long>, row binary, place binary, times binary"
INDEX = "doc_ids array<long>, terms array<string>, height int, masks binary, maxima binary"

#: For a mask of children and a child: how many children come before it.
BEFORE = np.array([[bin(mask & ((1 << child) - 1)).count("1") for child in range(4)] for mask in range(16)], dtype=np.int32)
CHILDREN = np.array([bin(mask).count("1") for mask in range(16)], dtype=np.int32)


def term_grid(documents: DataFrame, wanted: frozenset[bytes] | None) -> DataFrame:
    """How often each term stands in each document, in blocks of documents.

    A block lists its documents with their numbers of terms, shortest first, so
    documents of like weight lie together; likewise its terms, by how many
    documents hold them. Only `wanted` terms have rows, or all if it is None.
    """

    def block(ids: list[int], lengths: list[int], counts: list[dict[bytes, int]]) -> pd.DataFrame:
        order = np.argsort(lengths, kind="stable")
        holders = Counter(t for c in counts for t in c)
        terms = sorted(holders, key=lambda t: (holders[t], t))
        row_of = {t: i for i, t in enumerate(terms)}
        counts = [counts[i] for i in order]
        row = np.fromiter((row_of[t] for c in counts for t in c), dtype=np.int32)
        place = np.repeat(np.arange(len(counts), dtype=np.int32), [len(c) for c in counts])
        times = np.fromiter((n for c in counts for n in c.values()), dtype=np.int32)
        return pd.DataFrame([(
            np.array(ids)[order], np.array(lengths)[order], [t.decode("utf-8", "replace") for t in terms], [holders[t] for t in terms],
            row.tobytes(), place.tobytes(), times.tobytes(),
        )], columns=["doc_ids", "lengths", "terms", "holders", "row", "place", "times"])

    def blocks(batches):
        ids, lengths, counts, postings = [], [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                words = bytes(text).translate(TERM_BYTES).split()
                if words:
                    found = Counter(words)
                    counts.append(found if wanted is None else {t: found[t] for t in found.keys() & wanted})
                    ids.append(doc_id)
                    lengths.append(len(words))
                    postings += len(counts[-1])
                if len(ids) >= BLOCK_DOCUMENTS or postings >= BLOCK_POSTINGS:
                    yield block(ids, lengths, counts)
                    ids, lengths, counts, postings = [], [], [], 0
        if ids:
            yield block(ids, lengths, counts)

    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return stored(texts.mapInPandas(blocks, GRID), "term-grid")


def build_treap(row: np.ndarray, place: np.ndarray, values: np.ndarray, height: int) -> tuple[np.ndarray, np.ndarray]:
    """A quadtree over the filled cells of a square grid of side 2**height: child masks, and each node's largest value.

    Nodes are numbered from the root down. Empty quarters take no space: a mask
    tells which of the four exist, and the masks before it where they are.
    """
    code = np.zeros(len(row), dtype=np.int64)
    for bit in range(height):
        code |= (row.astype(np.int64) >> bit & 1) << (2 * bit + 1) | (place.astype(np.int64) >> bit & 1) << (2 * bit)
    order = np.argsort(code)
    code, values = code[order], values[order]
    masks, maxima = [], [values]
    for _ in range(height):
        starts = np.flatnonzero(np.r_[True, code[1:] >> 2 != code[:-1] >> 2]) if len(code) else np.zeros(0, dtype=np.int64)
        masks.append(np.bitwise_or.reduceat(1 << (code & 3), starts).astype(np.uint8) if len(code) else np.zeros(0, dtype=np.uint8))
        values = np.maximum.reduceat(values, starts) if len(code) else values
        maxima.append(values)
        code = code[starts] >> 2
    return np.concatenate([*masks[::-1], np.zeros(0, dtype=np.uint8)]), np.concatenate(maxima[::-1])


def treap_index(grid: DataFrame, documents: int, terms: int) -> DataFrame:
    """The blocks of a grid as treaps over the weight of each term in each document; `terms` are those of all documents."""

    def build(batches):
        for batch in batches:
            for b in batch.itertuples():
                row, place, times = (np.frombuffer(x, dtype=np.int32) for x in (b.row, b.place, b.times))
                length = 50 + 50 * b.lengths.astype(np.int64) * documents // terms
                weight = 1_000_000_000 * times.astype(np.int64) // (1000 * times + 20 * length[place])
                height = max(1, int(max(len(b.terms), len(b.doc_ids)) - 1).bit_length())
                masks, maxima = build_treap(row, place, weight.astype(np.int32), height)
                yield pd.DataFrame([(b.doc_ids, b.terms, height, masks.tobytes(), maxima.tobytes())], columns=["doc_ids", "terms", "height", "masks", "maxima"])

    return stored(grid.mapInPandas(build, INDEX), "treap-index")


class Treap:
    """A stored treap, ready for searches."""

    def __init__(self, height: int, masks: bytes, maxima: bytes):
        self.height, self.masks, self.maxima = height, np.frombuffer(masks, dtype=np.uint8), np.frombuffer(maxima, dtype=np.int32)
        children = CHILDREN[self.masks]
        self.first = 1 + np.cumsum(children) - children

    def best(self, rows: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of all columns that may be among the k best with a score of `least` or more.

        The score of a column is the sum of weight times value over the rows.
        All rows descend together, each on its own path of cells over one range
        of columns. The largest values of these cells bound the scores in the
        range, so ranges are opened best first, until none can reach the k-th
        best score found. Columns equal to that score are returned too.
        """
        nodes, level, start = np.zeros((1, len(rows)), dtype=np.int64), np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64)
        bound = np.array([int(weights.sum()) * int(self.maxima[0]) if len(self.maxima) else 0])
        places, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        while len(bound):
            order = np.argsort(-bound)
            now, later = order[:AT_ONCE], order[AT_ONCE:]
            half = self.height - 1 - level[now]
            parent, half = nodes[now], np.r_[half, half]
            mask = np.where(parent >= 0, self.masks[parent], 0)
            child = (rows >> half[: len(now), None] & 1) * 2
            child = np.concatenate([child, child + 1])
            parent, mask = np.concatenate([parent, parent]), np.concatenate([mask, mask])
            inner = np.where(mask >> child & 1, self.first[parent] + BEFORE[mask, child], -1)
            reach = np.where(inner >= 0, self.maxima[inner], 0).astype(np.int64) @ weights
            begin = np.r_[start[now], start[now] + (1 << half[len(now) :])]
            depth = np.r_[level[now], level[now]] + 1
            done = (depth == self.height) & (reach >= least)
            places, scores = np.r_[places, begin[done]], np.r_[scores, reach[done]]
            if len(scores) >= k:
                least = max(least, int(np.partition(scores, -k)[-k]))
                places, scores = places[scores >= least], scores[scores >= least]
            more, rest = (depth < self.height) & (reach >= least), later[bound[later] >= least]
            nodes, level = np.concatenate([inner[more], nodes[rest]]), np.r_[depth[more], level[rest]]
            start, bound = np.r_[begin[more], start[rest]], np.r_[reach[more], bound[rest]]
        return places, scores


def _search(index: DataFrame, queries: pd.DataFrame, item: str, k: int) -> DataFrame:
    """The k best documents of each query in each part of the index."""
    asked = [(q.item_id, list(q.terms), np.array(q.weights, dtype=np.int64)) for q in queries.itertuples()]

    def search(batches):
        best = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)) for _ in asked]
        for batch in batches:
            for b in batch.itertuples():
                treap, row_of = Treap(b.height, b.masks, b.maxima), {t: i for i, t in enumerate(b.terms)}
                for i, (_, terms, weights) in enumerate(asked):
                    here = np.array([t in row_of for t in terms])
                    if not here.any():
                        continue
                    ids, scores = best[i]
                    places, found = treap.best(np.array([row_of[t] for t in terms if t in row_of]), weights[here], k, int(scores[-1]) if len(scores) == k else 1)
                    ids, scores = np.r_[ids, b.doc_ids[places]], np.r_[scores, found]
                    order = np.lexsort((ids, -scores))[:k]
                    best[i] = ids[order], scores[order]
        for (item_id, _, _), (ids, scores) in zip(asked, best, strict=True):
            yield pd.DataFrame({"item_id": pd.Series([item_id] * len(ids), dtype=object), "doc_id": ids, "score": scores})

    return index.mapInPandas(search, f"item_id {item}, doc_id long, score long")


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The k documents with the highest scores above 0 for each item: item_id, rank, doc_id, score.

    Terms are runs of digits, letters and non-ASCII characters, with A-Z
    lower-cased. A term weighs more the fewer documents hold it; in a document
    it counts more the more often it stands there and the shorter the document
    is. Equal scores go by ascending doc_id, NULL last. Every row of
    `documents` is one document, repeated ones too; rows of `items` with one
    item_id are one query, whose terms count once. Items without a known term
    and empty tables give no rows.
    """
    terms = items.select("item_id", F.explode(plain_words(F.col("text"))).alias("term")).distinct()
    terms = stored(terms, "query-terms")
    distinct = terms.select("term").distinct()
    wanted = frozenset(r["term"].encode() for r in distinct.collect()) if distinct.count() <= MOST_TERMS else None
    grid = term_grid(documents, wanted)
    found = grid.agg(F.sum(F.size("doc_ids")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x))).first()
    n, total = found[0] or 0, found[1] or 1
    holders = grid.select(F.explode(F.arrays_zip(F.col("terms").alias("term"), F.col("holders").alias("held"))).alias("t")).groupBy("t.term").agg(F.sum("t.held").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * n + 2) / (2 * F.col("df") + 1))).cast("long")
    queries = terms.join(holders, "term").groupBy("item_id").agg(F.collect_list(F.struct("term", weight.alias("weight"))).alias("t"))
    queries = stored(queries.select("item_id", F.col("t.term").alias("terms"), F.col("t.weight").alias("weights")), "queries")

    index, out, passes = treap_index(grid, n, total), None, -(-queries.count() // MOST_QUERIES) or 1
    for number in range(passes):
        part = queries.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).toPandas()
        ranked = _search(index, part, items.schema["item_id"].dataType.simpleString(), k)
        out = ranked if out is None else out.unionByName(ranked)
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = out.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
