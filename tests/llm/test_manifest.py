"""The manifest against a plain tree over small made-up rows."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from binsift.llm import manifest


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[str]]:
    """The root over some nodes, and for each node its siblings from the bottom up, as one text."""
    paths, spans = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in spans[i]:
                    paths[leaf] += "".join(nodes[k] for k in run if k != i)
        nodes, spans = [digest(*(nodes[i] for i in run)) for run in runs], [[leaf for i in run for leaf in spans[i]] for run in runs]
    return nodes[0], paths


def test_addresses_fill_a_tree_without_gaps():
    for height in range(1, 6):
        places = np.concatenate([manifest.address(d, np.arange(8**d), height) for d in range(height)])
        assert sorted(places) == list(range(manifest.subtree_size(height)))


@pytest.mark.parametrize("block_levels", [1, 4])
def test_proofs_equal_a_plain_tree(spark, block_levels):
    counts = {None: 1, "": 9, "de": 8, "en": 150, "é": 3}
    rows = [(i, lang, f"{lang}-{i}") for lang, n in counts.items() for i in range(n)]
    docs = spark.createDataFrame([(i, *r[1:]) for i, r in enumerate(rows)][::-1], "doc_id long, lang string, text string")
    leaf = manifest.row_digest(F.col("doc_id"), F.col("text"))
    changed = F.when(F.col("doc_id") % 3 == 0, F.lit("0" * 64)).otherwise(leaf)
    got = {r["doc_id"]: r for r in manifest.prove_rows(docs, leaf, changed, block_levels).collect()}

    leaves = {i: digest(f"{len(str(i))}:{i}", f"{len(t.encode())}:{t}") for i, (_, _, t) in enumerate(rows)}
    trees = {lang: climb([leaves[i] for i, r in enumerate(rows) if r[1] == lang]) for lang in counts}
    root, upper = climb([subroot for subroot, _ in trees.values()])
    own = {i: p for lang in counts for i, p in zip([i for i, r in enumerate(rows) if r[1] == lang], trees[lang][1], strict=True)}
    assert len(got) == len(rows)
    for i, (_, lang, _) in enumerate(rows):
        r = got[i]
        assert (r["leaf"], r["subroot"], r["root"]) == (leaves[i], trees[lang][0], root)
        assert r["proof_sha256"] == digest(own[i] + upper[list(counts).index(lang)])
        assert r["verified"] == (i % 3 != 0) == (r["folded_root"] == root)


def test_odd_rows_are_leaves_and_an_empty_table_has_none(spark):
    schema = "doc_id long, lang string, text string, at long, n string, leaf int"
    rows = [(None, None, None, 1, "x", 2), (5, "en", "", 1, "x", 2), (5, "en", "", 1, "x", 2), (5, "en", "a " * 100_000, None, None, None)]
    leaf = manifest.row_digest(F.col("doc_id"), F.col("text"))
    got = manifest.prove_rows(spark.createDataFrame(rows, schema), leaf, leaf).collect()
    assert len(got) == 4 and all(r["verified"] for r in got)
    assert got and {r["leaf"] for r in got if r["doc_id"] is None} == {digest("--")}
    assert manifest.prove_rows(spark.createDataFrame([], schema), leaf, leaf).collect() == []
    one = manifest.prove_rows(spark.createDataFrame(rows[:1], schema), leaf, leaf).collect()[0]
    assert one["root"] == one["leaf"] == one["subroot"] and one["proof_sha256"] == digest("")
