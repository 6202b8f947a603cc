"""Merkle manifest of a dataset: a digest tree that proves single rows, kept in blocks of van Emde Boas layout."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ranking import in_order
from .storage import stored

#: Nodes that one parent sums up.
FANOUT = 8
#: Levels below a block's root: a block has up to 4,096 leaves, and is at most 300 kB long.
BLOCK_LEVELS = 4

BLOCKS = "tree long, block long, n long, levels int, digests binary, top string"
PATHS = "tree long, block long, path array<string>, subroot string, root string"
PROOFS = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"


def row_digest(*fields: Column) -> Column:
    """SHA-256 of a row: each field as `-` if NULL, else its length in UTF-8 bytes, `:` and its value."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts)), 256)


def subtree_size(height: int) -> int:
    """Nodes of a full tree with `height` levels of nodes."""
    return (FANOUT**height - 1) // (FANOUT - 1)


def address(depth: int, index: np.ndarray, height: int) -> np.ndarray:
    """Place of the nodes `index` of one depth in the van Emde Boas layout of a tree with `height` levels.

    The tree is split at half its height: first comes the upper tree, then each
    lower tree, all laid out in the same way. So a path from root to leaf
    touches few stretches of memory, whatever the size of a cache line.
    """
    if height == 1:
        return np.zeros_like(index)
    upper = height // 2
    if depth < upper:
        return address(depth, index, upper)
    below = FANOUT ** (depth - upper)
    return subtree_size(upper) + index // below * subtree_size(height - upper) + address(depth - upper, index % below, height - upper)


def build_block(leaves: np.ndarray, levels: int) -> np.ndarray:
    """The digests (64 hex digits each) of a block over its leaves; places of missing nodes stay empty."""
    out = np.zeros(subtree_size(levels + 1), dtype="S64")
    nodes = leaves.astype("S64")
    for depth in range(levels, -1, -1):
        out[address(depth, np.arange(len(nodes)), levels + 1)] = nodes
        if depth:
            nodes = np.array([sha256(nodes[i : i + FANOUT].tobytes()).hexdigest() for i in range(0, len(nodes), FANOUT)], dtype="S64")
    return out


def siblings(block: np.ndarray, levels: int, n: int) -> list[list[bytes]]:
    """For each of a block's n leaves: what stands left and right of its path in each run of siblings, leaf level first."""
    paths: list[list[bytes]] = [[] for _ in range(n)]
    for depth in range(levels, 0, -1):
        below = FANOUT ** (levels - depth)
        level = block[address(depth, np.arange(-(-n // below)), levels + 1)].tobytes()
        for leaf, path in enumerate(paths):
            at = 64 * (leaf // below)
            run = at - at % (64 * FANOUT)
            path += (level[run:at], level[at + 64 : run + 64 * FANOUT])
    return paths


def fold(leaf: bytes, path: list[bytes]) -> str:
    """The root that a leaf gives together with the siblings on its path."""
    for left, right in zip(path[::2], path[1::2], strict=True):
        leaf = sha256(left + leaf + right).hexdigest().encode()
    return leaf.decode()


def _tiers(nodes: DataFrame, block_levels: int) -> list[DataFrame]:
    """Blocks over the nodes (tree, at, n, digest) of some trees, then blocks over the roots of those blocks, and so on.

    n is the number of nodes in the tree; a tree ends in the tier where one block holds them all.
    """
    width, tiers = FANOUT**block_levels, []

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        n, levels = int(rows["n"].iloc[0]), 0
        while FANOUT**levels < min(n, width):
            levels += 1
        digests = build_block(rows.sort_values("at")["digest"].to_numpy(), levels)
        return pd.DataFrame([(*key, n, levels, digests.tobytes(), digests[0].decode())], columns=["tree", "block", "n", "levels", "digests", "top"])

    while True:
        blocks = nodes.withColumn("block", F.floor(F.col("at") / width)).groupBy("tree", "block").applyInPandas(build, BLOCKS)
        tiers.append(stored(blocks, "manifest"))
        nodes = tiers[-1].filter(F.col("n") > width).select("tree", F.col("block").alias("at"), F.ceil(F.col("n") / width).alias("n"), F.col("top").alias("digest"))
        if nodes.isEmpty():
            return tiers


def _with_paths(blocks: DataFrame, roots: DataFrame, above: DataFrame | None, width: int) -> DataFrame:
    """The blocks with the path above each: from `roots` (by tree) for the last block of a tree, else from `above`."""
    last = blocks.filter(F.col("n") <= width).join(roots, "tree")
    return last if above is None else last.unionByName(blocks.filter(F.col("n") > width).join(above, ["tree", "block"]))


def _node_paths(blocks: DataFrame, width: int) -> DataFrame:
    """The path above each node of the blocks, which is the root of block number `block` one tier below."""

    def expand(batches):
        for batch in batches:
            for b in batch.itertuples():
                n = min(b.n - b.block * width, width)
                own = siblings(np.frombuffer(b.digests, dtype="S64"), b.levels, n)
                paths = [[x.decode() for x in p] + list(b.path) for p in own]
                yield pd.DataFrame({"tree": b.tree, "block": b.block * width + np.arange(n), "path": paths, "subroot": b.subroot, "root": b.root})

    return stored(blocks.mapInPandas(expand, PATHS), "manifest-paths")


def prove_rows(documents: DataFrame, leaf: Column, claimed: Column, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Check a claimed digest of every document against the root of the dataset's manifest.

    `leaf` is the digest of a document as it was when the manifest was made,
    `claimed` the one to check. The leaves of a language (column lang) ascend
    by doc_id; each FANOUT of them have a parent, and so on up to the
    language's subroot; subroots in the order of their languages (NULL first)
    lead to the root in the same way. Returns doc_id, leaf, subroot, root,
    proof_sha256 (over all siblings on the path, from the leaf up),
    folded_root (what the claimed digest leads to) and verified.

    NULL ids come first; rows with equal ids follow by their digest, each a
    leaf of its own. An empty table gives an empty result. Only digests are
    shuffled, and no task holds more than a block of them.
    """
    width = FANOUT**block_levels
    leaves = documents.select("doc_id", "lang", leaf.alias("leaf"), claimed.alias("claimed"))
    leaves = in_order(stored(leaves, "leaves"), "at", ["lang", "doc_id", "leaf"])
    languages = leaves.groupBy("lang").agg(F.min("at").alias("tree"), F.count(F.lit(1)).alias("n"))
    languages = stored(in_order(languages, "language", ["lang"]).withColumnRenamed("lang", "of"), "languages")
    placed = leaves.join(languages, F.col("lang").eqNullSafe(F.col("of"))).select("doc_id", "leaf", "claimed", "tree", "n", (F.col("at") - F.col("tree")).alias("at"))
    placed = stored(placed, "leaves")

    tiers = _tiers(placed.select("tree", "at", "n", F.col("leaf").alias("digest")), block_levels)
    subroots = tiers[0].filter(F.col("n") <= width)
    for tier in tiers[1:]:
        subroots = subroots.unionByName(tier.filter(F.col("n") <= width))
    subroots = subroots.select("tree", F.col("top").alias("subroot")).join(languages, "tree")
    nodes = subroots.select(F.lit(-1).cast("long").alias("tree"), F.col("language").alias("at"), F.lit(languages.count()).cast("long").alias("n"), F.col("subroot").alias("digest"))
    upper = _tiers(nodes, block_levels)

    roots = upper[-1].select("tree", F.array().cast("array<string>").alias("path"), F.lit("").alias("subroot"), F.col("top").alias("root"))
    above = None
    for tier in reversed(upper):
        above = _node_paths(_with_paths(tier, roots, above, width), width)
    roots = above.select(F.col("block").alias("language"), "path", "root").join(subroots, "language").select("tree", "path", "subroot", "root")
    above = None
    for tier in reversed(tiers[1:]):
        above = _node_paths(_with_paths(tier, roots, above, width), width)

    def prove(rows: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        b, rows = block.iloc[0], rows.sort_values("at")
        above = [x.encode() for x in b["path"]]
        paths = [p + above for p in siblings(np.frombuffer(b["digests"], dtype="S64"), b["levels"], len(rows))]
        proofs = [sha256(b"".join(p)).hexdigest() for p in paths]
        folded = [fold(c.encode(), p) for c, p in zip(rows["claimed"], paths, strict=True)]
        return rows[["doc_id", "leaf"]].assign(subroot=b["subroot"], root=b["root"], proof_sha256=proofs, folded_root=folded)

    rows = placed.withColumn("block", F.floor(F.col("at") / width)).groupBy("tree", "block")
    proven = rows.cogroup(_with_paths(tiers[0], roots, above, width).groupBy("tree", "block")).applyInPandas(prove, PROOFS)
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))
