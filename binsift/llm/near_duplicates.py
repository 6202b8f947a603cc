"""Near-duplicate documents by weighted min-hashes of word shingles, found with hashed darts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .components import components
from .hot_keys import sift
from .storage import stored
from .words import spaced_words

SHINGLE = 5
SIMILARITY = 0.8
#: Two texts of similarity 0.8 share one of 20 bands of 4 with probability 0.99997.
BANDS, BAND_ROWS = 20, 4
COORDINATES = BANDS * BAND_ROWS
#: Darts thrown per text: enough that each coordinate is hit in most texts at once.
DARTS = COORDINATES * (np.log(COORDINATES) + 4)
#: Texts of a bucket that all others of it are compared with in one of the first turns.
LEADERS = 8
#: Texts that each one is compared with in one of these turns: the components around it are dealt to so many groups.
PARTNERS = 4
#: Most bits in which two sketches differ. Texts of similarity 0.8 differ in 64 of 640 on average, and in
#: more than this about as rarely as they share no band.
MOST_APART = 126
#: 64-bit numbers of a sketch: one byte for each coordinate, then one bit for each of PARITY_BITS groups of
#: shingles (whether their number is odd), then the number of shingles.
COORDINATE_LONGS, PARITY_LONGS = COORDINATES // 8, 16
PARITY_BITS = 64 * PARITY_LONGS
#: Words hashed at a time, which bounds the memory of a task.
BLOCK_WORDS = 100_000

SIGNED = T.StructType([T.StructField("bands", T.ArrayType(T.LongType())), T.StructField("sketch", T.ArrayType(T.LongType()))])


def mixed(x: np.ndarray, key: int) -> np.ndarray:
    """A 64-bit hash of each value under a key."""
    x = x ^ np.uint64(key * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_regions(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, region) of every shingle of texts given as word hashes.

    A shingle that occurs w times has weight w: its w occurrences get regions
    of their own, the same ones in each text. A text of fewer words than a
    shingle is one shingle; one without words has none.
    """
    padded = [np.pad(t, (0, SHINGLE - len(t))) if 0 < len(t) < SHINGLE else t for t in texts]
    lengths = np.array([len(t) for t in padded], dtype=np.int64)
    words = np.concatenate([*padded, np.zeros(SHINGLE, dtype=np.int64)]).astype(np.int64).view(np.uint64)
    text = np.repeat(np.arange(len(texts)), lengths)
    starts = np.arange(len(text)) <= np.repeat(np.cumsum(lengths), lengths) - SHINGLE
    shingles = np.zeros(len(text), dtype=np.uint64)
    for i in range(SHINGLE):
        shingles = mixed(shingles + words[i : i + len(text)], i + 1)
    text, shingles = text[starts], shingles[starts]
    order = np.lexsort((shingles, text))
    text, shingles = text[order], shingles[order]
    first = np.r_[True, (text[1:] != text[:-1]) | (shingles[1:] != shingles[:-1])][: len(text)]
    at = np.arange(len(text))
    return text, mixed(shingles + (at - np.maximum.accumulate(np.where(first, at, 0))).astype(np.uint64), 77)


def parity_sketches(text: np.ndarray, region: np.ndarray, n_texts: int) -> np.ndarray:
    """PARITY_LONGS numbers for each text, whose bits tell which groups hold an odd number of its regions, and the number of regions.

    Two texts differ in at most as many bits as there are regions in only one of them.
    """
    out, group = np.zeros((n_texts, PARITY_LONGS + 1), dtype=np.uint64), mixed(region, 78) % np.uint64(PARITY_BITS)
    np.bitwise_xor.at(out, (text, (group >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (group & np.uint64(63)))
    out[:, -1] = np.bincount(text, minlength=n_texts)
    return out


def dart_signatures(texts: list[np.ndarray], regions: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """Weighted min-hash signatures, one row of COORDINATES numbers per text; infinite for texts without words.

    Darts hit each region at the times of a Poisson process seeded by the
    region, and every dart aims at one coordinate. A coordinate keeps its
    earliest dart, so two texts agree in a coordinate with the probability of
    their weighted Jaccard similarity. Only darts up to a time that gives
    about DARTS per text are thrown; texts with an untouched coordinate get
    twice the time. `regions` are those of the texts, if they are known.
    """
    text, region = regions or shingle_regions(texts)
    earliest = np.full(len(texts) * COORDINATES, np.inf)
    until = DARTS / np.maximum(np.bincount(text, minlength=len(texts)), 1)
    while len(text):
        owner, source, time, throw = text, region, np.zeros(len(text)), 0
        while len(owner):
            throw += 1
            dart = mixed(source, throw)
            time = time - np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53)
            flying = time <= until[owner]
            owner, source, time, dart = owner[flying], source[flying], time[flying], dart[flying]
            np.minimum.at(earliest, owner * COORDINATES + (mixed(dart, 5) % np.uint64(COORDINATES)).astype(np.int64), time)
        open_texts = np.isinf(earliest.reshape(-1, COORDINATES)).any(axis=1)
        until = until * 2
        text, region = text[open_texts[text]], region[open_texts[text]]
    return earliest.reshape(-1, COORDINATES)


def similarities(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Exact weighted Jaccard similarity of the shingles of each pair of texts."""
    pair, region = shingle_regions([t for both in zip(left, right, strict=True) for t in both])
    pair = pair // 2
    order = np.lexsort((region, pair))
    pair, region = pair[order], region[order]
    shared = np.bincount(pair[1:][(pair[1:] == pair[:-1]) & (region[1:] == region[:-1])], minlength=len(left))
    return shared / np.maximum(np.bincount(pair, minlength=len(left)) - shared, 1)


def blocks(lengths: pd.Series) -> Iterator[slice]:
    """Slices of about BLOCK_WORDS words."""
    block = (lengths.cumsum() // BLOCK_WORDS).to_numpy()
    edges = [0, *(np.flatnonzero(np.diff(block)) + 1), len(block)]
    return (slice(a, b) for a, b in zip(edges, edges[1:], strict=False) if b > a)


@F.pandas_udf(SIGNED)
def _signed(words: pd.Series) -> pd.DataFrame:
    """A key for each band of the signature, and the sketch; NULL for texts without words."""
    out: list[tuple[np.ndarray | None, np.ndarray | None]] = []
    for block in blocks(words.map(len)):
        texts = list(words.iloc[block])
        regions = shingle_regions(texts)
        signatures = dart_signatures(texts, regions)
        bits = signatures.view(np.uint64).reshape(len(signatures), BANDS, BAND_ROWS)
        keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(bits), 1))
        for i in range(BAND_ROWS):
            keys = mixed(keys + bits[:, :, i], i + 1)
        coordinates = (mixed(signatures.view(np.uint64), 9) & np.uint64(255)).astype(np.uint8).view(np.uint64)
        sketches = np.hstack([coordinates, parity_sketches(*regions, len(texts))]).view(np.int64)
        out += [(None, None) if np.isinf(s[0]) else (k, b) for s, k, b in zip(signatures, keys.view(np.int64), sketches, strict=True)]
    return pd.DataFrame(out, columns=["bands", "sketch"])


@F.pandas_udf(T.DoubleType())
def _similarity(left: pd.Series, right: pd.Series) -> pd.Series:
    parts = [similarities(list(left.iloc[b]), list(right.iloc[b])) for b in blocks(left.map(len) + right.map(len))]
    return pd.Series(np.concatenate(parts) if parts else np.zeros(0))


def text_node() -> Column:
    """The MD5 of the text column, which stands for all equal texts; NULL counts as its own text."""
    return F.coalesce(F.unhex(F.md5("text")), F.lit(b""))


def word_hashes(text: str) -> Column:
    """Hashes of the words of a text column, in order."""
    return F.transform(spaced_words(F.col(text)), lambda w: F.xxhash64(w))


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (node, leader) whose texts reach SIMILARITY."""
    left = texts.select(F.col("node"), F.col("text").alias("left"))
    right = texts.select(F.col("node").alias("leader"), F.col("text").alias("right"))
    scored = pairs.join(left, "node").join(right, "leader").select("node", "leader", _similarity(word_hashes("left"), word_hashes("right")).alias("similarity"))
    return scored.filter(F.col("similarity") >= SIMILARITY).select("node", "leader")


def _met(buckets: DataFrame, others: DataFrame) -> DataFrame:
    """Pairs of texts from different components that share a bucket and have close sketches: node, leader, root, apart.

    Of s shingles that two texts of similarity SIMILARITY have together, copies
    counted, at most s * (1 - SIMILARITY) / (1 + SIMILARITY) are in one text
    only. More odd groups than that can differ only between less similar texts,
    so this test loses no link.
    """
    bits = lambda longs: sum((F.bit_count(F.col("a.sketch")[i].bitwiseXOR(F.col("b.sketch")[i])) for i in longs), F.lit(0))
    apart, odd = bits(range(COORDINATE_LONGS)), bits(range(COORDINATE_LONGS, COORDINATE_LONGS + PARITY_LONGS))
    shingles = F.col("a.sketch")[COORDINATE_LONGS + PARITY_LONGS] + F.col("b.sketch")[COORDINATE_LONGS + PARITY_LONGS]
    similar = odd * (1 + SIMILARITY) <= shingles * (1 - SIMILARITY) + 1e-6
    met = (F.col("a.key") == F.col("b.key")) & (F.col("a.root") != F.col("b.root")) & similar & (apart <= MOST_APART)
    return buckets.alias("a").join(others.alias("b"), met).select("a.node", F.col("b.node").alias("leader"), "b.root", apart.alias("apart"))


def _nearest(buckets: DataFrame, turn: int) -> DataFrame:
    """Up to PARTNERS pairs (node, leader) for each text, with the nearest leaders of its buckets.

    Each bucket names LEADERS of its texts, other ones in every turn, so a
    bucket of any size costs a few comparisons per text.
    """
    place = F.row_number().over(Window.partitionBy("key").orderBy(F.xxhash64(F.lit(turn), "key", "node")))
    leaders = buckets.withColumn("place", place).filter(F.col("place") <= LEADERS).drop("place")
    group = F.pmod(F.xxhash64("root"), F.lit(PARTNERS))
    return _met(buckets, leaders).groupBy("node", group).agg(F.min(F.struct("apart", "leader")).alias("n")).select("node", "n.leader")


def _open(buckets: DataFrame, links: DataFrame) -> DataFrame:
    """The buckets whose texts the links leave in more than one component, with these as `root`."""
    roots = components(links.select(F.col("node").alias("a"), F.col("leader").alias("b")))
    rooted = stored(buckets.drop("root").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "rooted")
    still = rooted.groupBy("key").agg(F.min("root").alias("one"), F.max("root").alias("other")).filter("one <> other")
    return stored(rooted.join(still.select("key"), "key", "left_semi"), "open")


def near_duplicate_links(signed: DataFrame, documents: DataFrame) -> DataFrame:
    """Verified links (node, leader) between different texts that join the texts of each class.

    Texts with a common band meet in a bucket. In two turns every text is
    compared with a few leaders of its buckets, which joins most texts of a
    class at the cost of a few comparisons per text. Then all pairs of a bucket
    that are still in different components are compared, so no link between
    two components is left out, however large the bucket is.
    """
    bands = signed.filter(F.col("bands").isNotNull()).groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
    bands = stored(bands, "bands")
    members = bands.select("node", F.explode("bands").alias("key"))
    shared = stored(members.groupBy("key").agg(F.count(F.lit(1)).alias("members")).filter("members > 1").select("key"), "shared")
    met = stored(sift(members, shared, "key").join(shared, "key", "left_semi"), "members")
    needed = stored(met.select("node").distinct(), "needed")
    sketches = stored(sift(bands, needed, "node").join(needed, "node", "left_semi").select("node", "doc_id", "sketch"), "sketches")
    own = sift(documents.select(text_node().alias("node"), "doc_id", "text"), needed, "node")
    same = (own["node"] == sketches["node"]) & own["doc_id"].eqNullSafe(sketches["doc_id"])
    texts = stored(own.join(sketches, same, "left_semi").dropDuplicates(["node", "doc_id"]).select("node", "text"), "texts")

    buckets = stored(met.join(sketches.select("node", "sketch"), "node").withColumn("root", F.col("node")), "buckets")
    links = stored(_similar(stored(_nearest(buckets, 0), "nearest"), texts), "links")
    buckets = _open(buckets, links)
    links = links.unionByName(stored(_similar(stored(_nearest(buckets, 1), "nearest"), texts), "links"))
    buckets = _open(buckets, links)
    rest = _met(buckets, buckets).filter("node < leader").select("node", "leader").distinct()
    return links.unionByName(stored(_similar(stored(rest, "rest"), texts), "links"))


def duplicate_classes(documents: DataFrame) -> DataFrame:
    """For each document: doc_id, node (MD5 of its text) and class_id.

    Documents are in one class if a chain of texts links them in which
    neighbours have equal texts or a weighted Jaccard similarity of word
    5-shingles of SIMILARITY or more. class_id is the least doc_id of the
    class. A document without words (NULL and empty texts too) is in the class
    of equal texts only; repeated rows are copies; an empty table gives none.
    """
    signed = documents.select("doc_id", text_node().alias("node"), _signed(word_hashes("text")).alias("s"))
    signed = stored(signed.select("doc_id", "node", "s.bands", "s.sketch"), "signatures")
    roots = components(near_duplicate_links(signed, documents).select(F.col("node").alias("a"), F.col("leader").alias("b")))
    nodes = signed.groupBy("node").agg(F.min("doc_id").alias("least")).join(roots, "node", "left")
    nodes = stored(nodes.select("node", "least", F.coalesce("root", "node").alias("root")), "nodes")
    classes = nodes.groupBy("root").agg(F.min("least").alias("class_id"))
    return signed.select("doc_id", "node").join(nodes.join(classes, "root").select("node", "class_id"), "node").select("doc_id", "node", "class_id")


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each class, the one with the least doc_id, with its own columns.

    Documents without words all stay: nothing tells what they copy.
    """
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    wordless, documents = documents.filter(~has_words), documents.filter(has_words)
    classes = duplicate_classes(documents)
    kept = classes.filter(F.col("doc_id").eqNullSafe(F.col("class_id"))).select(F.col("doc_id").alias("__id"), F.col("node").alias("__node")).distinct()
    own = documents.withColumn("__text", text_node())
    same = (F.col("__text") == F.col("__node")) & F.col("doc_id").eqNullSafe(F.col("__id"))
    return own.join(kept, same, "left_semi").dropDuplicates(["__text", "doc_id"]).select(documents.columns).unionByName(wordless)
