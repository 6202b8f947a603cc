"""Similarity fingerprints of sample contents and the jobs that compare them.

Per-content digests (content-defined chunks, a trigram histogram code,
high-entropy features, shingle sketches) are computed by vectorised NumPy
code inside Arrow-batched pandas UDFs: one call per batch of samples, no
per-byte Python. Comparing them is relational: band keys and chunk hashes
are equi-join keys, so candidate pairs never come from a cross join.

These digests have the purpose of ssdeep, TLSH and sdhash but are not
bit-compatible with them; the supplied digest table keeps those values.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_M1 = np.uint64(0xBF58476D1CE4E5B9)
_M2 = np.uint64(0x94D049BB133111EB)
_GOLD = np.uint64(0x9E3779B97F4A7C15)

SHINGLE = 8
SKETCH_SIZE = 1024
MINHASH_BINS = 128
BAND_ROWS = 4
MIN_SCORE = 0.5
GEAR_WINDOW = 16
FEATURE_SIZE = 64
FEATURE_MIN_ENTROPY = 4.0


def _mix(x: np.ndarray) -> np.ndarray:
    """splitmix64 finaliser over a uint64 array (wrapping arithmetic)."""
    with np.errstate(over="ignore"):
        x = x + _GOLD
        x = (x ^ (x >> np.uint64(30))) * _M1
        x = (x ^ (x >> np.uint64(27))) * _M2
        return x ^ (x >> np.uint64(31))


def _bytes(content) -> np.ndarray:
    return np.frombuffer(bytes(content), dtype=np.uint8) if content is not None else np.zeros(0, np.uint8)


def shingle_hashes(content) -> np.ndarray:
    """Distinct 63-bit hashes of all 8-byte substrings."""
    b = _bytes(content)
    n = len(b) - SHINGLE + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    x = np.zeros(n, np.uint64)
    for j in range(SHINGLE):
        x |= b[j : j + n].astype(np.uint64) << np.uint64(8 * j)
    return np.unique((_mix(x) >> np.uint64(1)).astype(np.int64))


def sketch(content):
    """(bottom-k sketch, one-permutation minhash with densification) of the shingle set.

    Both are arrays: lists of Python numbers would take five times the memory for each sample of a batch.
    """
    h = shingle_hashes(content)
    if len(h) == 0:
        return None, None
    bottom = h[:SKETCH_SIZE].copy()  # a view would keep all hashes
    bins = (h >> 56).astype(np.int64)
    vals = h & np.int64((1 << 56) - 1)
    mins = np.full(MINHASH_BINS, -1, np.int64)
    order = np.lexsort((vals, bins))
    first = np.unique(bins[order], return_index=True)
    mins[first[0]] = vals[order][first[1]]
    filled = np.nonzero(mins >= 0)[0]
    for i in np.nonzero(mins < 0)[0]:
        nxt = filled[np.searchsorted(filled, i) % len(filled)]
        dist = (nxt - i) % MINHASH_BINS
        mins[i] = mins[nxt] + np.int64(dist) * np.int64(1 << 56)
    return bottom, mins


@F.pandas_udf(T.StructType([T.StructField("sketch", T.ArrayType(T.LongType())), T.StructField("minhash", T.ArrayType(T.LongType()))]))
def _sketch_udf(contents: pd.Series) -> pd.DataFrame:
    out = [sketch(c) for c in contents]
    return pd.DataFrame({"sketch": [o[0] for o in out], "minhash": [o[1] for o in out]})


def _gear_hash(b: np.ndarray) -> np.ndarray:
    """Rolling hash of each 16-byte window ending at i (XOR of rotated byte codes)."""
    n = len(b)
    table = _mix(np.arange(256, dtype=np.uint64)) & np.uint64(0xFFFFFFFF)
    codes = table[b]
    h = np.zeros(n, np.uint64)
    # Contents shorter than the window only have partial windows.
    for j in range(min(GEAR_WINDOW, n)):
        r = np.uint64(j % 32)
        rot = ((codes << r) | (codes >> (np.uint64(32) - r))) & np.uint64(0xFFFFFFFF) if j % 32 else codes
        h[j:] ^= rot[: n - j]
    return h


def cut_points(content, coarser: int = 0) -> tuple:
    """Content-defined chunk ends and the block bits used (about 64 chunks per file, half as many for each step coarser).

    A chunk has at least a quarter of the usual size, so padding does not fall into chunks of a byte each.
    """
    b = _bytes(content)
    n = len(b)
    if n == 0:
        return [], 0
    bits = max(6, int(np.log2(max(n, 1) / 64)) if n > 64 else 6) + coarser
    mask = np.uint64((1 << bits) - 1)
    h = _gear_hash(b)
    possible = np.nonzero((h & mask) == mask)[0] + 1
    least, ends, at = max(GEAR_WINDOW, 1 << (bits - 2)), [], 0
    while (i := int(np.searchsorted(possible, at + least))) < len(possible):
        at = int(possible[i])
        ends.append(at)
    return ends if at == n else [*ends, n], bits


@F.pandas_udf(T.ArrayType(T.StructType([T.StructField("ends", T.ArrayType(T.LongType())), T.StructField("bits", T.IntegerType())])))
def _cuts_udf(contents: pd.Series) -> pd.Series:
    return contents.map(lambda c: [dict(zip(("ends", "bits"), cut_points(c, coarser), strict=True)) for coarser in (0, 1)])


def chunk_fingerprints(samples: DataFrame) -> DataFrame:
    """One row per content-defined chunk: (path, bits, chunk, offset, size, chunk_hash).

    A chunk ends where the 16 bytes before it say so, if the last end is far
    enough away, so an insertion changes the hashes of a few chunks around it. Each sample is
    cut at two neighbouring sizes, so that near copies whose lengths lie on
    either side of a step in size still have one size in common.
    """
    df = samples.select("path", "content", F.explode(_cuts_udf("content")).alias("c"))
    ends = F.col("c.ends")
    starts = F.concat(F.array(F.lit(0).cast("long")), F.slice(ends, 1, F.greatest(F.size(ends) - 1, F.lit(0))))
    df = df.select("path", "content", "c.bits", F.posexplode(F.arrays_zip(starts.alias("offset"), ends.alias("end"))).alias("chunk", "z"))
    # Empty content has no chunk end; the zipped start alone is not a chunk.
    df = df.filter(F.col("z.end").isNotNull())
    df = df.select("path", "content", "bits", "chunk", F.col("z.offset").alias("offset"), (F.col("z.end") - F.col("z.offset")).alias("size"))
    piece = F.col("content").substr((F.col("offset") + 1).cast("int"), F.col("size").cast("int"))
    return df.select("path", "bits", F.col("chunk").cast("int"), "offset", "size", F.md5(piece).alias("chunk_hash"))


def trigram_code(content):
    """128 bucket counts of byte trigrams, each coded 0-3 by the quartiles, as 64 hex digits."""
    b = _bytes(content).astype(np.uint32)
    if len(b) < 3:
        return None, 0
    with np.errstate(over="ignore"):
        key = (b[:-2] * np.uint32(0x9E37) ^ b[1:-1] * np.uint32(0x85EB) ^ b[2:] * np.uint32(0xC2B2)) * np.uint32(0x27D4EB2D)
    buckets = (key >> np.uint32(16)) & np.uint32(127)
    counts = np.bincount(buckets, minlength=128)
    q1, q2, q3 = np.quantile(np.sort(counts), [0.25, 0.5, 0.75])
    code = np.where(counts <= q1, 0, np.where(counts <= q2, 1, np.where(counts <= q3, 2, 3))).astype(np.uint8)
    packed = (code[0::4] << 6) | (code[1::4] << 4) | (code[2::4] << 2) | code[3::4]
    return packed.tobytes().hex(), int(len(b) - 2)


@F.pandas_udf(T.StructType([T.StructField("code", T.StringType()), T.StructField("trigrams", T.LongType())]))
def _trigram_udf(contents: pd.Series) -> pd.DataFrame:
    out = [trigram_code(c) for c in contents]
    return pd.DataFrame({"code": [o[0] for o in out], "trigrams": [o[1] for o in out]})


def histogram_fingerprints(samples: DataFrame) -> DataFrame:
    """Per sample: quartile code of its byte-trigram histogram (path, code, trigrams)."""
    return samples.select("path", _trigram_udf("content").alias("t")).select("path", "t.code", "t.trigrams")


def code_distance(a, b):
    """Column: sum over the 128 buckets of the absolute difference of two trigram codes."""

    def bucket(code, i):
        digit = F.conv(F.substring(code, (i / 2).cast("int") + 1, 1), 16, 10).cast("int")
        # A hex digit holds two codes: the even bucket in its high two bits.
        return F.when(i % 2 == 0, F.floor(digit / 4)).otherwise(digit).cast("int") % 4

    diffs = F.transform(F.sequence(F.lit(0), F.lit(127)), lambda i: F.abs(bucket(a, i) - bucket(b, i)))
    return F.aggregate(diffs, F.lit(0), lambda s, x: s + x)


def features(content) -> list:
    """63-bit hashes of the high-entropy 64-byte windows that start at content-defined anchors."""
    b = _bytes(content)
    ends, _ = cut_points(content)
    starts = np.array([e for e in ends if e + FEATURE_SIZE <= len(b)], dtype=np.int64)
    if len(starts) == 0:
        return []
    idx = starts[:, None] + np.arange(FEATURE_SIZE)[None, :]
    win = b[idx]
    counts = np.zeros((len(starts), 256), np.int32)
    np.add.at(counts, (np.repeat(np.arange(len(starts)), FEATURE_SIZE), win.ravel()), 1)
    p = counts / FEATURE_SIZE
    with np.errstate(divide="ignore", invalid="ignore"):
        ent = -(np.where(p > 0, p * np.log2(p), 0.0)).sum(axis=1)
    keep = win[ent >= FEATURE_MIN_ENTROPY]
    if len(keep) == 0:
        return []
    x = np.zeros(len(keep), np.uint64)
    for j in range(0, FEATURE_SIZE, 8):
        word = np.zeros(len(keep), np.uint64)
        for k in range(8):
            word |= keep[:, j + k].astype(np.uint64) << np.uint64(8 * k)
        x = _mix(x ^ word)
    return np.unique((x >> np.uint64(1)).astype(np.int64)).tolist()


@F.pandas_udf(T.ArrayType(T.LongType()))
def _features_udf(contents: pd.Series) -> pd.Series:
    return pd.Series([features(c) for c in contents])


def feature_fingerprints(samples: DataFrame) -> DataFrame:
    """Per sample: sorted set of its high-entropy feature hashes and their number."""
    df = samples.select("path", _features_udf("content").alias("features"))
    return df.select("path", "features", F.size("features").alias("n_features"))


def distinct_contents(samples: DataFrame) -> DataFrame:
    """One row per distinct content (lower-case hex SHA-256), the content of one of its paths."""
    keyed = samples.select(F.sha2("content", 256).alias("sha"), "content")
    return keyed.groupBy("sha").agg(F.first("content").alias("content"))


def similar_samples(samples: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Pairs of distinct contents (sha_a < sha_b) that are near copies, with an estimated Jaccard score.

    Candidates: contents sharing one of 32 minhash bands (4 bins each). Score:
    Jaccard estimated from bottom-1024 sketches of the 8-byte shingle sets
    (exact when both sets have at most 1024 shingles).
    """
    # Sketches are computed where the content is read; only the narrow sketches
    # are shuffled to keep one per distinct content, never the content itself.
    sk = samples.select(F.sha2("content", 256).alias("sha"), _sketch_udf("content").alias("s"))
    sk = sk.select("sha", "s.sketch", "s.minhash").filter(F.col("sketch").isNotNull()).dropDuplicates(["sha"])
    # Band keys and scoring both read the sketches; a reliable checkpoint (in the
    # session's checkpoint folder) keeps the content from being read and
    # sketched once per use.
    from ..session import checkpoint_dir

    checkpoint_dir(samples.sparkSession)
    sk = sk.checkpoint()
    n_bands = MINHASH_BINS // BAND_ROWS
    bands = sk.select(
        "sha",
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.lit(n_bands - 1)),
                lambda i: F.struct(i.alias("band"), F.xxhash64(F.slice("minhash", i * BAND_ROWS + 1, BAND_ROWS)).alias("key")),
            )
        ).alias("b"),
    ).select("sha", "b.band", "b.key")
    a, b = bands.alias("a"), bands.alias("b")
    cands = (
        a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.key") == F.col("b.key")) & (F.col("a.sha") < F.col("b.sha")))
        .select(F.col("a.sha").alias("sha_a"), F.col("b.sha").alias("sha_b"))
        .distinct()
    )
    sa = sk.select(F.col("sha").alias("sha_a"), F.col("sketch").alias("ka"))
    sb = sk.select(F.col("sha").alias("sha_b"), F.col("sketch").alias("kb"))
    pairs = cands.join(sa, "sha_a").join(sb, "sha_b")
    union = F.slice(F.array_sort(F.array_union("ka", "kb")), 1, SKETCH_SIZE)
    inter = F.size(F.array_intersect(F.array_intersect("ka", "kb"), union))
    scored = pairs.withColumn("score", inter / F.size(union))
    return scored.filter(F.col("score") >= min_score).select("sha_a", "sha_b", "score")


def duplicate_samples(binaries: DataFrame) -> DataFrame:
    """Byte-identical files: per content occurring at two or more paths, its paths and families."""
    keyed = binaries.select(F.sha2("content", 256).alias("sha256"), "path", "family")
    grouped = keyed.groupBy("sha256").agg(
        F.count(F.lit(1)).alias("files"),
        F.array_sort(F.collect_set("family")).alias("families"),
        F.array_sort(F.collect_list("path")).alias("paths"),
    )
    return grouped.filter(F.col("files") >= 2)


def approx_family_counts(samples: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per family: exact accepted rows and an HyperLogLog++ estimate of distinct identities."""
    return samples.groupBy("family").agg(
        F.count(F.lit(1)).alias("files"), F.approx_count_distinct(F.lower("sha256"), rsd).alias("approx_distinct")
    )
