"""Samples with nearly equal byte statistics, found through keys that no close pair can miss.

A profile gives each of 128 buckets of byte trigrams a code from 0 to 3. It is
kept as eleven blocks of bits, a code c as c low bits out of three, so the
distance of two profiles is the number of bits in which they differ.

The blocks make the search exact: ten hold 12 buckets and one holds 8. Two
profiles at distance 30 or less differ by at most 2 in one of the ten or agree
in the last, or their distance would be 10 * 3 + 1 or more. Blocks that differ
by 2 have a block halfway, one step from each. So every profile is filed under
its blocks and their neighbours one step away, and an equi-join finds all pairs.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import checkpoint_dir

BUCKETS = 128
MAX_DISTANCE = 30
# Buckets of each block, and the distance within the block that its keys still find.
BLOCKS = [(12, 2)] * 10 + [(8, 0)]
PIECE = 1 << 20


def bucket_codes(content) -> np.ndarray:
    """Per bucket, how many of the quartile bounds of all bucket counts lie below its own count."""
    data = np.frombuffer(content, np.uint8)
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(data) - 2, PIECE):
        b = data[at:at + PIECE + 2].astype(np.uint16)
        counts += np.bincount((b[:-2] + 3 * b[1:-1] + 9 * b[2:]) % BUCKETS, minlength=BUCKETS)
    bounds = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    return (counts[:, None] > bounds).sum(axis=1)


@F.pandas_udf(T.ArrayType(T.LongType()))
def _profile(contents: pd.Series) -> pd.Series:
    ends = np.cumsum([size for size, _ in BLOCKS])

    def blocks(content) -> list:
        bits = ["000", "001", "011", "111"]
        return [int("".join(bits[c] for c in part), 2) for part in np.split(bucket_codes(content), ends[:-1])]

    return contents.map(blocks)


@F.pandas_udf(T.ArrayType(T.LongType()))
def _neighbours(blocks: pd.Series) -> pd.Series:
    """The blocks in which one bucket's code is higher or lower by 1."""

    def one(block: int) -> list:
        out = []
        for at in range(0, 3 * BLOCKS[0][0], 3):
            code = (block >> at & 7).bit_length()
            if code < 3:
                out.append(block | 1 << (at + code))
            if code > 0:
                out.append(block & ~(1 << (at + code - 1)))
        return out

    return blocks.map(one)


def _differ(i: int) -> Column:
    return F.bit_count(F.col("a.profile")[i].bitwiseXOR(F.col("b.profile")[i]))


def _filed(profiles: DataFrame) -> DataFrame:
    """Each profile under its keys: (profile, block, key, steps), steps being 0 for the block itself."""
    own = profiles.select("profile", F.posexplode("profile").alias("block", "key"))
    near = own.filter(F.col("block").isin([i for i, (_, reach) in enumerate(BLOCKS) if reach]))
    near = near.select("profile", "block", F.explode(_neighbours("key")).alias("key"), F.lit(1).alias("steps"))
    return own.withColumn("steps", F.lit(0)).unionByName(near)


def close_profiles(profiles: DataFrame) -> DataFrame:
    """Pairs (near_a, near_b) of different profiles at distance MAX_DISTANCE or less, in one order.

    A pair counts only in the first block that can find it, and there only
    under the keys halfway between the two, so relatives don't meet again
    under each key that they share. The filed profiles meet by a shuffle: they
    are some 150 times the profiles by whose size Spark would broadcast them.
    """
    filed = _filed(profiles)
    differ = [_differ(i) for i in range(len(BLOCKS))]
    first = reduce(
        lambda later, i: F.when(differ[i] <= BLOCKS[i][1], F.lit(i)).otherwise(later), reversed(range(len(BLOCKS))), F.lit(-1)
    )
    here = reduce(lambda later, i: F.when(F.col("a.block") == i, differ[i]).otherwise(later), range(len(BLOCKS)), F.lit(-1))
    halfway = (F.col("a.steps") + F.col("b.steps") == here) & (F.abs(F.col("a.steps") - F.col("b.steps")) <= 1)
    pairs = filed.alias("a").join(
        filed.alias("b").hint("merge"),
        (F.col("a.block") == F.col("b.block")) & (F.col("a.key") == F.col("b.key")) & (F.col("a.profile") < F.col("b.profile"))
        & (reduce(Column.__add__, differ) <= MAX_DISTANCE) & (first == F.col("a.block")) & halfway,
    )
    distance = reduce(Column.__add__, differ).cast("int")
    return pairs.select(F.col("a.profile").alias("near_a"), F.col("b.profile").alias("near_b"), distance.alias("distance")).distinct()


def close_byte_profiles(samples: DataFrame) -> DataFrame:
    """Pairs of distinct contents (sha_a < sha_b) whose profiles are at distance MAX_DISTANCE or less.

    Contents with equal profiles are searched for as one, and the result then
    names all pairs of their members.
    """
    checkpoint_dir(samples.sparkSession)
    contents = samples.select(F.sha2("content", 256).alias("sha"), _profile("content").alias("profile"))
    contents = contents.dropDuplicates(["sha"]).checkpoint()
    profiles = contents.select("profile").distinct()
    near = close_profiles(profiles)
    both = near.unionByName(near.select(F.col("near_b").alias("near_a"), F.col("near_a").alias("near_b"), "distance"))
    same = profiles.select(F.col("profile").alias("near_a"), F.col("profile").alias("near_b"), F.lit(0).alias("distance"))
    members = lambda side: contents.select(F.col("sha").alias(f"sha_{side}"), F.col("profile").alias(f"near_{side}"))
    pairs = both.unionByName(same).join(members("a"), "near_a").join(members("b"), "near_b")
    return pairs.filter("sha_a < sha_b").select("sha_a", "sha_b", "distance")
