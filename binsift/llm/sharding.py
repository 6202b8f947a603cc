"""Reproducible shuffle of a corpus into shards of equal row counts."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ranking import numbered

ROUNDS = 6


def _mixed(x: np.ndarray, key: int) -> np.ndarray:
    """A 64-bit hash of each value (the splitmix64 finaliser)."""
    with np.errstate(over="ignore"):
        x = x + np.uint64(key)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def permute(positions: np.ndarray, rows: int, seed: int) -> np.ndarray:
    """A seeded permutation of 0 .. rows-1, computed for the given positions alone.

    A Feistel network permutes the pairs (left, right) below `side` squared,
    the smallest square that holds all rows. A result of `rows` or more is
    permuted again until it falls below: each position walks along its own
    cycle, so no two meet.
    """
    side = np.uint64(math.isqrt(max(rows, 1) - 1) + 1)
    out = positions.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] // side, out[walking] % side
        for i in range(ROUNDS):
            left, right = right, (left + _mixed(right, (seed * ROUNDS + i + 1) * 0x9E3779B97F4A7C15 % 2**64) % side) % side
        out[walking] = left * side + right
        walking = walking[out[walking] >= rows]
    return out.astype(np.int64)


def shard_rows(documents: DataFrame, shards: int, seed: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add `shard` and `slot`: where each row lies after a seeded shuffle of the whole table.

    Global row numbers are permuted; the permuted number p gives shard p mod
    shards and slot p div shards. Shard sizes differ by one row at most, and
    slots run from 0 without gaps. Any reader can compute the place of a row
    number, and reruns give the same places. NULL keys and texts take part
    like values; repeated rows get places of their own; columns already named
    shard or slot are replaced; an empty table stays empty.
    """
    rows = documents.count()

    @F.pandas_udf("long")
    def place(position: pd.Series) -> pd.Series:
        return pd.Series(permute(position.to_numpy(), rows, seed))

    table = documents.drop("shard", "slot").withColumn("__crc", F.crc32(text))
    return (
        numbered(table, "__position", [key, "__crc"], F.lit(rows), seed=seed)
        .withColumn("__place", place("__position"))
        .withColumn("shard", (F.col("__place") % shards).cast("int"))
        .withColumn("slot", F.floor(F.col("__place") / shards))
        .drop("__crc", "__position", "__place")
    )
