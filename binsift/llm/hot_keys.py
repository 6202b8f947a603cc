"""Joins on keys of which a few may hold a large part of all rows, or most rows have no partner."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored

#: A key with more than this part of all joined rows is hot, so there are fewer hot keys than this.
HOT_PART = 1_000


def join_by_key(rows: DataFrame, per_key: DataFrame, name: str) -> DataFrame:
    """The rows with the columns of `per_key` that belong to their `key`; rows of other keys are left out.

    `per_key` has one row per key, and in `members` how many rows the key has.
    Rows of hot keys stay in their partitions, because the right sides of fewer
    than HOT_PART keys go to all executors. All other rows meet by a shuffle, in
    which no key is large. `rows` is read twice; NULL keys join nothing.
    """
    per_key = stored(per_key, name)
    total = per_key.agg(F.sum("members")).first()[0] or 0
    is_hot = F.col("members") * HOT_PART > total
    hot, usual = per_key.filter(is_hot), per_key.filter(~is_hot)
    rest = rows.join(F.broadcast(hot.select("key")), "key", "left_anti")
    return rows.join(F.broadcast(hot), "key").unionByName(rest.join(usual, "key"))


#: Bits of one map that bitmap_construct_agg makes, and bits for each wanted key.
MAP_BITS, KEY_BITS = 32_768, 16


def sift(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows whose `key` is in `wanted`, and by chance up to one in KEY_BITS of the others.

    Before a join this keeps most rows without a partner out of the shuffle.
    All executors get two bytes for each wanted key, which may not repeat much.
    """
    maps = wanted.count() * KEY_BITS // MAP_BITS + 1
    of, bit = F.pmod(F.xxhash64(key), F.lit(maps)), F.shiftrightunsigned(F.xxhash64(key, F.lit(1)), 49)
    marks = wanted.groupBy(of.alias("__map")).agg(F.bitmap_construct_agg(bit).alias("__bits"))
    byte = F.conv(F.hex(F.col("__bits").substr((F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = byte.bitwiseAND(F.element_at(F.array(*(F.lit(1 << i) for i in range(8))), (bit.bitwiseAND(7) + 1).cast("int"))) > 0
    return rows.withColumn("__map", of).join(F.broadcast(marks), "__map").filter(marked).drop("__map", "__bits")
