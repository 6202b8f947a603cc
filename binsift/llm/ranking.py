"""Positions of rows in a seeded order, without sorting any whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

ROWS_PER_RANGE = 4096


def numbered(df: DataFrame, name: str, order: list[str | Column], group_rows: Column, groups: tuple[str, ...] = (), seed: int = 0) -> DataFrame:
    """Add `name`: the 0-based position of each row in its group, in the order of a seeded hash.

    `order` are the columns that tell rows apart; `group_rows` is the number of
    rows in the row's group. The hash range of a group is cut into ranges of
    about ROWS_PER_RANGE rows. Rows are sorted within their range only, and the
    rows of earlier ranges are added, so a group that holds most of the table
    spreads over all tasks. The position depends on the rows alone, never on
    their partitioning; rows that agree in all `order` columns share an
    interchangeable run of positions.
    """
    bits = F.greatest(F.lit(0), F.ceil(F.log2(group_rows / ROWS_PER_RANGE))).cast("int")
    keyed = df.withColumn("__hash", F.xxhash64(F.lit(seed), *order)).withColumn(
        # the hash without its sign bit, then its leading bits
        "__range", F.expr("shiftrightunsigned(__hash, 1)") / F.pow(F.lit(2.0), F.lit(63) - bits)
    )
    keyed = keyed.withColumn("__range", F.floor("__range"))
    keys = [*groups, "__range"]
    counts = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows"))
    earlier = Window.partitionBy(*groups).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        *(F.col(k).alias(f"__of_{k}") for k in keys), F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__start")
    )
    within = Window.partitionBy(*keys).orderBy("__hash", *order)
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"__of_{k}"))
    return (
        keyed.withColumn("__row", F.row_number().over(within))
        .join(starts, same)
        .withColumn(name, F.col("__start") + F.col("__row") - 1)
        .drop("__hash", "__range", "__row", "__start", *(f"__of_{k}" for k in keys))
    )


def in_order(df: DataFrame, name: str, order: list[str]) -> DataFrame:
    """Add `name`: the 0-based position of each row in the order of some columns, NULL first.

    Rows are cut into ranges and sorted within them; only the number of rows of
    each range passes through one task. The numbered rows are a written table,
    so a repeated task cannot number them anew.
    """
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The id holds the number of the partition above its lower 33 bits, and the row in it below.
    placed = stored(ranges.withColumn("__row", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("__row", 33)
    counts = placed.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__rows"))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("__part", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__start"))
    inside = F.col("__row").bitwiseAND((1 << 33) - 1)
    return placed.withColumn("__part", part).join(starts, "__part").withColumn(name, F.col("__start") + inside).drop("__part", "__row", "__start")
