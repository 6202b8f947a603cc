"""Mix the sources of a corpus to target weights, measured in words."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .ranking import numbered
from .storage import stored
from .words import spaced_words

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_COPIES = 2
RESULTS = ("size", "source_size", "target", "copies")
#: Words that the exact search fits; all above is picked in proportion to the length counts.
EXACT_WORDS = 16384


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES) -> DataFrame:
    """Add `target` to one row per source with its `source_size`.

    Sources in code point order, NULL last, take the weights in turn and share
    `share` times all words. No target passes `most` times its source's size;
    what is above goes to the others by weight, until none is above. With
    sources in the order in which they fill up, that is one running sum.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    full = Window.orderBy("__level", F.asc_nulls_last("source"))
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    everything = Window.partitionBy()
    # the level of a source is the budget per weight at which it is full
    t = sources.withColumn("__weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
    t = t.withColumn("__most", F.col("source_size") * float(most)).withColumn("__level", F.col("__most") / F.col("__weight"))
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("__most").over(before), F.lit(0.0))
    t = t.withColumn("__each", rest / F.sum("__weight").over(full.rowsBetween(0, Window.unboundedFollowing)))
    # words per weight once the sources before are full: it rises up to the last full source and falls after it
    target = F.least("__most", F.max("__each").over(everything) * F.col("__weight"))
    return t.withColumn("target", target).drop("__weight", "__most", "__level", "__each")


def fit_counts(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words sum up to the budget.

    Most of the budget is taken in proportion to the counts. The last
    EXACT_WORDS or so are a bounded knapsack: `reach[i]` has bit w set if the
    first i bundles can sum up to w words. The sum equals the budget if any
    choice of the remaining documents allows it, else it is the nearest below.
    """
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    taken = np.floor(counts * (max(0, budget - EXACT_WORDS) / max(1, total))).astype(np.int64)
    rest = int(budget - (lengths * taken).sum())
    for i in np.argsort(-lengths, kind="stable"):  # what rounding down has left
        if rest <= EXACT_WORDS:
            break
        more = min(int(counts[i] - taken[i]), max(0, (rest - EXACT_WORDS) // int(lengths[i])))
        taken[i] += more
        rest -= more * int(lengths[i])
    bundles, reach, mask = [], [1], (1 << (rest + 1)) - 1
    for i in np.argsort(-lengths, kind="stable"):
        left, size = int(counts[i] - taken[i]), 1
        while left > 0 and size * int(lengths[i]) <= rest and not reach[-1] >> rest:
            n = min(size, left)
            bundles.append((i, n))
            reach.append((reach[-1] | reach[-1] << n * int(lengths[i])) & mask)
            left, size = left - n, size * 2
    at = reach[-1].bit_length() - 1
    for k in range(len(bundles), 0, -1):
        if not reach[k - 1] >> at & 1:
            i, n = bundles[k - 1]
            taken[i] += n
            at -= n * int(lengths[i])
    return taken


def _picks(histogram: pd.DataFrame) -> pd.DataFrame:
    """For one source: whole copies of every document, and how many of each length get one more."""
    size, target = int(histogram["source_size"].iloc[0]), float(histogram["target"].iloc[0])
    whole = int(target // size) if size else 0
    some = histogram[histogram["size"] > 0]
    fitted = fit_counts(some["size"].to_numpy(), some["rows"].to_numpy(), round(target - whole * size))
    return histogram.assign(copies=whole, extra=pd.Series(fitted, index=some.index).reindex(histogram.index, fill_value=0))[
        ["source", "size", "rows", "source_size", "target", "copies", "extra"]
    ]


def mix_sources(documents: DataFrame, size: Column | None = None, seed: int = 0, **targets) -> DataFrame:
    """Add `size`, `source_size`, `target` and `copies`: how often the mix takes each document.

    Documents are counted by source and exact word count; per source the
    counts to take are fitted to its target, and among the documents of one
    length a seeded hash picks. No document is taken more often than the
    target's cap allows. NULL sources are one source; NULL and empty texts
    have size 0 and get the whole copies only; repeated rows are picked one by
    one; columns with the names of results are replaced.
    """
    sized = documents.drop(*RESULTS).withColumn("size", (F.size(spaced_words(F.col("text"))) if size is None else size).cast("long"))
    histogram = stored(sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("rows")), "length-counts")
    sources = histogram.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"))
    goals = source_targets(sources, **targets).withColumnRenamed("source", "__source")
    picks = histogram.join(goals, F.col("source").eqNullSafe(F.col("__source"))).drop("__source")
    picks = stored(
        picks.groupBy("source").applyInPandas(
            _picks, "source string, size long, rows long, source_size long, target double, copies int, extra long"
        ),
        "length-picks",
    )
    picks = picks.withColumnsRenamed({"source": "__source", "size": "__size", "rows": "__rows", "extra": "__extra"})
    same = F.col("source").eqNullSafe(F.col("__source")) & (F.col("size") == F.col("__size"))
    placed = numbered(
        sized.withColumn("__crc", F.crc32("text")).join(picks, same).drop("__source", "__size"),
        "__place", ["doc_id", "__crc"], F.col("__rows"), groups=("source", "size"), seed=seed,
    )
    more = (F.col("__place") < F.col("__extra")).cast("int")
    return placed.withColumn("copies", F.col("copies") + more).drop("__rows", "__extra", "__crc", "__place")


def mixed(documents: DataFrame, **options) -> DataFrame:
    """The documents of the mix in their own columns, each as often as the mix takes it."""
    own = {c: f"__own_{c}" for c in documents.columns if c.lower() in RESULTS}
    mix = mix_sources(documents.withColumnsRenamed(own), **options)
    repeats = F.explode(F.expr("array_repeat(0, copies)")).alias("__copy")
    return mix.select(*(F.col(own.get(c, c)).alias(c) for c in documents.columns), repeats).drop("__copy")
