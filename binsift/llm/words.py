"""Words of a text as Spark expressions, and helpers for work on their arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_words(text: Column, separator: str) -> Column:
    """Parts of a text between runs of `separator` (a regex); NULL and empty texts have none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), separator), lambda w: w != "")


def spaced_words(text: Column) -> Column:
    """Words between ASCII white space."""
    return split_words(text, r"[\x20\x09-\x0D]+")


def plain_words(text: Column) -> Column:
    """Words of letters, digits and non-ASCII characters, A-Z lower-cased."""
    return split_words(F.translate(text, UPPER, LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once, also where `use` names it inside a lambda."""
    return F.transform(F.array(value), use)[0]


def covered(spans: Column) -> Column:
    """Number of positions inside at least one of the (start, end) structs; end is exclusive."""
    zero = F.struct(F.lit(0).alias("reach"), F.lit(0).cast("long").alias("total"))
    return F.aggregate(
        F.array_sort(spans),
        zero,
        lambda acc, s: F.struct(
            F.greatest(acc["reach"], s["end"]).alias("reach"),
            (acc["total"] + F.greatest(F.lit(0), s["end"] - F.greatest(acc["reach"], s["start"]))).alias("total"),
        ),
        lambda acc: acc["total"],
    )
