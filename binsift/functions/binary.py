"""Bounds-checked reads of fixed-width fields from a binary column.

Every read goes through :func:`byte_slice`, which returns NULL when any byte
of the field lies outside the content. Offsets are 0-based LongType columns;
hostile values (negative, beyond 2**31) never reach ``substring`` unguarded,
so a malformed header yields NULL instead of an error or a wrapped read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def byte_slice(content: Column, offset, n, length: Column | None = None) -> Column:
    """``n`` bytes of ``content`` starting at 0-based ``offset``; NULL if out of range."""
    length = F.length(content) if length is None else length
    off = _col(offset).cast("long")
    ok = (off >= 0) & (off <= length - n)
    return F.when(ok, content.substr((off + 1).try_cast("int"), F.lit(n)))


def clamped_slice(content: Column, offset, n, length: Column | None = None) -> Column:
    """Up to ``n`` bytes from ``offset``, cut at the end of content; NULL if offset is outside."""
    length = F.length(content) if length is None else length
    off = _col(offset).cast("long")
    ok = (off >= 0) & (off <= length)
    return F.when(ok, content.substr((off + 1).try_cast("int"), _col(n).try_cast("int")))


def _reversed(raw: Column) -> Column:
    """Bytes in reverse order (through a one-byte-per-character text)."""
    return F.encode(F.reverse(F.decode(raw, "ISO-8859-1")), "ISO-8859-1")


def uint_at(content: Column, offset, n: int, big_endian=False, length: Column | None = None) -> Column:
    """Unsigned integer of ``n`` bytes at ``offset`` (NULL if out of range or above 2**63-1)."""
    raw = byte_slice(content, offset, n, length)
    if isinstance(big_endian, bool):
        ordered = raw if big_endian else _reversed(raw)
    else:
        ordered = F.when(big_endian, raw).otherwise(_reversed(raw))
    return F.conv(F.hex(ordered), 16, 10).try_cast("long")


def address_at(content: Column, offset, n: int, big_endian: Column, length: Column | None = None) -> Column:
    """Unsigned integer of ``n`` (up to 8) bytes as a decimal, so that sums of any two addresses are exact."""
    raw = byte_slice(content, offset, n, length)
    ordered = F.when(big_endian, raw).otherwise(_reversed(raw))
    return F.conv(F.hex(ordered), 16, 10).cast("decimal(20,0)")


def u16le(content: Column, offset, length: Column | None = None) -> Column:
    return uint_at(content, offset, 2, False, length)


def u32le(content: Column, offset, length: Column | None = None) -> Column:
    return uint_at(content, offset, 4, False, length)


def latin1(content: Column) -> Column:
    """Content as text with one character per byte (ISO-8859-1), for regex scans."""
    return F.decode(content, "ISO-8859-1")


def starts_with_hex(content: Column, hex_prefix: str) -> Column:
    """True when content begins with the bytes written as ``hex_prefix``."""
    n = len(hex_prefix) // 2
    return F.hex(F.substring(content, 1, n)) == F.lit(hex_prefix.upper())
