"""PE data directories read with native expressions: imports, resources, version strings.

Each table follows pointers from the optional header's data directories
through the section table (an RVA becomes a file offset via the section that
holds it). Lists that end with a zero entry are cut at the first zero entry
found by one regex over the bytes; the search never leaves the section that
holds the list, which is where the loader would stop too. Resource directories
and version strings are nested records, which small parsers walk over their
own bytes. Every read is bounds-checked, so a hostile file yields fewer rows,
never an error.
"""

from __future__ import annotations

from struct import unpack_from

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.binary import byte_slice, clamped_slice, u32le, uint_at
from .classify import OPT_MAGIC_PE32, OPT_MAGIC_PE32_PLUS
from .structure import with_sections

IMPORT_DIR = 1
RESOURCE_DIR = 2
DESCRIPTOR = 20
RT_VERSION = 16
# Bytes read first for a name; a longer name is read on to its end.
NAME_BYTES = 512


def _pe(samples: DataFrame) -> DataFrame:
    pe = samples.filter(F.col("format") == "pe")
    return with_sections(pe)


def _section_of(rva: Column) -> Column:
    """The section that holds ``rva`` (first in table order), or NULL."""
    return F.get(
        F.filter(
            F.col("sections"),
            lambda s: (s["rva"] <= rva) & (rva < s["rva"] + F.greatest(s["virtual_size"], s["raw_size"])),
        ),
        0,
    )


def rva_offset(rva: Column) -> Column:
    s = _section_of(rva)
    return s["raw_offset"] + rva - s["rva"]


def rva_limit(rva: Column) -> Column:
    """End (exclusive) of the raw data of the section that holds ``rva``."""
    s = _section_of(rva)
    return s["raw_offset"] + s["raw_size"]


def _wide() -> Column:
    """Whether the optional header has 64-bit fields; the CPU tells if its magic is unknown."""
    magic = F.col("opt_magic")
    return F.when(magic.isin(OPT_MAGIC_PE32, OPT_MAGIC_PE32_PLUS), magic == OPT_MAGIC_PE32_PLUS).otherwise(F.col("arch") == "x64")


def _directory(idx: int) -> tuple[Column, Column]:
    c, n = F.col("content"), F.col("length")
    base = F.col("pe_e") + 24 + F.when(_wide(), F.lit(112)).otherwise(F.lit(96)) + 8 * idx
    return u32le(c, base, n), u32le(c, base + 4, n)


def _cstring(offset: Column) -> Column:
    """The text from ``offset`` up to the first NUL byte or the end of the content."""
    read = lambda n: F.decode(clamped_slice(F.col("content"), offset, n, F.col("length")), "ISO-8859-1")
    short = read(NAME_BYTES)
    return F.substring_index(F.when(F.contains(short, F.lit("\u0000")), short).otherwise(read(F.col("length") - offset)), "\u0000", 1)


def _entries_before_zero(offset: Column, limit: Column, width: int) -> Column:
    """Number of ``width``-byte entries from ``offset`` before the first all-zero entry (or ``limit``)."""
    n = F.col("length")
    end = F.least(limit, n)
    text = F.decode(clamped_slice(F.col("content"), offset, F.greatest(end - offset, F.lit(0)).cast("int"), n), "ISO-8859-1")
    head = F.regexp_extract(text, f"(?s)^((?:.{{{width}}})*?)\u0000{{{width}}}", 1)
    found = F.regexp_instr(text, F.lit(f"(?s)^(?:.{{{width}}})*?\u0000{{{width}}}"), F.lit(0)) > 0
    return F.when(found, F.length(head) / width).otherwise(F.floor(F.length(text) / width)).cast("long")


def _positions(count: Column) -> Column:
    return F.when(count > 0, F.sequence(F.lit(0).cast("long"), (count - 1).cast("long"))).otherwise(
        F.array().cast("array<bigint>")
    )


def import_table(samples: DataFrame) -> DataFrame:
    """Ordered import entries of PE samples: path, dll_pos, func_pos, dll, func, ordinal.

    The rows have the shape of a stored import table, so the import hash and
    fingerprints can run on entries parsed here or supplied by another parser.
    """
    c, n = F.col("content"), F.col("length")
    df = _pe(samples)
    rva, _ = _directory(IMPORT_DIR)
    df = df.withColumn("_imp_rva", rva).withColumn("_d0", rva_offset(F.col("_imp_rva"))).withColumn(
        "_dend", rva_limit(F.col("_imp_rva"))
    )
    df = df.withColumn("_ndesc", F.when(F.col("_d0").isNotNull(), _entries_before_zero(F.col("_d0"), F.col("_dend"), DESCRIPTOR)))
    desc = df.select(
        "path", "content", "length", "sections", _wide().alias("_wide"), "_d0",
        F.posexplode(_positions(F.coalesce(F.col("_ndesc"), F.lit(0)))).alias("dll_pos", "_i"),
    )
    d = F.col("_d0") + F.col("_i") * DESCRIPTOR
    oft, name_rva, ft = u32le(c, d, n), u32le(c, d + 12, n), u32le(c, d + 16, n)
    desc = desc.withColumn("dll", _cstring(rva_offset(name_rva))).withColumn(
        "_trva", F.when(oft > 0, oft).otherwise(ft)
    )
    desc = desc.withColumn("_t0", rva_offset(F.col("_trva"))).withColumn("_tend", rva_limit(F.col("_trva")))
    count = F.when(
        F.col("_wide"), _entries_before_zero(F.col("_t0"), F.col("_tend"), 8)
    ).otherwise(_entries_before_zero(F.col("_t0"), F.col("_tend"), 4))
    desc = desc.withColumn("_nthunk", F.when(F.col("_t0").isNotNull(), count))
    thunks = desc.select(
        "path", "content", "length", "sections", "_wide", "dll_pos", "dll", "_t0",
        F.posexplode(_positions(F.coalesce(F.col("_nthunk"), F.lit(0)))).alias("func_pos", "_j"),
    )
    off = F.col("_t0") + F.col("_j") * F.when(F.col("_wide"), 8).otherwise(4)
    hi = F.when(F.col("_wide"), uint_at(c, off + 7, 1, False, n)).otherwise(uint_at(c, off + 3, 1, False, n))
    by_ordinal = hi.bitwiseAND(0x80) != 0
    low = u32le(c, off, n)
    name = _cstring(rva_offset(low.bitwiseAND(0x7FFFFFFF)) + 2)
    return thunks.select(
        "path",
        F.col("dll_pos").cast("int").alias("dll_pos"),
        F.col("func_pos").cast("int").alias("func_pos"),
        "dll",
        F.when(~by_ordinal, name).alias("func"),
        F.when(by_ordinal, low.bitwiseAND(0xFFFF)).cast("int").alias("ordinal"),
    )


RESOURCE = T.StructType([
    T.StructField("type", T.StringType()), T.StructField("type_id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("name_id", T.LongType()),
    T.StructField("language", T.StringType()), T.StructField("data_rva", T.LongType()), T.StructField("data_size", T.LongType()),
])


def resource_entries(section: bytes) -> list[tuple]:
    """The resources in a section that starts with their directory, depth first, as rows of RESOURCE.

    Directories lie three levels deep: types, names and languages. One that is
    named a second time is skipped, so a hostile file cannot multiply its rows.
    """
    seen = set()

    def directory(target: int):
        at = target & 0x7FFFFFFF
        if at in seen or at + 16 > len(section):
            return
        seen.add(at)
        count = sum(unpack_from("<HH", section, at + 12))
        for k in range(min(count, (len(section) - at - 16) // 8)):
            ident, below = unpack_from("<II", section, at + 16 + 8 * k)
            start, text = (ident & 0x7FFFFFFF) + 2, None
            if ident >> 31 and start <= len(section):
                text = section[start : start + 2 * unpack_from("<H", section, start - 2)[0]].decode("utf-16le", "replace")
            yield (text, None, below) if ident >> 31 else (str(ident), ident, below)

    found = []
    for kind, kind_id, names in directory(0):
        for name, name_id, languages in directory(names) if names >> 31 else ():
            for language, _, leaf in directory(languages) if languages >> 31 else ():
                if not leaf >> 31 and leaf + 8 <= len(section):
                    found.append((kind, kind_id, name, name_id, language, *unpack_from("<II", section, leaf)))
    return found


@F.pandas_udf(T.ArrayType(RESOURCE))
def _resource_rows(sections: pd.Series) -> pd.Series:
    return sections.map(lambda s: [dict(zip(RESOURCE.names, r, strict=True)) for r in resource_entries(bytes(s or b""))])


def _resources(samples: DataFrame) -> DataFrame:
    """One row per resource with its 0-based ``index``; only the section that holds the directory goes to Python."""
    rva, _ = _directory(RESOURCE_DIR)
    df = _pe(samples).withColumn("_rva", rva).withColumn("_at", rva_offset(F.col("_rva"))).withColumn("_end", rva_limit(F.col("_rva")))
    df = df.filter(F.col("_at").isNotNull())
    section = clamped_slice(F.col("content"), F.col("_at"), F.greatest(F.col("_end") - F.col("_at"), F.lit(0)).cast("int"), F.col("length"))
    rows = df.select("path", "content", "length", "sections", F.posexplode(_resource_rows(section)).alias("index", "r"))
    return rows.select("path", "content", "length", "sections", "index", "r.*").withColumn("data_offset", rva_offset(F.col("data_rva")))


def resource_details(samples: DataFrame) -> DataFrame:
    """Resources as in :func:`resource_table`, with ``id`` (the type if numeric) and ``text`` (the name if textual)."""
    return _resources(samples).select(
        "path", "index", "type", "name", "language", "data_offset", "data_size",
        F.col("type_id").alias("id"), F.when(F.col("name_id").isNull(), F.col("name")).alias("text"),
    )


def resource_table(samples: DataFrame) -> DataFrame:
    """Resources of PE samples in directory order: path, index, type, name, language, data_offset, data_size.

    ``type``, ``name`` and ``language`` are the numeric id in decimal or the
    UTF-16LE name of the directory entry.
    """
    return resource_details(samples).drop("id", "text")


def _version_records(data: bytes, at: int, end: int):
    """The records between two offsets of a version resource: (key, start of value, length of value in bytes, end)."""
    aligned = lambda offset: (offset + 3) & ~3
    while at + 6 <= min(end, len(data)):
        length, value, is_text = unpack_from("<HHH", data, at)
        if length < 6:
            return
        stop = at + 6
        while data[stop : stop + 2] not in (b"\0\0", b"") and stop < at + length:
            stop += 2
        yield data[at + 6 : stop].decode("utf-16le", "replace"), aligned(stop + 2), value * (2 if is_text else 1), min(at + length, len(data))
        at = aligned(at + length)


def version_entries(data: bytes) -> list[tuple[str, str]]:
    """Key and value of every string in the string tables of a version resource, in stored order."""
    found = []
    for _, start, value, end in _version_records(data, 0, len(data)):
        for block, tables, _, block_end in _version_records(data, (start + value + 3) & ~3, end):
            for _, strings, _, table_end in _version_records(data, tables, block_end) if block == "StringFileInfo" else ():
                for key, at, size, stop in _version_records(data, strings, table_end):
                    found.append((key, data[at : min(at + size, stop)].decode("utf-16le", "replace").removesuffix("\0")))
    return found


@F.pandas_udf(T.ArrayType(T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.StringType())])))
def _version_pairs(data: pd.Series) -> pd.Series:
    return data.map(lambda d: [{"k": k, "v": v} for k, v in version_entries(bytes(d or b""))])


def version_strings(samples: DataFrame) -> DataFrame:
    """Key to value map of the string tables in each PE sample's version resource.

    Columns: path, strings (map). All version resources are read in directory
    order; of a repeated key the first value counts.
    """
    res = _resources(samples).filter(F.col("type_id") == RT_VERSION)
    data = byte_slice(F.col("content"), F.col("data_offset"), F.col("data_size"), F.col("length"))
    rows = res.select("path", "index", _version_pairs(data).alias("pairs"))
    found = rows.groupBy("path").agg(F.array_sort(F.collect_list(F.struct("index", "pairs"))).alias("all"))
    out = found.select("path", F.flatten(F.transform("all", lambda r: r["pairs"])).alias("pairs"))
    pairs = F.col("pairs")
    return out.select(
        "path",
        F.map_from_entries(
            F.transform(F.array_distinct(F.transform(pairs, lambda p: p["k"])),
                        lambda k: F.struct(k, F.get(F.filter(pairs, lambda p: p["k"] == k), 0)["v"]))
        ).alias("strings"),
    )
