"""Structure tables read from PE and ELF headers with native expressions.

The fields are those that signature conditions and anchors use: the PE
section table, the entry point as a file offset, and the PE overlay. Arrays
are built with ``transform(sequence(..))`` over entries that fit inside the
content, so a hostile count never makes a read leave the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.binary import address_at, byte_slice, u16le, u32le, uint_at

SECTION_ENTRY = 40
DLL_FLAG = 0x2000
PT_LOAD = 1


def _indexes(count: Column) -> Column:
    """0..count-1 as an array, empty for count <= 0 (sequence(0, -1) is not empty)."""
    return F.when(count > 0, F.sequence(F.lit(0).cast("long"), (count - 1).cast("long"))).otherwise(
        F.array().cast("array<bigint>")
    )


def with_sections(df: DataFrame) -> DataFrame:
    """Add PE header fields and ``sections`` (array of section structs) to samples with ``pe_e``.

    Non-PE rows get NULL fields. Columns: section_count, is_dll, sections.
    """
    c, n = F.col("content"), F.col("length")
    e = F.col("pe_e")
    is_pe = F.col("format") == "pe"
    df = df.withColumn("section_count", F.when(is_pe, u16le(c, e + 6, n)).cast("int"))
    df = df.withColumn("is_dll", F.when(is_pe, u16le(c, e + 22, n).bitwiseAND(F.lit(DLL_FLAG)) != 0))
    df = df.withColumn("_sec_t", F.when(is_pe, e + 24 + u16le(c, e + 20, n)))
    t = F.col("_sec_t")
    fit = F.greatest(F.floor((n - t) / SECTION_ENTRY), F.lit(0))
    df = df.withColumn("_sec_m", F.when(t.isNotNull() & (t <= n), F.least(F.col("section_count").cast("long"), fit)))

    def entry(i: Column) -> Column:
        base = t + i * SECTION_ENTRY
        raw_name = F.decode(byte_slice(c, base, 8, n), "ISO-8859-1")
        return F.struct(
            i.cast("int").alias("index"),
            F.substring_index(raw_name, "\u0000", 1).alias("name"),
            u32le(c, base + 8, n).alias("virtual_size"),
            u32le(c, base + 12, n).alias("rva"),
            u32le(c, base + 16, n).alias("raw_size"),
            u32le(c, base + 20, n).alias("raw_offset"),
        )

    sections = F.when(F.col("_sec_m").isNotNull(), F.transform(_indexes(F.col("_sec_m")), entry))
    return df.withColumn("sections", sections).drop("_sec_t", "_sec_m")


def with_pe_entry(df: DataFrame) -> DataFrame:
    """Add ``pe_entry_offset``: entry RVA mapped through the first section that contains it."""
    c, n = F.col("content"), F.col("length")
    df = df.withColumn("_entry_rva", F.when(F.col("format") == "pe", u32le(c, F.col("pe_e") + 40, n)))
    ep = F.col("_entry_rva")
    hit = F.get(
        F.filter(
            F.col("sections"),
            lambda s: (s["rva"] <= ep) & (ep < s["rva"] + F.greatest(s["virtual_size"], s["raw_size"])),
        ),
        0,
    )
    return df.withColumn("pe_entry_offset", hit["raw_offset"] + ep - hit["rva"]).drop("_entry_rva")


def with_elf_entry(df: DataFrame) -> DataFrame:
    """Add ``elf_entry_offset``: entry address mapped through the first PT_LOAD segment."""
    c, n = F.col("content"), F.col("length")
    is_elf = F.col("format") == "elf"
    big = uint_at(c, 5, 1, False, n) == 2
    wide = uint_at(c, 4, 1, False, n) == 2
    df = df.withColumn("_big", F.when(is_elf, big)).withColumn("_wide", F.when(is_elf, wide))
    b, w = F.col("_big"), F.col("_wide")
    df = df.withColumn("_entry", F.when(w, address_at(c, 24, 8, b, n)).otherwise(address_at(c, 24, 4, b, n)))
    df = df.withColumn("_phoff", F.when(w, uint_at(c, 32, 8, b, n)).otherwise(uint_at(c, 28, 4, b, n)))
    df = df.withColumn("_phentsize", F.when(w, uint_at(c, 54, 2, b, n)).otherwise(uint_at(c, 42, 2, b, n)))
    df = df.withColumn("_phnum", F.when(w, uint_at(c, 56, 2, b, n)).otherwise(uint_at(c, 44, 2, b, n)))
    phoff, size = F.col("_phoff"), F.col("_phentsize")
    fit = F.when((size > 0) & (phoff <= n), F.floor((n - phoff) / size))
    df = df.withColumn("_phm", F.least(F.col("_phnum"), F.greatest(fit, F.lit(0))))

    def header(i: Column) -> Column:
        base = phoff + i * size
        return F.struct(
            uint_at(c, base, 4, b, n).alias("type"),
            F.when(w, address_at(c, base + 8, 8, b, n)).otherwise(address_at(c, base + 4, 4, b, n)).alias("offset"),
            F.when(w, address_at(c, base + 16, 8, b, n)).otherwise(address_at(c, base + 8, 4, b, n)).alias("vaddr"),
            F.when(w, address_at(c, base + 32, 8, b, n)).otherwise(address_at(c, base + 16, 4, b, n)).alias("filesz"),
        )

    ep = F.col("_entry")
    segs = F.when(F.col("_phm").isNotNull(), F.transform(_indexes(F.col("_phm")), header))
    hit = F.get(
        F.filter(segs, lambda s: (s["type"] == PT_LOAD) & (s["vaddr"] <= ep) & (ep - s["vaddr"] < s["filesz"])), 0
    )
    df = df.withColumn("elf_entry_offset", (hit["offset"] + (ep - hit["vaddr"])).try_cast("long"))
    return df.drop("_big", "_wide", "_entry", "_phoff", "_phentsize", "_phnum", "_phm")


def with_structure(df: DataFrame) -> DataFrame:
    """Add sections, entry_offset, overlay_offset and overlay_size to classified samples.

    An offset that the samples bring as ``macho_entry_offset`` counts as well.
    """
    df = with_sections(df)
    df = with_pe_entry(df)
    df = with_elf_entry(df)
    found = [c for c in ("pe_entry_offset", "elf_entry_offset", "macho_entry_offset") if c in df.columns]
    raw = F.coalesce(*found)
    df = df.withColumn("entry_offset", F.when((raw >= 0) & (raw < F.col("length")), raw)).drop(*found)
    end = F.array_max(F.transform(F.col("sections"), lambda s: s["raw_offset"] + s["raw_size"]))
    df = df.withColumn("_end", F.when(F.col("format") == "pe", F.coalesce(end, F.lit(0).cast("long"))))
    has = F.col("_end") < F.col("length")
    df = df.withColumn("overlay_offset", F.when(F.col("_end").isNotNull(), F.when(has, F.col("_end")).otherwise(0)))
    df = df.withColumn(
        "overlay_size", F.when(F.col("_end").isNotNull(), F.when(has, F.col("length") - F.col("_end")).otherwise(0))
    )
    return df.drop("_end")


def section_table(samples: DataFrame) -> DataFrame:
    """One row per PE section of each accepted PE sample, with file-level header fields."""
    df = with_sections(samples.filter(F.col("format") == "pe"))
    return df.select(
        "path", F.inline("sections"), "section_count", "is_dll", (F.col("arch") == "x64").alias("is_64bit")
    ).select(
        "path", "index", "name", "virtual_size", "rva", "raw_size", "raw_offset", "section_count", "is_dll", "is_64bit"
    )


def entry_points(samples: DataFrame) -> DataFrame:
    return with_structure(samples).select("path", "entry_offset")


def overlay_table(samples: DataFrame) -> DataFrame:
    return with_structure(samples.filter(F.col("format") == "pe")).select("path", "overlay_offset", "overlay_size")
