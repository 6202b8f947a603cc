"""Gate, classify and name samples from their header bytes.

All steps are narrow projections over the corpus: no shuffle, no Python.
A sample is a row with at least ``path`` and ``content``; ``length`` is
recomputed from content when absent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.binary import byte_slice, starts_with_hex, u16le, u32le, uint_at

MZ = "4D5A"
ELF_MAGIC = "7F454C46"
MACHO_BE_PREFIX = "FEEDFA"
PE_SIGNATURE = "50450000"
OPT_MAGIC_PE32 = 0x10B
OPT_MAGIC_PE32_PLUS = 0x20B


def _with_length(df: DataFrame) -> DataFrame:
    if "length" in df.columns:
        return df
    return df.withColumn("length", F.length("content").cast("long"))


def gate(content: Column) -> Column:
    """The executable gate: MZ, ELF or big-endian Mach-O magic at offset 0."""
    return starts_with_hex(content, MZ) | starts_with_hex(content, ELF_MAGIC) | starts_with_hex(content, MACHO_BE_PREFIX)


def filter_executables(df: DataFrame) -> DataFrame:
    """Keep files whose content starts with a PE, ELF or big-endian Mach-O magic."""
    return _with_length(df).filter(gate(F.col("content")))


def with_pe_header(df: DataFrame) -> DataFrame:
    """Add ``pe_e`` (header offset), ``pe_ok`` (PE signature present), ``opt_magic`` and ``machine``."""
    c, n = F.col("content"), F.col("length")
    df = df.withColumn("pe_e", F.when(starts_with_hex(c, MZ), u32le(c, 0x3C, n)))
    df = df.withColumn(
        "pe_ok", F.coalesce(F.hex(byte_slice(c, F.col("pe_e"), 4, n)) == F.lit(PE_SIGNATURE), F.lit(False))
    )
    return df.withColumn("opt_magic", F.when(F.col("pe_ok"), u16le(c, F.col("pe_e") + 24, n))).withColumn(
        "machine", F.when(F.col("pe_ok"), u16le(c, F.col("pe_e") + 4, n))
    )


def pe_fallback_arch(machine: Column) -> Column:
    """Word size of a PE whose optional header is not recognised: 0x14C is x86, low byte 0x64 is x64."""
    return F.when(machine == 0x14C, F.lit("x86")).when(
        machine.bitwiseAND(F.lit(0xFF)) == 0x64, F.lit("x64")
    )


def classify_columns(df: DataFrame) -> DataFrame:
    """Add ``format``, ``arch`` and ``magic`` to gated samples (word-size routing)."""
    df = with_pe_header(_with_length(df))
    c = F.col("content")
    elf_class = F.when(starts_with_hex(c, ELF_MAGIC), uint_at(c, 4, 1, False, F.col("length")))
    om = F.col("opt_magic")
    known_magic = om.isin(OPT_MAGIC_PE32, OPT_MAGIC_PE32_PLUS)
    pe_arch = (
        F.when(om == OPT_MAGIC_PE32, F.lit("x86"))
        .when(om == OPT_MAGIC_PE32_PLUS, F.lit("x64"))
        .when(om.isNotNull() & ~known_magic, pe_fallback_arch(F.col("machine")))
    )
    df = df.withColumn("elf_class", elf_class)
    is_pe = F.col("pe_ok") & om.isNotNull()
    fmt = F.when(is_pe, F.lit("pe")).when(F.col("elf_class").isin(1, 2), F.lit("elf"))
    arch = F.when(is_pe, pe_arch).when(F.col("elf_class") == 1, F.lit("x86")).when(
        F.col("elf_class") == 2, F.lit("x64")
    )
    df = df.withColumn("format", fmt).withColumn("arch", arch)
    magic = (
        F.when(F.col("format").isNotNull(), F.concat_ws(" ", F.upper("format"), F.coalesce("arch", F.lit("unknown"))))
        .when(starts_with_hex(c, MACHO_BE_PREFIX), F.lit("Mach-O"))
        .when(starts_with_hex(c, ELF_MAGIC), F.lit("ELF unknown class"))
        .when(starts_with_hex(c, MZ), F.lit("MS-DOS executable"))
        .otherwise(F.lit("data"))
    )
    return df.withColumn("magic", magic).drop("elf_class")


def classify_samples(df: DataFrame) -> DataFrame:
    """Gated samples with format, word-size arch and a short magic text (NULL where unknown)."""
    return classify_columns(filter_executables(df))


def classify_pe_fallback(df: DataFrame) -> DataFrame:
    """PE files whose optional-header magic is unknown, typed by their machine field."""
    df = with_pe_header(_with_length(df))
    om = F.col("opt_magic")
    return df.filter(F.col("pe_ok") & om.isNotNull() & ~om.isin(OPT_MAGIC_PE32, OPT_MAGIC_PE32_PLUS)).select(
        "path", "machine", F.lit("pe").alias("format"), pe_fallback_arch(F.col("machine")).alias("arch")
    )


def accepted_samples(df: DataFrame) -> DataFrame:
    """Samples with both a format and an arch: the input of every later step."""
    return classify_samples(df).filter(F.col("format").isNotNull() & F.col("arch").isNotNull())


def base_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def with_identity(df: DataFrame) -> DataFrame:
    """Add ``sha256`` (file name if it is 64 hex digits, else SHA-256 of content) and ``from_name``."""
    base = base_name(F.col("path"))
    from_name = base.rlike(r"^[0-9a-fA-F]{64}$")
    return df.withColumn("from_name", from_name).withColumn(
        "sha256", F.when(F.col("from_name"), base).otherwise(F.sha2(F.col("content"), 256))
    )


def sample_identity(df: DataFrame) -> DataFrame:
    return with_identity(accepted_samples(df)).select("path", "sha256", "from_name")


# Extended routing: CPU names from the machine / cputype fields.
PE_MACHINES = {0x14C: "x86", 0x8664: "x64", 0x1C0: "arm", 0x1C4: "arm", 0xAA64: "arm64"}
ELF_MACHINES = {3: "x86", 0x3E: "x64", 0x28: "arm", 0xB7: "arm64", 8: "mips", 0x14: "ppc", 0x15: "ppc64"}
MACHO_CPUS = {7: "x86", 0x01000007: "x64", 12: "arm", 0x0100000C: "arm64", 18: "ppc", 0x01000012: "ppc64"}


def _lookup(value: Column, table: dict) -> Column:
    expr = None
    for key, name in table.items():
        expr = F.when(value == key, F.lit(name)) if expr is None else expr.when(value == key, F.lit(name))
    return expr


def classify_extended(df: DataFrame) -> DataFrame:
    """Wider routing: Mach-O in both byte orders and fat files, CPU named from the machine field."""
    df = with_pe_header(_with_length(df))
    c, n = F.col("content"), F.col("length")
    head = F.hex(F.substring(c, 1, 4))
    is_elf = head == F.lit(ELF_MAGIC)
    macho_be = head.isin("FEEDFACE", "FEEDFACF")
    macho_le = head.isin("CEFAEDFE", "CFFAEDFE")
    fat = head == F.lit("CAFEBABE")
    elf_big = uint_at(c, 5, 1, False, n) == 2
    elf_machine = uint_at(c, 18, 2, elf_big, n)
    elf_class = uint_at(c, 4, 1, False, n)
    elf_arch = F.when((elf_machine == 8) & (elf_class == 2), F.lit("mips64")).otherwise(_lookup(elf_machine, ELF_MACHINES))
    macho_cpu = (
        F.when(macho_be, uint_at(c, 4, 4, True, n))
        .when(macho_le, uint_at(c, 4, 4, False, n))
        .when(fat, uint_at(c, 8, 4, True, n))
    )
    fmt = (
        F.when(F.col("pe_ok"), F.lit("pe"))
        .when(is_elf, F.lit("elf"))
        .when(macho_be | macho_le | fat, F.lit("macho"))
    )
    arch = (
        F.when(F.col("pe_ok"), _lookup(F.col("machine"), PE_MACHINES))
        .when(is_elf, elf_arch)
        .when(macho_be | macho_le | fat, _lookup(macho_cpu, MACHO_CPUS))
    )
    return df.withColumn("format", fmt).withColumn("arch", arch).filter(F.col("format").isNotNull())
