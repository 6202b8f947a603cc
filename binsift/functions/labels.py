"""Column functions that turn detector and rule labels into report labels.

Every function takes and returns Columns, so the same rules serve a long
table of detections and a lambda over a nested array of them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Detection types that share a report category (all other types map to themselves, upper-cased).
CATEGORY_MAP = {
    "PROTECTOR": "PACKER/PROTECTOR",
    "PROTECTION": "PACKER/PROTECTOR",
    "PACKER": "PACKER/PROTECTOR",
    "SFX": "SFX/ARCHIVE",
    "ARCHIVE": "SFX/ARCHIVE",
    "OTHER": "OTHER",
    "PLAYER": "OTHER",
    "JOINER": "OTHER",
    "PATCHER": "OTHER",
    "EMULATOR": "OTHER",
}

# Column order of the per-sample report, and of the merged report with the family.
REPORT_COLUMNS = [
    "SHA256", "FILE_FORMAT", "ARCH", "LINKER", "LIBRARY", "COMPILER", "PACKER/PROTECTOR", "INSTALLER",
    "SFX/ARCHIVE", "OVERLAY", "SSDEEP", "SDHASH", "TLSH", "IMPHASH", "IMPFUZZY", "OTHER",
]
MERGED_COLUMNS = [
    "SHA256", "FAMILY", "FILE_FORMAT", "ARCH", "ENDIANESS", "COMPILER", "LINKER", "LIBRARY", "PACKER/PROTECTOR",
    "INSTALLER", "SFX/ARCHIVE", "OVERLAY", "SSDEEP", "SDHASH", "TLSH", "IMPHASH", "IMPFUZZY", "OTHER",
]
LABEL_COLUMNS = ["LINKER", "LIBRARY", "COMPILER", "PACKER/PROTECTOR", "INSTALLER", "SFX/ARCHIVE", "OVERLAY", "OTHER"]
IDENTITY_COLUMNS = ["SHA256", "FILE_FORMAT", "ARCH", "SSDEEP", "SDHASH", "TLSH", "IMPHASH", "IMPFUZZY"]

# Python's str.strip() white space, as a Java regex class.
_WS = "[\\s\\x1c-\\x1f\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]"


def safe_name(name: str) -> str:
    """DataFrame column name of a report column ('PACKER/PROTECTOR' -> 'PACKER_PROTECTOR')."""
    return name.replace("/", "_")


def strip_version(name: Column) -> Column:
    """The name up to its first '(' , lower-cased; white space is kept."""
    return F.lower(F.substring_index(name, "(", 1))


def map_category(type_: Column) -> Column:
    """Report category of a detection type; case of the type does not matter."""
    t = F.upper(type_)
    expr = None
    for key, value in CATEGORY_MAP.items():
        expr = F.when(t == key, F.lit(value)) if expr is None else expr.when(t == key, F.lit(value))
    return expr.otherwise(t)


def py_strip(s: Column) -> Column:
    return F.regexp_replace(s, f"^{_WS}+|{_WS}+$", "")


def normalize_label(type_: Column, name: Column) -> Column:
    """struct(category, label, dropped) of a detection; ``dropped`` for names that normalise to 'unknown'."""
    cat = map_category(type_)
    n = strip_version(name)
    installer = (
        F.when(n.startswith("nullsoft"), F.struct(F.lit("INSTALLER").alias("c"), F.lit("nullsoft").alias("n")))
        .when(n.startswith("inno"), F.struct(F.lit("INSTALLER").alias("c"), F.lit("inno").alias("n")))
        .when(n.startswith("7-zip"), F.struct(F.lit("SFX/ARCHIVE").alias("c"), F.lit("7-zip").alias("n")))
        .when(n.startswith("zip"), F.struct(F.lit("SFX/ARCHIVE").alias("c"), F.lit("zip").alias("n")))
        .otherwise(F.struct(F.lit("INSTALLER").alias("c"), F.replace(n, F.lit("installer"), F.lit("")).alias("n")))
    )
    archive = (
        F.when(n.startswith("microsoft cabinet"), F.replace(n, F.lit(" file"), F.lit("")))
        .when(n == "winrar", F.lit("rar"))
        .when(n.startswith("7-zip"), F.lit("7-zip"))
        .when(n.startswith("zip"), F.lit("zip"))
        .otherwise(n)
    )
    overlay = F.when(n.startswith("inno"), F.lit("inno installer data")).otherwise(n)
    compiler = F.when(n.startswith("microsoft visual c"), F.lit("msvc")).otherwise(n)
    result = (
        F.when(cat == "INSTALLER", installer)
        .when(cat == "SFX/ARCHIVE", F.struct(cat.alias("c"), archive.alias("n")))
        .when(cat == "OVERLAY", F.struct(cat.alias("c"), overlay.alias("n")))
        .when(cat == "COMPILER", F.struct(cat.alias("c"), compiler.alias("n")))
        .otherwise(F.struct(cat.alias("c"), n.alias("n")))
    )
    return F.struct(
        result["c"].alias("category"),
        F.when(result["n"] != "unknown", py_strip(result["n"])).alias("label"),
        (result["n"] == "unknown").alias("dropped"),
    )


def report_category(category: Column) -> Column:
    """Category folded into the report's label columns: unknown categories go to OTHER."""
    return F.when(category.isin(*LABEL_COLUMNS), category).when(~category.isin(*IDENTITY_COLUMNS), F.lit("OTHER"))


def import_library(dll: Column) -> Column:
    """Library part of an import token: lower case, one final .dll, .ocx or .sys removed."""
    return F.regexp_replace(F.lower(dll), r"\.(dll|ocx|sys)$", "")


def label_cell(labels: Column) -> Column:
    """Distinct labels sorted by code point and joined with ';' ('' for none)."""
    return F.array_join(F.array_sort(F.array_distinct(labels)), ";")
