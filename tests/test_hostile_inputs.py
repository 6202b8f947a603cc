"""Inputs that must not stop a run or lose rows: extreme ELF addresses, stray quotes, text after JSON, stopped runs."""

from __future__ import annotations

import csv
import io
import os
import random
import struct

from pyspark.sql import functions as F

from binsift.operators.classify import classify_samples
from binsift.operators.report import is_one_json_value, parse_csv
from binsift.operators.structure import with_structure


def elf(entry: int, vaddr: int, offset: int, filesz: int) -> bytes:
    """A 64-bit little-endian ELF file with one PT_LOAD segment and 4,096 bytes in all."""
    head = b"\x7fELF\x02\x01\x01" + bytes(9) + struct.pack("<HHIQQQIHHHHHH", 2, 62, 1, entry, 64, 0, 0, 64, 56, 1, 0, 0, 0)
    return (head + struct.pack("<IIQQQQQQ", 1, 5, offset, vaddr, vaddr, filesz, filesz, 4096)).ljust(4096, b"\x90")


def test_extreme_elf_addresses(spark):
    top, kernel = 2**64 - 1, 0xFFFFFFFF81000000
    files = {
        "kernel": elf(kernel + 0x10, kernel, 0x200, 0x800), "top": elf(top, top - 1, top, top), "half": elf(2**63 - 1, 2**63 - 2, 2**63 - 1, 2**63 - 1),
        "plain": elf(0x400123, 0x400000, 0, 4096),
    }
    df = spark.createDataFrame([(n, len(b), bytearray(b)) for n, b in files.items()], "path string, length long, content binary")
    got = {r["path"]: r["entry_offset"] for r in with_structure(classify_samples(df)).select("path", "entry_offset").collect()}
    assert got == {"kernel": 0x210, "top": None, "half": None, "plain": 0x123}


def test_text_after_json_is_not_valid(spark):
    texts = {'[{"a": 1}]': True, '{"a": [1, 2]}': True, "[1] x": False, '{"a": 1} {': False, "[1],[2]": False, '{"a":': False, " ": False}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r[0]: r[1] for r in df.select("t", is_one_json_value(F.col("t"))).collect()} == texts


def test_csv_with_stray_quotes_equals_the_csv_module(spark):
    r = random.Random(3)
    cells = ["x", '"q,""z"', 'he said "x"', 'a"b', '"t"u', "", "é"]
    bodies = ["A,B\r\n" + "".join(",".join(r.choice(cells) for _ in range(2)) + "\r\n" for _ in range(3)) for _ in range(60)]
    df = spark.createDataFrame([(b,) for b in bodies], "b string")
    for row in df.select("b", parse_csv(F.col("b")).alias("cells")).collect():
        assert [list(x) for x in row["cells"]] == [x for x in csv.reader(io.StringIO(row["b"], newline="")) if x]
