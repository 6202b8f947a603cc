"""Continuous triage: files arriving between runs are processed once, and a restart repeats nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from binsift.plans import triage as T
from binsift.streaming.triage import BINARIES_DDL, stream_triage

from .pe_builder import elf64, pe32


def test_stream_picks_up_new_files_once(spark, small, scratch):
    base = T.TriageInputs.from_folder(spark, small)
    source = os.path.join(scratch, "arrivals")

    def arrive(rows, name):
        df = spark.createDataFrame(
            [(p, p.split("/")[0], len(c), c, None) for p, c in rows], BINARIES_DDL
        )
        df.coalesce(1).write.parquet(os.path.join(source, name))

    arrive([("fam/a.exe", pe32()), ("fam/b", elf64())], "part=1")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    first = stream_triage(spark, base, source, out, ck).count()
    assert first == 2
    arrive([("fam/c.exe", pe32(entry_rva=0x1020)), ("fam/text", b"not an executable")], "part=2")
    rows = stream_triage(spark, base, source, out, ck)
    assert rows.count() == 3
    again = stream_triage(spark, base, source, out, ck)
    assert again.count() == 3
    assert again.select(F.countDistinct("SHA256")).first()[0] == 3
