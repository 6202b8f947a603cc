"""binsift: static triage of executable corpora on Apache Spark.

A corpus is a DataFrame of files (path, bytes). The library classifies each
file by format and word size, reads the PE/ELF structure fields that
signatures need, evaluates a signature catalog against every sample, merges
verdicts from an outside detector, attaches digests and builds flat label
reports, all as Spark DataFrame plans.
"""

__all__ = ["session"]
