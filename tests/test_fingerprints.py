"""Fingerprints: near-copy search against brute-force Jaccard, and chunk stability."""

from __future__ import annotations

import hashlib
import random

from binsift.operators import fingerprints as H


def _shingles(b: bytes) -> set:
    return {b[i:i + 8] for i in range(len(b) - 7)}


def _contents():
    rnd = random.Random(11)
    base = bytes(rnd.randrange(256) for _ in range(6000))
    out = [base]
    for edits in (5, 40, 300, 900):
        b = bytearray(base)
        for _ in range(edits):
            b[rnd.randrange(len(b))] = rnd.randrange(256)
        out.append(bytes(b))
    out.append(base[:3000] + bytes(rnd.randrange(256) for _ in range(3000)))
    out.append(bytes(rnd.randrange(256) for _ in range(5000)))
    out.append(b"short")
    out.append(base)  # an exact copy under another path: one unit
    return out


def test_similar_samples_against_brute_force(spark):
    contents = _contents()
    df = spark.createDataFrame([(f"p{i}", c) for i, c in enumerate(contents)], "path string, content binary")
    got = {(r.sha_a, r.sha_b): r.score for r in H.similar_samples(df).collect()}
    units = {hashlib.sha256(c).hexdigest(): c for c in contents}
    keys = sorted(units)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            sa, sb = _shingles(units[a]), _shingles(units[b])
            j = len(sa & sb) / len(sa | sb) if sa and sb else 0.0
            if j >= 0.6:
                assert (a, b) in got, (j,)
            if j < 0.4:
                assert (a, b) not in got, (j,)
            if (a, b) in got:
                assert abs(got[(a, b)] - j) <= 0.05
    assert all(a < b for a, b in got)


def test_chunks_survive_an_insertion(spark):
    rnd = random.Random(3)
    base = bytes(rnd.randrange(256) for _ in range(20000))
    edited = base[:7000] + b"INSERTED BYTES" + base[7000:]
    df = spark.createDataFrame([("a", base), ("b", edited)], "path string, content binary")
    rows = H.chunk_fingerprints(df).collect()
    a = {r.chunk_hash for r in rows if r.path == "a"}
    b = {r.chunk_hash for r in rows if r.path == "b"}
    assert len(a) > 5
    assert len(a & b) >= len(a) - 3


def test_sketches_of_a_batch_stay_small():
    """A task keeps the sketches of a whole batch: 8 bytes for each number, and not the hashes they were picked from."""
    for part in H.sketch(bytes(range(256)) * 40 + random.Random(1).randbytes(20_000)):
        assert part.dtype == "int64" and part.base is None and part.nbytes <= 8 * H.SKETCH_SIZE
