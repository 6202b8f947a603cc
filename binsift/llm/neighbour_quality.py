"""Quality scores by votes of the nearest labelled texts in a latent-semantic space."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .supervision import labelled_texts

#: Labelled texts that vote: 8,000 vectors of 32 numbers are 1 MB on every executor.
LEARN_ROWS = 8_000
TERMS = 1_024
DIMENSIONS = 32
NEIGHBOURS = 15
BLOCK = 512


def _character_kinds() -> np.ndarray:
    """Kind of each UTF-8 byte: small letter or non-ASCII, capital, digit, space, line end, or a mark of its own kind."""
    kinds = np.ones(256, dtype=np.uint8)
    kinds[128:] = 1
    kinds[65:91], kinds[48:58], kinds[[9, 11, 12, 13, 32]], kinds[10] = 2, 3, 4, 5
    for kind, marks in enumerate((b".", b",;:", b"!?", b"'\"-()", b"|", b"#*", b"$%&@", b"<>{}[]=_\\/+~^`"), 6):
        kinds[list(marks)] = kind
    kinds[:9] = 15
    return kinds


KINDS = _character_kinds()


def surface_terms(text: str | None) -> np.ndarray:
    """Counts of terms: runs of four characters by kind (small letters as one), and repeated words."""
    out = np.zeros(TERMS, dtype=np.float32)
    raw = (text or "").encode()
    kinds = KINDS[np.frombuffer(raw, dtype=np.uint8)]
    kinds = kinds[np.r_[True, (kinds[1:] != kinds[:-1]) | (kinds[1:] != 1)]].astype(np.int64) if len(kinds) else kinds
    if len(kinds) > 3:
        grams = ((kinds[:-3] * 16 + kinds[1:-2]) * 16 + kinds[2:-1]) * 16 + kinds[3:]
        out += np.bincount(grams * 40503 % 65521 % (TERMS - 2), minlength=TERMS)
    words = (text or "").split()
    out[TERMS - 2] = sum(map(str.__eq__, words[1:], words))
    out[TERMS - 1] = len(words) - len(set(words))
    return out


def _weighted(counts: np.ndarray) -> np.ndarray:
    """Square roots of the shares of each text's terms."""
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def latent_space(counts: np.ndarray, seed: int = 0) -> np.ndarray:
    """Projection of terms to latent dimensions: a truncated SVD of inverse-document-frequency weighted texts."""
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1
    table = _weighted(counts) * idf
    probe = np.linalg.qr(table.T @ (table @ np.random.default_rng(seed).normal(size=(table.shape[1], DIMENSIONS + 8))))[0]
    for _ in range(4):
        probe = np.linalg.qr(table.T @ (table @ probe))[0]
    _, _, axes = np.linalg.svd(table @ probe, full_matrices=False)
    return (idf[:, None] * (probe @ axes.T)[:, :DIMENSIONS]).astype(np.float32)


def vote(vectors: np.ndarray, known: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Share of label 1 among the nearest known vectors, weighted by cosine similarity; all vectors have length 1."""
    k = min(NEIGHBOURS, len(known))
    near = vectors @ known.T
    best = np.argpartition(-near, k - 1, axis=1)[:, :k]
    weight = np.clip(np.take_along_axis(near, best, axis=1), 1e-3, None) ** 8
    return (weight * labels[best]).sum(axis=1) / weight.sum(axis=1)


def score_quality(documents: DataFrame, labels: DataFrame, learn: Column) -> DataFrame:
    """The documents with `score`: the vote of the nearest labelled texts for label 1.

    At most LEARN_ROWS labelled rows for which `learn` holds are the voters;
    every document meets all of them, in blocks. NULL and empty texts have no
    direction and get the vote of equally near texts; repeated rows score
    alike; without labelled rows every score is 0.5. A column named score is
    replaced.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "terms": [surface_terms(t).astype(np.float16).tobytes() for t in batch["text"]]})

    examples = labelled_texts(documents, labels, "quality", learn, LEARN_ROWS)
    seen = examples.mapInPandas(count, "label int, terms binary").orderBy("terms", "label").toPandas()
    voters = None
    if len(seen):
        counts = np.nan_to_num(np.stack([np.frombuffer(t, dtype=np.float16) for t in seen["terms"]]).astype(np.float32), posinf=65504)
        axes = latent_space(counts)
        voters = documents.sparkSession.sparkContext.broadcast((axes, _unit(_weighted(counts) @ axes), seen["label"].to_numpy(dtype=np.float32)))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if voters is None:
            return pd.Series(0.5, index=texts.index)
        axes, known, marks = voters.value
        blocks = [texts.iloc[i : i + BLOCK] for i in range(0, len(texts), BLOCK)]
        scores = [vote(_unit(_weighted(np.stack([surface_terms(t) for t in block])) @ axes), known, marks) for block in blocks]
        return pd.Series(np.concatenate(scores).astype(float) if scores else np.zeros(0))

    return documents.withColumn("score", score("text"))
