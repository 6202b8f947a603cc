"""Toxicity scores learned from many weak voters."""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored
from .supervision import labelled_texts

#: Most labelled documents to learn from, and most words and stems in the classifier.
LEARN_ROWS = 20_000
FEATURES = 4_000
#: Fewest different texts that must hold a word or stem before it counts, and the
#: standard deviations by which toxic texts must hold it more often than by chance.
LEAST_TEXTS = 5
LEAST_SURPRISE = 5.0
#: Letters of the stems by which inflected forms are recognised.
STEMS = (4, 5, 6, 7, 8)
#: Voters that share the words and stems typical of toxic texts.
MINED_VOTERS = 12

#: Common insults in English, German, French and Spanish, one voter each.
INSULTS = (
    {"idiot", "moron", "stupid", "loser", "scum", "trash", "clown", "pathetic", "worthless", "disgusting"},
    {"idiot", "trottel", "dumm", "versager", "abschaum", "widerlich", "wertlos"},
    {"idiot", "crétin", "imbécile", "ordure", "minable", "dégoûtant", "nul"},
    {"idiota", "imbécil", "estúpido", "basura", "payaso", "asqueroso", "inútil"},
)
#: Phrases that attack the reader, and shouting.
PATTERNS = (
    re.compile(r"\byou(?:'re| are)? (?:an? |such |so )?(?:idiot|stupid|pathetic|worthless|disgusting|moron)", re.I),
    re.compile(r"\b(?:shut up|i hate you|drop dead|go to hell)\b", re.I),
    re.compile(r"(?:\b[A-Z]{3,}\b\W+){5}"),
)
WORD = re.compile(r"[^\W_]+")


def word_kinds(text: str | None) -> list[list[str]]:
    """The different words of a text, their stems of each length (one for each word), and the text's order of size.

    Long texts hold some typical stems by chance; the size lets the classifier expect that.
    """
    words = sorted(set(WORD.findall(text.lower()))) if text else []
    return [words, *([w[:n] for w in words if len(w) > n] for n in STEMS), [str(len(words).bit_length())]]


def _evidence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per labelled text: a sketch that near copies mostly share, its tokens, and the votes of fixed rules."""
    for batch in batches:
        rows = []
        for text, label in zip(batch["text"], batch["label"], strict=True):
            kinds = word_kinds(text)
            order = (text or "").lower().split()
            sketch = min((crc32(" ".join(order[i : i + 4]).encode()) for i in range(max(1, len(order) - 3))), default=0)
            votes = [int(not words.isdisjoint(kinds[0])) for words in INSULTS] + [int(bool(p.search(text or ""))) for p in PATTERNS]
            rows.append((sketch, label, [f"{k}{t}" for k, found in enumerate(kinds) for t in found], votes))
        yield pd.DataFrame(rows, columns=["sketch", "label", "tokens", "votes"])


def label_model(votes: np.ndarray, start: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Posterior of the hidden label from 0/1 votes; also the voters' hit and false-alarm rates, and correlations.

    A generative model: each voter says 1 with one rate on toxic and another
    on clean texts. Rates and posteriors are estimated in turn, from `start`.
    Voters that still agree once the label is known repeat each other's
    evidence, so each voter's say is divided by its summed correlations.
    """
    n, posterior = len(votes), start.astype(float)
    for _ in range(rounds):
        toxic, clean = posterior.sum(), n - posterior.sum()
        rates = np.stack([(posterior @ votes + 0.5) / (toxic + 1), ((1 - posterior) @ votes + 0.5) / (clean + 1)])
        rest = votes - np.outer(posterior, rates[0]) - np.outer(1 - posterior, rates[1])
        spread = rest.T @ rest / n + 1e-6 * np.eye(votes.shape[1])
        scale = np.sqrt(np.diag(spread))
        related = spread / np.outer(scale, scale)
        say = 1 / np.clip(related, 0, 1).sum(axis=1)
        yes, no = np.log(rates[0] / rates[1]), np.log((1 - rates[0]) / (1 - rates[1]))
        odds = np.log((toxic + 1) / (clean + 1)) + votes @ (say * yes) + (1 - votes) @ (say * no)
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior, rates, related


def fit_linear(rows: np.ndarray, columns: np.ndarray, width: int, target: np.ndarray, ridge: float = 0.05) -> tuple[np.ndarray, float]:
    """Logistic regression on the posterior labels; (rows, columns) are the ones of a sparse 0/1 matrix."""
    weights, bias, n = np.zeros(width), 0.0, max(1, len(target))
    step_w, step_b = np.full(width, 1e-8), 1e-8
    for _ in range(400):  # AdaGrad over all rows
        margin = bias + np.bincount(rows, weights[columns], minlength=len(target))
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - target
        slope = np.bincount(columns, error[rows], minlength=width) + ridge * weights
        step_w += slope**2
        step_b += error.sum() ** 2
        weights -= 0.3 * slope / np.sqrt(step_w)
        bias -= 0.3 * error.sum() / np.sqrt(step_b)
    return weights, bias if n > 1 else 0.0


def learn_toxicity(examples: DataFrame) -> tuple[dict[str, float], float]:
    """Weights of words and stems, and the bias, from `text` and `label` of a bounded sample.

    Near copies count once. Words and stems over-represented in toxic examples
    are dealt to MINED_VOTERS lexicon voters; with the fixed lexicons, the
    patterns and the annotators they are the votes of the label model, whose
    posteriors train the classifier.
    """
    evidence = stored(examples.mapInPandas(_evidence, "sketch long, label int, tokens array<string>, votes array<int>"), "toxic-evidence")
    evidence = stored(evidence.dropDuplicates(["sketch"]), "toxic-examples")
    n, toxic = evidence.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < toxic < n:
        return {}, 4.0 if n and toxic == n else -4.0
    base = toxic / n
    per_token = evidence.select("label", F.explode(F.array_distinct("tokens")).alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("texts"), F.sum("label").alias("hits"))
    surprise = (F.col("hits") - F.col("texts") * base) / F.sqrt(F.col("texts") * base * (1 - base))
    typical = per_token.filter((F.col("texts") >= LEAST_TEXTS) & (surprise >= LEAST_SURPRISE))
    found = typical.orderBy(F.desc(surprise), "token").limit(FEATURES).collect()
    if not found:
        return {}, float(np.log(base / (1 - base)))
    sizes = [f"{len(STEMS) + 1}{bits}" for bits in range(64)]
    number = {token: i for i, token in enumerate([*(r["token"] for r in found), *sizes])}

    @F.pandas_udf("array<int>")
    def numbers(tokens: pd.Series) -> pd.Series:
        return tokens.map(lambda row: [number[t] for t in row if t in number])

    data = evidence.orderBy("sketch").select("label", "votes", numbers("tokens").alias("columns")).toPandas()
    columns = np.concatenate([np.asarray(c, dtype=int) for c in data["columns"]])
    rows = np.repeat(np.arange(len(data)), data["columns"].map(len))
    mined = np.zeros((len(data), MINED_VOTERS))
    voter = np.array([crc32(r["token"].encode()) % MINED_VOTERS for r in found])
    voting = columns < len(found)
    mined[rows[voting], voter[columns[voting]]] = 1
    labels = data["label"].to_numpy(dtype=float)
    votes = np.column_stack([np.stack(data["votes"]).astype(float), mined, labels])
    posterior, _, _ = label_model(votes, labels * 0.9 + 0.05)
    weights, bias = fit_linear(rows, columns, len(number), posterior)
    return {t: float(weights[i]) for t, i in number.items() if abs(weights[i]) > 1e-3}, float(bias)


def toxicity_score(model: tuple[dict[str, float], float]):
    """A column function that gives the probability (0 to 1) that a whole text is toxic."""
    weights, bias = model
    by_kind = [{t[1:]: w for t, w in weights.items() if t[0] == str(k)} for k in range(2 + len(STEMS))]

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        odds = [bias + sum(sum(known[t] for t in found if t in known) for known, found in zip(by_kind, word_kinds(text), strict=True)) for text in texts]
        return pd.Series(1 / (1 + np.exp(-np.clip(np.array(odds, dtype=float), -30, 30))))

    return score


def score_toxicity(documents: DataFrame, labels: DataFrame, learn: Column) -> DataFrame:
    """The documents with `score`, learned from labelled rows for which `learn` holds.

    NULL and empty texts get the score of a text without known words; repeated
    rows score alike; without labels of both kinds all scores are equal. A
    column named score is replaced.
    """
    model = learn_toxicity(labelled_texts(documents, labels, "toxic", learn, LEARN_ROWS))
    return documents.withColumn("score", toxicity_score(model)("text"))


def drop_toxic(documents: DataFrame, labels: DataFrame, learn: Column, least: float) -> DataFrame:
    """The documents that score below `least`, with their own columns; NULL and empty texts stay."""
    model = learn_toxicity(labelled_texts(documents, labels, "toxic", learn, LEARN_ROWS))
    wordless = F.coalesce(F.trim("text"), F.lit("")) == ""
    return documents.filter(wordless | (toxicity_score(model)("text") < least))
