"""Score text quality by Bradley-Terry ranking.

Labelled documents are paired, one good and one poor.  The model learns one
weight per feature so that the good document of each pair scores higher: a
logistic loss on the difference of their features, with no intercept.  The
threshold is the score quantile that splits the labelled sample in the
proportion of its labels; scores are centred on it, so that 0.5 separates.

Features describe how a text is written, not what it says: how often one kind
of character follows another, and how varied its words are.  Null and empty
texts have all-zero shares and get the score of such a text.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import DataFrame

from tidewater.llm.batches import append_columns, filter_rows
from tidewater.llm.sampling import labelled_sample


def character_kinds() -> np.ndarray:
    """A kind for each byte of UTF-8 text; bytes of non-ASCII characters share one."""
    kinds = np.full(256, 8, np.uint8)
    kinds[:128] = 7
    for kind, members in enumerate(["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789",
                                    " \t", "\r\n", ".,", "'\"();:?-"]):
        kinds[list(members.encode())] = kind
    return kinds


KINDS = character_kinds()
N_KINDS = 9


def features(text: str) -> np.ndarray:
    """The shares of character transitions (square roots), and measures of repetition."""
    kinds = KINDS[np.frombuffer(text.encode(), np.uint8)].astype(np.int64)
    follows = np.bincount(kinds[:-1] * N_KINDS + kinds[1:], minlength=N_KINDS ** 2)
    words = text.split()
    count = max(len(words), 1)
    return np.concatenate([np.sqrt(follows / max(len(kinds) - 1, 1)), [
        len(set(words)) / count, sum(map(eq, words, words[1:])) / count,
        len(set(zip(words, words[1:]))) / count, np.log1p(len(words)) / 10, len(kinds) / count / 100]])


@dataclass
class Ranking:
    """Weights of the features, and the score that separates good from poor."""

    weights: np.ndarray
    threshold: float

    def score(self, text: str) -> float:
        raw = float(features(text) @ self.weights) - self.threshold
        return float(1 / (1 + np.exp(-np.clip(raw, -30, 30))))


def fit_ranking(rows: np.ndarray, good: np.ndarray, pairs_per_document: int = 4, penalty: float = 1.0,
                steps: int = 15) -> Ranking:
    """Fit the ranking to feature rows, by Newton steps on the penalised loss.

    Every document meets ``pairs_per_document`` documents of the other label.
    With only one label present nothing can be ranked: all scores equal 0.5.
    """
    better, worse = rows[good], rows[~good]
    if not len(better) or not len(worse):
        return Ranking(np.zeros(rows.shape[1] if rows.ndim == 2 else len(features(""))), 0.0)
    draw = np.random.default_rng(0)
    count = pairs_per_document * max(len(better), len(worse))
    first = np.resize(draw.permutation(len(better)), count)
    second = draw.permutation(np.resize(np.arange(len(worse)), count))
    gaps = better[first] - worse[second]
    weights = np.zeros(rows.shape[1])
    for _ in range(steps):
        wrong = 1 / (1 + np.exp(np.clip(gaps @ weights, -30, 30)))
        slope = gaps.T @ wrong - penalty * weights
        curve = (gaps * (wrong * (1 - wrong))[:, None]).T @ gaps + penalty * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return Ranking(weights, float(np.quantile(rows @ weights, 1 - good.mean(), method="midpoint")))


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, doc_id: str = "doc_id",
          text: str = "text", label: str = "quality") -> Ranking:
    """Learn from at most ``sample_rows`` labelled documents (label 1: good), chosen by a hash of their id."""
    sample = labelled_sample(docs, labels, sample_rows, doc_id, text, label)

    def build():
        return lambda texts: {"features": [features(t) for t in texts]}

    rows = append_columns(sample, "text", "features array<double>", build).select("label", "features").collect()
    return fit_ranking(np.array([r["features"] for r in rows]), np.array([r["label"] == 1 for r in rows], bool))


def score_quality(docs: DataFrame, ranking: Ranking, text: str = "text") -> DataFrame:
    """Append ``score`` (0 to 1, higher is better) of each whole text."""

    def build():
        return lambda texts: {"score": [ranking.score(t) for t in texts]}

    return append_columns(docs, text, "score double", build)


def drop_poor(docs: DataFrame, ranking: Ranking, text: str = "text") -> DataFrame:
    """Keep the documents that score 0.5 or more; their columns stay as they are."""

    def build():
        return lambda texts: [ranking.score(t) >= 0.5 for t in texts]

    return filter_rows(docs, text, build)
