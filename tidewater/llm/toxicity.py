"""Score texts for toxicity with a factorization machine over hashed terms.

Terms are a text's lower-cased words and their beginnings, hashed.  Besides a
weight, every term has a short factor vector; the product of two vectors is
the weight of both terms together, so a pair such as an insult and the mention
of a group can count for more than its parts.

A term counts once per text, however long the text.  Null and empty texts have
no terms and get the model's base score, which is low where most texts are clean.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.batches import append_columns
from tidewater.llm.sampling import labelled_sample
from tidewater.llm.staging import stage

WORD = re.compile(r"[^\W\d_]+")
STEMS = (4, 5, 6, 7)


def word_terms(word: str) -> tuple[int, ...]:
    """The hashes of a word and of its beginnings."""
    stems = [f"{word[:size]}-" for size in STEMS if size < len(word)]
    return tuple(zlib.crc32(term.encode()) for term in [word, *stems])


def terms(text: str) -> set[int]:
    """The hashed terms of a whole text."""
    return set().union(*map(word_terms, set(WORD.findall(text.lower()))))


class WordRows(dict):
    """The model rows of a word's terms, kept for up to ``limit`` words."""

    def __init__(self, row_of: dict[int, int], limit: int = 500_000):
        super().__init__()
        self.row_of, self.limit = row_of, limit

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= self.limit:
            self.clear()
        rows = self[word] = tuple(self.row_of[t] for t in word_terms(word) if t in self.row_of)
        return rows


@dataclass
class FactorizationMachine:
    """Base score, term weights and term factors; ``terms`` names the rows."""

    terms: list[int]
    base: float
    weights: np.ndarray
    factors: np.ndarray
    rows: WordRows = field(init=False, repr=False)

    def __post_init__(self):
        self.rows = WordRows({term: row for row, term in enumerate(self.terms)})

    def raw(self, rows: np.ndarray) -> float:
        factors = self.factors[rows]
        together = (factors.sum(axis=0) ** 2 - (factors ** 2).sum(axis=0)).sum() / 2
        return self.base + self.weights[rows].sum() + together

    def score(self, text: str) -> float:
        rows = set().union(*map(self.rows.__getitem__, set(WORD.findall(text.lower()))))
        raw = self.raw(np.fromiter(sorted(rows), np.int64, len(rows)))
        return float(1 / (1 + np.exp(-np.clip(raw, -30, 30))))


def fit_machine(names: list[int], texts: list[np.ndarray], toxic: np.ndarray, size: int = 4,
                epochs: int = 30, rate: float = 0.2, penalty: float = 1e-5,
                factor_penalty: float = 1e-2, batch: int = 256) -> FactorizationMachine:
    """Fit by adaptive gradient steps; ``texts`` holds the term rows of each text.

    Both labels weigh the same in total, however rare toxic texts are.
    """
    draw = np.random.default_rng(0)
    weights, factors = np.zeros(len(names)), draw.normal(0, 0.05, (len(names), size))
    share = np.clip(toxic.mean() if len(toxic) else 0.0, 1e-3, 1 - 1e-3)
    emphasis = np.where(toxic > 0, 0.5 / share, 0.5 / (1 - share))
    base = -1.0
    seen_base, seen_weights, seen_factors = 1e-8, np.full(len(names), 1e-8), np.full(factors.shape, 1e-8)
    for _ in range(epochs if len(names) else 0):
        order = draw.permutation(len(texts))
        for start in range(0, len(order), batch):
            chosen = order[start:start + batch]
            rows = np.concatenate([texts[i] for i in chosen])
            text = np.repeat(np.arange(len(chosen)), [len(texts[i]) for i in chosen])
            own = factors[rows]
            total, squares = np.zeros((len(chosen), size)), np.zeros((len(chosen), size))
            np.add.at(total, text, own)
            np.add.at(squares, text, own ** 2)
            raw = base + np.bincount(text, weights[rows], len(chosen)) + (total ** 2 - squares).sum(axis=1) / 2
            wrong = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - toxic[chosen]) * emphasis[chosen] / len(chosen)
            touched, place = np.unique(rows, return_inverse=True)
            slope = np.bincount(place, wrong[text], len(touched)) + penalty * weights[touched]
            bend = np.zeros((len(touched), size))
            np.add.at(bend, place, wrong[text][:, None] * (total[text] - own))
            bend += factor_penalty * factors[touched]
            seen_base += wrong.sum() ** 2
            seen_weights[touched] += slope ** 2
            seen_factors[touched] += bend ** 2
            base -= rate * wrong.sum() / seen_base ** 0.5
            weights[touched] -= rate * slope / seen_weights[touched] ** 0.5
            factors[touched] -= rate * bend / seen_factors[touched] ** 0.5
    return FactorizationMachine(names, float(base), weights, factors)


def centred(machine: FactorizationMachine, texts: list[np.ndarray], toxic: np.ndarray,
            threshold: float) -> FactorizationMachine:
    """Shift the base score so that ``threshold`` separates the labelled texts best."""
    raw = np.array([machine.raw(rows) for rows in texts])
    order = np.argsort(raw)
    raw, toxic = raw[order], toxic[order] > 0
    if not toxic.any() or toxic.all():
        return machine
    errors = np.cumsum(toxic)[:-1] + (~toxic)[::-1].cumsum()[::-1][1:]
    cut = int(np.argmin(errors))
    machine.base += float(np.log(threshold / (1 - threshold)) - (raw[cut] + raw[cut + 1]) / 2)
    return machine


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, model_terms: int = 4096,
          threshold: float = 0.7, doc_id: str = "doc_id", text: str = "text",
          label: str = "toxic") -> FactorizationMachine:
    """Learn from at most ``sample_rows`` labelled documents (label 1: toxic), chosen by a hash of their id.

    The model holds the ``model_terms`` terms whose presence departs most from
    chance between the labels, among those in five sampled documents or more.
    """
    sample = labelled_sample(docs, labels, sample_rows, doc_id, text, label)

    def build():
        return lambda texts: {"terms": [sorted(terms(t)) for t in texts]}

    found = stage(append_columns(sample, "text", "terms array<long>", build).selectExpr(
        "int(label = 1) as toxic", "terms"), "terms")
    total = found.agg(F.count("*").alias("n"), F.coalesce(F.avg("toxic"), F.lit(0.0)).alias("share")).first()
    spread = max(total.share * (1 - total.share), 1e-9)
    chosen = (found.select("toxic", F.explode("terms").alias("term")).groupBy("term")
              .agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).where("n >= 5")
              .withColumn("surprise", F.abs(F.col("toxic") - F.col("n") * total.share) / F.sqrt(F.col("n") * spread))
              .where("surprise >= 3").orderBy(F.desc("surprise"), "term").limit(model_terms))
    names = [r.term for r in chosen.select("term").collect()]
    row_of = {term: row for row, term in enumerate(names)}
    rows = found.select("toxic", F.array_intersect(
        "terms", F.lit(names).cast("array<bigint>")).alias("terms")).collect()
    texts = [np.array([row_of[t] for t in r.terms], np.int64) for r in rows]
    toxic = np.array([r.toxic for r in rows], float)
    return centred(fit_machine(names, texts, toxic), texts, toxic, threshold)


def score_toxicity(docs: DataFrame, machine: FactorizationMachine, text: str = "text") -> DataFrame:
    """Append ``score`` (0 to 1, higher is more toxic) of each whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def build():
        score = shared.value.score
        return lambda texts: {"score": [score(t) for t in texts]}

    return append_columns(docs, text, "score double", build)
