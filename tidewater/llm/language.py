"""Identify the language of texts with hyperdimensional profiles.

Every letter has a random vector of signs.  The vectors of three letters in a
row, shifted by their place, are multiplied into the vector of that trigram.
A text's profile is the sum over its trigrams, a language's prototype the sum
over its texts' profiles.  A text gets the language whose prototype is nearest
by cosine.

Letters are lower-cased; anything between words counts as one space.  Null
texts and texts without a letter are ``und`` with score 0.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.batches import SLICE_ROWS, append_columns, ship_package

SIZE = 1024
SCALE = 1 << 20
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


@lru_cache(maxsize=4096)
def letter_vector(code: int) -> np.ndarray:
    """The random signs of one letter, the same in every task."""
    return np.random.default_rng(code).integers(0, 2, SIZE, np.int8) * np.int8(2) - np.int8(1)


class TrigramVectors(dict):
    """The row of ``table`` that holds a trigram's vector, computed on first sight.

    The vector is the product of three letter vectors, each shifted by its
    place.  The table starts anew when it is full.
    """

    def __init__(self, limit: int = 65_536):
        super().__init__()
        self.table = np.empty((limit, SIZE), np.int8)

    def __missing__(self, code: int) -> int:
        first, second, third = code >> 42, code >> 21 & 0x1FFFFF, code & 0x1FFFFF
        row = self[code] = len(self)
        self.table[row] = (np.roll(letter_vector(first), 2) * np.roll(letter_vector(second), 1)
                           * letter_vector(third))
        return row

    def bundle(self, trigrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The sum of the trigrams' vectors, each as often as it occurs."""
        total = np.zeros(SIZE, np.float32)
        for start in range(0, len(trigrams), 4096):
            codes = trigrams[start:start + 4096].tolist()
            if len(self) + len(codes) > len(self.table):
                self.clear()
            rows = np.fromiter(map(self.__getitem__, codes), np.int64, len(codes))
            total += counts[start:start + 4096].astype(np.float32) @ self.table[rows].astype(np.float32)
        return total


@lru_cache(maxsize=1)
def trigram_vectors() -> TrigramVectors:
    """One table per worker."""
    return TrigramVectors()


def profile(text: str) -> np.ndarray | None:
    """The text's profile at length one, or none if it has no letter."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32).astype(np.uint64)
    word = letters()[codes]
    if not word.any():
        return None
    codes = np.where(word, codes, 32)
    codes = np.concatenate([[32], codes[word | np.append(True, word[:-1])], [32]]).astype(np.uint64)
    trigrams, counts = np.unique(codes[:-2] << np.uint64(42) | codes[1:-1] << np.uint64(21) | codes[2:],
                                 return_counts=True)
    total = trigram_vectors().bundle(trigrams, counts)
    return total / max(float(np.linalg.norm(total)), 1e-9)


@dataclass
class Prototypes:
    """The languages and their prototypes, at length one."""

    languages: list[str]
    vectors: np.ndarray

    def predict(self, text: str) -> tuple[str, float]:
        found = profile(text) if self.languages else None
        if found is None:
            return UNKNOWN, 0.0
        cosines = self.vectors @ found
        best = int(np.argmax(cosines))
        return self.languages[best], float(np.clip(cosines[best], 0, 1))


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> Prototypes:
    """Bundle the profiles of all texts whose language is known.

    Each task sends one partial sum per language, so no language, however
    frequent, gathers in one place.  Sums are of integers and do not depend on
    the order of rows.
    """
    ship_package(docs.sparkSession)

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros(SIZE, np.int64))
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                for language, value in zip(*(c.to_pylist() for c in part.columns)):
                    found = profile(value)
                    if found is not None:
                        sums[language] += np.rint(found * SCALE).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.int64()))],
            names=["lang", "total"])

    known = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    sums = (known.mapInArrow(bundle, "lang string, total array<long>")
            .select("lang", F.posexplode("total").alias("place", "part"))
            .groupBy("lang", "place").agg(F.sum("part").alias("total")).collect())
    languages = sorted({r.lang for r in sums})
    vectors = np.zeros((len(languages), SIZE))
    for r in sums:
        vectors[languages.index(r.lang), r.place] = r.total
    return Prototypes(languages, vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9))


def identify(docs: DataFrame, prototypes: Prototypes, text: str = "text") -> DataFrame:
    """Append ``lang_pred`` and ``score`` (the cosine, 0 to 1) of each whole text."""

    def build():
        def run(texts: list[str]) -> dict[str, list]:
            found = [prototypes.predict(t) for t in texts]
            return {"lang_pred": [f[0] for f in found], "score": [f[1] for f in found]}

        return run

    return append_columns(docs, text, "lang_pred string, score double", build)
