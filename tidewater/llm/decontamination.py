"""Find documents that contain benchmark texts, by greedy string tiling.

A document and a benchmark item that share a seed of ``min_words`` words are
compared.  Tiles are marked greedily: the longest run of words that both hold
and that no earlier tile has used, then the next longest, down to the seed
length.  An item leaks into a document when its tiles cover at least
``min_coverage`` of its words, in whatever order the passages stand.

Words are lower-cased runs of letters and digits of any script; in scripts
written without spaces every character is a word.  An item shorter than a seed
leaks where it stands whole.  Items of fewer than ``shortest_item`` words are
everyday phrases ("yes", "New York") that clean documents hold too, and are not
looked for; nor are null and empty texts.  Repeated documents and items are
each reported.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.batches import append_columns, filter_rows

# Thai to Burmese, Khmer, Japanese kana, and Chinese characters.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
WORD = re.compile(rf"[^\W_{UNSPACED}]+|(?!_)\w")
ASCII_WORDS = {code: " " for code in range(128) if not chr(code).isalnum()}
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BLOCK_BYTES = 16 << 20
LEAKS = ("leaks array<struct<item_id:long,coverage:double,"
         "tiles:array<struct<item_start:int,doc_start:int,words:int>>>>")


def words_of(text: str) -> list[str]:
    lowered = text.lower()
    return lowered.translate(ASCII_WORDS).split() if lowered.isascii() else WORD.findall(lowered)


def powers(base: int, count: int) -> np.ndarray:
    """The powers of a number from 0 on, modulo 2**64."""
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


class Windows:
    """Karp-Rabin hashes of a sequence of word numbers, for windows of any length.

    Sums of the numbers, each times a power of BASE, are kept for every prefix.
    The difference of two sums, shifted back to the first power, is the hash of
    the window between them (arithmetic modulo 2**64).
    """

    def __init__(self, words: np.ndarray):
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * powers(BASE, len(words)), out=self.sums[1:])
        self.back = powers(INVERSE, len(words))

    def hashes(self, length: int) -> np.ndarray:
        count = max(len(self.back) - length + 1, 0)
        return (self.sums[length:] - self.sums[:count]) * self.back[:count] if count else self.back[:0]


def longest_match(item: np.ndarray, doc: np.ndarray, min_words: int) -> tuple[int, int, int] | None:
    """The longest common run of unmarked words: start in the item, start in the document, length.

    Marked words differ on both sides, so no window across them can match.
    Window lengths are searched by halving: a run of some length implies one
    of every smaller length.
    """
    best, low, high = None, min_words, len(item)
    ours, theirs = Windows(item), Windows(doc)
    while low <= high:
        length = (low + high + 1) // 2 if best else low
        _, at, there = np.intersect1d(ours.hashes(length), theirs.hashes(length), return_indices=True)
        same = [(int(a), int(b)) for a, b in zip(at, there)
                if np.array_equal(item[a:a + length], doc[b:b + length])]
        if same:
            best, low = (*min(same), length), length + 1
        else:
            high = length - 1
    return best


def tile(item: np.ndarray, doc: np.ndarray, min_words: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two sequences of word numbers (each below 2**32)."""
    item, doc = item.astype(np.uint64), doc.astype(np.uint64)
    tiles = []
    while found := longest_match(item, doc, min_words):
        at, there, length = found
        tiles.append(found)
        item[at:at + length] = np.uint64(1 << 40) + np.arange(at, at + length, dtype=np.uint64)
        doc[there:there + length] = np.uint64(1 << 41) + np.arange(there, there + length, dtype=np.uint64)
    return tiles


class Benchmark:
    """A block of benchmark items, and the seeds that lead to them."""

    def __init__(self, items: list[tuple[int, str]], min_words: int, min_coverage: float, shortest_item: int):
        self.min_coverage = min_coverage
        self.numbers: dict[str, int] = {}
        self.items: list[tuple[int, np.ndarray, int]] = []
        by_length: dict[int, dict[int, set[int]]] = defaultdict(lambda: defaultdict(set))
        for item_id, text in items:
            words = words_of(text)
            if len(words) < max(shortest_item, 1):
                continue
            numbers = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words], np.uint64)
            seed_words = min(min_words, len(words))
            for seed in Windows(numbers).hashes(seed_words).tolist():
                by_length[seed_words][seed].add(len(self.items))
            self.items.append((item_id, numbers, seed_words))
        self.seeds = [(length, np.array(sorted(places), np.uint64), places) for length, places in by_length.items()]

    def sharing_seeds(self, words: np.ndarray) -> list[int]:
        """Places of the items that have a seed in common with a text."""
        windows, found = Windows(words), set()
        for length, seeds, places in self.seeds:
            hashes = windows.hashes(length)
            near = seeds.take(np.searchsorted(seeds, hashes), mode="clip")
            found.update(*map(places.__getitem__, np.unique(hashes[near == hashes]).tolist()))
        return sorted(found)

    def leaks(self, text: str) -> list[dict]:
        """The items that leak into a text."""
        words = np.fromiter(map(self.numbers.get, words_of(text), repeat(0)), np.uint64)
        found = []
        for place in self.sharing_seeds(words):
            item_id, item, seed_words = self.items[place]
            tiles = tile(item, words, seed_words)
            coverage = sum(length for _, _, length in tiles) / len(item)
            if coverage >= self.min_coverage:
                found.append({"item_id": item_id, "coverage": coverage, "tiles": [
                    {"item_start": a, "doc_start": b, "words": n} for a, b, n in tiles]})
        return found


def blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in blocks of about BLOCK_BYTES of text at most (or of one item)."""
    held, size = [], 0
    for item in benchmark.select(F.col(item_id).cast("long"), F.coalesce(F.col(text), F.lit(""))).toLocalIterator():
        if held and size + len(item[1]) > BLOCK_BYTES:
            yield held
            held, size = [], 0
        held.append((item[0], item[1]))
        size += len(item[1])
    yield held


def with_leaks(docs: DataFrame, items: list[tuple[int, str]], min_words: int, min_coverage: float,
               shortest_item: int, text: str) -> DataFrame:
    """Append ``leaks``: what one block of the benchmark has in common with each text."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def build():
        leaks = Benchmark(shared.value, min_words, min_coverage, shortest_item).leaks
        return lambda texts: {"leaks": [leaks(t) for t in texts]}

    return append_columns(docs, text, LEAKS, build)


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_words: int = 5, min_coverage: float = 0.8,
               shortest_item: int = 3, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
               item_text: str = "text") -> DataFrame:
    """One row per document and benchmark item in it, with ``coverage`` and ``tiles``.

    Documents are not shuffled: the benchmark is sent to them, however large
    it is, in blocks of bounded size.
    """
    slim = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    found = [with_leaks(slim, items, min_words, min_coverage, shortest_item, "text")
             .selectExpr("doc_id", "inline(leaks)")
             for items in blocks(benchmark, item_id, item_text)]
    return reduce(DataFrame.unionAll, found)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_words: int = 5, min_coverage: float = 0.8,
                      shortest_item: int = 3, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Keep the documents into which no benchmark item leaks; their columns stay as they are."""
    for items in blocks(benchmark, item_id, item_text):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def build(shared=shared):
            leaks = Benchmark(shared.value, min_words, min_coverage, shortest_item).leaks
            return lambda texts: [not leaks(t) for t in texts]

        docs = filter_rows(docs, text, build)
    return docs
