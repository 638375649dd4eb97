"""Audit how the sources of each language differ in their words.

Every task folds whole documents into stripes: for each language and term, the
number of documents with it, and its occurrences by source.  Stripes leave the
task when its memory bound is reached, and are merged by term.  The merged
stripes hold all that is needed to compare sources, so each gives its share of
every divergence directly.

The share of a term is ``1 + floor(10**9 * (count + 1) / (N + V))``: ``count``
are its occurrences in the group, ``N`` those of all kept terms, and ``V`` is
the number of kept terms.  Two shares p and q diverge by
``floor((p - q)**2 / q)``.  All arithmetic is exact.

Null texts, languages and sources count as empty strings.  Repeated rows count
each time.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.batches import ship_package
from tidewater.llm.staging import stage

# Terms are runs of letters and non-ASCII characters, A-Z lower-cased; all other bytes part them.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()
VALUES = "lang string, source string, item string, value long"
STRIPES = "lang string, term string, documents long, sources array<int>, counts array<long>"
HELD_COUNTS, CELLS = 1_000_000, 1 << 20
SCALE = 10 ** 9


def terms_of(text: str) -> list[bytes]:
    """The terms of a whole text, repeats included."""
    return text.encode().translate(TERM_BYTES).split()


def stripe_batch(lang: str, documents: Counter, counts: dict[int, Counter]) -> pa.RecordBatch:
    """One row per term of a language: its documents, and its occurrences by source."""
    stripes = {term: ([], []) for term in documents}
    for source, found in counts.items():
        for term, count in found.items():
            sources, numbers = stripes[term]
            sources.append(source)
            numbers.append(count)
    sources, numbers = zip(*stripes.values())
    return pa.RecordBatch.from_arrays([
        pa.array([lang] * len(stripes), pa.string()), pa.array(list(stripes), pa.binary()).cast(pa.string()),
        pa.array(list(documents.values()), pa.int64()), pa.array(sources, pa.list_(pa.int32())),
        pa.array(numbers, pa.list_(pa.int64()))], names=["lang", "term", "documents", "sources", "counts"])


def document_stripes(docs: DataFrame, sources: dict[str, list[str]]) -> DataFrame:
    """The stripes of every task; sources are numbered by their place in the list of their language."""
    ship_package(docs.sparkSession)
    numbers = {(lang, source): place for lang, names in sources.items() for place, source in enumerate(names)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, counts = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))

        def held() -> int:
            return sum(map(len, documents.values())) + sum(len(c) for by in counts.values() for c in by.values())

        def spill() -> Iterator[pa.RecordBatch]:
            for lang, found in documents.items():
                if found:
                    yield stripe_batch(lang, found, counts[lang])
            documents.clear()
            counts.clear()

        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                for lang, source, text in zip(*(c.to_pylist() for c in batch.slice(start, 64).columns)):
                    found = terms_of(text)
                    documents[lang].update(set(found))
                    counts[lang][numbers[lang, source]].update(found)
                if held() > HELD_COUNTS:
                    yield from spill()
        yield from spill()

    return docs.mapInArrow(run, STRIPES)


def merge_stripes(stripes: DataFrame, min_documents: int) -> DataFrame:
    """One stripe per language and term in at least ``min_documents`` documents."""
    # The number of documents is summed like the counts of a source numbered -1.
    return (stripes.repartition("lang", "term")
            .select("lang", "term", F.explode(F.arrays_zip(
                F.concat(F.array(F.lit(-1)), "sources").alias("source"),
                F.concat(F.array("documents"), "counts").alias("count"))).alias("part"))
            .groupBy("lang", "term", "part.source").agg(F.sum("part.count").alias("count"))
            .groupBy("lang", "term").agg(
                F.max(F.expr("if(source = -1, count, 0)")).alias("documents"),
                F.collect_list(F.expr("if(source = -1, null, source)")).alias("sources"),
                F.collect_list(F.expr("if(source = -1, null, count)")).alias("counts"))
            .where(F.col("documents") >= min_documents).drop("documents"))


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(SCALE * (counts + 1) / total)`` by long division, three digits at a time."""
    quotient, rest = np.zeros_like(counts), counts + 1
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        quotient = quotient * 1000 + digits
    return quotient + 1


def divergence(ours: np.ndarray, theirs: np.ndarray) -> np.ndarray:
    return (ours - theirs) ** 2 // theirs


@dataclass
class Language:
    """The sources of a language, the occurrences of kept terms in each, and the number of kept terms."""

    sources: list[str]
    counts: np.ndarray
    terms: int = 0


def blocks(batches: Iterator[pa.RecordBatch], languages: dict[str, Language]) -> Iterator[tuple]:
    """Language, terms, and counts by term and source, for a bounded number of terms at a time."""
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), object)
        for lang in set(langs):
            rows, width = np.flatnonzero(langs == lang), len(languages[lang].sources)
            step = max(CELLS // width, 1)
            for start in range(0, len(rows), step):
                part = batch.take(pa.array(rows[start:start + step]))
                sources, numbers = part.column(2), part.column(3)
                counts = np.zeros((part.num_rows, width), np.int64)
                counts[np.repeat(np.arange(part.num_rows), sources.value_lengths().to_numpy()),
                       sources.flatten().to_numpy()] = numbers.flatten().to_numpy()
                yield languages[lang], lang, part.column(1), counts


def pair_divergences(stripes: DataFrame, languages: dict[str, Language]) -> DataFrame:
    """``value`` of every two sources of a language, summed over its terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for known, lang, _, counts in blocks(batches, languages):
            part = shares(counts, known.counts + known.terms)
            found = sums.setdefault(lang, np.zeros((part.shape[1],) * 2, np.int64))
            for source in range(part.shape[1]):
                found[source] += divergence(part[:, source:source + 1], part).sum(axis=0)
        for lang, found in sums.items():
            names = pa.array(languages[lang].sources, pa.string())
            ours, theirs = np.nonzero(~np.eye(len(found), dtype=bool))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(ours), pa.string()), names.take(pa.array(ours)), names.take(pa.array(theirs)),
                 pa.array(found[ours, theirs])], names=["lang", "source", "item", "value"])

    return stripes.mapInArrow(run, VALUES).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def term_divergences(stripes: DataFrame, languages: dict[str, Language]) -> DataFrame:
    """``value`` of the terms that a source uses more than its language does."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for known, lang, terms, counts in blocks(batches, languages):
            ours = shares(counts, known.counts + known.terms)
            usual = shares(counts.sum(axis=1, keepdims=True), known.counts.sum() + known.terms)
            rows, sources = np.nonzero((counts > 0) & (ours > usual))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(rows), pa.string()),
                 pa.array(known.sources, pa.string()).take(pa.array(sources)), terms.take(pa.array(rows)),
                 pa.array(divergence(ours, usual)[rows, sources])], names=["lang", "source", "item", "value"])

    return stripes.mapInArrow(run, VALUES)


def audit_sources(docs: DataFrame, min_documents: int = 3, top_terms: int = 200, lang: str = "lang",
                  source: str = "source", text: str = "text") -> DataFrame:
    """How each source of a language diverges from the others, and by which terms from the language.

    Rows of part ``pair`` compare it with each other source (``item``), over all
    terms in at least ``min_documents`` of the language's documents.  Rows of
    part ``term`` name the ``top_terms`` terms it favours most.  ``rank`` counts
    from 1 by falling ``value``, ties by ``item``.  Only the names and totals of
    the sources are held in one place; the result has a row for every two.
    """
    slim = docs.select(*(F.coalesce(F.col(column).cast("string"), F.lit("")).alias(name)
                         for column, name in ((lang, "lang"), (source, "source"), (text, "text"))))
    languages: dict[str, Language] = {}
    for row in slim.select("lang", "source").distinct().orderBy("lang", "source").collect():
        languages.setdefault(row.lang, Language([], np.empty(0))).sources.append(row.source)
    stripes = stage(merge_stripes(document_stripes(
        slim, {name: known.sources for name, known in languages.items()}), min_documents), "stripes")
    for known in languages.values():
        known.counts = np.zeros(len(known.sources), np.int64)
    found = stripes.select("lang", F.posexplode(F.arrays_zip("sources", "counts")).alias("place", "part"))
    for row in (found.groupBy("lang", "part.sources").agg(
            F.sum("part.counts").alias("n"), F.sum(F.expr("int(place = 0)")).alias("terms")).collect()):
        languages[row.lang].counts[row.sources] = row.n
        languages[row.lang].terms += row.terms
    pairs = pair_divergences(stripes, languages)
    alike = [(name, ours, theirs, 0) for name, known in languages.items() if not known.terms
             for ours in known.sources for theirs in known.sources if ours != theirs]
    if alike:
        pairs = pairs.union(docs.sparkSession.createDataFrame(alike, VALUES))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = term_divergences(stripes, languages).withColumn("rank", F.row_number().over(order))
    return (pairs.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit("pair"))
            .unionByName(terms.where(F.col("rank") <= top_terms).withColumn("part", F.lit("term")))
            .select("lang", "source", "part", "item", "value", "rank"))
