"""The source audit against plain Python integers."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from tidewater.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_audit(rows, top):
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ((v or "" for v in row) for row in rows):
        found = ["".join(c.lower() if c.isascii() else c for c in term) for term in TERM.findall(text)]
        documents[lang].update(set(found))
        counts[lang, source].update(found)
    result = []
    for lang, seen in documents.items():
        kept = [term for term, n in seen.items() if n >= 3]
        sources = sorted(s for name, s in counts if name == lang)
        found = {s: {t: counts[lang, s][t] for t in kept} for s in sources}
        found[None] = {t: sum(found[s][t] for s in sources) for t in kept}
        share = {s: {t: 1 + 10**9 * (n[t] + 1) // (sum(n.values()) + len(kept)) for t in kept} for s, n in found.items()}
        for s in sources:
            pairs = [(-sum((share[s][t] - share[o][t])**2 // share[o][t] for t in kept), o) for o in sources if o != s]
            terms = [(-((share[s][t] - share[None][t])**2 // share[None][t]), t) for t in kept
                     if found[s][t] and share[s][t] > share[None][t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                result += [(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return sorted(result)


def test_audit_equals_plain_python(spark, monkeypatch):
    monkeypatch.setattr(divergence, "HELD_COUNTS", 40)
    draw = random.Random(4)
    rows = [(draw.choice(["en", "fr", None]), draw.choice(["a", "b", "c", "", None]),
             " ".join(draw.choices(["The", "the", "Écu", "écu", "x1y", "naïve", "rare", "和"], range(1, 9), k=draw.randint(0, 30))))
            for _ in range(300)]
    rows += [("xx", "a", "alone"), ("xx", "b", None), ("yy", "only", "same same"), *[("en", "long", "the " * 50_000)] * 3]
    docs = spark.createDataFrame([(*row, 1.0) for row in rows], "lang string, source string, text string, value double")
    found = divergence.audit_sources(docs.repartition(5), top_terms=4)
    assert sorted(map(tuple, found.collect())) == plain_audit(rows, 4)
    assert divergence.audit_sources(docs.where("false")).count() == 0


def test_shares_are_exact_for_huge_counts():
    counts, total = np.array([0, 10**12, 3 * 10**15]), np.int64(4 * 10**15 + 7)
    assert divergence.shares(counts, total).tolist() == [1 + 10**9 * (int(c) + 1) // int(total) for c in counts]
