"""Groups of overlapping texts against a comparison of every two."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.test_duplicates import roots
from tidewater.llm import minhash
from tidewater.llm.staging import ROW_ID


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return {b" ".join(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def expected(texts, percent):
    sets = {i: shingles(t) for i, t in texts.items()}
    links = [(a, b) for a, b in combinations(texts, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    return {i: (len(sets[i]), root) for i, root in roots(texts, links).items()}


def edited(draw, words, edits):
    words = list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("members", [4096, 8])
def test_groups_equal_brute_force(spark, monkeypatch, members):
    monkeypatch.setattr(minhash, "BLOCK_MEMBERS", members)
    draw = random.Random(3)
    texts = []
    for _ in range(6):
        words = [f"w{draw.randrange(400)}" for _ in range(draw.randint(5, 220))]
        texts += [edited(draw, words, draw.randint(0, 5)) for _ in range(25)]
    draw.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = minhash.near_duplicate_groups(docs, 5, 85).collect()
    assert {r[ROW_ID]: (r.n_shingles, r.component_id) for r in found} == expected(dict(enumerate(texts)), 85)


def test_odd_rows_and_dropping(odd_docs, no_docs):
    texts = {r.doc_id: r.text for r in odd_docs.collect() if r.doc_id is not None}
    wanted = expected(texts, 80)
    found = {r[ROW_ID]: (r.n_shingles, r.component_id) for r in minhash.near_duplicate_groups(odd_docs).collect()}
    assert found.pop(None)[0] == 1 and found == wanted
    kept = minhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r.doc_id for r in kept.where("doc_id is not null").collect()]
    assert sorted(set(ids)) == sorted({root for _, root in wanted.values()})
    assert minhash.near_duplicate_groups(no_docs).count() == 0 and minhash.drop_near_duplicates(no_docs).count() == 0


def test_signatures_estimate_overlap_and_pruning_spares_similar_sets():
    draw = np.random.default_rng(5)
    values = np.unique(draw.integers(0, 1 << 63, 1200, np.uint64))
    one, other = minhash.signature(values[:1000]), minhash.signature(values[100:1100])
    assert abs((one == other).mean() - 900 / 1100) < 0.12
    assert [minhash.fewest_matches(n, 0.85) for n in (32, 160)] == sorted(
        minhash.fewest_matches(n, 0.85) for n in (32, 160))
    assert minhash.surviving(np.stack([one, other, minhash.signature(values[1100:])]), 0.8)(
        0, np.array([1, 2])).tolist() == [True, False]
