"""Exact and near duplicates, and benchmark leaks, against brute force on small rows."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import xxhash

from tidewater.llm import decontamination, exact_dedup, simhash
from tidewater.llm.components import connected_components
from tidewater.llm.staging import ROW_ID


def roots(nodes, links):
    """The smallest node reachable from each."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def plain_fingerprint(text, size=3):
    words = "".join(c.lower() if c.isascii() else c for c in text).encode().split()
    shingles = [b" ".join(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_every_close_pair_shares_an_anchor():
    draw = random.Random(1)
    for _ in range(300):
        a = draw.getrandbits(64)
        b = a
        for bit in draw.sample(range(64), draw.randint(0, 2)):
            b ^= 1 << bit
        near = [set(simhash.anchors(np.array([x], np.uint64), 2)[1].tolist()) for x in (a, b)]
        assert near[0] & near[1] and max(map(len, near)) <= 33


def test_fingerprint_links_connect_what_brute_force_links(spark):
    draw = random.Random(2)
    values = {draw.getrandbits(64) for _ in range(20)}
    for _ in range(400):
        values.add(draw.choice(sorted(values)) ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)))
    signed = {v - (1 << 64) if v >> 63 else v: v for v in values}
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint long").repartition(5)
    wanted = [(a, b) for a, b in combinations(signed, 2) if (signed[a] ^ signed[b]).bit_count() <= 2]
    links = [(r.a, r.b) for r in simhash.fingerprint_links(frame, 2).collect()]
    assert roots(signed, links) == roots(signed, wanted)


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(i, 200 + i % 7) for i in range(200, 207)]
    links += [(200 + i, 200 + (i + 1) % 7) for i in range(7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {n for link in links for n in link}
    assert {n: found.get(n, n) for n in nodes} == roots(nodes, links)


def test_near_duplicate_groups_of_odd_rows(odd_docs, no_docs):
    rows = [r for r in simhash.near_duplicate_groups(odd_docs, 3, 2).collect() if r[ROW_ID] is not None]
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect() if r.doc_id is not None}
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    assert all(r.fingerprint % 2**64 == prints[r[ROW_ID]] for r in rows)
    wanted = roots(texts, [(a, b) for a, b in combinations(texts, 2) if (prints[a] ^ prints[b]).bit_count() <= 2])
    assert {r[ROW_ID]: r.component_id for r in rows} == wanted
    kept = simhash.drop_near_duplicates(odd_docs, 3, 2)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(wanted.values()))
    assert simhash.drop_near_duplicates(no_docs, 3, 2).count() == 0


def test_different_texts_stay_whatever_their_ids(spark):
    texts = ["red apples grow on old trees", "seven ships sailed north at dawn", "no one reads the last page twice"]
    rows = [(i, t) for i in (None, 5) for t in (texts if i is None else [t[::-1] for t in texts])]
    docs = spark.createDataFrame(rows + rows[:1] + rows[3:4], "doc_id long, text string")
    kept = simhash.drop_near_duplicates(docs, 3, 2).collect()
    assert sorted(r.text for r in kept) == sorted(t for _, t in rows)


def test_exact_duplicates_keep_the_largest_id_once(spark, odd_docs, no_docs):
    index = exact_dedup.new_index(spark)
    kept = exact_dedup.drop_duplicates(odd_docs, index)
    texts = {}
    for r in odd_docs.collect():
        text = "".join(c.lower() if c.isascii() else c for c in r.text or "")
        texts[text] = max(texts.get(text, -1), -1 if r.doc_id is None else r.doc_id)
    assert kept.columns == odd_docs.columns
    assert sorted(-1 if r.doc_id is None else r.doc_id for r in kept.collect()) == sorted(texts.values())
    assert exact_dedup.drop_duplicates(no_docs, index).count() == 0


def test_the_index_remembers_earlier_batches(spark):
    index = exact_dedup.new_index(spark)
    first = spark.createDataFrame([(1, "Same"), (2, "same"), (3, "other")], "doc_id long, text string")
    second = spark.createDataFrame([(9, "SAME"), (8, "new")], "doc_id long, text string")

    def kept(docs):
        return sorted(r.doc_id for r in exact_dedup.drop_duplicates(docs, index).collect())

    assert kept(first) == [2, 3]
    assert kept(second) == [8]
    assert kept(first) == [2, 3], "running a batch again changes nothing"
    assert spark.table(index).count() == 3


def test_three_batches_with_rows_without_id_equal_brute_force(spark):
    draw = random.Random(5)
    index, held = exact_dedup.new_index(spark), {}
    for batch in range(3):
        rows = [(draw.choice([None, 100 * batch + i]), draw.choice("abcdefghAB") + str(draw.randint(0, 2)))
                for i in range(40)]
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        best = {}
        for doc_id, text in rows:
            best[text.lower()] = max(best.get(text.lower(), -1), -1 if doc_id is None else doc_id)
        wanted = sorted((t, i) for t, i in best.items() if t not in held)
        for _ in range(2):
            kept = exact_dedup.drop_duplicates(docs, index, batch=f"day {batch}").collect()
            assert sorted((r.text.lower(), -1 if r.doc_id is None else r.doc_id) for r in kept) == wanted
        held.update(wanted)
    assert spark.table(index).count() == len(held)


def test_groups_of_a_corpus_do_not_depend_on_its_batches(spark, odd_docs, no_docs):
    texts = {}
    for r in odd_docs.collect():
        text = "".join(c.lower() if c.isascii() else c for c in r.text or "")
        texts.setdefault(text, []).append(r.doc_id)
    wanted = {(i, max((j for j in ids if j is not None), default=None), len(ids)) for ids in texts.values() for i in ids}
    for batches in (1, 2, 4):
        groups = exact_dedup.corpus_groups(odd_docs, batches=batches).collect()
        assert len(groups) == odd_docs.count()
        assert {(r[ROW_ID], r.keep_id, r.group_size) for r in groups} == wanted
        assert all(r.kept == (r[ROW_ID] == r.keep_id) for r in groups)
    assert exact_dedup.corpus_groups(no_docs).count() == 0


def test_leaks_are_found_reordered_and_decorated(spark, no_docs):
    words = [f"w{i}" for i in range(40)]
    item = " ".join(words)
    texts = {1: f"before {item} after", 2: " ".join(words[20:] + ["gap"] + words[:20]), 3: " ".join(words[:20]),
             4: item.upper().replace(" ", "!! "), 5: None, 6: "", 7: " ".join(reversed(words)), 8: "w1 " * 9_000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    bench = spark.createDataFrame([(1, item), (2, None), (3, "w1 w2"), (4, "")], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_leaks(docs, bench).collect()}
    assert set(found) == {1, 2, 4} and all(r.item_id == 1 and r.coverage == 1 for r in found.values())
    assert [t.words for t in found[2].tiles] == [20, 20]
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(docs, bench).collect()) == [3, 5, 6, 7, 8]
    assert decontamination.find_leaks(no_docs, bench).count() == 0
    assert decontamination.drop_contaminated(docs, bench.where("false")).count() == len(texts)


def test_short_items_and_unspaced_scripts_are_found_whole(spark):
    texts = {1: "They said: Purple Mountain’s Majesty!", 2: "purple mountains; majesty", 3: "前言。今天天气很好我们去公园。后记",
             4: "今天天气不好", 5: "Yes, it is.", 6: "«L’été dernier» — nous étions à la mer", 7: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    items = [(1, "purple mountain's majesty"), (2, "今天天气很好,我们去公园"), (3, "yes"), (4, "l'été dernier, nous étions à la mer")]
    found = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.coverage) for r in found) == [(1, 1, 1.0), (3, 2, 1.0), (6, 4, 1.0)]


def plain_tiles(item, doc, shortest):
    """Greedy string tiling by comparing every pair of places."""
    item, doc, tiles = list(item), list(doc), []
    while True:
        best = (0, 0, 0)
        for a in range(len(item)):
            for b in range(len(doc)):
                n = 0
                while a + n < len(item) and b + n < len(doc) and item[a + n] == doc[b + n]:
                    n += 1
                best = max(best, (n, -a, -b))
        n, a, b = best[0], -best[1], -best[2]
        if n < shortest:
            return tiles
        tiles.append((a, b, n))
        item[a:a + n], doc[b:b + n] = [-1] * n, [-2] * n


def test_tiles_equal_those_of_brute_force():
    draw = random.Random(4)
    for _ in range(200):
        item, doc = ([draw.randint(1, 3) for _ in range(draw.randint(0, 25))] for _ in range(2))
        found = decontamination.tile(np.array(item, np.uint64), np.array(doc, np.uint64), 3)
        assert found == plain_tiles(item, doc, 3)
