"""Near-duplicate documents by SimHash, found through the anchors of a covering code.

A fingerprint has a bit set where more than half of the text's shingle hashes
have it.  Fingerprints within ``max_distance`` bits of each other are linked.

The anchors are the codewords of the Hamming code on bits 1 to 63, with bit 0
free: every fingerprint is within one bit of exactly one anchor.  Two
fingerprints two bits apart have a point between them, one bit from each, and
that point's anchor is within the covering radius plus one of both.  So each
fingerprint is sent to every anchor that near (33 at most), and fingerprints
are compared per anchor only.  No link is missed, and an anchor can never
receive more than 4,034 different fingerprints, however many near copies a
text has.

Null and empty texts, and texts of white space, have fingerprint zero and are
linked like any other.  Repeated rows have equal fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.batches import append_columns, ship_package
from tidewater.llm.components import connected_components
from tidewater.llm.staging import ROW_HASH, ROW_ID, pick_rows, row_key, stage

SEED = 42
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
BITS = np.uint64(1) << np.arange(64, dtype=np.uint64)
# Row k has the bits whose position has bit k set; their parities spell the position to correct.
CHECKS = np.array([sum(1 << i for i in range(64) if i >> k & 1) for k in range(6)], np.uint64)


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of the text's word shingles, A-Z lower-cased, as an unsigned 64-bit integer."""
    words = text.encode().translate(LOWER).split()
    if not words:
        return 0
    shingles = (map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
                if len(words) >= shingle_words else [b" ".join(words)])
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 14):
        part = hashes[start:start + (1 << 14)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(BITS[2 * counts > len(hashes)].sum(dtype=np.uint64))


def nearest_anchor(points: np.ndarray) -> np.ndarray:
    """The codeword within one bit of each point."""
    wrong = np.zeros(points.shape, np.uint64)
    for k, check in enumerate(CHECKS):
        wrong |= (np.bitwise_count(points & check) & 1).astype(np.uint64) << np.uint64(k)
    return np.where(wrong > 0, points ^ (np.uint64(1) << wrong), points)


def anchors(fingerprints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Every anchor near enough to each fingerprint: positions of fingerprints, and anchors."""
    points = fingerprints[:, None]
    for _ in range(-(-max_distance // 2)):
        points = np.concatenate([points, (points[:, :, None] ^ BITS).reshape(len(points), -1)], axis=1)
    near = np.sort(nearest_anchor(points), axis=1)
    new = np.ones(near.shape, bool)
    new[:, 1:] = near[:, 1:] != near[:, :-1]
    return np.nonzero(new)[0], near[new]


def link(fingerprints: np.ndarray, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected among one anchor's fingerprints."""
    rest = fingerprints
    while len(rest):
        root, reached, rest = rest[0], [rest[0]], rest[1:]
        while reached and len(rest):
            near = np.bitwise_count(rest ^ reached.pop()) <= max_distance
            if near.any():
                found, rest = rest[near], rest[~near]
                reached.extend(found)
                yield found, np.full(len(found), root)


def fingerprints(docs: DataFrame, shingle_words: int, text: str = "text") -> DataFrame:
    """Append ``fingerprint`` (long, the same 64 bits) of each whole text."""

    def build():
        return lambda texts: {"fingerprint": np.array(
            [fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64)}

    return append_columns(docs, text, "fingerprint long", build)


def fingerprint_links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links (``a``, ``b``) between different fingerprints of a one-column frame."""
    ship_package(distinct.sparkSession)

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                values = batch.column(0).slice(start, 4096).to_numpy().view(np.uint64)
                at, near = anchors(values, max_distance)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(near.view(np.int64)), pa.array(values[at].view(np.int64))],
                    names=["anchor", "fingerprint"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive sorted by anchor; the last anchor of a batch waits for the next batch."""
        held = np.empty((2, 0), np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                held = np.concatenate([held, [c.to_numpy() for c in batch.columns]], axis=1)
            starts = np.flatnonzero(np.diff(held[0], prepend=held[0][:1] - 1)) if held.size else np.empty(0, int)
            ends = np.append(starts[1:], held.shape[1])
            done = len(starts) if batch is None else len(starts) - 1
            found = [pair for a, b in zip(starts[:done], ends[:done]) if b - a > 1
                     for pair in link(held[1, a:b].view(np.uint64), max_distance)]
            if found:
                a, b = (np.concatenate(side).view(np.int64) for side in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])
            held = held[:, starts[done]:] if done < len(starts) else held[:, :0]

    return (distinct.mapInArrow(replicate, "anchor long, fingerprint long")
            .repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(compare, "a long, b long").distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int, max_distance: int,
                          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's group: its key columns, ``fingerprint``, ``root`` and ``component_id``.

    ``root`` is the smallest fingerprint that can be reached over links, and
    tells groups apart.  ``component_id`` is the smallest id in the group; ids
    can be null or repeat, so different groups may share it.  Copies share a
    fingerprint, so only different fingerprints are compared.
    """
    rows = stage(fingerprints(docs.select(*row_key(doc_id, text), F.col(text).alias("text")),
                              shingle_words).drop("text"), "fingerprints")
    distinct = rows.groupBy("fingerprint").agg(F.min(ROW_ID).alias("smallest"))
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), max_distance))
    members = stage(distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("root")), "members")
    components = members.groupBy("root").agg(F.min("smallest").alias("component_id"))
    groups = stage(members.join(components, "root").select("fingerprint", "root", "component_id"), "groups")
    return rows.join(groups, "fingerprint")


def drop_near_duplicates(docs: DataFrame, shingle_words: int, max_distance: int,
                         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id.

    Among rows that share that id, the smallest text hash decides.  All
    columns are kept as they are.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance, doc_id, text)
    keys = (groups.groupBy("root", ROW_ID, ROW_HASH).agg(F.count("*").alias("copies"))
            .groupBy("root").agg(F.min(F.struct(ROW_ID, ROW_HASH, "copies")).alias("first"))
            .select("first.*"))
    return pick_rows(docs, stage(keys, "kept"), doc_id, text)
