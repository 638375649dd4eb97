"""Near-duplicate documents by MinHash, with candidates verified step by step.

A text is the set of its distinct word shingles.  Texts are linked when their
sets overlap by at least ``min_percent`` of their union.

1. Texts that agree in any band of their signature are candidates.
2. Signatures of candidates are compared in batches of hashes.  After each
   batch a pair is dropped if, given its matches so far, the chance that it is
   similar enough is below MISS.
3. What survives is verified on the full sets.

Copies of a set take part once, and no step gathers or returns all pairs of a
group: survivors are joined into clusters by as few links as connect them, and
the clusters are verified the same way.  Large buckets and clusters are divided
into blocks, and every two blocks are compared in a task of their own.

Texts with fewer words than a shingle are one shingle; texts without words have
an empty set and are linked with nothing, not even with each other.  Null texts
count as empty.  Repeated rows have equal sets, so they are linked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.batches import append_columns, ship_package
from tidewater.llm.components import connected_components
from tidewater.llm.staging import ROW_HASH, ROW_ID, pick_rows, row_key, stage

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
# At 85 % overlap, 32 bands of 5 hashes miss a pair once in 10**8.
BANDS, BAND_HASHES, BATCH_HASHES, MISS = 32, 5, 32, 1e-6
HASHES = BANDS * BAND_HASHES
BASE = np.uint64(0x9E3779B97F4A7C15)
FACTORS = np.random.default_rng(13).integers(1 << 62, 1 << 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
BLOCK_MEMBERS, BLOCK_SHINGLES = 4096, 2_000_000


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of each value over all 64."""
    for _ in range(2):
        values = (values ^ values >> np.uint64(32)) * BASE
    return values ^ values >> np.uint64(32)


def shingle_set(text: str, size: int) -> np.ndarray:
    """The sorted 64-bit hashes of a text's distinct shingles, A-Z lower-cased."""
    words = text.encode().translate(LOWER).split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1 if words else 0, np.uint64)
    for place in range(size):
        total = total * BASE + hashes[place:place + len(total)]
    return np.unique(mixed(total + np.uint64(size)))


def signature(shingles: np.ndarray) -> np.ndarray:
    """For each hash function 16 bits of the smallest hash in the set."""
    smallest = np.full(HASHES, ~np.uint64(0))
    for start in range(0, len(shingles), 4096):
        part = np.multiply.outer(shingles[start:start + 4096], FACTORS)
        np.minimum(smallest, part.min(axis=0), out=smallest)
    return (smallest >> np.uint64(16)).astype("<u2")


def fewest_matches(compared: int, similarity: float) -> int:
    """The matches below which two sets are this similar with a chance under MISS.

    Before the first hash every similarity is taken to be as likely.
    """
    chance = 0.0
    for matches in range(compared + 1):
        chance += comb(compared + 1, matches) * similarity ** matches * (1 - similarity) ** (compared + 1 - matches)
        if chance >= MISS:
            return matches
    return compared


def spanning_links(size: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """As few links as connect what is connected among ``size`` members.

    ``similar`` tells which of some members are linked with one of them.
    """
    links, rest = [], np.arange(size)
    while len(rest):
        reached, rest = [int(rest[0])], rest[1:]
        while reached and len(rest):
            member = reached.pop()
            near = similar(member, rest)
            links += [(member, int(other)) for other in rest[near]]
            reached += rest[near].tolist()
            rest = rest[~near]
    return links


def surviving(signatures: np.ndarray, similarity: float) -> Callable[[int, np.ndarray], np.ndarray]:
    """Which members may be similar enough to one, by their signatures, a batch of hashes at a time."""
    steps = [(end - BATCH_HASHES, end, fewest_matches(end, similarity))
             for end in range(BATCH_HASHES, HASHES + 1, BATCH_HASHES)]

    def similar(member: int, others: np.ndarray) -> np.ndarray:
        left, matches = np.arange(len(others)), np.zeros(len(others), np.int64)
        for start, end, least in steps:
            matches[left] += (signatures[others[left], start:end] == signatures[member, start:end]).sum(axis=1)
            left = left[matches[left] >= least]
        return np.isin(np.arange(len(others)), left, assume_unique=True)

    return similar


def overlapping(sets: list[np.ndarray], min_percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """Which members' full sets overlap enough with the set of one."""
    sizes = np.array(list(map(len, sets)))
    _, places, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owners = np.repeat(np.arange(len(sets)), sizes)
    # Shingles of one member alone are in no intersection.
    shared = counts[places] > 1
    places, owners = places[shared], owners[shared]
    ends = np.searchsorted(owners, np.arange(len(sets)), "right")
    begins = np.searchsorted(owners, np.arange(len(sets)))
    marked = np.zeros(len(counts), bool)

    def similar(member: int, others: np.ndarray) -> np.ndarray:
        mine = places[begins[member]:ends[member]]
        marked[mine] = True
        total = np.concatenate([[0], np.cumsum(marked[places[begins[others[0]]:]])])
        offset = begins[others[0]]
        common = total[ends[others] - offset] - total[begins[others] - offset]
        marked[mine] = False
        return 100 * common >= min_percent * (sizes[member] + sizes[others] - common)

    return similar


def linked(members: DataFrame, group: str, weight: str, content: str,
           compare: Callable[[list], Callable[[int, np.ndarray], np.ndarray]]) -> DataFrame:
    """Links (``a``, ``b``) that connect the similar ``node``s of each group.

    ``weight`` names the column with the number of blocks of a member's group.
    Members are dealt to blocks by a hash, and sent to the tasks that compare
    their block with each other one.
    """
    ship_package(members.sparkSession)
    own = F.pmod(F.xxhash64("node"), F.col(weight))
    every = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col(weight) - 1)))
    dealt = every.select(F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")).alias("part"),
                         "node", content)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive sorted by part."""
        part, nodes, contents = None, [], []

        def links() -> pa.RecordBatch:
            found = spanning_links(len(nodes), compare(contents)) if len(nodes) > 1 else []
            return pa.RecordBatch.from_arrays(
                [pa.array([nodes[side] for side in ends], pa.int64()) for ends in zip(*found)]
                if found else [pa.array([], pa.int64())] * 2, names=["a", "b"])

        for batch in batches:
            for place in range(0, batch.num_rows, 256):
                for key, node, content in zip(*(c.to_pylist() for c in batch.slice(place, 256).columns)):
                    if key != part:
                        if len(nodes) > 1:
                            yield links()
                        part, nodes, contents = key, [], []
                    nodes.append(node)
                    contents.append(content)
        if len(nodes) > 1:
            yield links()

    return dealt.repartition("part").sortWithinPartitions("part").mapInArrow(run, "a long, b long").distinct()


def candidate_links(sets: DataFrame, similarity: float) -> DataFrame:
    """Links between the sets that agree in a band and survive the comparison of their signatures."""
    ship_package(sets.sparkSession)

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                part = batch.slice(start, 4096)
                known = np.frombuffer(b"".join(part.column(1).to_pylist()), "<u2").reshape(-1, BANDS, BAND_HASHES)
                keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), known.shape[:2])
                for place in range(BAND_HASHES):
                    keys = mixed(keys + known[:, :, place].astype(np.uint64) + np.uint64(1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.ravel().view(np.int64)), part.column(0).take(pa.array(np.repeat(
                        np.arange(len(known)), BANDS)))], names=["band", "node"])

    members = (sets.select("node", "signature").mapInArrow(bands, "band long, node long")
               .withColumn("size", F.count("*").over(Window.partitionBy("band"))).where("size > 1")
               .select("band", "node", F.ceil(F.col("size") / BLOCK_MEMBERS).alias("blocks")))

    def compare(signatures: list[bytes]):
        return surviving(np.frombuffer(b"".join(signatures), "<u2").reshape(-1, HASHES), similarity)

    return linked(members.join(sets.select("node", "signature"), "node"), "band", "blocks", "signature", compare)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, min_percent: int = 80,
                          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's key columns, ``n_shingles``, ``root`` and ``component_id``.

    ``root`` numbers the groups; it is null for texts without words.
    ``component_id`` is the smallest id in the group.
    """

    def build():
        def run(texts: list[str]) -> dict[str, list]:
            sets = [shingle_set(t, shingle_words) for t in texts]
            return {"n_shingles": list(map(len, sets)),
                    "digest": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                    "signature": [signature(s).tobytes() if len(s) else None for s in sets]}

        return run

    keyed = docs.select(*row_key(doc_id, text), F.col(text).alias("text"))
    rows = stage(append_columns(keyed, "text", "n_shingles long, digest binary, signature binary", build)
                 .drop("text"), "shingles")
    sets = stage(rows.where("digest is not null").groupBy("digest").agg(
        F.min(F.struct(ROW_ID, ROW_HASH)).alias("row"), F.first("n_shingles").alias("n_shingles"),
        F.first("signature").alias("signature")).withColumn("node", F.monotonically_increasing_id()), "sets")
    clusters = connected_components(candidate_links(sets, min_percent / 100))
    clusters = clusters.union(clusters.select("root", "root").distinct())
    cluster = Window.partitionBy("root")
    members = stage(sets.join(clusters, "node").select(
        "node", "root", "row.*", F.ceil(F.greatest(
            F.count("*").over(cluster) / BLOCK_MEMBERS, F.sum("n_shingles").over(cluster) / BLOCK_SHINGLES)
        ).alias("blocks")), "members")
    same_row = keyed[ROW_ID].eqNullSafe(members[ROW_ID]) & (keyed[ROW_HASH] == members[ROW_HASH])
    # Always a merge join: the members grow with the documents, so they are never broadcast.
    texts = keyed.join(members.hint("merge"), same_row).select("node", "root", "blocks", "text").dropDuplicates(["node"])

    def compare(found: list[str]):
        return overlapping([shingle_set(t, shingle_words) for t in found], min_percent)

    roots = connected_components(linked(texts, "root", "blocks", "text", compare))
    groups = sets.join(roots, "node", "left").select(
        "digest", F.coalesce("root", "node").alias("root"), F.col(f"row.{ROW_ID}").alias("smallest"))
    groups = stage(groups, "groups")
    groups = groups.join(groups.groupBy("root").agg(F.min("smallest").alias("component_id")), "root").drop("smallest")
    return rows.drop("signature").join(groups, "digest", "left").select(
        ROW_ID, ROW_HASH, "n_shingles", "root",
        F.when(F.col("digest").isNull(), F.col(ROW_ID)).otherwise(F.col("component_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, min_percent: int = 80,
                         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one row of each group, the one with the smallest id, and all texts without words.

    Among rows that share that id, the smallest text hash decides.  All columns
    are kept as they are.
    """
    groups = near_duplicate_groups(docs, shingle_words, min_percent, doc_id, text)
    keys = (groups.where("root is not null").groupBy("root", ROW_ID, ROW_HASH).agg(F.count("*").alias("copies"))
            .groupBy("root").agg(F.min(F.struct(ROW_ID, ROW_HASH, "copies")).alias("first")).select("first.*"))
    blank = F.coalesce(F.col(text), F.lit("")).rlike(r"^[ \t-\r]*$")
    return docs.where(blank).unionAll(pick_rows(docs.where(~blank), stage(keys, "kept"), doc_id, text))
