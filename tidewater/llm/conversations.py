"""Repair the turns of conversations at least cost, with a Viterbi search that runs in parallel.

A repaired conversation is an optional system turn followed by pairs of a user
and an assistant turn.  Each turn is kept (K), given the role that is due (R)
or deleted (D), and empty turns can be inserted (I).  Of the cheapest repairs
the one whose edit letters come first in ASCII order is taken.

What the rest of a conversation costs depends on the last role before it, so a
conversation is a chain of cost vectors, each computed from the next one.  To
search one conversation in many tasks, every block of it starts from a
speculative vector.  Blocks are run again until the vector that each passes on
differs from the one its neighbour used by a constant only, which changes no
decision.  The edits are then traced forward the same way.  A conversation
that fits in one task needs a single pass.

Turns are taken in the order of their number (nulls first), role and text.
Null roles and texts count as one space.  A conversation id may be null: such
rows form one conversation.  Repeated rows are duplicate turns.  An empty
table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidewater.llm.batches import ship_package
from tidewater.llm.staging import stage

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
SPACES = " \t\n\v\f\r"
ROLES = {"u": "user", "a": "assistant"}
# The initials of the last role so far and the next one, where they may follow each other.
LEGAL = {"s", "u", "su", "ua", "au"}
# The last role so far, and what it costs to end there.
LAST = {"": 0, "s": 2 * INSERT, "u": INSERT, "a": 0}
STATES, END = list(LAST), tuple(LAST.values())
PIECE_TURNS, PIECE_CHARS, BATCH_CHARS = 4096, 4 << 20, 4 << 20
# A block holds the pieces of one conversation from this many neighbouring tasks.
BLOCK_TASKS = 16


def due(last: str) -> str:
    """The role that may always come next."""
    return "a" if last == "u" else "u"


@lru_cache(maxsize=None)
def choices(initial: str, fault: str, last: str) -> list[tuple[str, int, str]]:
    """Every way to deal with a turn: edit letters, their cost, and the last role after them."""
    found, letters, cost = [], "", 0
    for _ in range(3):
        found.append((letters + "D", cost + DELETE, last))
        if fault not in "bd":
            kept = cost + TRUNCATED * (fault == "t")
            found.append((letters + "R", kept + REROLE, due(last)))
            if last + initial in LEGAL:
                found.append((letters + "K", kept, initial))
        letters, cost, last = letters + "I", cost + INSERT, due(last)
    return found


@lru_cache(maxsize=1 << 16)
def decide(initial: str, fault: str, after: tuple, last: str) -> tuple[int, str, str, int]:
    """The cheapest way on from a turn: total cost, edit letters, the last role then, and their own cost."""
    return min((cost + after[STATES.index(then)], letters, then, cost)
               for letters, cost, then in choices(initial, fault, last))


@lru_cache(maxsize=1 << 16)
def before(initial: str, fault: str, after: tuple) -> tuple:
    """The cost vector before a turn, from the one after it; its smallest cost is set to 0."""
    costs = [decide(initial, fault, after, last)[0] for last in STATES]
    return tuple(cost - min(costs) for cost in costs)


def vectors(initials: str, faults: str, after: tuple) -> list[tuple]:
    """The cost vectors before each turn, and the one after the last."""
    found = [after]
    for kind in zip(reversed(initials), reversed(faults)):
        found.append(before(*kind, found[-1]))
    return found[::-1]


def trace(initials: str, faults: str, after: tuple, last: str) -> Iterator[tuple[str, str, int]]:
    """Edit letters, the last role after them and their cost, for each turn."""
    for initial, fault, then in zip(initials, faults, vectors(initials, faults, after)[1:]):
        _, letters, last, cost = decide(initial, fault, then, last)
        yield letters, last, cost


def fault_of(role: str, text: str, seen: set) -> str:
    """b for blank, d for seen before, t for truncated, else a space; the turn joins ``seen``."""
    written = text.rstrip(SPACES)
    repeated = (role, text) in seen
    seen.add((role, text))
    return "b" if not written else "d" if repeated else " " if written[-1] in ".!?" else "t"


def of_conversations(frame: DataFrame, fields: str) -> T.StructType:
    """A schema of the conversation id and further fields."""
    return T.StructType([frame.schema["conv_id"], *T.StructType.fromDDL(fields)])


def map_batches(frame: DataFrame, schema: T.StructType, run: Callable[[Iterator[dict]], Iterator[dict]]) -> DataFrame:
    """Apply a function from rows to rows; output batches are bounded by their text."""
    ship_package(frame.sparkSession)
    arrow = to_arrow_schema(schema)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            for batch in batches:
                for start in range(0, batch.num_rows, 256):
                    yield from batch.slice(start, 256).to_pylist()

        held, size = [], 0
        for row in run(rows()):
            held.append(row)
            size += 256 + row.pop("size", 0)
            if size > BATCH_CHARS:
                yield pa.RecordBatch.from_pylist(held, schema=arrow)
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, schema=arrow)

    return frame.mapInArrow(convert, schema)


def ordered_pieces(turns: DataFrame) -> DataFrame:
    """Conversations in order, in pieces of bounded size; ``alone`` where a piece is a whole conversation.

    Turns are dealt to tasks by ranges, so that a long conversation is spread.
    The first and last conversation of a task may go on in the next one.
    """
    schema = of_conversations(turns, "piece long, alone boolean, turns array<long>, roles array<string>, "
                                     "texts array<string>, initials string, faults string, digests array<binary>")

    def run(rows: Iterator[dict]) -> Iterator[dict]:
        number = TaskContext.get().partitionId() << 32
        held, seen, size, whole = [], set(), 0, False

        def piece(alone: bool) -> dict:
            faults = "".join(row["fault"] for row in held)
            return {
                "conv_id": held[0]["conv_id"], "piece": number, "alone": alone, "size": size,
                "turns": [row["turn"] for row in held], "roles": [row["role"] for row in held],
                "texts": [row["text"] for row in held], "faults": faults,
                "initials": "".join(row["role"][:1] if row["role"][:1] in ("s", "u", "a") else "-" for row in held),
                "digests": [] if alone else [
                    None if fault in "bd" else
                    hashlib.sha256(f"{len(row['role'])} {row['role']}{row['text']}".encode()).digest()
                    for row, fault in zip(held, faults)]}

        for row in rows:
            other = bool(held) and row["conv_id"] != held[0]["conv_id"]
            if other or len(held) >= PIECE_TURNS or size > PIECE_CHARS:
                yield piece(alone=whole and other)
                held, seen, size, whole, number = [], set(), 0, other, number + 1
            row["fault"] = fault_of(row["role"], row["text"], seen)
            held.append(row)
            size += len(row["text"]) + len(row["role"])
        if held:
            yield piece(alone=False)

    order = ["conv_id", "turn", "role", "text", "copy"]
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        *(F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")),
                        F.monotonically_increasing_id().alias("copy"))
    return map_batches(rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("copy"), schema, run)


def blocks_of(pieces: DataFrame) -> DataFrame:
    """Blocks of neighbouring pieces of one conversation, without texts; turns seen in earlier pieces are marked."""
    rows = pieces.select("conv_id", "piece", F.posexplode("digests").alias("place", "digest")).where("digest is not null")
    repeated = rows.groupBy("conv_id", "digest").agg(F.min("piece").alias("first"), F.count("*").alias("n")).where("n > 1")
    again = (rows.join(repeated, rows["conv_id"].eqNullSafe(repeated["conv_id"]) & (rows["digest"] == repeated["digest"]))
             .where("piece > first").groupBy("piece").agg(F.collect_list("place").alias("again")))
    tasks = F.floor(F.shiftright("piece", 32) / BLOCK_TASKS).alias("tasks")
    return (pieces.select("conv_id", "piece", "initials", "faults").join(again, "piece", "left")
            .groupBy("conv_id", tasks)
            .agg(F.min("piece").alias("block"),
                 F.sort_array(F.collect_list(F.struct("piece", "initials", "faults", "again"))).alias("pieces"))
            .selectExpr("block", "pieces", "lead(block) over (partition by conv_id order by block) as next",
                        "lag(block) over (partition by conv_id order by block) as previous"))


def marked(pieces: list[dict]) -> Iterator[tuple[int, str, str]]:
    """Number, initials and faults of a block's pieces; turns of earlier pieces count as duplicates."""
    for piece in pieces:
        again = set(piece["again"] or ())
        yield piece["piece"], piece["initials"], "".join(
            "d" if place in again else fault for place, fault in enumerate(piece["faults"]))


def settle(blocks: DataFrame, neighbour: str, end, guess,
           advance: Callable[[dict], object], kind: str) -> DataFrame:
    """What each block is ``given`` by its neighbour once all agree.

    Blocks without a neighbour start from ``end``, the others from ``guess``;
    those whose neighbour passes on something else run again.
    """
    schema = T.StructType.fromDDL(f"block long, {neighbour} long, given {kind}, passed {kind}")

    def run(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            yield {name: row[name] for name in schema.names[:3]} | {"passed": advance(row)}

    first = F.when(F.col(neighbour).isNull(), F.lit(end)).otherwise(F.lit(guess)).cast(kind)
    known = stage(map_batches(blocks.withColumn("given", first), schema, run), "speculation")
    while True:
        wanted = known.select(F.col("block").alias(neighbour), F.col("passed").alias("wanted"))
        stale = stage(known.join(wanted, neighbour).where("wanted <> given").select("block", "wanted"), "stale")
        if stale.isEmpty():
            return known
        rerun = map_batches(blocks.join(stale.withColumnRenamed("wanted", "given"), "block"), schema, run)
        known = stage(known.join(stale, "block", "left_anti").unionByName(rerun), "speculation")


def before_block(block: dict) -> tuple:
    after = tuple(block["given"])
    for _, initials, faults in reversed(list(marked(block["pieces"]))):
        after = vectors(initials, faults, after)[0]
    return after


def settled_pieces(pieces: DataFrame) -> DataFrame:
    """``faults``, the cost vector ``after`` and the role ``last`` before each piece of divided conversations."""
    blocks = stage(blocks_of(pieces), "blocks")
    costs = settle(blocks, "next", list(END), list(END), before_block, "array<int>")
    blocks = stage(blocks.join(costs.select("block", F.col("given").alias("after")), "block"), "blocks")
    schema = T.StructType.fromDDL("piece long, faults string, after array<int>, last string, closes boolean")

    def through(block: dict) -> Iterator[dict]:
        """Each piece's start, then the role that the block ends with."""
        known, after = [], tuple(block["after"])
        for number, initials, faults in reversed(list(marked(block["pieces"]))):
            known.append((number, initials, faults, after))
            after = vectors(initials, faults, after)[0]
        last = block["given"]
        for place, (number, initials, faults, after) in enumerate(reversed(known), 1):
            yield {"piece": number, "faults": faults, "after": list(after), "last": last,
                   "closes": block["next"] is None and place == len(known)}
            for _, last, _ in trace(initials, faults, after, last):
                pass
        yield {"last": last}

    def run(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            yield from list(through(row))[:-1]

    lasts = settle(blocks, "previous", "", "a", lambda block: list(through(block))[-1]["last"], "string")
    return map_batches(blocks.join(lasts.select("block", "given"), "block"), schema, run)


def repair(turns: DataFrame) -> DataFrame:
    """Repaired conversations, from rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out.

    One row per piece, in the order of ``piece``: the edit letters (``audit``)
    and their ``cost``, the ``repaired`` turns, and what was found: ``turns``
    (the numbers), ``initials`` of the roles and ``faults`` (b: blank, d:
    duplicate, t: truncated).  A piece that is ``alone`` is a whole conversation.
    """
    pieces = stage(ordered_pieces(turns), "turns")
    divided = pieces.where("not alone")
    whole = pieces.where("alone").drop("digests").withColumns({
        "after": F.lit(list(END)), "last": F.lit(""), "closes": F.lit(True)})
    known = whole.unionByName(divided.drop("digests", "faults").join(settled_pieces(divided), "piece"))
    schema = of_conversations(turns, "piece long, alone boolean, turns array<long>, initials string, faults string, "
                                     "audit string, cost long, repaired array<struct<role:string,text:string>>")

    def run(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            repaired, audit, total, last = [], [], 0, row["last"]
            steps = trace(row["initials"], row["faults"], tuple(row["after"]), last)
            for role, text, (letters, then, cost) in zip(row["roles"], row["texts"], steps):
                for letter in letters:
                    if letter != "D":
                        last = role[:1] if letter == "K" else due(last)
                        repaired.append({"role": role if letter == "K" else ROLES[last],
                                         "text": "" if letter == "I" else text})
                audit.append(letters)
                total += cost
            while row["closes"] and LAST[last]:
                last = due(last)
                repaired.append({"role": ROLES[last], "text": ""})
                audit.append("I")
                total += INSERT
            yield {name: row[name] for name in schema.names[:6]} | {
                "audit": "".join(audit), "cost": total, "repaired": repaired, "size": sum(map(len, row["texts"]))}

    return map_batches(known, schema, run)


class Summary:
    """One conversation's figures, added up piece by piece."""

    def __init__(self, conv_id):
        self.conv_id, self.first, self.last, self.distinct = conv_id, None, None, 0
        self.faults, self.illegal, self.initial = dict.fromkeys("bdt", 0), 0, ""
        self.cost, self.audit, self.hash, self.joint = 0, [], hashlib.sha256(), ""

    def add(self, piece: dict) -> None:
        for turn in piece["turns"]:
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.distinct = turn, self.distinct + 1
        for fault in self.faults:
            self.faults[fault] += piece["faults"].count(fault)
        for both in pairwise(self.initial + piece["initials"]):
            self.illegal += "".join(both) not in LEGAL
        self.initial = piece["initials"][-1]
        self.cost += piece["cost"]
        self.audit.append(piece["audit"])
        for turn in piece["repaired"]:
            self.hash.update(f"{self.joint}{turn['role']}:{turn['text']}".encode())
            self.joint = "\n"

    def row(self) -> dict:
        return {"conv_id": self.conv_id,
                "gaps": self.last - self.first + 1 - self.distinct if self.distinct else 0,
                "blank": self.faults["b"], "duplicate": self.faults["d"], "truncated": self.faults["t"],
                "illegal": self.illegal, "cost": self.cost, "audit": "".join(self.audit),
                "repaired_sha256": self.hash.hexdigest()}


def summarize(repaired: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost and letters of its repair, and a digest of the result.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring turns whose
    roles may not follow each other.  A long conversation is read in order,
    one piece at a time.
    """
    schema = of_conversations(repaired, "gaps long, blank long, duplicate long, truncated long, illegal long, "
                                        "cost long, audit string, repaired_sha256 string")

    def run(rows: Iterator[dict]) -> Iterator[dict]:
        summary = None
        for row in rows:
            if summary is None or row["conv_id"] != summary.conv_id:
                if summary:
                    yield summary.row()
                summary = Summary(row["conv_id"])
            summary.add(row)
        if summary:
            yield summary.row()

    divided = repaired.where("not alone").repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    return map_batches(repaired.where("alone"), schema, run).unionByName(map_batches(divided, schema, run))
