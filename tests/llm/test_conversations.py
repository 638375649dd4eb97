"""Conversation repair against a cheapest-path search over single edits."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from tidewater.llm import conversations

# Made up for the test.
TEXTS = ["Hello.", "And then?", "cut off in the", "", " \t", "Yes!", "no stop"]


def faults_of(turns):
    seen, found = set(), []
    for role, text in turns:
        written = text.strip(" \t\n\v\f\r")
        found.append("b" if not written else "d" if (role, text) in seen else "t" if written[-1] not in ".!?" else " ")
        seen.add((role, text))
    return found


def cheapest(turns):
    """Cost, letters and turns of the best repair."""
    faults, heap, done = faults_of(turns), [(0, "", 0, "", ())], set()
    while True:
        cost, audit, place, last, out = heapq.heappop(heap)
        if place == len(turns) and last in ("", "a"):
            return cost, audit, out
        if (place, last) in done:
            continue
        done.add((place, last))
        role = "assistant" if last == "u" else "user"
        heapq.heappush(heap, (cost + 3, audit + "I", place, role[0], (*out, (role, ""))))
        if place < len(turns):
            (own, text), fault = turns[place], faults[place]
            heapq.heappush(heap, (cost + 4, audit + "D", place + 1, last, out))
            if fault in " t":
                cost += 3 * (fault == "t")
                heapq.heappush(heap, (cost + 3, audit + "R", place + 1, role[0], (*out, (role, text))))
                if last + own[:1] in ("s", "u", "su", "ua", "au"):
                    heapq.heappush(heap, (cost, audit + "K", place + 1, own[0], (*out, (own, text))))


def expected(turns):
    ordered = sorted(((t, r or " ", " " if x is None else x) for t, r, x in turns),
                     key=lambda row: (row[0] is not None, row[0] or 0, row[1].encode(), row[2].encode()))
    numbers = [t for t, _, _ in ordered if t is not None]
    turns = [row[1:] for row in ordered]
    cost, audit, out = cheapest(turns)
    faults = faults_of(turns)
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, *map(faults.count, "bdt"),
            sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest())


@pytest.mark.parametrize("piece_turns", [4096, 3])
def test_repairs_equal_the_cheapest_path(spark, monkeypatch, piece_turns):
    """Small pieces and blocks of one task make long conversations settle over several blocks."""
    monkeypatch.setattr(conversations, "PIECE_TURNS", piece_turns)
    monkeypatch.setattr(conversations, "BLOCK_TASKS", 1)
    draw = random.Random(6)
    sizes = [*[draw.randint(1, 9) for _ in range(60)], 300, 200]
    rows = [(conv, draw.choice([None, *range(size)]), draw.choice(["system", "user", "user", "assistant", "tool", None]),
             draw.choice([*TEXTS, None, *[f"Turn {draw.randrange(99)}."] * 9]))
            for conv, size in enumerate(sizes) for _ in range(size)]
    rows += [(70, turn, "user", f"Question {turn}?") for turn in range(150)]
    rows += [(None, 1, "user", "No id."), (None, 1, "user", "No id."), (None, 2, "assistant", "x" * 100_000)]
    turns = spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn long, role string, text string, audit string")
    found = {row[0]: tuple(row[1:]) for row in conversations.summarize(conversations.repair(turns.repartition(3))).collect()}
    wanted = {conv: expected([row[1:] for row in rows if row[0] == conv]) for conv in {row[0] for row in rows}}
    assert found == wanted


def test_no_turns_give_no_rows(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.summarize(conversations.repair(turns)).count() == 0
