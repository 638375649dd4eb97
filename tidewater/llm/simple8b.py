"""Simple-8b: pack integers into 64-bit words, as many per word as their size allows.

The top four bits of a word select how many values share its other 60 bits.
Values of 2**60 or more escape into two words, one for each half.  Every block
of 128 values starts a new word, and the offsets of these words let all blocks
be coded and decoded at once, or any one of them alone.
"""

from __future__ import annotations

import numpy as np

BLOCK = 128
# Values per word, by selector; the width of each is 60 bits divided by it.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
ESCAPE_LOW, ESCAPE_HIGH = 14, 15
PER_WORD = np.array([*COUNTS, 1, 0])
PAYLOAD = np.uint64((1 << 60) - 1)
HALF = np.uint64(32)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words, and the offset of each block's first word."""
    size, blocks = len(values), -(-len(values) // BLOCK)
    padded = np.zeros(blocks * BLOCK + COUNTS[0], np.uint64)
    padded[:size] = values
    # The narrowest selector that holds each value; nothing follows a block's end.
    needed = np.zeros((blocks, BLOCK + COUNTS[0]), np.uint8)
    for count in COUNTS:
        needed[:, :BLOCK] += (padded[:blocks * BLOCK] >= np.uint64(1 << 60 // count)).reshape(-1, BLOCK)
    widest = np.zeros((blocks, BLOCK), np.uint8)
    selector = np.full((blocks, BLOCK), ESCAPE_LOW, np.uint8)
    for length in range(1, COUNTS[0] + 1):
        np.maximum(widest, needed[:, length - 1:length - 1 + BLOCK], out=widest)
        for choice in np.flatnonzero(COUNTS == length):
            selector[widest <= choice] = choice
    selector = selector.ravel()
    first = np.zeros(size, bool)
    at = np.arange(0, size, BLOCK)
    end = np.minimum(at + BLOCK, size)
    while len(at):
        first[at] = True
        at = at + PER_WORD[selector[at]]
        at, end = at[at < end], end[at < end]
    first = np.flatnonzero(first)
    chosen = selector[first]
    escaped = chosen == ESCAPE_LOW
    place = np.arange(len(first)) + np.cumsum(escaped) - escaped
    words = np.zeros(len(first) + int(escaped.sum()), np.uint64)
    for choice, count in enumerate(COUNTS):
        mine = chosen == choice
        index = first[mine][:, None] + np.arange(count)
        inside = index < (first[mine][:, None] // BLOCK + 1) * BLOCK
        shifts = (np.arange(count) * (60 // count)).astype(np.uint64)
        words[place[mine]] = np.bitwise_or.reduce(
            np.where(inside, padded[index], np.uint64(0)) << shifts, axis=1) | np.uint64(choice << 60)
    big = padded[first[escaped]]
    words[place[escaped]] = big & np.uint64(0xFFFFFFFF) | np.uint64(ESCAPE_LOW << 60)
    words[place[escaped] + 1] = big >> HALF | np.uint64(ESCAPE_HIGH << 60)
    return words, place[first % BLOCK == 0].astype(np.uint32)


def decode(words: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` values of consecutive blocks; ``offsets`` are relative to ``words``."""
    selector = (words >> np.uint64(60)).astype(np.uint8)
    counts = PER_WORD[selector]
    begin = np.cumsum(counts) - counts
    block = np.zeros(len(words), np.int64)
    block[offsets[1:]] = 1
    block = np.cumsum(block)
    begin += block * BLOCK - begin[offsets][block] if len(words) else 0
    values = np.zeros(-(-size // BLOCK) * BLOCK, np.uint64)
    payload = words & PAYLOAD
    for choice, count in enumerate(COUNTS):
        mine = selector == choice
        index = begin[mine][:, None] + np.arange(count)
        inside = index < (block[mine][:, None] + 1) * BLOCK
        width = 60 // count
        shifts = (np.arange(count) * width).astype(np.uint64)
        unpacked = payload[mine][:, None] >> shifts & np.uint64((1 << width) - 1)
        values[index[inside]] = unpacked[inside]
    low = np.flatnonzero(selector == ESCAPE_LOW)
    values[begin[low]] = payload[low] | payload[low + 1] << HALF
    return values[:size]
