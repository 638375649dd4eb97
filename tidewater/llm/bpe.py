"""Byte-level BPE encoding and decoding from a tokenizer's vocabulary file.

A pre-token's bytes form a doubly linked list of symbols.  A priority queue
holds the merge rank of each adjacent pair; the lowest rank is merged first,
leftmost first among equals, and queue entries whose pair has since changed
are skipped.  Decoding concatenates the vocabulary strings.

Null texts count as empty and give no ids.  Special strings inside a text
become their own id, as the tokenizer's library does by default.
"""

from __future__ import annotations

import array
import hashlib
import heapq
import json
import os
from functools import lru_cache
from itertools import pairwise

import regex
from pyspark.sql import DataFrame

from tidewater.llm.batches import append_columns
from tidewater.llm.pieces import PieceCache

# How byte-level BPE splits text into pre-tokens.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files.

    Printable Latin-1 bytes stand for themselves, the others for the
    characters from U+0100 on, in byte order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Merge ranks and token strings of one tokenizer file."""

    def __init__(self, tokenizer_json: str):
        content = json.loads(tokenizer_json)
        to_byte = printable_bytes()
        ids = content["model"]["vocab"]
        self.strings = {i: bytes(map(to_byte.__getitem__, token)) for token, i in ids.items()}
        self.byte_ids = {b: ids[c] for c, b in to_byte.items()}
        self.ranks, self.merged = {}, []
        for rank, merge in enumerate(content["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.ranks[ids[left] << 32 | ids[right]] = rank
            self.merged.append(ids[left + right])
        self.specials = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.strings |= {i: token.encode() for token, i in self.specials.items()}
        self.special = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.specials, key=len, reverse=True))) + ")"
        ) if self.specials else None

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one pre-token.

        ``after`` and ``before`` link the symbols that are left; a symbol
        merged into its left neighbour is -1.  A queue entry holds a pair's
        rank above its place.
        """
        symbols = [self.byte_ids[b] for b in piece]
        end = len(symbols)
        rank_of, merged, push, pop = self.ranks.get, self.merged, heapq.heappush, heapq.heappop
        queue = [rank << 32 | at for at, (left, right) in enumerate(pairwise(symbols))
                 if (rank := rank_of(left << 32 | right)) is not None]
        if not queue:
            return symbols
        heapq.heapify(queue)
        after, before = [*range(1, end + 1)], [*range(-1, end - 1)]
        while queue:
            entry = pop(queue)
            at = entry & 0xFFFFFFFF
            right = after[at]
            left = symbols[at]
            if left < 0 or right == end or rank_of(left << 32 | symbols[right]) != entry >> 32:
                continue
            symbols[at] = new = merged[entry >> 32]
            symbols[right] = -1
            after[at] = following = after[right]
            if following < end:
                before[following] = at
                if (rank := rank_of(new << 32 | symbols[following])) is not None:
                    push(queue, rank << 32 | at)
            previous = before[at]
            if previous >= 0 and (rank := rank_of(symbols[previous] << 32 | new)) is not None:
                push(queue, rank << 32 | previous)
        return [s for s in symbols if s >= 0]

    def segments(self, text: str) -> list[str]:
        """The text between special strings, at even places, and those strings, at odd ones."""
        if self.special is None or not any(s in text for s in self.specials):
            return [text]
        return self.special.split(text)


class Encoder:
    """Encodes whole texts; the ids are packed little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.pre_tokens: dict[str, bytes] = {}
        self.pieces = PieceCache(self._encode_piece)

    def _encode_piece(self, piece: str) -> bytes:
        return b"".join(map(self._encode_pre_token, PRE_TOKEN.findall(piece)))

    def _encode_pre_token(self, token: str) -> bytes:
        packed = self.pre_tokens.get(token)
        if packed is None:
            if len(self.pre_tokens) >= 3 * self.pieces.limit:
                self.pre_tokens.clear()
            packed = pack(self.vocabulary.merge(token.encode()))
            self.pre_tokens[token] = packed
        return packed

    def encode(self, text: str) -> bytes:
        packed = []
        for place, segment in enumerate(self.vocabulary.segments(text)):
            packed += ([pack([self.vocabulary.specials[segment]])] if place % 2
                       else self.pieces.values_of(segment))
        return b"".join(packed)

    def decode(self, packed: bytes) -> str:
        strings = map(self.vocabulary.strings.__getitem__, memoryview(packed).cast("I"))
        return b"".join(strings).decode("utf-8", errors="replace")


def pack(ids: list[int]) -> bytes:
    return array.array("I", ids).tobytes()


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> Encoder:
    """One encoder per worker and vocabulary, with what it has learned of frequent words."""
    return Encoder(Vocabulary(tokenizer_json))


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """A tokenizer file's content, from ``folder`` or else the folder TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, tokenizer_json: str, text: str = "text") -> DataFrame:
    """Append ``ids`` (array of int) of each whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def build():
        encode = encoder(shared.value).encode
        return lambda texts: {"ids": [memoryview(encode(t)).cast("I").tolist() for t in texts]}

    return append_columns(docs, text, "ids array<int>", build)


def round_trip(docs: DataFrame, tokenizer_json: str, text: str = "text") -> DataFrame:
    """Encode each whole text, decode its ids, and append the digests of both.

    New columns: ``n_tokens``, ``ids_sha256`` (of the ids as little-endian
    unsigned 32-bit integers) and ``decoded_sha256`` (of the decoded UTF-8).
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def build():
        coder = encoder(shared.value)

        def run(texts: list[str]) -> dict[str, list]:
            found = {"n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
            for value in texts:
                packed = coder.encode(value)
                found["n_tokens"].append(len(packed) // 4)
                found["ids_sha256"].append(hashlib.sha256(packed).hexdigest())
                found["decoded_sha256"].append(
                    hashlib.sha256(coder.decode(packed).encode()).hexdigest())
            return found

        return run

    return append_columns(docs, text, "n_tokens long, ids_sha256 string, decoded_sha256 string", build)
