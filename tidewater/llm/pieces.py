"""Cut texts into pieces that a byte-level BPE tokenizer encodes independently.

Byte-level BPE never merges across the boundary before a space that starts a
word.  Texts are cut there, and what a tokenizer makes of a piece is kept, so
that a repeated word costs one lookup.
"""

from __future__ import annotations

import re
from collections.abc import Callable

WORD_START = re.compile(r" (?=\S)")
LOOSE_SPACE = re.compile(r" (?!\S)")


def cut(text: str) -> list[str]:
    """The pieces of a text; all but the first have lost the space they start with."""
    return WORD_START.split(text) if LOOSE_SPACE.search(text) else text.split(" ")


class PieceCache(dict):
    """What ``compute`` returns for " " + piece, kept for the pieces met last.

    When ``limit`` pieces are held they become the older half; a piece found
    there is taken over, the others go when the next half is full.
    """

    def __init__(self, compute: Callable[[str], object], limit: int = 200_000):
        super().__init__()
        self.compute = compute
        self.limit = limit
        self.older: dict[str, object] = {}

    def __missing__(self, piece: str):
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        value = self.older.get(piece)
        if value is None:
            value = self.compute(" " + piece)
        self[piece] = value
        return value

    def values_of(self, text: str) -> list:
        """The value of every piece of a text, in order."""
        first, *rest = cut(text)
        return [self.compute(first), *map(self.__getitem__, rest)]
