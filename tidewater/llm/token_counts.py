"""Count the tokens of whole texts, with a shortcut for words that are one token.

Most words of a text are single tokens.  Which vocabulary strings encode alone
as one token is proven beforehand by merging each of them; pre-tokens among
those are counted directly, and only the others are merged.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame

from tidewater.llm.batches import append_columns
from tidewater.llm.bpe import PRE_TOKEN, Vocabulary
from tidewater.llm.pieces import PieceCache


def whole_tokens(vocabulary: Vocabulary) -> frozenset[str]:
    """The pre-tokens that encode as exactly one token."""
    proven = set()
    for token_id, string in vocabulary.strings.items():
        text = string.decode("utf-8", errors="ignore")
        if (text.encode() == string and PRE_TOKEN.findall(text) == [text]
                and vocabulary.merge(string) == [token_id]):
            proven.add(text)
    return frozenset(proven)


class Counter:
    """Counts tokens of whole texts, special strings inside them included."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.whole = whole_tokens(vocabulary)
        self.merged: dict[str, int] = {}
        self.pieces = PieceCache(self._count_piece)

    def _count_piece(self, piece: str) -> int:
        return sum(1 if token in self.whole else self._count_merged(token)
                   for token in PRE_TOKEN.findall(piece))

    def _count_merged(self, token: str) -> int:
        count = self.merged.get(token)
        if count is None:
            if len(self.merged) >= 3 * self.pieces.limit:
                self.merged.clear()
            count = self.merged[token] = len(self.vocabulary.merge(token.encode()))
        return count

    def count(self, text: str) -> int:
        return sum(1 if place % 2 else sum(self.pieces.values_of(segment))
                   for place, segment in enumerate(self.vocabulary.segments(text)))


@lru_cache(maxsize=2)
def counter(tokenizer_json: str) -> Counter:
    """One counter per worker and vocabulary."""
    return Counter(Vocabulary(tokenizer_json))


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int, text: str = "text") -> DataFrame:
    """Append ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Null texts count as empty: no bytes, no tokens.  Existing columns of these
    names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def build():
        count = counter(shared.value).count

        def run(texts: list[str]) -> dict[str, list]:
            tokens = [count(t) for t in texts]
            return {"n_bytes": [len(t.encode()) for t in texts], "n_tokens": tokens,
                    "over_limit": [n > limit for n in tokens]}

        return run

    return append_columns(docs, text, "n_bytes long, n_tokens long, over_limit boolean", build)
