"""Write a corpus as token-id files for training, and read the files back.

Documents are laid out in ascending id order over range-partitioned shards.
Each shard is a Parquet file, so Spark's commit protocol covers lost and
repeated tasks and any store Spark can write to.  Its rows are chunks of
consecutive documents: the documents' ids and lengths, and their token ids
packed with Simple-8b (see :mod:`tidewater.llm.simple8b`).

Null texts count as empty and hold the end id alone.  Rows with equal ids are
all kept, next to each other; rows without an id come first.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import simple8b
from tidewater.llm.batches import ship_package
from tidewater.llm.bpe import PRE_TOKEN, pack, printable_bytes
from tidewater.llm.pieces import PieceCache

CHUNK_IDS = 1 << 19
CHUNKS = ("shard int, position long, n_ids long, doc_ids array<long>, lengths array<long>, "
          "offsets binary, words binary")
DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"


class LibraryEncoder:
    """Encodes whole texts with the tokenizers library, each repeated word once."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.characters = {byte: character for character, byte in printable_bytes().items()}
        self.pieces = PieceCache(self._encode_piece, limit=800_000)
        self.marks = lru_cache(1 << 16)(self._encode_tokens)

    def _encode(self, text: str) -> bytes:
        return pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _encode_piece(self, piece: str) -> bytes:
        """A word followed by marks is put together from both, so that its other uses share it."""
        word = piece.rstrip(string.punctuation) or piece
        if len(word) < len(piece) and word[0] == " " and word[1:].isalpha():
            return self.pieces[word[1:]] + self.marks(piece[len(word):])
        return self._encode_tokens(piece)

    def _encode_tokens(self, piece: str) -> bytes:
        """The library's model alone, which spares what a whole encoding costs for each short piece."""
        tokens = [piece] if piece[piece[:1] == " ":].isalpha() else PRE_TOKEN.findall(piece)
        return pack([part.id for token in tokens
                     for part in self.model.tokenize(token.encode().decode("latin-1").translate(self.characters))])

    def encode(self, text: str) -> bytes:
        if any(special in text for special in self.specials):
            return self._encode(text)
        return b"".join(self.pieces.values_of(text))


@lru_cache(maxsize=2)
def library_encoder(tokenizer_json: str) -> LibraryEncoder:
    """One encoder per worker and vocabulary."""
    return LibraryEncoder(tokenizer_json)


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every text, end each with ``end_id``, and write the shards to a new folder."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = library_encoder(shared.value).encode
        shard, position, names, parts, held = TaskContext.get().partitionId(), 0, [], [], 0

        def chunk() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            words, offsets = simple8b.encode(ids)
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "position": position, "n_ids": len(ids), "doc_ids": names,
                "lengths": [len(p) // 4 for p in parts], "offsets": offsets.tobytes(),
                "words": words.tobytes()}], schema=CHUNK_SCHEMA)

        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                packed = encode(value.as_py() or "") + end
                if parts and held + len(packed) // 4 > CHUNK_IDS:
                    yield chunk()
                    position, names, parts, held = position + held, [], [], 0
                names.append(name)
                parts.append(packed)
                held += len(packed) // 4
        if parts:
            yield chunk()

    (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, CHUNKS).write.parquet(path))


CHUNK_SCHEMA = pa.schema([
    ("shard", pa.int32()), ("position", pa.int64()), ("n_ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("offsets", pa.binary()), ("words", pa.binary())])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: its id, the count of ids before it, its length, and its ids.

    ``ids`` are little-endian unsigned 32-bit integers, the end id last.  Only
    one total per shard is summed in order; chunks are decoded independently.
    """
    ship_package(spark)
    chunks = spark.read.schema(CHUNKS).parquet(path)
    totals = chunks.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    bases = totals.selectExpr(
        "shard", "coalesce(sum(n_ids) over (order by shard rows between unbounded preceding "
                 "and 1 preceding), 0) as base")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, size, names, lengths, offsets, words = (c[row].as_py() for c in batch.columns)
                ids = simple8b.decode(np.frombuffer(words, np.uint64),
                                      np.frombuffer(offsets, np.uint32), size).astype("<u4")
                ends = np.cumsum(lengths)
                begins = ends - lengths
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.int64()), pa.array(start + begins), pa.array(lengths, pa.int64()),
                     pa.array([ids[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    # One row per shard, so never more than the tasks that wrote them.
    return (chunks.join(F.broadcast(bases), "shard")
            .select((F.col("base") + F.col("position")).alias("start"), "n_ids", "doc_ids", "lengths",
                    "offsets", "words")
            .mapInArrow(run, DOCUMENTS))
