"""Landed change files: back-to-back JSON documents split into records.

``spark.read.json`` keeps only the first of several concatenated objects, so
each file is split with a real JSON decoder inside an Arrow-batched task.
Parallelism is per file; one file must fit in a task's memory, and a task holds
no more than one at a time as text.  A ``}{`` inside a string is text, not a
boundary, because the decoder tracks string state.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain, islice

import pyarrow as pa
from tidewater.session import ship_by_value
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHANGE_FILE_RECORD = (
    "path string, position int, partition_key string, arrival timestamp, "
    "data string, error string"
)

_ARROW_SCHEMA = pa.schema([
    ("path", pa.string()), ("position", pa.int32()), ("partition_key", pa.string()),
    ("arrival", pa.timestamp("us", tz="UTC")), ("data", pa.string()), ("error", pa.string()),
])

# Records are handed on whenever their text has this many characters.
BATCH_CHARACTERS = 4 << 20

_WHITESPACE = " \t\r\n﻿"


def _partition_key(document) -> str | None:
    if not isinstance(document, dict):
        return None
    metadata = document.get("metadata")
    if not isinstance(metadata, dict):
        return None
    schema, table = metadata.get("schema-name"), metadata.get("table-name")
    if schema is None or table is None:
        return None
    return f"{schema}.{table}"


def split_documents(text: str) -> Iterator[tuple[str | None, str | None, str | None]]:
    """Yield (partition_key, document text, error) for each JSON value in ``text``.

    Values may follow each other with or without white space; a single
    top-level array yields its elements, also when its end is cut off.
    Undecodable trailing text yields one row with the text as the error.
    """
    values = _decode_values(text, 0, "")
    ahead = list(islice(values, 2))
    value, raw = ahead[0] if len(ahead) == 1 else (None, None)
    if raw is None and value is not None and value.startswith("["):
        elements = _decode_values(value, 1, ",")
    elif isinstance(value, list):
        elements = ((element, "") for element in value)
    else:
        elements = ()
        for value, raw in chain(ahead, values):
            yield (None, None, value) if raw is None else (_partition_key(value), raw, None)
    for value, raw in elements:
        yield ((None, None, value) if raw is None
               else (_partition_key(value), json.dumps(value, ensure_ascii=False), None))


def _decode_values(text: str, start: int, between: str) -> Iterator[tuple[object, str | None]]:
    """Each JSON value from ``start`` on with its text; undecodable rest comes last, without one."""
    decoder = json.JSONDecoder()
    while True:
        while start < len(text) and text[start] in _WHITESPACE + between:
            start += 1
        if start == len(text):
            return
        try:
            value, end = decoder.raw_decode(text, start)
        except ValueError:
            yield text[start:], None
            return
        yield value, text[start:end]
        start = end


def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of the files (path, arrival, content) of each batch, in batches of limited size."""
    for batch in batches:
        rows, size = [], 0
        for file in range(batch.num_rows):
            path, arrival, content = (column[file].as_py() for column in batch.columns)
            text = (content or b"").decode("utf-8", errors="replace")
            for position, (key, data, error) in enumerate(split_documents(text)):
                rows.append((path, position, key, arrival, data, error))
                size += len(data or error or "")
                if size >= BATCH_CHARACTERS:
                    yield _as_batch(rows)
                    rows, size = [], 0
        if rows:
            yield _as_batch(rows)


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(values, field.type) for values, field in zip(zip(*rows), _ARROW_SCHEMA)], schema=_ARROW_SCHEMA)


def read_change_files(files: DataFrame) -> DataFrame:
    """One row per document in each file: path, position, partition_key, arrival, data, error.

    ``files`` has ``path``, ``content`` (binary) and ``modification_time`` (or
    ``modificationTime`` as produced by the ``binaryFile`` source).
    """
    time_col = "modification_time" if "modification_time" in files.columns else "modificationTime"
    staged = files.select("path", F.col(time_col).alias("arrival"), "content")
    return staged.mapInArrow(split_files, CHANGE_FILE_RECORD)


def list_change_files(spark: SparkSession, location: str, pattern: str = "*") -> DataFrame:
    """Landed files under a folder, as the binaryFile source sees them."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
            .option("recursiveFileLookup", "true").load(location))


def union_batches(batches: list[DataFrame]) -> DataFrame:
    """Bag union of per-file record batches; duplicates across files stay."""
    if not batches:
        raise ValueError("no batches to unite")
    result = batches[0]
    for batch in batches[1:]:
        result = result.unionByName(batch, allowMissingColumns=True)
    return result


ship_by_value(__name__)
