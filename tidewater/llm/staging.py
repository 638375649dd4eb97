"""Tables written between steps, and rows picked by what those tables decided."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import run_dir

ROW_ID, ROW_HASH = "__row_id", "__row_hash"


def stage(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a frame to the cluster's shared folder and read it back.

    It is computed once, and a lost executor restarts from its files.
    """
    path = run_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def row_key(doc_id: str, text: str) -> list:
    """Columns that tell rows apart: the id, and a hash of the text in case ids repeat."""
    return [F.col(doc_id).alias(ROW_ID), F.xxhash64(F.col(text)).alias(ROW_HASH)]


def pick_rows(docs: DataFrame, keys: DataFrame, doc_id: str, text: str) -> DataFrame:
    """The rows whose key (see :func:`row_key`) is listed, one row for each key.

    ``keys`` also counts the ``copies`` of its row.  Only rows that occur more
    than once are compared with each other.
    """
    def matching(wanted: DataFrame) -> DataFrame:
        keyed = docs.select("*", *row_key(doc_id, text))
        on = keyed[ROW_ID].eqNullSafe(wanted[ROW_ID]) & (keyed[ROW_HASH] == wanted[ROW_HASH])
        return keyed.join(wanted, on, "left_semi")

    once = matching(keys.where("copies = 1")).drop(ROW_ID, ROW_HASH)
    repeated = keys.where("copies > 1")
    if repeated.isEmpty():
        return once
    return once.union(matching(repeated).dropDuplicates([ROW_ID, ROW_HASH]).drop(ROW_ID, ROW_HASH))
