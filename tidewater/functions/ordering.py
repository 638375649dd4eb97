"""Ordering keys for change events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sequence_order(sequence: Column | str) -> Column:
    """Sortable text for a stream position: compares numerically as a string.

    Positions are decimal strings too wide for a number type.  Of two without
    leading zeros the longer is the larger, so the count of digits comes first.
    """
    sequence = F.col(sequence) if isinstance(sequence, str) else sequence
    digits = F.regexp_replace(F.trim(sequence), "^0+(?=.)", "")
    return F.concat(F.lpad(F.length(digits).cast("string"), 10, "0"), digits)


def stream_order(sequence: Column | str) -> Column:
    """Tie-break key for stream records: by stream position."""
    return F.concat(F.lit("0"), sequence_order(sequence))


def file_order(path: Column | str, position: Column | str) -> Column:
    """Tie-break key for documents from landed files: by path, then position.

    Stream records sort before file documents with the same event time.
    """
    path = F.col(path) if isinstance(path, str) else path
    position = F.col(position) if isinstance(position, str) else position
    return F.concat(F.lit("1"), path, F.lit("\u0000"), F.lpad(position.cast("string"), 12, "0"))
