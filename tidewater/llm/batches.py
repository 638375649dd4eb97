"""Apply a Python function to a text column, one bounded slice of rows at a time."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

import tidewater

SLICE_ROWS = 256
_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Let executors import this package where it is not installed (once per application).

    Workers import the modules by name, so tables and caches built by one task
    serve the next ones of the same worker.
    """
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    package = os.path.dirname(os.path.abspath(tidewater.__file__))
    folder = os.path.realpath(tempfile.mkdtemp(prefix="tidewater-package-"))
    context.addPyFile(shutil.make_archive(
        os.path.join(folder, "tidewater"), "zip", os.path.dirname(package), "tidewater"))
    _shipped.add(context.applicationId)


def append_columns(frame: DataFrame, column: str, fields: str,
                   build: Callable[[], Callable[[list[str]], dict[str, list]]]) -> DataFrame:
    """Append columns computed from a text column; a column of the same name is replaced.

    ``build`` runs once per task and returns the function that maps a list of
    texts (null as empty text) to one list of values per new column.
    """
    ship_package(frame.sparkSession)
    added = T.StructType.fromDDL(fields)
    kept = [f for f in frame.schema.fields if f.name not in added.names]
    schema = T.StructType(kept + added.fields)
    types = [to_arrow_type(f.dataType) for f in added.fields]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = build()
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                values = compute([text or "" for text in part.column(column).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column(name) for name in names]
                    + [pa.array(values[name], kind) for name, kind in zip(added.names, types)],
                    names=schema.names)

    return frame.mapInArrow(run, schema)


def filter_rows(frame: DataFrame, column: str, build: Callable[[], Callable[[list[str]], list[bool]]]) -> DataFrame:
    """Keep the rows whose text a function accepts; columns and their order stay as they are."""
    ship_package(frame.sparkSession)
    place = frame.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accept = build()
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                kept = accept([text or "" for text in part.column(place).to_pylist()])
                yield part.filter(pa.array(kept, pa.bool_()))

    return frame.mapInArrow(run, frame.schema)
