"""Current state: snapshots plus a change batch, newest event per key winning.

The batch is reduced to one winning event per (local table, key) in a single
aggregation; that small set is checkpointed once (cutting lineage, so a lost
executor recomputes from the checkpoint and not from the raw feed) and then
merged into each local table.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.operators.changes import keyed_changes, newest_per_key
from tidewater.operators.envelope import decode
from tidewater.operators.merge import (
    DELETED,
    VERSION_OPERATION,
    VERSION_TIME,
    live_rows,
    merge_versioned,
)
from tidewater.operators.payload import apply_casts
from tidewater.session import cut_lineage, document_parts
from tidewater.sources.registry import SourceEntry, SourceRegistry


def conform(frame: DataFrame, schema: StructType) -> DataFrame:
    """A table in the declared column order and types; missing columns are null."""
    cols = []
    for f in schema.fields:
        if f.name in frame.columns:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    hidden = [c for c in frame.columns if c.startswith("_") and c not in schema.fieldNames()]
    return frame.select(*cols, *hidden)


def empty_table(spark, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def batch_winners(keyed: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Newest event per (local_table, key) of a batch, optionally checkpointed."""
    with document_parts(keyed):
        winners = newest_per_key(keyed)
        return cut_lineage(winners) if checkpoint else winners


def merge_table(entry: SourceEntry, target: DataFrame | None, winners: DataFrame,
                columns: list[str] | None = None) -> DataFrame:
    """One local table after the batch, versioned (hidden columns kept).

    ``columns`` limits the table to the columns a caller reads (the key is
    always kept), so payloads are parsed only for those fields.
    """
    spark = winners.sparkSession
    schema = entry.schema
    if columns is not None:
        wanted = set(columns) | {entry.key_column}
        schema = StructType([f for f in schema.fields if f.name in wanted])
    base = conform(target, schema) if target is not None else empty_table(spark, schema)
    mine = winners.where(entry.owns())
    merged = merge_versioned(base, mine, schema, entry.key_column)
    return apply_casts(merged, entry.casts)


def current_state(records: DataFrame, registry: SourceRegistry,
                  snapshots: dict[str, DataFrame], checkpoint: bool = True,
                  tables: list[str] | dict[str, list[str]] | None = None) -> dict[str, DataFrame]:
    """Versioned state of the registered local tables after the batch.

    ``tables`` selects local tables (all when None); as a mapping it also
    names the columns needed from each.
    """
    keyed = keyed_changes(decode(records), registry)
    if tables is not None:
        keyed = keyed.where(reduce(or_, [registry.entry(t).owns() for t in tables], F.lit(False)))
    winners = batch_winners(keyed, checkpoint)
    columns = tables if isinstance(tables, dict) else {}
    names = list(tables) if tables is not None else [registry.name_of(e) for e in registry.local_tables()]
    return {name: merge_table(registry.entry(name), registry.of_table(registry.entry(name), snapshots), winners,
                              columns.get(name)) for name in names}


def live_keys(local_table: str, entry: SourceEntry, versioned: DataFrame, *more: str) -> DataFrame:
    """(local_table, key, version_time, operation) of each live row, and ``more`` of its columns."""
    return (versioned.where(~F.col(DELETED)).select(
        F.lit(local_table).alias("local_table"),
        F.col(entry.key_column).cast("string").alias("key"),
        F.col(VERSION_TIME).alias("version_time"),
        F.col(VERSION_OPERATION).alias("operation"), *more))


def state_summary(registry: SourceRegistry, state: dict[str, DataFrame]) -> DataFrame:
    """Union of live keys over all local tables."""
    frames = [live_keys(t, registry.entry(t), df) for t, df in state.items()]
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result


def live_state(state: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {t: live_rows(df) for t, df in state.items()}
