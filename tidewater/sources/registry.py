"""The source registry: upstream ``schema.table`` to local table and key.

The registry is configuration (one row per upstream name), so it is read to
the driver once, and joined to events.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class SourceEntry:
    source_name: str
    upstream_schema: str
    upstream_table: str
    local_schema: str
    local_table: str
    key_column: str
    schema: StructType
    casts: dict = field(default_factory=dict, hash=False)

    @property
    def qualified_local(self) -> str:
        return f"{self.local_schema}.{self.local_table}"

    def owns(self) -> Column:
        """Whether a resolved event belongs to this local table."""
        return (F.col("local_schema") == self.local_schema) & (F.col("local_table") == self.local_table)


class SourceRegistry:
    """Entries by upstream name, with per-local-table schema, key and casts.

    Local tables are told apart by schema and name.  Wherever tables are named
    by a caller, ``schema.table`` names one exactly, and the bare name stands
    for the first registered table of that name.
    """

    def __init__(self, spark: SparkSession, entries: list[SourceEntry]):
        self.spark = spark
        self.entries = entries
        self._by_local: dict[str, SourceEntry] = {}
        for entry in entries:
            self._by_local.setdefault(entry.qualified_local, entry)

    @classmethod
    def from_frame(cls, frame: DataFrame, casts: dict[str, dict[str, str]] | None = None
                   ) -> "SourceRegistry":
        """Read registry rows; ``casts`` maps a local table to {column: type}."""
        rows = frame.collect()
        casts = casts or {}
        entries = [
            SourceEntry(
                source_name=r["source_name"].lower(),
                upstream_schema=r["upstream_schema"],
                upstream_table=r["upstream_table"],
                local_schema=r["local_schema"],
                local_table=r["local_table"],
                key_column=r["key_column"],
                schema=StructType.fromJson(json.loads(r["schema_json"])),
            )
            for r in rows
        ]
        named = cls(frame.sparkSession, entries)
        return cls(frame.sparkSession, [replace(e, casts=dict(named.of_table(e, casts, {}))) for e in entries])

    def local_tables(self) -> list[SourceEntry]:
        """One entry per distinct local table, in registry order."""
        return list(self._by_local.values())

    def entry(self, local_table: str) -> SourceEntry:
        """The entry of a local table, named ``schema.table`` or by its bare name."""
        if local_table in self._by_local:
            return self._by_local[local_table]
        return next(e for e in self._by_local.values() if e.local_table == local_table)

    def of_table(self, entry: SourceEntry, by_table: dict, default=None):
        """What a mapping by local table name holds for the entry's table."""
        if entry.qualified_local in by_table:
            return by_table[entry.qualified_local]
        return by_table.get(self.name_of(entry), default)

    def name_of(self, entry: SourceEntry) -> str:
        """The shortest name that :meth:`entry` finds the entry's table by."""
        first = self.entry(entry.local_table).qualified_local == entry.qualified_local
        return entry.local_table if first else entry.qualified_local

    def find_local(self, qualified: str) -> SourceEntry | None:
        """Entry for a local ``schema.table`` name, ignoring case."""
        qualified = qualified.lower()
        for entry in self._by_local.values():
            if entry.qualified_local.lower() == qualified:
                return entry
        return None

    def frame(self) -> DataFrame:
        """The registry as a frame."""
        rows = [(e.source_name, e.local_schema, e.local_table, e.key_column) for e in self.entries]
        schema = "source_name string, local_schema string, local_table string, key_column string"
        return self.spark.createDataFrame(rows, schema)

    def key_text(self, document: Column, key_column: Column) -> Column:
        """Text of the row's key value inside a change document (a variant)."""
        expr = None
        for key in sorted({e.key_column for e in self.entries}):
            value = F.try_variant_get(document, f"$.data['{key}']", "string")
            expr = F.when(key_column == key, value) if expr is None else expr.when(key_column == key, value)
        return expr if expr is not None else F.lit(None).cast("string")


def upstream_name(schema_name: Column | str, table_name: Column | str) -> Column:
    """Lower-case ``schema.table`` used to look an event up in the registry."""
    schema_name = F.col(schema_name) if isinstance(schema_name, str) else schema_name
    table_name = F.col(table_name) if isinstance(table_name, str) else table_name
    return F.lower(F.concat(schema_name, F.lit("."), table_name))


def resolve_sources(events: DataFrame, registry: SourceRegistry) -> DataFrame:
    """Add local_schema, local_table and key_column; null when unregistered.

    A left join to the registry on the lower-cased upstream name, so
    several upstream aliases can feed one local table and nothing is dropped.
    The registry is broadcast: a shuffle would gather the documents of each
    upstream table in one task.
    """
    reg = F.broadcast(registry.frame().withColumnRenamed("source_name", "_source_name"))
    return (events
            .withColumn("_upstream", upstream_name("schema_name", "table_name"))
            .join(reg, F.col("_upstream") == F.col("_source_name"), "left")
            .drop("_upstream", "_source_name"))
