"""Sources registered while the feed runs: the stored registry that ingests read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.operators.envelope import OPERATIONS
from tidewater.operators.payload import infer_payload_schema
from tidewater.plans.storage import TableStore
from tidewater.sources.registry import SourceEntry, SourceRegistry

REGISTRY = "source_registry"


def events_of_table(decoded: DataFrame, table: str) -> DataFrame:
    """Changes of an upstream table in any upstream schema; case does not count."""
    return decoded.where((F.col("record_type") == "data") & F.col("operation").isin(*OPERATIONS)
                         & (F.lower("table_name") == table.lower()))


def payload_columns(events: DataFrame, key_column: str) -> StructType:
    """All fields found in any payload: the key, then whole numbers, then text."""
    return StructType(sorted(infer_payload_schema(events).fields, key=lambda f: (
        f.name != key_column, f.dataType.typeName() != "long", f.name)))


def stored_registry(store: TableStore, casts: dict[str, dict[str, str]] | None = None) -> SourceRegistry:
    """The registry as last stored, with every source registered since the feed began."""
    return SourceRegistry.from_frame(store.read(REGISTRY), casts)


def onboard_source(store: TableStore, registry: DataFrame, upstream_schemas: DataFrame, table: str,
                   local_schema: str, key_column: str, schema: StructType) -> SourceEntry | None:
    """Register an upstream table, once for each upstream schema that sends it.

    ``registry`` holds the sources known before; a registry that the store
    already has goes before it.  Registering a source again replaces its entry.
    Returns the table's entry, or None where no schema sends it.
    """
    spark = registry.sparkSession
    names = [r[0] for r in upstream_schemas.select(F.lower("schema_name").alias("s")).dropna().distinct().collect()]
    if not names:
        return None
    known = store.read(REGISTRY) if store.exists(REGISTRY) else registry
    local = table.lower()
    added = spark.createDataFrame(
        [(f"{name}.{local}", name, table, local_schema, local, key_column, schema.json()) for name in sorted(names)],
        "source_name string, upstream_schema string, upstream_table string, local_schema string, "
        "local_table string, key_column string, schema_json string")
    others = known.join(added.select(F.col("source_name").alias("_again")),
                        F.lower("source_name") == F.col("_again"), "left_anti")
    store.replace(REGISTRY, others.select(*added.columns).unionByName(added))
    return stored_registry(store).entry(f"{local_schema}.{local}")
