"""Payload checks against declared schemas: invalid events and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, ShortType

from tidewater.operators.changes import dealt_by_event
from tidewater.sources.registry import SourceRegistry

EVENT = ["local_schema", "local_table", "sequence_number", "event_order"]
_INTEGER_VARIANTS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _field(doc, name: str):
    return F.try_variant_get(doc, f"$.data['{name}']", "variant")


def invalid_changes(keyed: DataFrame, registry: SourceRegistry) -> DataFrame:
    """Events that cannot be applied: a null key, or long columns with non-integer values.

    ``keyed`` must keep null keys.  All checks of all tables run in one pass as
    an array of conditional problem labels.  Replays count once: they are
    dropped among the problems found, so no document is shuffled.
    """
    doc = F.col("doc")
    problems = [F.when(F.col("key").isNull(), F.lit("null_key"))]
    for entry in registry.local_tables():
        mine = entry.owns()
        for f in entry.schema.fields:
            if not isinstance(f.dataType, (LongType, IntegerType, ShortType)):
                continue
            value = _field(doc, f.name)
            present = value.isNotNull() & ~F.is_variant_null(value)
            not_integer = ~F.schema_of_variant(value).isin(*_INTEGER_VARIANTS)
            problems.append(F.when(mine & present & not_integer, F.lit(f"mistyped:{f.name}")))
    found = F.filter(F.array(*problems), lambda p: p.isNotNull())
    return (keyed.select(*EVENT, F.explode(found).alias("problem")).dropDuplicates()
            .select("sequence_number", "local_table", "problem"))


def undeclared_payload_fields(keyed: DataFrame, registry: SourceRegistry) -> DataFrame:
    """Per local table: payload fields the schema lacks, and declared columns never sent.

    Field counts come from one aggregation over the events; the declared
    columns are configuration and joined as a broadcast.
    """
    spark = keyed.sparkSession
    fields = F.map_keys(F.try_variant_get(F.col("doc"), "$.data", "map<string, variant>"))
    events = dealt_by_event(keyed.select(*EVENT, fields.alias("fields"))).dropDuplicates(EVENT)
    sent = (events.select("local_schema", "local_table", F.explode("fields").alias("field"))
            .groupBy("local_schema", "local_table", "field").agg(F.count(F.lit(1)).alias("events")))
    declared_rows = [(e.local_schema, e.local_table, f.name) for e in registry.local_tables() for f in e.schema.fields]
    declared = F.broadcast(spark.createDataFrame(declared_rows, "local_schema string, local_table string, field string")
                           .withColumn("_declared", F.lit(True)))
    joined = sent.join(declared, ["local_schema", "local_table", "field"], "full_outer")
    kind = (F.when(F.col("_declared").isNull(), "undeclared")
            .when(F.col("events").isNull(), "never_sent"))
    return (joined.select("local_table", "field", kind.alias("kind"),
                          F.coalesce(F.col("events"), F.lit(0)).cast("long").alias("events"))
            .where(F.col("kind").isNotNull()))
