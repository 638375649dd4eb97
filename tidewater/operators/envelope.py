"""Change documents: decode the envelope once, then read fields from it.

A document is ``{"data": {...row...}, "metadata": {...}}``.  The text is parsed
once into a variant; every metadata field and the payload are read from that
variant, so a record is never parsed twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPERATIONS = ("load", "insert", "update", "delete")

ENVELOPE_COLUMNS = [
    "partition_key", "sequence_number", "approximate_arrival_timestamp", "payload",
    "event_time", "record_type", "operation", "key_type", "schema_name", "table_name",
    "transaction_id",
]


def _meta(doc: Column, name: str) -> Column:
    return F.try_variant_get(doc, f"$.metadata['{name}']", "string")


def document_of(text: Column | str) -> Column:
    """The parsed document when ``text`` is one JSON object, else null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(r"^\s*\{"), F.try_parse_json(text))


def decode(frame: DataFrame, data_col: str = "data") -> DataFrame:
    """Add the parsed document (``doc``) and its metadata fields to each row.

    One row out per row in.  Rows whose data is not a JSON object get null
    for every added column.
    """
    doc = F.col("doc")
    return (frame.withColumn("doc", document_of(data_col))
            .withColumns({
                "event_time": F.try_to_timestamp(_meta(doc, "timestamp")),
                "record_type": _meta(doc, "record-type"),
                "operation": _meta(doc, "operation"),
                "key_type": _meta(doc, "partition-key-type"),
                "schema_name": _meta(doc, "schema-name"),
                "table_name": _meta(doc, "table-name"),
                "transaction_id": _meta(doc, "transaction-id"),
            }))


def payload_text(doc: Column | str = "doc") -> Column:
    """The document's data member as JSON text (keys sorted; compare by value)."""
    doc = F.col(doc) if isinstance(doc, str) else doc
    return F.to_json(F.try_variant_get(doc, "$.data", "variant"))


def decode_envelope(records: DataFrame) -> DataFrame:
    """Metadata fields and payload of each transport record, one row per record."""
    decoded = decode(records).withColumn("payload", payload_text())
    return decoded.select(*ENVELOPE_COLUMNS)


def select_changes(decoded: DataFrame, schema: str, table: str) -> DataFrame:
    """Data events of one upstream table (exact, case-sensitive) with a change operation."""
    return decoded.where(
        (F.col("record_type") == "data")
        & (F.col("schema_name") == schema)
        & (F.col("table_name") == table)
        & F.col("operation").isin(*OPERATIONS))


def encode_envelope(decoded: DataFrame) -> DataFrame:
    """Outbound records for republishing: ``schema.table`` key and the document.

    Undecodable records give no row; control records keep their key and have
    null data.
    """
    return (decoded.where(F.col("doc").isNotNull())
            .select(
                "sequence_number",
                F.concat(F.col("schema_name"), F.lit("."), F.col("table_name")).alias("partition_key"),
                F.when(F.col("record_type") == "control", F.lit(None).cast("string"))
                 .otherwise(F.to_json(F.col("doc"))).alias("data")))


def reject_reason(data: Column | str = "data") -> Column:
    """Why a transport payload is not a change document, or null when it is."""
    data = F.col(data) if isinstance(data, str) else data
    parsed = F.try_parse_json(data)
    metadata = F.try_variant_get(parsed, "$.metadata", "map<string, variant>")
    return (F.when(data.isNull(), "null")
            .when(F.trim(data) == "", "empty")
            .when(parsed.isNull(), "not_json")
            .when(~data.rlike(r"^\s*\{"), "not_object")
            .when(metadata.isNull(), "no_metadata"))


def reject_undecodable(records: DataFrame) -> DataFrame:
    """Transport records whose payload is not a change document, with the reason."""
    return (records.withColumn("reason", reject_reason("data"))
            .where(F.col("reason").isNotNull())
            .select("sequence_number", "partition_key", "data", "reason"))
