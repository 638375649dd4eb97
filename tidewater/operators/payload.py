"""Payloads: flatten change documents into typed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StringType, StructField, StructType

from tidewater.operators.envelope import payload_text

# Variant types that hold a JSON integer within the long range.
_INTEGER_VARIANTS = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# Text that a timestamp cast reads, as UTC.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}([.]\d{0,9})?Z?$"


def parse_payload(changes: DataFrame, schema: StructType, *,
                  doc_col: str = "doc", keep: tuple[str, ...] = ()) -> DataFrame:
    """Flatten each payload into the declared columns beside _operation and _timestamp.

    Fields match by exact name; absent fields and values of the wrong type are
    null, and undeclared fields are dropped.
    """
    parsed = F.from_json(payload_text(doc_col), schema)
    return changes.select(
        F.col("operation").alias("_operation"),
        F.col("event_time").alias("_timestamp"),
        *keep,
        parsed.alias("_row")).select("_operation", "_timestamp", *keep, "_row.*")


def payload_fields(changes: DataFrame, doc_col: str = "doc") -> DataFrame:
    """One row per (field, value) in each payload object."""
    fields = F.try_variant_get(F.col(doc_col), "$.data", "map<string, variant>")
    return changes.select(F.explode(fields).alias("field", "value"))


def infer_payload_schema(changes: DataFrame, doc_col: str = "doc") -> StructType:
    """Union of payload fields over all rows, sorted by name.

    A field is a long when every non-null value is a JSON integer, otherwise a
    string holding the value's text.  Only the field list reaches the driver.
    """
    fields = payload_fields(changes, doc_col)
    kind = F.schema_of_variant(F.col("value"))
    non_null = ~F.is_variant_null(F.col("value"))
    summary = (fields.groupBy("field")
               .agg(F.bool_and(~non_null | kind.isin(*_INTEGER_VARIANTS)).alias("integral"))
               .orderBy("field")
               .collect())
    return StructType([
        StructField(r["field"], LongType() if r["integral"] else StringType(), True)
        for r in summary])


def infer_payload(changes: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Flatten payloads that have no declared schema, inferring it from all rows."""
    return parse_payload(changes, infer_payload_schema(changes, doc_col), doc_col=doc_col)


def _cast(column: Column, target: str) -> Column:
    target = target.lower()
    if target == "date":
        return F.try_to_date(F.substring(column.cast("string"), 1, 10), "yyyy-MM-dd")
    if target == "timestamp":
        text = column.cast("string")
        return F.when(text.rlike(TIMESTAMP_TEXT), F.try_to_timestamp(text))
    return column.try_cast(target)


def apply_casts(frame: DataFrame, casts: dict[str, str | DataType]) -> DataFrame:
    """Cast named columns in place; other columns and the column order are kept.

    A value that cannot be cast becomes null and never fails the job.  Dates
    are read from the first ten characters; timestamps need a date and a time,
    and are UTC.
    """
    if not casts:
        return frame
    present = {c: t for c, t in casts.items() if c in frame.columns}
    return frame.withColumns({
        c: _cast(F.col(c), t if isinstance(t, str) else t.simpleString())
        for c, t in present.items()})


def cast_report(frame: DataFrame, casts: dict[str, str]) -> DataFrame:
    """What date and timestamp casts keep and lose: one row per cast column.

    ``unreadable`` counts the values that only the cast makes null.  A frame
    without rows gives zeros.
    """
    def summary(column: str, target: str) -> Column:
        value = _cast(F.col(column), target)
        return F.struct(
            F.lit(column).alias("column_name"), F.count(F.lit(1)).alias("live_rows"),
            F.count(value).alias("filled"),
            F.count_if(F.col(column).isNotNull() & value.isNull()).alias("unreadable"),
            F.min(value).cast("timestamp").alias("earliest"), F.max(value).cast("timestamp").alias("latest"))

    return frame.agg(F.array(*[summary(*item) for item in casts.items()]).alias("columns")).selectExpr(
        "inline(columns)")
