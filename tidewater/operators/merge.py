"""Keyed merges of change sets into current-state tables.

No table format with row-level updates is assumed, so a merge is a pure
DataFrame: untouched target rows (an anti join against the changed keys)
united with the changed rows.  Joins are written so the small side is the
change set; adaptive execution broadcasts it when its measured size allows and
falls back to a sort-merge join otherwise.

Stored current-state tables carry four hidden columns: the version (event time
and tie-break order) of the event that wrote each row, its operation, and a
delete marker.  Deleted keys stay as markers, so a late or replayed event older
than the stored version can never bring a row back or overwrite newer data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tidewater.operators.changes import ROW_KEY, newest_per_key
from tidewater.operators.envelope import payload_text

VERSION_TIME = "_version_time"
VERSION_ORDER = "_version_order"
VERSION_OPERATION = "_version_operation"
DELETED = "_deleted"
REPLACED = "_replaced"
HIDDEN_COLUMNS = (VERSION_TIME, VERSION_ORDER, VERSION_OPERATION, DELETED)


def with_versions(table: DataFrame) -> DataFrame:
    """A plain table as a versioned one: every row live, no known version."""
    missing = {
        VERSION_TIME: F.lit(None).cast("timestamp"),
        VERSION_ORDER: F.lit(None).cast("string"),
        VERSION_OPERATION: F.lit(None).cast("string"),
        DELETED: F.lit(False),
    }
    return table.withColumns({c: v for c, v in missing.items() if c not in table.columns})


def live_rows(table: DataFrame) -> DataFrame:
    """Rows readers see: no delete markers, no hidden columns."""
    if DELETED not in table.columns:
        return table
    return table.where(~F.col(DELETED)).drop(*HIDDEN_COLUMNS)


def winners_as_rows(winners: DataFrame, schema: StructType, key_column: str, *more: str) -> DataFrame:
    """Each winning event as a row of the declared schema plus version columns.

    The key column is taken from the event's key text, so a key sent with the
    wrong JSON type still lands on its row.  An event whose key text doesn't fit
    the column gives no row.  Columns named in ``more`` are kept.
    """
    key_type = schema[key_column].dataType if key_column in schema.fieldNames() else None
    parsed = winners.select(
        "key",
        F.col("event_time").alias(VERSION_TIME),
        F.col("event_order").alias(VERSION_ORDER),
        F.col("operation").alias(VERSION_OPERATION),
        (F.col("operation") == "delete").alias(DELETED),
        F.from_json(payload_text("doc"), schema).alias("_row"), *more)
    rows = parsed.select("key", *HIDDEN_COLUMNS, *more, "_row.*")
    if key_type is not None:
        rows = (rows.withColumn(key_column, F.col("key").try_cast(key_type))
                .where(F.col(key_column).isNotNull()))
    return rows.select(*schema.fieldNames(), *HIDDEN_COLUMNS, "key", *more)


def rows_to_replace(target: DataFrame, winners: DataFrame, schema: StructType, key_column: str) -> DataFrame:
    """The rows that one newest event per key writes to a stored table, and nothing of other keys.

    An event older than the stored version writes nothing.  Of the table only
    keys, versions and delete markers are read.  ``_replaced`` counts the live
    rows that the key had.
    """
    stored = (target.select(F.col(key_column).cast("string").alias("key"), DELETED,
                            F.struct(F.col(VERSION_TIME).alias("event_time"),
                                     F.col(VERSION_ORDER).alias("event_order")).alias("_stored"))
              .join(winners.select("key"), "key", "left_semi").groupBy("key")
              .agg(F.max("_stored").alias("_stored"), F.count_if(~F.col(DELETED)).alias(REPLACED)))
    stale = F.col("_stored.event_time").isNotNull() & (F.col("_stored") >= F.struct("event_time", "event_order"))
    newer = (winners.join(stored, "key", "left").where(~F.coalesce(stale, F.lit(False)))
             .withColumn(REPLACED, F.coalesce(REPLACED, F.lit(0))))
    return winners_as_rows(newer, schema, key_column, REPLACED).drop("key")


def merge_versioned(target: DataFrame, winners: DataFrame, schema: StructType,
                    key_column: str) -> DataFrame:
    """Apply one newest event per key to a table, newest version winning.

    ``winners`` has one row per key (see ``newest_per_key``).  When the target
    stores versions, an event applies only if it is newer than the stored one;
    a plain table (a snapshot) has none, so every winner applies and the
    version join is skipped.  Deletes leave a marker.  Returns the new
    versioned table (hidden columns included).
    """
    stores_versions = VERSION_ORDER in target.columns
    target = with_versions(target)
    target_key = F.col(key_column).cast("string")
    if stores_versions:
        stored = target.select(target_key.alias("_tkey"),
                               F.struct(F.col(VERSION_TIME), F.col(VERSION_ORDER)).alias("_tver"))
        w_version = F.struct(F.col("event_time"), F.col("event_order"))
        # Winners that do not beat the stored version (a subset of the change set).
        stale = (winners.join(stored, winners["key"] == stored["_tkey"], "inner")
                 .where(F.col(f"_tver.{VERSION_TIME}").isNotNull() & (F.col("_tver") >= w_version))
                 .select("key"))
        applied = winners.join(stale, "key", "left_anti")
    else:
        applied = winners
    new_rows = winners_as_rows(applied, schema, key_column)
    untouched = (target.join(applied.select(F.col("key").alias("_akey")),
                             target_key == F.col("_akey"), "left_anti"))
    return (untouched.unionByName(new_rows.drop("key"), allowMissingColumns=True)
            .select(*target.columns, *[c for c in new_rows.columns
                                       if c not in target.columns and c != "key"]))


def merge_changes(target: DataFrame, keyed: DataFrame, schema: StructType,
                  key_column: str) -> DataFrame:
    """Apply load, insert, update and delete by key; the newest change per key wins.

    A newest delete removes the key (nothing happens if it is absent); any other
    operation replaces the whole row with the payload (absent columns null) or
    adds it.  Keys without changes keep their rows.  Returns live rows only.
    """
    winners = newest_per_key(keyed)
    merged = merge_versioned(target, winners, schema, key_column)
    return live_rows(merged)


def bootstrap_table(keyed: DataFrame, schema: StructType, key_column: str) -> DataFrame:
    """A first table from a change batch: merge against an empty target."""
    spark = keyed.sparkSession
    empty = spark.createDataFrame([], schema)
    return merge_changes(empty, keyed, schema, key_column).select(*schema.fieldNames())


def merge_per_operation(target: DataFrame, keyed: DataFrame, schema: StructType,
                        key_column: str) -> DataFrame:
    """Merge at per-operation grain with insert-if-absent and delete-inserts rules.

    One event per key and operation is kept; the newest of those that have an
    effect decides.  An insert on an existing key is ignored, a delete of an absent key inserts the
    deleted row, and load and update upsert.  This reproduces tables that were
    built with those rules; ``merge_changes`` is the data-preserving default.
    """
    per_op = newest_per_key(keyed, (*ROW_KEY, "operation"))
    target_key = F.col(key_column).cast("string")
    existing = target.select(target_key.alias("key")).distinct()
    # An insert on an existing key has no effect, so it must not hide an older update.
    inserts = per_op.where("operation = 'insert'").join(existing, "key", "left_anti")
    winners = newest_per_key(per_op.where("operation != 'insert'").unionByName(inserts))
    exists = winners.join(existing.withColumn("_exists", F.lit(True)), "key", "left")
    is_present = F.coalesce(F.col("_exists"), F.lit(False))
    op = F.col("operation")
    removes = exists.where((op == "delete") & is_present).select("key")
    upserts = exists.where(
        ((op.isin("load", "update")) | ((op == "insert") & ~is_present)
         | ((op == "delete") & ~is_present)))
    rows = winners_as_rows(upserts.drop("_exists"), schema, key_column)
    touched = removes.unionByName(upserts.select("key"))
    untouched = target.join(touched.select(F.col("key").alias("_k")),
                            target_key == F.col("_k"), "left_anti")
    return untouched.unionByName(rows.select(*schema.fieldNames()), allowMissingColumns=True)


def merge_evolving(target: DataFrame, keyed: DataFrame, change_schema: StructType,
                   key_column: str) -> DataFrame:
    """Merge changes whose columns differ from the target's.

    Output columns are the target's plus new change columns.  A column in both
    keeps the target's type; new columns are strings.  A replaced row takes the
    change's values for change columns and keeps its old values for target-only
    columns; new rows have null there; untouched rows have null new columns.
    """
    target_types = {f.name: f.dataType for f in target.schema.fields}
    fields = []
    for f in change_schema.fields:
        fields.append(f.__class__(f.name, target_types.get(f.name, StringType()), True))
    parse_schema = StructType(fields)
    change_cols = parse_schema.fieldNames()
    target_only = [c for c in target.columns if c not in change_cols]
    new_cols = [c for c in change_cols if c not in target_types]

    winners = newest_per_key(keyed)
    rows = winners_as_rows(winners, parse_schema, key_column)
    upserts = rows.where(~F.col(DELETED))
    target_key = F.col(key_column).cast("string")
    keyed_target = target.withColumn("_tkey", target_key)
    kept = (keyed_target.select("_tkey", *target_only)
            .join(upserts.select(F.col("key").alias("_tkey")), "_tkey", "left_semi"))
    replaced = (upserts.join(kept, upserts["key"] == kept["_tkey"], "left")
                .drop("_tkey"))
    untouched = keyed_target.join(winners.select(F.col("key").alias("_tkey")), "_tkey", "left_anti")
    out_cols = list(target.columns) + new_cols
    untouched = untouched.select(
        *target.columns, *[F.lit(None).cast("string").alias(c) for c in new_cols])
    return untouched.unionByName(replaced.select(*out_cols)).select(*out_cols)


def delete_by_keys(target: DataFrame, doomed: DataFrame, key_column: str,
                   doomed_column: str = "key") -> DataFrame:
    """Target rows whose key is not among the doomed keys; null keys match nothing."""
    doomed_keys = doomed.select(F.col(doomed_column).cast("string").alias("_doomed")).where(
        F.col("_doomed").isNotNull())
    return target.join(doomed_keys, F.col(key_column).cast("string") == F.col("_doomed"),
                       "left_anti")
