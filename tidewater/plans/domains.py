"""Domains: declaratively defined SQL tables with checks, quarantine and mapping.

A definition names its sources as ``schema.table``.  Sources are bound as
catalog views over table folders, so the SQL runs unchanged and Spark resolves
the names (``schema.table.column`` included).  Each stored domain table records
the source versions it was built from.  Updating it works out what changed
since then, so an update may be stopped and repeated, also by another process.
"""

from __future__ import annotations

import json
import logging
import re
from dataclasses import dataclass, field
from hashlib import sha256

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.merge import VERSION_ORDER
from tidewater.operators.quality import RULE_COLUMN, Rule, apply_mapping, tag_violations
from tidewater.plans.catalog import drop_view, register_view
from tidewater.plans.storage import SUCCESS, TableStore
from tidewater.session import cut_lineage, lenient_sql
from tidewater.sources.definitions import parse_definitions

# Names of domains and tables.
NAME_PATTERN = r"^[a-z0-9_]+$"

log = logging.getLogger(__name__)

# Beside a domain table's data: what that version was built from.
BUILT_FILE = "_built.json"

# Plan nodes that make each result row from one row of each input.
ROW_WISE_NODES = {"Project", "Filter", "SubqueryAlias", "View", "Join"}

# SQL whose result changes although its sources don't.
READS_CLOCK = re.compile(r"\b(current_\w+|curdate|now|localtimestamp|unix_timestamp)\b", re.IGNORECASE)

STATUS_SCHEMA = ("domain string, table_name string, status string, rows_written bigint, "
                 "rows_quarantined bigint")


def _missing(c) -> F.Column:
    return c.isNull() | (c == "")


def is_version(c) -> F.Column:
    """One to four numbers parted by dots; ``*`` may stand for the last."""
    def is_number(part):
        return part.rlike("^[0-9]+$")

    parts = F.split(c, "[.]")
    last = F.element_at(parts, -1)
    leading = F.slice(parts, F.lit(1), F.size(parts) - 1)
    return (F.size(parts) <= 4) & F.forall(leading, is_number) & (is_number(last) | (last == "*"))


def validate_definitions(files: DataFrame) -> DataFrame:
    """Every validation failure of every definition file as (location, table, rule)."""
    d = parse_definitions(files)
    df = F.col("definition")
    domain_rules = F.array(
        F.when(~F.col("parsed"), F.lit("unparseable")),
        F.when(F.col("parsed") & _missing(df["id"]), F.lit("missing_id")),
        F.when(F.col("parsed") & _missing(df["name"]), F.lit("missing_name")),
        F.when(F.col("parsed") & ~_missing(df["name"]) & ~df["name"].rlike(NAME_PATTERN),
               F.lit("bad_name")),
        F.when(F.col("parsed") & _missing(df["version"]), F.lit("missing_version")),
        F.when(F.col("parsed") & ~_missing(df["version"]) & ~is_version(df["version"]),
               F.lit("bad_version")),
        F.when(F.col("parsed") & (F.coalesce(F.size(df["tables"]), F.lit(0)) <= 0), F.lit("no_tables")),
    )
    domain_level = d.select(
        "location", F.lit(None).cast("string").alias("table"),
        F.explode(F.filter(domain_rules, lambda r: r.isNotNull())).alias("rule"))
    t = F.col("t")
    sources = t["transform"]["sources"]
    table_rules = F.array(
        F.when(_missing(t["name"]), F.lit("table_missing_name")),
        F.when(~_missing(t["name"]) & ~t["name"].rlike(NAME_PATTERN), F.lit("bad_name")),
        F.when(_missing(t["version"]), F.lit("table_missing_version")),
        F.when(~_missing(t["version"]) & ~is_version(t["version"]), F.lit("bad_version")),
        F.when(_missing(t["primaryKey"]), F.lit("table_missing_primaryKey")),
        F.when(t["transform"].isNull() | _missing(t["transform"]["viewText"]),
               F.lit("table_missing_transform")),
        F.when(F.coalesce(F.size(sources), F.lit(0)) <= 0, F.lit("table_missing_sources")),
    )
    table_level = (d.where(F.col("parsed"))
                   .select("location", F.explode("definition.tables").alias("t"))
                   .select("location", t["name"].alias("table"),
                           F.explode(F.filter(table_rules, lambda r: r.isNotNull())).alias("rule")))
    return domain_level.unionByName(table_level)


def valid_definitions(files: DataFrame) -> DataFrame:
    """Parsed definitions with no validation failure."""
    bad = validate_definitions(files).select("location").distinct()
    return parse_definitions(files).where(F.col("parsed")).join(bad, "location", "left_anti")


def build_catalog(files: DataFrame) -> DataFrame:
    """One active row per parseable definition, with its distinct lower-cased sources."""
    d = parse_definitions(files).where(F.col("parsed"))
    tables = F.coalesce(F.col("definition.tables"), F.array())
    all_sources = F.flatten(F.transform(
        tables, lambda t: F.coalesce(t["transform"]["sources"], F.array().cast("array<string>"))))
    sources = F.array_sort(F.array_distinct(F.transform(all_sources, lambda s: F.lower(s))))
    return d.select(
        "location", F.col("definition.name").alias("name"),
        F.col("definition.version").alias("version"), F.lit(True).alias("active"),
        sources.cast("array<string>").alias("sources"), F.col("content").alias("definition"))


def unparseable_files(files: DataFrame) -> DataFrame:
    return parse_definitions(files).where(~F.col("parsed")).select("location")


def find_domains(files: DataFrame, source: str) -> DataFrame:
    """(domain, version, table_name) of every valid definition's tables reading ``source``."""
    d = valid_definitions(files)
    t = F.col("t")
    reads = F.exists(F.coalesce(t["transform"]["sources"], F.array().cast("array<string>")),
                     lambda s: F.lower(s) == source.lower())
    return (d.select(F.col("definition.name").alias("domain"),
                     F.col("definition.version").alias("version"),
                     F.explode("definition.tables").alias("t"))
            .where(reads)
            .select("domain", "version", t["name"].alias("table_name")))


@dataclass(frozen=True)
class DomainTable:
    domain: str
    version: str
    name: str
    primary_key: str | None
    view_text: str
    sources: tuple[str, ...]
    rules: tuple[Rule, ...] = field(default_factory=tuple)
    mapping: str | None = None

    @property
    def store_name(self) -> str:
        return f"domain/{self.domain}/{self.name}"

    @property
    def quarantine_name(self) -> str:
        return f"quarantine/{self.domain}/{self.name}"

    @property
    def source_names(self) -> list[str]:
        """Distinct lower-cased sources."""
        return sorted({s.lower() for s in self.sources})

    @property
    def digest(self) -> str:
        """Changes whenever the table's rows could, for the same sources."""
        return sha256(repr((self.primary_key, self.view_text, self.source_names, self.rules,
                            self.mapping)).encode()).hexdigest()

    def reads(self, source: str) -> bool:
        return source.lower() in self.source_names


def domain_tables(files: DataFrame) -> list[DomainTable]:
    """Tables of all valid definitions, in file and definition order (driver-side config)."""
    rows = (valid_definitions(files).orderBy("location")
            .select("definition").collect())
    out = []
    for row in rows:
        d = row["definition"]
        for t in d["tables"] or []:
            rules = tuple(Rule(v["name"], v["check"], v["location"]) for v in (t["violations"] or [])
                          if v["check"])
            mapping = t["mapping"]["viewText"] if t["mapping"] else None
            out.append(DomainTable(d["name"], d["version"], t["name"], t["primaryKey"] or None,
                                   t["transform"]["viewText"], tuple(t["transform"]["sources"] or ()),
                                   rules, mapping))
    return out


# How often a row is added (above zero) or removed (below).
SIGN = "_sign"


def source_versions_in_use(store: TableStore) -> set[str]:
    """Folders of the source versions that the stored domain tables were built from.

    The next update of those tables compares them with the current versions.
    """
    folders = set()
    for domain in store.fs.list_dirs(store.table_path("domain")):
        for table in store.fs.list_dirs(store.table_path(f"domain/{domain}")):
            path = store.current_path(f"domain/{domain}/{table}")
            text = path and store.fs.read_text(f"{path}/{BUILT_FILE}")
            folders |= set(json.loads(text)["sources"].values()) if text else set()
    return folders


def is_row_wise(frame: DataFrame, sources: list[str]) -> bool:
    """Whether every result row comes from one row of each source, each read once.

    True for projections, filters and inner joins.  Then the rows that a change
    adds or removes are those that the changed source rows take part in.
    """
    read = []
    pending = [frame._jdf.queryExecution().analyzed()]
    while pending:
        node = pending.pop()
        kind = node.nodeName()
        if kind == "View" and node.desc().identifier().database().isDefined():
            name = node.desc().identifier()
            read.append(f"{name.database().get()}.{name.table()}".lower())
            continue
        if kind not in ROW_WISE_NODES or not node.deterministic() or node.subqueries().nonEmpty():
            return False
        if kind == "Join" and node.joinType().sql() not in ("INNER", "CROSS"):
            return False
        pending += [node.children().apply(i) for i in range(node.children().size())]
    return sorted(read) == sources


def net_rows(signed: DataFrame) -> DataFrame:
    """Each distinct row with the sum of its signs, where that is not zero."""
    columns = [c for c in signed.columns if c != SIGN]
    return signed.groupBy(*columns).agg(F.sum(SIGN).alias(SIGN)).where(F.col(SIGN) != 0)


def changed_key_rows(stored: DataFrame, signed: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The keys (``_key``, as text) of the signed rows, and all rows that these keys have after the change."""
    keys = signed.select(F.col(key).cast("string").alias("_key")).distinct()
    held = stored.join(keys, F.col(key).cast("string").eqNullSafe(F.col("_key")), "left_semi")
    rows = net_rows(held.withColumn(SIGN, F.lit(1)).unionByName(signed))
    return keys, rows.withColumn(SIGN, F.explode(F.sequence(F.lit(1).cast("long"), SIGN))).drop(SIGN)


def replace_keys(stored: DataFrame, rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``stored`` with ``rows`` for all rows of the keys; null is a key too."""
    return stored.join(keys, F.col(key).cast("string").eqNullSafe(F.col("_key")), "left_anti").unionByName(rows)


class DomainRunner:
    """Runs domain tables against bound sources and writes them to a table store.

    ``sources`` maps a lower-case ``schema.table`` to the folder holding it, and
    ``keys`` to its key column.  While a view over changed rows is analyzed, the
    source's catalog name points at those rows: give refreshes a session catalog
    of their own, not one that readers share.
    """

    def __init__(self, spark: SparkSession, store: TableStore, sources: dict[str, str],
                 keys: dict[str, str] | None = None):
        self.spark = spark
        self.store = store
        self.sources = {k.lower(): v for k, v in sources.items()}
        self.keys = {k.lower(): v for k, v in (keys or {}).items()}
        self._changed: dict[tuple[str, str, str], tuple[str, str] | None] = {}

    def transform(self, table: DomainTable, overrides: dict[str, str] | None = None) -> DataFrame:
        """The table's SQL over its sources; ``overrides`` rebinds some to other folders."""
        bound = dict(self.sources)
        bound.update({k.lower(): v for k, v in (overrides or {}).items()})
        missing = [s for s in table.sources if s.lower() not in bound]
        if missing:
            raise LookupError(f"no table for source(s) {missing}")
        for s in table.sources:
            register_view(self.spark, s.lower(), bound[s.lower()])
        try:
            with lenient_sql(self.spark):
                return self.spark.sql(table.view_text)
        finally:
            if overrides:
                for s in table.sources:
                    if s.lower() in self.sources:
                        register_view(self.spark, s.lower(), self.sources[s.lower()])
                    else:
                        drop_view(self.spark, s.lower())

    def checked(self, table: DomainTable, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """(clean rows after mapping, rejected rows with their rule)."""
        tagged = tag_violations(rows, list(table.rules))
        clean = tagged.where(F.col(RULE_COLUMN).isNull()).drop(RULE_COLUMN)
        with lenient_sql(self.spark):
            mapped = apply_mapping(self.spark, clean, table.mapping)
        rejects = tagged.where(F.col(RULE_COLUMN).isNotNull())
        return mapped, rejects

    def built(self, table: DomainTable) -> dict | None:
        """What the stored table was built from; None if absent or built by another definition."""
        path = self.store.current_path(table.store_name)
        text = path and self.store.fs.read_text(f"{path}/{BUILT_FILE}")
        built = json.loads(text) if text else None
        return built if built and built["definition"] == table.digest else None

    def _write(self, table: DomainTable, clean: DataFrame, rejects: DataFrame) -> tuple:
        quarantine = self.store.replace(table.quarantine_name, rejects, partition_by=[RULE_COLUMN])
        try:
            path = self.store.replace(table.store_name, clean)
        except Exception:
            # The table keeps its rows, so its quarantine goes back to the version that fits them.
            self.store.fs.delete(quarantine, recursive=True)
            raise
        return self._built_at(table, path, quarantine)

    def _built_at(self, table: DomainTable, path: str, quarantine: str) -> tuple:
        """Note beside the table's current version what it was built from."""
        written = self.store.read_path(path).count()
        quarantined = self.store.read_path(quarantine).count()
        self.store.fs.write_text(f"{path}/{BUILT_FILE}", json.dumps({
            "definition": table.digest, "sources": {s: self.sources[s] for s in table.source_names},
            "quarantine": quarantine, "rows_written": written, "rows_quarantined": quarantined}))
        return (table.domain, table.name, "ok", written, quarantined)

    def _failed(self, table: DomainTable) -> tuple:
        log.exception("domain table %s.%s was not refreshed", table.domain, table.name)
        return (table.domain, table.name, "failed", None, None)

    def refresh(self, table: DomainTable) -> tuple:
        """Full refresh: transform, checks, quarantine, mapping, replace."""
        try:
            rows = self.transform(table).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                return self._write(table, *self.checked(table, rows))
            finally:
                rows.unpersist()
        except Exception:
            return self._failed(table)

    def status(self, table: DomainTable) -> tuple:
        """Row counts of a table that is up to date with its sources, else ``failed``."""
        built = self.built(table)
        if built is None or any(built["sources"][s] != self.sources.get(s) for s in table.source_names):
            return (table.domain, table.name, "failed", None, None)
        return (table.domain, table.name, "ok", built["rows_written"], built["rows_quarantined"])

    def update(self, table: DomainTable) -> tuple:
        """Bring a table up to date with its sources; the result equals a full refresh.

        Where each row comes from one row of each source, the view is run over
        the changed source rows alone, and only keys whose rows differ are
        written.  All other tables, and those whose earlier source versions are
        gone, are refreshed in full.
        """
        built = self.built(table)
        if built is None:
            return self.refresh(table)
        try:
            moved = [s for s in table.source_names if built["sources"][s] != self.sources.get(s)]
            if not moved:
                return self.status(table)
            clean, rejects = self.checked(table, self.transform(table))
            changed = {}
            if self._takes_changes(table, clean, rejects):
                changed = {s: self.changed_rows(s, built["sources"][s]) for s in moved}
            if not changed or None in changed.values():
                return self.refresh(table)
            return self._write_changes(table, built["quarantine"], *self._signed_rows(table, built["sources"], changed))
        except Exception:
            return self._failed(table)

    def _takes_changes(self, table: DomainTable, clean: DataFrame, rejects: DataFrame) -> bool:
        sql = [table.view_text, table.mapping or "", *(r.check for r in table.rules)]
        return (table.primary_key in clean.columns and table.primary_key in rejects.columns
                and not any(READS_CLOCK.search(text) for text in sql)
                and is_row_wise(clean, table.source_names))

    def changed_rows(self, source: str, old_path: str) -> tuple[str, str] | None:
        """Folders with a source's changed rows as they were at ``old_path`` and as they are now.

        Changed rows are those written by an event that the old version lacks.
        None if the old version was removed or the source stores no versions.
        """
        new_path = self.sources[source]
        wanted = (source, old_path, new_path)
        if wanted not in self._changed:
            self._changed[wanted] = self._stage_changed_rows(*wanted)
        return self._changed[wanted]

    def _stage_changed_rows(self, source: str, old_path: str, new_path: str) -> tuple[str, str] | None:
        store, key = self.store, self.keys.get(source)
        # A stored version without its marker is being removed.
        marker = f"{old_path}/{SUCCESS}" if old_path.startswith(store.root) else old_path
        new = store.read_path(new_path)
        if key is None or VERSION_ORDER not in new.columns or not store.fs.exists(marker):
            return None
        old = store.read_path(old_path)
        written = new.where(F.col(VERSION_ORDER).isNotNull()).select(key, VERSION_ORDER)
        if VERSION_ORDER in old.columns:
            written = written.join(old.select(key, VERSION_ORDER), [key, VERSION_ORDER], "left_anti")
        keys = cut_lineage(written.select(F.col(key).cast("string").alias("_changed")).distinct())
        same = F.col(key).cast("string") == F.col("_changed")
        return tuple(store.replace(f"changes/{source}/{side}", rows.join(keys, same, "left_semi"))
                     for side, rows in (("old", old), ("new", new)))

    def _signed_rows(self, table: DomainTable, old_sources: dict[str, str],
                     changed: dict[str, tuple[str, str]]) -> tuple[DataFrame, DataFrame]:
        """The clean and the rejected rows that changed source rows add and remove, with how often in ``_sign``.

        Sources change one after the other: those before the one at hand are
        read as they are now, those after it as they were.
        """
        clean_rows, reject_rows = [], []
        order = list(changed)
        for i, source in enumerate(order):
            later = {s: old_sources[s] for s in order[i + 1:]}
            for folder, sign in zip(changed[source], (-1, 1)):
                parts = self.checked(table, self.transform(table, {**later, source: folder}))
                for found, rows in zip((clean_rows, reject_rows), parts):
                    found.append(rows.withColumn(SIGN, F.lit(sign)))
        return tuple(self.store.read_path(self.store.replace(f"changes/{table.store_name}/{side}", net_rows(_union(found))))
                     for side, found in (("clean", clean_rows), ("rejects", reject_rows)))

    def _write_changes(self, table: DomainTable, quarantine: str, clean: DataFrame, rejects: DataFrame) -> tuple:
        """Write the keys whose rows differ; a table or quarantine without changes keeps its version."""
        key, name = table.primary_key, table.store_name
        if not rejects.isEmpty():
            keys, rows = changed_key_rows(self.store.read_path(quarantine), rejects, key)
            quarantine = self.store.replace(
                table.quarantine_name, replace_keys(self.store.read_path(quarantine), rows, keys, key),
                partition_by=[RULE_COLUMN])
        path = self.store.current_path(name)
        if not clean.isEmpty():
            keys, rows = changed_key_rows(self.store.read_path(path), clean, key)
            if self.store.takes_rows(name):
                path = self.store.replace_rows(name, rows, key, keys)
            else:
                path = self.store.replace(name, replace_keys(self.store.read_path(path), rows, keys, key))
        return self._built_at(table, path, quarantine)

    def status_frame(self, rows: list[tuple]) -> DataFrame:
        return self.spark.createDataFrame(rows, STATUS_SCHEMA)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def changed_keys(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """(key, change) of each key whose rows differ: ``added``, ``removed`` or ``changed``.

    The rows of a key are compared as a bag, with nulls equal.  Null keys give no row.
    """
    sides = before.withColumns({"_before": F.lit(1), "_after": F.lit(0)}).unionByName(
        after.withColumns({"_before": F.lit(0), "_after": F.lit(1)}), allowMissingColumns=True)
    columns = [c for c in sides.columns if c not in ("_before", "_after")]
    counts = [F.sum("_before").alias("_before"), F.sum("_after").alias("_after")]
    rows = sides.where(F.col(key).isNotNull()).groupBy(*columns).agg(*counts)
    keys = rows.groupBy(F.col(key).cast("string").alias("key")).agg(
        *counts, F.bool_or(F.col("_before") != F.col("_after")).alias("_differs"))
    change = F.when(F.col("_before") == 0, "added").when(F.col("_after") == 0, "removed").otherwise("changed")
    return keys.where("_differs").select("key", change.alias("change"))


def refresh_lag(files: DataFrame, versions: DataFrame) -> DataFrame:
    """How far each domain table is behind its sources.

    ``versions`` has, per lower-case ``source``, the newest event time
    (``source_version``) and the one at the last refresh (``refreshed_version``).
    """
    sources = (valid_definitions(files)
               .select(F.col("definition.name").alias("domain"), F.explode("definition.tables").alias("t"))
               .select("domain", F.col("t.name").alias("table_name"),
                       F.explode("t.transform.sources").alias("source"))
               .withColumn("source", F.lower("source")))
    lag = (F.unix_micros("source_version") - F.unix_micros("refreshed_version")) / F.lit(1_000_000.0)
    return (sources.join(versions, "source", "left").groupBy("domain", "table_name")
            .agg(F.max("source_version").alias("source_version"),
                 F.max("refreshed_version").alias("refreshed_version"))
            .withColumn("lag_seconds", lag))


def edited_files(files: DataFrame, edits: DataFrame) -> DataFrame:
    """Definition files after edits: each replaces or adds its file, or removes it if it has no content."""
    return (files.join(edits.select("location"), "location", "left_anti")
            .unionByName(edits.where(F.col("content").isNotNull())))


def table_definitions(files: DataFrame) -> DataFrame:
    """(domain, table_name, definition) of every valid file's tables.

    ``definition`` is JSON text without layout and with sorted members, so equal
    values have equal texts.
    """
    tables = F.try_variant_get(F.try_parse_json("content"), "$.tables", "array<variant>")
    return (valid_definitions(files).select(F.col("definition.name").alias("domain"), F.explode(tables).alias("t"))
            .select("domain", F.try_variant_get("t", F.lit("$.name"), "string").alias("table_name"),
                    F.to_json("t").alias("definition"))
            .groupBy("domain", "table_name").agg(F.array_sort(F.collect_list("definition")).alias("definition")))


def table_actions(old: DataFrame, new: DataFrame) -> DataFrame:
    """(domain, table_name, action) that takes the tables of the old files to those of the new ones."""
    before = table_definitions(old).withColumnRenamed("definition", "_old")
    after = table_definitions(new).withColumnRenamed("definition", "_new")
    action = (F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed")
              .when(F.col("_old") != F.col("_new"), "changed").otherwise("unchanged"))
    return before.join(after, ["domain", "table_name"], "full").select("domain", "table_name", action.alias("action"))


def redeploy(runner: DomainRunner, old: DataFrame, new: DataFrame) -> DataFrame:
    """Put edited definition files into force, and rebuild only the tables they add or change.

    The catalog is replaced, and findings of invalid definitions are stored
    beside it.  Removed and unchanged tables are not written.
    """
    runner.store.replace("catalog", build_catalog(new))
    runner.store.replace("invalid_definitions", validate_definitions(new))
    actions = cut_lineage(table_actions(old, new))
    rebuilt = {(r.domain, r.table_name) for r in actions.where("action in ('added', 'changed')").collect()}
    status = [runner.refresh(t) for t in domain_tables(new) if (t.domain, t.name) in rebuilt]
    return actions.join(runner.status_frame(status), ["domain", "table_name"], "left")
