"""Table maintenance: compaction, file manifests and expiry of superseded files.

File listings run as Spark jobs over the ``binaryFile`` source without reading
file contents, so a table with very many files is listed in parallel.  Deletes
go through Hadoop's file system, like all other access to stored tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.storage import SUCCESS, VERSION_PREFIX, TableStore
from tidewater.session import cut_lineage

DEFAULT_COMPACT_FILES = 32
SWEEP_COMPACT_FILES = 16


def list_data_files(spark: SparkSession, folder: str) -> DataFrame:
    """(path, size, modified) of every data file under a folder, contents not read."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*.parquet")
            .option("recursiveFileLookup", "true").load(folder)
            .select("path", F.col("length").alias("size"), F.col("modificationTime").alias("modified")))


def compact_table(store: TableStore, name: str, files: int = 0) -> tuple[int, int, int]:
    """Rewrite the current rows into ``files`` files (32 when 0 or less) as a new version."""
    n = files if files > 0 else DEFAULT_COMPACT_FILES
    current = store.read(name)
    before = current.count()
    path = store.replace(name, current, files=n)
    after = store.read_path(path).count()
    return before, after, len(store.data_files(name))


def file_manifest(store: TableStore, name: str, write: bool = True) -> DataFrame:
    """Live data files of the table's current version (zero-row files included).

    Written by Spark as text (one absolute path per line) into ``_manifest``
    beside the data; readers of the table skip folders starting with '_'.
    Outside readers take all rows of all files, so layers are folded first.
    """
    if len(store.layers(store.current_path(name))) > 1:
        compact_table(store, name)
    path = store.current_path(name)
    files = list_data_files(store.spark, path).select("path", "size")
    if write:
        files.select("path").coalesce(1).write.mode("overwrite").text(f"{path}/_manifest")
    return files


def expire_files(store: TableStore, name: str, retention_hours: float,
                 keep_versions: int = 1, now: dt.datetime | None = None,
                 in_use: Collection[str] = ()) -> DataFrame:
    """Delete data files not in the newest ``keep_versions`` versions and older than retention.

    Versions whose folder is ``in_use``, such as those that domain tables were
    built from, are kept too, and so are the layers of all of these.  A version that loses files loses its commit
    marker first, so nobody reads a part of it.  Returns the removed files.
    """
    spark = store.spark
    versions = store.versions(name)
    live_folders = [store.version_path(name, v) for v in versions
                    if v in versions[-keep_versions:] or store.version_path(name, v) in in_use]
    live_folders = sorted({layer for folder in live_folders for layer in store.layers(folder)})
    all_files = list_data_files(spark, store.table_path(name))
    live = None
    for folder in live_folders:
        f = list_data_files(spark, folder).select("path")
        live = f if live is None else live.unionByName(f)
    now = now or dt.datetime.now(dt.timezone.utc)
    cutoff = now - dt.timedelta(hours=retention_hours)
    expired = all_files.where(F.col("modified") <= F.lit(cutoff))
    if live is not None:
        expired = expired.join(live, "path", "left_anti")
    expired = cut_lineage(expired.select("path", "size"))
    for row in expired.select(F.regexp_extract("path", f"{VERSION_PREFIX}([0-9]+)/", 1).cast("int")
                              .alias("version")).where("version is not null").distinct().collect():
        store.fs.delete(f"{store.version_path(name, row['version'])}/{SUCCESS}")
    for row in expired.toLocalIterator():
        store.fs.delete(row["path"])
    return expired

