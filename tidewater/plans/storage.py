"""Versioned Parquet tables with one writer.

Each rewrite of a table goes to a new numbered folder (``v=000001``, ...), and
readers take the newest folder holding ``_SUCCESS``.  A replacement is therefore
atomic for readers (old or new contents, never a mix) and a failed write leaves
the previous version readable.  Superseded versions are removed later by
:func:`tidewater.plans.maintenance.expire_files`.

A version can also hold changed rows only.  It then names the earlier folders it
lies on (its layers), and readers take each key's rows from the newest layer
that has the key.  Such a merge costs what the change costs, not what the table
does; compaction folds the layers into one folder again.

Paths go through Hadoop's FileSystem API, so the same code works on a local
disk, HDFS or an object store.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.operators.merge import DELETED, live_rows

VERSION_PREFIX = "v="
SUCCESS = "_SUCCESS"
SCHEMA_FILE = "_schema.json"
LAYERS_FOLDER = "_layers"
STATS_FILE = "_stats.json"
# A table with so many layers is written anew by the next change.
MAX_LAYERS = 16


class FileSystem:
    """Thin access to Hadoop's FileSystem for listing, existence and deletes."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def list_dirs(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return [s.getPath().getName() for s in self._fs(path).listStatus(self._path(path))
                if s.isDirectory()]

    def list_files(self, path: str) -> list[tuple[str, int, int]]:
        """(absolute path, size, modification millis) of files under a folder, recursively."""
        if not self.exists(path):
            return []
        out = []
        it = self._fs(path).listFiles(self._path(path), True)
        while it.hasNext():
            status = it.next()
            out.append((status.getPath().toString(), int(status.getLen()),
                        int(status.getModificationTime())))
        return out

    def delete(self, path: str, recursive: bool = False) -> bool:
        return bool(self._fs(path).delete(self._path(path), recursive))

    def write_text(self, path: str, text: str) -> None:
        stream = self._fs(path).create(self._path(path), True)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()

    def read_text(self, path: str) -> str | None:
        if not self.exists(path):
            return None
        stream = self._fs(path).open(self._path(path))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def qualify(self, path: str) -> str:
        p = self._path(path)
        return p.getFileSystem(self._conf).makeQualified(p).toString()


def layers_file(path: str) -> str:
    """Where the layers of a version are named: outside its folder, so before it is committed."""
    table, version = path.rstrip("/").rsplit("/", 1)
    return f"{table}/{LAYERS_FOLDER}/{version}.json"


def read_layers(fs: FileSystem, path: str) -> dict | None:
    """``folders`` (oldest first) and ``key`` of a version made of layers, else None."""
    if not path.rstrip("/").rsplit("/", 1)[-1].startswith(VERSION_PREFIX):
        return None
    text = fs.read_text(layers_file(path))
    return json.loads(text) if text else None


def layered_sql(layers: dict, columns: list[str]) -> str:
    """SQL for the rows of a layered version.

    Only the keys of the changes are grouped; the oldest folder is read once.
    """
    def quoted(name: str) -> str:
        return "`" + name.replace("`", "``") + "`"

    names, key = ", ".join(map(quoted, columns)), f"CAST({quoted(layers['key'])} AS STRING)"
    rows = " UNION ALL ".join(f"SELECT {names}, {number} AS _layer FROM parquet.{quoted(folder)}"
                              for number, folder in enumerate(layers["folders"]))
    keys = " UNION ALL ".join(
        f"SELECT {'_key' if folder in layers['keys'] else key} AS _key, {number} AS _layer "
        f"FROM parquet.{quoted(layers['keys'].get(folder, folder))}"
        for number, folder in enumerate(layers["folders"]) if number)
    return (f"WITH newest AS (SELECT _key, max(_layer) AS _newest FROM ({keys}) GROUP BY _key) SELECT {names} "
            f"FROM ({rows}) LEFT JOIN newest ON {key} <=> _key WHERE _newest IS NULL OR _layer = _newest")


@dataclass
class TableStore:
    """Named tables under one root folder, each a series of versions."""

    spark: SparkSession
    root: str

    def __post_init__(self):
        self.root = self.root.rstrip("/")
        self.fs = FileSystem(self.spark)

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[int]:
        """Committed version numbers of a table, oldest first."""
        base = self.table_path(name)
        numbers = []
        for d in self.fs.list_dirs(base):
            if d.startswith(VERSION_PREFIX) and self.fs.exists(f"{base}/{d}/{SUCCESS}"):
                numbers.append(int(d[len(VERSION_PREFIX):]))
        return sorted(numbers)

    def version_path(self, name: str, version: int) -> str:
        return f"{self.table_path(name)}/{VERSION_PREFIX}{version:06d}"

    def current_path(self, name: str) -> str | None:
        versions = self.versions(name)
        return self.version_path(name, versions[-1]) if versions else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str) -> DataFrame | None:
        """The current version with hidden columns, or None when the table is absent.

        The schema saved with the version is used, so an empty version (a
        partitioned write with no rows) still reads, and no footers are read
        to infer it.
        """
        path = self.current_path(name)
        return None if path is None else self.read_path(path)

    def read_path(self, path: str) -> DataFrame:
        text = self.fs.read_text(f"{path}/{SCHEMA_FILE}")
        layers = read_layers(self.fs, path)
        if layers:
            return self.spark.sql(layered_sql(layers, StructType.fromJson(json.loads(text)).names))
        reader = self.spark.read
        if text:
            reader = reader.schema(StructType.fromJson(json.loads(text)))
        return reader.parquet(path)

    def read_live(self, name: str) -> DataFrame | None:
        frame = self.read(name)
        return None if frame is None else live_rows(frame)

    def _next_path(self, name: str) -> str:
        base = self.table_path(name)
        planned = [f[0].removesuffix(".json").rsplit("/", 1)[-1] for f in self.fs.list_files(f"{base}/{LAYERS_FOLDER}")]
        planned += [d.removesuffix("-keys") for d in self.fs.list_dirs(f"{base}/{LAYERS_FOLDER}")]
        existing = [int(d[len(VERSION_PREFIX):]) for d in [*self.fs.list_dirs(base), *planned]
                    if d.startswith(VERSION_PREFIX)]
        return self.version_path(name, (max(existing) if existing else 0) + 1)

    def replace(self, name: str, frame: DataFrame, partition_by: list[str] | None = None,
                files: int | None = None) -> str:
        """Write ``frame`` as the table's new version: rows and schema replaced.

        ``files`` sets the number of data files (a repartition); otherwise each
        of the frame's tasks writes its own.
        """
        path = self._next_path(name)
        if files is not None:
            # Ranges of a row number leave no part empty while there are rows enough.
            number = F.monotonically_increasing_id()
            frame = frame.withColumn("_row", number).repartitionByRange(files, "_row").drop("_row")
        writer = frame.write.mode("error")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.fs.write_text(f"{path}/{SCHEMA_FILE}", frame.schema.json())
        return path

    def replace_counted(self, name: str, frame: DataFrame) -> tuple[str, int]:
        """Like :meth:`replace`, with the number of live rows, counted as they are written and noted."""
        counted = Observation()
        live = F.count_if(~F.col(DELETED)) if DELETED in frame.columns else F.count(F.lit(1))
        path = self.replace(name, frame.observe(counted, live.alias("live")))
        stats = counted.get or self.stats(path)
        self.write_stats(path, stats)
        return path, stats["live"]

    def layers(self, path: str) -> list[str]:
        """The folders that hold a version's rows, oldest first."""
        layers = read_layers(self.fs, path)
        return layers["folders"] if layers else [path]

    def takes_rows(self, name: str) -> bool:
        """Whether the table exists and has few enough layers to take another one."""
        path = self.current_path(name)
        return path is not None and len(self.layers(path)) < MAX_LAYERS

    def replace_rows(self, name: str, rows: DataFrame, key_column: str, keys: DataFrame | None = None) -> str:
        """A new version in which ``rows`` stand in for all rows of their keys; nothing else is written.

        The rows have the table's columns.  ``keys`` (``_key``, as text) names
        the keys instead where some of them lose all their rows.
        """
        current, path = self.current_path(name), self._next_path(name)
        schema = self.fs.read_text(f"{current}/{SCHEMA_FILE}")
        layers = read_layers(self.fs, current) or {"folders": [current], "keys": {}}
        layers = {"key": key_column, "folders": [*layers["folders"], path], "keys": layers["keys"]}
        if keys is not None:
            layers["keys"][path] = layers_file(path).removesuffix(".json") + "-keys"
            keys.select("_key").write.mode("error").parquet(layers["keys"][path])
        self.fs.write_text(layers_file(path), json.dumps(layers))
        rows.select(*StructType.fromJson(json.loads(schema)).names).write.mode("error").parquet(path)
        self.fs.write_text(f"{path}/{SCHEMA_FILE}", schema)
        return path

    def write_stats(self, path: str, stats: dict) -> None:
        self.fs.write_text(f"{path}/{STATS_FILE}", json.dumps(stats))

    def stats(self, path: str) -> dict:
        """What was noted when a version was written; the number of live rows is counted if it is missing."""
        text = self.fs.read_text(f"{path}/{STATS_FILE}")
        return json.loads(text) if text else {"live": live_rows(self.read_path(path)).count()}

    def append(self, name: str, frame: DataFrame) -> str:
        """Add rows to the current version, creating the table if needed."""
        path = self.current_path(name)
        if path is None:
            return self.replace(name, frame)
        if len(self.layers(path)) > 1:
            return self.replace(name, self.read_path(path).unionByName(frame, allowMissingColumns=True))
        frame.write.mode("append").parquet(path)
        return path

    def data_files(self, name: str, version: int | None = None) -> list[tuple[str, int, int]]:
        """Data files of one version (default current), zero-row files included."""
        path = self.current_path(name) if version is None else self.version_path(name, version)
        if path is None:
            return []
        return [f for folder in self.layers(path) for f in self.fs.list_files(folder)
                if f[0].rsplit("/", 1)[-1].startswith("part-") and f[0].endswith(".parquet")]
