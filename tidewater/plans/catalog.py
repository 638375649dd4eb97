"""SQL names for tables: namespaces and views over table folders."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.storage import FileSystem, layered_sql, read_layers

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*\.[A-Za-z_][A-Za-z0-9_]*$")


HIDDEN = ("_version_time", "_version_order", "_version_operation", "_deleted")


def register_view(spark: SparkSession, name: str, path: str) -> None:
    """Create or replace view ``schema.table`` over the table version or Parquet folder at ``path``.

    Current-state tables keep delete markers and version columns; the view
    shows only live rows and the table's own columns.
    """
    if not _NAME.match(name):
        raise ValueError(f"not a schema.table name: {name!r}")
    schema = name.split(".", 1)[0]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}`")
    columns = spark.read.parquet(path).columns
    layers = read_layers(FileSystem(spark), path)
    source = f"({layered_sql(layers, columns)})" if layers else "parquet.`" + path.replace("`", "``") + "`"
    if "_deleted" in columns:
        hidden = ", ".join(c for c in HIDDEN if c in columns)
        body = f"SELECT * EXCEPT ({hidden}) FROM {source} WHERE NOT _deleted"
    else:
        body = f"SELECT * FROM {source}"
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {body}")


def drop_view(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP VIEW IF EXISTS {name}")


def register_tables(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Register each ``schema.table`` -> path and return (name, row_count) via SQL counts."""
    counts = []
    for name, path in tables.items():
        register_view(spark, name, path)
        counts.append(spark.table(name).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("name"), "row_count"))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
