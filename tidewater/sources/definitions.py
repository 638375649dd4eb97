"""Domain definition files: one row per file, parsed once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_S = StringType()

VIOLATION = StructType([StructField("check", _S), StructField("location", _S), StructField("name", _S)])
TRANSFORM = StructType([StructField("viewText", _S), StructField("sources", ArrayType(_S))])
TABLE = StructType([
    StructField("name", _S), StructField("description", _S), StructField("version", _S),
    StructField("location", _S), StructField("primaryKey", _S), StructField("owner", _S),
    StructField("author", _S), StructField("tags", MapType(_S, _S)),
    StructField("transform", TRANSFORM),
    StructField("mapping", StructType([StructField("viewText", _S)])),
    StructField("violations", ArrayType(VIOLATION)),
])
DEFINITION = StructType([
    StructField("id", _S), StructField("name", _S), StructField("description", _S),
    StructField("version", _S), StructField("location", _S), StructField("owner", _S),
    StructField("author", _S), StructField("tags", MapType(_S, _S)),
    StructField("tables", ArrayType(TABLE)),
])


def is_one_object(text: Column) -> Column:
    """True when the text is exactly one JSON object."""
    return text.rlike(r"^\s*\{") & F.try_parse_json(text).isNotNull()


def read_definition_files(spark: SparkSession, location: str) -> DataFrame:
    """Definition files under a folder, read recursively: (location, content)."""
    return (spark.read.option("wholetext", "true").option("recursiveFileLookup", "true")
            .text(location)
            .select(F.col("_metadata.file_path").alias("location"), F.col("value").alias("content")))


def from_table(domain_files: DataFrame) -> DataFrame:
    """Definition files kept as rows of (path, content): (location, content)."""
    return domain_files.select(F.col("path").alias("location"), "content")


def parse_definitions(files: DataFrame) -> DataFrame:
    """Add ``parsed`` (one JSON object) and ``definition`` (typed; unknown fields ignored)."""
    parsed = is_one_object(F.col("content"))
    return files.withColumn("parsed", F.coalesce(parsed, F.lit(False))).withColumn(
        "definition", F.when(F.col("parsed"), F.from_json("content", DEFINITION)))


def read_definitions(files: DataFrame) -> DataFrame:
    """One row per file: location, parsed, name, version, table_count, content."""
    d = parse_definitions(files)
    return d.select(
        "location", "parsed",
        F.col("definition.name").alias("name"),
        F.col("definition.version").alias("version"),
        F.size("definition.tables").alias("_n"),
        F.col("definition.tables").isNull().alias("_no_tables"),
        "content",
    ).select("location", "parsed", "name", "version",
             F.when(F.col("_no_tables"), F.lit(None)).otherwise(F.col("_n")).cast("int")
             .alias("table_count"), "content")
