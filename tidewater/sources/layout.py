"""Where a deployment keeps its input tables.

A layout is a folder of Parquet tables, one per name.  The change feed tables
(``cdc_records``, ``cdc_files``, ``bucket_notices``), the ``source_registry``,
the ``domain_files`` and one snapshot per local table live side by side.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# Local table name (as in the registry) -> snapshot table name in the layout.
DEFAULT_SNAPSHOTS = {
    "offenders": "offenders",
    "offender_bookings": "offender_bookings",
    "agency_locations": "agency_locations",
    "agency_internal_locations": "internal_locations",
    "report": "force_reports",
}


@dataclass
class DataLayout:
    """Named Parquet tables under one root folder."""

    spark: SparkSession
    root: str
    snapshots: dict[str, str] = field(default_factory=lambda: dict(DEFAULT_SNAPSHOTS))

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def records(self) -> DataFrame:
        return self.table("cdc_records")

    def files(self) -> DataFrame:
        return self.table("cdc_files")

    def notices(self) -> DataFrame:
        return self.table("bucket_notices")

    def registry_frame(self) -> DataFrame:
        return self.table("source_registry")

    def domain_files(self) -> DataFrame:
        return self.table("domain_files")

    def snapshot(self, local_table: str) -> DataFrame | None:
        name = self.snapshots.get(local_table)
        return None if name is None else self.table(name)

    def snapshot_frames(self) -> dict[str, DataFrame]:
        return {local: self.table(name) for local, name in self.snapshots.items()}

    def snapshot_paths(self) -> dict[str, str]:
        return {local: self.path(name) for local, name in self.snapshots.items()}


def stream_of(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """An unbounded stream of the Parquet files named ``name`` in folder ``root``.

    Files are taken oldest first, so a restart from a checkpoint resumes after
    the last file it committed.
    """
    return (spark.readStream.schema(schema)
            .option("pathGlobFilter", f"{name}.parquet")
            .option("latestFirst", "false")
            .parquet(root))
