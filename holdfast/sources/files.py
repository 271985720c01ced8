"""Read Parquet source tables, in their current state or as of an earlier load."""

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdfast.functions.dates import timestamp_literal
from holdfast.operators.frames import union_all
from holdfast.runtime import Folder, coalesce_if_small
from holdfast.schemas import ARRIVED_AT, SNAPSHOTS, SOURCE_TABLES

DIMENSION_SOURCES = ("languages", "courses", "users")


@dataclass(frozen=True)
class Sources:
    """A directory containing one `<table>.parquet` file or subdirectory per source table.

    `sources["users"]` reads a table with its declared schema, avoiding a schema inference job.
    """

    spark: SparkSession
    folder: str
    seen_at: datetime | None = None
    from_snapshots: tuple[str, ...] = ()

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.from_snapshots:
            history_df = coalesce_if_small(self._read(SNAPSHOTS[name].name))
            snapshot_df = history_df.filter(
                col("snapshot_at") == timestamp_literal(self.seen_at)
            )
            return snapshot_df.drop("snapshot_at").distinct()
        if self.seen_at and ARRIVED_AT in SOURCE_TABLES[name].fields:
            return self._read(name).filter(
                col("arrived_at") <= timestamp_literal(self.seen_at)
            )
        return self._read(name)

    def as_of(
        self, seen_at: datetime, snapshot_tables: Iterable[str] = DIMENSION_SOURCES
    ) -> "Sources":
        """Return a point-in-time view of the sources.

        Events are limited to those that arrived by `seen_at`, and `snapshot_tables` are read from
        the snapshots taken at that time.
        """
        return replace(self, seen_at=seen_at, from_snapshots=tuple(snapshot_tables))

    def version(self, name: str) -> str:
        """Hash the table's file metadata to detect changes without opening any files."""
        mtime_and_size = Folder(self.spark, f"{self.folder}/{name}.parquet").version()
        file_metadata = repr((mtime_and_size, sorted(self._read(name).inputFiles())))
        return hashlib.sha256(file_metadata.encode()).hexdigest()

    def snapshot_times(self, *names: str) -> list[datetime]:
        """Return the named tables' distinct snapshot times, oldest first: one per past load."""
        times_df = union_all(
            self._read(SNAPSHOTS[name].name).select("snapshot_at") for name in names
        )
        return sorted(row.snapshot_at for row in times_df.distinct().collect())

    def _read(self, name: str) -> DataFrame:
        spec = SOURCE_TABLES[name]
        df = self.spark.read.schema(spec.schema).parquet(
            f"{self.folder}/{name}.parquet"
        )
        return df.selectExpr(*spec.columns)
