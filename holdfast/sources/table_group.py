"""Versioned Parquet tables with atomic multi-table commits that rewrite only affected partitions.

A change writes partitions of any number of tables to a hidden staging directory, and a single
rename commits it as the next version:

    <folder>/version=<n>/table=<name>/part=<part>/<column>=<value>/*.parquet

Each partition is read from the latest version that contains it. This works like Spark's dynamic
partition overwrite, except that it is atomic and retains the old files for in-flight readers.
Every table is first partitioned by `part`, so an append is a write with a new `part` value.
Only one application may write to a group at a time.
"""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from threading import Lock
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, format_string, lit

from holdfast.operators.frames import empty_frame, cast_to_schema, union_all
from holdfast.runtime import Folder, input_fits_one_task
from holdfast.schemas import STRING, TableSpec

PART_COL = "part"
TIER_COL = "tier"

_COMMIT_LOCK = Lock()


class Partition(NamedTuple):
    """One version of a partition: its `name`, such as `part=7/month_id=202501`, and location."""

    name: str
    version: int
    tier: str
    table_path: str

    @property
    def path(self) -> str:
        return f"{self.table_path}/{self.name}"

    @property
    def part(self) -> str:
        return self.name.partition("/")[0].removeprefix(f"{PART_COL}=")

    @property
    def part_path(self) -> str:
        return f"{self.table_path}/{PART_COL}={self.part}"


class TableGroup:
    """Tables versioned together in a directory. Each is empty until its first write creates it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.home = Folder(spark, folder)
        self.made_here: set[int] = set()
        self._versions: dict[int, Folder] = {}
        self._tables: dict[str, GroupedTable] = {}

    def __getitem__(self, spec: TableSpec) -> "GroupedTable":
        return self._tables.setdefault(spec.name, GroupedTable(self, spec))

    @contextmanager
    def change(self, tier: str | None = None) -> Iterator["Change"]:
        """Commit the block's writes on exit, or roll them back if it raises.

        `tier` is the storage directory to write to and may be on any file system.
        """
        tier_dir = (
            Folder(self.spark, Folder(self.spark, tier).address())
            if tier
            else self.home
        )
        change = Change(self.spark, tier_dir)
        try:
            yield change
            if change.tables:
                self.commit(change)
        except Exception:
            change.draft.delete()
            raise
        change.draft.delete()

    def commit(self, change: "Change") -> None:
        """Commit a fully staged change as the next version."""
        with _COMMIT_LOCK:
            if change.tier.path not in [tier.path for tier in self.tiers()]:
                if any(change.tier.names("version=")):
                    raise FileExistsError(
                        f"{change.tier.path} holds the tables of another group"
                    )
                (self.home / "_tiers" / quote(change.tier.path, safe="")).touch()
            existing_versions = self.versions()
            version = max(existing_versions, default=0) + 1
            change.draft.move_to(change.tier / f"version={version}")
            self._versions = {**existing_versions, version: change.tier}
            self.made_here.add(version)
            self.announce()

    def announce(self) -> None:
        """Post-commit hook for subclasses that need to notify readers."""

    def tiers(self) -> list[Folder]:
        """Return the storage tier directories, starting with the group's root directory."""
        external_tiers = [
            Folder(self.spark, unquote(name)) for name in (self.home / "_tiers").names()
        ]
        if missing := [tier.path for tier in external_tiers if not tier.exists()]:
            raise FileNotFoundError(
                f"Partitions of {self.folder} lie in {missing}, which is gone"
            )
        return [self.home, *external_tiers]

    def versions(self) -> dict[int, Folder]:
        """Map each version to its tier, oldest first. Cached until the next version appears."""
        tiers = self.tiers()
        next_version = f"version={max(self._versions, default=0) + 1}"
        if not self._versions or any((tier / next_version).exists() for tier in tiers):
            tier_by_version = {
                int(name.removeprefix("version=")): tier
                for tier in tiers
                for name in tier.names("version=")
            }
            self._versions = dict(sorted(tier_by_version.items()))
        return self._versions

    def unused_folders(self, specs: Iterable[TableSpec]) -> list[str]:
        """List replaced partitions and abandoned staging directories. No new query reads them."""
        staging_dirs = [tier / "_unfinished" for tier in self.tiers()]
        replaced_paths = [
            partition.path for spec in specs for partition in self[spec].replaced()
        ]
        return sorted(
            [
                *replaced_paths,
                *[(d / name).path for d in staging_dirs for name in d.names()],
            ]
        )


class GroupedTable:
    """A table in a group. Each call reflects the latest committed version."""

    def __init__(self, group: TableGroup, spec: TableSpec):
        self.group = group
        self.spec = spec
        self._listed: dict[int, list[Partition]] = {}

    def exists(self) -> bool:
        return bool(self._written())

    def read(self) -> DataFrame:
        """Read a snapshot of the table. Later commits do not affect the returned DataFrame."""
        return self.placed().drop(PART_COL, TIER_COL)

    def placed(self) -> DataFrame:
        """Read the table with `PART_COL` and `TIER_COL`. Filters on either prune the scan."""
        committed = self._written()
        current = _newest(committed)
        parts_with_stale_data = {
            partition.part_path for partition in set(committed) - set(current)
        }
        paths_by_tier = {}
        for p in current:
            paths_by_tier.setdefault(p.tier, set()).add(
                p.path if p.part_path in parts_with_stale_data else p.part_path
            )
        spark = self.group.spark
        schema = self.spec.schema.add(PART_COL, STRING)
        tier_dfs = [
            spark.read.schema(schema)
            .option("basePath", tier)
            .parquet(*sorted(paths))
            .selectExpr(*schema.names)
            .withColumn(TIER_COL, lit(tier))
            for tier, paths in paths_by_tier.items()
        ]
        return (
            union_all(tier_dfs)
            if tier_dfs
            else empty_frame(spark, schema.add(TIER_COL, STRING))
        )

    def partitions(self) -> list[Partition]:
        """Return the latest version of each partition."""
        return _newest(self._written())

    def replaced(self) -> list[Partition]:
        committed = self._written()
        return sorted(set(committed) - set(_newest(committed)))

    def partition_name(self) -> Column:
        """Build an expression for the partition name of each row returned by `placed`."""
        segments = [
            format_string(f"{name}=%s", name)
            for name in (PART_COL, *self.spec.partition_by)
        ]
        return concat_ws("/", *segments)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition names in `df`, which holds rows from `placed`."""
        partitions_df = df.select(PART_COL, *self.spec.partition_by).distinct()
        return sorted(
            name for (name,) in partitions_df.select(self.partition_name()).collect()
        )

    def append(self, df: DataFrame) -> None:
        """Append `df` in its own commit."""
        with self.group.change() as change:
            change.write(self.spec, df)

    def free_own_replaced(self) -> None:
        """Delete only those replaced partitions that this `TableGroup` instance wrote."""
        for partition in self.replaced():
            if partition.version in self.group.made_here:
                Folder(self.group.spark, partition.path).delete()
                self._listed.pop(partition.version, None)

    def _written(self) -> list[Partition]:
        """Return every version of every partition, oldest first, caching each version's listing."""
        depth = 1 + len(self.spec.partition_by)
        versions = self.group.versions()
        for version in versions.keys() - self._listed.keys():
            tier = versions[version]
            table_dir = tier / f"version={version}/table={self.spec.name}"
            names = table_dir.partition_names(depth)
            path = table_dir.address() if names else None
            self._listed[version] = [
                Partition(name, version, tier.path, path) for name in names
            ]
        return [
            partition for version in versions for partition in self._listed[version]
        ]


class Change:
    """Staged writes that become visible together on commit. Each table is written at most once."""

    def __init__(self, spark: SparkSession, tier: Folder):
        self.spark = spark
        self.tier = tier
        self.new_part = uuid.uuid4().hex[:16]
        self.draft = self.tier / "_unfinished" / self.new_part
        self.tables: set[str] = set()

    def write(
        self,
        spec: TableSpec,
        df: DataFrame,
        replacing: Iterable[str] = (),
        **options: str,
    ) -> DataFrame:
        """Write `df` to the parts named in `PART_COL`, or to `new_part` if that column is absent.

        Partitions that receive rows are overwritten. Partitions in `replacing` that receive none
        are truncated. Returns the staged data, for use only within this change.
        """
        table_dir = self.draft / f"table={spec.name}"
        schema = spec.schema.add(PART_COL, STRING)
        partition_cols = [PART_COL, *spec.partition_by]
        if PART_COL in df.columns or not spec.partition_by:
            df = (
                df
                if PART_COL in df.columns
                else df.withColumn(PART_COL, lit(self.new_part))
            )
            writer = cast_to_schema(df, schema).write.options(**options)
            writer.parquet(table_dir.path, partitionBy=partition_cols)
        else:
            # Write directly to the part directory so that rows already sorted by their
            # partition columns are not sorted again.
            writer = cast_to_schema(df, spec.schema).write.options(**options)
            writer.parquet(
                f"{table_dir.path}/{PART_COL}={self.new_part}",
                partitionBy=partition_cols[1:],
            )
        written_partitions = table_dir.partition_names(len(partition_cols))
        for name in (
            truncated_partitions := set(replacing).difference(written_partitions)
        ):
            (table_dir / name / "_EMPTIED").touch()
        if written_partitions or truncated_partitions:
            self.tables.add(spec.name)
        return (
            self.spark.read.schema(schema)
            .parquet(table_dir.path)
            .selectExpr(*spec.columns)
        )

    def replace(self, spec: TableSpec, df: DataFrame, part: str = "all") -> DataFrame:
        """Overwrite one part with `df`. The table must have no other partition columns."""
        return self.write(
            spec, df.withColumn(PART_COL, lit(part)), [f"{PART_COL}={part}"]
        )


def repartition_for_write(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Repartition by the partition columns to write a few evenly sized files per partition.

    For small inputs, opening files dominates the cost, so that work is spread across all cores.
    """
    partition_cols = [PART_COL, *spec.partition_by]
    if input_fits_one_task(df):
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        return df.repartition(num_cores, *partition_cols)
    return df.hint("rebalance", *partition_cols)


def _newest(partitions: list[Partition]) -> list[Partition]:
    return list({partition.name: partition for partition in partitions}.values())
