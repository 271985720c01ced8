"""Publish a table group to the Spark catalog so that other sessions can query it by name.

Each table's partitions are registered in `<namespace>_storage`, with one external table per storage
tier. A single view there selects the current partitions of every table, and the public views select
from that view. As a result, one `ALTER VIEW` updates all tables atomically, each query sees a
consistent version across tables, and its filters prune partitions before any directory is listed.
"""

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

from holdfast.runtime import Folder
from holdfast.schemas import TableSpec
from holdfast.sources.table_group import PART_COL, Partition, TableGroup

_NAMESPACES_DIR = "_namespaces"


def list_published_namespaces(group: TableGroup) -> list[str]:
    """List the namespaces that `group` has been published under, in any catalog."""
    return sorted((group.home / _NAMESPACES_DIR).names())


@dataclass(frozen=True)
class Namespace:
    """A catalog namespace that exposes the given tables of a group under `name`."""

    group: TableGroup
    specs: Sequence[TableSpec]
    name: str
    _registered: dict[str, set[Partition]] = field(default_factory=dict, init=False)

    def exists(self) -> bool:
        """Return whether the namespace is in the session's catalog and belongs to this group."""
        return self.group.spark.catalog.tableExists(self._committed) and self._is_ours()

    def create(self) -> None:
        """Create the namespace and its typed tables if missing, and publish the latest version.

        Dropping these catalog objects does not delete any data.
        """
        if not re.fullmatch(r"\w+", self.name, re.ASCII):
            raise ValueError(
                f"A namespace has only letters, digits and underscores: {self.name!r}"
            )
        sql = self.group.spark.sql
        root = self._home(self.group.home)
        sql(
            f"CREATE DATABASE IF NOT EXISTS {self._storage} LOCATION {_sql_string_literal(f'{root}/storage')}"
        )
        if not self._is_ours():
            raise ValueError(
                f"The namespace {self.name} shows the tables of another folder"
            )
        sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.name}` LOCATION {_sql_string_literal(f'{root}/names')}"
        )
        self._registered.clear()
        sql(
            f"{'ALTER' if self.exists() else 'CREATE'} VIEW {self._committed} AS {self._newest()}"
        )
        for spec in self.specs:
            query = f"SELECT {spec.name}.* FROM {self._committed} WHERE row_of = '{spec.name}'"
            sql(f"CREATE VIEW IF NOT EXISTS `{self.name}`.{spec.name} AS {query}")

    def switch(self) -> None:
        """Publish the latest version. Readers see no change until the final `ALTER VIEW`."""
        self.group.spark.sql(f"ALTER VIEW {self._committed} AS {self._newest()}")

    def _newest(self) -> str:
        """Register the current partitions and return a query with one struct column per table."""
        selects = []
        for spec in self.specs:
            struct = f"struct({', '.join(spec.columns)})"
            columns = ", ".join(
                f"{struct if s is spec else 'NULL'} AS {s.name}" for s in self.specs
            )
            partition_lists = self.group[spec].partitions(), self.group[spec].replaced()
            for tier in sorted(
                {self.group.folder, *[p.tier for p in partition_lists[0]]}
            ):
                current, replaced = (
                    [p for p in partitions if p.tier == tier]
                    for partitions in partition_lists
                )
                table = self._register(spec, tier, current)
                filtered_table = (
                    f"{table} WHERE {_partition_filter(spec, current, replaced)}"
                )
                selects.append(
                    f"SELECT '{spec.name}' AS row_of, {columns} FROM {filtered_table}"
                )
        return " UNION ALL ".join(selects)

    def _register(self, spec: TableSpec, tier: str, partitions: list[Partition]) -> str:
        """Add partitions to a tier's external table, creating it if needed, and return its name."""
        spark = self.group.spark
        table = f"{self._storage}.{spec.name}"
        if tier != self.group.folder:
            table += f"_{zlib.crc32(tier.encode()):08x}"
        if table not in self._registered:
            location = _sql_string_literal(
                f"{self._home(Folder(spark, tier))}/{spec.name}"
            )
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table} ({spec.schema.toDDL()}, version INT, "
                f"{PART_COL} STRING) USING parquet PARTITIONED BY ({_partition_columns_sql(spec)}) LOCATION {location}"
            )
        registered = self._registered.setdefault(table, set())
        if clauses := " ".join(
            _partition_clause(p) for p in partitions if p not in registered
        ):
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {clauses}")
            registered.update(partitions)
        return table

    def _is_ours(self) -> bool:
        spark = self.group.spark
        location = Folder(
            spark, unquote(spark.catalog.getDatabase(self._storage).locationUri)
        )
        return location.address() == f"{self._home(self.group.home)}/storage"

    def _home(self, tier: Folder) -> str:
        return (tier / _NAMESPACES_DIR / self.name.lower()).address()

    @property
    def _storage(self) -> str:
        return f"`{self.name}_storage`"

    @property
    def _committed(self) -> str:
        return f"{self._storage}.committed"


def _partition_filter(
    spec: TableSpec, current: list[Partition], replaced: list[Partition]
) -> str:
    """Build a SQL predicate that includes `current` or excludes `replaced`, whichever is smaller."""

    def build_in_predicate(partitions: list[Partition]) -> str:
        keys = [
            _sql_string_literal(f"{p.version}/{re.sub('[^/=]+=', '', p.name)}")
            for p in partitions
        ]
        return (
            f"concat_ws('/', {_partition_columns_sql(spec)}) IN ({', '.join(keys)})"
            if keys
            else "false"
        )

    if len(current) <= len(replaced):
        return build_in_predicate(current)
    return f"version <= {max(p.version for p in current)} AND NOT {build_in_predicate(replaced)}"


def _partition_columns_sql(spec: TableSpec) -> str:
    return ", ".join(["version", PART_COL, *spec.partition_by])


def _partition_clause(partition: Partition) -> str:
    pairs = [segment.split("=") for segment in partition.name.split("/")]
    values = ", ".join(
        f"{column} = {_sql_string_literal(value)}" for column, value in pairs
    )
    return f"PARTITION (version = {partition.version}, {values}) LOCATION {_sql_string_literal(partition.path)}"


def _sql_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
