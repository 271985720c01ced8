"""Parquet output tables, written to a hidden staging directory and committed by rename.

Spark's built-in overwrite deletes the old files before the new ones exist, and a failed append can
leave partial output. With staged writes, a job can read the table it overwrites, a crash leaves the
table unchanged, and Parquet readers of the directory never see a row twice. Each table supports
only one writer at a time.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from holdfast.operators.frames import empty_frame, cast_to_schema
from holdfast.runtime import Folder, new_scratch_folder
from holdfast.schemas import TableSpec

DataFrameCheck = Callable[[DataFrame], None]


class Table:
    """A Parquet table. If `schema` is omitted, it is taken from the first DataFrame written."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = list(partition_by)
        self._folder = Folder(spark, path)
        self._ready = self._folder / "_ready"
        self._written_here: set[str] = set()

    @classmethod
    def of(cls, spark: SparkSession, base_dir: str, spec: TableSpec) -> "Table":
        """Return the table described by `spec`, located at `<base_dir>/<spec.name>`."""
        return cls(spark, f"{base_dir}/{spec.name}", spec.schema, spec.partition_by)

    def exists(self) -> bool:
        return any(self._home().names("write="))

    def has(self, tag: str) -> bool:
        """Return whether the table contains a write with this tag."""
        return any(name.endswith(f".{tag}") for name in self._home().names("write="))

    def read(self) -> DataFrame:
        """Read the table. The DataFrame is valid only until the next overwrite."""
        if not self.exists():
            if not self.schema:
                raise FileNotFoundError(f"No table at {self.path}")
            return empty_frame(self.spark, self.schema)
        if not self.schema:
            return self.spark.read.parquet(self._home().path).drop("write")
        schema = StructType([*self.schema, StructField("write", StringType())])
        return (
            self.spark.read.schema(schema)
            .parquet(self._home().path)
            .select(self.schema.names)
        )

    def create(self) -> None:
        """Create an empty table with the declared schema if the table does not exist."""
        if not self.exists():
            self.append(empty_frame(self.spark, self.schema))

    def replace(
        self, df: DataFrame, tag: str = "untagged", check: DataFrameCheck | None = None
    ) -> None:
        """Overwrite the table with `df`.

        `check` validates the staged data; if it raises, the table is left unchanged.
        """
        self._write(df, self._ready, tag, check)
        self.settle()

    def append(
        self, df: DataFrame, tag: str = "untagged", check: DataFrameCheck | None = None
    ) -> None:
        """Append `df` to the table, validating it as in `replace`."""
        self._write(df, self._folder, tag, check)

    def move_partitions(self, partitions: Sequence[str], target: "Table") -> None:
        """Move partitions such as `month_id=202401` to a table on the same file system."""
        for name in self._folder.names("write="):
            source_dir = self._folder / name
            for partition in sorted(set(partitions).intersection(source_dir.names())):
                (source_dir / partition).move_to(target._folder / name / partition)

    def settle(self) -> None:
        """Finalize a pending overwrite. Data written by other runs is archived in `_replaced`."""
        for pending_write in self._ready.names("write="):
            for name in self._folder.names("write="):
                if name in self._written_here:
                    (self._folder / name).delete()
                else:
                    (self._folder / name).move_to(self._folder / "_replaced" / name)
            (self._ready / pending_write).move_to(self._folder / pending_write)

    def unused_folders(self) -> list[str]:
        """List the replaced and incomplete writes left by other runs. These are never read."""
        parents = (self._folder / "_replaced", self._folder / "_unfinished")
        return sorted(
            (parent / name).path for parent in parents for name in parent.names()
        )

    def _home(self) -> Folder:
        """Return the current data directory, which is `_ready` if a job stopped before `settle`."""
        return self._ready if any(self._ready.names("write=")) else self._folder

    def _write(
        self, df: DataFrame, target_dir: Folder, tag: str, check: DataFrameCheck | None
    ) -> None:
        self.schema = (self.schema or df.schema).toNullable()
        name = f"write={uuid.uuid4().hex}.{tag}"
        staging_dir = self._folder / "_unfinished" / name
        try:
            cast_to_schema(df, self.schema).write.parquet(
                staging_dir.path, partitionBy=self.partition_by
            )
            if check:
                check(self.spark.read.schema(self.schema).parquet(staging_dir.path))
            self.settle()
            staging_dir.move_to(target_dir / name)
            self._written_here.add(name)
        finally:
            staging_dir.delete()


def output_table(spark: SparkSession, output: str | None, name: str) -> Table:
    """Return a job's result table under `output`, defaulting to a new shared scratch directory."""
    return Table(spark, f"{output or new_scratch_folder(spark, 'output')}/{name}")
