"""Runtime utilities: shared scratch storage, size estimates and concurrent Spark actions."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from copy import copy
from datetime import datetime, timezone
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8
ONE_TASK_BYTES = 1024 * 1024
MIN_ROWS_PER_TASK = 50_000
MAX_ROWS_PER_TASK = 4_000_000

_stages: ContextVar[list["Folder"] | None] = ContextVar("stages", default=None)


class Folder:
    """A directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._locate = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._locate(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        child = copy(self)
        child.path = f"{self.path}/{name}"
        return child

    def names(self, prefix: str = "") -> Iterator[str]:
        """List entry names starting with `prefix`, unordered. Empty if the directory is missing."""
        hadoop_path = self._locate(self.path)
        statuses = (
            self._files.listStatus(hadoop_path)
            if self._files.exists(hadoop_path)
            else []
        )
        names = (status.getPath().getName() for status in statuses)
        return (name for name in names if name.startswith(prefix))

    def partition_names(self, depth: int) -> list[str]:
        """List relative partition paths `depth` levels deep, such as `year=2025/month=1`."""
        statuses = (
            self._files.globStatus(self._locate(self.path + "/*=*" * depth)) or []
        )
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def address(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._locate(self.path)).toString()

    def exists(self) -> bool:
        return self._files.exists(self._locate(self.path))

    def make(self) -> None:
        self._files.mkdirs(self._locate(self.path))

    def touch(self) -> None:
        """Create an empty file at this path. Unlike empty directories, files survive any copy."""
        self._files.createNewFile(self._locate(self.path))

    def version(self) -> tuple[int, int]:
        """Return the modification time and total size, used to detect rewrites."""
        hadoop_path = self._locate(self.path)
        modified_at = self._files.getFileStatus(hadoop_path).getModificationTime()
        return modified_at, self._files.getContentSummary(hadoop_path).getLength()

    def move_to(self, target: "Folder") -> None:
        src = self._locate(self.path)
        dst = self._locate(target.path)
        self._files.mkdirs(dst.getParent())
        # If the target was created concurrently, the rename nests this directory inside it.
        nested_dir = target / src.getName()
        if target.exists() or not self._files.rename(src, dst) or nested_dir.exists():
            raise OSError(f"Cannot move {self.path} to {target.path}")

    def delete(self, at_exit: bool = False) -> None:
        """Delete recursively. Use only on a uniquely named directory that the caller created."""
        hadoop_path = self._locate(self.path)
        if at_exit:
            self._files.deleteOnExit(hadoop_path)
        else:
            self._files.delete(hadoop_path, True)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the tables' timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="holdfast-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_folder(spark)}/holdfast/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet in the shared directory and read it back, so it is computed once.

    The copy survives executor loss, allows column pruning in later passes, and gives the planner
    an actual size instead of an estimate. Its uniquely named staging directory is created here
    and deleted when the application or the enclosing `short_lived_stages` block exits.
    """
    spark = df.sparkSession
    staging_dir = Folder(spark, new_scratch_folder(spark, "stage"))
    df.write.parquet(staging_dir.path, mode="errorifexists")
    if (staging_dirs := _stages.get()) is None:
        staging_dir.delete(at_exit=True)
    else:
        staging_dirs.append(staging_dir)
    return spark.read.schema(df.schema).parquet(staging_dir.path)


@contextmanager
def short_lived_stages() -> Iterator[None]:
    """On exit, delete the data that this thread materialized within the block.

    Streaming jobs need this cleanup after each micro-batch.
    """
    staging_dirs = []
    token = _stages.set(staging_dirs)
    try:
        yield
    finally:
        _stages.reset(token)
        for staging_dir in staging_dirs:
            staging_dir.delete()


def estimated_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate, based on file sizes, without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def input_bytes(df: DataFrame) -> int:
    """Return the total input size of `df`, before any filtering or pruning."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether `rows` is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def fits_one_task(df: DataFrame) -> bool:
    """Return whether `df` is too small to justify the overhead of multiple tasks."""
    return estimated_bytes(df) <= ONE_TASK_BYTES


def input_fits_one_task(df: DataFrame) -> bool:
    """Return whether the total input of `df` is small enough for a single task."""
    return input_bytes(df) <= ONE_TASK_BYTES


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce `df` to one partition if its input is small, so grouping needs no shuffle."""
    return df.coalesce(1) if input_fits_one_task(df) else df


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return the task count for `row_count` rows: two per core, within the rows-per-task limits."""
    target_tasks = min(
        2 * spark.sparkContext.defaultParallelism, row_count // MIN_ROWS_PER_TASK
    )
    return max(target_tasks, math.ceil(row_count / MAX_ROWS_PER_TASK), 1)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    If one fails, the others still finish before its error is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
