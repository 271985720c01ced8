"""Helpers for building small tables and for comparing results with DuckDB."""

import inspect
import math
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast import runtime
from holdfast.schemas import DATE, SOURCE_TABLES, STRING, TIMESTAMP, TableSpec

# What a required column holds when a test does not care.
DEFAULTS_BY_TYPE = {
    DATE: date(2025, 1, 1),
    TIMESTAMP: datetime(2025, 1, 1),
    STRING: "unnamed",
}


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def day(offset: int, start: date = date(2025, 1, 1)) -> date:
    return start + timedelta(days=offset)


@contextmanager
def treated_as_large(spark: SparkSession) -> Iterator[None]:
    """Let nothing count as small enough to broadcast or to keep in one task."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with patch.multiple(runtime, ONE_TASK_BYTES=-1, MIN_ROWS_PER_TASK=5):
            yield
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """A frame of the given rows whose size the planner knows."""
    fields = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist([dict(zip(fields.names, row)) for row in rows], fields)
    return spark.createDataFrame(table, schema)


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def get_largest_partition_share(rows: DataFrame) -> float:
    """The share of the rows in the fullest partition, with small partitions left unmerged."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    rows.sparkSession.conf.set(setting, "false")
    try:
        partitions = [
            row[0] for row in rows.select(spark_partition_id(), "*").collect()
        ]
    finally:
        rows.sparkSession.conf.unset(setting)
    return max(Counter(partitions).values()) / len(partitions)


@contextmanager
def shuffled_rows(spark: SparkSession) -> Iterator[list[int]]:
    """A list that, after the block, holds how many rows each of its stages wrote to a shuffle."""
    tracker = spark.sparkContext.statusTracker()
    context = spark._jsc.sc()
    counts = []
    first_job = context.dagScheduler().numTotalJobs()
    yield counts
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        tracker.getJobInfo, range(first_job, context.dagScheduler().numTotalJobs())
    )
    for stage in filter(
        tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
    ):
        counts.append(
            context.statusStore().lastStageAttempt(stage).shuffleWriteRecords()
        )


def list_parquet_files(folder: Path) -> set[Path]:
    """All Parquet files under a folder, hidden ones included."""
    return {path for path in folder.rglob("*.parquet") if path.is_file()}


def corrupt_files(files: Iterable[Path]) -> None:
    """Deliberately corrupt files, so that a job that reads them fails."""
    assert [file.write_bytes(b"unreadable") for file in files]


def create_arrow_table(spec: TableSpec, rows: Iterable[Mapping]) -> pa.Table:
    """The rows as a table of the spec's types. Omitted ids count up from 1."""
    required = {f.name: DEFAULTS_BY_TYPE.get(f.type) for f in spec.fields if f.required}
    complete = [{**required, spec.key: i, **row} for i, row in enumerate(rows, start=1)]
    return pa.Table.from_pylist(complete, to_arrow_schema(spec.schema))


def write_sources(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write a data folder with the given rows. The other source tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, spec in SOURCE_TABLES.items():
        pq.write_table(
            create_arrow_table(spec, tables.pop(name, [])), folder / f"{name}.parquet"
        )
    assert not tables, f"Unknown tables: {list(tables)}"
    return str(folder)


def read_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def read_reference_sql(job: Callable) -> str | None:
    """The SQL that states a job's result, if there is any."""
    file = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return file.read_text() if file.exists() else None


def run_sql(sql: str, folder: str) -> list[dict]:
    """Run SQL on DuckDB, with the folder's tables as views."""
    with duckdb.connect() as connection:
        for name in SOURCE_TABLES:
            path = f"{folder}/{name}.parquet"
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_dicts(rows: DataFrame) -> list[dict]:
    return [row.asDict() for row in rows.collect()]


def collect_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """The chosen columns, or all, as sorted tuples."""
    return sorted(
        map(tuple, rows.select(list(columns) or "*").collect()), key=_sort_key
    )


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """The same columns and the same rows in any order; floats within a relative tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if actual:
        assert list(actual[0]) == list(
            expected[0]
        ), f"{list(actual[0])} != {list(expected[0])}"
    ordered = [
        sorted(rows, key=lambda row: _sort_key(row.values()))
        for rows in (actual, expected)
    ]
    for got, wanted in zip(*ordered):
        assert all(
            _values_match(got[name], wanted[name], tolerance) for name in got
        ), f"{got} != {wanted}"


def _sort_key(values: Iterable) -> list:
    """Order by the exact values first, so that rounding cannot reorder rows."""
    values = list(values)
    exact = [(0, 0) if v is None or isinstance(v, float) else (1, v) for v in values]
    return exact + [
        (1, v) if isinstance(v, float) and v == v else (0, 0) for v in values
    ]


def _values_match(got: object, wanted: object, tolerance: float) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=tolerance, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted
