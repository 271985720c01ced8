"""Fault-injection drills that crash a load to check recovery and reader isolation."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from holdfast.operators.frames import union_labelled
from holdfast.plans.warehouse.facts import FACTS, SESSION_FACT, Run
from holdfast.plans.warehouse.load import (
    append_from_bookmarks,
    gold_load,
    merge_dimensions,
    merge_fact_dimensions,
)
from holdfast.plans.warehouse.replay import last_two_runs
from holdfast.plans.warehouse.star import DIM_USER, ETL_METADATA, Warehouse
from holdfast.sources import output_table
from holdfast.sources.table_group import Change

BOOKMARK_COLUMNS = ("job_name", "table_name", "last_load_ts", "last_rows_processed")

# If the average gap between ids exceeds this, a bitmap is larger than a list of the ids.
MAX_BITS_PER_ID = 64


class SimulatedCrash(BaseException):
    """Simulates a killed process by aborting the job without cleanup."""


class CrashingWarehouse(Warehouse):
    """A warehouse that crashes after writing its next change but before committing it."""

    def commit(self, change: Change) -> None:
        raise SimulatedCrash(f"Written but not committed: {change.draft.path}")


@contextmanager
def stopped_before_commit(run: Run) -> Iterator[Run]:
    """Yield a copy of `run` on a `CrashingWarehouse`. The block exits at its first commit attempt."""
    try:
        yield replace(
            run, warehouse=CrashingWarehouse(run.warehouse.spark, run.warehouse.folder)
        )
    except SimulatedCrash:
        pass


def warehouse_load_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Crash a load between writing a fact table and committing its bookmark, then restart it.

    Return the final bookmarks with each fact table's row count and distinct source id count. The
    two counts are equal if no rows were duplicated.
    """
    first_run, second_run = last_two_runs(spark, data_dir, output)
    location = first_run.warehouse.folder
    gold_load(first_run.sources, location, first_run.at)

    merge_dimensions(second_run, keep_history=True)
    append_from_bookmarks(second_run, FACTS[: FACTS.index(SESSION_FACT)])
    with stopped_before_commit(second_run) as crashing_run:
        append_from_bookmarks(crashing_run, [SESSION_FACT])

    warehouse = gold_load(second_run.sources, location, second_run.at)
    counts_by_job = {
        fact.job_name: warehouse[fact.table]
        .read()
        .agg(
            count("*").alias("fact_rows"),
            count_distinct(fact.source.key).alias("source_ids"),
        )
        for fact in FACTS
    }
    bookmarks = warehouse[ETL_METADATA].read().select(*BOOKMARK_COLUMNS)
    return bookmarks.join(
        union_labelled("job_name", counts_by_job), "job_name", "left"
    ).fillna(0)


def warehouse_reader_isolation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Crash a load before each table's commit and report the state visible to readers.

    The second of two runs crashes four times, each time after writing a table's new rows, and is
    restarted from the beginning. After each crash, and after completion (stop 5), a separate
    session reads the published tables' row counts and bookmarks.
    """
    first_run, second_run = last_two_runs(spark, data_dir, output)
    location = first_run.warehouse.folder
    namespace = namespace or first_run.warehouse.default_namespace()
    steps: list[Callable[[Run], None]] = [
        merge_fact_dimensions,
        *[lambda run, fact=fact: append_from_bookmarks(run, [fact]) for fact in FACTS],
    ]
    for step in steps:
        step(first_run)
    first_run.warehouse.publish(namespace)

    reader_session = spark.newSession()
    report_table = output_table(spark, location, "seen_by_readers")
    for completed_steps in range(len(steps) + 1):
        restarted_run = replace(second_run, warehouse=Warehouse(spark, location))
        for step in steps[:completed_steps]:
            step(restarted_run)
        if completed_steps < len(steps):
            with stopped_before_commit(restarted_run) as crashing_run:
                steps[completed_steps](crashing_run)
        published_state = read_published_state(reader_session, namespace)
        report_table.append(
            published_state.select(lit(completed_steps + 1).alias("stop_no"), "*")
        )
    return report_table.read()


def read_published_state(spark: SparkSession, namespace: str) -> DataFrame:
    """Return row counts, distinct source id counts and bookmarks for published users and facts.

    A single SQL statement ensures a consistent snapshot, even while a load is running.
    """
    id_columns = {
        DIM_USER.name: "user_id",
        **{fact.table.name: fact.source.key for fact in FACTS},
    }
    dense_tables = _find_tables_with_dense_ids(spark, namespace, id_columns)
    counts_query = " UNION ALL ".join(
        f"SELECT '{name}', * FROM ({_build_count_query(f'`{namespace}`.{name}', id_col, name in dense_tables)})"
        for name, id_col in id_columns.items()
    )
    return spark.sql(
        f"""SELECT counts.*, last_load_ts, last_rows_processed
            FROM ({counts_query}) AS counts(table_name, row_count, id_count)
            LEFT JOIN `{namespace}`.etl_metadata ON job_name = 'load_' || counts.table_name"""
    )


def _find_tables_with_dense_ids(
    spark: SparkSession, namespace: str, id_columns: Mapping[str, str]
) -> set[str]:
    """Return tables with ids dense enough for bitmap counting. This only affects performance."""
    density_query = " UNION ALL ".join(
        f"SELECT '{name}', try_subtract(max({id_col}), min({id_col})) "
        f"< {MAX_BITS_PER_ID} * count({id_col}) FROM `{namespace}`.{name}"
        for name, id_col in id_columns.items()
    )
    return {name for name, is_dense in spark.sql(density_query).collect() if is_dense}


def _build_count_query(table: str, id_col: str, use_bitmaps: bool) -> str:
    """Build a query for exact row and distinct id counts. Bitmaps shuffle one bit per id."""
    if not use_bitmaps:
        return f"SELECT count(*), count(DISTINCT {id_col}) FROM {table}"
    return f"""SELECT ifnull(sum(row_count), 0), ifnull(sum(bitmap_count(ids)), 0)
               FROM (SELECT count(*) AS row_count,
                            bitmap_construct_agg(bitmap_bit_position({id_col})) AS ids
                     FROM {table} GROUP BY bitmap_bucket_number({id_col}))"""
