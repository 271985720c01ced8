"""Replay historical loads from snapshots and event arrival times.

A replay builds its tables from scratch, so `output` must not already contain a warehouse.
"""

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, array_position, col, when

from holdfast.functions.dates import timestamp_literal
from holdfast.plans.warehouse.facts import Run
from holdfast.plans.warehouse.star import Warehouse
from holdfast.policy import PREVIOUS_LOAD_AT, CURRENT_LOAD_AT
from holdfast.sources import Sources
from holdfast.sources.files import DIMENSION_SOURCES


def build_snapshot_runs(
    spark: SparkSession, data_dir: str, output: str | None, *table_names: str
) -> list[Run]:
    """Build one run per snapshot of the given tables, followed by the current run."""
    sources = Sources(spark, data_dir)
    return _build_runs(
        sources, output, map(sources.as_of, sources.snapshot_times(*table_names))
    )


def last_two_runs(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    snapshots: Iterable[str] = DIMENSION_SOURCES,
) -> list[Run]:
    """Build the previous and current runs.

    The previous run reads snapshots of the given tables and only the events that had arrived by then.
    """
    return runs_at(spark, data_dir, output, PREVIOUS_LOAD_AT, snapshots=snapshots)


def runs_at(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    *run_times: datetime,
    snapshots: Iterable[str] = DIMENSION_SOURCES,
) -> list[Run]:
    """Build a run with the sources as of each of `run_times`, followed by the current run."""
    sources = Sources(spark, data_dir)
    return _build_runs(
        sources, output, [sources.as_of(run_at, snapshots) for run_at in run_times]
    )


def run_number_among(runs: Sequence[Run], timestamp_col: str) -> Column:
    """Return the 1-based index of the run matching `timestamp_col`, or null if it is null."""
    return array_position(
        array(*[timestamp_literal(run.at) for run in runs]), col(timestamp_col)
    ).cast("int")


def run_number(timestamp_col: str) -> Column:
    """Map `timestamp_col` to its run in `last_two_runs`: 1 for the previous run, otherwise 2."""
    return when(col(timestamp_col) == timestamp_literal(PREVIOUS_LOAD_AT), 1).otherwise(
        2
    )


def _build_runs(
    sources: Sources, output: str | None, historical_sources: Iterable[Sources]
) -> list[Run]:
    warehouse = Warehouse(sources.spark, output)
    if warehouse.versions():
        raise FileExistsError(
            f"{output} already holds a warehouse; a replay needs a new folder"
        )
    historical_runs = [
        Run(snapshot, warehouse, snapshot.seen_at) for snapshot in historical_sources
    ]
    return [*historical_runs, Run(sources, warehouse, CURRENT_LOAD_AT)]
