"""Move old monthly fact partitions to cold storage on any file system.

A month is moved by rewriting its partitions in the cold directory. The copy is validated, then
committed with a single rename in that directory. Each row is therefore always in exactly one tier,
and loads and published namespaces still treat each fact as a single table.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from holdfast.functions.dates import timestamp_literal
from holdfast.operators.constraints import ConstraintError
from holdfast.operators.frames import union_labelled
from holdfast.operators.reconcile import checksums
from holdfast.plans.warehouse.facts import FACTS
from holdfast.plans.warehouse.load import catch_up_load
from holdfast.plans.warehouse.replay import last_two_runs
from holdfast.plans.warehouse.star import FACT_TABLES, Warehouse
from holdfast.runtime import Folder, run_concurrently, new_scratch_folder
from holdfast.schemas import TableSpec
from holdfast.sources import Sources, output_table
from holdfast.sources.table_group import TIER_COL

COLD_COMPRESSION = "zstd"

# Number of full months before the run's month to keep in the live tier.
LIVE_MONTHS = 3


def tiered_load(
    sources: Sources,
    location: str,
    cold_location: str,
    run_at: datetime,
    first_live_month: int,
    merge_spellings: bool = False,
) -> Warehouse:
    """Load events missing from both tiers, then move months before `first_live_month` (yyyyMM)."""
    warehouse = catch_up_load(sources, location, run_at, merge_spellings)
    move_to_cold = partial(move_old_months, warehouse, cold_location, first_live_month)
    run_concurrently(
        sources.spark, [partial(move_to_cold, spec) for spec in FACT_TABLES]
    )
    return warehouse


def move_old_months(
    warehouse: Warehouse, cold_location: str, first_live_month: int, spec: TableSpec
) -> None:
    """Move live fact rows before `first_live_month` to cold storage, unchanged and with no shuffle.

    Existing cold data is neither read nor rewritten, even for months with late-arriving rows.
    Replaced live files written by this run are then deleted, unless readers of a published
    namespace may be using them. Other files are left for their owner to clean up and are listed by
    `Warehouse.unused_folders`.
    """
    if Folder(warehouse.spark, cold_location).address() == warehouse.home.address():
        raise ValueError("The cold location must differ from the live one")
    table = warehouse[spec]
    should_move = (col(TIER_COL) == warehouse.folder) & (
        col("month_id") < first_live_month
    )
    rows_to_move = table.placed().filter(should_move)
    expected_checksums = checksums(rows_to_move, "month_id", spec.columns)
    if not expected_checksums:
        return
    with warehouse.change(cold_location) as change:
        cold_copy = change.write(spec, rows_to_move, compression=COLD_COMPRESSION)
        if checksums(cold_copy, "month_id", spec.columns) != expected_checksums:
            raise ConstraintError(
                f"The cold copy of {spec.name} differs; its months stay live"
            )
    if not warehouse.namespaces():
        table.free_own_replaced()


def summarise_months_by_tier(warehouse: Warehouse, run_at: datetime) -> DataFrame:
    """Count rows, distinct source ids and rows added at `run_at` per fact table, month and tier."""
    tier = (
        when(col(TIER_COL) == warehouse.folder, "live").otherwise("cold").alias("tier")
    )
    facts = {
        fact.table.name: warehouse[fact.table]
        .placed()
        .select("month_id", tier, col(fact.source.key).alias("source_id"), "created_at")
        for fact in FACTS
    }
    return (
        union_labelled("fact_table", facts)
        .groupBy("fact_table", "month_id", "tier")
        .agg(
            count("*").alias("row_count"),
            count_distinct("source_id").alias("source_ids"),
            count_if(col("created_at") == timestamp_literal(run_at)).alias(
                "rows_added"
            ),
        )
    )


def warehouse_cold_storage(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cold_output: str | None = None,
    live_months: int = LIVE_MONTHS,
) -> DataFrame:
    """Run two fact loads, moving old months to cold storage, and summarise each by month and tier.

    Both runs use the current users, enrolments and labels.
    """
    runs = last_two_runs(spark, data_dir, output, snapshots=())
    location = runs[-1].warehouse.folder
    cold_location = cold_output or new_scratch_folder(spark, "cold")
    report_table = output_table(spark, location, "months_by_tier")
    for run_no, run in enumerate(runs, start=1):
        year, month = divmod(run.at.year * 12 + run.at.month - 1 - live_months, 12)
        warehouse = tiered_load(
            run.sources, location, cold_location, run.at, year * 100 + month + 1
        )
        report_table.append(
            summarise_months_by_tier(warehouse, run.at).select(
                lit(run_no).alias("run_no"), "*"
            )
        )
    return report_table.read()
