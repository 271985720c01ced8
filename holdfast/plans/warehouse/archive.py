"""Archive a table's old monthly partitions to cheaper storage."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from holdfast.functions.dates import day_of, month_id
from holdfast.functions.numbers import total
from holdfast.operators.constraints import ConstraintError, require_unique
from holdfast.operators.frames import union_labelled
from holdfast.operators.reconcile import checksums
from holdfast.runtime import run_concurrently, new_scratch_folder
from holdfast.schemas import INT, SESSIONS, Field
from holdfast.sources import Sources, Table

MONTHLY_SESSIONS = replace(
    SESSIONS,
    fields=(*SESSIONS.fields, Field("month_id", INT)),
    partition_by=("month_id",),
)

# The oldest month that stays live: a year of history before the cut-off.
FIRST_LIVE_MONTH = 202409


def archive_months(
    live: Table, archive: Table, id_col: str, first_live_month: int
) -> None:
    """Move partitions before `first_live_month` from `live` to `archive` on the same file system.

    Before the move, the live and archived rows of the affected months are read in full and checked
    for duplicate ids. Afterwards, the archive's checksums must match. Partitions are moved by
    directory rename, so each row is always in exactly one table and a restart moves the remainder.
    """
    rows_to_move = live.read().filter(col("month_id") < first_live_month)
    months = [
        row.month_id for row in rows_to_move.select("month_id").distinct().collect()
    ]
    if not months:
        return
    in_affected_month = col("month_id").isin(months)
    expected_rows = archive.read().filter(in_affected_month).unionByName(rows_to_move)
    expected_checksums = checksums(expected_rows, "month_id", rows_to_move.columns)
    require_unique(expected_rows, [id_col])

    live.move_partitions([f"month_id={month}" for month in months], archive)
    if (
        checksums(
            archive.read().filter(in_affected_month), "month_id", rows_to_move.columns
        )
        != expected_checksums
    ):
        raise ConstraintError(f"The archive does not hold what was moved of {months}")


def archive_old_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    archive_output: str | None = None,
    first_live_month: int = FIRST_LIVE_MONTH,
) -> DataFrame:
    """Load sessions into monthly partitions, archive old ones, and summarise by month and tier.

    `archive_output` is a directory with a cheaper storage policy on the same file system as
    `output`. Only months whose source and stored id checksums differ are searched for new sessions.
    """
    output = output or new_scratch_folder(spark, "sessions")
    live = Table.of(spark, f"{output}/live", MONTHLY_SESSIONS)
    archive = Table.of(spark, archive_output or f"{output}/archive", MONTHLY_SESSIONS)

    def read_all_tiers() -> DataFrame:
        return union_labelled("tier", {"live": live.read(), "archive": archive.read()})

    sessions, stored = Sources(spark, data_dir)["sessions"], read_all_tiers()
    sessions = sessions.withColumn("month_id", month_id(day_of("session_start")))
    source_checksums, stored_checksums = run_concurrently(
        spark,
        [
            partial(checksums, df, "month_id", ["session_id"])
            for df in (sessions, stored)
        ],
    )
    if changed_months := [
        month
        for month in source_checksums
        if source_checksums[month] != stored_checksums.get(month)
    ]:
        in_changed_month = col("month_id").isin(changed_months)
        new_sessions = sessions.filter(in_changed_month).join(
            stored.filter(in_changed_month), "session_id", "left_anti"
        )
        live.append(new_sessions.hint("rebalance", "month_id"))
    archive_months(live, archive, "session_id", first_live_month)
    return (
        read_all_tiers()
        .groupBy("month_id", "tier")
        .agg(
            count("*").alias("row_count"),
            F.min("session_start").alias("first_start"),
            F.max("session_start").alias("last_start"),
            total("exercises_completed").alias("exercises"),
        )
    )
