"""Streaming fact table loads. A checkpoint replaces the bookmark, so late-arriving rows load too.

Each micro-batch commits its rows, rejected rows and batch ID atomically, so a replayed batch is
skipped. Large dimensions are filtered to the batch's keys before the join.

The other tables are read from `data_dir`, and users are merged again whenever their files change.
`output` must be a warehouse dedicated to streaming: do not also run the scheduled loads on it.
"""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.frames import literal_frame, make_struct
from holdfast.plans.warehouse import dimensions
from holdfast.plans.warehouse.facts import (
    ACTIVITY_FACT,
    NOTIFICATION_FACT,
    SESSION_FACT,
    FactSpec,
    Run,
    append_events,
    read_resolved,
)
from holdfast.plans.warehouse.star import MERGED_USERS, Warehouse
from holdfast.runtime import utc_now
from holdfast.sources import Sources
from holdfast.streaming.feeds import read_inbox_stream, run_streams, to_batches


def stream_fact(
    sources: Sources,
    fact: FactSpec,
    inbox: str,
    output: str,
    every: str | None = None,
    merge_spellings: bool = False,
) -> DataFrame:
    """Append incoming events to a fact table exactly once, and return it with its keys resolved.

    With `merge_spellings`, notification types that differ in case or trailing spaces share a key.
    The canonical spelling is the most frequent one in the first batch that contains the type.
    """
    warehouse = Warehouse(sources.spark, output)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        run = Run(sources, warehouse, utc_now(), batch_id, merge_spellings)
        bookmark = fact.bookmark(warehouse)
        if bookmark.last_batch_id == batch_id:
            return warehouse.announce()
        _merge_users_if_changed(run)
        if fact is NOTIFICATION_FACT:
            dimensions.merge_notification_types(
                warehouse, batch_df, run.at, merge_spellings
            )
        with warehouse.change() as transaction:
            append_events(transaction, run, fact, fact.dated(batch_df), bookmark)

    events = read_inbox_stream(sources.spark, inbox, fact.source)
    run_streams(output, every, [(fact.table, to_batches(events, append_batch))])
    return read_resolved(warehouse, fact)


def _merge_users_if_changed(run: Run) -> None:
    """Merge users into the dimension only if their source files changed, even across restarts."""
    version = run.sources.version("users")
    if run.warehouse[MERGED_USERS].read().collect() != [(version,)]:
        dimensions.overwrite_users(run.warehouse, run.sources["users"], run.at)
        with run.warehouse.change() as transaction:
            version_df = literal_frame(
                transaction.spark, [make_struct(source_version=version)]
            )
            transaction.replace(MERGED_USERS, version_df)


def stream_fact_daily_activity(
    spark: SparkSession,
    data_dir: str,
    inbox: str,
    output: str,
    every: str | None = None,
) -> DataFrame:
    """Append incoming daily activity to its fact table, quarantining rows with unknown users."""
    fact_df = stream_fact(Sources(spark, data_dir), ACTIVITY_FACT, inbox, output, every)
    return fact_df.select(
        "activity_id", "date_id", "user_id", "user_sk", *ACTIVITY_FACT.details
    )


def stream_fact_session(
    spark: SparkSession,
    data_dir: str,
    inbox: str,
    output: str,
    every: str | None = None,
) -> DataFrame:
    """Append incoming sessions to their fact table, with user and enrolment keys."""
    fact_df = stream_fact(Sources(spark, data_dir), SESSION_FACT, inbox, output, every)
    return fact_df.select(
        "session_id", "date_id", "user_sk", "user_id", *SESSION_FACT.details
    )


def stream_fact_notification(
    spark: SparkSession,
    data_dir: str,
    inbox: str,
    output: str,
    every: str | None = None,
    merge_spellings: bool = False,
) -> DataFrame:
    """Append incoming notifications to their fact table, first adding new types to the dimension."""
    sources = Sources(spark, data_dir)
    fact_df = stream_fact(
        sources, NOTIFICATION_FACT, inbox, output, every, merge_spellings
    )
    return fact_df.select(
        "notification_id", "date_id", "user_sk", "user_id", *NOTIFICATION_FACT.details
    )
