"""Attribute clicked notifications to the sessions that follow them.

A stream-stream join would need unbounded state for both streams, and would pair every click of a
high-volume user with every one of their sessions. Three small streaming queries are used instead:

1. Clicks and sessions are appended to one narrow event log, partitioned by month.
2. For each micro-batch of new events, the affected clicks are rematched against the log.
3. The state store keeps each click's earliest match, so a late-arriving earlier session replaces
   the previous match, and matches that the second query wrote twice are deduplicated.
"""

from collections.abc import Iterator
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, lit, sequence, struct
from pyspark.sql.streaming import DataStreamWriter

from holdfast.functions.dates import (
    date_id,
    day_of,
    interval_literal,
    timestamp_literal,
    month_id,
)
from holdfast.functions.numbers import is_in_integers
from holdfast.operators.bloom import bloom_semi_join
from holdfast.operators.joins import asof_join
from holdfast.runtime import Folder, materialize
from holdfast.schemas import (
    BIGINT,
    BOOLEAN,
    INT,
    NOTIFICATIONS,
    SESSIONS,
    TIMESTAMP,
    Field,
    TableSpec,
)
from holdfast.streaming.feeds import (
    read_inbox_stream,
    read_file_sink,
    read_state_store,
    run_streams,
    to_batches,
    build_file_sink_writer,
    build_state_store_writer,
)

CONVERSION_WINDOW = timedelta(hours=1)

EVENT_LOG = TableSpec(
    "clicks_and_sessions",
    (
        Field("event_id", BIGINT),
        Field("user_id", BIGINT),
        Field("happened_at", TIMESTAMP),
        Field("is_click", BOOLEAN),
        Field("date_id", INT),
        Field("month_id", INT),
    ),
    partition_by=("month_id",),
)

# Session fields come first, so the minimum struct among a click's matches is its earliest session.
MATCHES = TableSpec(
    "matches",
    (
        *SESSIONS.pick("session_start", "session_id"),
        *NOTIFICATIONS.pick("notification_id", "user_id", "sent_date"),
    ),
)
CONVERSIONS = TableSpec(
    "conversions", (NOTIFICATIONS.fields[0], Field("match", MATCHES.schema))
)


def stream_notification_conversions(
    spark: SparkSession, inbox: str, output: str, every: str | None = None
) -> DataFrame:
    """Find each clicked notification's earliest session within an hour, in any arrival order."""
    matches_dir = Folder(spark, f"{output}/{MATCHES.name}")

    def append_matches(batch_df: DataFrame, _: int) -> None:
        event_log = read_file_sink(spark, output, EVENT_LOG)
        matches = _get_sessions_in_conversion_window(
            materialize(_find_events_to_rematch(event_log, batch_df))
        )
        matches.select(MATCHES.columns).write.parquet(matches_dir.path, mode="append")

    def build_streams() -> Iterator[tuple[TableSpec, DataStreamWriter]]:
        yield EVENT_LOG, build_file_sink_writer(
            _read_event_streams(spark, inbox), output, EVENT_LOG
        )
        matches_dir.make()
        yield MATCHES, to_batches(
            read_inbox_stream(spark, output, EVENT_LOG), append_matches
        )
        by_click = read_inbox_stream(spark, output, MATCHES).groupBy("notification_id")
        yield CONVERSIONS, build_state_store_writer(
            by_click.agg(F.min(struct(*MATCHES.columns)))
        )

    run_streams(output, every, build_streams())
    return read_stored_conversions(spark, output)


def read_stored_conversions(spark: SparkSession, output: str) -> DataFrame:
    """Read the conversions that `stream_notification_conversions` stores in `output`."""
    earliest_matches = read_state_store(spark, output, CONVERSIONS).select("match.*")
    return earliest_matches.select(
        "notification_id", "user_id", "sent_date", "session_id", "session_start"
    )


def _read_event_streams(spark: SparkSession, inbox: str) -> DataFrame:
    """Union clicks and sessions, range-partitioned by time for fewer files and data skipping."""
    clicks = read_inbox_stream(spark, inbox, NOTIFICATIONS).filter("clicked")
    sessions = read_inbox_stream(spark, inbox, SESSIONS)
    event_date = day_of("happened_at")
    return (
        clicks.select("notification_id", "user_id", "sent_date", lit(True))
        .union(sessions.select("session_id", "user_id", "session_start", lit(False)))
        .toDF("event_id", "user_id", "happened_at", "is_click")
        .filter(col("user_id").isNotNull() & col("happened_at").isNotNull())
        .repartitionByRange("happened_at", "event_id")
        .withColumns({"date_id": date_id(event_date), "month_id": month_id(event_date)})
    )


def _time_bucket() -> Column:
    """Bucket event time by conversion window. A click converts in its own bucket or the next."""
    seconds = (col("happened_at") - timestamp_literal(datetime.min)).cast("bigint")
    return floor(seconds / CONVERSION_WINDOW.total_seconds())


def _find_events_to_rematch(event_log: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the clicks that `batch_df` can affect, along with all their candidate sessions.

    Only the batch's dates are scanned, and Bloom filters prune rows before the shuffle. False
    positives are harmless, because those clicks get the same match as before.
    """
    event_time = col("happened_at")
    window = interval_literal(CONVERSION_WINDOW)
    time_bounds = batch_df.select(
        explode(array(event_time - window, event_time + window)).alias("time")
    )
    date_ids = {
        day
        for (day,) in time_bounds.select(date_id(day_of("time"))).distinct().collect()
    }
    date_filter = is_in_integers(
        "month_id", {day // 100 for day in date_ids}
    ) & is_in_integers("date_id", date_ids)
    candidates = event_log.filter(date_filter)
    join_keys = ["user_id", "slot"]

    def explode_buckets(events: DataFrame, num_buckets: int) -> DataFrame:
        return events.withColumn(
            "slot", explode(sequence(_time_bucket(), _time_bucket() + num_buckets - 1))
        )

    bucketed_clicks = bloom_semi_join(
        explode_buckets(candidates.filter("is_click"), 2),
        explode_buckets(batch_df, 1),
        join_keys,
    )
    clicks = bucketed_clicks.drop("slot").distinct()
    sessions = explode_buckets(candidates.filter(~col("is_click")), 1)
    return clicks.union(
        bloom_semi_join(sessions, explode_buckets(clicks, 2), join_keys).drop("slot")
    )


def _get_sessions_in_conversion_window(events: DataFrame) -> DataFrame:
    def select_events(is_click: bool, *column_names: str) -> DataFrame:
        filtered_df = events.filter(col("is_click") == is_click)
        return filtered_df.select("event_id", "user_id", "happened_at").toDF(
            *column_names
        )

    next_sessions = asof_join(
        select_events(True, "notification_id", "user_id", "sent_date"),
        select_events(False, "session_id", "user_id", "session_start"),
        on="user_id",
        left_time="sent_date",
        right_time="session_start",
        spread_by="notification_id",
        tie_break="session_id",
        forward=True,
    )
    time_to_session = col("session_start") - col("sent_date")
    return next_sessions.filter(time_to_session <= interval_literal(CONVERSION_WINDOW))
