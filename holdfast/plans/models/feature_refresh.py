"""Refresh user features incrementally from newly arrived events.

Features are derived from sums or from the set of active days. Both are mergeable, so a refresh can
add new events to the stored totals no matter how late they arrive. Future-dated events are
aggregated separately by event date and merged in once that date has passed.

Totals, features and the refresh bookmark are committed atomically.
"""

from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    datediff,
    greatest,
    lit,
    try_divide,
    when,
)

from holdfast.functions.dates import day_of, timestamp_literal
from holdfast.functions.day_masks import (
    block_of,
    last_date_in_mask,
    longest_streak_across_blocks,
    date_to_mask,
)
from holdfast.functions.numbers import finite_or_null
from holdfast.operators.frames import literal_frame, make_struct, union_all
from holdfast.plans.engagement.study import session_minutes
from holdfast.plans.models.features import COUNTED, course_features, tenures
from holdfast.plans.retention.activity import filter_active_reports
from holdfast.policy import PREVIOUS_LOAD_AT, CURRENT_LOAD_AT
from holdfast.runtime import new_scratch_folder
from holdfast.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    EVENT_TIME_COLUMNS,
    INT,
    TIMESTAMP,
    Field,
    TableSpec,
)
from holdfast.sources import Sources, TableGroup
from holdfast.sources.table_group import PART_COL

# Maps each mean feature to its stored (sum, count) columns.
MEAN_COMPONENTS = {
    "goal_rate": ("goals_met", "goals"),
    "mean_session_minutes": ("session_minutes", "timed_sessions"),
    "mean_accuracy": ("accuracy", "scored_sessions"),
    "open_rate": ("opens", "opens_tracked"),
    "click_rate": ("clicks", "clicks_tracked"),
    "mean_response_seconds": ("response_seconds", "responses"),
}
ADDITIVE_FEATURES = (
    "total_lessons",
    "total_xp",
    "total_minutes",
    "session_count",
    "notification_count",
)
SUM_COLUMNS = (
    *ADDITIVE_FEATURES,
    *[name for pair in MEAN_COMPONENTS.values() for name in pair],
)

_COLUMN_TYPES = {
    **dict.fromkeys(
        ("total_minutes", "session_minutes", "accuracy", *MEAN_COMPONENTS), DOUBLE
    ),
    **dict.fromkeys(("tenure_days", "recency_days", "longest_streak"), INT),
    "waits_for": DATE,
}


def _build_table_spec(name: str, *columns: str) -> TableSpec:
    return TableSpec(
        name,
        tuple(Field(column, _COLUMN_TYPES.get(column, BIGINT)) for column in columns),
    )


# Each user has one row of sums, plus one `active` bitmask row per `block` of days with activity.
FEATURE_TOTALS = _build_table_spec(
    "feature_totals", "user_id", "waits_for", "block", "active", *SUM_COLUMNS
)
USER_FEATURES = _build_table_spec(
    "user_features",
    *"user_id tenure_days recency_days active_days longest_streak total_lessons total_xp".split(),
    *"total_minutes goal_rate session_count mean_session_minutes mean_accuracy".split(),
    *"notification_count open_rate click_rate mean_response_seconds course_count".split(),
)
REFRESH_BOOKMARK = TableSpec(
    "position", (Field("run_at", TIMESTAMP), Field("taken_through", TIMESTAMP))
)


class RefreshBookmark(NamedTuple):
    """The last refresh time and the high-water mark of processed arrival times."""

    run_at: datetime = datetime.min
    taken_through: datetime | None = None


def refresh_features(
    sources: Sources,
    location: str,
    run_at: datetime,
    arrival_cutoff: datetime | None = None,
) -> DataFrame:
    """Process new events, then write and return the features as of the day before `run_at`.

    The result matches `user_features` over all events processed so far. Events are read up to
    `arrival_cutoff` (default `run_at`); rows added later must have an `arrived_at` after the
    high-water mark. Earlier snapshots remain available through `read_stored_features`.

    Refreshes are idempotent. Raises ValueError if `run_at` is before the last refresh, since
    merged totals cannot be rolled back.
    """
    tables = TableGroup(sources.spark, location)
    as_of = run_at.date() - timedelta(days=1)
    last_bookmark = RefreshBookmark(*tables[REFRESH_BOOKMARK].read().first() or ())
    if run_at < last_bookmark.run_at:
        raise ValueError(
            f"{location} was last refreshed at {last_bookmark.run_at}, after {run_at}"
        )
    bookmark = RefreshBookmark(
        run_at,
        max(arrival_cutoff or run_at, last_bookmark.taken_through or datetime.min),
    )
    if bookmark == last_bookmark:
        return read_stored_features(sources.spark, location, as_of)

    is_new = col("arrived_at") <= timestamp_literal(bookmark.taken_through)
    if last_bookmark.taken_through:
        is_new &= col("arrived_at") > timestamp_literal(last_bookmark.taken_through)
    new_events = {
        name: sources[name].filter(is_new).dropna(subset="user_id")
        for name in EVENT_TIME_COLUMNS
    }
    with tables.change() as transaction:
        totals = transaction.replace(
            FEATURE_TOTALS,
            _merge_totals(
                [tables[FEATURE_TOTALS].read(), *_compute_increments(new_events)], as_of
            ),
        )
        transaction.replace(
            USER_FEATURES,
            _build_features(sources, totals, as_of),
            part=f"{as_of:%Y%m%d}",
        )
        bookmark_row = make_struct(
            **{
                name: timestamp_literal(timestamp)
                for name, timestamp in bookmark._asdict().items()
            }
        )
        transaction.replace(
            REFRESH_BOOKMARK, literal_frame(sources.spark, [bookmark_row])
        )
    return read_stored_features(sources.spark, location, as_of)


def read_stored_features(
    spark: SparkSession, location: str, as_of: date | None = None
) -> DataFrame:
    """Read the feature snapshot for `as_of`, defaulting to the latest."""
    table = TableGroup(spark, location)[USER_FEATURES]
    latest_partition = max(
        (partition.part for partition in table.partitions()), default=""
    )
    snapshot = table.placed().filter(
        col(PART_COL) == (f"{as_of:%Y%m%d}" if as_of else latest_partition)
    )
    return snapshot.select(USER_FEATURES.columns)


def _compute_increments(new_events: dict[str, DataFrame]) -> list[DataFrame]:
    """Return each new event's increments as rows with a subset of the `FEATURE_TOTALS` columns."""

    def build_mean_components(name: str, value: Column) -> dict[str, Column]:
        return dict(zip(MEAN_COMPONENTS[name], (value, value.isNotNull())))

    def select_increments(
        table_name: str, df: DataFrame | None = None, **values: Column
    ) -> DataFrame:
        typed_columns = [
            lit(v).cast(_COLUMN_TYPES.get(name, BIGINT)).alias(name)
            for name, v in values.items()
        ]
        event_date = day_of(EVENT_TIME_COLUMNS[table_name]).alias("waits_for")
        return (df or new_events[table_name]).select(
            "user_id", event_date, *typed_columns
        )

    return [
        select_increments(
            "daily_activity",
            filter_active_reports(new_events["daily_activity"]),
            block=block_of("activity_date"),
            active=date_to_mask("activity_date"),
        ),
        select_increments(
            "daily_activity",
            total_lessons=col("lessons_completed"),
            total_xp=col("xp_gained"),
            total_minutes=finite_or_null("time_spent_minutes"),
            **build_mean_components("goal_rate", col("daily_goal_met")),
        ),
        select_increments(
            "sessions",
            session_count=lit(1),
            **build_mean_components("mean_session_minutes", session_minutes()),
            **build_mean_components(
                "mean_accuracy", finite_or_null("accuracy_percentage")
            ),
        ),
        select_increments(
            "notifications",
            notification_count=lit(1),
            **build_mean_components("open_rate", col("opened")),
            **build_mean_components("click_rate", col("clicked")),
            **build_mean_components(
                "mean_response_seconds", col("response_time_seconds")
            ),
        ),
    ]


def _merge_totals(totals: list[DataFrame], as_of: date) -> DataFrame:
    """Merge totals by user and block, keeping those dated after `as_of` in separate rows."""
    pending_date = when(col("waits_for") > as_of, col("waits_for")).alias("waits_for")
    return (
        union_all(totals, fill_missing=True)
        .groupBy("user_id", pending_date, "block")
        .agg(
            bit_or("active").alias("active"),
            *[F.sum(name).alias(name) for name in SUM_COLUMNS],
        )
    )


def _build_features(sources: Sources, totals: DataFrame, as_of: date) -> DataFrame:
    current_totals = totals.filter(col("waits_for").isNull())
    activity_features = (
        current_totals.filter(col("block").isNotNull())
        .groupBy("user_id")
        .agg(
            datediff(lit(as_of), F.max(last_date_in_mask("block", "active"))).alias(
                "recency_days"
            ),
            F.sum(bit_count("active")).alias("active_days"),
            longest_streak_across_blocks("block", "active").alias("longest_streak"),
        )
    )
    mean_columns = [
        try_divide(*pair).alias(name) for name, pair in MEAN_COMPONENTS.items()
    ]
    aggregate_features = current_totals.filter(col("block").isNull()).select(
        "user_id", *ADDITIVE_FEATURES, *mean_columns
    )
    return (
        tenures(sources["users"], as_of)
        .join(activity_features, "user_id", "left")
        .join(aggregate_features, "user_id", "left")
        .join(course_features(sources["user_courses"], as_of), "user_id", "left")
        .fillna(0, COUNTED)
    )


def user_features_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run three incremental feature refreshes and return the snapshot from each.

    The refreshes run at the previous warehouse load, one day before the current load, and at the
    current load, which processes all remaining events. An interrupted run resumes from the bookmark.
    """
    sources = Sources(spark, data_dir)
    location = output or new_scratch_folder(spark, "features")
    arrival_times = union_all(
        sources[name].select("arrived_at") for name in EVENT_TIME_COLUMNS
    )
    final_cutoff = arrival_times.agg(
        greatest(F.max("arrived_at"), timestamp_literal(CURRENT_LOAD_AT))
    ).first()[0]
    runs = {
        PREVIOUS_LOAD_AT: None,
        CURRENT_LOAD_AT - timedelta(days=1): None,
        CURRENT_LOAD_AT: final_cutoff,
    }
    last_run_at = RefreshBookmark(
        *TableGroup(spark, location)[REFRESH_BOOKMARK].read().first() or ()
    ).run_at
    snapshots = []
    for run_no, (run_at, arrival_cutoff) in enumerate(runs.items(), start=1):
        if run_at >= last_run_at:
            refresh_features(sources, location, run_at, arrival_cutoff)
        snapshot = read_stored_features(
            spark, location, run_at.date() - timedelta(days=1)
        )
        snapshots.append(snapshot.withColumn("run_no", lit(run_no)))
    return union_all(snapshots).select(
        "run_no",
        "user_id",
        "active_days",
        "longest_streak",
        "recency_days",
        "total_xp",
        "session_count",
        "mean_accuracy",
        "notification_count",
        "open_rate",
    )
