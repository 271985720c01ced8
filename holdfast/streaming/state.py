"""Tables maintained by streaming aggregations.

Each is held in Spark's state store, which upserts the keys a micro-batch changes and commits them
with the batch. The `read_` functions can read them from any session, even while the stream runs.

Each aggregate is independent of arrival order and supports map-side partial aggregation, so a hot
key sends only one value per task to the state store.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    datediff,
    lit,
    struct,
    try_divide,
)

from holdfast.functions.dates import day_of
from holdfast.functions.day_masks import (
    block_of,
    truncate_mask_after,
    last_date_in_mask,
    latest_streak_across_blocks,
    date_to_mask,
)
from holdfast.plans.retention.activity import filter_active_reports
from holdfast.policy import CHURNED_AFTER_DAYS, CUTOFF_DATE
from holdfast.schemas import (
    BIGINT,
    DAILY_ACTIVITY,
    DATE,
    NOTIFICATIONS,
    SNAPSHOT_AT,
    SNAPSHOTS,
    STRING,
    TIMESTAMP,
    USERS,
    Field,
    TableSpec,
)
from holdfast.streaming.feeds import (
    read_inbox_stream,
    read_state_store,
    run_streams,
    build_state_store_writer,
)

_DATED_PROFILE = TableSpec("dated_profile", (SNAPSHOT_AT, *USERS.fields[1:]))
_FUNNEL_COUNTS = [
    Field(f"{n}_count", BIGINT) for n in ("sent", "opened", "clicked", "tracked")
]

USER_PROFILES = TableSpec(
    "user_profiles",
    (
        USERS.fields[0],
        Field("first_seen_at", TIMESTAMP),
        Field("newest", _DATED_PROFILE.schema),
    ),
)
DAILY_FUNNEL = TableSpec(
    "daily_funnel", (Field("sent_day", DATE), Field("channel", STRING), *_FUNNEL_COUNTS)
)
LEARNER_DAYS = TableSpec(
    "learner_days", (USERS.fields[0], Field("block", BIGINT), Field("days", BIGINT))
)


def stream_user_profiles(
    spark: SparkSession, inbox: str, output: str, every: str | None = None
) -> DataFrame:
    """Maintain each user's latest profile. A late-arriving older snapshot never overwrites it."""
    profiles = (
        read_inbox_stream(spark, inbox, SNAPSHOTS[USERS.name])
        .groupBy("user_id")
        .agg(F.min("snapshot_at"), F.max(struct(*_DATED_PROFILE.columns)))
    )
    run_streams(output, every, [(USER_PROFILES, build_state_store_writer(profiles))])
    return read_user_profiles(spark, output)


def read_user_profiles(spark: SparkSession, output: str) -> DataFrame:
    """Read the profiles that `stream_user_profiles` stores in `output`."""
    return read_state_store(spark, output, USER_PROFILES).select(
        "user_id",
        *[f"newest.{name}" for name in USERS.columns[1:]],
        "first_seen_at",
        col("newest.snapshot_at").alias("last_seen_at"),
    )


def stream_daily_notification_funnel(
    spark: SparkSession, inbox: str, output: str, every: str | None = None
) -> DataFrame:
    """Maintain daily counts of notifications sent, opened and clicked per channel."""
    funnel = (
        read_inbox_stream(spark, inbox, NOTIFICATIONS)
        .filter(col("channel").isNotNull())
        .groupBy(day_of("sent_date").alias("sent_day"), "channel")
        .agg(count("*"), count_if("opened"), count_if("clicked"), count("opened"))
    )
    run_streams(output, every, [(DAILY_FUNNEL, build_state_store_writer(funnel))])
    return read_daily_funnel(spark, output)


def read_daily_funnel(spark: SparkSession, output: str) -> DataFrame:
    """Read the `stream_daily_notification_funnel` counts from `output` and add the open rate."""
    counts = read_state_store(spark, output, DAILY_FUNNEL)
    open_rate = try_divide("opened_count", "tracked_count")
    return counts.withColumn("open_rate", open_rate).drop("tracked_count")


def stream_user_churn_state(
    spark: SparkSession,
    inbox: str,
    output: str,
    every: str | None = None,
    as_of: date = CUTOFF_DATE,
) -> DataFrame:
    """Track each learner's last active date, streak and churn status as activity arrives.

    A user's state is a bitmask of their active days. The full history is needed because
    late-arriving activity can fill a gap and merge two streaks. All days are retained and `as_of`
    applies only at read time, so a stream can be resumed with a later `as_of`.
    """
    activity_masks = (
        filter_active_reports(read_inbox_stream(spark, inbox, DAILY_ACTIVITY))
        .groupBy("user_id", block_of("activity_date").alias("block"))
        .agg(bit_or(date_to_mask("activity_date")))
    )
    run_streams(
        output, every, [(LEARNER_DAYS, build_state_store_writer(activity_masks))]
    )
    return read_churn_state(spark, output, as_of)


def read_churn_state(
    spark: SparkSession, output: str, as_of: date = CUTOFF_DATE
) -> DataFrame:
    """Compute each learner's churn status on `as_of` from the `stream_user_churn_state` bitmasks."""
    last_active_date = F.max(last_date_in_mask("block", "days"))
    return (
        read_state_store(spark, output, LEARNER_DAYS)
        .withColumn("days", truncate_mask_after("block", "days", as_of))
        .filter(col("days") != 0)
        .groupBy("user_id")
        .agg(
            F.sum(bit_count("days")).alias("active_days"),
            last_active_date.alias("last_active_date"),
            latest_streak_across_blocks("block", "days").alias("last_streak"),
            (datediff(lit(as_of), last_active_date) > CHURNED_AFTER_DAYS).alias(
                "churn_flag"
            ),
        )
    )
