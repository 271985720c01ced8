"""Notification volume, response rates, session attribution and next-day effect."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    unix_date,
    when,
)

from holdfast.functions.dates import day_of, interval_literal, seconds_between
from holdfast.functions.day_masks import all_days, day_bit, slice_mask
from holdfast.functions.numbers import true_fraction
from holdfast.operators.distributions import histogram, stack_measures
from holdfast.operators.frames import union_all
from holdfast.operators.joins import asof_join
from holdfast.operators.ordered import number_rows
from holdfast.operators.rates import SEGMENT_KEYS, explode_segments
from holdfast.plans.retention.activity import filter_active_reports
from holdfast.policy import CUTOFF_DATE
from holdfast.sources import Sources

ATTRIBUTION_WINDOW = timedelta(hours=24)

# Days are stratified by activity in their trailing week. A block of days, a six-day lookback
# and a one-day lookahead fill the 63 bits of a day mask.
RECENT_DAYS = 7
BLOCK_DAYS = 56


def funnel_aggregates() -> list[Column]:
    """Return aggregates for the sent, opened and clicked counts and the open rate."""
    return [
        count("*").alias("sent_count"),
        count_if("opened").alias("opened_count"),
        count_if("clicked").alias("clicked_count"),
        true_fraction("opened").alias("open_rate"),
    ]


def notification_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute open and click-through rates by channel and by notification type."""
    notifications = Sources(spark, data_dir)["notifications"]
    return (
        explode_segments(
            notifications, ["channel", "notification_type"], keep=["opened", "clicked"]
        )
        .groupBy(SEGMENT_KEYS)
        .agg(*funnel_aggregates(), true_fraction("clicked").alias("click_rate"))
        .withColumn("clicks_per_open", try_divide("clicked_count", "opened_count"))
    )


def _count_notifications_per_user(sources: Sources) -> DataFrame:
    notifications = sources["notifications"].filter(col("user_id").isNotNull())
    return notifications.groupBy("user_id").agg(count("*").alias("notification_count"))


def notifications_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's notifications, and rank the users from most to least notified."""
    counts = _count_notifications_per_user(Sources(spark, data_dir))
    return number_rows(
        counts, "list_position", order_by=[-col("notification_count"), "user_id"]
    )


def notification_count_histogram(
    spark: SparkSession, data_dir: str, bins: int = 100
) -> DataFrame:
    """Build an equal-width histogram of notifications per notified user."""
    counts = _count_notifications_per_user(Sources(spark, data_dir))
    values = stack_measures(counts, {"notifications": col("notification_count")})
    return (
        histogram(values, bins)
        .drop("measure")
        .withColumnRenamed("value_count", "user_count")
    )


def notification_session_attribution(
    spark: SparkSession, data_dir: str, window: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Attribute each session to its user's latest prior notification in the attribution window."""
    sources = Sources(spark, data_dir)
    attribution_cols = ["notification_id", "notification_type", "channel"]
    joined = asof_join(
        sources["sessions"].select("session_id", "user_id", "session_start"),
        sources["notifications"].select("user_id", "sent_date", *attribution_cols),
        on="user_id",
        left_time="session_start",
        right_time="sent_date",
        spread_by="session_id",
        tie_break="notification_id",
    )
    delay = seconds_between("sent_date", "session_start").alias("seconds_after")
    in_window = col("session_start") - col("sent_date") <= interval_literal(window)
    return joined.filter(in_window).select(
        "session_id", "user_id", *attribution_cols, delay
    )


def notification_next_day_effect(
    spark: SparkSession, data_dir: str, as_of: date = CUTOFF_DATE
) -> DataFrame:
    """Estimate how much a notification raises the probability of studying the next day.

    Active learners get more notifications, so days are stratified by the number of active days in
    their trailing week. Every day since signup is included, even inactive ones. Days are exploded
    from bit masks after the only large shuffle and aggregated immediately.
    """
    last_day = unix_date(lit(as_of)) - 1
    block_start = col("block") * BLOCK_DAYS
    observed_offsets = sequence(
        greatest(col("signup_day") - block_start, lit(0)),
        least(last_day - block_start, lit(BLOCK_DAYS - 1)),
    )
    day_offset = col("day")
    is_notified = slice_mask("notified", day_offset, 1) == 1
    active_next_day = slice_mask("active", day_offset + RECENT_DAYS, 1)
    return (
        _build_day_mask_blocks(Sources(spark, data_dir), last_day)
        .withColumn("day", explode(observed_offsets))
        .groupBy(
            bit_count(slice_mask("active", day_offset, RECENT_DAYS)).alias(
                "recent_active_days"
            )
        )
        .agg(
            count_if(is_notified).alias("notified_days"),
            count_if(~is_notified).alias("other_days"),
            avg(when(is_notified, active_next_day)).alias("notified_rate"),
            avg(when(~is_notified, active_next_day)).alias("other_rate"),
        )
        .withColumn("effect", col("notified_rate") - col("other_rate"))
    )


def _build_day_mask_blocks(sources: Sources, last_day: Column) -> DataFrame:
    """Return one row per user and block of days since signup, with `active` and `notified` masks.

    The `active` mask starts six days before its block, so days near a boundary are in two masks.
    """

    def get_block_index(day: Column) -> Column:
        return floor(day / BLOCK_DAYS).cast("int")

    def explode_blocks(df: DataFrame, start_day: Column, end_day: Column) -> DataFrame:
        return df.withColumn(
            "block",
            explode(sequence(get_block_index(start_day), get_block_index(end_day))),
        )

    lookback_days = RECENT_DAYS - 1
    block_start = col("block") * BLOCK_DAYS
    signup_day = unix_date("signup_date")
    active_day = unix_date("activity_date")
    sent_day = unix_date(day_of("sent_date"))
    user_blocks = explode_blocks(
        sources["users"].filter(signup_day <= last_day), signup_day, last_day
    )
    activity_blocks = explode_blocks(
        filter_active_reports(sources["daily_activity"]),
        active_day - 1,
        active_day + lookback_days,
    )
    notification_blocks = sources["notifications"].withColumn(
        "block", get_block_index(sent_day)
    )
    group_keys = ["user_id", "block"]
    mask_inputs = [
        user_blocks.select(*group_keys, signup_day.alias("signup_day")),
        activity_blocks.select(
            *group_keys,
            day_bit(active_day - block_start + lookback_days).alias("active")
        ),
        notification_blocks.select(
            *group_keys, day_bit(sent_day - block_start).alias("notified")
        ),
    ]
    return (
        union_all(mask_inputs, fill_missing=True)
        .groupBy(group_keys)
        .agg(
            F.max("signup_day").alias("signup_day"),
            all_days("active").alias("active"),
            all_days("notified").alias("notified"),
        )
        .dropna(subset="signup_day")
    )
