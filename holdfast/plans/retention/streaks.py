"""Daily time series per user: gap-filled activity and study streaks."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from holdfast.functions.dates import is_on_or_before, day_of
from holdfast.operators.joins import lookup
from holdfast.operators.sequences import (
    fill_missing_days,
    deduplicate_days,
    with_streaks,
)
from holdfast.plans.retention.activity import (
    active_days,
    has_completed_lesson,
    filter_active_reports,
)
from holdfast.policy import CUTOFF_DATE
from holdfast.runtime import materialize
from holdfast.schemas import DAILY_ACTIVITY
from holdfast.sources import Sources

DENSE_MEASURES = DAILY_ACTIVITY.pick(
    "lessons_completed",
    "xp_gained",
    "time_spent_minutes",
    "daily_goal_met",
    "leaderboard_rank",
)


def dense_daily_activity(
    spark: SparkSession, data_dir: str, as_of: date = CUTOFF_DATE
) -> DataFrame:
    """Return one row per user per day since signup, filling missing days with zeros.

    Reports for the same user and day are deduplicated by keeping the highest `activity_id`.
    """
    sources = Sources(spark, data_dir)
    fill_values = {field.name: field.default for field in DENSE_MEASURES}
    reports = (
        sources["daily_activity"]
        .groupBy("user_id", "activity_date")
        .agg(*[max_by(name, "activity_id").alias(name) for name in fill_values])
    )
    return fill_missing_days(
        reports,
        sources["users"],
        key="user_id",
        day="activity_date",
        first_day="signup_date",
        last_day=as_of,
        idle_values=fill_values,
    )


def activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each user's running streak of consecutive study days, for every reported day.

    The stored `streak_days` is unsuitable because the app preserves streaks across missed days,
    either for free or as a purchase.
    """
    reports = Sources(spark, data_dir)["daily_activity"].filter(
        col("user_id").isNotNull()
    )
    user_days = deduplicate_days(
        reports, "user_id", "activity_date", is_active=has_completed_lesson()
    )
    return with_streaks(user_days, "user_id", "activity_date", col("is_active"))


def streaks_at_risk(
    spark: SparkSession, data_dir: str, today: date = CUTOFF_DATE
) -> DataFrame:
    """List the users whose streak ends unless they study today, as targets for a reminder."""
    sources = Sources(spark, data_dir)
    yesterday = today - timedelta(days=1)
    reports = filter_active_reports(sources["daily_activity"], today)
    # Identify at-risk users from the last two days so that only their histories are shuffled.
    candidates = materialize(
        reports.filter(col("activity_date") >= yesterday)
        .groupBy("user_id")
        .agg(F.max("activity_date").alias("last_day"))
        .filter(col("last_day") == yesterday)
    )
    histories = lookup(
        reports, candidates, on="user_id", spread_by="activity_id", how="left_semi"
    )
    at_risk = (
        with_streaks(active_days(histories), "user_id", "activity_date", lit(True))
        .filter(col("activity_date") == yesterday)
        .select("user_id", "streak")
    )
    latest_notifications = (
        sources["notifications"]
        .filter(is_on_or_before("sent_date", today))
        .groupBy("user_id")
        .agg(F.max("sent_date").alias("last_notified_at"))
    )
    notified_today = (
        day_of("last_notified_at").eqNullSafe(today).alias("notified_today")
    )
    return (
        at_risk.join(sources["users"], "user_id")
        .join(latest_notifications, "user_id", "left")
        .select("user_id", "streak", "last_notified_at", notified_today)
    )
