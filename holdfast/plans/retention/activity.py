"""Study activity filters and aggregations shared by the retention jobs.

A user's active day is a date with a report of at least one completed lesson. Multiple reports for
the same day count once.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, when

from holdfast.operators.sequences import deduplicate_days


def has_completed_lesson() -> Column:
    """Return whether an activity report has at least one completed lesson."""
    return col("lessons_completed") > 0


def filter_active_reports(activity: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return reports with a completed lesson and a non-null `user_id`, up to `as_of` if given."""
    reports = activity.filter(has_completed_lesson() & col("user_id").isNotNull())
    return reports.filter(col("activity_date") <= as_of) if as_of else reports


def active_days(activity: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return one row per `user_id` and active `activity_date`."""
    return deduplicate_days(
        filter_active_reports(activity, as_of), "user_id", "activity_date"
    )


def active_periods(activity: DataFrame, period: Column, as_of: date) -> DataFrame:
    """Return each user's `first_day` and `last_day` of study in every `period` with activity."""
    return (
        filter_active_reports(activity, as_of)
        .groupBy("user_id", period.alias("period"))
        .agg(
            F.min("activity_date").alias("first_day"),
            F.max("activity_date").alias("last_day"),
        )
    )


def with_last_active(users: DataFrame, activity: DataFrame, as_of: date) -> DataFrame:
    """Add `last_active_date`, the latest active day from signup through `as_of`, null if none.

    Also adds `last_seen_date`, which falls back to the signup date.
    """
    reports = filter_active_reports(activity, as_of)
    latest_activity = reports.groupBy("user_id").agg(
        F.max("activity_date").alias("day")
    )
    return (
        users.join(latest_activity, "user_id", "left")
        .withColumn(
            "last_active_date", when(col("day") >= col("signup_date"), col("day"))
        )
        .withColumn("last_seen_date", coalesce("last_active_date", "signup_date"))
        .drop("day")
    )


def filter_first_days_after_signup(
    user_days: DataFrame, date_col: str, users: DataFrame, num_days: int
) -> DataFrame:
    """Filter to each user's first `num_days` days from signup, adding `signup_date` and `day_no`.

    `user_days` must be pre-aggregated to one row per user and `date_col`, so the join has no hot
    keys.
    """
    return (
        user_days.join(users.select("user_id", "signup_date"), "user_id")
        .withColumn("day_no", datediff(date_col, "signup_date"))
        .filter(col("day_no").between(0, num_days - 1))
    )
