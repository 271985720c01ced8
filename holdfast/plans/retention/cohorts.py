"""Retention metrics for monthly signup cohorts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, date_add, explode, lit, sequence, trunc

from holdfast.functions.dates import month_index
from holdfast.plans.retention.activity import (
    active_days,
    active_periods,
    filter_first_days_after_signup,
)
from holdfast.policy import CUTOFF_DATE
from holdfast.sources import Sources


def _cohort_month() -> Column:
    return trunc("signup_date", "month").alias("cohort_month")


def cohort_retention(
    spark: SparkSession,
    data_dir: str,
    as_of: date = CUTOFF_DATE,
    days: Sequence[int] = (1, 30),
) -> DataFrame:
    """Compute each cohort's day-N retention for every N in `days`.

    A user is retained if they were active exactly N days after signup. Only users who have been
    observed for at least N days are eligible.
    """
    sources = Sources(spark, data_dir)
    users = sources["users"]
    eligible = (
        users.withColumn("day_no", explode(lit(list(days))))
        .filter(date_add("signup_date", "day_no") <= as_of)
        .groupBy(_cohort_month(), "day_no")
        .agg(count("*").alias("eligible_users"))
    )
    user_active_days = active_days(sources["daily_activity"], as_of)
    retained = (
        filter_first_days_after_signup(
            user_active_days, "activity_date", users, max(days) + 1
        )
        .filter(col("day_no").isin(*days))
        .groupBy(_cohort_month(), "day_no")
        .agg(count("*").alias("retained_users"))
    )
    return (
        eligible.join(retained, ["cohort_month", "day_no"], "left")
        .fillna(0)
        .withColumn("retention_rate", col("retained_users") / col("eligible_users"))
    )


def monthly_cohort_matrix(
    spark: SparkSession, data_dir: str, as_of: date = CUTOFF_DATE
) -> DataFrame:
    """Compute the share of each cohort that is active in its signup month and each later month."""
    sources = Sources(spark, data_dir)
    users = sources["users"]
    last_month_no = month_index(lit(as_of)) - month_index("cohort_month")
    cohort_grid = (
        users.groupBy(_cohort_month())
        .agg(count("*").alias("cohort_size"))
        .filter(last_month_no >= 0)
        .withColumn("month_no", explode(sequence(lit(0), last_month_no)))
    )
    active_counts = (
        active_periods(sources["daily_activity"], month_index("activity_date"), as_of)
        .join(users, "user_id")
        .filter(col("last_day") >= col("signup_date"))
        .groupBy(
            _cohort_month(),
            (col("period") - month_index("signup_date")).alias("month_no"),
        )
        .agg(count("*").alias("active_users"))
    )
    return (
        cohort_grid.join(active_counts, ["cohort_month", "month_no"], "left")
        .fillna(0)
        .withColumn("active_share", col("active_users") / col("cohort_size"))
    )
