"""Behavioural differences between churned and retained users."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, try_divide, when

from holdfast.functions.numbers import finite_or_null, total
from holdfast.operators.distributions import box_statistics
from holdfast.operators.joins import lookup
from holdfast.plans.exploration.churn_segments import labelled_users
from holdfast.runtime import materialize
from holdfast.sources import Sources


def activity_with_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each labelled user's activity reports to their churn flag."""
    sources = Sources(spark, data_dir)
    activity = sources["daily_activity"]
    churn_flags = sources["churn_labels"].select("user_id", "churn_flag")
    labelled = lookup(
        activity, churn_flags, on="user_id", spread_by="activity_id", how="inner"
    )
    return labelled.select(*activity.columns, "churn_flag")


def lessons_box_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of daily lessons for churned and retained users."""
    sources = Sources(spark, data_dir)
    churn_flags = sources["churn_labels"].select("user_id", "churn_flag").dropna()
    reports = sources["daily_activity"].select(
        "user_id", col("lessons_completed").alias("value")
    )
    user_value_counts = (
        reports.dropna()
        .groupBy("user_id", "value")
        .count()
        .join(churn_flags, "user_id")
    )
    value_counts = user_value_counts.groupBy("churn_flag", "value").agg(
        F.sum("count").alias("count")
    )
    return box_statistics(materialize(value_counts), "churn_flag")


def engagement_by_churn_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare study activity by churn status and churn reason."""
    sources = Sources(spark, data_dir)
    user_totals = (
        sources["daily_activity"]
        .groupBy("user_id")
        .agg(
            F.sum("lessons_completed").alias("lessons"),
            F.sum("xp_gained").alias("xp"),
            F.sum(finite_or_null("time_spent_minutes")).alias("minutes"),
            F.sum("streak_days").alias("streak_sum"),
            count("streak_days").alias("streak_count"),
        )
    )

    def average_per_user(name: str) -> Column:
        return (total(name) / count("*")).alias(f"{name}_per_user")

    return (
        sources["churn_labels"]
        .filter(col("churn_flag").isNotNull())
        .join(user_totals, "user_id", "left")
        .groupBy(
            "churn_flag",
            coalesce("churn_reason_category", lit("(none)")).alias("reason"),
        )
        .agg(
            count("*").alias("user_count"),
            avg("reactivation_attempts").alias("mean_reactivation_attempts"),
            *map(average_per_user, ("lessons", "xp", "minutes")),
            try_divide(F.sum("streak_sum"), F.sum("streak_count")).alias(
                "mean_streak_days"
            ),
        )
    )


def premium_retention_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative lift in mean retention days of paying users over free users."""
    plus_retention = when(col("plus_subscribed"), col("retention_days"))
    free_retention = when(~col("plus_subscribed"), col("retention_days"))
    return labelled_users(Sources(spark, data_dir)).agg(
        count(plus_retention).alias("plus_users"),
        count(free_retention).alias("free_users"),
        avg(plus_retention).alias("plus_mean_days"),
        avg(free_retention).alias("free_mean_days"),
        (try_divide(avg(plus_retention), avg(free_retention)) - 1).alias("lift"),
    )
