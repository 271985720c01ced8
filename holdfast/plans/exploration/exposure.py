"""Analyze the relationship between notification exposure and retention.

These results are associations, not causal effects: users who are retained longer also have more
time to receive notifications. See `holdfast.plans.models` for effect estimates.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from holdfast.operators import inference
from holdfast.operators.distributions import median_split
from holdfast.plans.exploration.churn_segments import (
    DEMOGRAPHIC_COLUMNS,
    labelled_users,
)
from holdfast.runtime import materialize
from holdfast.sources import Sources


def _with_notification_counts(sources: Sources) -> DataFrame:
    """Return labelled users with their notification counts. A null channel means not sent."""
    sent_counts = (
        sources["notifications"].groupBy("user_id").agg(count("channel").alias("sent"))
    )
    notifications_sent = coalesce("sent", lit(0)).alias("notifications_sent")
    users = labelled_users(sources).join(sent_counts, "user_id", "left")
    return users.select(*DEMOGRAPHIC_COLUMNS, "retention_days", notifications_sent)


def is_highly_exposed() -> Column:
    """Return a predicate matching `notification_exposure` rows above the median."""
    return col("exposure") == "high"


def notification_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled users into high and low notification exposure at the median."""
    users = materialize(_with_notification_counts(Sources(spark, data_dir)))
    return median_split(
        users, "notifications_sent", median="median_sent", side="exposure"
    )


def welch_retention_by_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare retention of high- and low-exposure users using Welch's t-test."""
    users = notification_exposure(spark, data_dir)
    return inference.welch_t_test(users, is_highly_exposed(), "retention_days")


def mann_whitney_retention_by_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare retention of high- and low-exposure users using the Mann-Whitney U test."""
    users = notification_exposure(spark, data_dir)
    return inference.mann_whitney(users, is_highly_exposed(), "retention_days")


def exposure_churn_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation between the number of notifications sent and churn."""
    users = _with_notification_counts(Sources(spark, data_dir))
    churned = col("churn_flag").cast("int")
    return inference.pearson_correlation(users, col("notifications_sent"), churned)
