"""Segmentation of learners into casual and committed clusters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, log, when

from holdfast.functions.numbers import finite_or_null
from holdfast.operators.clustering import standardise_features, split_two_means
from holdfast.plans.engagement.study import session_minutes
from holdfast.runtime import materialize
from holdfast.sources import Sources


def learner_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split learners into two clusters by session count, duration, exercises and accuracy.

    Only complete sessions are included. The cluster with more sessions is labelled `committed`.
    """
    is_complete = (
        col("user_id").isNotNull()
        & (col("session_end") >= col("session_start"))
        & col("exercises_completed").isNotNull()
        & finite_or_null("accuracy_percentage").isNotNull()
    )
    session_metrics = {
        "mean_minutes": session_minutes(),
        "mean_exercises": col("exercises_completed"),
        "mean_accuracy": col("accuracy_percentage"),
    }
    user_stats = materialize(
        Sources(spark, data_dir)["sessions"]
        .filter(is_complete)
        .groupBy("user_id")
        .agg(
            count("*").alias("session_count"),
            *[avg(metric).alias(name) for name, metric in session_metrics.items()],
        )
    )
    features = [log("session_count"), *map(col, session_metrics)]
    user_features = user_stats.withColumn(
        "point", standardise_features(user_stats, features)
    )
    is_committed = split_two_means(user_features, "point", len(features))
    segment = when(is_committed, "committed").otherwise("casual")
    return user_features.withColumn("segment", segment).drop("point")
