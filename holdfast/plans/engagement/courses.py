"""Courses and enrolments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    min_by,
    struct,
    try_divide,
)

from holdfast.functions.numbers import finite_or_null, true_fraction
from holdfast.operators.joins import lookup
from holdfast.operators.ordered import rank_top_k
from holdfast.sources import Sources

LANGUAGE_PAIR_KEYS = ["target_language_id", "base_language_id"]


def _alias_languages_for_role(languages: DataFrame, role: str) -> DataFrame:
    return languages.select(
        col("language_id").alias(f"{role}_language_id"),
        col("language_name").alias(f"{role}_name"),
    )


def course_language_pairs(
    spark: SparkSession, data_dir: str, base_count: int = 6, limit: int = 100
) -> DataFrame:
    """List the first candidate courses, pairing each language with a different base language."""
    languages = Sources(spark, data_dir)["languages"]
    base_languages = _alias_languages_for_role(
        languages.orderBy("language_id").limit(base_count), "base"
    )
    # The scalar subquery returns one array of at most `base_count` entries.
    base_array = base_languages.agg(
        collect_list(struct(*base_languages.columns))
    ).scalar()
    pairs = (
        _alias_languages_for_role(languages, "target")
        .withColumn("bases", base_array)
        .select("*", inline("bases"))
        .filter(col("target_language_id") != col("base_language_id"))
    )
    ranked_pairs = rank_top_k(pairs, limit, "pair_no", LANGUAGE_PAIR_KEYS)
    return ranked_pairs.select(
        *LANGUAGE_PAIR_KEYS, "pair_no", "target_name", "base_name"
    )


def first_course_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each session to its user's first enrolment, the one with the smallest id."""
    sources = Sources(spark, data_dir)
    first_enrolments = (
        sources["user_courses"]
        .groupBy("user_id")
        .agg(
            F.min("user_course_id").alias("first_user_course_id"),
            min_by("course_id", "user_course_id").alias("first_course_id"),
        )
    )
    sessions = sources["sessions"]
    return lookup(
        sessions, first_enrolments, on="user_id", spread_by="session_id"
    ).select("session_id", "user_id", "first_user_course_id", "first_course_id")


def language_pair_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare enrolment, study volume, accuracy and churn across the available language pairs."""
    sources = Sources(spark, data_dir)
    courses = sources["courses"].select("course_id", *LANGUAGE_PAIR_KEYS).dropna()
    accuracy = finite_or_null("accuracy_percentage")
    session_stats = (
        sources["sessions"]
        .groupBy("user_course_id")
        .agg(
            count("*").alias("session_count"),
            F.sum(accuracy).alias("accuracy_sum"),
            count(accuracy).alias("accuracy_count"),
        )
    )
    session_aggregates = [F.sum(name).alias(name) for name in session_stats.columns[1:]]
    enrolments = lookup(
        sources["user_courses"],
        courses,
        on="course_id",
        spread_by="user_course_id",
        how="inner",
    )
    pair_stats = (
        enrolments.join(session_stats, "user_course_id", "left")
        .groupBy(*LANGUAGE_PAIR_KEYS, "user_id")
        .agg(count("*").alias("enrolments"), *session_aggregates)
        .join(sources["churn_labels"], "user_id", "left")
        .groupBy(LANGUAGE_PAIR_KEYS)
        .agg(
            F.sum("enrolments").alias("enrolments"),
            count("user_id").alias("learners"),
            true_fraction("churn_flag").alias("churn_rate"),
            *session_aggregates,
        )
    )
    return (
        courses.select(LANGUAGE_PAIR_KEYS)
        .distinct()
        .join(
            _alias_languages_for_role(sources["languages"], "target"),
            "target_language_id",
            "left",
        )
        .join(
            _alias_languages_for_role(sources["languages"], "base"),
            "base_language_id",
            "left",
        )
        .join(pair_stats, LANGUAGE_PAIR_KEYS, "left")
        .fillna(0, ["enrolments", "learners", "session_count"])
        .select(
            *LANGUAGE_PAIR_KEYS,
            "target_name",
            "base_name",
            "enrolments",
            "learners",
            "churn_rate",
            "session_count",
            try_divide("accuracy_sum", "accuracy_count").alias("mean_accuracy"),
        )
    )
