"""Rebuild a dimension by replaying its historical merges, committing each before the next."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.plans.warehouse import dimensions
from holdfast.plans.warehouse.replay import (
    build_snapshot_runs,
    last_two_runs,
    run_number,
)
from holdfast.plans.warehouse.star import (
    COURSE_ATTRIBUTES,
    DIM_COURSE,
    DIM_DEVICE,
    DIM_LANGUAGE,
    DIM_NOTIFICATION_TYPE,
    DIM_USER,
)
from holdfast.schemas import LANGUAGES, USERS


def load_dim_language(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    only_changed: bool = True,
) -> DataFrame:
    """Build the language dimension, by default updating only rows whose attributes changed."""
    runs = build_snapshot_runs(spark, data_dir, output, "languages")
    for run in runs:
        dimensions.merge_languages(
            run.warehouse, run.sources["languages"], only_changed
        )
    languages = runs[-1].warehouse[DIM_LANGUAGE].read()
    return languages.select("language_id", "language_sk", *LANGUAGES.columns[1:])


def load_dim_language_overwrite(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the language dimension, overwriting every matched row."""
    return load_dim_language(spark, data_dir, output, only_changed=False)


def load_dim_course(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the course dimension and resolve its language surrogate keys to language ids."""
    runs = build_snapshot_runs(spark, data_dir, output, "languages", "courses")
    warehouse = runs[-1].warehouse
    for run in runs:
        dimensions.merge_languages(warehouse, run.sources["languages"])
        dimensions.merge_courses(warehouse, run.sources["courses"])
    courses = warehouse[DIM_COURSE].read()
    languages = warehouse[DIM_LANGUAGE].read()
    return (
        courses.join(
            dimensions.language_keys_for_role(languages, "target"),
            "target_language_sk",
            "left",
        )
        .join(
            dimensions.language_keys_for_role(languages, "base"),
            "base_language_sk",
            "left",
        )
        .select(
            "course_id",
            "course_sk",
            "target_language_id",
            "base_language_id",
            *COURSE_ATTRIBUTES
        )
    )


def load_dim_device(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the device dimension: each upper-cased device type, and when it was first seen."""
    runs = build_snapshot_runs(spark, data_dir, output, "users")
    for run in runs:
        dimensions.merge_devices(run.warehouse, run.sources["users"], run.at)
    return (
        runs[-1]
        .warehouse[DIM_DEVICE]
        .read()
        .select("device_type", "device_sk", "first_seen_at")
    )


def load_dim_notification_type(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the notification type dimension in two runs and report which run inserted each type."""
    runs = last_two_runs(spark, data_dir, output)
    for run in runs:
        dimensions.merge_notification_types(
            run.warehouse, run.sources["notifications"], run.at
        )
    types = runs[-1].warehouse[DIM_NOTIFICATION_TYPE].read()
    first_run = run_number("first_seen_at").alias("first_run")
    return types.select("notification_type", "notification_type_sk", first_run)


def load_dim_user_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the user dimension as SCD Type 2: one row per profile version."""
    runs = build_snapshot_runs(spark, data_dir, output, "users")
    for run in runs:
        dimensions.merge_user_history(run.warehouse, run.sources["users"], run.at)
    version_columns = [
        "user_id",
        "effective_from",
        "effective_to",
        "is_current",
        "user_sk",
    ]
    return (
        runs[-1]
        .warehouse[DIM_USER]
        .read()
        .select(*version_columns, *USERS.columns[1:], "record_hash")
    )


def load_dim_user_overwrite(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the user dimension as SCD Type 1: one row per user, overwritten on change."""
    runs = build_snapshot_runs(spark, data_dir, output, "users")
    for run in runs:
        dimensions.overwrite_users(run.warehouse, run.sources["users"], run.at)
    users = runs[-1].warehouse[DIM_USER].read()
    return users.select("user_id", "user_sk", *USERS.columns[1:], "record_hash")
